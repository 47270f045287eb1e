"""Column expressions: missing values, safe division, text normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)


def col_of(name: str) -> Column:
    """Column by exact name, even when the name holds dots or spaces."""
    return F.col(f"`{name}`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, including null, pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOAT_TYPES)


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating-point column."""
    c = col_of(name)
    if is_float(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_value(df: DataFrame, name: str) -> Column:
    """The column as double with NaN treated as missing."""
    c = col_of(name).cast("double")
    return nan_to_null(c) if is_float(df, name) else c


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is zero (the metrics convention)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def trim_lower(c: Column) -> Column:
    """Strip surrounding white space and lower-case; null stays null."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def long_form(df: DataFrame, ids: list[str], values: dict[str, Column],
              name_col: str = "column", value_col: str = "value") -> DataFrame:
    """Unpivot: one row per input row and entry of ``values``."""
    entries = [F.struct(F.lit(k).alias(name_col), v.alias(value_col)) for k, v in values.items()]
    return df.select(*[col_of(i) for i in ids], F.inline(F.array(*entries)))
