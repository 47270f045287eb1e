"""Raw CSV export lines to typed rows, with malformed lines set aside.

Each input row is one line of a CSV file (file name, 1-based line number,
text); line 1 of a file is its header. Parsing is a set of column expressions:

* fields are the matches of a CSV field pattern, so a double-quoted field may
  hold commas, and a doubled quote inside it stands for one quote;
* a blank line, or one whose field count differs from its file's header, is
  quarantined with the reason;
* a field that is empty or a missing-value token becomes null;
* each column's type is inferred over all valid lines: bigint if every value is
  an integer, else double if every value is a decimal number, else boolean if
  every value is True or False, else string. Integers too long for a bigint
  stay text, so no digit is lost.

Lines are matched to their file's header by a join on the file name; the
header table has one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Cells that mean "missing", besides the empty string.
MISSING_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# A field with the comma before it; a line is read with one comma put in front.
# Possessive, so a quoted field of any length is matched without backtracking.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN = r"^(True|False)$"
BLANK = r"^\s*$"


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)


def cell(raw: Column) -> Column:
    """A parsed cell: unquoted, with empty text and missing tokens as null."""
    v = F.when(raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2),
               F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
    return missing_to_null(v)


def missing_to_null(value: Column) -> Column:
    """Empty text and missing tokens as null."""
    return F.when((value == "") | value.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Classify every line and split data lines into raw text cells.

    Returns (rows, columns): rows has file_name, line_no, line, status
    ('header', 'valid', 'blank' or 'wrong_width') and, for valid lines, one
    string column per header column; columns lists the header columns in the
    order first seen. The distinct header lines are collected; their number is
    the number of file layouts, not of files or lines.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), lambda f: cell(f)).alias("_header"))
    layouts = [r["_header"] for r in headers.select("_header").distinct().collect()]
    columns: list[str] = []
    for layout in sorted(layouts, key=lambda h: [x or "" for x in h]):
        for name in layout:
            if name is not None and name not in columns:
                columns.append(name)
    data = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    fields = split_fields(F.col("line"))
    blank = F.col("line").rlike(BLANK)
    status = (F.when(blank, "blank")
              .when(F.col("_header").isNull() | (F.size(fields) != F.size("_header")), "wrong_width")
              .otherwise("valid"))
    rows = data.select("file_name", "line_no", "line", status.alias("status"), fields.alias("_fields"),
                       "_header")
    rows = rows.withColumn("_cells", F.when(F.col("status") == "valid",
                                            F.transform(F.col("_fields"), lambda f: cell(f))))
    pos = {c: F.array_position("_header", F.lit(c)) for c in columns}
    cells = {c: F.when(pos[c] > 0, F.element_at("_cells", pos[c].cast("int"))) for c in columns}
    out = rows.select("file_name", "line_no", "line", "status", *[v.alias(c) for c, v in cells.items()])
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", "line_no", "line", F.lit("header").alias("status"),
        *[F.lit(None).cast("string").alias(c) for c in columns])
    return out.unionByName(head), columns


def type_flags(valid: DataFrame, columns: list[str]) -> DataFrame:
    """For each column, whether all of its non-null cells are integers, fit a
    bigint, are decimal numbers and are booleans. Flags of several batches of
    lines combine by "and"."""
    flags = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        every = lambda test: F.coalesce(F.bool_and(test), F.lit(True))
        flags.append(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"), every(v.rlike(INTEGER)).alias("integers"),
                              every(v.isNull() | v.try_cast("bigint").isNotNull()).alias("fit"),
                              every(v.rlike(DECIMAL)).alias("decimals"), every(v.rlike(BOOLEAN)).alias("booleans")))
    return valid.agg(F.array(*flags).alias("flags")).select(F.inline("flags"))


def column_types(flags: DataFrame) -> dict[str, str]:
    """bigint, double, boolean or string for each column of ``type_flags``."""
    found = flags.groupBy("column").agg(F.min("position").alias("position"), *(F.bool_and(x).alias(x) for x in ("integers", "fit", "decimals", "booleans")))
    return {r["column"]: "bigint" if r["integers"] and r["fit"] else "string" if r["integers"] else "double" if r["decimals"]
            else "boolean" if r["booleans"] else "string" for r in sorted(found.collect(), key=lambda r: (r["position"], r["column"]))}


def infer_types(valid: DataFrame, columns: list[str]) -> dict[str, str]:
    """The type of each column over all non-null cells."""
    return column_types(type_flags(valid, columns))


def typed(valid: DataFrame, types: dict[str, str]) -> DataFrame:
    """Valid rows with every cell cast to its inferred type."""
    def cast(c: str, t: str) -> Column:
        v = F.col(f"`{c}`")
        if t == "boolean":
            return F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(v == "True")
        if t == "string":
            return v
        return v.try_cast(t)
    return valid.select("file_name", "line_no", *[cast(c, t).alias(c) for c, t in types.items()])


def quarantined(rows: DataFrame) -> DataFrame:
    bad = rows.where(F.col("status").isin("blank", "wrong_width"))
    return bad.select("file_name", "line_no", "line", F.col("status").alias("reason"))


def quality_report(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per file: lines, accepted, blank, wrong_width and null cells of accepted rows."""
    nulls = sum((F.col(f"`{c}`").isNull().cast("long") for c in columns), F.lit(0).cast("long"))
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == "valid").alias("accepted"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(F.col("status") == "wrong_width").alias("wrong_width"),
        F.coalesce(F.sum(F.when(F.col("status") == "valid", nulls)), F.lit(0)).cast("long").alias("missing_cells"))
