"""Quantiles by linear interpolation between sorted values, at any scale.

The exact path never sorts. A histogram between a group's least and greatest
value tells in which bin a wanted position lies; only that bin is counted again,
between its own least and greatest value, until it holds one distinct value.
Each pass is a scan with a small aggregation. The approximate path uses
``percentile_approx`` for inputs where several passes are too costly.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bins of one pass, besides one each for the least and the greatest value.
BINS = 1000


def _values_at(values: DataFrame, wanted: dict[tuple, tuple[float, float, set[int]]]) -> dict[tuple, dict[int, float]]:
    """The values at sorted positions of each group, from (least, greatest, positions from 0).

    ``values`` has the columns ``group`` (a number) and ``value``."""
    found: dict[tuple, dict[int, float]] = defaultdict(dict)
    # Intervals that still hold wanted positions: group, least and greatest value, rows of the group below, positions.
    intervals = [(group, lo, hi, 0, positions) for group, (lo, hi, positions) in wanted.items()]
    while intervals:
        for group, lo, hi, _, positions in intervals:
            if lo == hi:
                found[group].update({p: lo for p in positions})
        intervals = [i for i in intervals if i[1] < i[2]]
        if not intervals:
            break
        table = values.sparkSession.createDataFrame([(n, i[0], i[1], i[2]) for n, i in enumerate(intervals)],
                                                    "interval int, _group int, lo double, hi double")
        share = (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))
        # The ends have bins of their own, so every pass leaves fewer values in a bin, infinite ends included.
        place = (F.when(F.col("value") == F.col("lo"), 0).when(F.col("value") == F.col("hi"), BINS + 1)
                 .otherwise(F.greatest(F.lit(1), F.least(F.lit(BINS), F.floor(F.nanvl(share, F.lit(0.0)) * BINS) + 1))))
        bins = (values.join(F.broadcast(table), (F.col("group") == F.col("_group")) & F.col("value").between(F.col("lo"), F.col("hi")))
                .groupBy("interval", place.alias("bin")).agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")))
        counted = defaultdict(list)
        for row in sorted(bins.collect()):
            counted[row["interval"]].append(row)
        following = []
        for n, (group, _, _, below, positions) in enumerate(intervals):
            for row in counted[n]:
                inside = {p for p in positions if below <= p < below + row["n"]}
                if inside:
                    following.append((group, row["lo"], row["hi"], below, inside))
                below += row["n"]
        intervals = following
    return found


def exact_quantiles(long_df: DataFrame, group_by: list[str], value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """One row per group with a column per entry of ``probs``.

    ``long_df`` holds one value per row; nulls are skipped. Groups without a
    non-null value get no row. Matches linear interpolation at p*(n-1). Groups
    should be few (columns, classes): the driver handles up to ``BINS`` counts
    for each group and wanted position."""
    values = long_df.where(F.col(value_col).isNotNull()).select(*group_by, F.col(value_col).cast("double").alias("value"))
    sizes = values.groupBy(*group_by).agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    numbers = values.sparkSession.createDataFrame(
        [(i, *row[:len(group_by)]) for i, row in enumerate(sizes)],
        T.StructType([T.StructField("group", T.IntegerType()), *(T.StructField(f"_{g}", values.schema[g].dataType) for g in group_by)]))
    same = F.lit(True)
    for g in group_by:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    wanted = {}
    for i, row in enumerate(sizes):
        at = [p * (row["n"] - 1) for p in probs.values()]
        wanted[i] = (row["lo"], row["hi"], {f(x) for x in at for f in (math.floor, math.ceil)})
    found = _values_at(values.join(F.broadcast(numbers), same).select("group", "value"), wanted)
    out = []
    for i, row in enumerate(sizes):
        result = []
        for p in probs.values():
            at = p * (row["n"] - 1)
            low, high = found[i][math.floor(at)], found[i][math.ceil(at)]
            result.append(low if low == high else low + (high - low) * (at - math.floor(at)))
        out.append((*row[:len(group_by)], row["n"], *result))
    schema = T.StructType([*(values.schema[g] for g in group_by), T.StructField("n", T.LongType()),
                           *(T.StructField(name, T.DoubleType()) for name in probs)])
    return values.sparkSession.createDataFrame(out, schema)


def approx_quantiles(long_df: DataFrame, group_by: list[str], value_col: str,
                     probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles: each result is a value of the input whose
    rank is within n/accuracy of the requested one. Mergeable, one pass."""
    names = list(probs)
    arr = F.percentile_approx(value_col, [probs[n] for n in names], accuracy)
    agg = long_df.where(F.col(value_col).isNotNull()).groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_qs"))
    return agg.select(*group_by, "n", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
