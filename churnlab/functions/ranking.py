"""Exact global ranks without funnelling a group through one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of a
group to a single task, which fails when one group holds a third of the table.
Here rows are range-partitioned on (group, order key) and sorted inside each
partition; each row's position inside its partition comes from
``monotonically_increasing_id``. A table of row counts per (partition, group),
whose size is bounded by partitions times groups, gives each partition's offset,
and is broadcast back. The rank is offset plus position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_within(df: DataFrame, order_by: list[Column | str], group_by: list[str] | None = None,
                num_partitions: int | None = None,
                rank_col: str = "rank",
                size_col: str = "group_size",
                spread_ties: bool = False) -> tuple[DataFrame, DataFrame]:
    """0-based rank of each row within its group, ordered by ``order_by``.

    Returns (rows with ``rank_col`` and the group's row count ``size_col``
    added, one row per group with its size ``n``).
    Ranks are dense and exact when ``order_by`` is a total order; rows that tie
    get consecutive ranks in an unspecified order. ``group_by`` should have few
    distinct values (classes, column names): the offset table is one row per
    partition and group.

    Range partitioning cannot split equal sort keys, so a value repeated in a
    third of the rows would land in one task. With ``spread_ties`` a row id is
    appended to the sort key, which spreads equal values over partitions; use
    it when the order among ties does not matter (quantiles).
    """
    group_by = list(group_by or [])
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [F.col(g) for g in group_by] + order_cols
    if spread_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        keys = keys + [F.col("_tie")]
    # Positions come from a nondeterministic expression, so Spark would
    # recompute (not reuse) this subtree for every branch that reads it. A
    # reliable checkpoint computes the ordered rows once, and every branch --
    # counts, offsets and the ranked rows -- then reads the same positions,
    # also after an executor is lost.
    indexed = (df.repartitionByRange(parts, *keys)
               .sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_part").cast("long"), _POS_BITS))
               .checkpoint())
    counts = indexed.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_start"))
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_by)
    offsets = (counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
               .withColumn("_gsize", F.sum("_cnt").over(whole)))
    sizes = counts.groupBy(*group_by).agg(F.sum("_cnt").alias("n"))
    o = offsets.select(F.col("_part").alias("_opart"),
                       *[F.col(g).alias(f"_o_{g}") for g in group_by], "_before", "_start",
                       F.col("_gsize").alias(size_col))
    cond = indexed["_part"] == o["_opart"]
    for g in group_by:
        cond = cond & indexed[g].eqNullSafe(o[f"_o_{g}"])
    ranked = (indexed.join(F.broadcast(o), cond)
              .withColumn(rank_col, F.col("_before") + F.col("_pos") - F.col("_start"))
              .drop("_part", "_pos", "_opart", "_before", "_start", "_tie",
                    *[f"_o_{g}" for g in group_by]))
    return ranked, sizes
