"""Current customer snapshot: the latest delivered row per customer.

Records arrive as monthly snapshots, re-delivered (exact copies), corrected
(same month, later ``loaded_at``) and late (an old month arriving after newer
ones). The current row of a customer is the one with the latest ``as_of`` and,
among those, the latest ``loaded_at``. Picking it is a ``max`` over a struct
whose first fields are the ordering columns. Records are dealt by customer into
parts of a bounded size first, so the memory of a task does not grow with the
input or its files. The reduction is idempotent and order-free, which
makes an upsert of any batch into an existing snapshot the same operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null, trim_lower

KEY = "customer_id"
ORDER = ["as_of", "loaded_at"]
#: Records that a task sorts at once, some 200 MB.
TASK_ROWS = 1_000_000


def latest_rows(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_cols`` (in order).

    Rows tying on every ordering column should be copies; among unequal ties
    the largest remaining values win, so the result never depends on input
    order. Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c)
                        for c in df.columns])


def tidy_snapshot(df: DataFrame) -> DataFrame:
    """Normalise the values a snapshot promises: gender trimmed and lower-cased,
    NaN balance as null. Both steps are idempotent."""
    fixes = {"gender": trim_lower(F.col("gender")), "balance": nan_to_null(F.col("balance"))}
    return df.withColumns({c: e for c, e in fixes.items() if c in df.columns})


def current_snapshot(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per customer from its latest month and latest delivery.

    With ``columns``, only those value columns are carried (besides the key and
    the ordering columns), so the scan reads just them; the chosen row is the
    same, because rows tying on the ordering columns are copies.
    """
    if columns is not None:
        keep = [KEY, *ORDER, *[c for c in columns if c not in (KEY, *ORDER)]]
        records = records.select(*keep)
    # The aggregation sorts its input, and an input file can hold very many records.
    parts = max(-(-records.count() // TASK_ROWS), records.sparkSession.sparkContext.defaultParallelism)
    return tidy_snapshot(latest_rows(records.repartition(parts, KEY), [KEY], ORDER))


def upsert_snapshot(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge newly delivered records into an existing snapshot.

    Equal to ``current_snapshot`` over all records ever delivered, whatever
    the batches, their order, or repeats of a batch.
    """
    return current_snapshot(current.unionByName(batch.select(*current.columns)))
