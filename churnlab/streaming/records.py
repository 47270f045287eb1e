"""Streaming jobs over delivered customer records.

Each job reads Parquet files of customer records as a file stream and keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off.
Outputs are written so that replaying a micro-batch is harmless:

* the current-customer table is merged per batch into version ``v=<batch id>``
  from the last earlier version; the merge is idempotent, so a replayed batch
  rewrites the same version;
* the latest row per customer and month is kept in a table partitioned by
  month; a batch rewrites only the months it touches (dynamic partition
  overwrite), and recomputes those months' counts. Late rows and corrections
  of any age update their month; nothing is dropped;
* missing-value counts are a streaming aggregation whose running totals live
  in Spark's state store; each batch writes the totals as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.functions.columns import missing
from churnlab.operators.reports import latest_per_month, month_counts
from churnlab.operators.snapshot import current_snapshot, upsert_snapshot
from churnlab.sources.tables import RECORD_SCHEMA
from churnlab.sources.versioned import VersionedTable


def record_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if until_done:
        q.awaitTermination()
    return q


def upsert_current(stream: DataFrame, table_path: str, checkpoint: str,
                   until_done: bool = True) -> StreamingQuery:
    """Keep the current-customer table at ``table_path`` up to date."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, table_path)
        earlier = [v for v in table.versions() if v < batch_id]
        current = table.read(earlier[-1]) if earlier else None
        merged = current_snapshot(batch) if current is None else upsert_snapshot(current, batch)
        table.commit(merged.sortWithinPartitions("customer_id"), version=batch_id)
    return _run(stream.writeStream.foreachBatch(merge), checkpoint, until_done)


def maintain_month_counts(stream: DataFrame, state_path: str, counts_path: str, checkpoint: str,
                          until_done: bool = True) -> StreamingQuery:
    """Keep customers, exits, unknown and exit rate per month up to date."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = latest_per_month(batch)
        months = [r["as_of"] for r in fresh.select("as_of").distinct().collect()]
        if not months:
            return
        state = VersionedTable(spark, state_path)
        fs, jpath = state._fs()
        if fs.exists(jpath):
            old = spark.read.parquet(state_path).where(F.col("as_of").isin(months))
            fresh = latest_per_month(old.select("customer_id", "as_of", "loaded_at", "churn")
                                     .unionByName(fresh))
        merged = fresh.checkpoint()
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(state_path))
        (month_counts(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(counts_path))
    return _run(stream.writeStream.foreachBatch(merge), checkpoint, until_done)


def count_missing(stream: DataFrame, table_path: str, checkpoint: str,
                  until_done: bool = True) -> StreamingQuery:
    """Running missing-value counts per column and the running row count."""
    cols = stream.columns
    totals = stream.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(missing(stream, c)).alias(c) for c in cols])

    def write(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, table_path).commit(batch.coalesce(1), version=batch_id)
    return _run(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint, until_done)


def missing_table(totals: DataFrame, cols: list[str]) -> DataFrame:
    """Long form of the running totals: column, missing, rows."""
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"`{c}`").cast("long").alias("missing"),
        F.col("rows").cast("long").alias("rows")) for c in cols])))
