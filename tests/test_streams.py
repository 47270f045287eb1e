import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlab.plans import profiles, reports, snapshot, streams
from churnlab.sources.versioned import VersionedTable
from churnlab.streaming import records as S
from tests.oracle import assert_same, duckdb_result


def _scratch(spark, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=spark.conf.get("spark.checkpoint.dir"))


def _deliver(spark, data_dir, folder, parts, which):
    """Write the given parts (of ``parts`` equal slices in loaded_at order) of the
    records as files into the stream's source folder."""
    rec = spark.read.parquet(os.path.join(data_dir, "customer_records.parquet"))
    sliced = rec.withColumn("_b", F.ntile(parts).over(Window.orderBy("loaded_at", "customer_id")))
    for b in which:
        sliced.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part-{b:03d}")


def _two_runs(spark, data_dir, start):
    """Run a stream over half the deliveries, stop, deliver the rest, restart."""
    src = _scratch(spark, "records-")
    _deliver(spark, data_dir, src, 4, [1, 2])
    start(S.record_stream(spark, f"{src}/part-*", files_per_batch=1))
    _deliver(spark, data_dir, src, 4, [3, 4])
    start(S.record_stream(spark, f"{src}/part-*", files_per_batch=1))


def test_stream_upsert_restart_equals_batch(spark, odd_dir):
    out = _scratch(spark, "upsert-")
    _two_runs(spark, odd_dir, lambda s: S.upsert_current(s, f"{out}/current", f"{out}/progress"))
    assert VersionedTable(spark, f"{out}/current").versions() == [0, 1, 2, 3]
    table = VersionedTable(spark, f"{out}/current").read()
    assert_same(table, duckdb_result(odd_dir, snapshot.CURRENT_SNAPSHOT_SQL))


def test_stream_monthly_exits_restart_equals_batch(spark, odd_dir):
    out = _scratch(spark, "months-")
    _two_runs(spark, odd_dir, lambda s: S.maintain_month_counts(
        s, f"{out}/state", f"{out}/months", f"{out}/progress"))
    got = spark.read.parquet(f"{out}/months").select("as_of", "customers", "exits", "unknown", "exit_rate")
    assert_same(got, duckdb_result(odd_dir, reports.MONTHLY_EXITS_SQL))


def test_stream_null_counts_restart_equals_batch(spark, odd_dir):
    out = _scratch(spark, "nulls-")
    _two_runs(spark, odd_dir, lambda s: S.count_missing(s, f"{out}/totals", f"{out}/progress"))
    cols = spark.read.parquet(os.path.join(odd_dir, "customer_records.parquet")).columns
    got = S.missing_table(VersionedTable(spark, f"{out}/totals").read(), cols)
    assert_same(got, duckdb_result(odd_dir, profiles.NULL_COUNTS_SQL))


def test_streams_read_a_table_of_part_files(spark, odd_dir):
    folder = _scratch(spark, "parts-")
    spark.read.parquet(os.path.join(odd_dir, "customer_records.parquet")).repartition(3).write.parquet(f"{folder}/customer_records.parquet")
    for job, sql in ((streams.customer_records_stream_upsert, snapshot.CURRENT_SNAPSHOT_SQL), (streams.stream_monthly_exits, reports.MONTHLY_EXITS_SQL),
                     (streams.stream_null_counts, profiles.NULL_COUNTS_SQL)):
        for _ in range(2):
            assert_same(job(spark, folder), duckdb_result(odd_dir, sql))
