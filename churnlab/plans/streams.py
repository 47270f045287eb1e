"""Streaming jobs over the delivered customer records, run until every
available record has been processed; reruns resume from their saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab import __version__
from churnlab.session import output_path
from churnlab.sources.materialized import is_folder
from churnlab.sources.tables import RECORD_COLUMNS
from churnlab.sources.versioned import VersionedTable
from churnlab.streaming import records as S

_SOURCE = "customer_records.parquet"


def _dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, f"{name}-{__version__}")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records table as a stream of its files, whether it is a folder of part files or one file."""
    path = f"{data_dir}/{_SOURCE}"
    if is_folder(spark, path):
        return S.record_stream(spark, path)
    return S.record_stream(spark, data_dir, _SOURCE)


def customer_records_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-customer table, maintained from the records read as a stream."""
    out = _dir(spark, data_dir, "stream_upsert")
    S.upsert_current(_records(spark, data_dir), f"{out}/current", f"{out}/progress")
    return VersionedTable(spark, f"{out}/current").read()


def stream_monthly_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, exits and exit rate per month, maintained from the record stream."""
    out = _dir(spark, data_dir, "stream_monthly_exits")
    S.maintain_month_counts(_records(spark, data_dir), f"{out}/customer_months",
                            f"{out}/months", f"{out}/progress")
    return spark.read.parquet(f"{out}/months").select("as_of", "customers", "exits", "unknown", "exit_rate")


def stream_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column over every record streamed so far."""
    out = _dir(spark, data_dir, "stream_null_counts")
    S.count_missing(_records(spark, data_dir), f"{out}/totals", f"{out}/progress")
    return S.missing_table(VersionedTable(spark, f"{out}/totals").read(), RECORD_COLUMNS)
