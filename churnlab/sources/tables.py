"""Parquet tables of the churn data set, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the monthly customer records, in table order.
RECORD_COLUMNS = [
    "customer_id", "as_of", "loaded_at", "source", "surname", "gender", "age",
    "credit_score", "branch_id", "tenure_years", "balance", "num_products",
    "has_card", "is_active", "salary", "churn",
]

RECORD_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("tenure_years", T.IntegerType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("num_products", T.IntegerType()),
    T.StructField("has_card", T.IntegerType()),
    T.StructField("is_active", T.IntegerType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("churn", T.IntegerType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_records")


def branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "branches")


def contact_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_notes")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")
