import os
import tempfile

import duckdb
import pytest

from pyspark.sql import functions as F

from churnlab.plans import reports
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("churn_rate_by_branch", reports.churn_rate_by_branch, reports.CHURN_RATE_BY_BRANCH_SQL),
    ("churn_rate_by_country", reports.churn_rate_by_country, reports.CHURN_RATE_BY_COUNTRY_SQL),
    ("monthly_exits", reports.monthly_exits, reports.MONTHLY_EXITS_SQL),
    ("late_records_report", reports.late_records_report, reports.LATE_RECORDS_REPORT_SQL),
    ("record_corrections", reports.record_corrections, reports.RECORD_CORRECTIONS_SQL),
    ("notes_by_churn", reports.notes_by_churn, reports.NOTES_BY_CHURN_SQL),
    ("duplicate_notes", reports.duplicate_notes, reports.DUPLICATE_NOTES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_result(data_dir, sql))


def test_approx_quartiles_within_rank_error(spark, odd_dir):
    got = {r["column"]: r for r in reports.approx_quartiles(spark, odd_dir).collect()}
    con = duckdb.connect()
    path = f"{odd_dir}/customer_records.parquet"
    for col, row in got.items():
        expr = f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"
        values = sorted(v for (v,) in con.execute(
            f"SELECT {expr} FROM read_parquet('{path}') WHERE {expr} IS NOT NULL").fetchall())
        n = len(values)
        assert row["count"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = max(0, int(p * n - 0.01 * n) - 1)
            hi = min(n - 1, int(p * n + 0.01 * n) + 1)
            assert values[lo] <= row[name] <= values[hi], (col, name)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    got = reports.approx_customers_by_branch(spark, odd_dir).toPandas()
    exact = duckdb_result(odd_dir, "SELECT branch_id, count(*) AS rows, count(DISTINCT customer_id) AS d "
                                   "FROM customer_records GROUP BY branch_id")
    merged = got.merge(exact, on="branch_id", how="outer", suffixes=("", "_x"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["rows"] == merged["rows_x"]).all()
    assert ((merged["customers"] - merged["d"]).abs() <= 0.05 * merged["d"]).all()
    assert (merged["customers"] <= merged["rows"]).all()


def test_branch_report_reads_only_its_columns(spark, small_dir):
    import re
    plan = reports.churn_rate_by_branch(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    snapshot_scan = [s for s in schemas if "churn" in s]
    assert snapshot_scan and all("surname" not in s and "salary" not in s for s in snapshot_scan)


def test_approx_quartiles_keep_a_column_without_values(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="empty-", dir=spark.conf.get("spark.checkpoint.dir"))
    records = spark.read.parquet(os.path.join(odd_dir, "customer_records.parquet"))
    records.withColumn("age", F.lit(None).cast("int")).write.parquet(f"{folder}/customer_records.parquet")
    got = {r["column"]: r for r in reports.approx_quartiles(spark, folder).collect()}
    assert got["age"]["count"] == 0 and got["age"]["median"] is None and got["salary"]["median"] > 0
