import pytest

from churnlab.plans import profiles, snapshot
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("customer_snapshot_upsert", snapshot.snapshot, snapshot.CURRENT_SNAPSHOT_SQL),
    ("head_rows", profiles.head_rows, profiles.HEAD_ROWS_SQL),
    ("churn_profile", profiles.churn_profile, profiles.CHURN_PROFILE_SQL),
    ("describe_records", profiles.describe_records, profiles.DESCRIBE_RECORDS_SQL),
    ("describe_by_churn", profiles.describe_by_churn, profiles.DESCRIBE_BY_CHURN_SQL),
    ("describe_categorical", profiles.describe_categorical, profiles.DESCRIBE_CATEGORICAL_SQL),
    ("null_mask", profiles.null_mask, profiles.NULL_MASK_SQL),
    ("null_counts", profiles.null_counts, profiles.NULL_COUNTS_SQL),
    ("column_means", profiles.column_means, profiles.COLUMN_MEANS_SQL),
    ("table_info", profiles.table_info, profiles.TABLE_INFO_SQL),
    ("duplicate_count", profiles.duplicate_count, profiles.DUPLICATE_COUNT_SQL),
    ("missing_patterns", profiles.missing_patterns, profiles.MISSING_PATTERNS_SQL),
    ("unique_counts", profiles.unique_counts, profiles.UNIQUE_COUNTS_SQL),
    ("value_counts", profiles.value_counts, profiles.VALUE_COUNTS_SQL),
    ("histogram", profiles.histogram, profiles.HISTOGRAM_SQL),
    ("crosstab_gender_churn", profiles.crosstab_gender_churn, profiles.CROSSTAB_GENDER_CHURN_SQL),
    ("correlations", profiles.correlations, profiles.CORRELATIONS_SQL),
    ("pair_grid_by_churn", profiles.pair_grid_by_churn, profiles.PAIR_GRID_BY_CHURN_SQL),
    ("class_density", profiles.class_density, profiles.CLASS_DENSITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_result(data_dir, sql))


def test_upsert_job_writes_and_is_idempotent(spark, small_dir):
    first = snapshot.customer_snapshot_upsert(spark, small_dir)
    expected = duckdb_result(small_dir, snapshot.CURRENT_SNAPSHOT_SQL)
    assert_same(first, expected)
    again = snapshot.customer_snapshot_upsert(spark, small_dir)
    assert_same(again, expected)


def test_stored_snapshot_follows_its_input(spark, odd_dir):
    import os
    import tempfile
    from pyspark.sql import functions as F
    from churnlab.sources.materialized import fingerprint
    folder = tempfile.mkdtemp(prefix="records-", dir=spark.conf.get("spark.checkpoint.dir"))
    path = os.path.join(folder, "customer_records.parquet")
    records = spark.read.parquet(os.path.join(odd_dir, "customer_records.parquet"))
    records.write.parquet(path)
    before = fingerprint(spark, path)
    first = snapshot.snapshot(spark, folder)
    n = first.count()
    assert snapshot.snapshot(spark, folder).count() == n and fingerprint(spark, path) == before
    # A made-up delivery for a customer number the data does not use.
    extra = records.limit(1).withColumn("customer_id", F.lit(1).cast("long")).withColumn("churn", F.lit(0))
    extra.write.mode("append").parquet(path)
    assert fingerprint(spark, path) != before
    after = snapshot.snapshot(spark, folder)
    assert after.count() == n + 1
    assert after.where(F.col("customer_id") == 1).count() == 1


def test_upsert_in_any_batches_order_or_twice(spark, odd_dir):
    import os
    from pyspark.sql import functions as F
    from churnlab.operators.snapshot import current_snapshot, upsert_snapshot
    records = spark.read.parquet(os.path.join(odd_dir, "customer_records.parquet"))
    batches = [records.where(F.abs(F.xxhash64("customer_id", "loaded_at")) % 3 == i) for i in range(3)]
    table = current_snapshot(batches[2])
    for b in (batches[0], batches[2], batches[1], batches[0]):
        table = upsert_snapshot(table, b).checkpoint()
    assert_same(table, duckdb_result(odd_dir, snapshot.CURRENT_SNAPSHOT_SQL))


def test_density_equals_the_direct_sum_far_from_all_values(spark):
    import numpy as np
    from churnlab.operators.profiling import class_density
    rng = np.random.default_rng(4)
    # Made-up values: two clusters of one class with nothing between them, and one wide class.
    values = {0: np.r_[rng.normal(0, 1, 3000), rng.normal(100, 1, 4)], 1: rng.normal(40, 30, 50)}
    df = spark.createDataFrame([(c, float(v)) for c, vs in values.items() for v in vs], "churn int, v double")
    every = np.concatenate(list(values.values()))
    grid = np.linspace(every.min(), every.max(), 200)
    for r in class_density(df, ["v"], "churn").collect():
        v = values[r["churn"]]
        h = v.std(ddof=1) * len(v) ** -0.2
        want = np.exp(-0.5 * ((grid[r["point"]] - v) / h) ** 2).sum() / (len(every) * h * np.sqrt(2 * np.pi))
        assert np.isclose(r["density"], want, rtol=1e-8, atol=1e-300), (r, want)


def test_correlations_with_large_means_missing_and_constant_values(spark):
    import numpy as np
    from churnlab.operators.profiling import correlations
    rng = np.random.default_rng(9)
    x = rng.integers(-50, 50, 400)
    # Made-up columns; exact in binary, with means a billion times their deviation.
    cols = {"a": 2.0 ** 33 + x / 64, "b": -2.0 ** 33 + (x + rng.integers(-20, 20, 400)) / 64, "c": np.full(400, 0.1), "d": np.where(x > 0, x, np.nan)}
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*cols.values())]
    got = {(r["x"], r["y"]): r for r in correlations(spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(7), list(cols)).collect()}
    for (i, j), r in got.items():
        both = ~np.isnan(cols[i]) & ~np.isnan(cols[j])
        assert r["n"] == both.sum()
        if "c" in (i, j):
            assert r["r"] is None
        else:
            one, two = ((cols[k] - np.nanmin(cols[k]))[both] for k in (i, j))
            assert abs(r["r"] - np.corrcoef(one, two)[0, 1]) < 1e-9
