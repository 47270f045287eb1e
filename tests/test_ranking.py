import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlab.functions.quantiles import exact_quantiles
from churnlab.functions.ranking import rank_within
from churnlab.operators.sampling import oversample, stratified_folds, train_test_split, undersample


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=120),
       parts=st.integers(1, 7))
def test_rank_within_is_exact(spark, values, parts):
    # One group gets about a third of the rows, as a skewed key would.
    rows = [(i, g, v) for i, (g, v) in enumerate(values)] + [(1000 + i, 9, i % 5) for i in range(len(values) // 2)]
    df = spark.createDataFrame(rows, "id long, g int, v int").repartition(parts)
    ranked, sizes = rank_within(df, ["v", "id"], ["g"], num_partitions=parts)
    got = ranked.select("id", "g", "rank", "group_size").toPandas().sort_values("id").reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).sort_values(["g", "v", "id"])
    pdf["rank"] = pdf.groupby("g").cumcount()
    pdf["group_size"] = pdf.groupby("g")["id"].transform("size")
    pdf = pdf.sort_values("id").reset_index(drop=True)
    assert got["rank"].tolist() == pdf["rank"].tolist()
    assert got["group_size"].tolist() == pdf["group_size"].tolist()
    assert dict(sizes.collect()) == pdf.groupby("g").size().to_dict()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.sampled_from([0.0, 0.0, 0.0, 2.5, -1.0]),
                                  st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60),
       parts=st.integers(1, 5))
def test_exact_quantiles_match_pandas(spark, values, parts):
    df = spark.createDataFrame([("c", v) for v in values], "column string, value double").repartition(parts)
    q = exact_quantiles(df, ["column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()
    s = pd.Series([v for v in values if v is not None], dtype=float)
    if s.empty:
        assert q == []
        return
    row = q[0]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert abs(row[name] - s.quantile(p)) <= 1e-9 * max(1.0, abs(s.quantile(p)))


def test_selection_ignores_partitioning_and_is_exact(spark):
    # Made-up keys and labels; one class holds most rows.
    rows = [(k, 1 if k % 7 == 0 else 0) for k in range(1, 701)]
    a = spark.createDataFrame(rows, "customer_id long, churn int").repartition(1)
    b = spark.createDataFrame(list(reversed(rows)), "customer_id long, churn int").repartition(6)
    sa = train_test_split(a, "customer_id").orderBy("customer_id").collect()
    sb = train_test_split(b, "customer_id").orderBy("customer_id").collect()
    assert sa == sb
    assert sum(r["split"] == "test" for r in sa) == 140
    other = train_test_split(a, "customer_id", seed=7).orderBy("customer_id").collect()
    assert other != sa
    folds = stratified_folds(b, "customer_id", "churn", 3).groupBy("churn", "fold").count().collect()
    by_class = {}
    for r in folds:
        by_class.setdefault(r["churn"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_class.values())
    under = undersample(b, "customer_id", "churn").groupBy("churn").count().collect()
    assert sorted(r["count"] for r in under) == [100, 100]
    over = oversample(b, "customer_id", "churn")
    counts = dict(over.groupBy("churn").count().collect())
    assert counts == {0: 600, 1: 600}
    copies = over.where(F.col("churn") == 1).groupBy("customer_id").count().collect()
    assert {r["count"] for r in copies} == {6}


def test_quantiles_of_infinite_frequent_and_widely_spread_values(spark):
    # Made-up columns: a value in half of the rows, infinite ends, powers of ten, and a group of null.
    inf = float("inf")
    columns = {"frequent": [7.0] * 500 + list(range(500)), "ends": [-inf, -inf, 1.0, 2.0, 3.0, 4.0, inf, inf],
               "wide": [10.0 ** i for i in range(-300, 300, 7)], None: [1.0, 2.0], "one": [3.0]}
    rows = [(c, float(v)) for c, values in columns.items() for v in values]
    got = exact_quantiles(spark.createDataFrame(rows, "column string, value double").repartition(5), ["column"], "value", {"a": 0.1, "b": 0.5, "c": 0.9})
    got = {r["column"]: r for r in got.collect()}
    assert set(got) == set(columns)
    for name, values in columns.items():
        values = sorted(map(float, values))
        assert got[name]["n"] == len(values)
        for q, p in (("a", 0.1), ("b", 0.5), ("c", 0.9)):
            at = p * (len(values) - 1)
            low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
            want = low if low == high or at == int(at) else low + (high - low) * (at - int(at))
            assert got[name][q] == want


def test_cuts_are_found_in_a_crowded_prefix(spark, monkeypatch):
    from churnlab.functions import selection
    monkeypatch.setattr(selection, "FEW", 2)
    monkeypatch.setattr(selection, "STEP", 1)
    rows = spark.range(3000).withColumnRenamed("id", "key").withColumn("cls", F.when(F.col("key") % 3 > 0, F.col("key") % 3))
    cuts = selection.hash_cuts(rows, "key", 5, lambda sizes: {c: [0, 1, n // 2, n] for c, n in sizes.items()}, "cls")
    assert set(cuts) == {None, 1, 2}
    hashed = rows.select("cls", selection.hash_of("key", 5).alias("hash"))
    for cls, found in cuts.items():
        own = hashed.where(F.col("cls").eqNullSafe(F.lit(cls)))
        assert [own.where(F.col("hash") < cut).count() for cut in found] == [0, 1, 500, 1000]


def test_splitting_needs_no_shuffle_of_the_rows(spark):
    rows = spark.range(100).withColumnRenamed("id", "customer_id").withColumn("churn", F.col("customer_id") % 2)
    for df in (train_test_split(rows, "customer_id"), stratified_folds(rows, "customer_id", "churn"), undersample(rows, "customer_id", "churn")):
        plan = df._jdf.queryExecution().toString()
        assert "Exchange" not in plan and "Sort" not in plan
