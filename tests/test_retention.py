import pytest

from churnlab.plans import retention as R
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("churn_by_tenure_and_products", R.churn_by_tenure_and_products, R.CHURN_BY_TENURE_AND_PRODUCTS_SQL),
    ("customer_lifetime_summary", R.customer_lifetime_summary, R.CUSTOMER_LIFETIME_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_result(data_dir, sql))


def test_threshold_report_is_monotone(spark, odd_dir):
    rows = R.threshold_report(spark, odd_dir).orderBy("threshold").collect()
    assert [r["threshold"] for r in rows] == R.THRESHOLDS
    flagged = [r["flagged"] for r in rows]
    recall = [r["recall"] for r in rows]
    assert flagged == sorted(flagged, reverse=True)
    assert recall == sorted(recall, reverse=True)
    assert all(0 <= r["precision"] <= 1 for r in rows)


def test_branch_churn_trend_matches_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(R.branch_churn_trend(spark, d), duckdb_result(d, R.BRANCH_CHURN_TREND_SQL))


def test_score_drift_covers_every_customer_month(spark, odd_dir):
    from churnlab.plans import reports
    drift = R.score_drift_by_month(spark, odd_dir).toPandas().sort_values("as_of")
    months = duckdb_result(odd_dir, reports.MONTHLY_EXITS_SQL).sort_values("as_of")
    assert drift["rows"].tolist() == months["customers"].tolist()
    assert drift.mean_probability.between(0, 1).all() and drift.flagged_share.between(0, 1).all()
    assert (drift.q1 <= drift["median"]).all() and (drift["median"] <= drift.q3).all()
