"""Retention views a churn team reads next to the model: churn by tenure and
products, each customer's history on the books, and how many customers a
probability threshold flags and with what precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null, ratio, ratio_or_zero
from churnlab.ml import churn as C
from churnlab.plans.models import churn_forest, split_rows
from churnlab.plans.snapshot import CURRENT_SNAPSHOT_SQL, snapshot
from churnlab.sources.tables import customer_records

THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]

CHURN_BY_TENURE_AND_PRODUCTS_SQL = f"""
WITH snap AS ({CURRENT_SNAPSHOT_SQL})
SELECT tenure_years, num_products, count(*) AS customers, count(churn) AS labelled,
       count(*) FILTER (WHERE churn = 1) AS churned,
       (count(*) FILTER (WHERE churn = 1)) / nullif(count(churn), 0) AS churn_rate
FROM snap GROUP BY tenure_years, num_products"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH m AS (
  SELECT customer_id, as_of, churn, CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, as_of ORDER BY loaded_at DESC) AS rn
        FROM customer_records) WHERE rn = 1)
SELECT customer_id, min(as_of) AS first_month, max(as_of) AS last_month, count(*) AS months,
       coalesce(bool_or(churn = 1), false) AS exited, arg_max_null(balance, as_of) AS last_balance
FROM m GROUP BY customer_id"""


def churn_by_tenure_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, labelled, churned and churn rate per tenure year and number
    of products held, over the current snapshot."""
    snap = snapshot(spark, data_dir, ["tenure_years", "num_products", "churn"])
    g = snap.groupBy("tenure_years", "num_products").agg(
        F.count(F.lit(1)).alias("customers"), F.count("churn").alias("labelled"),
        F.count_if(F.col("churn") == 1).alias("churned"))
    return g.withColumn("churn_rate", ratio(F.col("churned"), F.col("labelled")))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last snapshot month, months on the books, whether
    any month recorded the exit, and the balance of the last month; each month
    counts its latest delivery only."""
    records = customer_records(spark, data_dir)
    per_month = records.groupBy("customer_id", "as_of").agg(F.max(F.struct(
        "loaded_at", "churn", nan_to_null(F.col("balance")).alias("balance"))).alias("_l"))
    g = per_month.groupBy("customer_id").agg(
        F.min("as_of").alias("first_month"), F.max("as_of").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.coalesce(F.max(F.col("_l.churn") == 1), F.lit(False)).alias("exited"),
        F.max_by(F.col("_l.balance"), F.col("as_of")).alias("last_balance"))
    return g


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For thresholds 0.1 to 0.9: test customers flagged by the saved forest
    (probability above the threshold), their share, and the precision and
    recall of the flag for churn 1. One pass over the scored test rows."""
    split = split_rows(spark, data_dir)
    pred = C.predictions(churn_forest(spark, data_dir, split), split.where(F.col("split") == "test"))
    p, y = F.col("probability"), F.col(C.LABEL)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(y == 1).alias("pos")]
    for i, t in enumerate(THRESHOLDS):
        aggs += [F.count_if(p > t).alias(f"f{i}"), F.count_if((p > t) & (y == 1)).alias(f"tp{i}")]
    row = pred.agg(*aggs)
    return row.select(F.inline(F.array(*[F.struct(
        F.lit(t).alias("threshold"), F.col(f"f{i}").alias("flagged"),
        ratio_or_zero(F.col(f"f{i}"), F.col("n")).alias("flagged_share"),
        ratio_or_zero(F.col(f"tp{i}"), F.col(f"f{i}")).alias("precision"),
        ratio_or_zero(F.col(f"tp{i}"), F.col("pos")).alias("recall")) for i, t in enumerate(THRESHOLDS)])))


BRANCH_CHURN_TREND_SQL = """
WITH m AS (
  SELECT customer_id, as_of, churn, branch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, as_of ORDER BY loaded_at DESC) AS rn
        FROM customer_records) WHERE rn = 1),
g AS (SELECT as_of, branch_id, count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS exits,
             count(churn) AS labelled FROM m GROUP BY as_of, branch_id)
SELECT g.as_of, g.branch_id, b.branch_code, b.country, g.customers, g.exits,
       g.exits / nullif(g.labelled, 0) AS exit_rate
FROM g LEFT JOIN branches b ON g.branch_id = b.branch_id"""


def branch_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, exits and exit rate per snapshot month and home branch, each
    customer-month counting its latest delivery, with the branch code and
    country; customers without a branch form their own row per month."""
    from churnlab.sources.tables import branches
    records = customer_records(spark, data_dir)
    per_month = records.groupBy("customer_id", "as_of").agg(
        F.max(F.struct("loaded_at", "churn", "branch_id")).alias("_l"))
    g = per_month.groupBy("as_of", F.col("_l.branch_id").alias("branch_id")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_l.churn") == 1).alias("exits"),
        F.count(F.col("_l.churn")).alias("_labelled"))
    info = branches(spark, data_dir).select("branch_id", "branch_code", "country")
    out = g.join(info, "branch_id", "left")
    return out.select("as_of", "branch_id", "branch_code", "country", "customers", "exits",
                      ratio(F.col("exits"), F.col("_labelled")).alias("exit_rate"))


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest's churn probability over every customer-month (latest
    delivery of each), summarised per snapshot month: rows, mean probability,
    share predicted to leave, approximate quartiles, and the observed exit
    share among labelled rows. A drift of the mean away from the observed share
    shows the model ageing."""
    from churnlab.operators.snapshot import tidy_snapshot
    records = customer_records(spark, data_dir)
    value_cols = [c for c in C.INPUT]
    latest = records.groupBy("customer_id", "as_of").agg(
        F.max(F.struct("loaded_at", *value_cols)).alias("_l")).select(
        "customer_id", "as_of", *[F.col(f"_l.{c}").alias(c) for c in value_cols])
    scored = C.scores(churn_forest(spark, data_dir), tidy_snapshot(latest),
                      ["customer_id", "as_of", C.LABEL])
    q = F.percentile_approx("probability", [0.25, 0.5, 0.75], 10000)
    g = scored.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        (F.count_if(F.col("prediction") == 1) / F.count(F.lit(1))).alias("flagged_share"),
        q.alias("_q"), F.avg(F.col(C.LABEL).cast("double")).alias("observed_exit_share"))
    return g.select("as_of", "rows", "mean_probability", "flagged_share",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                    "observed_exit_share")
