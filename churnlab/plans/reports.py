"""Reports on churn by branch and country, monthly exits, delivery quality and
contact notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null
from churnlab.operators import reports as R
from churnlab.plans.columns import PROFILED
from churnlab.plans.snapshot import CURRENT_SNAPSHOT_SQL, snapshot
from churnlab.sources.tables import branches, contact_notes, customer_records

_SNAP = f"WITH snap AS ({CURRENT_SNAPSHOT_SQL})\n"

CHURN_RATE_BY_BRANCH_SQL = _SNAP + """
SELECT s.branch_id, b.branch_code, b.country, s.customers, s.labelled, s.churned,
       s.churned / nullif(s.labelled, 0) AS churn_rate
FROM (SELECT branch_id, count(*) AS customers, count(churn) AS labelled,
             count(*) FILTER (WHERE churn = 1) AS churned FROM snap GROUP BY branch_id) s
LEFT JOIN branches b ON s.branch_id = b.branch_id"""

CHURN_RATE_BY_COUNTRY_SQL = _SNAP + """
SELECT b.country, count(*) AS customers, count(churn) AS labelled,
       count(*) FILTER (WHERE churn = 1) AS churned,
       (count(*) FILTER (WHERE churn = 1)) / nullif(count(churn), 0) AS churn_rate,
       avg(balance) AS mean_balance
FROM snap s LEFT JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.country"""

MONTHLY_EXITS_SQL = """
SELECT as_of, count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS exits,
       count(*) FILTER (WHERE churn IS NULL) AS unknown,
       (count(*) FILTER (WHERE churn = 1)) / nullif(count(*) - count(*) FILTER (WHERE churn IS NULL), 0) AS exit_rate
FROM (SELECT customer_id, as_of, churn, row_number() OVER (
        PARTITION BY customer_id, as_of ORDER BY loaded_at DESC) AS rn FROM customer_records)
WHERE rn = 1 GROUP BY as_of"""

LATE_RECORDS_REPORT_SQL = """
SELECT as_of, count(*) AS rows, count(*) FILTER (WHERE d > 7) AS late, max(d) AS max_delay_days
FROM (SELECT as_of, (epoch_us(loaded_at) - epoch_us(CAST(as_of + INTERVAL 1 DAY AS TIMESTAMP))) / 86400000000.0 AS d
      FROM customer_records)
GROUP BY as_of"""

RECORD_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_records),
v AS (SELECT customer_id, as_of, loaded_at,
             CASE WHEN isnan(balance) THEN NULL ELSE balance END AS b, credit_score AS s,
             row_number() OVER (PARTITION BY customer_id, as_of ORDER BY loaded_at) AS first_rn,
             row_number() OVER (PARTITION BY customer_id, as_of ORDER BY loaded_at DESC) AS last_rn,
             count(*) OVER (PARTITION BY customer_id, as_of) AS versions
      FROM d)
SELECT f.customer_id, f.as_of, f.versions, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       f.b IS DISTINCT FROM l.b AS balance_changed, f.s IS DISTINCT FROM l.s AS score_changed
FROM v f JOIN v l ON f.customer_id = l.customer_id AND f.as_of = l.as_of AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.versions >= 2"""

NOTES_BY_CHURN_SQL = _SNAP + """
SELECT s.churn, count(*) AS customers, count(n.n) AS with_notes,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS notes, coalesce(sum(n.n), 0) / count(*) AS notes_per_customer
FROM snap s LEFT JOIN (SELECT customer_id, count(*) AS n FROM contact_notes GROUP BY customer_id) n
  ON s.customer_id = n.customer_id
GROUP BY s.churn"""

DUPLICATE_NOTES_SQL = """
SELECT text, count(*) AS notes, count(DISTINCT customer_id) AS customers,
       min(note_id) AS first_note_id, min(created_at) AS first_created_at
FROM contact_notes WHERE text IS NOT NULL AND text <> ''
GROUP BY text HAVING count(*) >= 2"""


def churn_rate_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of current customers per home branch, with branch details."""
    return R.churn_rate_by_branch(snapshot(spark, data_dir, ["branch_id", "churn"]), branches(spark, data_dir))


def churn_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and mean balance of current customers per branch country."""
    return R.churn_rate_by_country(snapshot(spark, data_dir, ["branch_id", "churn", "balance"]),
                                   branches(spark, data_dir))


def monthly_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers on the books and customers leaving, per snapshot month."""
    return R.monthly_exits(customer_records(spark, data_dir))


def late_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than seven days after their month, per month."""
    return R.late_records(customer_records(spark, data_dir))


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-months delivered in more than one version, and what changed."""
    return R.record_corrections(customer_records(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric columns of all records, in one pass."""
    records = customer_records(spark, data_dir)
    vals = {c: (nan_to_null(F.col(c)) if c in ("balance", "salary") else F.col(c)).cast("double")
            for c in PROFILED}
    row = lambda c, v: F.struct(F.lit(c).alias("column"), F.count(v).alias("count"), F.percentile_approx(v, [0.25, 0.5, 0.75], 10000).alias("q"))
    found = records.agg(F.array(*[row(c, v) for c, v in vals.items()]).alias("rows")).select(F.inline("rows"))
    return found.select("column", "count", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])


def approx_customers_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct customers per branch over all records."""
    return R.approx_distinct_by(customer_records(spark, data_dir), "branch_id", "customer_id")


def notes_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact volume of current customers by churn status."""
    return R.notes_by_label(snapshot(spark, data_dir, ["churn"]), contact_notes(spark, data_dir))


def duplicate_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note texts pasted into more than one contact note."""
    return R.duplicate_texts(contact_notes(spark, data_dir))
