"""Business reports over customers, branches, deliveries and notes.

Large inputs are reduced by aggregation before any join, so joins only meet
tables bounded by the number of branches, months or customers. Grouped counts
use partial aggregation, which keeps a hot key (the head office, a customer
with many notes) from loading a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null, ratio


def _label_counts(churn: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("customers"), F.count(churn).alias("labelled"),
            F.count_if(churn == 1).alias("churned")]


def churn_rate_by_branch(snapshot: DataFrame, branches: DataFrame) -> DataFrame:
    """customers, labelled, churned and churn rate per home branch, with the
    branch code and country; customers without a branch form one row."""
    per_branch = snapshot.groupBy("branch_id").agg(*_label_counts(F.col("churn")))
    info = branches.select("branch_id", "branch_code", "country")
    out = per_branch.join(info, "branch_id", "left")
    return out.select("branch_id", "branch_code", "country", "customers", "labelled", "churned",
                      ratio(F.col("churned"), F.col("labelled")).alias("churn_rate"))


def churn_rate_by_country(snapshot: DataFrame, branches: DataFrame) -> DataFrame:
    """Churn rate and mean balance per country of the home branch."""
    per_branch = snapshot.groupBy("branch_id").agg(
        *_label_counts(F.col("churn")), F.sum("balance").alias("_bsum"),
        F.count("balance").alias("_bn"))
    info = branches.select("branch_id", "country")
    per_country = per_branch.join(info, "branch_id", "left").groupBy("country").agg(
        F.sum("customers").alias("customers"), F.sum("labelled").alias("labelled"),
        F.sum("churned").alias("churned"), F.sum("_bsum").alias("_bsum"),
        F.sum("_bn").alias("_bn"))
    return per_country.select(
        "country", "customers", "labelled", "churned",
        ratio(F.col("churned"), F.col("labelled")).alias("churn_rate"),
        ratio(F.col("_bsum"), F.col("_bn")).alias("mean_balance"))


def latest_per_month(records: DataFrame) -> DataFrame:
    """One row per customer and month: the latest delivery's churn value."""
    return records.groupBy("customer_id", "as_of").agg(
        F.max(F.struct("loaded_at", "churn")).alias("_l")).select(
        "customer_id", "as_of", F.col("_l.loaded_at").alias("loaded_at"),
        F.col("_l.churn").alias("churn"))


def month_counts(customer_months: DataFrame) -> DataFrame:
    """customers, exits, unknown and exit rate per month from one row per
    customer and month."""
    counts = customer_months.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("exits"),
        F.count_if(F.col("churn").isNull()).alias("unknown"))
    return counts.withColumn("exit_rate", ratio(F.col("exits"), F.col("customers") - F.col("unknown")))


def monthly_exits(records: DataFrame) -> DataFrame:
    return month_counts(latest_per_month(records))


def delay_days(as_of: Column, loaded_at: Column) -> Column:
    """Days from midnight UTC after the snapshot month-end to the delivery,
    fractional; independent of the session time zone."""
    start_us = F.unix_date(F.date_add(as_of, 1)).cast("long") * F.lit(86_400_000_000)
    return (F.unix_micros(loaded_at) - start_us) / F.lit(86_400_000_000.0)


def late_records(records: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Rows, late rows and the longest delay per snapshot month."""
    d = delay_days(F.col("as_of"), F.col("loaded_at"))
    return records.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(d > late_after_days).alias("late"),
        F.max(d).alias("max_delay_days"))


def record_corrections(records: DataFrame) -> DataFrame:
    """Customer-months delivered in several distinct versions, with whether
    balance or credit score changed between the first and the last."""
    distinct = records.distinct()
    vals = F.struct(nan_to_null(F.col("balance")).alias("b"), F.col("credit_score").alias("s"))
    g = distinct.groupBy("customer_id", "as_of").agg(
        F.count(F.lit(1)).alias("versions"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(vals, F.col("loaded_at")).alias("_first"),
        F.max_by(vals, F.col("loaded_at")).alias("_last"))
    return g.where(F.col("versions") >= 2).select(
        "customer_id", "as_of", "versions", "first_loaded_at", "last_loaded_at",
        (~F.col("_first.b").eqNullSafe(F.col("_last.b"))).alias("balance_changed"),
        (~F.col("_first.s").eqNullSafe(F.col("_last.s"))).alias("score_changed"))


def approx_distinct_by(df: DataFrame, group: str, key: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct keys per group (never above rows)."""
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                              F.approx_count_distinct(key, rsd).alias("_est"))
    return g.select(group, "rows", F.least(F.col("_est"), F.col("rows")).alias("customers"))


def notes_by_label(snapshot: DataFrame, notes: DataFrame) -> DataFrame:
    """Snapshot customers, those with notes, and their notes per churn group."""
    per_customer = notes.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = snapshot.select("customer_id", "churn").join(per_customer, "customer_id", "left")
    g = joined.groupBy("churn").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_n").alias("with_notes"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("notes"))
    return g.withColumn("notes_per_customer", F.col("notes") / F.col("customers"))


def duplicate_texts(notes: DataFrame) -> DataFrame:
    """Texts found in two or more notes, with counts and the first occurrence."""
    texts = notes.where(F.col("text").isNotNull() & (F.col("text") != ""))
    g = texts.groupBy("text").agg(
        F.count(F.lit(1)).alias("notes"), F.count_distinct("customer_id").alias("customers"),
        F.min("note_id").alias("first_note_id"), F.min("created_at").alias("first_created_at"))
    return g.where(F.col("notes") >= 2)
