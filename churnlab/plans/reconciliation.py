"""Comparison of the CRM export with the customer records of the same month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null, trim_lower
from churnlab.operators.snapshot import latest_rows
from churnlab.plans.extract import EXTRACT_CSV_INGEST_SQL, extract_csv_ingest
from churnlab.plans.history import month_number
from churnlab.session import output_path
from churnlab.sources.tables import branches, customer_records
from churnlab.sources.versioned import publish

# Each field of the export and its counterpart in the customer records.
TEXTS = {"last_name": "surname", "sex": "gender", "country": "country"}
NUMBERS = {"age": "age", "score": "credit_score", "tenure": "tenure_years", "balance": "balance", "products": "num_products",
           "card": "has_card", "active": "is_active", "salary": "salary", "exited": "churn"}
OUTCOMES = ["equal", "different", "only_crm", "only_core", "neither"]


def _pair_sql(field: str, core: str) -> str:
    trimmed = lambda x: rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
    if field in NUMBERS:
        a, b = f"CAST(e.{field} AS DOUBLE)", f"nullif(CAST(r.{core} AS DOUBLE), 'nan'::DOUBLE)"
    else:
        a, b = trimmed(f"e.{field}"), trimmed(f"r.{core}")
    if field == "sex":
        a, b = f"lower({a})", f"lower({b})"
    return (f"SELECT '{field}' AS field, count(*) FILTER (WHERE {a} = {b}) AS equal, count(*) FILTER (WHERE {a} <> {b}) AS different, "
            f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NULL) AS only_crm, count(*) FILTER (WHERE {a} IS NULL AND {b} IS NOT NULL) AS only_core, "
            f"count(*) FILTER (WHERE {a} IS NULL AND {b} IS NULL) AS neither FROM e JOIN r ON e.cust_no = r.customer_id AND e.file_month = r.file_month")


CRM_RECONCILIATION_SQL = f"""
WITH e AS (SELECT *, regexp_extract(file_name, 'crm_export_([0-9]{{6}})_', 1) AS file_month FROM ({EXTRACT_CSV_INGEST_SQL})),
r AS (SELECT c.*, b.country, strftime(as_of, '%Y%m') AS file_month
      FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, as_of ORDER BY loaded_at DESC) AS rn FROM customer_records) c
      LEFT JOIN branches b USING (branch_id) WHERE rn = 1)
""" + "\nUNION ALL ".join(_pair_sql(f, c) for f, c in (TEXTS | NUMBERS).items())


def _values(lines: DataFrame, field: str) -> tuple[Column, Column, Column]:
    """A field's value in the export and in the records, and whether they agree."""
    ours = F.col(f"core.{(TEXTS | NUMBERS)[field]}")
    theirs = F.col(f"crm.{field}") if field in lines.select("crm.*").columns else F.lit(None).cast("string")
    if field in NUMBERS:
        ours = nan_to_null(ours) if field in ("balance", "salary") else ours
        kind = dict(lines.select("crm.*").dtypes).get(field, "string")
        # A column with other text among its numbers was read as text.
        number = theirs.try_cast("double") if kind == "string" else theirs.cast("int") if kind == "boolean" else theirs
        return theirs, ours, number == ours
    tidy = trim_lower if field == "sex" else lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    theirs = theirs.cast("string")
    return theirs, ours, tidy(theirs) == tidy(ours)


def crm_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of twelve fields, on how many export lines it agrees with the
    customer's record of the file's month.

    Writes two tables: every disagreement with its line and both values, and
    the lines without such a record."""
    export = extract_csv_ingest(spark, data_dir)
    month = F.regexp_extract("file_name", r"crm_export_(\d{6})_", 1).try_cast("int")
    crm = export.select(F.struct("*").alias("crm"), F.when(F.col("cust_no").try_cast("double") % 1 == 0, F.col("cust_no").try_cast("long")).alias("customer_id"),
                        (F.floor(month / 100) * 12 + month % 100).alias("month"))
    records = customer_records(spark, data_dir).select("customer_id", "as_of", "loaded_at", "branch_id",
                                                       "surname", "gender", *NUMBERS.values())
    core = (latest_rows(records, ["customer_id", "as_of"], ["loaded_at"])
            .join(branches(spark, data_dir).select("branch_id", "country"), "branch_id", "left")
            .select("customer_id", month_number(F.col("as_of")).alias("month"), F.struct("surname", "gender", "country", *NUMBERS.values()).alias("core")))
    lines = crm.join(core, ["customer_id", "month"], "left").checkpoint()
    out = output_path(spark, data_dir, "crm_reconciliation")
    publish(lines.where("core IS NULL").select("crm.file_name", "crm.line_no", "crm.cust_no"), f"{out}/unmatched")

    matched = lines.where("core IS NOT NULL")
    fields = []
    for field in TEXTS | NUMBERS:
        theirs, ours, same = _values(lines, field)
        outcome = (F.when(theirs.isNull() & ours.isNull(), "neither").when(ours.isNull(), "only_crm").when(theirs.isNull(), "only_core")
                   .when(same, "equal").otherwise("different"))
        fields.append((field, theirs.cast("string"), ours.cast("string"), outcome))
    compared = matched.select("crm.file_name", "crm.line_no", F.inline(F.array(*(
        F.struct(F.lit(f).alias("field"), a.alias("crm_value"), b.alias("core_value"), o.alias("outcome")) for f, a, b, o in fields))))
    publish(compared.where(~F.col("outcome").isin("equal", "neither")), f"{out}/differences")
    counts = matched.agg(*(F.count_if(o == kind).alias(f"{f}_{kind}") for f, _, _, o in fields for kind in OUTCOMES))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(f).alias("field"), *(F.col(f"{f}_{kind}").alias(kind) for kind in OUTCOMES)) for f, *_ in fields))))
