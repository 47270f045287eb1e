"""Profiles of the customer data: previews, missing values, distributions,
categorical summaries, correlations and the tables behind a pair plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import profiling as P
from churnlab.plans.columns import CONTINUOUS, NUMERIC_FEATURES, PROFILED
from churnlab.plans.snapshot import CURRENT_SNAPSHOT_SQL, snapshot
from churnlab.session import output_path
from churnlab.sources.tables import RECORD_COLUMNS, customer_records
from churnlab.sources.versioned import publish

_SNAP = f"WITH snap AS ({CURRENT_SNAPSHOT_SQL})\n"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _describe_sql(source: str, cols: list[str], nan_cols: tuple = ()) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in nan_cols else c
        v = f"CAST({v} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({v}) AS missing, "
            f"count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, "
            f"quantile_cont({v}, 0.75) AS q3, max({v}) AS max FROM {source}")
    return _union(parts)


# One row per profiled column of the current snapshot.
CHURN_PROFILE_SQL = _SNAP + _describe_sql("snap", PROFILED)

# Summary of every numeric column over all delivered records, NaN as missing.
DESCRIBE_RECORDS_SQL = (
    "SELECT \"column\", count, mean, std, min, q1, median, q3, max FROM (\n"
    + _describe_sql("customer_records", PROFILED, nan_cols=("balance", "salary")) + ")")

DESCRIBE_BY_CHURN_SQL = _SNAP + _union([
    f"SELECT churn, '{c}' AS \"column\", count(*) AS rows, count({c}) AS count, "
    f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM snap GROUP BY churn" for c in NUMERIC_FEATURES])

DESCRIBE_CATEGORICAL_SQL = _SNAP + _union([
    f"SELECT '{c}' AS \"column\", "
    f"(SELECT count({c}) FROM snap) AS count, "
    f"(SELECT count(DISTINCT {c}) FROM snap) AS \"unique\", "
    f"(SELECT {c} FROM snap WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
    f"(SELECT count(*) FROM snap WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"
    for c in ["source", "surname", "gender"]])

_MASKED = [c for c in RECORD_COLUMNS if c not in ("customer_id", "as_of", "loaded_at", "source")]

NULL_MASK_SQL = _SNAP + "SELECT customer_id, " + ", ".join(
    f"({c} IS NULL{' OR isnan(' + c + ')' if c in ('balance', 'salary') else ''}) AS {c}_missing"
    for c in _MASKED) + " FROM snap"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in ("balance", "salary") else f"({c} IS NULL)"


NULL_COUNTS_SQL = _union([
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, "
    f"count(*) AS rows FROM customer_records" for c in RECORD_COLUMNS])

COLUMN_MEANS_SQL = _SNAP + _union([
    f"SELECT '{c}' AS \"column\", avg(CAST({c} AS DOUBLE)) AS mean FROM snap" for c in PROFILED])

_TYPES = {"customer_id": "bigint", "as_of": "date", "loaded_at": "timestamp", "source": "string",
          "surname": "string", "gender": "string", "age": "int", "credit_score": "int",
          "branch_id": "bigint", "tenure_years": "int", "balance": "double", "num_products": "int",
          "has_card": "int", "is_active": "int", "salary": "double", "churn": "int"}

TABLE_INFO_SQL = _union([
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", '{_TYPES[c]}' AS type, "
    f"count({c}) AS non_null, count(*) AS rows FROM customer_records"
    for i, c in enumerate(RECORD_COLUMNS)])

DUPLICATE_COUNT_SQL = (
    "SELECT 'all' AS columns, count(*) FILTER (WHERE n > 1) AS groups, "
    "CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus FROM (SELECT count(*) AS n FROM customer_records "
    "GROUP BY ALL_COLS)\nUNION ALL\n"
    "SELECT 'customer_id,as_of', count(*) FILTER (WHERE n > 1), CAST(coalesce(sum(n - 1), 0) AS BIGINT) "
    "FROM (SELECT count(*) AS n FROM customer_records GROUP BY customer_id, as_of)"
).replace("ALL_COLS", ", ".join(RECORD_COLUMNS))

MISSING_PATTERNS_SQL = (
    "SELECT pattern, missing_columns, count(*) AS rows FROM (SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN {_missing_sql(c)} THEN '{c}' END" for c in RECORD_COLUMNS)
    + ") AS pattern, " + " + ".join(f"CAST({_missing_sql(c)} AS INT)" for c in RECORD_COLUMNS)
    + " AS missing_columns FROM customer_records) GROUP BY pattern, missing_columns")

UNIQUE_COUNTS_SQL = _SNAP + _union([
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS \"distinct\" FROM snap" for c in RECORD_COLUMNS])

_VALUE_COLS = ["gender", "num_products", "has_card", "is_active", "churn"]
VALUE_COUNTS_SQL = _SNAP + "SELECT \"column\", value, n, n / sum(n) OVER (PARTITION BY \"column\") AS share FROM (" + _union([
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS n FROM snap GROUP BY {c}"
    for c in _VALUE_COLS]) + ")"

HISTOGRAM_SQL = _SNAP + _union([
    f"""SELECT '{c}' AS "column", b.bin, r.a + b.bin * r.w AS lower, r.a + (b.bin + 1) * r.w AS upper,
       (SELECT count(*) FROM snap WHERE {c} IS NOT NULL AND
          (CASE WHEN r.a = r.z THEN 0 ELSE least(floor(({c} - r.a) / r.w), 9) END) = b.bin) AS n
    FROM (SELECT CAST(min({c}) AS DOUBLE) AS a, CAST(max({c}) AS DOUBLE) AS z,
                 (CAST(max({c}) AS DOUBLE) - CAST(min({c}) AS DOUBLE)) / 10 AS w FROM snap) r,
         (SELECT range AS bin FROM range(10)) b
    WHERE r.a IS NOT NULL""" for c in CONTINUOUS])

CROSSTAB_GENDER_CHURN_SQL = _SNAP + """
SELECT gender, churn, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share
FROM snap GROUP BY gender, churn"""


def _corr_sql() -> str:
    parts = []
    for i, x in enumerate(PROFILED):
        for y in PROFILED[i + 1:]:
            px = f"CASE WHEN {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END"
            py = f"CASE WHEN {x} IS NOT NULL THEN CAST({y} AS DOUBLE) END"
            r = (f"covar_samp({px}, {py}) / nullif(stddev_samp({px}) * stddev_samp({py}), 0)")
            parts.append(
                f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
                f"THEN greatest(-1.0, least(1.0, {r})) END AS r FROM snap")
    return _union(parts)


CORRELATIONS_SQL = _SNAP + _corr_sql()


def _pair_grid_sql() -> str:
    bins = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN r.a_{c} = r.b_{c} THEN 0 "
        f"ELSE CAST(least(floor(20.0 * ({c} - r.a_{c}) / (r.b_{c} - r.a_{c})), 19) AS INT) END AS bin_{c}"
        for c in CONTINUOUS)
    ranges = ", ".join(f"CAST(min({c}) AS DOUBLE) AS a_{c}, CAST(max({c}) AS DOUBLE) AS b_{c}"
                       for c in CONTINUOUS)
    parts = []
    for i, x in enumerate(CONTINUOUS):
        for y in CONTINUOUS[i + 1:]:
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, churn, bin_{x} AS x_bin, bin_{y} AS y_bin, "
                         f"count(*) AS n FROM binned WHERE bin_{x} IS NOT NULL AND bin_{y} IS NOT NULL "
                         f"GROUP BY churn, bin_{x}, bin_{y}")
    return (_SNAP + f", lab AS (SELECT * FROM snap WHERE churn IS NOT NULL), "
            f"r AS (SELECT {ranges} FROM lab), binned AS (SELECT churn, {bins} FROM lab, r)\n"
            + _union(parts))


PAIR_GRID_BY_CHURN_SQL = _pair_grid_sql()


def _class_density_sql() -> str:
    parts = []
    for c in CONTINUOUS:
        parts.append(f"""SELECT '{c}' AS "column", s.churn, g.point,
       CASE WHEN g.point = 199 THEN o.b ELSE o.a + g.point * ((o.b - o.a) / 199) END AS x,
       (SELECT sum(exp(-0.5 * power(((CASE WHEN g.point = 199 THEN o.b ELSE o.a + g.point * ((o.b - o.a) / 199) END)
                                    - CAST(v.{c} AS DOUBLE)) / s.h, 2)))
          FROM lab v WHERE v.churn = s.churn AND v.{c} IS NOT NULL)
         / (o.n * s.h * sqrt(2 * pi())) AS density
FROM (SELECT count({c}) AS n, CAST(min({c}) AS DOUBLE) AS a, CAST(max({c}) AS DOUBLE) AS b FROM lab) o,
     (SELECT churn, stddev_samp(CAST({c} AS DOUBLE)) * power(count({c}), -0.2) AS h FROM lab
      GROUP BY churn HAVING count({c}) >= 2 AND stddev_samp(CAST({c} AS DOUBLE)) > 0) s,
     (SELECT range AS point FROM range(200)) g""")
    return _SNAP + ", lab AS (SELECT * FROM snap WHERE churn IS NOT NULL)\n" + _union(parts)


CLASS_DENSITY_SQL = _class_density_sql()

HEAD_ROWS_SQL = _SNAP + "SELECT * FROM snap ORDER BY customer_id LIMIT 5"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five customers of the current snapshot by customer_id."""
    return P.head(snapshot(spark, data_dir), "customer_id", 5)


def churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the current snapshot: missing count and exact distribution
    statistics of each numeric column. Also writes, below the shared storage
    folder, the five-row preview, the missing counts of every column, and the
    pair-grid and class-density tables that a pair plot is drawn from."""
    snap = snapshot(spark, data_dir)
    out = output_path(spark, data_dir, "churn_profile")
    publish(P.head(snap, "customer_id", 5), f"{out}/preview")
    publish(P.null_counts(snap), f"{out}/missing")
    labelled = snap.where(F.col("churn").isNotNull())
    publish(P.pair_grid(labelled, CONTINUOUS, "churn"), f"{out}/pair_grid")
    publish(P.class_density(labelled, CONTINUOUS, "churn"), f"{out}/class_density")
    return P.describe(snap, PROFILED)


def describe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of every numeric column over all delivered records, as received."""
    d = P.describe(customer_records(spark, data_dir), PROFILED)
    return d.select("column", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def describe_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric feature's distribution for churned, retained and unlabelled customers."""
    d = P.describe(snapshot(spark, data_dir, NUMERIC_FEATURES + ["churn"]), NUMERIC_FEATURES, by=["churn"],
                   quantiles={"median": 0.5})
    return d.select("churn", "column", "rows", "count", "mean", "std", "min", "median", "max")


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, unique, top and freq of the text columns of the snapshot."""
    cols = ["source", "surname", "gender"]
    return P.describe_categorical(snapshot(spark, data_dir, cols), cols)


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which snapshot fields are missing, per customer."""
    return P.null_mask(snapshot(spark, data_dir, _MASKED), "customer_id", _MASKED)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the delivered records."""
    return P.null_counts(customer_records(spark, data_dir))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric column of the snapshot, skipping missing values."""
    return P.column_means(snapshot(spark, data_dir, PROFILED), PROFILED)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each column of the delivered records."""
    return P.table_info(customer_records(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated records, and extra records for the same customer and month."""
    records = customer_records(spark, data_dir)
    return P.duplicate_count(records, {"all": records.columns,
                                       "customer_id,as_of": ["customer_id", "as_of"]})


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records per combination of missing columns."""
    return P.missing_patterns(customer_records(spark, data_dir))


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per snapshot column."""
    return P.unique_counts(snapshot(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each value of the categorical snapshot columns."""
    return P.value_counts(snapshot(spark, data_dir, _VALUE_COLS), _VALUE_COLS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-width histograms of the continuous snapshot features."""
    return P.histogram(snapshot(spark, data_dir, CONTINUOUS), CONTINUOUS, 10)


def crosstab_gender_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by gender and churn, with the churn share within each gender."""
    return P.crosstab(snapshot(spark, data_dir, ["gender", "churn"]), "gender", "churn")


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric snapshot columns."""
    return P.correlations(snapshot(spark, data_dir, PROFILED), PROFILED)


def pair_grid_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 joint counts of every pair of continuous features, per churn class."""
    snap = snapshot(spark, data_dir, CONTINUOUS + ["churn"]).where(F.col("churn").isNotNull())
    return P.pair_grid(snap, CONTINUOUS, "churn", 20)


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each continuous feature per churn class on 200 points."""
    return P.class_density(snapshot(spark, data_dir, CONTINUOUS + ["churn"]), CONTINUOUS, "churn", 200)

