"""Feature preparation jobs over the current snapshot: imputation, encoding,
outliers, skew, scaling, the model table, splits and folds, class balance,
derived features, redundancy, selection, principal components and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import features as X
from churnlab.operators import stats as S
from churnlab.operators.metrics import classification_report, confusion_matrix
from churnlab.operators.sampling import (class_weights, oversample, stratified_folds,
                                         train_test_split, undersample)
from churnlab.plans.columns import (CATEGORICAL, CONTINUOUS, GENDERS, KEY, LABEL, MODEL_FEATURES,
                                    NUMERIC_FEATURES)
from churnlab.plans.snapshot import CURRENT_SNAPSHOT_SQL, snapshot

_SNAP = f"WITH snap AS ({CURRENT_SNAPSHOT_SQL})"
_OUTLIER_COLS = ["age", "credit_score", "balance", "salary"]
# Snapshot columns the model table is built from.
_MODEL_INPUT = ["gender", *NUMERIC_FEATURES, LABEL]
SPLIT_SEED = 42
FOLD_SEED = 43

# Gender codes in sorted order over the snapshot; null gets the count of values.
_CODES = (", codes AS (SELECT g, CAST(row_number() OVER (ORDER BY g) - 1 AS INT) AS code "
          "FROM (SELECT DISTINCT gender AS g FROM snap WHERE gender IS NOT NULL)), "
          "k AS (SELECT CAST(count(*) AS INT) AS k FROM codes)")

CHURN_MODEL_TABLE_SQL = _SNAP + _CODES + """
SELECT s.customer_id, coalesce(c.code, k.k) AS gender_code, s.age, s.credit_score, s.tenure_years,
       s.balance, s.num_products, s.has_card, s.is_active, s.salary, s.churn
FROM snap s LEFT JOIN codes c ON s.gender = c.g CROSS JOIN k
WHERE s.churn IS NOT NULL"""

LABEL_ENCODE_GENDER_SQL = _SNAP + _CODES + """
SELECT s.customer_id, s.gender, coalesce(c.code, k.k) AS gender_code
FROM snap s LEFT JOIN codes c ON s.gender = c.g CROSS JOIN k"""

ONE_HOT_GENDER_SQL = _SNAP + " SELECT customer_id, " + ", ".join(
    f"CASE WHEN gender = '{g}' THEN 1 ELSE 0 END AS gender_{g}" for g in GENDERS) + \
    ", CASE WHEN gender IS NULL THEN 1 ELSE 0 END AS gender_missing FROM snap"

IMPUTE_MEAN_SQL = _SNAP + " SELECT customer_id, gender, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), avg(CAST({c} AS DOUBLE)) OVER ()) AS {c}" for c in NUMERIC_FEATURES) + \
    ", churn FROM snap"

IMPUTE_MEDIAN_SQL = _SNAP + " SELECT customer_id, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM snap)) AS {c}"
    for c in CONTINUOUS) + " FROM snap"

_MODE_COLS = CATEGORICAL
IMPUTE_MODE_SQL = _SNAP + " SELECT customer_id, " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM snap WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
    for c in _MODE_COLS) + " FROM snap"

_FENCES = ", ".join(
    f"(SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) - 1.5 * (quantile_cont(CAST({c} AS DOUBLE), 0.75) - "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25)) FROM snap) AS lo_{c}, "
    f"(SELECT quantile_cont(CAST({c} AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST({c} AS DOUBLE), 0.75) - "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25)) FROM snap) AS hi_{c}" for c in _OUTLIER_COLS)

OUTLIER_FLAGS_SQL = _SNAP + f", f AS (SELECT {_FENCES})\n" + "\nUNION ALL\n".join(
    f"SELECT customer_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value, lo_{c} AS lower, hi_{c} AS upper "
    f"FROM snap, f WHERE {c} < lo_{c} OR {c} > hi_{c}" for c in _OUTLIER_COLS)

OUTLIER_CLIP_SQL = _SNAP + f", f AS (SELECT {_FENCES})\n SELECT customer_id, " + ", ".join(
    f"CASE WHEN {c} < lo_{c} THEN lo_{c} WHEN {c} > hi_{c} THEN hi_{c} ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in _OUTLIER_COLS) + " FROM snap, f"

_SKEW = ", ".join(
    f"(SELECT avg(power(CAST({c} AS DOUBLE) - m, 3)) / power(avg(power(CAST({c} AS DOUBLE) - m, 2)), 1.5) "
    f"FROM snap, (SELECT avg(CAST({c} AS DOUBLE)) AS m FROM snap) mm WHERE {c} IS NOT NULL) AS sk_{c}"
    for c in CONTINUOUS)
TRANSFORM_SKEWED_SQL = _SNAP + f", sk AS (SELECT {_SKEW})\n SELECT customer_id, " + ", ".join(
    f"CASE WHEN abs(sk_{c}) > 0.75 THEN sign(CAST({c} AS DOUBLE)) * ln(1 + abs(CAST({c} AS DOUBLE))) "
    f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in CONTINUOUS) + " FROM snap, sk"

_PREPARED = _CODES + ", prepared AS (SELECT s.customer_id, CAST(coalesce(c.code, k.k) AS DOUBLE) AS gender_code, " + \
    ", ".join(f"coalesce(CAST(s.{c} AS DOUBLE), avg(CAST(s.{c} AS DOUBLE)) OVER ()) AS {c}" for c in NUMERIC_FEATURES) + \
    ", s.churn FROM snap s LEFT JOIN codes c ON s.gender = c.g CROSS JOIN k)"

STANDARDIZE_FIT_SQL = _SNAP + _PREPARED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, CASE WHEN min({c}) = max({c}) THEN 1.0 ELSE stddev_pop({c}) END AS scale, "
    f"min({c}) AS min, max({c}) AS max FROM prepared" for c in MODEL_FEATURES)

STANDARDIZE_APPLY_SQL = _SNAP + _PREPARED + ", st AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN min({c}) = max({c}) THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
    for c in MODEL_FEATURES) + " FROM prepared)\n SELECT customer_id, " + ", ".join(
    f"({c} - m_{c}) / s_{c} AS {c}" for c in MODEL_FEATURES) + ", churn FROM prepared, st"

_MODEL = _SNAP + _CODES + ", model AS (" + CHURN_MODEL_TABLE_SQL.split(_CODES, 1)[1] + ")"
_SPLIT = _MODEL + """, ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)), customer_id) - 1 AS r,
         count(*) OVER () AS n FROM model),
split AS (SELECT *, CASE WHEN r < (n + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM ranked)"""

TRAIN_TEST_SPLIT_SQL = _SPLIT + "\nSELECT customer_id, split, churn FROM split"

STRATIFIED_FOLDS_SQL = _SPLIT + """
SELECT customer_id, churn, CAST(3 * (row_number() OVER (
    PARTITION BY churn ORDER BY md5('43:' || CAST(customer_id AS VARCHAR)), customer_id) - 1)
    // count(*) OVER (PARTITION BY churn) AS INT) AS fold
FROM split WHERE split = 'train'"""

CLASS_WEIGHTS_SQL = _MODEL + """
SELECT churn, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM model GROUP BY churn"""

_CLASS_RANK = _SPLIT + """, tr AS (
  SELECT customer_id, churn,
         row_number() OVER (PARTITION BY churn ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)), customer_id) - 1 AS cr,
         count(*) OVER (PARTITION BY churn) AS cn
  FROM split WHERE split = 'train'),
ext AS (SELECT min(cn) AS lo, max(cn) AS hi FROM tr)"""

UNDERSAMPLE_MAJORITY_SQL = _CLASS_RANK + "\nSELECT customer_id, churn FROM tr, ext WHERE cr < lo"

OVERSAMPLE_MINORITY_SQL = _CLASS_RANK + """
SELECT customer_id, CAST(c.copy AS INT) AS copy, churn
FROM tr, ext, LATERAL (SELECT unnest(range(CAST(hi // cn + CASE WHEN cr < hi % cn THEN 1 ELSE 0 END AS BIGINT))) AS copy) c"""

ADD_FEATURES_SQL = _SNAP + """
SELECT customer_id,
       CASE WHEN salary = 0 THEN NULL ELSE balance / salary END AS balance_to_salary,
       balance = 0 AS zero_balance,
       CAST(num_products AS DOUBLE) / (tenure_years + 1) AS products_per_year
FROM snap"""

BASELINE_CONFUSION_MATRIX_SQL = _MODEL + """, p AS (
  SELECT churn AS actual, CASE WHEN is_active = 0 THEN 1 ELSE 0 END AS predicted FROM model
  WHERE is_active IS NOT NULL),
labels AS (SELECT actual AS l FROM p UNION SELECT predicted FROM p)
SELECT a.l AS actual, b.l AS predicted,
       (SELECT count(*) FROM p WHERE p.actual = a.l AND p.predicted = b.l) AS n
FROM labels a, labels b"""

_BASE = BASELINE_CONFUSION_MATRIX_SQL
BASELINE_CLASSIFICATION_REPORT_SQL = "WITH cm AS (" + _BASE.replace("WITH snap AS", "WITH snap AS", 1) + """),
per AS (
  SELECT l AS label,
         coalesce((SELECT n FROM cm WHERE actual = l AND predicted = l) / nullif((SELECT sum(n) FROM cm WHERE predicted = l), 0), 0) AS precision,
         coalesce((SELECT n FROM cm WHERE actual = l AND predicted = l) / nullif((SELECT sum(n) FROM cm WHERE actual = l), 0), 0) AS recall,
         (SELECT CAST(sum(n) AS BIGINT) FROM cm WHERE actual = l) AS support
  FROM (SELECT DISTINCT actual AS l FROM cm)),
per2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM per),
tot AS (SELECT sum(support) AS n FROM per2)
SELECT CAST(label AS VARCHAR) AS label, precision, recall, f1, support FROM per2
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT CAST(sum(n) AS DOUBLE) FROM cm WHERE actual = predicted) / (SELECT n FROM tot), (SELECT n FROM tot)
UNION ALL SELECT 'macro', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM per2
UNION ALL SELECT 'weighted', sum(precision * support) / (SELECT n FROM tot), sum(recall * support) / (SELECT n FROM tot),
                 sum(f1 * support) / (SELECT n FROM tot), (SELECT n FROM tot) FROM per2"""


def label_encode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender beside its code in sorted order of the distinct values; null gets k."""
    snap = snapshot(spark, data_dir, ["gender"])
    return X.label_encode(snap, "gender", "gender_code").select(KEY, "gender", "gender_code")


def churn_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled current customers, gender replaced in place by its code, the
    label beside the features."""
    snap = snapshot(spark, data_dir, _MODEL_INPUT)
    coded = X.label_encode(snap, "gender", "gender_code", replace=True)
    return coded.where(F.col(LABEL).isNotNull()).select(KEY, *MODEL_FEATURES, LABEL)


def one_hot_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per gender value and one for missing gender."""
    out = X.one_hot(snapshot(spark, data_dir, ["gender"]), "gender", GENDERS)
    return out.select(KEY, *[f"gender_{g}" for g in GENDERS], "gender_missing")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features as double with missing values replaced by the column mean."""
    out = X.impute_mean(snapshot(spark, data_dir, _MODEL_INPUT), NUMERIC_FEATURES)
    return out.select(KEY, "gender", *NUMERIC_FEATURES, LABEL)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous features as double with missing values replaced by the exact median."""
    return X.impute_median(snapshot(spark, data_dir, CONTINUOUS), CONTINUOUS).select(KEY, *CONTINUOUS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical features with missing values replaced by the most frequent value."""
    return X.impute_mode(snapshot(spark, data_dir, CATEGORICAL), CATEGORICAL).select(KEY, *CATEGORICAL)


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and features with a value outside the 1.5 IQR fences."""
    snap = snapshot(spark, data_dir, _OUTLIER_COLS)
    return X.outlier_rows(snap, KEY, X.iqr_fences(snap, _OUTLIER_COLS))


def outlier_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous features clipped to their 1.5 IQR fences."""
    snap = snapshot(spark, data_dir, _OUTLIER_COLS)
    return X.clip(snap, X.iqr_fences(snap, _OUTLIER_COLS)).select(KEY, *_OUTLIER_COLS)


def transform_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed log of the continuous features whose |skewness| exceeds 0.75."""
    return X.transform_skewed(snapshot(spark, data_dir, CONTINUOUS), CONTINUOUS).select(KEY, *CONTINUOUS)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current customers, gender coded and numeric features mean-imputed."""
    snap = snapshot(spark, data_dir, _MODEL_INPUT)
    coded = X.label_encode(snap, "gender", "gender_code", replace=True)
    filled = X.impute_mean(coded, NUMERIC_FEATURES)
    return filled.withColumn("gender_code", F.col("gender_code").cast("double"))


def standardize_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population standard deviation (1 if constant), min and max of each model feature."""
    return X.scaler_stats(_prepared(spark, data_dir), MODEL_FEATURES)


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir).checkpoint()
    stats = {r["feature"]: (r["mean"], r["scale"])
             for r in X.scaler_stats(prepared, MODEL_FEATURES).collect()}
    return X.standardize(prepared, stats).select(KEY, *MODEL_FEATURES, LABEL)


def standardize_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every current customer z-scored with the fitted statistics."""
    return _standardized(spark, data_dir)


def _model_table_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(churn_model_table(spark, data_dir), KEY, 0.2, SPLIT_SEED)


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(0.2 n) labelled customers held out for testing, by key hash."""
    return _model_table_split(spark, data_dir).select(KEY, "split", LABEL)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_table_split(spark, data_dir).where(F.col("split") == "train").checkpoint()


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three folds of the training rows that keep the churn class shares."""
    return stratified_folds(_training_rows(spark, data_dir), KEY, LABEL, 3, FOLD_SEED).select(
        KEY, LABEL, "fold")


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights total / (classes * n) for the churn label."""
    return class_weights(churn_model_table(spark, data_dir), LABEL)


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows balanced by keeping as many majority rows as minority rows."""
    return undersample(_training_rows(spark, data_dir), KEY, LABEL, SPLIT_SEED).select(KEY, LABEL)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows balanced by repeating minority rows up to the majority size."""
    return oversample(_training_rows(spark, data_dir), KEY, LABEL, SPLIT_SEED).select(KEY, "copy", LABEL)


def add_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance-to-salary ratio, zero-balance flag and products per year of tenure."""
    out = X.add_ratio_features(snapshot(spark, data_dir, ["balance", "salary", "num_products", "tenure_years"]))
    return out.select(KEY, "balance_to_salary", "zero_balance", "products_per_year")


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model features to keep so no two kept ones correlate beyond 0.9."""
    table = churn_model_table(spark, data_dir)
    decisions = X.drop_correlated(X.correlation_matrix(table, MODEL_FEATURES), MODEL_FEATURES, 0.9)
    return spark.createDataFrame(decisions, "feature string, kept boolean, correlated_with string")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features ranked by ANOVA F against churn after a variance floor; best five kept."""
    coded = X.label_encode(snapshot(spark, data_dir, _MODEL_INPUT), "gender", "gender_code", replace=True)
    # Means over all current customers fill the gaps; only then do unlabelled ones go.
    table = X.impute_mean(coded, MODEL_FEATURES).where(F.col(LABEL).isNotNull())
    return X.select_by_f_score(table, MODEL_FEATURES, LABEL, 5)


def _components(spark: SparkSession, data_dir: str):
    scaled = _standardized(spark, data_dir).checkpoint()
    mean, cov = X.covariance(scaled, MODEL_FEATURES)
    values, vectors = X.principal_components(cov)
    return scaled, mean, values, vectors


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every current customer on the first three principal components."""
    scaled, mean, _, vectors = _components(spark, data_dir)
    return X.pca_scores(scaled, KEY, MODEL_FEATURES, 3, mean, vectors)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue, explained share and cumulative share of each principal component."""
    _, _, values, _ = _components(spark, data_dir)
    total = float(values.sum())
    rows, run = [], 0.0
    for i, v in enumerate(values):
        share = float(v) / total if total else 0.0
        run += share
        rows.append((i + 1, float(v), share, run))
    return spark.createDataFrame(rows, "component int, eigenvalue double, ratio double, cumulative double")


def welch_t_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of each continuous feature between churned and retained customers."""
    return S.welch_t(snapshot(spark, data_dir, CONTINUOUS + [LABEL]), CONTINUOUS, LABEL)


def chi_square_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of each categorical feature and churn."""
    return S.chi_square(snapshot(spark, data_dir, CATEGORICAL + [LABEL]), CATEGORICAL, LABEL)


def anova_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of each continuous feature across the number of products held."""
    cols = ["age", "credit_score", "balance", "salary"]
    return S.anova(snapshot(spark, data_dir, cols + ["num_products"]), cols, "num_products")


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    table = churn_model_table(spark, data_dir).where(F.col("is_active").isNotNull())
    return table.select(F.col(LABEL).alias("actual"),
                        F.when(F.col("is_active") == 0, 1).otherwise(0).alias("predicted"))


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the rule 'inactive customers leave' against churn."""
    return confusion_matrix(_baseline(spark, data_dir), "actual", "predicted")


def baseline_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class quality, accuracy and averages of the 'inactive customers leave' rule."""
    return classification_report(_baseline(spark, data_dir), "actual", "predicted", with_accuracy=True)
