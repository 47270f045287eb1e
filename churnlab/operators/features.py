"""Feature preparation: imputation, encoding, outliers, skew, scaling,
derived features, redundancy and selection, and principal components.

Fitted statistics (means, medians, modes, fences, moments) are computed in
one aggregate over all columns and are bounded by the number of columns, so
they are collected and applied as literals; applying them is a projection
that stays inside whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import col_of, long_form, numeric_value, ratio
from churnlab.functions.quantiles import exact_quantiles
from churnlab.functions.ranking import rank_within
from churnlab.operators.stats import anova


def _lit(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


# ---- imputation -------------------------------------------------------------

def means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(numeric_value(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"_m{i}"] for i, c in enumerate(cols)}


def quantile_values(df: DataFrame, cols: list[str], p: float) -> dict[str, float | None]:
    """Exact interpolated quantile ``p`` of each column (None when all missing)."""
    q = exact_quantiles(long_form(df, [], {c: numeric_value(df, c) for c in cols}),
                        ["column"], "value", {"q": p}).collect()
    got = {r["column"]: r["q"] for r in q}
    return {c: got.get(c) for c in cols}


def modes(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Most frequent non-null value per column; ties go to the smallest value
    (numeric order for numbers, code-point order for text)."""
    entries = {}
    for c in cols:
        text = df.schema[c].dataType.typeName() == "string"
        entries[c] = F.struct(
            (F.lit(None).cast("double") if text else col_of(c).cast("double")).alias("num"),
            (col_of(c) if text else F.lit(None).cast("string")).alias("txt"))
    vals = long_form(df, [], entries).where(F.col("value.num").isNotNull() | F.col("value.txt").isNotNull())
    counts = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(F.min_by("value", F.struct(
        -F.col("n"), F.col("value.num"), F.col("value.txt"))).alias("v")).collect()
    got = {}
    for r in best:
        v = r["v"]
        got[r["column"]] = v["txt"] if v["txt"] is not None else v["num"]
    return {c: got.get(c) for c in cols}


def fill_double(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Cast each column to double and replace missing cells by its value."""
    return df.withColumns({c: F.coalesce(numeric_value(df, c), _lit(v)) for c, v in values.items()})


def fill_same_type(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls by a value of the column's own type."""
    out = {}
    for c, v in values.items():
        t = df.schema[c].dataType
        out[c] = F.coalesce(col_of(c), F.lit(v).cast(t)) if v is not None else col_of(c)
    return df.withColumns(out)


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    return fill_double(df, means(df, cols))


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    return fill_double(df, quantile_values(df, cols, 0.5))


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    return fill_same_type(df, modes(df, cols))


# ---- encoding ---------------------------------------------------------------

def label_codes(df: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Codes 0..k-1 for the distinct non-null values in sorted order, as a
    (value, code) table, and k, the code reserved for null and unseen values.
    The values are ranked with ``rank_within``, so any cardinality works."""
    distinct = df.select(col_of(col).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    ranked, sizes = rank_within(distinct, ["_value"])
    size = sizes.first()
    k = int(size["n"]) if size is not None else 0
    return ranked.select("_value", F.col("rank").cast("int").alias("_code")), k


def label_encode(df: DataFrame, col: str, out_col: str, replace: bool = False) -> DataFrame:
    """Adds ``out_col`` with the sorted-order code of ``col`` (null gets k).
    With ``replace`` the code takes the place of ``col`` in the column order."""
    codes, k = label_codes(df, col)
    joined = df.join(codes, col_of(col) == F.col("_value"), "left")
    code = F.coalesce(F.col("_code"), F.lit(k)).cast("int").alias(out_col)
    if replace:
        return joined.select(*[code if c == col else col_of(c) for c in df.columns])
    return joined.select(*[col_of(c) for c in df.columns], code)


def one_hot(df: DataFrame, col: str, values: list[str], prefix: str | None = None) -> DataFrame:
    """0/1 indicator per listed value plus ``<prefix>_missing`` for null;
    no category is dropped."""
    prefix = prefix or col
    c = col_of(col)
    return df.withColumns({**{f"{prefix}_{v}": F.when(c == v, 1).otherwise(0) for v in values},
                           f"{prefix}_missing": F.when(c.isNull(), 1).otherwise(0)})


# ---- outliers and skew ------------------------------------------------------

def iqr_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> dict[str, tuple]:
    """(lower, upper) = (q1 - k iqr, q3 + k iqr) per column from exact quartiles."""
    q = exact_quantiles(long_form(df, [], {c: numeric_value(df, c) for c in cols}),
                        ["column"], "value", {"q1": 0.25, "q3": 0.75}).collect()
    out = {c: (None, None) for c in cols}
    for r in q:
        iqr = r["q3"] - r["q1"]
        out[r["column"]] = (r["q1"] - k * iqr, r["q3"] + k * iqr)
    return out


def outlier_rows(df: DataFrame, key: str, fences: dict[str, tuple]) -> DataFrame:
    """One row per key and column whose value lies strictly outside its fences."""
    entries = {}
    for c, (lo, hi) in fences.items():
        if lo is None:
            continue
        entries[c] = F.struct(numeric_value(df, c).alias("v"), F.lit(lo).alias("lower"),
                              F.lit(hi).alias("upper"))
    if not entries:
        return df.sparkSession.createDataFrame([], f"{key} long, feature string, value double, lower double, upper double")
    rows = long_form(df, [key], entries, "feature", "_e")
    return rows.where((F.col("_e.v") < F.col("_e.lower")) | (F.col("_e.v") > F.col("_e.upper"))).select(
        col_of(key), "feature", F.col("_e.v").alias("value"), F.col("_e.lower").alias("lower"),
        F.col("_e.upper").alias("upper"))


def clip(df: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    """Each column as double, clipped to its fences; nulls unchanged."""
    out = {}
    for c, (lo, hi) in fences.items():
        v = numeric_value(df, c)
        if lo is not None:
            v = F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
        out[c] = v
    return df.withColumns(out)


def skewness(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Population skewness m3 / m2^1.5 of each column's non-missing values."""
    row = df.agg(*[F.skewness(numeric_value(df, c)).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"_s{i}"] for i, c in enumerate(cols)}


def signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def transform_skewed(df: DataFrame, cols: list[str], threshold: float = 0.75) -> DataFrame:
    """Columns as double; those with |skewness| > threshold become
    sign(x) * ln(1 + |x|)."""
    skew = skewness(df, cols)
    return df.withColumns({c: signed_log(numeric_value(df, c)) if s is not None and abs(s) > threshold
                           else numeric_value(df, c) for c, s in skew.items()})


# ---- scaling ----------------------------------------------------------------

def scaler_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per feature: mean, scale (population standard deviation, 1 for a
    constant feature), min and max."""
    aggs = []
    for i, c in enumerate(cols):
        v = numeric_value(df, c)
        aggs += [F.avg(v).alias(f"_m{i}"), F.stddev_pop(v).alias(f"_s{i}"),
                 F.min(v).alias(f"_a{i}"), F.max(v).alias(f"_b{i}")]
    return df.agg(*aggs).select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"_m{i}").alias("mean"),
        F.when(F.col(f"_a{i}") == F.col(f"_b{i}"), F.lit(1.0)).otherwise(F.col(f"_s{i}")).alias("scale"),
        F.col(f"_a{i}").alias("min"), F.col(f"_b{i}").alias("max")) for i, c in enumerate(cols)])))


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / scale per column, as double."""
    return df.withColumns({c: (numeric_value(df, c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


# ---- derived features, redundancy, selection ---------------------------------

def add_ratio_features(df: DataFrame) -> DataFrame:
    """balance_to_salary, zero_balance and products_per_year."""
    return df.withColumns({
        "balance_to_salary": ratio(F.col("balance"), F.col("salary")),
        "zero_balance": F.col("balance") == 0,
        "products_per_year": ratio(F.col("num_products"), F.col("tenure_years") + 1),
    })


def correlation_matrix(df: DataFrame, cols: list[str]) -> dict[tuple[str, str], float | None]:
    """Pairwise-complete Pearson r for every pair (None when undefined)."""
    from churnlab.operators.profiling import correlations
    return {(r["x"], r["y"]): r["r"] for r in correlations(df, cols).collect()}


def drop_correlated(r: dict[tuple[str, str], float | None], cols: list[str],
                    threshold: float = 0.9) -> list[tuple[str, bool, str | None]]:
    """Walk ``cols`` in order; drop a feature whose |r| with an earlier kept one
    exceeds the threshold. Returns (feature, kept, correlated_with)."""
    kept: list[str] = []
    out = []
    for c in cols:
        best, best_r = None, threshold
        for k in kept:
            v = r.get((k, c), r.get((c, k)))
            if v is not None and abs(v) > best_r:
                best, best_r = k, abs(v)
        if best is None:
            kept.append(c)
        out.append((c, best is None, best))
    return out


def select_by_f_score(df: DataFrame, cols: list[str], label: str, k: int = 5) -> DataFrame:
    """Sample variance and ANOVA F score against the label per feature;
    constant features are never selected; the best k by F are."""
    spark = df.sparkSession
    var_row = df.agg(*[F.var_samp(numeric_value(df, c)).alias(f"_v{i}") for i, c in enumerate(cols)]).first()
    const_row = df.agg(*[(F.min(numeric_value(df, c)) == F.max(numeric_value(df, c))).alias(f"_c{i}")
                         for i, c in enumerate(cols)]).first()
    f = {r["feature"]: r["f"] for r in anova(df, cols, label).collect()}
    rows = []
    for i, c in enumerate(cols):
        constant = bool(const_row[f"_c{i}"]) or const_row[f"_c{i}"] is None
        rows.append([c, var_row[f"_v{i}"], None if constant else f.get(c), i, constant])
    ranked = sorted([r for r in rows if not r[4] and r[2] is not None], key=lambda r: (-r[2], r[3]))
    rank = {r[0]: i + 1 for i, r in enumerate(ranked)}
    data = [(c, v, fs, rank.get(c), rank.get(c) is not None and rank[c] <= k) for c, v, fs, _, _ in rows]
    return spark.createDataFrame(data, "feature string, variance double, f_score double, rank int, selected boolean")


# ---- principal components ----------------------------------------------------

def covariance(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Column means and sample covariance matrix in one aggregate."""
    vals = {c: numeric_value(df, c) for c in cols}
    aggs = [F.avg(vals[c]).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(vals[a], vals[cols[j]]).alias(f"_c{i}_{j}"))
    row = df.agg(*aggs).first()
    p = len(cols)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"_c{i}_{j}"] or 0.0
    return np.array([row[f"_m{i}"] or 0.0 for i in range(p)]), cov


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors as columns, each signed so
    that its largest-magnitude loading is positive."""
    w, v = np.linalg.eigh(cov)
    order = np.argsort(-w, kind="stable")
    w, v = w[order], v[:, order]
    for j in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    return w, v


def pca_scores(df: DataFrame, key: str, cols: list[str], k: int, mean: np.ndarray,
               vectors: np.ndarray, prefix: str = "pc") -> DataFrame:
    """Each row's centred features dotted with the first k components."""
    vals = [numeric_value(df, c) for c in cols]
    out = [col_of(key)]
    for j in range(k):
        expr = None
        for i, v in enumerate(vals):
            term = (v - F.lit(float(mean[i]))) * F.lit(float(vectors[i, j]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(f"{prefix}{j + 1}"))
    return df.select(*out)

