import math

import numpy as np
import pytest

from churnlab.plans import features as J
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("churn_model_table", J.churn_model_table, J.CHURN_MODEL_TABLE_SQL),
    ("label_encode_gender", J.label_encode_gender, J.LABEL_ENCODE_GENDER_SQL),
    ("one_hot_gender", J.one_hot_gender, J.ONE_HOT_GENDER_SQL),
    ("impute_mean", J.impute_mean, J.IMPUTE_MEAN_SQL),
    ("impute_median", J.impute_median, J.IMPUTE_MEDIAN_SQL),
    ("impute_mode", J.impute_mode, J.IMPUTE_MODE_SQL),
    ("outlier_flags", J.outlier_flags, J.OUTLIER_FLAGS_SQL),
    ("outlier_clip", J.outlier_clip, J.OUTLIER_CLIP_SQL),
    ("transform_skewed", J.transform_skewed, J.TRANSFORM_SKEWED_SQL),
    ("standardize_fit", J.standardize_fit, J.STANDARDIZE_FIT_SQL),
    ("standardize_apply", J.standardize_apply, J.STANDARDIZE_APPLY_SQL),
    ("train_test_split", J.train_test_split_job, J.TRAIN_TEST_SPLIT_SQL),
    ("stratified_folds", J.stratified_folds_job, J.STRATIFIED_FOLDS_SQL),
    ("class_weights", J.class_weights_job, J.CLASS_WEIGHTS_SQL),
    ("undersample_majority", J.undersample_majority, J.UNDERSAMPLE_MAJORITY_SQL),
    ("oversample_minority", J.oversample_minority, J.OVERSAMPLE_MINORITY_SQL),
    ("add_features", J.add_features, J.ADD_FEATURES_SQL),
    ("baseline_confusion_matrix", J.baseline_confusion_matrix, J.BASELINE_CONFUSION_MATRIX_SQL),
    ("baseline_classification_report", J.baseline_classification_report,
     J.BASELINE_CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_result(data_dir, sql))


def test_split_sizes_and_fold_balance(spark, odd_dir):
    split = J.train_test_split_job(spark, odd_dir).toPandas()
    n = len(split)
    assert (split["split"] == "test").sum() == -(-n // 5)
    folds = J.stratified_folds_job(spark, odd_dir).toPandas()
    sizes = folds.groupby(["churn", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


def test_p_values_at_known_critical_points(spark):
    from pyspark.sql import functions as F
    from churnlab.functions.distributions import chi2_upper, f_upper, t_two_sided
    row = spark.range(1).select(
        t_two_sided(F.lit(2.228), F.lit(10.0)).alias("t"),
        chi2_upper(F.lit(3.841), F.lit(1.0)).alias("c"),
        f_upper(F.lit(4.965), F.lit(1.0), F.lit(10.0)).alias("f")).first()
    assert abs(row["t"] - 0.05) < 1e-3
    assert abs(row["c"] - 0.05) < 1e-3
    assert abs(row["f"] - 0.05) < 1e-3


def test_welch_chi_anova_consistent(spark, odd_dir):
    w = J.welch_t_by_churn(spark, odd_dir).toPandas()
    snap = duckdb_result(odd_dir, f"WITH snap AS ({J.CURRENT_SNAPSHOT_SQL}) SELECT * FROM snap")
    for _, r in w.iterrows():
        a = snap.loc[snap.churn == 0, r.feature].dropna().astype(float)
        b = snap.loc[snap.churn == 1, r.feature].dropna().astype(float)
        t = (b.mean() - a.mean()) / math.sqrt(b.var() / len(b) + a.var() / len(a))
        assert r.n0 == len(a) and r.n1 == len(b)
        assert math.isclose(r.t, t, rel_tol=1e-9)
        assert 0 <= r.p_value <= 1
    c = J.chi_square_by_churn(spark, odd_dir).toPandas()
    for _, r in c.iterrows():
        sub = snap[[r.feature, "churn"]].dropna()
        tab = sub.groupby([r.feature, "churn"]).size().unstack(fill_value=0).to_numpy(dtype=float)
        exp = tab.sum(1, keepdims=True) * tab.sum(0, keepdims=True) / tab.sum()
        assert math.isclose(r.statistic, ((tab - exp) ** 2 / exp).sum(), rel_tol=1e-9)
        assert r.dof == (tab.shape[0] - 1) * (tab.shape[1] - 1)
    a = J.anova_by_products(spark, odd_dir).toPandas()
    for _, r in a.iterrows():
        sub = snap[[r.feature, "num_products"]].dropna()
        groups = [g[r.feature].astype(float).to_numpy() for _, g in sub.groupby("num_products")]
        allv = np.concatenate(groups)
        ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        f = (ssb / (len(groups) - 1)) / (ssw / (len(allv) - len(groups)))
        assert math.isclose(r.f, f, rel_tol=1e-8)


def test_pca_and_selection(spark, odd_dir):
    var = J.pca_variance(spark, odd_dir).toPandas()
    assert len(var) == 9 and abs(var.cumulative.iloc[-1] - 1) < 1e-9
    assert (np.diff(var.eigenvalue) <= 1e-12).all()
    scores = J.pca_scores(spark, odd_dir).toPandas()
    assert abs(scores.pc1.mean()) < 1e-9
    assert abs(np.corrcoef(scores.pc1, scores.pc2)[0, 1]) < 1e-6
    assert math.isclose(scores.pc1.var(), var.eigenvalue.iloc[0], rel_tol=1e-6)
    sel = J.select_features(spark, odd_dir).toPandas()
    assert sel.selected.sum() == 5
    kept = J.drop_correlated(spark, odd_dir).toPandas()
    assert len(kept) == 9 and kept.kept.iloc[0]
