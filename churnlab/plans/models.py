"""Churn models: train and evaluate, describe, tune, compare, save and score.

Every job starts from the labelled customers of the current snapshot, split
once into training and test rows (exactly a fifth held out, by key hash). The
churn model is a 100-tree random forest behind the preparation pipeline of
``churnlab.ml.churn``; it is saved below the shared storage folder, as a new
numbered version each time, and later jobs load the latest version rather than
refit it.
"""

from __future__ import annotations

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import __version__
from churnlab.ml import churn as C
from churnlab.operators.metrics import binary_summary, classification_report, confusion_matrix
from churnlab.operators.sampling import class_weights, stratified_folds, train_test_split
from churnlab.plans.snapshot import snapshot
from churnlab.session import output_path
from churnlab.sources.materialized import fingerprint, materialized
from churnlab.sources.tables import table_path
from churnlab.sources.versioned import VersionedTable, publish

TEST_SHARE = 0.2
SPLIT_SEED = 42
FOLD_SEED = 43
SEARCH_SEED = 42


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled current customers with split = 'train' or 'test'.

    The split is a function of the records, the test share and the seed, so it
    is stored once per version of the records files and every model job reads
    the same rows."""
    base = output_path(spark, data_dir, f"split-{__version__}",
                       _records(spark, data_dir),
                       f"share-{TEST_SHARE}-seed-{SPLIT_SEED}")
    return materialized(spark, base, lambda: train_test_split(
        C.labelled(snapshot(spark, data_dir, C.INPUT)), C.KEY, TEST_SHARE, SPLIT_SEED))


def _records(spark: SparkSession, data_dir: str) -> str:
    """Names the version of the records files that a model was fitted on."""
    return fingerprint(spark, table_path(data_dir, "customer_records"))


def _model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, "models", f"{name}-{__version__}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "metadata"))


def _model_versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the complete saved versions (those with their metadata)."""
    return [v for v in VersionedTable(spark, base).numbered("v=", committed=False)
            if _exists(spark, f"{base}/v={v}")]


def save_model(spark: SparkSession, model: PipelineModel, base: str, records: str = "") -> str:
    """Save as the next numbered version below ``base``, with the version of the
    records it was fitted on; nothing is overwritten."""
    taken = VersionedTable(spark, base).numbered("v=", committed=False)
    version = (max(taken) + 1) if taken else 0
    spark.createDataFrame([(version, records)], "version int, records string").write.parquet(f"{base}/fitted_on/v={version}")
    model.write().save(f"{base}/v={version}")
    return f"{base}/v={version}"


def load_latest(spark: SparkSession, base: str, records: str | None = None) -> PipelineModel | None:
    """The latest complete model below ``base``, or the latest fitted on ``records``."""
    versions = _model_versions(spark, base)
    if versions and records is not None:
        fitted = spark.read.parquet(*[f"{base}/fitted_on/v={v}" for v in versions]).where(F.col("records") == records)
        versions = sorted(r["version"] for r in fitted.collect())
    return PipelineModel.load(f"{base}/v={versions[-1]}") if versions else None


def fit_and_save(spark: SparkSession, data_dir: str, name: str, pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` on training rows and save it as the next version of the model ``name``."""
    model = pipeline.fit(C.for_fitting(train))
    save_model(spark, model, _model_dir(spark, data_dir, name), _records(spark, data_dir))
    return model


def _fit_and_save(spark, data_dir, name, classifier, train: DataFrame) -> PipelineModel:
    return fit_and_save(spark, data_dir, name, C.pipeline(classifier), train)


def churn_forest(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> PipelineModel:
    """A saved churn forest pipeline, trained and saved first if absent.

    Scoring takes the latest one. An evaluation passes its ``split`` and gets
    the latest one fitted on the same version of the records, so that no test
    customer was among its training rows."""
    base = _model_dir(spark, data_dir, "churn_forest")
    records = None if split is None else _records(spark, data_dir)
    saved = load_latest(spark, base, records)
    if saved is not None:
        return saved
    split = split if split is not None else split_rows(spark, data_dir)
    _fit_and_save(spark, data_dir, "churn_forest", C.forest(), split.where(F.col("split") == "train"))
    return load_latest(spark, base, records)


def _report(model: PipelineModel, test: DataFrame) -> DataFrame:
    pred = C.predictions(model, test)
    return classification_report(pred, C.LABEL, "prediction", with_accuracy=False)


def churn_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn forest pipeline on the training rows, save it, write
    the test confusion matrix, and return per-class precision, recall, f1 and
    support with macro and weighted averages."""
    split = split_rows(spark, data_dir)
    model = _fit_and_save(spark, data_dir, "churn_forest", C.forest(),
                          split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    pred = C.predictions(model, test).checkpoint()
    publish(confusion_matrix(pred, C.LABEL, "prediction"),
            output_path(spark, data_dir, "churn_train_evaluate", "confusion_matrix"))
    return classification_report(pred, C.LABEL, "prediction", with_accuracy=False)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count, leaf count and depth of each tree of the churn forest."""
    return C.forest_trees(churn_forest(spark, data_dir))


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and predicted class of every test customer."""
    split = split_rows(spark, data_dir)
    model = churn_forest(spark, data_dir, split)
    return C.predictions(model, split.where(F.col("split") == "test")).select(
        C.KEY, C.LABEL, "probability", "prediction")


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the forest's test predictions."""
    return confusion_matrix(forest_predict(spark, data_dir), C.LABEL, "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features ranked by the forest's normalised impurity decrease."""
    model = churn_forest(spark, data_dir)
    return spark.createDataFrame(C.feature_importance(model),
                                 "feature string, importance double, rank int")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pipeline, save it to a new folder, read it back, and compare the
    predictions of the model before saving with those of the reloaded one on
    every test customer."""
    split = split_rows(spark, data_dir)
    model = C.pipeline(C.forest()).fit(C.for_fitting(split.where(F.col("split") == "train")))
    path = save_model(spark, model, output_path(spark, data_dir, "model_roundtrip", "churn_forest"), _records(spark, data_dir))
    reloaded = PipelineModel.load(path)
    test = split.where(F.col("split") == "test")
    a = C.predictions(model, test).select(C.KEY, F.col("prediction").alias("original"))
    b = C.predictions(reloaded, test).select(C.KEY, F.col("prediction").alias("reloaded"))
    return a.join(b, C.KEY).select(C.KEY, "original", "reloaded",
                                   (F.col("original") == F.col("reloaded")).alias("same"))


def churn_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current customer who has not left (churn 0 or unknown) with
    the saved pipeline, and write the scores."""
    model = churn_forest(spark, data_dir)
    snap = snapshot(spark, data_dir, C.INPUT)
    active = snap.where(F.col(C.LABEL).isNull() | (F.col(C.LABEL) == 0))
    out = C.scores(model, active, [C.KEY])
    return publish(out, output_path(spark, data_dir, "churn_batch_scoring", "scores"))


def _grid_rows(spark, candidates, score) -> DataFrame:
    ordered = sorted(candidates, key=lambda c: (-score[c[0]], c[0]))
    rank = {c[0]: i + 1 for i, c in enumerate(ordered)}
    rows = [(num, depth, trees, score[num], rank[num]) for num, depth, trees in candidates]
    return spark.createDataFrame(
        rows, "candidate int, max_depth int, num_trees int, mean_accuracy double, rank int")


def _tune(spark, data_dir, candidates, name) -> DataFrame:
    split = split_rows(spark, data_dir)
    train = stratified_folds(split.where(F.col("split") == "train"), C.KEY, C.LABEL, 3, FOLD_SEED)
    score, best = C.cross_validate(train, candidates)
    records = _records(spark, data_dir)
    save_model(spark, best, _model_dir(spark, data_dir, name), records)
    test = split.where(F.col("split") == "test")
    publish(C.predictions(best, test), output_path(spark, data_dir, name, records, "test_predictions"))
    return publish(_grid_rows(spark, candidates, score), output_path(spark, data_dir, name, records, "scores"))


def churn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold stratified cross-validated accuracy of the 12 forest
    candidates; the best is refitted on all training rows, saved, and used to
    score the test rows."""
    return _tune(spark, data_dir, C.grid_candidates(), "churn_grid_search")


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning grid-search candidate (highest accuracy, lower number on a tie)."""
    scores = VersionedTable(spark, output_path(spark, data_dir, "churn_grid_search", _records(spark, data_dir), "scores")).read()
    if scores is None:
        scores = churn_grid_search(spark, data_dir)
    return scores.where(F.col("rank") == 1).select("candidate", "max_depth", "num_trees", "mean_accuracy")


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of six grid candidates drawn with seed 42."""
    grid = C.grid_candidates()
    drawn = sorted(random.Random(SEARCH_SEED).sample(grid, 6))
    return _tune(spark, data_dir, drawn, "random_search")


def weighted_forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn forest with balanced class weights from the training rows."""
    split = split_rows(spark, data_dir)
    train = split.where(F.col("split") == "train")
    weights = class_weights(train, C.LABEL).select(C.LABEL, F.col("weight").alias("_w"))
    weighted = train.join(F.broadcast(weights), C.LABEL)
    model = _fit_and_save(spark, data_dir, "weighted_forest", C.forest(weight_col="_w"), weighted)
    return _report(model, split.where(F.col("split") == "test"))


def logistic_regression_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the same split and preparation; test report."""
    split = split_rows(spark, data_dir)
    model = _fit_and_save(spark, data_dir, "logistic_regression", C.logistic_regression(),
                          split.where(F.col("split") == "train"))
    return _report(model, split.where(F.col("split") == "test"))


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the same split and preparation; test report."""
    split = split_rows(spark, data_dir)
    model = _fit_and_save(spark, data_dir, "boosted_trees", C.boosted_trees(),
                          split.where(F.col("split") == "train"))
    return _report(model, split.where(F.col("split") == "test"))


def _saved_or_fitted(spark, data_dir, name, classifier, split: DataFrame) -> PipelineModel:
    saved = load_latest(spark, _model_dir(spark, data_dir, name), _records(spark, data_dir))
    if saved is not None:
        return saved
    return _fit_and_save(spark, data_dir, name, classifier, split.where(F.col("split") == "train"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and churn-class quality of the saved forest, logistic
    regression and boosted trees (each fitted and saved first if absent) on
    the same test rows."""
    split = split_rows(spark, data_dir)
    test = split.where(F.col("split") == "test")
    models = {
        "random_forest": churn_forest(spark, data_dir, split),
        "logistic_regression": _saved_or_fitted(spark, data_dir, "logistic_regression",
                                                C.logistic_regression(), split),
        "gradient_boosted_trees": _saved_or_fitted(spark, data_dir, "boosted_trees",
                                                   C.boosted_trees(), split),
    }
    out = None
    for name, model in models.items():
        s = binary_summary(C.predictions(model, test), C.LABEL, "prediction").select(
            F.lit(name).alias("model"), "*")
        out = s if out is None else out.unionByName(s)
    return out
