"""The churn classifier: preparation, model, evaluation, tuning, persistence.

The whole preparation is part of one ``Pipeline``, so it is fitted on training
rows only, refitted inside every cross-validation fold, saved with the model,
and applied unchanged when scoring:

1. ``StringIndexer`` codes gender in sorted order (female 0, male 1, other 2);
   null and values unseen in training get the next code.
2. ``SQLTransformer`` casts the numeric features to double, so imputed means
   stay fractional.
3. ``Imputer`` fills missing values with the training means.
4. ``Standardizer`` z-scores with training means and population deviations.
5. ``VectorAssembler`` and the classifier.

Training rows are clustered and sorted by key before fitting, so a fit with the
same seed on the same rows grows the same trees however the input arrived.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.ml.forest import Forest
from churnlab.ml.stages import Standardizer

NUMERIC = ["age", "credit_score", "tenure_years", "balance", "num_products", "has_card",
           "is_active", "salary"]
FEATURES = ["gender_code"] + NUMERIC
LABEL = "churn"
# Snapshot columns the pipeline reads.
INPUT = ["gender", *NUMERIC, LABEL]
KEY = "customer_id"
# Labelled customers that a model is fitted on; tests and scores cover all rows.
MAX_FIT_ROWS = 500_000
# Depth used for "unlimited".
MAX_DEPTH = 30


def forest(num_trees: int = 100, max_depth: int | None = None, seed: int = 42, weight_col: str | None = None) -> Forest:
    return Forest(labelCol=LABEL, weightCol=weight_col, numTrees=num_trees, maxDepth=MAX_DEPTH if max_depth is None else max_depth, seed=seed)


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=100, regParam=0.0)


def boosted_trees(seed: int = 42) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=50, maxDepth=5,
                         stepSize=0.1, seed=seed)


def preparation() -> list:
    """Stages that turn snapshot columns into the assembled ``features`` vector."""
    casts = ", ".join(f"CAST(`{c}` AS DOUBLE) AS `_x_{c}`" for c in NUMERIC)
    filled = ["gender_code"] + [f"_f_{c}" for c in NUMERIC]
    scaled = [f"_z_{c}" for c in FEATURES]
    return [
        StringIndexer(inputCol="gender", outputCol="gender_code", stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
        Imputer(inputCols=[f"_x_{c}" for c in NUMERIC], outputCols=filled[1:], strategy="mean"),
        Standardizer(inputCols=filled, outputCols=scaled),
        VectorAssembler(inputCols=scaled, outputCol="features"),
    ]


def pipeline(classifier) -> Pipeline:
    return Pipeline(stages=preparation() + [classifier])


def for_fitting(df: DataFrame, max_fit_rows: int = MAX_FIT_ROWS, order: tuple[str, ...] = (KEY,)) -> DataFrame:
    """At most about ``max_fit_rows`` rows, chosen by a hash of the key, clustered
    by key into one partition per available core and sorted by ``order`` within partitions.

    Unpruned trees grow with the rows they are fitted on, and every task that
    scores holds all trees, so the bound keeps models the same size however
    many customers there are. A fit with the same seed on the same cluster
    shape is repeatable however the rows arrived."""
    share = max_fit_rows / max(max_fit_rows, df.count())
    if share < 1:
        df = df.where(F.pmod(F.xxhash64(KEY), F.lit(1 << 40)) < int(share * (1 << 40)))
    parts = max(1, int(df.sparkSession.sparkContext.defaultParallelism))
    return df.repartition(parts, KEY).sortWithinPartitions(*order)


def labelled(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col(LABEL).isNotNull())


def predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """key, actual label, probability of churn 1, and the predicted class (1
    only when that probability exceeds 0.5)."""
    scored = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return scored.select(KEY, F.col(LABEL), p1.alias("probability"),
                         F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"))


def scores(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    scored = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return scored.select(*keep, p1.alias("probability"),
                         F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"))


# Candidates of the grid search, numbered from 1: depth varies slowest
# (unlimited, 10, 20, 30), then the number of trees (50, 100, 200).
GRID_DEPTHS = [None, 10, 20, 30]
GRID_TREES = [50, 100, 200]


def grid_candidates() -> list[tuple[int, int | None, int]]:
    out, n = [], 1
    for depth in GRID_DEPTHS:
        for trees in GRID_TREES:
            out.append((n, depth, trees))
            n += 1
    return out


def cross_validate(train: DataFrame, candidates: list[tuple[int, int | None, int]],
                   fold_col: str = "fold", num_folds: int = 3,
                   max_fit_rows: int = MAX_FIT_ROWS) -> tuple[dict[int, float], PipelineModel]:
    """Mean held-out accuracy per candidate over the given folds, and the best
    candidate's pipeline refitted on the rows of all folds.

    Each fold fits one forest, with the most trees and the greatest depth asked
    for; the other candidates are cut out of it and
    scored in the same pass. Only fits are bound to
    ``max_fit_rows``; accuracy covers every row of a held-out fold. Candidates
    equal after mapping unlimited depth to 30 share their score; ties go to the
    lower candidate number."""
    sizes = {num: (trees, MAX_DEPTH if depth is None else depth) for num, depth, trees in candidates}
    distinct = list(dict.fromkeys(sizes.values()))
    largest = (max(t for t, _ in distinct), max(d for _, d in distinct))
    accuracy = dict.fromkeys(distinct, 0.0)
    for fold in range(num_folds):
        fitted_on = for_fitting(train.where(F.col(fold_col) != fold), max_fit_rows).cache()
        model = pipeline(forest(*largest)).fit(fitted_on)
        fitted_on.unpersist()
        held_out = PipelineModel(model.stages[:-1]).transform(train.where(F.col(fold_col) == fold))
        for size, right in model.stages[-1].accuracies(held_out, distinct).items():
            accuracy[size] += right / num_folds
    best = max(distinct, key=accuracy.__getitem__)
    return {num: accuracy[size] for num, size in sizes.items()}, pipeline(forest(*best)).fit(for_fitting(train, max_fit_rows))


def forest_trees(model: PipelineModel) -> DataFrame:
    """tree, nodes, leaves and depth of each tree of the pipeline's forest."""
    nodes = F.size("left").cast("long")
    return model.stages[-1].trees.select("tree", nodes.alias("nodes"), F.expr("(size(left) + 1L) DIV 2").alias("leaves"), "depth").orderBy("tree")


def feature_importance(model: PipelineModel) -> list[tuple[str, float, int]]:
    """(feature, importance, rank); importances sum to 1, ties by feature order."""
    trees = model.stages[-1].trees.orderBy("tree").select("importance").collect()
    total = [math.fsum(r["importance"][i] for r in trees) for i in range(len(FEATURES))]
    imp = [x / (math.fsum(total) or 1.0) for x in total]
    order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(FEATURES[i], imp[i], rank[i]) for i in range(len(FEATURES))]
