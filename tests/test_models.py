import math
import os

import pytest

from pyspark.sql import functions as F

from churnlab.ml import churn as C
from churnlab.plans import models as M
from churnlab.plans.snapshot import snapshot


def test_train_evaluate_report_shape_and_quality(spark, odd_dir):
    report = {r["label"]: r for r in M.churn_train_evaluate(spark, odd_dir).collect()}
    assert list(report) == ["0", "1", "macro", "weighted"]
    split = M.split_rows(spark, odd_dir)
    n = split.count()
    test = split.where(F.col("split") == "test")
    assert test.count() == -(-n // 5)
    assert report["0"]["support"] + report["1"]["support"] == test.count()
    majority = max(report["0"]["support"], report["1"]["support"]) / test.count()
    assert report["weighted"]["recall"] >= majority - 0.02


def test_forest_structure_and_importance(spark, odd_dir):
    trees = M.forest_fit(spark, odd_dir).collect()
    assert len(trees) == 100
    assert all(t["nodes"] == 2 * t["leaves"] - 1 and t["depth"] <= 30 for t in trees)
    imp = M.feature_importance(spark, odd_dir).collect()
    assert len(imp) == 9 and math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
    assert sorted(r["rank"] for r in imp) == list(range(1, 10))


def test_predictions_roundtrip_and_scoring(spark, odd_dir):
    pred = M.forest_predict(spark, odd_dir).toPandas()
    assert pred.probability.between(0, 1).all()
    assert ((pred.probability > 0.5).astype(int) == pred.prediction).all()
    cm = M.forest_confusion_matrix(spark, odd_dir).toPandas()
    assert len(cm) == 4 and cm.n.sum() == len(pred)
    same = M.model_roundtrip(spark, odd_dir).toPandas()
    assert len(same) == len(pred) and same.same.all()
    scores = M.churn_batch_scoring(spark, odd_dir)
    snap = snapshot(spark, odd_dir, ["churn"])
    expected = snap.where(F.col("churn").isNull() | (F.col("churn") == 0)).count()
    assert scores.count() == expected == scores.select("customer_id").distinct().count()
    again = M.churn_batch_scoring(spark, odd_dir)
    assert sorted(scores.collect()) == sorted(again.collect())


def test_cross_validation_shares_scores_of_equal_candidates(spark, odd_dir):
    from churnlab.operators.sampling import stratified_folds
    split = M.split_rows(spark, odd_dir)
    train = stratified_folds(split.where(F.col("split") == "train"), "customer_id", "churn", 3, 43)
    candidates = [(1, None, 5), (2, 3, 5), (3, 30, 5)]
    score, best = C.cross_validate(train, candidates)
    assert score[1] == score[3]
    assert 0 <= min(score.values()) <= max(score.values()) <= 1
    assert best.stages[-1].getNumTrees == 5


def test_cross_validation_scores_all_held_out_rows(spark, odd_dir):
    from churnlab.operators.sampling import stratified_folds
    split = M.split_rows(spark, odd_dir)
    train = stratified_folds(split.where(F.col("split") == "train"), "customer_id", "churn", 3, 43).cache()
    score, _ = C.cross_validate(train, [(1, 3, 5)], max_fit_rows=train.count() // 4)
    want = 0.0
    for fold in range(3):
        fitted_on = C.for_fitting(train.where(F.col("fold") != fold), train.count() // 4)
        model = C.pipeline(C.forest(5, 3)).fit(fitted_on)
        want += model.transform(train.where(F.col("fold") == fold)).agg(F.avg((F.col("prediction") == F.col("churn")).cast("int"))).first()[0] / 3
    assert math.isclose(score[1], want)


def test_compare_models_rows(spark, odd_dir):
    rows = M.compare_models(spark, odd_dir).collect()
    assert [r["model"] for r in rows] == ["random_forest", "logistic_regression", "gradient_boosted_trees"]
    assert len({r["test_rows"] for r in rows}) == 1


def test_saved_pipeline_loads_in_a_new_process(spark, odd_dir, tmp_path):
    import json
    import os
    import subprocess
    import sys

    split = M.split_rows(spark, odd_dir)
    model = M.churn_forest(spark, odd_dir, split)
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "reload-test", tmp_path.name)
    model.write().overwrite().save(path)
    test = split.where(F.col("split") == "test")
    rows_path = path + "-rows"
    test.write.mode("overwrite").parquet(rows_path)
    here = {r["customer_id"]: r["probability"] for r in C.predictions(model, test).collect()}
    script = (
        "import json, sys\n"
        "from pyspark.sql import SparkSession\n"
        "from pyspark.ml import PipelineModel\n"
        "from churnlab.ml import churn as C\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"m = PipelineModel.load({path!r})\n"
        f"rows = s.read.parquet({rows_path!r})\n"
        "print(json.dumps({str(r['customer_id']): r['probability'] for r in C.predictions(m, rows).collect()}))\n")
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]))
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, env=env,
                         timeout=600, check=True).stdout.strip().splitlines()[-1]
    there = {int(k): v for k, v in json.loads(out).items()}
    assert there == here


def test_an_evaluation_never_gets_a_model_of_other_records(spark, odd_dir, tmp_path):
    train = M.split_rows(spark, odd_dir).where(F.col("split") == "train")
    model = C.pipeline(C.logistic_regression()).fit(C.for_fitting(train))
    base = f"{spark.conf.get('spark.checkpoint.dir')}/{tmp_path.name}"
    M.save_model(spark, model, base, "january")
    M.save_model(spark, model, base, "february")
    assert M.load_latest(spark, base, "march") is None
    assert M.load_latest(spark, base, "january") is not None and M.load_latest(spark, base) is not None


def test_fitting_rows_are_bounded_and_the_same_each_time(spark):
    rows = spark.range(20_000).withColumnRenamed("id", C.KEY)
    some = {r[0] for r in C.for_fitting(rows, 1000).collect()}
    assert 850 < len(some) < 1150 and some == {r[0] for r in C.for_fitting(rows.repartition(3), 1000).collect()}
    assert C.for_fitting(rows, 20_000).count() == 20_000


def test_searches_rank_their_candidates(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(C, "GRID_DEPTHS", [None, 3, 30])
    monkeypatch.setattr(C, "GRID_TREES", [2, 4])
    rows = M.churn_grid_search(spark, odd_dir).orderBy("candidate").collect()
    assert [(r.candidate, r.max_depth, r.num_trees) for r in rows] == [(1, None, 2), (2, None, 4), (3, 3, 2), (4, 3, 4), (5, 30, 2), (6, 30, 4)]
    assert rows[0].mean_accuracy == rows[4].mean_accuracy and rows[0].rank < rows[4].rank
    assert [r.candidate for r in sorted(rows, key=lambda r: r.rank)] == [r.candidate for r in sorted(rows, key=lambda r: (-r.mean_accuracy, r.candidate))]
    best = M.best_params(spark, odd_dir).collect()
    assert [tuple(r) for r in best] == [(r.candidate, r.max_depth, r.num_trees, r.mean_accuracy) for r in rows if r.rank == 1]
    drawn = M.random_search(spark, odd_dir).collect()
    assert sorted(r.candidate for r in drawn) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("train,accurate", [(M.logistic_regression_train, True), (M.gbt_train, True), (M.weighted_forest_train, False)])
def test_other_models_report_all_test_customers(spark, train, accurate):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = {r["label"]: r for r in train(spark, folder).collect()}
    classes = dict(M.split_rows(spark, folder).where("split = 'test'").groupBy("churn").count().collect())
    assert list(report) == ["0", "1", "macro", "weighted"]
    assert {c: report[str(c)]["support"] for c in (0, 1)} == classes
    for r in report.values():
        assert all(0 <= r[m] <= 1 for m in ("precision", "recall", "f1"))
    # The weighted recall of all classes is the accuracy.
    if accurate:
        assert report["weighted"]["recall"] >= max(classes.values()) / sum(classes.values()) - 0.02
    else:
        assert report["1"]["recall"] > 0


def test_every_valid_export_line_is_scored_once(spark, odd_dir):
    from churnlab.plans.extract import extract_batch_scoring, extract_csv_ingest
    scores = extract_batch_scoring(spark, odd_dir).toPandas()
    lines = extract_csv_ingest(spark, odd_dir).select("file_name", "line_no", "cust_no").toPandas()
    keys = ["file_name", "line_no", "cust_no"]
    assert sorted(map(str, scores[keys].values.tolist())) == sorted(map(str, lines[keys].values.tolist()))
    assert scores.probability.between(0, 1).all() and ((scores.probability > 0.5).astype(int) == scores.prediction).all()
