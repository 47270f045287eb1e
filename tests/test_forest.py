import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlab.ml.forest import Forest, ForestModel, _best_splits, _row_type, bin_limits, grow_tree


def made_up_rows(n, seed=1):
    rng = np.random.default_rng(seed)
    rows = np.zeros(n, _row_type(4))
    rows["x"], rows["weight"] = rng.integers(0, 8, (n, 4)), rng.integers(1, 4, n)
    rows["label"] = rng.random(n) < np.where(rows["x"][:, 1] > 4, 0.8, 0.2)
    return rows


def impurity(rows):
    total = rows["weight"].sum()
    return total - sum(rows["weight"][rows["label"] == c].sum() ** 2 for c in (0, 1)) / total if total else 0.0


def test_splits_lower_the_impurity_most():
    rows, node = made_up_rows(200), np.random.default_rng(2).integers(0, 5, 200)
    tried = np.array([[0, 1], [1, 2], [2, 3], [3, 0], [1, 3]])
    feature, last, gain = _best_splits(node, rows, tried, 8)
    for i in range(5):
        own = rows[node == i]
        falls = {(f, b): impurity(own) - impurity(own[own["x"][:, f] <= b]) - impurity(own[own["x"][:, f] > b]) for f in tried[i] for b in range(7)}
        assert np.isclose(gain[i], max(falls.values())) and np.isclose(falls[feature[i], last[i]], gain[i])


def test_a_tree_tells_all_rows_apart_that_differ():
    rows = made_up_rows(3000)
    rows["label"] = rows["x"].sum(1) > 13
    tree = grow_tree(rows, 8, 4, 30, np.random.default_rng(1))
    at = np.zeros(len(rows), int)
    while (inner := tree["left"][at] >= 0).any():
        right = rows["x"][np.arange(len(rows)), tree["feature"][at]] > tree["bin"][at]
        at = np.where(inner, tree["left"][at] + right, at)
    assert ((tree["share"][at] > 0.5) == rows["label"]).all()


def test_limits_part_few_values_and_share_out_many():
    assert bin_limits(np.array([1.0, 3.0, 3.0, 9.0]), 32) == [2.0, 6.0]
    counts = np.bincount(np.searchsorted(bin_limits(np.random.default_rng(1).random(32_000), 32), np.random.default_rng(1).random(32_000)))
    assert len(counts) == 32 and counts.min() > 990 and counts.max() < 1010


@pytest.fixture(scope="module")
def points(spark):
    rows = spark.range(3000, numPartitions=3).select(F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("c"))
    rows = rows.withColumn("label", (F.sin(F.col("a") * 9) * F.col("b") + F.rand(4) * 0.4 > 0.3).cast("int"))
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows).cache()


def test_a_smaller_forest_equals_one_grown_so(points):
    nodes = lambda model: [tuple(r) for r in model.trees.orderBy("tree").select("tree", "depth", "left", "feature", "bin", "share").collect()]
    large = Forest(numTrees=4, maxDepth=20).fit(points)
    for trees, depth in ((4, 20), (2, 20), (3, 5), (1, 0)):
        assert nodes(large.smaller(trees, depth)) == nodes(Forest(numTrees=trees, maxDepth=depth).fit(points))
    with pytest.raises(ValueError):
        large.smaller(5, 20)


def test_smaller_forests_are_scored_in_one_pass(points, monkeypatch):
    model, sizes = Forest(numTrees=6).fit(points), [(6, 30), (2, 30), (4, 3), (6, 0)]
    right = lambda m: m.transform(points).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    expected = {size: pytest.approx(right(model.smaller(*size)), abs=1e-12) for size in sizes}
    monkeypatch.setattr(ForestModel, "_transform", None)  # sends the whole forest to the tasks
    for rows in (1_000_000, 700):
        monkeypatch.setattr("churnlab.ml.forest._ROWS_AT_ONCE", rows)
        assert model.accuracies(points, sizes) == expected
    with pytest.raises(ValueError):
        model.accuracies(points, [(7, 30)])


def test_a_saved_forest_predicts_the_same_and_well(points, tmp_path):
    model = Forest(numTrees=20).fit(points)
    model.save(str(tmp_path / "forest"))
    predicted = lambda m: m.transform(points).select("probability", "prediction", "label").collect()
    rows = predicted(model)
    assert rows == predicted(ForestModel.load(str(tmp_path / "forest")))
    assert all(r.prediction == (r.probability[1] > 0.5) and abs(sum(r.probability) - 1) < 1e-9 for r in rows)
    assert np.mean([r.prediction == r.label for r in rows]) > 0.9


def test_few_trees_are_sent_at_once(spark, points, monkeypatch):
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: (sent.append(len(value)), broadcast(self, value))[1])
    scored = Forest(numTrees=25, maxDepth=5).fit(points).transform(points)
    assert sum(sent) == 25 and max(sent) <= 10
    assert scored.where("prediction = label").count() > 0.8 * points.count()
