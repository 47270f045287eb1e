import re

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlab.ml.smaller_forests import cut_forest


@pytest.fixture(scope="module")
def points(spark):
    rows = spark.range(3000).select(F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("c"))
    rows = rows.withColumn("y", (F.sin(F.col("a") * 9) * F.col("b") + F.rand(4) * 0.4 > 0.3).cast("int"))
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows).cache()


def nodes(model):
    """The printed trees without the model's generated name."""
    return [re.sub(r"uid=\w+", "", t.toDebugString) for t in model.trees]


def test_a_cut_tree_equals_one_grown_to_that_depth(spark, points, tmp_path):
    # Without samples of rows and features a fit has no chance in it, so both can be compared node by node.
    grow = lambda depth: RandomForestClassifier(labelCol="y", numTrees=1, maxDepth=depth, bootstrap=False, featureSubsetStrategy="all", seed=1).fit(points)
    grow(12).save(str(tmp_path / "deep"))
    for depth in (0, 1, 3, 6, 12):
        cut = cut_forest(spark, str(tmp_path / "deep"), str(tmp_path / f"cut{depth}"), 1, depth)
        want = grow(depth)
        assert nodes(cut) == nodes(want)
        votes = lambda m: [r.probability for r in m.transform(points).select("probability").collect()]
        assert votes(cut) == votes(want)


def test_fewer_trees_are_the_first_ones(spark, points, tmp_path):
    model = RandomForestClassifier(labelCol="y", numTrees=5, maxDepth=6, seed=1).fit(points)
    model.save(str(tmp_path / "five"))
    cut = cut_forest(spark, str(tmp_path / "five"), str(tmp_path / "three"), 3, 6)
    assert cut.getNumTrees == 3 and nodes(cut) == nodes(model)[:3]
    with pytest.raises(ValueError):
        cut_forest(spark, str(tmp_path / "five"), str(tmp_path / "six"), 6, 6)
