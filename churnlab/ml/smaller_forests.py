"""Smaller forests cut out of a fitted one.

A tree grows from the top down, so one that stops at depth 10 is the upper part
of the same tree grown to depth 30, and the first 50 of 200 trees are a forest
of 50. One fit of the largest forest therefore gives every smaller one. The cut
works on the node table that MLlib saves with a forest, one tree for each task;
the result is an ordinary model that MLlib loads and scores with.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _cut_at(max_depth: int) -> Callable[[pa.Table], pa.Table]:
    """A function that cuts the nodes of one tree below ``max_depth``.

    As in a fit, two sibling leaves that predict the same class become one.
    Nodes are numbered from the root, each before its left and then its right
    subtree, and stay so."""

    def cut(tree: pa.Table) -> pa.Table:
        tree = tree.combine_chunks()
        order = np.argsort(pa.compute.struct_field(tree["nodeData"], "id").to_numpy())
        tree = tree.take(pa.array(order))
        nodes = tree["nodeData"].combine_chunks()
        field = lambda name: nodes.field(name).to_numpy(zero_copy_only=False).copy()
        left, right, prediction = field("leftChild"), field("rightChild"), field("prediction")
        levels = [np.zeros(1, left.dtype)]
        while len(levels) <= max_depth and len(levels[-1]):
            inner = levels[-1][left[levels[-1]] >= 0]
            levels.append(np.concatenate([left[inner], right[inner]]))
        if len(levels) > max_depth:
            left[levels[max_depth]] = right[levels[max_depth]] = -1
        keep = np.zeros(len(left), bool)
        keep[np.concatenate(levels)] = True
        for level in reversed(levels[:-1]):
            inner = level[left[level] >= 0]
            a, b = left[inner], right[inner]
            same = (left[a] < 0) & (left[b] < 0) & (prediction[a] == prediction[b])
            keep[a[same]] = keep[b[same]] = False
            left[inner[same]] = right[inner[same]] = -1
        number = np.cumsum(keep, dtype=left.dtype) - 1
        changed = {"id": number, "leftChild": np.where(left < 0, -1, number[left]),
                   "rightChild": np.where(right < 0, -1, number[right])}
        columns = [pa.array(changed[f.name].astype(np.int32)) if f.name in changed else nodes.field(f.name) for f in nodes.type]
        data = pa.StructArray.from_arrays(columns, [f.name for f in nodes.type])
        return pa.table({"treeID": tree["treeID"], "nodeData": data}).filter(pa.array(keep))

    return cut


def cut_forest(spark: SparkSession, saved: str, target: str, num_trees: int, max_depth: int) -> RandomForestClassificationModel:
    """The first ``num_trees`` trees of the forest saved in the folder ``saved``,
    none deeper than ``max_depth``, written to the folder ``target``."""
    about = json.loads(spark.read.text(f"{saved}/metadata").first()[0])
    if num_trees > about["numTrees"]:
        raise ValueError(f"the saved forest has only {about['numTrees']} trees")
    about["numTrees"] = num_trees
    about["paramMap"].update(numTrees=num_trees, maxDepth=max_depth)
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{target}/metadata")
    trees = spark.read.parquet(f"{saved}/treesMetadata")
    trees.where(F.col(trees.columns[0]) < num_trees).write.parquet(f"{target}/treesMetadata")
    nodes = spark.read.parquet(f"{saved}/data").where(F.col("treeID") < num_trees)
    nodes.groupBy("treeID").applyInArrow(_cut_at(max_depth), nodes.schema).write.parquet(f"{target}/data")
    return RandomForestClassificationModel.load(target)
