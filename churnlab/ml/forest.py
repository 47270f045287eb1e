"""A random forest for two classes whose trees grow in tasks of their own.

Deep trees have about a third as many nodes as rows, so a hundred of them are far
larger than the table they are fitted on, and as objects on the driver they need
gigabytes. Here the forest is a table with one row for each tree:

1. Each feature is cut into at most ``maxBins`` bins, so a row takes a byte for
   each feature.
2. Every task deals its rows to all trees, each as often as a bootstrap sample
   draws it.
3. Each tree grows level by level: a node tries some features at random and is
   split where the Gini impurity falls most. Sibling leaves that predict the same
   class become one.

A tree that stops at some depth is the upper part of the same tree grown deeper,
so a fitted forest also gives every smaller one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.session import storage_root

TREE_SCHEMA = "tree int, depth int, left array<int>, feature array<tinyint>, bin array<smallint>, share array<float>, importance array<double>"
#: Rows that the limits of the bins are read from, and nodes that are split at once.
_LIMIT_ROWS, _NODES = 20_000, 4096
#: Most trees that are sent at once, and most trees and about as many rows that a task scores at once when forests are compared.
_TREES_AT_ONCE, _ROWS_AT_ONCE = 10, 1_000_000
#: Smaller falls of impurity are rounding.
_LEAST_GAIN = 1e-9


def _row_type(features: int) -> np.dtype:
    return np.dtype([("x", np.uint8, (features,)), ("label", np.uint8), ("weight", np.float32)])


def bin_limits(values: np.ndarray, bins: int) -> list[float]:
    """Limits between at most ``bins`` bins of about equal numbers of values."""
    distinct, counts = np.unique(values, return_counts=True)
    middle = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return middle.tolist()
    part = np.minimum(counts.cumsum() * bins // len(values), bins - 1)
    return middle[part[:-1] < part[1:]].tolist()


def _binned(x: pa.Array, limits: list[list[float]]) -> np.ndarray:
    rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(limits))
    return np.column_stack([np.searchsorted(cuts, rows[:, i]) for i, cuts in enumerate(limits)]).astype(np.uint8)


def _dealt(limits: list[list[float]], trees: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that packs the rows each tree draws from a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            rows = np.zeros(batch.num_rows, _row_type(len(limits)))
            rows["x"], rows["label"] = _binned(batch.column("x"), limits), batch.column("label").to_numpy()
            weight, rng = batch.column("weight").to_numpy(), np.random.default_rng([seed, partition, number])
            packed = []
            for _ in range(trees):
                drawn = rng.poisson(1, len(rows))
                rows["weight"] = drawn * weight
                packed.append(rows[drawn > 0].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(trees, dtype=np.int32)), pa.array(np.full(trees, (partition << 32) + number)), pa.array(packed, pa.binary())],
                                             ["tree", "place", "rows"])

    return run


def _best_splits(node: np.ndarray, rows: np.ndarray, tried: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the feature and the last bin on its left, and how much the weighted impurity falls."""
    nodes, k = tried.shape
    x = np.take_along_axis(rows["x"], tried[node], 1)
    cell = ((rows["label"].astype(np.int64) * nodes + node)[:, None] * k + np.arange(k)) * bins + x
    # One array for each class.
    left = np.bincount(cell.ravel(), np.repeat(rows["weight"], k), 2 * nodes * k * bins).reshape(2, nodes, k, bins).cumsum(3)
    left, whole = left[..., :-1], left[..., -1:]
    right = whole - left
    n_left, n_right, n = left[0] + left[1], right[0] + right[1], whole[0] + whole[1]
    some = (n_left > _LEAST_GAIN * n) & (n_right > _LEAST_GAIN * n)
    pure = lambda side, size: np.divide(side[0] * side[0] + side[1] * side[1], size, out=np.zeros_like(size), where=size > 0)
    gain = np.where(some, pure(left, n_left) + pure(right, n_right) - pure(whole, n), 0).reshape(nodes, -1)
    best = gain.argmax(1)
    at = np.arange(nodes)
    return tried[at, best // (bins - 1)], best % (bins - 1), np.where(gain[at, best] > _LEAST_GAIN * n[:, 0, 0], gain[at, best], 0)


def smaller_tree(tree: dict, max_depth: int) -> dict:
    """``tree`` cut at ``max_depth``, with sibling leaves of the same class made one."""
    left, churned = tree["left"].copy(), tree["share"] > 0.5
    levels = [np.zeros(1, np.int64)]
    while len(inner := levels[-1][left[levels[-1]] >= 0]):
        if len(levels) > max_depth:
            left[inner] = -1
            break
        levels.append(np.concatenate([left[inner], left[inner] + 1]))
    for level in reversed(levels):
        inner = level[left[level] >= 0]
        a = left[inner]
        left[inner[(left[a] < 0) & (left[a + 1] < 0) & (churned[a] == churned[a + 1])]] = -1
    keep, depth = np.zeros(len(left), bool), 0
    keep[0] = True
    for level in levels:
        inner = level[keep[level] & (left[level] >= 0)]
        keep[left[inner]] = keep[left[inner] + 1] = True
        depth += len(inner) > 0
    number, leaf = np.cumsum(keep) - 1, left < 0
    return tree | {"depth": depth, "left": np.where(leaf, -1, number[left])[keep], "share": tree["share"][keep],
                   **{c: np.where(leaf, 0, tree[c])[keep] for c in ("feature", "bin")}}


def grow_tree(rows: np.ndarray, bins: int, tried: int, max_depth: int, rng: np.random.Generator) -> dict:
    """Grow a tree; the children of a node have neighbouring numbers, ``left`` is the first or -1."""
    features = rows["x"].shape[1]
    importance = np.zeros(features)
    node, level, number = np.zeros(len(rows), np.int64), [], 1
    total = np.bincount(rows["label"], rows["weight"], 2)[None]
    for depth in range(max_depth + 1):
        size = len(total)
        left, feature, split = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        level.append((left, feature, split, total[:, 1] / np.maximum(total.sum(1), np.finfo(float).tiny)))
        mixed = np.flatnonzero(total.min(1) > 0)
        if depth == max_depth or not len(mixed):
            break
        # Rows of mixed nodes, ordered by node.
        place = np.full(size, -1)
        place[mixed] = np.arange(len(mixed))
        node = place[node]
        order = np.argsort(node, kind="stable")[np.count_nonzero(node < 0):]
        rows, node = rows[order], node[order]
        gain = np.zeros(len(mixed))
        for lo in range(0, len(mixed), _NODES):
            hi = min(lo + _NODES, len(mixed))
            a, b = np.searchsorted(node, [lo, hi])
            some = np.argpartition(rng.random((hi - lo, features)), tried - 1, 1)[:, :tried]
            feature[mixed[lo:hi]], split[mixed[lo:hi]], gain[lo:hi] = _best_splits(node[a:b] - lo, rows[a:b], some, bins)
        np.add.at(importance, feature[mixed], gain)
        parents = gain > 0
        left[mixed[parents]] = number + 2 * np.arange(parents.sum())
        number += 2 * parents.sum()
        stay = parents[node]
        rows, node = rows[stay], node[stay]
        right = rows["x"][np.arange(len(rows)), feature[mixed[node]]] > split[mixed[node]]
        node = 2 * (np.cumsum(parents) - 1)[node] + right
        total = np.bincount(node * 2 + rows["label"], rows["weight"], 4 * parents.sum()).reshape(-1, 2)
        if not len(total):
            break
    left, feature, split, share = (np.concatenate(x) for x in zip(*level))
    return smaller_tree({"left": left, "feature": feature, "bin": split, "share": share.astype(np.float32), "importance": importance / max(importance.sum(), 1e-300)}, max_depth)


def _tree_table(tree: int, grown: dict) -> pa.Table:
    kinds = {"left": pa.int32(), "feature": pa.int8(), "bin": pa.int16(), "share": pa.float32(), "importance": pa.float64()}
    return pa.table({"tree": pa.array([tree], pa.int32()), "depth": pa.array([grown["depth"]], pa.int32()),
                     **{c: pa.array([grown[c]], pa.list_(kind)) for c, kind in kinds.items()}})


def _arrays(tree: pa.Table | pa.RecordBatch, i: int) -> dict:
    return {c: tree[c][i].values.to_numpy() for c in ("left", "feature", "bin", "share", "importance")}


class _ForestParams(HasFeaturesCol, HasLabelCol, HasWeightCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "longest way from the root to a leaf", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a feature, 2 to 255", TypeConverters.toInt)


class Forest(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits ``numTrees`` trees; each node tries the square root of the number of features.

    Labels are 0 and 1. A fit with the same seed on the same partitions grows the
    same trees. The rows that one tree draws must fit in a task, at a byte for
    each feature and five more."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", weightCol=None, numTrees=100, maxDepth=30, maxBins=32, seed=42):
        super().__init__()
        self._setDefault(numTrees=100, maxDepth=30, maxBins=32, seed=42)
        self._set(**{name: value for name, value in self._input_kwargs.items() if value is not None})

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        get = self.getOrDefault
        trees, depth, seed, bins = get("numTrees"), get("maxDepth"), get("seed"), get("maxBins")
        storage_root(dataset.sparkSession)
        weight = F.col(get("weightCol")).cast("double") if self.isDefined("weightCol") else F.lit(1.0)
        rows = dataset.select(vector_to_array(get("featuresCol")).alias("x"), F.col(get("labelCol")).cast("int").alias("label"), weight.alias("weight")).checkpoint()
        sample = rows.select("x").sample(min(1.0, _LIMIT_ROWS / max(1, rows.count())), seed).toArrow()["x"].combine_chunks()
        if not len(sample):
            raise ValueError("a forest needs rows to fit")
        limits = [bin_limits(column, bins) for column in sample.flatten().to_numpy().reshape(len(sample), -1).T]
        row_type, tried = _row_type(len(limits)), max(1, math.isqrt(len(limits)))

        def grow(drawn: pa.Table) -> pa.Table:
            tree = drawn["tree"][0].as_py()
            own = np.frombuffer(b"".join(drawn.sort_by("place")["rows"].to_pylist()), row_type)
            return _tree_table(tree, grow_tree(own, bins, tried, depth, np.random.default_rng([seed, tree])))

        dealt = rows.mapInArrow(_dealt(limits, trees, seed), "tree int, place long, rows binary")
        grown = dealt.repartition(trees, "tree").groupBy("tree").applyInArrow(grow, TREE_SCHEMA).checkpoint()
        return self._copyValues(ForestModel(limits=limits)._of(grown))


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.trees.coalesce(8).write.parquet(f"{path}/trees")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> "ForestModel":
        return super().load(path)._of(self.sparkSession.read.parquet(f"{path}/trees"))


class ForestModel(Model, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest. ``trees`` has a row for each tree: its depth, its nodes as arrays and
    its share of each feature in the fall of impurity.

    ``transform`` adds ``probability``, the mean share of class 1 in the leaves that a row
    falls into, as a vector of both classes, and ``prediction``."""

    limits = Param(Params._dummy(), "limits", "limits between the bins of each feature", TypeConverters.toListListFloat)

    @keyword_only
    def __init__(self, *, limits=None):
        super().__init__()
        self._set(**self._input_kwargs)
        self._sent = None

    def _of(self, trees: DataFrame) -> "ForestModel":
        self.trees, self._sent = trees, None
        return self

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader(cls)

    @property
    def getNumTrees(self) -> int:
        return self.getOrDefault("numTrees")

    def smaller(self, num_trees: int, max_depth: int) -> "ForestModel":
        """The forest of the first ``num_trees`` trees, none deeper than ``max_depth``."""
        if num_trees > self.getNumTrees:
            raise ValueError(f"the forest has only {self.getNumTrees} trees")

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, tree in enumerate(batch["tree"].to_pylist()):
                    yield from _tree_table(tree, smaller_tree(_arrays(batch, i), max_depth)).to_batches()

        model = self.copy({self.numTrees: num_trees, self.maxDepth: max_depth})
        return model._of(self.trees.where(F.col("tree") < num_trees).mapInArrow(cut, TREE_SCHEMA))

    def accuracies(self, dataset: DataFrame, sizes: list[tuple[int, int]]) -> dict[tuple[int, int], float]:
        """The accuracy of each smaller forest, given by its number of trees and depth, in one pass over ``dataset``.

        A few trees meet a part of the rows in a task, so no task and not the
        driver holds the forest; only counts are collected."""
        at_once, most = math.gcd(_TREES_AT_ONCE, *(n for n, _ in sizes)), max(n for n, _ in sizes)
        if most > self.getNumTrees:
            raise ValueError(f"the forest has only {self.getNumTrees} trees")
        rows = dataset.select(vector_to_array(self.getOrDefault("featuresCol")).alias("x"), F.col(self.getOrDefault("labelCol")).cast("int").alias("label"))
        # Written once: shares of the same rows are added up by their place.
        packed = rows.mapInArrow(_packed_rows(self.getOrDefault("limits")), "place long, n int, x binary, label binary").checkpoint()
        parts = -(-(packed.agg(F.sum("n")).first()[0] or 0) // _ROWS_AT_ONCE)
        if not parts:
            raise ValueError("accuracy needs rows")
        part = F.pmod(F.xxhash64("place"), F.lit(parts)).alias("part")
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        some = packed.select("*", part, every(most // at_once).alias("group"))
        trees = self.trees.where(F.col("tree") < most).select("*", F.expr(f"tree DIV {at_once}").alias("group"), every(parts).alias("part"))
        shares = (some.groupBy("part", "group").cogroup(trees.groupBy("part", "group"))
                  .applyInArrow(_summed_shares(sorted({d for _, d in sizes}), len(self.getOrDefault("limits"))), "place long, group long, depth int, share binary, label binary"))
        counted = shares.groupBy("place").applyInArrow(_right_counts(sizes, at_once), "trees int, depth int, right long, n long")
        return {(r["trees"], r["depth"]): r["right"] / r["n"] for r in counted.groupBy("trees", "depth").agg(F.sum("right").alias("right"), F.sum("n").alias("n")).collect()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._sent is None:
            # The driver passes on a few trees at a time and never holds the forest.
            packed = self.trees.mapInArrow(_packed_trees, "tree int, depth int, nodes binary, share binary").coalesce(8).toLocalIterator()
            self._sent = [dataset.sparkSession.sparkContext.broadcast(some) for some in iter(lambda: [tuple(r) for r in islice(packed, _TREES_AT_ONCE)], [])]
        sent, limits = self._sent, self.getOrDefault("limits")

        def shares(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            whole = sorted((tree for some in sent for tree in some.value), key=lambda tree: tree[0])
            trees = [(depth, np.frombuffer(nodes, np.int64), np.frombuffer(share, np.float32)) for _, depth, nodes, share in whole]
            for x in columns:
                yield pa.array(_share_sums(trees, _binned(x, limits)) / len(trees))

        # Stated here, since annotations of nested functions are strings in this module.
        shares.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
        one = F.arrow_udf(shares, "double")(vector_to_array(self.getOrDefault("featuresCol")))
        return (dataset.withColumn("_share", one).withColumn("probability", array_to_vector(F.array(1 - F.col("_share"), F.col("_share"))))
                .withColumn("prediction", (F.col("_share") > 0.5).cast("double")).drop("_share"))


def _packed_rows(limits: list[list[float]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns each batch into one row: bins and labels as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if batch.num_rows:
                label = batch.column("label").to_numpy().astype(np.uint8)
                yield pa.RecordBatch.from_pydict({"place": pa.array([(partition << 32) + number]), "n": pa.array([len(label)], pa.int32()),
                                                  "x": pa.array([_binned(batch.column("x"), limits).tobytes()], pa.binary()), "label": pa.array([label.tobytes()], pa.binary())})

    return run


def _summed_shares(depths: list[int], features: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that adds up the shares of class 1 over some trees, cut at each depth, for packed rows."""

    def run(rows: pa.Table, trees: pa.Table) -> pa.Table:
        found = []
        if not len(rows):  # by chance no rows were dealt to this part
            return pa.table({c: pa.array([], kind) for c, kind in (("place", pa.int64()), ("group", pa.int64()), ("depth", pa.int32()), ("share", pa.binary()), ("label", pa.binary()))})
        x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.uint8).reshape(-1, features)
        ends = np.cumsum(rows["n"].to_numpy())[:-1]
        for depth in depths:
            cut = [smaller_tree(_arrays(trees, i), depth) for i in range(len(trees))]
            share = _share_sums([_packed(tree, tree["depth"]) for tree in cut], x)
            found.append(pa.table({"place": rows["place"], "group": rows["group"], "depth": pa.array(np.full(len(rows), depth, np.int32)),
                                   "share": pa.array([s.tobytes() for s in np.split(share, ends)], pa.binary()), "label": rows["label"]}))
        return pa.concat_tables(found)

    return run


def _right_counts(sizes: list[tuple[int, int]], at_once: int) -> Callable[[pa.Table], pa.Table]:
    """A function that counts the rows of one place that each smaller forest predicts right."""

    def run(shares: pa.Table) -> pa.Table:
        label = np.frombuffer(shares["label"][0].as_py(), np.uint8)
        group, depth = shares["group"].to_numpy(), shares["depth"].to_numpy()
        right = []
        for trees, d in sizes:
            own = np.flatnonzero((depth == d) & (group < trees // at_once))
            total = sum(np.frombuffer(shares["share"][i].as_py()) for i in own.tolist())
            right.append(np.count_nonzero((total / trees > 0.5) == label))
        return pa.table({"trees": pa.array([t for t, _ in sizes], pa.int32()), "depth": pa.array([d for _, d in sizes], pa.int32()),
                         "right": pa.array(right, pa.int64()), "n": pa.array([len(label)] * len(sizes), pa.int64())})

    return run


def _packed(tree: dict, depth: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Nodes as single numbers: first child, feature and bin. A leaf leads to itself."""
    leaf = tree["left"] < 0
    first = np.where(leaf, np.arange(len(leaf)), tree["left"]).astype(np.int64)
    return depth, first << 16 | tree["feature"].astype(np.int64) << 8 | np.where(leaf, 255, tree["bin"]), tree["share"]


def _packed_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each tree with its packed nodes and their shares as bytes."""
    for batch in batches:
        for i, tree in enumerate(batch["tree"].to_pylist()):
            depth, nodes, share = _packed(_arrays(batch, i), batch["depth"][i].as_py())
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "depth": pa.array([depth], pa.int32()),
                                              "nodes": pa.array([nodes.tobytes()], pa.binary()), "share": pa.array([share.tobytes()], pa.binary())})


def _share_sums(trees: list[tuple[int, np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    flat, row = x.ravel(), np.arange(len(x)) * x.shape[1]
    total = np.zeros(len(x))
    for depth, nodes, share in trees:
        at = np.zeros(len(x), np.int64)
        for _ in range(depth):
            node = nodes[at]
            at = (node >> 16) + (flat[row + (node >> 8 & 255)] > (node & 255))
        total += share[at]
    return total
