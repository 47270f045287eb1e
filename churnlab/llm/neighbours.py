"""Approximate nearest neighbours over stable random projections.

Vectors are projected to a few dimensions with Gaussian weights, so a projected
squared distance over the true one follows a chi-square distribution. Blocks of
vectors are indexed by a kd-tree of the projections. A query takes the tree's
leaves from near to far and measures their vectors exactly, until the
chi-square test says that a closer vector would have been met already.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.session import storage_root

DIMENSIONS, LEAF = 10, 64
#: Chance that a true neighbour has been met when the search stops.
CONFIDENCE = 0.99
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split at the median of the widest side until a leaf is small."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        at = todo.pop()
        if len(at) <= LEAF:
            done.append(at)
            continue
        side = np.ptp(points[at], axis=0).argmax()
        at = at[np.argpartition(points[at, side], len(at) // 2)]
        todo += [at[:len(at) // 2], at[len(at) // 2:]]
    return done


def _stop_ratio(dimensions: int) -> float:
    """The value that chi-square stays below with ``CONFIDENCE``; closed form for even dimensions."""
    tail = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if tail(middle) > 1 - CONFIDENCE else (low, middle)
    return high


def _least_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Positions of the rows that are among the ``most`` smallest ids of their vector."""
    same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, same))
    first = np.searchsorted(same[order], same[order])
    return order[np.arange(len(order)) - first < most]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's nearest vectors of one block, in double precision."""
    # No query returns more than k copies of a vector, and its own id may be one more.
    vectors = vectors + 0.0  # one zero for both signs
    keep = _least_copies(ids, vectors, k + 1)
    ids, vectors = ids[keep], vectors[keep]
    weights = np.random.default_rng(17).standard_normal((vectors.shape[1], DIMENSIONS))
    points, at = vectors @ weights, queries @ weights
    leaves = _leaves(points)
    low, high = (np.stack([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    stop, out = _stop_ratio(DIMENSIONS), []
    for q in range(len(queries)):
        gap = (np.maximum(0, np.maximum(low - at[q], at[q] - high)) ** 2).sum(1)
        rounding = 1e-18 * (queries[q] ** 2).sum()
        order, best, found = np.argsort(gap), np.zeros(0), np.zeros(0, np.int64)
        for i in range(0, len(order), 4):
            if len(best) >= k and gap[order[i]] > stop * best[k - 1] ** 2 + rounding:
                break
            near = np.concatenate([leaves[x] for x in order[i:i + 4]])
            near = near[ids[near] != query_ids[q]]
            found = np.concatenate([found, near])
            best = np.concatenate([best, np.sqrt(((vectors[near] - queries[q]) ** 2).sum(1))])
            first = np.lexsort((ids[found], best))[:k]
            found, best = found[first], best[first]
        out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[found], "score": best}))
    return pd.concat(out)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: query_id, rank, vec_id, score.

    Both tables have the two named columns. A query's own id is no candidate;
    ties go to the smaller id; rows repeated with the same id and vector count
    once. Vectors that are null, zero, or hold null or non-finite components
    take no part, and only vectors of the query's length are compared. Every
    vector is indexed. Blocks of vectors meet blocks of queries, so no task
    holds either table.
    """
    storage_root(vectors.sparkSession)
    x = F.col("vector")
    usable = (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(x, lambda v: v != 0)
    clean = lambda df: (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                        .where(F.col("id").isNotNull() & x.isNotNull() & usable).dropDuplicates(["id", "vector"]))
    every, asked = clean(vectors), clean(queries)
    blocks = max(1, math.ceil(vectors.count() / BLOCK_VECTORS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    number = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = every.select("id", "vector", F.size(x).alias("length"), number(blocks).alias("block")).withColumn("part", others(query_blocks))
    right = asked.select("id", "vector", F.size(x).alias("length"), number(query_blocks).alias("part")).withColumn("block", others(blocks))
    keys = ["length", "block", "part"]

    def search(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if block.empty or part.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(block["id"].to_numpy(), np.stack(block["vector"]), part["id"].to_numpy(), np.stack(part["vector"]), k)

    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every hundredth id of the ``embeddings`` table among all its rows."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
