"""Whitening of embeddings: rotate and scale vectors so that their leading components are uncorrelated with variance 1.

The covariance matrix is never built. Its products with a few columns at a time
are sums over the centred vectors, made where the vectors lie, and the leading
eigenpairs come from those products by Jacobi-Davidson. Only blocks of
(dimensions x columns) numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.eigenpairs import leading_eigenpairs
from churnlab.llm.vectors import is_finite, scaled_rows
from churnlab.session import storage_root


#: Vectors that a task multiplies at a time, if there are as many.
BLOCK = 32_768


@dataclass
class Whitening:
    """What is learned from the distinct vectors: their number, the sum of each dimension, and the leading eigenpairs.

    ``trace`` is the total variance; ``identity_error`` is the largest entry of
    the whitened vectors' covariance matrix minus the identity.
    """

    count: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def _sum_over(blocks: DataFrame, dimensions: int, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up ``work(rows)`` over all blocks; its result has the same length everywhere."""
    dtype = np.int64 if kind == "long" else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = work(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, dimensions)).astype(dtype)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = blocks.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(parts.collect())], dtype)


def fit_whitening(vectors: DataFrame, vector_col: str, dimensions: int, rows: int, components: int = 4, scale: int = 256) -> Whitening | None:
    """Learn from each distinct vector of floor(scale * component) once; None for an empty table. ``rows`` is the table's size."""
    storage_root(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([scaled_rows(batch.column(0), 1).tobytes()], pa.binary())], ["block"])

    whole = F.transform(vector_col, lambda v: F.floor(scale * v.cast("double")))
    # Every product is a pass over these blocks, so small ones would cost more than their vectors.
    distinct = vectors.select(whole.alias("x")).distinct().coalesce(-(-rows // BLOCK) or 1)
    blocks = distinct.mapInArrow(pack, "block binary").checkpoint()
    first = _sum_over(blocks, dimensions, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(first):
        return None
    sums, count = [int(s) for s in first[:-1]], int(first[-1])
    mean = np.array([s / count for s in sums])

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ columns)).ravel()
        return _sum_over(blocks, dimensions, part, "double").reshape(columns.shape) / count

    values, found = leading_eigenpairs(covariance_times, dimensions, components)
    trace = _sum_over(blocks, dimensions, lambda x: np.array([((x - mean) ** 2).sum()]), "double")[0] / count
    varies = values > 1e-12 * trace
    values, found = values[varies], found[:, varies]
    whitener = found / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ whitener
        return (white.T @ white).ravel()
    error = np.abs(_sum_over(blocks, dimensions, moments, "double").reshape(len(values), -1) / count - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(count, sums, values, found, trace, float(error))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened components of each vector: (id, component, whitened, explained, count, deviation, identity_error).

    Vectors are taken as whole numbers floor(scale * component). Those that are
    null or hold null or non-finite components take no part, nor do those of
    another length than most have (on ties, the longer). Every repeated row gets
    its results, but equal vectors count once in what is learned. Components
    are numbered from 1 by falling variance; those without variance are left
    out, so a table of equal vectors has no rows, like an empty one.
    ``explained`` is the component's share of the total variance. ``deviation``
    is the exact squared distance from the mean, times the square of ``count``,
    as decimal(38,0).
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_finite(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions, rows = (lengths["length"], lengths["count"]) if lengths else (1, 0)
    usable = usable.where(F.size("vector") == dimensions)
    fit = fit_whitening(usable, "vector", dimensions, rows, components, scale)
    schema = (f"id {usable.schema['id'].dataType.simpleString()}, component int, whitened double, explained double, "
              "count long, deviation decimal(38,0), identity_error double")
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    mean, whitener = np.array([s / fit.count for s in fit.sums]), fit.vectors / np.sqrt(fit.values)
    explained, k = fit.values / fit.trace if len(fit.values) else fit.values, len(fit.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled_rows(batch.column("vector"), scale)
            # Whole numbers of any size where 64 bits could overflow.
            reach = fit.count * (np.abs(x).max(initial=0) + max(map(abs, fit.sums)) / fit.count)
            kind = np.int64 if dimensions * reach ** 2 < 2 ** 62 else object
            away = x.astype(np.int64).astype(kind) * fit.count - np.array(fit.sums, kind)
            deviation = pa.array([int(d) for d in (away ** 2).sum(1)], pa.decimal128(38, 0))
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(((x - mean) @ whitener).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), fit.count)), deviation.take(pa.array(each)), pa.array(np.full(len(each), fit.identity_error)),
            ], ["id", "component", "whitened", "explained", "count", "deviation", "identity_error"])

    return usable.mapInArrow(project, schema)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of the ``embeddings`` table; a deviation beyond 64 bits is null."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet")).select(
        F.col("id").alias("vec_id"), "component", F.col("count").alias("n"), F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", "explained", "identity_error")
