"""k-means over all vectors that measures few distances after the first round.

Each vector keeps its cluster and a lower bound on its distance to every other
centroid. When centroids move, the bound is loosened by geometry: a cluster's
vectors lie in a sphere, and in the plane through the sphere's centre and a
moving centroid, the angle at which the centroid sees the sphere tells how much
closer it can have come. That is less than the way it went. A vector keeps its
cluster while its own centroid is nearer than the bound; all others are measured
against every centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.vectors import is_finite, scaled_rows
from churnlab.session import storage_root


def closest_approach(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector of its sphere.

    Clusters' vectors lie within ``radii`` of the ``old`` centroids. As a
    centroid goes a way of length w, a vector's distance to it falls by at most
    w * cos(angle), with the angle at its old place between its way and the
    vector. The smallest such angle is that of the sphere's centre less half the
    angle under which the sphere is seen.
    """
    way = new - old
    length = np.linalg.norm(way, axis=1)
    apart = old[:, None, :] - old[None, :, :]  # from the moving centroid (second) to the sphere's centre (first)
    distance = np.linalg.norm(apart, axis=2)
    inside = distance <= radii[:, None]
    scale = np.where(distance * length == 0, 1.0, distance * length)
    towards = np.arccos(np.clip((apart * way).sum(2) / scale, -1, 1))
    half = np.arcsin(np.where(inside, 1.0, radii[:, None] / np.where(inside, 1.0, distance)))
    nearer = length * np.where(inside, 1.0, np.cos(np.maximum(0, towards - half)))
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(1) if len(old) > 1 else np.zeros(1)


def _assign(rows: DataFrame, centroids: np.ndarray, nearer: np.ndarray | None, scale: int) -> DataFrame:
    """Nearest centroid of each vector, its squared distance, and the distance below which no other centroid lies."""
    squares = (centroids ** 2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled_rows(batch.column("vector"), scale)
            if nearer is None:
                cluster, others, scan = np.zeros(len(x), np.int32), np.zeros(len(x)), np.arange(len(x))
                own = np.zeros(len(x))
            else:
                cluster = batch.column("cluster").to_numpy(zero_copy_only=False).copy()
                others = batch.column("others").to_numpy(zero_copy_only=False) - nearer[cluster]
                own = ((x - centroids[cluster]) ** 2).sum(1)
                # Bounds carry rounding errors; distances between whole numbers do not.
                scan = np.flatnonzero(np.sqrt(own) >= others * (1 - 1e-9) - 1e-6)
            if len(scan):
                far = (x[scan] ** 2).sum(1)[:, None] - 2 * x[scan] @ centroids.T + squares
                best, at = far.argmin(1), np.arange(len(scan))
                cluster[scan], own[scan] = best, far[at, best]
                far[at, best] = np.inf
                others[scan] = np.sqrt(np.maximum(0, far.min(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cluster), pa.array(own), pa.array(others)],
                ["id", "vector", "cluster", "square", "others"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(run, f"id {kinds['id']}, vector {kinds['vector']}, cluster int, square double, others double")


def cluster_vectors(vectors: DataFrame, seeds: DataFrame, rounds: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of a few centroids that ``rounds`` of k-means have moved.

    Returns (id, cluster, distance) for each vector, and the final centroids.
    Vectors, all of one length, count as whole numbers floor(scale * component);
    ``distance`` is the squared distance, exact while these stay below two
    million. ``seeds`` holds the first centroids as such whole numbers in its column
    ``x``, in order of ``number``. A tie goes to the smaller number. A round
    puts each centroid at the rounded-down mean of its vectors; one without
    vectors stays. Repeated rows count each. Vectors and seeds must be free of
    null and non-finite components. Without seeds there are no rows.
    """
    storage_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    centroids = np.array([r["x"] for r in seeds.orderBy("number").select("x").collect()], np.float64)
    if not len(centroids):
        return rows.where("false").select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    nearer = None
    for _ in range(rounds):
        rows = _assign(rows, centroids, nearer, scale).checkpoint()
        sums = [F.sum(F.floor(scale * F.col("vector")[i].cast("double"))) for i in range(centroids.shape[1])]
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for cluster, size, square, total in rows.groupBy("cluster").agg(F.count("*"), F.max("square"), F.array(*sums)).collect():
            moved[cluster], radii[cluster] = [t // size for t in total], np.sqrt(square) * (1 + 1e-12)
        nearer, centroids = closest_approach(centroids, moved, radii), moved
    rows = _assign(rows, centroids, nearer, scale).select("id", "cluster", F.col("square").cast("long").alias("distance")).checkpoint()
    return rows, centroids


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = 40, dimensions: int = 64, scale: int = 256) -> DataFrame:
    """Clusters of the ``embeddings`` table, started from vectors that a hash of their ids picks."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = vectors.where(is_finite(F.col("embedding")) & (F.size("embedding") == dimensions))
    number = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    seeds = vectors.select(number.alias("number"), F.transform("embedding", lambda v: F.floor(scale * v.cast("double"))).alias("x"))
    found, centroids = cluster_vectors(vectors, seeds.orderBy(F.asc_nulls_last("number"), "x").limit(clusters), scale=scale)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(str(int(x)) for x in centroids[c]).encode()).hexdigest())
             for c in inertia]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
