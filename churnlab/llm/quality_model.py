"""A quality classifier: regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics. For both classes, a mean and a
covariance shrunk towards its diagonal are estimated from sums over all
labelled documents. A score is the difference of the two Gaussian log
densities, computed from Mahalanobis distances with the inverted Cholesky
factors of both covariances, and turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.words import lists, repeated, word_blocks
from churnlab.session import storage_root

SHRINKAGE, FLOOR = 0.1, 1e-4  # share of the diagonal; least variance
#: What the density difference counts in the odds: statistics of a text depend on one another.
TEMPER = 0.5

_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "sentence": b".,;:'\"-()?", "exclaim": b"!", "symbol": b"#*$%&|<>{}[]=_~^\\/@+"}
_TABLES = []
for _bytes in _CLASSES.values():
    _TABLES.append(np.zeros(256, bool))
    _TABLES[-1][list(_bytes)] = True
FEATURES = ["log_words", "word_length", *_CLASSES, "distinct_words", "same_as_before", "capital_words"]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, words in word_blocks(batch.column("text")):
            n, size = np.maximum(1, words.counts), np.maximum(1, np.diff(words.bounds))
            per_text = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
            before = np.zeros(len(words.starts), bool)
            before[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
            second = words.data[np.minimum(words.starts + 1, len(words.data) - 1)] if len(words.starts) else words.data[:0]
            x = np.stack([np.log1p(words.counts), np.log1p(per_text(words.ends - words.starts, words.first) / n),
                          *(np.sqrt(per_text(t[words.data], words.bounds) / size) for t in _TABLES),
                          np.log1p(words.counts - per_text(repeated(words.owner, words.hashes)[1], words.first)) - np.log1p(words.counts),
                          np.sqrt(per_text(before, words.first) / n), np.sqrt(per_text(_TABLES[0][second], words.first) / n)], 1)
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), lists(x.ravel(), np.full(hi - lo, x.shape[1]))], ["id", "x"])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, x) with the statistics named by ``FEATURES`` of each whole text; null counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_statistics, f"id {rows.schema['id'].dataType.simpleString()}, x array<double>")


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products of each class, one row for each batch and class."""
    for batch in batches:
        x = batch.column("x").values.to_numpy().reshape(-1, len(FEATURES))
        y = batch.column("label").to_numpy()
        one = np.hstack([np.ones((len(x), 1)), x])
        sums = [one[y == k].T @ one[y == k] for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), lists(np.concatenate([s.ravel() for s in sums]), np.full(2, sums[0].size))], ["label", "sums"])


class QuadraticDiscriminant:
    """Mean, inverted Cholesky factor and log prior density of class 0 and class 1."""

    def __init__(self, sums: dict[int, np.ndarray]):
        self.classes = []
        total = sum(s[0, 0] for s in sums.values())
        for s in (sums.get(k) for k in (0, 1)):
            if s is None or not s[0, 0]:
                continue
            mean = s[0, 1:] / s[0, 0]
            cov = s[1:, 1:] / s[0, 0] - np.outer(mean, mean)
            cov = (1 - SHRINKAGE) * cov + SHRINKAGE * np.diag(np.diag(cov)) + FLOOR * np.eye(len(mean))
            factor = np.linalg.cholesky(cov)
            self.classes.append((mean, np.linalg.inv(factor), np.log(s[0, 0] / total), np.log(np.diag(factor)).sum()))
        self.only = None if len(self.classes) == 2 else float(1 in sums and sums[1][0, 0] > 0) if self.classes else 0.5

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.only is not None:
            return np.full(len(x), self.only)
        zero, one = (TEMPER * (-0.5 * (((x - mean) @ inverse.T) ** 2).sum(1) - log_det) + prior for mean, inverse, prior, log_det in self.classes)
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def fit_quality(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QuadraticDiscriminant:
    """Fit on all documents with a label of 0 or 1. Spark adds up the sums; the driver gets two rows."""
    named = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    sums = (statistics.join(named, F.col("id") == F.col("_id")).select("label", "x").mapInArrow(_moments, "label int, sums array<double>")
            .select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("sum"))
            .groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("sums")))
    width = len(FEATURES) + 1
    return QuadraticDiscriminant({r["label"]: np.array(r["sums"]).reshape(width, width) for r in sums.collect()})


def score_quality(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """(id, score): the probability of label 1. With one class in the labels all get it; without labels 0.5."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(x))], ["id", "score"])
    return statistics.mapInArrow(score, f"id {statistics.schema['id'].dataType.simpleString()}, score double")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the ``documents`` table, learned from the labels of four fifths of its documents."""
    storage_root(spark)
    statistics = text_statistics(spark.read.parquet(f"{data_dir}/documents.parquet")).checkpoint()
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out(F.col("doc_id")))
    return (score_quality(statistics, fit_quality(statistics, labels))
            .select(F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
