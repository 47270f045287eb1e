"""Language identification with n-gram filters.

Every language has a Bloom filter of its frequent letter n-grams. The filters
are sliced: one table holds, for each position, a mask with a bit for each
language, so three look-ups return all languages that contain an n-gram. The
hits of each language are corrected for its filter's false positives, and the
language with the largest share of a text's n-grams is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.words import mix, text_blocks
from churnlab.session import storage_root

GRAM_BYTES = 4
#: Share of a language's n-grams that one must have to enter the filter; a filter so holds 50,000 at most.
LEAST_SHARE = 2e-5
FILTER_BITS, PROBES = 1 << 19, 3

_LETTER = np.zeros(256, np.uint8)  # lower-case letters stay, bytes of other scripts too; the rest is a gap
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _framed(texts: pa.Array) -> pa.Array:
    """Lower-case texts with a gap at both ends, so that even a short word has an n-gram."""
    return pc.utf8_lower(pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " ", ""))


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of letters and gaps inside one text, and how many begin before each boundary."""
    b = _LETTER[data].astype(np.uint64)
    n = max(0, len(b) - GRAM_BYTES + 1)
    gram = np.zeros(n, np.uint64)
    for i in range(GRAM_BYTES):
        gram = gram << np.uint64(8) | b[i:i + n]
    keep = (gram & np.uint64(0xFFFF)) != 0  # runs of gaps say nothing
    for edge in bounds[1:-1]:
        keep[max(0, edge - GRAM_BYTES + 1):edge] = False
    return gram[keep], np.concatenate([[0], np.cumsum(keep)])[np.minimum(bounds, n)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            texts = _framed(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
            for _, _, data, bounds in text_blocks(texts):
                gram, n = np.unique(_grams(data, bounds)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


class LanguageFilters:
    """Sliced Bloom filters of the n-grams of each language; ties go to the language that comes first."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = list(grams)
        self.slices = np.zeros(((len(grams) + 63) // 64, FILTER_BITS), np.uint64)
        for i, lang in enumerate(self.languages):
            for at in self._positions(grams[lang]):
                self.slices[i // 64, at] |= np.uint64(1 << i % 64)
        share = np.array([np.mean(self._bit(self.slices, i)) for i in range(len(self.languages))])
        self.false_positives = share ** PROBES

    @staticmethod
    def _positions(grams: np.ndarray) -> list[np.ndarray]:
        h = mix(grams)
        return [((h >> np.uint64(20 * i)) % np.uint64(FILTER_BITS)).astype(np.int64) for i in range(PROBES)]

    @staticmethod
    def _bit(masks: np.ndarray, i: int) -> np.ndarray:
        return (masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)

    def shares(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language contains."""
        grams, at = _grams(data, bounds)
        masks = np.bitwise_and.reduce([self.slices[:, p] for p in self._positions(grams)])
        hits = np.stack([np.diff(np.concatenate([[0], np.cumsum(self._bit(masks, i))])[at]) for i in range(len(self.languages))], 1)
        found = hits / np.maximum(1, np.diff(at))[:, None]
        return np.clip((found - self.false_positives) / (1 - self.false_positives), 0, 1)


def learn_languages(examples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn filters from all texts with a language. Only frequent n-grams, a bounded number, reach the driver."""
    counts = (examples.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(total), "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.first("total").alias("total"))
    most_first = sorted(frequent.toLocalIterator(), key=lambda r: (-r["total"], r["lang"]))
    return LanguageFilters({r["lang"]: np.array(r["grams"], np.int64).view(np.uint64) for r in most_first})


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of each whole text from the text alone.

    Returns id, lang_pred and score (0 to 1, the share of n-grams that fit).
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. Ties go to the language with more text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            langs, scores = [], []
            for lo, hi, data, bounds in text_blocks(_framed(batch.column("text"))):
                share = known.shares(data, bounds) if known.languages else np.zeros((hi - lo, 1))
                names = np.array(known.languages or ["und"], object)[share.argmax(1)]
                langs.extend(np.where(letters[lo:hi], names, "und"))
                scores.extend(np.where(letters[lo:hi], share.max(1), 0.0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from three quarters of its documents."""
    storage_root(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs.where(~_held_out(F.col("doc_id")))))
    return found.select(F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), "lang_pred", "score")
