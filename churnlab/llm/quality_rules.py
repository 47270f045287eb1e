"""Quality rules with cross-document line frequency.

A document fails the base rules if it has too few words or repeats itself. The
lines of all documents are normalised (white space and ASCII case) and hashed,
and the distinct documents that hold a line are counted for each host. Lines
above the limit are boilerplate; a document that has too little left without
them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlab.llm.words import Words, covered, lists, range_hashes, repeated, text_blocks
from churnlab.session import storage_root

LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW_WORDS = 10, 20, 5
#: A line is boilerplate if more documents of a host hold it than this. Ordinary texts repeat
#: lines of fewer than SEVERAL_WORDS words too; those must also be in this share of the host's.
LINE_DOCUMENTS, LINE_SHARE, SEVERAL_WORDS = 20, 0.02, 5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class _Lines:
    """The lines that have a word, and the hashes of their normalised text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        words = Words(data, bounds, lower=True)
        breaks = np.union1d(np.flatnonzero(data == 10) + 1, bounds)  # where lines start
        first = np.searchsorted(words.starts, breaks)
        some = np.flatnonzero(np.diff(first))
        self.starts, self.ends, self.n_words = breaks[some], breaks[some + 1], np.diff(first)[some]
        self.owner = np.searchsorted(bounds, self.starts, "right") - 1
        self.hashes = words.sequences(first[some], first[some + 1])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, bounds in text_blocks(batch.column("text")):
            n, words, lines = hi - lo, Words(data, bounds), _Lines(data, bounds)
            total = lambda flags, at=None: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds if at is None else at])
            in_word = np.zeros(len(data) + 1, np.int8)
            in_word[words.starts] += 1
            in_word[words.ends] -= 1
            chars = (np.cumsum(in_word, dtype=np.int8)[:-1] > 0) & ((data & 0xC0) != 0x80)
            at, hashes = words.windows(WINDOW_WORDS)
            again = covered(at[repeated(words.owner[at], hashes)[0]], WINDOW_WORDS, len(words.starts))
            # A line's own text ends before its line feed.
            ends = lines.ends - (data[lines.ends - 1] == 10)
            dup = repeated(lines.owner, range_hashes(data.astype(np.uint64) + np.uint64(1), lines.starts, ends))[1]
            stats = [words.counts, total(chars), total(_SYMBOLS[data]), np.bincount(lines.owner[dup], minlength=n), total(again, words.first)]
            count = np.bincount(lines.owner, minlength=n)
            keep = [batch.column(c).slice(lo, n) for c in ("id", "host", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [*keep, *(pa.array(x.astype(np.int64)) for x in stats), lists(lines.hashes.view(np.int64), count), lists(lines.n_words.astype(np.int32), count)],
                ["id", "host", "text_key", *_STATS, "lines", "line_words"])


def _frequent_lines(texts: DataFrame, documents: int, share: float) -> DataFrame:
    """(host, line) of lines that too many distinct documents of the host hold."""
    size = texts.groupBy("host").agg((F.count("*") * share).alias("limit"))
    # Distinct numbers are found by hashing; distinct structs would be compared pair by pair.
    def distinct(several: bool):
        own = F.filter(F.arrays_zip("lines", "line_words"), lambda x: (x["line_words"] >= SEVERAL_WORDS) == F.lit(several))
        return F.transform(F.array_distinct(F.transform(own, lambda x: x["lines"])), lambda x: F.struct(x.alias("line"), F.lit(several).alias("several")))
    count = (texts.select("host", F.explode(F.concat(distinct(True), distinct(False))).alias("x"))
             .groupBy("host", F.col("x.line").alias("line"), F.col("x.several").alias("several")).agg(F.count("*").alias("n")))
    return (count.where(F.col("n") > documents).join(size.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")))
            .where(F.col("several") | (F.col("n") > F.col("limit"))).select(F.col("host").alias("_host"), F.col("line").alias("_line")))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  line_documents: int = LINE_DOCUMENTS, line_share: float = LINE_SHARE) -> DataFrame:
    """Judge each document by its words and by its host's boilerplate lines.

    Returns a row for each row of ``docs``: id, host, text_key, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    boilerplate_words, boilerplate (hashes of its boilerplate lines, null
    without any) and kept. A null text has no words and fails. A null host is a
    host of its own. Documents of a host with the same text count as one, so
    exact copies don't make each other's lines boilerplate.
    """
    storage_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                       F.xxhash64(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, host string, text_key long, {', '.join(f'{c} long' for c in _STATS)}"
    digests = rows.mapInArrow(_digests, f"{kinds}, lines array<long>, line_words array<int>").checkpoint()
    texts = digests.select("host", "text_key", "lines", "line_words").dropDuplicates(["host", "text_key"])
    found = (texts.select("host", "text_key", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
             .join(_frequent_lines(texts, line_documents, line_share), F.col("host").eqNullSafe(F.col("_host")) & (F.col("x.lines") == F.col("_line")))
             .groupBy(F.col("host").alias("_host"), F.col("text_key").alias("_text"))
             .agg(F.sum("x.line_words").alias("boilerplate_words"), F.collect_set("_line").alias("boilerplate")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("boilerplate_words", F.lit(0))
    return (digests.join(found, F.col("host").eqNullSafe(F.col("_host")) & (F.col("text_key") == F.col("_text")), "left")
            .select("id", "host", "text_key", *_STATS, failed.alias("base_failed"), F.coalesce("boilerplate_words", F.lit(0)).alias("boilerplate_words"),
                    "boilerplate", (~failed & (left >= LEAST_WORDS)).alias("kept")))


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", chars_col: str = "n_chars") -> DataFrame:
    """The documents that pass, without their boilerplate lines; columns stay as they are.

    ``chars_col``, where ``docs`` has it, is set anew for changed texts.
    """
    verdicts = (quality_rules(docs, id_col, text_col, host_col).where("kept")
                .select(F.col("host").alias("kept_host"), F.col("text_key").alias("kept_text"), "boilerplate").dropDuplicates(["kept_host", "kept_text"]))
    packed = docs.select(F.struct("*").alias("doc"), F.col(host_col).cast("string").alias("host"), F.xxhash64(F.col(text_col)).alias("text_key"))
    passed = packed.join(verdicts, F.col("host").eqNullSafe(F.col("kept_host")) & (F.col("text_key") == F.col("kept_text")))
    extra = "boilerplate"
    while extra in docs.columns:
        extra += "_"

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for lo, _, data, bounds in text_blocks(batch.column(text_col)):
                lines = _Lines(data, bounds)
                first = np.searchsorted(lines.owner, np.arange(len(bounds)))
                for i in range(len(bounds) - 1):
                    own = slice(first[i], first[i + 1])
                    drop = np.isin(lines.hashes[own].view(np.int64), batch.column(extra)[lo + i].values.to_numpy())
                    keep = np.ones(bounds[i + 1] - bounds[i], bool)
                    for a, b in zip(lines.starts[own][drop], lines.ends[own][drop]):
                        keep[a - bounds[i]:b - bounds[i]] = False
                    texts.append(data[bounds[i]:bounds[i + 1]][keep].tobytes().decode())
            names = batch.schema.names
            yield batch.set_column(names.index(text_col), text_col, pa.array(texts, pa.string())).select([c for c in names if c != extra])

    schema = StructType(docs.schema.fields)
    changed = passed.where("boilerplate IS NOT NULL").select("doc.*", F.col("boilerplate").alias(extra)).mapInArrow(without, schema)
    if chars_col in docs.columns:
        changed = changed.withColumn(chars_col, F.length(text_col).cast(docs.schema[chars_col].dataType))
    return passed.where("boilerplate IS NULL").select("doc.*").unionByName(changed)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules over the ``documents`` table, with its sources as hosts."""
    return (quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select(F.col("id").alias("doc_id"), *_STATS, "base_failed", "kept", "boilerplate_words"))
