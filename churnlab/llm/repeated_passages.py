"""Remove passages that occur more than once, within or across documents.

A passage is a window of 35 words. Each window is filed under the 12-word
sequence in it whose hash is smallest, its minimizer, so equal windows are filed
alike, and neighbouring windows with one minimizer form a run. A run that looks
the same wherever its minimizer occurs stands for all of its windows in one row.
Only where runs with one minimizer differ are windows compared one by one, once
for each distinct run and at its place in the source. Nothing is drawn pair by
pair, and the rows follow the number of runs, about one for twelve words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.words import Words, covered, repeated, word_blocks
from churnlab.session import storage_root

PASSAGE_WORDS, EDGE_WORDS = 35, 12


def _entries(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Windows (their first words) and the smallest edge hash in each."""
    at = np.arange(max(0, len(words.starts) - PASSAGE_WORDS + 1))
    at = at[words.owner[at] == words.owner[at + PASSAGE_WORDS - 1]]
    if not len(at):
        return at, np.zeros(0, np.uint64)
    edge = np.arange(len(words.starts) - EDGE_WORDS + 1)
    least, reach, span = words.sequences(edge, edge + EDGE_WORDS), 1, PASSAGE_WORDS - EDGE_WORDS + 1
    while reach < span:  # least[i] is the minimum of ``reach`` edges from i on
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return at, least[at]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, words in word_blocks(batch.column("text")):
            at, entry = _entries(words)
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (entry[1:] != entry[:-1]) | (np.diff(at) != 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            again = repeated(np.cumsum(new), words.sequences(at, at + PASSAGE_WORDS))[0]
            owner = words.owner[at[first]]
            begin = words.first[owner]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(lo + owner)), pa.array(entry[first].view(np.int64)),
                 pa.array(words.sequences(at[first], at[last] + PASSAGE_WORDS).view(np.int64)),
                 pa.array((at[first] - begin).astype(np.int32)), pa.array((at[last] - begin).astype(np.int32)),
                 pa.array(np.bincount(np.cumsum(new)[again] - 1, minlength=len(first)) > 0)],
                ["text_key", "entry", "path", "first", "last", "loops"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, words in word_blocks(batch.column("text")):
            own = batch.column("paths").slice(lo, hi - lo)
            path, first, last, n = (pc.struct_field(own.flatten(), f).to_numpy() for f in ("path", "first", "last", "n"))
            length = last - first + 1
            offset = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            begin = np.repeat(words.first[:-1], pc.list_value_length(own).to_numpy()) + first
            at = np.repeat(begin, length) + offset
            one, two = (words.sequences(at, at + PASSAGE_WORDS, second).view(np.int64) for second in (False, True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(path, length)), pa.array(offset.astype(np.int32)), pa.array(one), pa.array(two), pa.array(np.repeat(n, length))],
                ["path", "offset", "one", "two", "n"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, total = [], [], []
        for lo, hi, words in word_blocks(batch.column("text")):
            for i in range(hi - lo):
                own, n = slice(words.first[i], words.first[i + 1]), int(words.counts[i])
                keep = np.ones(n, bool)
                spans = batch.column("windows")[lo + i]
                if spans.is_valid:
                    keep = ~covered(np.unique(spans.values.flatten().to_numpy()), PASSAGE_WORDS, n)
                starts, lengths = words.starts[own][keep], (words.ends - words.starts)[own][keep] + 1
                at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
                text = words.data[np.minimum(at, len(words.data) - 1)]
                text[np.cumsum(lengths) - 1] = 32
                texts.append(text[:-1].tobytes().decode())
                total.append(n)
                removed.append(n - int(keep.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                         ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the words of passages that also start anywhere else.

    Returns a row for each row of ``docs``: id, n_words, n_removed and kept_text
    (words left, joined by one space). All copies of a passage go, also those
    in rows repeated with the same id. Null, empty and blank texts give no
    words and an empty text. Only the two named columns are read.
    """
    storage_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    paths = rows.select("text_key", "text").mapInArrow(_paths, "text_key long, entry long, path long, first int, last int, loops boolean")
    entries = (paths.groupBy("entry").agg(F.count("*").alias("n"), F.min("path").alias("x"), F.max("path").alias("y"), F.max("loops").alias("loop"))
               .where("n > 1 OR loop").select("entry", (F.col("loop") | (F.col("x") != F.col("y"))).alias("branches")))
    found = paths.join(entries, "entry").groupBy("text_key", "first", "last", "path", "branches").agg(F.count("*").alias("n")).checkpoint()

    straight = found.where("NOT branches").select("text_key", F.sequence("first", "last").alias("windows"))
    sources = (found.where("branches").groupBy("path").agg(F.sum("n").alias("n"), F.min(F.struct("text_key", "first", "last")).alias("at"))
               .groupBy(F.col("at.text_key").alias("text_key")).agg(F.collect_list(F.struct("path", "at.first", "at.last", "n")).alias("paths")))
    # With the columns of the last join, so that both read one shuffle of the texts.
    windows = (rows.join(sources, "text_key").dropDuplicates(["text_key"])
               .mapInArrow(_windows, "path long, offset int, one long, two long, n long"))
    twice = windows.groupBy("one", "two").agg(F.sum("n").alias("total")).where("total > 1").select("one", "two")
    offsets = windows.join(twice, ["one", "two"]).groupBy("path").agg(F.collect_set("offset").alias("offsets"))
    branched = (found.where("branches").join(offsets, "path")
                .select("text_key", F.transform("offsets", lambda x: x + F.col("first")).alias("windows")))
    marked = straight.unionByName(branched).groupBy("text_key").agg(F.collect_list("windows").alias("windows"))
    return (rows.join(marked, "text_key", "left").select("id", "text", "windows")
            .mapInArrow(_kept, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of the ``documents`` table, as a digest."""
    return (remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
