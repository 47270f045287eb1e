"""Pack tokenised documents into sequences of fixed capacity with little padding.

A document first fills whole sequences; what is left of it is cut into parts.
Parts of some thousand documents are dealt to windows by Karmarkar-Karp
differencing: two partial deals are merged so that the fullest windows of one
meet the emptiest of the other, always for the two most uneven deals, until one
deal of near-equal windows is left. If its fullest window exceeds the capacity,
the deal is made again with more windows.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts are at most this long; a task packs the ends of this many documents at a time.
PART, DOCUMENTS = 256, 2048

#: How byte-level BPE vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def near_equal_windows(sizes: np.ndarray, count: int) -> np.ndarray:
    """The window, 0 to ``count`` - 1, of each size, by largest differencing."""
    # A deal holds its non-empty windows, by rising sum. Windows that are merged get a new number, above theirs.
    parent = np.arange(2 * len(sizes))
    deals = [(-int(size), i, np.array([size]), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(deals)
    fresh = len(sizes)
    while len(deals) > 1:
        (_, _, sums, names), (_, age, more, others) = heapq.heappop(deals), heapq.heappop(deals)
        both = max(0, len(sums) + len(more) - count)
        merged = np.arange(fresh, fresh + both)
        parent[names[:both]] = parent[others[:both][::-1]] = merged
        fresh += both
        sums = np.concatenate([sums[:both] + more[:both][::-1], sums[both:], more[both:]])
        names = np.concatenate([merged, names[both:], others[both:]])
        order = np.argsort(sums, kind="stable")
        sums, names = sums[order], names[order]
        uneven = sums[-1] - (sums[0] if len(sums) == count else 0)
        heapq.heappush(deals, (-int(uneven), age, sums, names))
    window = np.zeros(2 * len(sizes), np.int64)
    last = deals[0][3]
    window[last] = np.arange(len(last))
    inner = np.ones(len(window), bool)
    inner[last] = False
    for name in range(fresh - 1, -1, -1):
        if inner[name]:
            window[name] = window[parent[name]]
    return window[:len(sizes)]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size so that none exceeds ``capacity``; their number rises until that holds."""
    count = -(-int(sizes.sum()) // capacity)
    while True:
        window = near_equal_windows(sizes, count)
        excess = int(np.bincount(window, sizes).max()) - capacity
        if excess <= 0:
            return window
        count += 1 + count // 250 + count * excess // (2 * capacity)


class _Packer:
    """Takes documents one by one and gives batches of placed pieces."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.full: list[tuple] = []
        self.parts: list[tuple] = []
        self.ends = 0

    def add(self, row: object, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self.full.append((row, start, ids[start:start + self.capacity], len(ids), self.next, 0))
            self.next += 1
        if whole < len(ids):
            for part in np.array_split(np.arange(whole, len(ids)), -(-(len(ids) - whole) // PART)):
                self.parts.append((row, int(part[0]), ids[part], len(ids)))
            self.ends += 1

    def take(self) -> list[tuple]:
        """All pieces so far, each with its sequence and its place there."""
        placed, sizes = self.full, np.array([len(p[2]) for p in self.parts], np.int64)
        if len(sizes):
            window = fill_windows(sizes, self.capacity)
            used = np.zeros(window.max() + 1, np.int64)
            for part, size, at in zip(self.parts, sizes, window):
                placed.append((*part, self.next + int(at), int(used[at])))
                used[at] += size
            self.next += len(used)
        self.full, self.parts, self.ends = [], [], 0
        return placed


@functools.lru_cache(maxsize=1)
def _encoding(vocabulary: bytes, end: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("pack", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={end: len(ranks)})


def pack_documents(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                   separator: int = 0, end: str = "<|endoftext|>") -> DataFrame:
    """Where each document's tokens lie: (id, start, ids, doc_tokens, sequence, offset), one row for each piece.

    ``vocabulary`` is the content of a rank file of a byte-level BPE model, in
    which ``end`` is the special token after the last rank. A document's tokens
    are those of its whole text and then ``separator``, so that a null or empty
    text has one. ``start`` counts the document's tokens before the piece,
    ``ids`` are its tokens as unsigned little-endian 32-bit numbers, ``sequence``
    numbers the sequence and ``offset`` is the piece's place there. Repeated
    rows are packed each.

    A task packs the documents it reads, so no text or token is shuffled, and a
    task that is run again gives the same sequences. Padding stays near one
    hundredth of the documents' ends.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value, end)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.take()))
            columns[2] = [ids.astype("<u4").tobytes() for ids in columns[2]]
            types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["id", "start", "ids", "doc_tokens", "sequence", "offset"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for row, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                packer.add(row, np.append(ids, np.uint32(separator)))
                if packer.ends == DOCUMENTS or len(packer.full) >= DOCUMENTS:
                    yield placed()
        if packer.full or packer.parts:
            yield placed()

    return rows.mapInArrow(run, f"id {kind}, start long, ids binary, doc_tokens long, sequence long, offset long")


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file on the driver; by default the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of 1,024 tokens from the ``documents`` table, each piece with a checksum of its tokens."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
    return packed.select(F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", F.col("sequence").alias("sequence_id"), "offset")
