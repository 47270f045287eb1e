"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model's pieces and its byte fallback are compiled into a transducer whose
states are the pieces last written: reading a piece's characters writes its id.
A step from one piece to the next weighs nothing if the model, given both
pieces' text alone, would write the same two, and infinity if it would merge
across them. In the tropical semiring the path of finite weight is unique, and
it is the model's own encoding. No piece reaches over the start of a word, so a
worker composes each distinct word once and remembers it for its later tasks.
Words also share the paths of their beginnings.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.words import lists

SPACE = "▁"
#: Words that a worker remembers; beyond that it starts anew, as it does with two thirds as many pairs of pieces or beginnings of words.
REMEMBERED = 600_000
#: Words share the paths of beginnings up to this many characters.
SHARED = 8


class PieceTransducer:
    """A byte-pair model of SentencePiece, compiled from its file's content."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        special = lambda i: p.is_control(i) or p.is_unknown(i) or p.is_unused(i)
        self.bytes = {int(p.id_to_piece(i)[1:-1], 16): i for i in range(size) if p.is_byte(i)}
        self.ids = {p.id_to_piece(i): i for i in range(size) if not p.is_byte(i) and not special(i)}
        self.pieces = {i: x for x, i in self.ids.items()}
        self.score = {x: p.get_score(i) for x, i in self.ids.items()}
        self.unknown = p.unk_id()
        self.longest = max(map(len, self.ids))
        # Two characters that no piece has side by side part a word for good.
        self.inner = {x[i:i + 2] for x in self.ids for i in range(len(x) - 1)}
        # A word is a run of spaces and what follows up to the next one.
        inside = any(SPACE in x.lstrip(SPACE) for x in self.ids)
        self.split = (lambda text: [text]) if inside else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.output = {i: x.replace(SPACE, " ").encode() for x, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.prefix = p.normalize("a").startswith(SPACE)
        self.words: dict[str, bytes] = {}
        self.steps: dict[int, bool] = {}
        self.ends: dict[str, int] = {}

    def _joins(self, one: str, two: str) -> bool:
        """Would merging both texts together leave exactly these two pieces? Merges go by score, then from the left."""
        parts, edge = [*one, *two], len(one)
        while len(parts) > 2:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None or at == edge - 1:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            edge -= at < edge
        return one + two not in self.score

    def _compose(self, word: str) -> bytes:
        """Ids of the shortest path over one word."""
        known, steps, ends, out = self.ids.get, self.steps, self.ends, []
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.inner), len(word)]
        for start, end in zip(cuts[-2::-1], cuts[:0:-1]):
            part = word[start:end]
            # The piece that ends the path of finite weight over the first n characters; -1 for the byte fallback.
            last = [-1] * (len(part) + 1)
            for n in range(1, len(part) + 1):
                begin = part[:n] if n <= SHARED else None
                if begin in ends:
                    last[n] = ends[begin]
                    continue
                for i in range(max(0, n - self.longest), n):
                    piece = known(part[i:n])
                    if piece is None:
                        continue
                    before = last[i]
                    if before >= 0:
                        free = steps.get(before << 32 | piece)
                        if free is None:
                            free = steps[before << 32 | piece] = self._joins(self.pieces[before], self.pieces[piece])
                        if not free:
                            continue
                    last[n] = piece
                    break
                if begin:
                    ends[begin] = last[n]
            n = len(part)
            while n:
                if last[n] >= 0:
                    out.append(last[n])
                    n -= len(self.pieces[last[n]])
                else:
                    out += [self.bytes[b] for b in reversed(part[n - 1].encode())] if self.bytes else [self.unknown]
                    n -= 1
        for memory in (steps, ends):
            if 3 * len(memory) > 2 * self.remembered:
                memory.clear()
        return np.array(out[::-1], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        parts = []
        for word in self.split(self.processor.normalize(text)):
            ids = self.words.get(word)
            if ids is None:
                ids = self._compose(word)
                if len(word) < 64:
                    if len(self.words) >= self.remembered:
                        self.words.clear()
                    self.words[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; control pieces have none, and broken byte sequences become replacement characters."""
        text = b"".join([self.output.get(i, b"") for i in ids.tolist()]).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@functools.lru_cache(maxsize=1)
def _transducer(model: bytes, remembered: int) -> PieceTransducer:
    """One for all tasks of a worker process, with the words it remembers."""
    return PieceTransducer(model, remembered)


def _with_transducer(docs: DataFrame, model: bytes, work, schema: str, remembered: int = REMEMBERED) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value, remembered)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                yield work(transducer, batch.slice(i, 256))

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", remembered: int = REMEMBERED) -> DataFrame:
    """(id, pieces, n_pieces, exact): the piece ids of each whole text, and whether decoding gives the text back.

    ``model`` is the content of a SentencePiece byte-pair model file. A null
    text has null pieces and an empty one none; both count as exact. A text is
    inexact where the model's normaliser changes it or where it holds the
    model's own space sign. Worker processes keep the words they have met for
    their next tasks, up to ``remembered`` of them (well over 100 MB for 600,000).
    Fewer take more time, and leave memory to the application's other jobs.
    """
    def work(transducer: PieceTransducer, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        ids = [transducer.encode(t or "") for t in texts]
        sizes = np.array([len(x) for x in ids])
        exact = [transducer.decode(x) == (t or "") for x, t in zip(ids, texts)]
        pieces = lists(np.concatenate(ids), sizes)
        pieces = pc.if_else(pc.is_valid(batch.column("text")), pieces, pa.scalar(None, pieces.type))
        return pa.RecordBatch.from_arrays([batch.column("id"), pieces, pa.array(sizes), pa.array(exact)], ["id", "pieces", "n_pieces", "exact"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _with_transducer(rows, model, work, f"id {rows.schema['id'].dataType.simpleString()}, pieces array<int>, n_pieces long, exact boolean", remembered)


def decode_texts(encoded: DataFrame, model: bytes, id_col: str = "id", pieces_col: str = "pieces") -> DataFrame:
    """(id, text) from piece ids; null pieces give a null text."""
    def work(transducer: PieceTransducer, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [transducer.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None for x in batch.column("pieces")]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))
    return _with_transducer(rows, model, work, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def read_model(path: str | None = None) -> bytes:
    """The content of a model file on the driver; by default the byte-pair model in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of the ``documents`` table."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model()).withColumnRenamed("id", "doc_id")
