"""Find credentials in texts, by pattern and by novelty.

Known formats are found by pattern. Other secrets are strings near words such
as "key" or "credential" that look random: each candidate is compressed with
zstandard after its surroundings, primed with a dictionary of common code and
identifier words. Names and prose cost few bytes more; random strings cost
nearly their whole entropy and are reported. A secret may go on over the next
lines, and the body of a private key block is a secret as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = ("assign", "access", "hex", "novel")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: A candidate: a long unbroken string with a digit, at most so far behind a sensitive word.
_SENSITIVE = re.compile(r"key|secret|token|passw|passphrase|credential|auth|bearer|private|signature|session|cookie|pwd", re.I | re.A)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
REACH, CONTEXT = 40, 200
#: Bytes that a character of a random string costs at least; names made of words cost less.
LEAST_NOVELTY = 0.9
#: The same for a line that continues a secret: base64 holds 0.75 bytes a character, and the lines around have paid for its alphabet.
LEAST_CONTINUED = 0.6

_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
#: From one line of a wrapped string to the next, also through quotes, comment marks and an escaped line feed.
_BREAK = re.compile(r"[^A-Za-z0-9\n]{0,20}[\n\\][^A-Za-z0-9\n]{0,20}")
#: The short last line of a wrapped string.
_REST = re.compile(r"[^A-Za-z0-9\n]{0,20}\n[^A-Za-z0-9\n]{0,20}?([A-Za-z0-9+/_=-]{1,19})(?=[^A-Za-z0-9\n]{0,20}(?:\n|\Z))")

#: Words that are common in code and configuration, to prime the compressor.
CODE_WORDS = """
access account action address admin api application apikey args array async attribute auth authorization await aws
base64 bearer boolean bucket buffer build bytes cache callback class client code column command comment commit
component config configuration connection const constructor container content context cookie count create credential
current data database date debug default delete description development directory document domain element email
enabled encoding endpoint environment error event exception export extends false field file filter final float folder
format function get github google handler hash header host html http https identifier image implements import index
info input instance int integer interface item java javascript json key label language length library license list
local localhost location logger main manager map master message method model module name namespace node null number
object option output package page parameter parent parse password path pattern permission port prefix private
production project property protected protocol provider public python query queue range read record redirect region
registry release remote replace repository request require resource response result return role root route row
schema script search secret section select self server service session set settings signature size source stack start
state static status storage string struct style submit subject success super switch system table target template test
text thread time timeout timestamp title token top transaction true type undefined update upload url user username
utils uuid value variable vector version view void warning web widget width window workflow write www
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789
""".split()


class _Novelty:
    """Marginal compressed size of a string after its surroundings."""

    def __init__(self):
        words = " ".join(CODE_WORDS)
        primer = " ".join([words.upper(), words.title(), words]).encode()
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                                   write_checksum=False, write_content_size=False)

    def __call__(self, around: str, candidate: str) -> float:
        size = lambda x: len(self.compressor.compress(x.encode()))
        return (size(around + candidate) - size(around)) / len(candidate)


def _key_bodies(text: str) -> list[tuple[int, int]]:
    """Where private key blocks hold their key: all between the first and last line, if most of it is key material."""
    found = []
    for head in _KEY_BLOCK.finditer(text):
        end = text.find("-----", head.end())
        body = text[head.end():end] if end >= 0 and text.startswith("-----END", end) else ""
        if 2 * sum(len(x) for x in _CANDIDATE.findall(body)) > len(body):
            found.append((head.end() + len(body) - len(body.lstrip()), head.end() + len(body.rstrip())))
    return found


def find_secrets(text: str, novelty: _Novelty) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by the order of ``KINDS``."""
    assigned = [m for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans = [("assign", m.start(), m.end()) for m in assigned]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    bodies = _key_bodies(text)
    values = {m.end(): m.start(2) for m in assigned}
    known = sorted([x[1:] for x in spans] + bodies)
    spans += [("novel", *x) for x in bodies]
    at, last = 0, None  # last: the secret that the next line may continue
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        if any(a < end for a, _ in known[at:at + 1]):
            last = (values[end], end) if end in values else None
            continue
        continued = last and end - start <= last[1] - last[0] and _BREAK.fullmatch(text, last[1], start)
        if not continued and not any(c.isdigit() for c in m[0]):
            continue
        least = LEAST_CONTINUED if continued else LEAST_NOVELTY
        if ((continued or _SENSITIVE.search(text, max(0, start - REACH), start))
                and novelty(text[max(0, start - CONTEXT):start] + text[end:end + CONTEXT], m[0]) >= least):
            spans.append(("novel", start, end))
            if continued and end - start == last[1] - last[0] and (rest := _REST.match(text, end)):
                spans.append(("novel", *rest.span(1)))
            last = (start, end)
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    novelty = _Novelty()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(t.as_py() or "", novelty)] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for each row of ``docs``: where its whole text holds secrets.

    ``spans`` lists kind, start and end (exclusive, in code points); spans of
    different kinds may overlap. Null and empty texts have none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scan, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}")


def redact_secrets(docs: DataFrame, text_col: str = "text", chars_col: str = "n_chars", mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret; columns stay as they are.

    ``chars_col``, where ``docs`` has it, is set anew for changed texts.
    """
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = _Novelty()
        for batch in batches:
            names = batch.schema.names
            texts, changed = [], []
            for value in batch.column(text_col):
                text, parts, at = value.as_py(), [], 0
                for _, start, end in find_secrets(text or "", novelty):
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                changed.append(bool(parts))
                texts.append("".join(parts) + text[at:] if parts else text)
            batch = batch.set_column(names.index(text_col), text_col, pa.array(texts, pa.string()))
            if chars_col in names:
                old, i = batch.column(chars_col), names.index(chars_col)
                new = [len(t) if c else n.as_py() for t, c, n in zip(texts, changed, old)]
                batch = batch.set_column(i, chars_col, pa.array(new, old.type))
            yield batch
    return docs.mapInArrow(redact, StructType(docs.schema.fields))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts and spans for each document."""
    named = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return (scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select(F.col("id").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                    F.sha2(named(F.filter("spans", lambda x: x["kind"] != "novel")), 256).alias("base_sha256"),
                    named(F.col("spans")).alias("spans"), count("novel").alias("n_novel")))
