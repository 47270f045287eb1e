"""Near-duplicate documents by MinHash.

1. Every text becomes its set of distinct five-word shingles, and the set
   becomes 192 minima of universal hashes, cut into 32 bands of 6. Two sets of
   similarity 0.85 share a band with a probability over 0.9999997.
2. Equal sets are one class; a class that shares a band with no other is done.
3. In each shared band, every class is compared with the band's smallest one.
   A comparison starts with the signatures: one bit of each minimum, and 1,024
   parity bits that each tell whether an odd number of shingles falls on them.
   Parities of two sets differ in at most as many bits as the sets differ in
   shingles, so this test loses nothing. What passes is confirmed on the full sets.
4. Bands that still hold different components may miss links. Their classes
   meet once more by their rarest shingles: similar sets must share one among
   the first few, so no link is lost, and a template that thousands of otherwise
   different texts share, being common, brings none of them together.
5. Confirmed links are joined into components by alternating stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components
from churnlab.llm.words import Words, lists, mix, word_blocks
from churnlab.session import storage_root

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 6
#: Signature bits that may differ: five standard deviations more than at similarity 0.8.
MOST_DIFFERING_BITS = 40
PARITY_BITS = 1024
#: Pairs of classes under one shingle that one task may go through.
COMPARED_AT_ONCE = 100_000_000
_MINIMA_WORDS, _PARITY_WORDS = BANDS * BAND_ROWS // 64, PARITY_BITS // 64

_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 64, BANDS * BAND_ROWS, np.uint64) | np.uint64(1)
_OFFSETS = _rng.integers(0, 1 << 64, BANDS * BAND_ROWS, np.uint64)
_SLICE = 512  # shingles hashed at once, to stay in the processor's cache


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    at, hashes = words.windows(SHINGLE_WORDS)
    cuts = np.searchsorted(at, words.first)
    for i, n in enumerate(words.counts):
        if n >= SHINGLE_WORDS:
            yield np.unique(hashes[cuts[i]:cuts[i + 1]])
        elif n:
            yield words.sequences(words.first[i:i + 1], words.first[i + 1:i + 2])
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash over a set of shingles."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _SLICE):
        np.minimum(least, (np.multiply.outer(_FACTORS, shingles[i:i + _SLICE]) + _OFFSETS[:, None]).min(1), out=least)
    return least


def _band_keys(least: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, words in word_blocks(batch.column("text"), lower=True):
            size, low, high, bands, bits = [], [], [], [], []
            for s in shingle_sets(words):
                size.append(len(s))
                low.append(mix(s).sum(dtype=np.uint64))
                high.append(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                if len(s):
                    least = signature(s)
                    bands.append(_band_keys(least))
                    parity = np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
                    bits.append(np.packbits(np.concatenate([mix(least) & np.uint64(1), parity.astype(np.uint64)]).astype(bool)).view(np.uint64))
            some = np.array(size) > 0
            whole = [np.concatenate(x or [np.zeros(0, np.uint64)]).view(np.int64) for x in (bands, bits)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(lo, hi - lo), batch.column("text_key").slice(lo, hi - lo), pa.array(np.array(size, np.int64)),
                 pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                 lists(whole[0], some * BANDS), lists(whole[1], some * (_MINIMA_WORDS + _PARITY_WORDS))],
                ["id", "text_key", "n_shingles", "node", "check", "bands", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, words in word_blocks(batch.column("text"), lower=True):
            sets = list(shingle_sets(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(lo, hi - lo), lists(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]))],
                ["node", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))


def _differing(bits: list[str]) -> Column:
    return sum((F.bit_count(F.col(f"a_{x}").bitwiseXOR(F.col(f"b_{x}"))) for x in bits), F.lit(0))


def _near_enough(parities: list[str], percent: int) -> Column:
    """Sets of similarity p differ in at most (1 - p) / (1 + p) of both sizes together."""
    return (100 + percent) * _differing(parities) <= (100 - percent) * (F.col("a_n") + F.col("b_n"))


def _by_rare_shingles(classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``classes`` (node, n, component, columns of parity bits) of different components that can be similar enough.

    With shingles in one order for all sets, from rare to common, the first
    shingle that similar sets share is followed by all others they share. So it
    comes early in both: the larger set has at least ``percent`` of its own
    shingles left from there on, and what is left of either must suffice for
    the similarity of both. These tests and that of the parities are made while
    classes meet, so only pairs that pass become rows. A shingle with very many
    classes is cut into squares of bounded work, for separate tasks."""
    entries = sets.join(classes.select("node"), "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    common = entries.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    ordered = (entries.join(common, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("held", "shingle"))).alias("common"))
               .join(classes, "node").withColumn("own", F.col("n") - F.size("common")))
    early = (ordered.withColumn("reach", F.expr(f"n - ({percent} * n + 99) DIV 100 + 1 - own")).where("reach > 0")
             .select("node", "n", "component", "own", F.posexplode(F.expr("slice(common, 1, CAST(reach AS INT))")).alias("at", "x"))
             .select("node", "n", "component", F.col("x.shingle").alias("shingle"), F.expr("n - own - at").alias("rest")).checkpoint())
    # Of two components that meet, one is not the shingle's largest, so the largest is never compared with itself.
    groups = (early.groupBy("shingle", "component").agg(F.count("*").alias("held"))
              .groupBy("shingle").agg(F.max(F.struct("held", "component")).alias("most"), F.sum("held").alias("held")).where("held > most.held")
              .select("shingle", F.col("most.component").alias("largest"),
                      F.expr(f"CAST(ceil(sqrt((held - most.held) * held / {COMPARED_AT_ONCE})) AS INT)").alias("cuts")))
    bits = [c for c in classes.columns if c not in ("node", "n", "component")]
    met = (early.join(groups, "shingle").join(classes.select("node", *bits), "node")
           .withColumn("minor", F.expr("component <> largest")).withColumn("own_cut", F.expr("pmod(xxhash64(node), cuts)"))
           .withColumn("cut", F.explode(F.expr("sequence(0L, cuts - 1L)"))).checkpoint())
    side = lambda x, rows, cols: rows.select("shingle", *(F.col(c).alias(k) for c, k in zip(("own_cut", "cut"), cols)),
                                             *(F.col(c).alias(f"{x}_{c}") for c in ("node", "n", "component", "rest", "minor", *bits)))
    return (side("a", met.where("minor"), ("row", "column")).join(side("b", met, ("column", "row")), ["shingle", "row", "column"])
            .where("a_component <> b_component AND (NOT b_minor OR a_node < b_node)")
            .where(f"{100 + percent} * least(a_rest, b_rest) >= {percent} * (a_n + b_n)").where(_near_enough(bits, percent))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more.

    Only the two named columns are read. Returns a row for each row of
    ``docs``: id, text_key (a hash of the text), n_shingles, component_id
    (the smallest id reachable over links) and kept (id equals component_id).
    Texts that are null, empty or blank have an empty set and stand alone.
    Repeated rows get equal results. A null id is never a component_id unless
    all of its group have none; such a row is kept. ``percent`` must be at
    least 80, which the signatures are laid out for.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    storage_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    digests = rows.mapInArrow(_digests, "id long, text_key long, n_shingles long, node long, check long, bands array<long>, bits array<long>").checkpoint()
    some = digests.where("n_shingles > 0")
    keys = some.groupBy("node", "check").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("pivot")).where("n > 1").drop("n")
    members = keys.join(shared, "band").checkpoint()
    classes = (some.join(members.select("node").distinct(), "node", "left_semi").groupBy("node")
               .agg(F.min(F.struct("id", "text_key")).alias("source"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")).checkpoint())
    texts = (rows.join(classes.select("node", F.col("source.id").alias("own"), "source.text_key"), "text_key").where("id <=> own")
             .select("node", "text"))
    sets = texts.mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"]).checkpoint()

    parts = [f"bits{i}" for i in range(_MINIMA_WORDS + _PARITY_WORDS)]
    classes = classes.select("node", "source", "n", *(F.col("bits")[i].alias(x) for i, x in enumerate(parts)))
    alike = (_differing(parts[:_MINIMA_WORDS]) <= MOST_DIFFERING_BITS) & _near_enough(parts[_MINIMA_WORDS:], percent)
    side = lambda x: classes.select(F.col("node").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ("n", *parts)))
    similar = lambda pairs: _confirmed(pairs.join(side("a"), "a").join(side("b"), "b").where(alike).select("a", "b"), sets, percent)
    links = similar(members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct())

    found = connected_components(links)
    placed = members.join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("band")
    left = placed.join(open_bands, "band").select("node", "component").distinct().join(classes.select("node", "n", *parts[_MINIMA_WORDS:]), "node").checkpoint()
    more = similar(_by_rare_shingles(left, sets, percent))
    found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    smallest = (some.groupBy("node").agg(F.min("id").alias("id")).join(found, "node", "left")
                .select("node", "id", F.coalesce("component", "node").alias("component")))
    ids = smallest.groupBy("component").agg(F.min("id").alias("component_id"))
    named = smallest.join(ids, "component").select("node", "component_id")
    joined = some.select("id", "text_key", "n_shingles", "node").join(named, "node").drop("node")
    alone = digests.where("n_shingles = 0").select("id", "text_key", "n_shingles", F.col("id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; columns stay as they are.

    Of rows repeated with the same id and text one stays.
    """
    kept = near_duplicates(docs, id_col, text_col, percent).where("kept").select(F.col("id").alias("kept_id"), F.col("text_key").alias("kept_text")).distinct()
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_text"))
    return packed.join(kept, same, "left_semi").dropDuplicates(["id", "text_key"]).select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, one row for each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept", "text_key")
