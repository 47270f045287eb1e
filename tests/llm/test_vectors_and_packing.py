import hashlib
import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlab.llm.centroid_clusters import cluster_vectors, closest_approach, embedding_clusters
from churnlab.llm.eigenpairs import leading_eigenpairs
from churnlab.llm.packing import document_sequences, fill_windows, near_equal_windows, pack_documents, read_vocabulary
from churnlab.llm.whitening import embedding_whitening, whiten
from tests.llm.texts import no_documents, odd_documents, spark

VECTORS = "vec_id long, embedding array<float>, component int, cluster string"


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def odd_vectors(spark, rows=300, length=64):
    """Groups of nearby vectors with copies, repeated rows and unusable vectors, made up for the tests."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((7, length))
    values = (centres[rng.integers(0, 7, rows)] + 0.2 * rng.standard_normal((rows, length))).astype(np.float32)
    values[100:160] = values[3]
    data = [(i, v.tolist(), 1, "clash") for i, v in enumerate(values)]
    bad = [None, [], [None] * length, [float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [1.0, 2.0]]
    data += [data[5], data[5]] + [(1000 + i, v, None, None) for i, v in enumerate(bad)]
    return spark.createDataFrame(data, VECTORS).repartition(5)


def usable(table):
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and len(r.embedding) > 2 and all(v is not None and math.isfinite(v) for v in r.embedding)]
    return [i for i, _ in rows], np.floor(256 * np.array([v for _, v in rows], np.float64)).astype(np.int64)


def check_whitening(found, ids, x):
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    got = defaultdict(list)
    for r in found.orderBy("component").collect():
        got[r.vec_id].append(r)
    assert set(got) == set(ids)
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    white = (x - fit.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    sign = np.sign([r.whitened for r in got[ids[0]][:4]]) * np.sign(white[0])
    for i, row, want in zip(ids, x.tolist(), white * sign):
        for r in got[i]:
            assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(row, sums)) and r.identity_error < 1e-10
            assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
            assert abs(r.whitened - want[r.component - 1]) < 1e-9
        assert len(got[i]) == 4 * ids.count(i)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whitening_equals_that_of_the_full_covariance_matrix(spark, name):
    check_whitening(embedding_whitening(spark, folder(name)), *usable(spark.read.parquet(folder(name) + "/embeddings.parquet")))


def test_whitening_of_copies_and_unusable_vectors(spark):
    table = odd_vectors(spark)
    names = ["id AS vec_id", "component", "count AS n", "deviation", "whitened", "explained", "identity_error"]
    check_whitening(whiten(table).selectExpr(*names), *usable(table))
    assert whiten(table.where("vec_id BETWEEN 100 AND 159")).count() == 0
    assert whiten(table.limit(0)).count() == whiten(table.where("vec_id >= 1000 AND vec_id < 1005")).count() == 0
    large = spark.createDataFrame([(1, [3e9, 1.0]), (2, [-3e9, 2.0]), (3, [0.0, 4.0])], "vec_id long, embedding array<double>")
    assert {int(r.deviation) for r in whiten(large, components=1).where("id = 1").collect()} == {(3 * 768 * 10 ** 9) ** 2 + (3 * 256 - 7 * 256) ** 2}


def test_eigenpairs_of_close_and_missing_variances():
    rng = np.random.default_rng(3)
    for values in (np.linspace(1, 1.2, 90), np.r_[np.zeros(60), 1.0, 2.0], np.r_[np.full(40, 1e-9), 5.0, 5.001, 9.0, 1e6]):
        turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
        matrix = turn * values @ turn.T
        found, vectors = leading_eigenpairs(lambda block: matrix @ block, len(values), 4)
        assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-13 * values.max())
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()


def plain_clusters(x, seeds, rounds=5):
    centroids = [list(s) for s in seeds]
    for step in range(rounds + 1):
        square = ((x[:, None] - np.array(centroids)[None]) ** 2).sum(2)
        at = square.argmin(1)
        if step < rounds:
            for c in set(at.tolist()):
                centroids[c] = [int(s) // int((at == c).sum()) for s in x[at == c].sum(0)]
    return at, square.min(1), centroids


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_clusters_equal_those_of_a_full_scan(spark, name):
    ids, x = usable(spark.read.parquet(folder(name) + "/embeddings.parquet"))
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:40]
    at, square, centroids = plain_clusters(x, x[order])
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = sorted((i, int(c), int(d), int(square[at == c].sum()), int(square.sum()), names[c]) for i, c, d in zip(ids, at, square))
    assert sorted(tuple(r) for r in embedding_clusters(spark, folder(name)).collect()) == want


def test_clusters_with_equal_seeds_copies_and_few_vectors(spark):
    table = odd_vectors(spark).where("vec_id < 1000")
    ids, x = usable(table)
    first = [ids.index(i) for i in (3, 100, 101, 7, 8, 9)]  # the first three are equal
    seeds = spark.createDataFrame([(n, x[i].tolist()) for n, i in enumerate(first)], "number int, x array<long>")
    found, centroids = cluster_vectors(table, seeds)
    at, square, want = plain_clusters(x, x[first])
    assert sorted(map(tuple, found.collect())) == sorted(zip(ids, at.tolist(), square.tolist())) and centroids.tolist() == want
    assert cluster_vectors(table, seeds.limit(0))[0].count() == 0 and cluster_vectors(table.limit(0), seeds)[0].count() == 0


def test_centroids_come_no_closer_than_the_bound_says():
    rng = np.random.default_rng(11)
    tighter = 0
    for _ in range(300):
        k, d = rng.integers(2, 6), rng.integers(1, 5)
        old, radii = rng.standard_normal((k, d)), rng.random(k)
        new = old + rng.standard_normal((k, d)) * rng.choice([0, 0.1, 1])
        bound = closest_approach(old, new, radii)
        for i in range(k):
            away = rng.standard_normal((200, d))
            x = old[i] + radii[i] * away / np.linalg.norm(away, axis=1)[:, None]
            came = max((np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)).max() for j in range(k) if j != i)
            assert came <= bound[i] + 1e-9
            tighter += bound[i] < np.delete(np.linalg.norm(new - old, axis=1), i).max() - 1e-9
    assert tighter > 100


def test_sequences_hold_every_token_once_with_little_padding(spark):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(folder("sf0.01") + "/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in docs.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in document_sequences(spark, folder("sf0.01")).collect():
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    for found, ends in ((pieces, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for name, parts in found.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == ends[name] if ends else at <= 1024
    assert set(pieces) == set(docs)
    assert 1024 * len(sequences) < 1.01 * sum(map(len, ids.values()))


def test_packing_of_odd_documents(spark):
    found = pack_documents(odd_documents(spark), read_vocabulary()).collect()
    tokens = defaultdict(int)
    for r in found:
        tokens[r.id] += len(r.ids) // 4
    assert tokens[9] == tokens[11] == 1 and len(tokens) == 16
    assert tokens[0] == 2 * next(r.doc_tokens for r in found if r.id == 0)  # a repeated row is packed twice
    assert pack_documents(no_documents(spark), read_vocabulary()).count() == 0


def test_differencing_gives_near_equal_windows():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 257, 5000)
    sums = np.bincount(near_equal_windows(sizes, 600), sizes)
    assert len(sums) == 600 and sums.sum() == sizes.sum() and np.ptp(sums) < 60
    # Three sizes above half of the capacity need three windows, though two would hold their sum.
    assert sorted(fill_windows(np.array([6, 6, 6]), 10).tolist()) == [0, 1, 2]
    assert near_equal_windows(np.array([8, 7, 6, 5, 4]), 2).tolist().count(0) in (2, 3)
