import random
from collections import Counter

import pytest

import churnlab.llm.near_duplicates as near
from churnlab.llm.components import connected_components
from churnlab.llm.near_duplicates import _by_rare_shingles, drop_near_duplicates, near_duplicates
from churnlab.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import WORD, no_documents, odd_documents, spark


def shingles(text):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected_groups(rows, percent=85):
    sets = [shingles(r.text) for r in rows]
    label = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= percent * len(x | y):
                old, new = label[i], label[j]
                label = [new if k == old else k for k in label]
    least = {k: min((r.doc_id for r, m in zip(rows, label) if m == k and r.doc_id is not None), default=None) for k in label}
    return Counter((r.doc_id, len(s), least[k]) for r, s, k in zip(rows, sets, label))


def test_groups_equal_all_pairs_compared(spark):
    docs = odd_documents(spark)
    got = near_duplicates(docs).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in got) == expected_groups(docs.collect())
    assert all(r.kept == (r.id == r.component_id) for r in got)


def test_links_that_the_first_comparison_misses(spark):
    """Texts share a long template, so bands are full of texts that aren't linked,
    and groups inside them are linked only to one another."""
    rng = random.Random(5)
    template = [f"t{i}" for i in range(300)]
    rows = []
    for group in range(60):
        own = [f"g{group}w{i}" for i in range(30 + group % 12)]
        for copy in range(group % 4 + 1):
            changed = [*own]
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(own))] = f"c{copy}"
            rows.append((len(rows), " ".join(template + changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (85, 80):
        got = near_duplicates(docs, percent=percent).collect()
        assert Counter((r.id, r.n_shingles, r.component_id) for r in got) == expected_groups(docs.collect(), percent)


def test_rare_shingles_bring_all_similar_sets_together(spark):
    rng = random.Random(7)
    sets = []
    for _ in range(40):
        base = rng.sample(range(400), rng.randrange(1, 60))
        sets += [{*base}, {*base[rng.randrange(3):], *rng.sample(range(400), rng.randrange(5))}, {*base, *range(400, 400 + rng.randrange(8))}]
    held = spark.createDataFrame([(i, [*x]) for i, x in enumerate(sets)], "node long, shingles array<long>")
    classes = held.selectExpr("node", "CAST(size(shingles) AS LONG) AS n", "node AS component")
    for percent in (80, 85, 100):
        got = {frozenset(r) for r in _by_rare_shingles(classes, held, percent).collect()}
        want = {frozenset((i, j)) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if 100 * len(x & y) >= percent * len(x | y)}
        assert want and want <= got and len(got) < len(sets) * (len(sets) - 1) // 4


def test_texts_that_only_share_most_of_their_words_do_not_become_pairs(spark, monkeypatch):
    """Many versions of one text, most too different to be linked: few pairs come out of their
    comparison, no link is missing, and cutting the comparison into squares changes nothing."""
    rng = random.Random(11)
    changes = [11 if i % 6 else 6 for i in range(120)]
    sets = [{*rng.sample(range(200), 200 - n), *range(1000 + 40 * i, 1000 + 40 * i + n)} for i, n in enumerate(changes)]
    held = spark.createDataFrame([(i, [*x]) for i, x in enumerate(sets)], "node long, shingles array<long>")
    odd = [{v for v, n in Counter(s % 1008 for s in x).items() if n % 2} for x in sets]
    parities = [[sum(1 << v % 63 for v in x if v // 63 == k) for k in range(16)] for x in odd]
    classes = spark.createDataFrame([(i, len(x), i // 3, *p) for i, (x, p) in enumerate(zip(sets, parities))],
                                    "node long, n long, component long, " + ", ".join(f"bits{k} long" for k in range(16)))
    want = {frozenset((i, j)) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if i // 3 != j // 3 and 100 * len(x & y) >= 85 * len(x | y)}
    found = []
    for at_once in (near.COMPARED_AT_ONCE, 300):
        monkeypatch.setattr(near, "COMPARED_AT_ONCE", at_once)
        found.append({frozenset(r) for r in _by_rare_shingles(classes, held, 85).collect()})
    assert found[0] == found[1] and want and want <= found[0] and len(found[0]) < 2 * len(want)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = odd_documents(spark)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = Counter(r.doc_id for r in left.collect())
    assert ids[0] == 1 and not {1, 2, 3, 4, 8} & set(ids) and {5, 6, 7, 9, 10, 11, 12, 13, 14} <= set(ids)


def test_a_similarity_below_the_signatures_range_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(no_documents(spark), percent=50)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_passages_equal_all_windows_counted(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    words = [WORD.findall(r.text or "") for r in rows]
    count = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for r, w in zip(rows, words):
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs).collect())) == want
    assert sum(n for (_, _, gone, _), n in want.items() if gone) > 5


def test_empty_tables(spark):
    assert near_duplicates(no_documents(spark)).count() == 0
    assert remove_repeated_passages(no_documents(spark)).count() == 0


def test_edges_are_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    edges = spark.range(1, 50).selectExpr("id AS a", "id DIV 2 AS b").mapInArrow(counted, "a long, b long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert read.value == 49
