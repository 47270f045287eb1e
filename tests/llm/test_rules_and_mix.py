from churnlab.llm.quality_rules import clean_documents, quality_rules
from churnlab.llm.source_mixing import mix_sources, mixed_documents
from tests.llm.texts import no_documents, odd_documents, sentence, spark


def test_base_rules_on_odd_rows(spark):
    got = {r.id: r for r in quality_rules(odd_documents(spark)).collect() if r.id is not None}
    assert [got[9].n_words, got[11].n_words, got[12].n_words] == [0, 0, 120]
    assert got[12].n_repeat_words == 120 and got[12].base_failed and not got[12].kept
    assert got[13].word_chars == len("été日本😀" + "".join(sentence(5, 40)))
    assert got[0].kept and got[14].kept and not got[7].kept


def test_lines_of_many_documents_are_removed_and_depleted_documents_go(spark):
    menu = "Home About  Contact Imprint and all the other links of this menu"
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n" + (" ".join(sentence(i, 30)) if i % 5 else f"only {i}"), "host") for i in range(100)]
    rows += [(200, f"{menu}\n" + " ".join(sentence(200, 30)), "other"), (201, "a copy\n" + " ".join(sentence(1, 30)), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in clean_documents(docs).collect()}
    assert set(left) == {i for i in range(100) if i % 5} | {200, 201}
    assert left[1] == " ".join(sentence(1, 30)) and left[200].startswith(menu)


def test_the_limit_for_lines_of_several_words_does_not_grow_with_the_host(spark):
    menu = "Home About Contact Imprint and all the other links"
    rows = [(i, (f"{menu}\nYes.\n" if i < 30 else "") + " ".join(sentence(i, 30)), "large") for i in range(3000)]
    left = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(left) == 3000 and all(left[i] == "Yes.\n" + " ".join(sentence(i, 30)) for i in range(30))


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 5 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).join(docs.withColumnRenamed("doc_id", "id"), "id").collect()
    by = {}
    for r in got:
        x = by.setdefault(r.source, [r.source_size, r.target, 0, 0])
        x[2] += r.size
        x[3] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(x[0] == x[2] and x[1] <= 2 * x[0] and abs(x[3] - x[1]) <= 9 for x in by.values())
    total = sum(x[0] for x in by.values())
    assert abs(sum(x[1] for x in by.values()) - 1.5 * total) < 1e-6 * total
    # Weights 3, 1, 2, 3 by name and 1 for null; whoever is full passes its excess on.
    rate = by["s1"][1]
    assert all(abs(by[s][1] - min(2 * by[s][0], w * rate)) < 1e-6 * total for s, w in (("s0", 3), ("s2", 2), ("s3", 3), (None, 1)))
    assert mixed_documents(docs).count() == sum(r.copies for r in got)


def test_mix_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert mix_sources(docs).count() == docs.count() and mixed_documents(docs).columns == docs.columns
    assert mix_sources(no_documents(spark)).count() == quality_rules(no_documents(spark)).count() == 0
