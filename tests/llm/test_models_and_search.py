import os

import numpy as np

from churnlab.llm.language_id import document_languages, identify_languages, learn_languages
from churnlab.llm.neighbours import nearest_neighbours
from churnlab.llm.quality_model import document_quality, fit_quality, score_quality, text_statistics
from tests.llm.texts import no_documents, odd_documents, spark


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_languages_of_documents_not_learned_from(spark):
    docs = spark.read.parquet(folder("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder("sf0.01")).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_single_short_words_have_a_language(spark):
    filters = learn_languages(spark.read.parquet(folder("sf0.01") + "/documents.parquet"))
    words = {"the": "en", "und": "de", "les": "fr", "THE": "en"}
    got = {r.id: r for r in identify_languages(spark.createDataFrame([(w, w) for w in words], "doc_id string, text string"), filters).collect()}
    assert {w: r.lang_pred for w, r in got.items()} == words and all(r.score > 0.5 for r in got.values())


def test_texts_without_letters_have_no_language(spark):
    filters = learn_languages(odd_documents(spark))
    got = {r.id: (r.lang_pred, r.score) for r in identify_languages(odd_documents(spark), filters).collect()}
    assert got[9] == got[10] == got[11] == ("und", 0.0) and got[14][0] == "en" and got[14][1] > 0.5
    unlearned = identify_languages(odd_documents(spark), learn_languages(no_documents(spark)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_quality_of_documents_not_learned_from(spark):
    labels = spark.read.parquet(folder("sf0.01") + "/labels.parquet")
    rows = document_quality(spark, folder("sf0.01")).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    assert np.mean(np.array(good)[:, None] > np.array(bad)) > 0.95


def test_quality_with_one_class_or_no_labels(spark):
    statistics = text_statistics(odd_documents(spark))
    for rows, want in (([(0, 1), (3, None)], 1.0), ([], 0.5)):
        model = fit_quality(statistics, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert {r.score for r in score_quality(statistics, model).collect()} == {want}


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(size=(3000, 16)) + 3 * rng.integers(0, 4, (3000, 1)), np.ones((3, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, []), (9006, [1.0] * 4), rows[7], (None, x[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    found = 0
    for q in range(0, len(x), 50):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        near = [i for i in np.lexsort((np.arange(len(x)), d)) if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11)) and all(abs(d[i] - s) < 1e-12 for _, i, s in own)
        found += len({i for _, i, _ in own} & set(near))
    assert found >= 0.95 * 10 * len(range(0, len(x), 50))


def test_of_many_copies_the_smallest_ids_are_the_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16))
    x[rng.permutation(3000)[:1000]] = 1.0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    copies = [i for i in range(3000) if x[i, 0] == 1.0]
    got = nearest_neighbours(table, table.where(f"vec_id IN ({copies[3]}, {copies[500]})")).collect()
    for q in (copies[3], copies[500]):
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [i for i in copies if i != q][:10]
