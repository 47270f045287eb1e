import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlab.operators import text as T
from churnlab.plans import notes
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("expand_contractions", notes.expand_contractions, notes.EXPAND_CONTRACTIONS_SQL),
    ("clean_text", notes.clean_text, notes.CLEAN_TEXT_SQL),
    ("tokenize_notes", notes.tokenize_notes, notes.TOKENIZE_NOTES_SQL),
    ("remove_stopwords", notes.remove_stopwords, notes.REMOVE_STOPWORDS_SQL),
    ("tfidf_notes", notes.tfidf_notes, notes.TFIDF_NOTES_SQL),
    ("normalize_tokens", notes.normalize_tokens, notes.NORMALIZE_TOKENS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_result(data_dir, sql))


def test_cleaning_examples(spark):
    # Made-up note texts covering links, digits, accents, empty and null input.
    rows = [(1, "I can't pay; see https://example.com/a?b=1 NOW!"),
            (2, "Café  déjà vu, card4 4ever"), (3, ""), (4, None), (5, "ISN'T it?\tWon’t\nstay")]
    df = spark.createDataFrame(rows, "id long, text string")
    out = df.select("id", T.clean(T.expand_contractions(F.col("text"))).alias("c")).orderBy("id").collect()
    assert [r["c"] for r in out] == ["i cannot pay see now", "café déjà vu", "", None,
                                     "is not it will not stay"]
    again = df.select(T.clean(T.clean(T.expand_contractions(F.col("text")))).alias("c")).orderBy("c")
    once = df.select(T.clean(T.expand_contractions(F.col("text"))).alias("c")).orderBy("c")
    assert again.collect() == once.collect()
    toks = df.select("id", T.tokenize(T.clean(F.col("text"))).alias("t")).orderBy("id").collect()
    assert toks[2]["t"] == [] and toks[3]["t"] is None


def test_stop_words_per_language(spark):
    df = spark.createDataFrame([(1, "en", ["the", "card", "will", "not"]),
                                (2, "de", ["die", "karte", "und"]), (3, "fr", None)],
                               "id long, lang string, tokens array<string>")
    out = df.select("id", T.remove_stop_words(F.col("tokens"), F.col("lang")).alias("t")).orderBy("id").collect()
    assert out[0]["t"] == ["card", "will"]
    assert out[1]["t"] == ["karte"]
    assert out[2]["t"] is None


# Random text built from letters, accents, digits, punctuation, emoji, links and
# white space; made up for the test.
_PIECES = st.sampled_from(["word", "Ünïcode", "café", "4ever", "x2", "https://a.b/c?d=1", "www.x.org",
                           "can't", "ISN’T", "!!", "...", "😀", "\t", "\n", "  ", " ", "é", "ß", "-", "'"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.lists(_PIECES, max_size=12).map("".join), min_size=1, max_size=20))
def test_clean_is_idempotent_and_keeps_only_words(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    once = df.select("id", T.clean(T.expand_contractions(F.col("text"))).alias("c"))
    twice = once.select("id", T.clean(F.col("c")).alias("c"))
    a = dict(once.collect())
    assert a == dict(twice.collect())
    for c in a.values():
        assert regex.fullmatch(r"[\p{L}\p{M} ]*", c) and "  " not in c and c == c.strip()
    toks = once.select("id", T.tokenize(F.col("c")).alias("t")).collect()
    assert all(" ".join(r["t"]) == a[r["id"]] for r in toks)


def test_forms_of_a_word_are_learned_and_replaced_in_order(spark):
    from churnlab.operators.word_forms import normalize_tokens, word_forms
    # Made-up texts: "s" is an ending of two of the English words; null is a language of its own.
    rows = [(1, "en", ["cards", "card", "cards", "loan", "cards"]), (2, "en", ["loans", "loan", "bus"]), (3, "en", []), (4, "en", None),
            (5, None, ["card", "card", "cards", "cards"]), (5, None, ["cards"]), (6, "de", ["cards"])]
    texts = spark.createDataFrame(rows, "id long, lang string, tokens array<string>").checkpoint()
    forms = word_forms(texts)
    assert {(r.lang, r.word): (r.n, r.form) for r in forms.collect()} == {
        ("en", "cards"): (3, "cards"), ("en", "card"): (1, "cards"), ("en", "loan"): (2, "loan"), ("en", "loans"): (1, "loan"), ("en", "bus"): (1, "bus"),
        (None, "card"): (2, "cards"), (None, "cards"): (3, "cards"), ("de", "cards"): (1, "cards")}
    want = [(1, "en", ["cards", "cards", "cards", "loan", "cards"]), (2, "en", ["loan", "loan", "bus"]), (3, "en", []), (4, "en", None),
            (5, None, ["cards"] * 4), (5, None, ["cards"]), (6, "de", ["cards"])]
    for most_sent in (10, 0):  # looked up, and joined
        got = normalize_tokens(texts, forms, most_sent=most_sent)
        assert got.columns == texts.columns and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert word_forms(texts.limit(0)).count() == 0


def test_a_large_vocabulary_is_joined_without_a_row_for_each_token(spark, monkeypatch):
    from churnlab.operators.word_forms import normalize_tokens, word_forms
    monkeypatch.setattr("churnlab.operators.word_forms.BLOCK_TEXTS", 3)
    # Made-up texts in several blocks, the last with nothing to change.
    rows = [(i, ["en", None][i % 2], ["card", "cards", "cards"] * (i % 4)) for i in range(20)] + [(i, "de", ["bus"]) for i in range(20, 30)]
    texts = spark.createDataFrame(rows, "id long, lang string, tokens array<string>").coalesce(2).checkpoint()
    got = normalize_tokens(texts, word_forms(texts).checkpoint(), most_sent=0)
    assert {r.id: r.tokens for r in got.collect()} == {i: ["cards" if t == "card" else t for t in tokens] for i, _, tokens in rows}
    assert "Generate" not in got._jdf.queryExecution().executedPlan().toString()
