"""Contact-note text preparation: contractions, cleaning, tokens, stop words
and term weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import text as T
from churnlab.operators.word_forms import normalize_tokens as with_forms
from churnlab.operators.word_forms import word_forms
from churnlab.session import output_path
from churnlab.sources.tables import contact_notes, read_table
from churnlab.sources.versioned import held, publish

_EXPAND = "text"
for _pattern, _repl in T.CONTRACTIONS:
    _EXPAND = f"regexp_replace({_EXPAND}, '{_pattern.replace(chr(39), chr(39) * 2)}', '{_repl}', 'gi')"

EXPAND_CONTRACTIONS_SQL = f"SELECT note_id, {_EXPAND} AS text FROM contact_notes"

_CLEAN = (f"trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower({_EXPAND}), "
          f"'{T.URL_RUN}', '\\1', 'g'), '{T.DIGIT_RUN}', '', 'g'), '{T.NOT_WORD_CHAR}', '', 'g'), "
          f"'\\s+', ' ', 'g'))")

CLEAN_TEXT_SQL = f"SELECT note_id, {_CLEAN} AS clean FROM contact_notes"

TOKENIZE_NOTES_SQL = (f"SELECT note_id, CASE WHEN c = '' THEN CAST([] AS VARCHAR[]) "
                      f"ELSE string_split(c, ' ') END AS tokens FROM (SELECT note_id, {_CLEAN} AS c FROM contact_notes)")


def _stop_sql() -> str:
    parts = []
    for code in T.LANGUAGES:
        words = ", ".join("'" + w.replace("'", "''") + "'" for w in T.stop_words(code))
        parts.append(f"WHEN lang = '{code}' THEN [{words}]")
    return "CASE " + " ".join(parts) + " ELSE CAST([] AS VARCHAR[]) END"


REMOVE_STOPWORDS_SQL = (
    "SELECT note_id, lang, CASE WHEN toks IS NULL THEN NULL ELSE "
    "list_filter(toks, lambda t: NOT list_contains(stops, t)) END AS tokens FROM ("
    f"SELECT note_id, lang, {_stop_sql()} AS stops, "
    "CASE WHEN c = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(c, ' ') END AS toks "
    f"FROM (SELECT note_id, lang, {_CLEAN} AS c FROM contact_notes))")

TFIDF_NOTES_SQL = f"""
WITH t AS ({REMOVE_STOPWORDS_SQL}),
n AS (SELECT count(*) AS n FROM t WHERE tokens IS NOT NULL),
terms AS (SELECT note_id, unnest(tokens) AS term FROM t WHERE tokens IS NOT NULL),
tf AS (SELECT note_id, term, count(*) AS tf FROM terms GROUP BY note_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.note_id, tf.term, tf.tf, df.df, ln((n.n + 1) / (df.df + 1)) AS idf,
       tf.tf * ln((n.n + 1) / (df.df + 1)) AS tfidf
FROM tf JOIN df USING (term), n"""

# Endings are those of at least 1% of a language's words that are words without
# them; a stem is the word without its longest one, and the most frequent word
# of a stem stands for the others.
NORMALIZE_TOKENS_SQL = f"""
WITH texts AS (
  SELECT 'note' AS source, note_id AS id, lang, tokens FROM ({REMOVE_STOPWORDS_SQL})
  UNION ALL SELECT 'document', note_id, lang, tokens FROM (
    {REMOVE_STOPWORDS_SQL.replace("contact_notes", "(SELECT doc_id AS note_id, lang, text FROM documents)")})),
spread AS (SELECT source, id, lang, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts),
words AS (SELECT lang, word, count(*) AS n FROM spread GROUP BY ALL),
cut AS (SELECT lang, word, k, left(word, length(word) - k) AS rest, right(word, k) AS ending
        FROM words, (VALUES (1), (2), (3)) s(k) WHERE length(word) >= 4 + k),
frequent AS (
  SELECT lang, ending FROM (
    SELECT c.lang, c.ending, count(*) AS n FROM cut c JOIN words w ON c.lang IS NOT DISTINCT FROM w.lang AND c.rest = w.word
    GROUP BY c.lang, c.ending) u
  JOIN (SELECT lang AS l, count(*) AS size FROM words GROUP BY lang) ON lang IS NOT DISTINCT FROM l WHERE 100 * n >= size),
stems AS (
  SELECT w.lang, w.word, any_value(w.n) AS n, coalesce(arg_max(c.rest, c.k), w.word) AS stem
  FROM words w LEFT JOIN (SELECT cut.* FROM cut JOIN frequent f ON cut.lang IS NOT DISTINCT FROM f.lang AND cut.ending = f.ending) c
    ON w.lang IS NOT DISTINCT FROM c.lang AND w.word = c.word
  GROUP BY w.lang, w.word),
forms AS (SELECT lang, word, first_value(word) OVER (PARTITION BY lang, stem ORDER BY n DESC, word) AS form FROM stems),
lists AS (
  SELECT source, id, list(form ORDER BY place) AS tokens
  FROM spread s JOIN forms f ON s.lang IS NOT DISTINCT FROM f.lang AND s.word = f.word GROUP BY source, id)
SELECT t.source, t.id, coalesce(l.tokens, t.tokens) AS tokens FROM texts t LEFT JOIN lists l USING (source, id)"""


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_notes(spark, data_dir)


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note texts with English contractions expanded."""
    return _notes(spark, data_dir).select("note_id", T.expand_contractions(F.col("text")).alias("text"))


def _clean(notes: DataFrame) -> DataFrame:
    return notes.withColumn("clean", T.clean(T.expand_contractions(F.col("text"))))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note texts lower-cased without links, words with digits, punctuation or extra spaces."""
    return _clean(_notes(spark, data_dir)).select("note_id", "clean")


def _tokens(notes: DataFrame) -> DataFrame:
    return _clean(notes).withColumn("tokens", T.tokenize(F.col("clean")))


def tokenize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of the cleaned note texts."""
    return _tokens(_notes(spark, data_dir)).select("note_id", "tokens")


def content_tokens(notes: DataFrame) -> DataFrame:
    """``notes`` with their tokens, stop words of their language left out."""
    return _tokens(notes).withColumn("tokens", T.remove_stop_words(F.col("tokens"), F.col("lang")))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note tokens without the stop words of the note's language."""
    return content_tokens(_notes(spark, data_dir)).select("note_id", "lang", "tokens")


def tfidf_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every note."""
    docs = content_tokens(_notes(spark, data_dir)).select("note_id", "tokens")
    return T.tfidf(docs, "note_id", "tokens")


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of notes and documents with one form for all forms of a word.

    The forms are learned from both tables together and written beside the
    result."""
    notes = _notes(spark, data_dir).select(F.lit("note").alias("source"), F.col("note_id").alias("id"), "lang", "text")
    documents = read_table(spark, data_dir, "documents").select(F.lit("document").alias("source"), F.col("doc_id").alias("id"), "lang", "text")
    with held(content_tokens(notes.unionByName(documents)).select("source", "id", "lang", "tokens")) as texts:
        forms = publish(word_forms(texts), output_path(spark, data_dir, "normalize_tokens", "forms"))
        return publish(with_forms(texts, forms).select("source", "id", "tokens"), output_path(spark, data_dir, "normalize_tokens", "tokens"))
