"""Text preparation for contact notes, as column expressions.

Every step is a chain of built-in regular-expression and array functions, so it
runs in the JVM inside whole-stage code generation, on whole texts of any
length. Term statistics are ``explode`` plus two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.stop_words import STOP_WORDS

_APOS = "['’]"

# English contractions, matched without regard to case and applied in this
# order; the replacements are lower case.
CONTRACTIONS = [
    (f"can{_APOS}t", "cannot"),
    (f"won{_APOS}t", "will not"),
    (f"n{_APOS}t", " not"),
    (f"{_APOS}re", " are"),
    (f"{_APOS}m", " am"),
    (f"{_APOS}ll", " will"),
    (f"{_APOS}ve", " have"),
    (f"{_APOS}d", " would"),
    (f"{_APOS}s", " is"),
]

def stop_words(lang: str) -> list[str]:
    return list(STOP_WORDS[lang])


LANGUAGES = ["en", "de", "fr", "es"]


def expand_contractions(text: Column) -> Column:
    out = text
    for pattern, repl in CONTRACTIONS:
        out = F.regexp_replace(out, f"(?i){pattern}", repl)
    # Most texts have no apostrophe, and finding none is quicker than nine patterns.
    return F.when(F.contains(text, F.lit("'")) | F.contains(text, F.lit("’")), out).otherwise(text)


# Cleaning steps, in order, as (pattern, replacement) on lower-cased text:
# links (runs of non-space starting http://, https:// or www.), runs holding a
# decimal digit, then every character that is not a letter, mark or space.
URL_RUN = r"(^|\s)(https?://|www\.)\S*"
DIGIT_RUN = r"\S*\p{Nd}\S*"
NOT_WORD_CHAR = r"[^\p{L}\p{M}\s]"
# DIGIT_RUN for the JVM: the same matches, but tried only where a run starts
# and without backtracking, so long runs cost linear time.
_DIGIT_RUN_JVM = r"(?<!\S)[^\s\p{Nd}]*+\p{Nd}\S*"


def clean(text: Column) -> Column:
    """Lower case, no links, no words with digits, no punctuation or symbols,
    single spaces, trimmed. Idempotent; null stays null."""
    out = F.lower(text)
    out = F.regexp_replace(out, URL_RUN, "$1")
    out = F.regexp_replace(out, _DIGIT_RUN_JVM, "")
    out = F.regexp_replace(out, NOT_WORD_CHAR, "")
    out = F.regexp_replace(out, r"\s+", " ")
    return F.trim(out)


def tokenize(cleaned: Column) -> Column:
    """Split cleaned text at single spaces; empty text gives an empty list."""
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def remove_stop_words(tokens: Column, lang: Column) -> Column:
    """Drop tokens on the stop-word list of the row's language; other tokens
    keep their order and repeats."""
    def keep(t: Column) -> Column:
        # isin over many literals is planned as a hash-set lookup.
        stop = F.lit(False)
        for code in reversed(LANGUAGES):
            stop = F.when(lang == code, t.isin(stop_words(code))).otherwise(stop)
        return ~stop
    return F.filter(tokens, keep)


def tfidf(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """tf, df, idf = ln((N + 1) / (df + 1)) and tf * idf for every document and
    distinct term; N counts documents with a non-null token list."""
    # Tokens are computed once and written to the checkpoint folder; the
    # document count, the term counts and the broadcast check all read them.
    docs = docs.select(key, tokens).checkpoint()
    n_docs = docs.where(F.col(tokens).isNotNull()).count()
    # explode drops null and empty lists, so no separate filter (which would
    # evaluate the token expression a second time) is needed.
    terms = docs.select(key, F.explode(tokens).alias("term"))
    tf = terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    # Reading tf's own column keeps both branches on the same plan, so the
    # term counts are computed once and their exchange is reused.
    df = tf.groupBy("term").agg(F.count("tf").alias("df"))
    joined = tf.join(df, "term")
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    return joined.select(key, "term", "tf", "df", idf.alias("idf"), (F.col("tf") * idf).alias("tfidf"))
