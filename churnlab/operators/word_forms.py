"""One form for all forms of a word, learned from the texts themselves.

No stemming rules are built in. An ending counts as one if many words of a
language have it and are also words without it; words that differ by such
endings only are forms of one word, and the form that the texts use most stands
for all. Everything is counting and joining, so any language works and any
vocabulary size does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An ending has up to this many characters and leaves at least as many as the second number.
LONGEST_ENDING, SHORTEST_STEM = 3, 4
#: Up to this many changed words (some 50 MB) are sent to the texts; more are joined with them.
MOST_SENT = 2_000_000
#: Texts that meet their changed words together when these are joined.
BLOCK_TEXTS = 4096


def _has_ending(word: Column, size: int) -> Column:
    return F.length(word) >= SHORTEST_STEM + size


def word_forms(texts: DataFrame, lang: str = "lang", tokens: str = "tokens", percent: int = 1) -> DataFrame:
    """(lang, word, n, form): each word of a language, how often its texts have it, and the form that stands for it.

    An ending is frequent if at least ``percent`` of the language's words have
    it and are, without it, another of its words. A word's stem is the word
    without its longest frequent ending. Of words with equal stems the most
    frequent is the form, on ties the first by code point. A null language is
    one of its own."""
    words = texts.select(F.col(lang).alias("lang"), F.explode(tokens).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")).checkpoint()
    endings = [F.when(_has_ending(F.col("word"), k), F.struct(F.expr(f"left(word, length(word) - {k})").alias("rest"), F.expr(f"right(word, {k})").alias("ending")))
               for k in range(1, LONGEST_ENDING + 1)]
    cut = words.select("lang", F.explode(F.array_compact(F.array(*endings))).alias("cut")).select("lang", "cut.*")
    known = words.select(F.col("lang").alias("_lang"), F.col("word").alias("_word"))
    used = (cut.join(known, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("rest") == F.col("_word")), "left_semi")
            .groupBy("lang", "ending").agg(F.count("*").alias("words")))
    size = words.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("size"))
    # At most 100 / percent endings of each length for a language.
    frequent = (used.join(size, F.col("lang").eqNullSafe(F.col("_lang"))).where(100 * F.col("words") >= percent * F.col("size"))
                .groupBy("_lang").agg(F.collect_set("ending").alias("endings")))
    stem = F.col("word")
    for k in range(1, LONGEST_ENDING + 1):
        stem = F.when(_has_ending(F.col("word"), k) & F.array_contains("endings", F.expr(f"right(word, {k})")),
                      F.expr(f"left(word, length(word) - {k})")).otherwise(stem)
    stems = (words.join(frequent, F.col("lang").eqNullSafe(F.col("_lang")), "left")
             .select("lang", "word", "n", F.when(F.col("endings").isNull(), F.col("word")).otherwise(stem).alias("stem")))
    forms = (stems.groupBy(F.col("lang").alias("_lang"), F.col("stem").alias("_stem"))
             .agg(F.min_by("word", F.struct(-F.col("n"), "word")).alias("form")))
    return stems.join(forms, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("stem") == F.col("_stem"))).select("lang", "word", "n", "form")


def _same(column: pa.Array, value: str | None) -> pa.Array:
    return pc.is_null(column) if value is None else pc.fill_null(pc.equal(column, value), False)


def _by_language(table: pa.Table) -> dict[str | None, pa.Table]:
    """The words and forms of each language."""
    return {x: table.filter(_same(table["lang"], x)).select(["word", "form"]).combine_chunks() for x in table["lang"].unique().to_pylist()}


def _replaced(batch: pa.RecordBatch, parts: dict[str | None, pa.Table], lang: str, tokens: str) -> pa.RecordBatch:
    lists = batch.column(tokens)
    words, owner = lists.flatten(), batch.column(lang).take(pc.list_parent_indices(lists))
    for language, part in parts.items():
        own = _same(owner, language)
        mine = words.filter(own)
        at = pc.index_in(mine, value_set=part["word"])
        forms = part["form"].combine_chunks().take(at) if len(part) else mine
        words = pc.replace_with_mask(words, own, pc.coalesce(forms, mine))
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0))
    offsets = pa.concat_arrays([pa.array([0], ends.type), ends])
    replaced = pa.ListArray.from_arrays(offsets, words, mask=pc.is_null(lists))
    return batch.set_column(batch.schema.get_field_index(tokens), tokens, replaced)


def _looked_up(texts: DataFrame, changed: DataFrame, lang: str, tokens: str) -> DataFrame:
    """Replace tokens where the texts lie, by a table of the changed words of each language."""
    sent = texts.sparkSession.sparkContext.broadcast(_by_language(changed.select("lang", "word", "form").toArrow()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _replaced(batch, sent.value, lang, tokens)

    return texts.mapInArrow(run, texts.schema)


def _joined(texts: DataFrame, changed: DataFrame, lang: str, tokens: str) -> DataFrame:
    """Replace tokens by joining the different words of each block of texts with the changed words.

    A block's texts then meet its own changed words, so a text moves once and a
    word once for each block, however often it stands there."""
    blocks = texts.withColumn("_block", F.expr(f"monotonically_increasing_id() DIV {BLOCK_TEXTS}"))

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = pc.list_parent_indices(batch.column("tokens"))
            words = pa.table({"_block": batch.column("_block").take(owner), "_text_lang": batch.column("lang").take(owner), "_token": batch.column("tokens").flatten()})
            yield from words.group_by(words.column_names).aggregate([]).to_batches()

    def replace(own: pa.Table, forms: pa.Table) -> pa.Table:
        parts = _by_language(forms)
        return pa.Table.from_batches([_replaced(batch, parts, lang, tokens) for batch in own.combine_chunks().to_batches()], own.schema).drop_columns("_block")

    words = (blocks.select("_block", F.col(lang).cast("string").alias("lang"), F.col(tokens).alias("tokens"))
             .mapInArrow(different, "_block long, _text_lang string, _token string"))
    found = words.join(changed, F.col("_text_lang").eqNullSafe(F.col("lang")) & (F.col("_token") == F.col("word"))).select("_block", "lang", "word", "form")
    return blocks.groupBy("_block").cogroup(found.groupBy("_block")).applyInArrow(replace, texts.schema)


def normalize_tokens(texts: DataFrame, forms: DataFrame, lang: str = "lang", tokens: str = "tokens", most_sent: int = MOST_SENT) -> DataFrame:
    """``texts`` with each token replaced by its form; order and repeats stay, as do null and empty lists.

    Both tables must give the same rows in the same order each time they are
    read, as written tables do. Up to ``most_sent`` changed words are looked up
    without moving any text; a larger vocabulary is joined with the tokens."""
    changed = forms.where("word <> form")
    return (_looked_up if changed.count() <= most_sent else _joined)(texts, changed, lang, tokens)
