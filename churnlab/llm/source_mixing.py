"""Mix sources to target weights without sorting documents.

Each source gets a target number of words. A document is taken whole, as often
as its source's target holds the whole source, and once more if its hash lies
below the source's threshold. Thresholds come from histograms: words are summed
by source and hash bucket, the bucket in which the budget ends is summed again
by finer hash bits, and no other document is looked at twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.session import storage_root

WEIGHTS = (3, 1, 2)
FINE_BITS = 20  # of 32 hash bits; the other 12 number the buckets

#: Up to this many sources, their plan goes to the documents, which then stay where they are.
MOST_SENT = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order(doc_id: Column, text: Column) -> Column:
    """A document's place among all, 0 to 2**32 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 32)


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source, from (source, source_size).

    Sources in order of their names, null last, take the weights in turn. All
    targets add up to ``share`` times all words; none exceeds ``most`` times
    its source, and what a source can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # Sources fill up in the order of their room for each unit of weight. The
    # first that has room for its share of what is left sets everyone's rate.
    full = most * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    used, filled = (F.coalesce(F.sum(x).over(before), F.lit(0.0)) for x in (F.col("weight"), full))
    rate = (share * F.sum("source_size").over(every) - filled) / (F.sum("weight").over(every) - used)
    return (sizes.withColumn("weight", weight).withColumn("rate", rate).withColumn("room", full / F.col("weight"))
            .withColumn("rate", F.coalesce(F.max(F.when(F.col("rate") <= F.col("room"), F.col("rate"))).over(every), F.lit(float("inf"))))
            .select("source", "source_size", F.least(full, F.when(F.col("source_size") > 0, F.col("rate") * F.col("weight")).otherwise(0.0)).alias("target")))


def plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What to take of each source, from (source, size, place).

    Returns source, source_size, target, repeats (copies of every document)
    and threshold (the last place that gets one copy more, or less than 0).
    """
    bucket = F.shiftright("place", FINE_BITS)
    histogram = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    wanted = targets(histogram.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    wanted = (wanted.withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
              .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))).withColumnRenamed("source", "name")
    same = F.col("source").eqNullSafe(F.col("name"))
    until = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    last = (histogram.withColumn("until", until).join(wanted, same).where("until >= budget")
            .groupBy("name").agg(F.min(F.struct("bucket", (F.col("until") - F.col("words")).alias("below"), "budget")).alias("last"))
            .select("name", "last.*"))
    finer = (sized.join(last, same & (bucket == F.col("bucket"))).groupBy("name", "bucket", "below", "budget", "place")
             .agg(F.sum("size").alias("words")))
    off = F.abs(F.col("below") + F.sum("words").over(Window.partitionBy("name").orderBy("place")) - F.col("budget"))
    nearest = finer.withColumn("off", off).groupBy("name").agg(
        F.min(F.struct("off", "place")).alias("best"), F.first(F.abs(F.col("below") - F.col("budget"))).alias("none"), F.first("bucket").alias("bucket"))
    threshold = F.when(F.col("none") <= F.col("best.off"), F.shiftleft(F.col("bucket"), FINE_BITS) - 1).otherwise(F.col("best.place"))
    cut = nearest.select(F.col("name").alias("source"), threshold.alias("threshold"))
    return (wanted.join(cut, same, "left").select("name", "source_size", "target", "repeats", F.coalesce("threshold", F.lit(-1)).alias("threshold")))


def _sent(sources: DataFrame) -> DataFrame:
    """The plan, marked for broadcast if it is small."""
    sources = sources.checkpoint()
    return F.broadcast(sources) if sources.count() <= MOST_SENT else sources


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How much of each document the mix takes.

    Returns for each row: id, size (words; 0 for a null or blank text),
    source_size, target (of its source), copies (0 up to ``most`` rounded up)
    and taken (size times copies). Null is a source of its own. Rows repeated
    with the same id and text share one fate. Reruns agree. Other columns of
    ``docs`` are not read.
    """
    storage_root(docs.sparkSession)
    text = F.col(text_col)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), _size(text).alias("size"),
                        _order(F.col(id_col), text).alias("place")).checkpoint()
    copies = F.col("repeats") + (F.col("place") <= F.col("threshold")).cast("long")
    return (sized.join(_sent(plan(sized, weights, share, most)), F.col("source").eqNullSafe(F.col("name")))
            .select("id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, columns as they are."""
    storage_root(docs.sparkSession)
    text, place = F.col(text_col), _order(F.col(id_col), F.col(text_col))
    sized = docs.select(F.col(source_col).alias("source"), _size(text).alias("size"), place.alias("place")).checkpoint()
    take = _sent(plan(sized, weights, share, most))
    copies = F.col("repeats") + (F.col("place") <= F.col("threshold")).cast("long")
    # The documents' own columns stay packed, so that none clashes with the plan's.
    packed = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), place.alias("place"))
    return (packed.join(take, F.col("source").eqNullSafe(F.col("name")))
            .select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("doc.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over the ``documents`` table, one row for each document."""
    return (mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies"))
