"""Repeatable row selection: train/test splits, stratified folds and class
re-balancing.

Rows are taken in the order of an MD5 hash of the seed and the row key, so the
selection depends only on the seed and the keys, never on partitioning or input
order. Sizes are exact, unlike ``randomSplit`` or ``sample``: the hash at each
cut is found by counting (see ``churnlab.functions.selection``), and rows are
then chosen in a projection, without a sort or a shuffle of the table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import col_of
from churnlab.functions.selection import cut_of, hash_cuts, hash_of


def train_test_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Adds ``split_col``: 'test' for exactly ceil(test_share * n) rows, else
    'train'. The size is computed in integer arithmetic. Keys must be unique."""
    share = Fraction(str(test_share))
    cuts = hash_cuts(df, key, seed, lambda sizes: {None: [-(-sizes.get(None, 0) * share.numerator // share.denominator)]})
    return df.withColumn(split_col, F.when(hash_of(key, seed) < cuts[None][0], "test").otherwise("train"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 43,
                     fold_col: str = "fold") -> DataFrame:
    """Adds ``fold_col`` in 0..k-1: each class is cut into k hash ranges whose
    sizes differ by at most one, so every fold keeps the class shares."""
    cuts = hash_cuts(df, key, seed, lambda sizes: {c: [-(-n * i // k) for i in range(1, k)] for c, n in sizes.items()}, label)
    fold = sum(((hash_of(key, seed) >= cut_of(cuts, i, label)).cast("int") for i in range(k - 1)), F.lit(0))
    return df.withColumn(fold_col, fold.cast("int"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: n, share = n / total, weight = total / (classes * n), so the
    weighted class totals are all equal. One row per class."""
    counts = df.groupBy(col_of(label)).agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy()  # over the per-class table, one row per class
    total = F.sum("n").over(every)
    classes = F.count(F.lit(1)).over(every)
    return counts.select(col_of(label), "n", (F.col("n") / total).alias("share"),
                         (total / (classes * F.col("n"))).alias("weight"))


def undersample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Every class cut to the size m of the smallest: all rows of the smallest
    class, and the first m rows in hash order of each larger one."""
    cuts = hash_cuts(df, key, seed, lambda sizes: {c: [min(sizes.values())] for c in sizes}, label)
    return df.where(hash_of(key, seed) < cut_of(cuts, 0, label))


def oversample(df: DataFrame, key: str, label: str, seed: int = 42,
               copy_col: str = "copy") -> DataFrame:
    """Every class repeated up to the size M of the largest: each row of a
    class of size n appears M div n times, plus one for the first M mod n rows
    in hash order, numbered from copy 0."""
    whole: dict = {}

    def extra(sizes: dict) -> dict:
        most = max(sizes.values(), default=0)
        whole.update({c: most // n for c, n in sizes.items()})
        return {c: [most % n] for c, n in sizes.items()}

    cuts = hash_cuts(df, key, seed, extra, label)
    times = F.lit(0)
    for cls, n in whole.items():
        times = F.when(col_of(label).eqNullSafe(F.lit(cls)), F.lit(n)).otherwise(times)
    copies = times + (hash_of(key, seed) < cut_of(cuts, 0, label)).cast("int")
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(0), copies - 1)))
