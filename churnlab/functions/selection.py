"""Take an exact number of rows by hash without sorting the table.

Rows are ordered by an MD5 hash of a seed and their key. Counting rows by the
first hash characters shows where a cut lies; the one prefix that holds it is
counted again by further characters, until it has so few rows that the hash at
the cut can be read off. Rows are then chosen by comparing hashes, in a
projection.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import col_of

#: Hash characters counted at a time (4,096 prefixes), and rows of a prefix that are read.
STEP, FEW = 3, 4096
#: Above every hash: nothing is cut off.
ABOVE_ALL = "g"


def hash_of(key: str, seed: int) -> Column:
    """md5('<seed>:<key>') as 32 hexadecimal characters."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))


def hash_cuts(df: DataFrame, key: str, seed: int, sizes: Callable[[dict], dict[object, list[int]]],
              by: str | None = None) -> dict[object, list[str]]:
    """Hashes that cut off exact numbers of rows: for each class of ``by``, which
    should have few, as many rows lie below each hash as were asked for.

    ``sizes`` gets the number of rows of each class (None for a whole table, or
    for rows without a class) and returns the wanted numbers. Keys must be unique."""
    rows = df.select((col_of(by) if by else F.lit(None).cast("int")).alias("class"), hash_of(key, seed).alias("hash"))

    def count(part: DataFrame, length: int) -> dict[tuple, int]:
        return {(r["class"], r["prefix"]): r["n"] for r in part.groupBy("class", F.substring("hash", 1, length).alias("prefix")).agg(F.count("*").alias("n")).collect()}

    counts, length = count(rows, STEP), STEP
    total: dict = defaultdict(int)
    for (cls, _), n in counts.items():
        total[cls] += n
    wanted = sizes(dict(total))
    cuts = {cls: [ABOVE_ALL] * len(numbers) for cls, numbers in wanted.items()}
    # Cuts not yet found: class, place in the answer, rows still to cut off, and the prefix that holds the cut.
    open_cuts = [(cls, i, n, "") for cls, numbers in wanted.items() for i, n in enumerate(numbers) if n < total[cls]]
    while open_cuts:
        narrowed, few = [], []
        for cls, i, n, prefix in open_cuts:
            for longer in sorted(p for c, p in counts if c == cls and p.startswith(prefix)):
                if n < counts[cls, longer]:
                    (few if counts[cls, longer] <= FEW or length >= 32 else narrowed).append((cls, i, n, longer))
                    break
                n -= counts[cls, longer]
        inside = lambda some: rows.where(F.concat_ws(":", F.coalesce(F.col("class").cast("string"), F.lit("")), F.substring("hash", 1, length))
                                         .isin([f"{'' if c is None else c}:{p}" for c, _, _, p in some]))
        if few:
            hashes = defaultdict(list)
            for cls, value in sorted(inside(few).select("class", "hash").collect(), key=lambda r: r["hash"]):
                hashes[cls, value[:length]].append(value)
            for cls, i, n, prefix in few:
                cuts[cls][i] = hashes[cls, prefix][n]
        open_cuts = narrowed
        if open_cuts:
            counts = count(inside(open_cuts), length + STEP)
            length += STEP
    return cuts


def cut_of(cuts: dict[object, list[str]], i: int, by: str) -> Column:
    """The ``i``-th cut of each row's class."""
    out = F.lit(ABOVE_ALL)
    for cls, hashes in cuts.items():
        out = F.when(col_of(by).eqNullSafe(F.lit(cls)), F.lit(hashes[i])).otherwise(out)
    return out
