"""Table profiling: previews, missing values, distributions and their shapes.

Every statistic is computed by a DataFrame aggregate; results are long-format
tables with one row per column (and group), small enough to read or plot.
Wide statistics are gathered in a single ``agg`` so each pass over the data
serves every column at once. Where a later expression needs a fitted value
(a column minimum, a bandwidth), that value is bounded by the number of
columns and enters the plan as a literal.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import col_of, long_form, missing, numeric_value
from churnlab.functions.quantiles import approx_quantiles, exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by ``key``; planned as a top-k, not a full sort."""
    return df.orderBy(col_of(key)).limit(n)


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    r = right.select(*[col_of(c).alias(f"_r_{c}") for c in keys],
                     *[col_of(c) for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[f"`{k}`"].eqNullSafe(r[f"_r_{k}"])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def describe(df: DataFrame, cols: list[str], by: list[str] | None = None,
             quantiles: dict[str, float] | None = None, exact: bool = True) -> DataFrame:
    """Distribution summary per column (and group).

    Columns: [by...], column, rows, missing, count, mean, std, min, <quantiles>,
    max. NaN counts as missing; std is the sample deviation, null below two
    values; quantiles interpolate linearly at p*(count-1).
    """
    by = list(by or [])
    quantiles = QUARTILES if quantiles is None else quantiles
    vals = {c: numeric_value(df, c) for c in cols}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = vals[c]
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"),
                 F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}")]
    stats = df.groupBy(*[col_of(b) for b in by]).agg(*aggs)
    rows = stats.select(*[col_of(b) for b in by], F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.lit(i).alias("_pos"), F.col("_rows").alias("rows"),
        (F.col("_rows") - F.col(f"_n{i}")).alias("missing"), F.col(f"_n{i}").alias("count"),
        F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
        F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(cols)])))
    if quantiles:
        values = long_form(df, by, vals)
        qfn = exact_quantiles if exact else approx_quantiles
        q = qfn(values, by + ["column"], "value", quantiles).drop("n")
        rows = _join_on(rows, q, by + ["column"])
    ordered = [*by, "column", "rows", "missing", "count", "mean", "std", "min",
               *quantiles, "max"]
    return rows.orderBy(*[col_of(b) for b in by], "_pos").select(*[col_of(c) for c in ordered])


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, unique, top (most frequent; ties to the smallest value) and freq
    per text column. An all-null column has count 0, unique 0, null top."""
    vals = long_form(df, [], {c: col_of(c).cast("string") for c in cols})
    freq = vals.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    per_col = freq.groupBy("column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct(F.col("value"), F.col("n")),
                 F.struct(-F.col("n"), F.col("value"))).alias("_top"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column string, _pos int")
    out = names.join(per_col, "column", "left")
    return out.orderBy("_pos").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("_top.value").alias("top"), F.col("_top.n").cast("long").alias("freq"))


def null_mask(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per row: one flag per column, true when the cell is null (or NaN)."""
    return df.select(col_of(key), *[missing(df, c).alias(f"{c}_missing") for c in cols])


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Missing cells (null, or NaN in floating columns) per column, with the row count."""
    cols = cols or df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    return stats.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"), F.col("_rows").alias("rows"))
        for i, c in enumerate(cols)])))


def column_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean of the non-missing values of each column, as double."""
    stats = df.agg(*[F.avg(numeric_value(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    return stats.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"_m{i}").alias("mean")) for i, c in enumerate(cols)])))


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every column, with the row count.
    NaN is a value here, as in a plain non-null count."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(col_of(c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return stats.select(F.inline(F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.lit(types[c]).alias("type"),
        F.col(f"_n{i}").alias("non_null"), F.col("_rows").alias("rows"))
        for i, c in enumerate(cols)])))


def duplicate_count(df: DataFrame, subsets: dict[str, list[str]]) -> DataFrame:
    """Repeated rows per column subset: groups with more than one row, and the
    surplus rows beyond the first of each group. Nulls equal nulls and NaN
    equals NaN, as in any Spark grouping.

    Subsets are grouped widest first; a subset contained in an earlier one is
    grouped from that one's counts rather than from the raw rows.
    """
    done: list[tuple[list[str], DataFrame]] = []
    results = {}
    for name, cols in sorted(subsets.items(), key=lambda kv: -len(kv[1])):
        parent = next((g for pc, g in done if set(cols) <= set(pc)), None)
        if parent is None:
            grouped = df.groupBy(*[col_of(c) for c in cols]).agg(F.count(F.lit(1)).alias("_c"))
        else:
            grouped = parent.groupBy(*[col_of(c) for c in cols]).agg(F.sum("_c").alias("_c"))
        done.append((cols, grouped))
        results[name] = grouped.agg(
            F.lit(name).alias("columns"), F.count_if(F.col("_c") > 1).alias("groups"),
            F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("surplus"))
    out = None
    for name in subsets:
        out = results[name] if out is None else out.unionByName(results[name])
    return out


def missing_patterns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows per combination of missing columns; the pattern lists the missing
    columns in table order, comma-separated, empty when none is missing."""
    cols = cols or df.columns
    flags = {c: missing(df, c) for c in cols}
    pattern = F.concat_ws(",", *[F.when(flags[c], F.lit(c)) for c in cols])
    count = sum((flags[c].cast("int") for c in cols), F.lit(0))
    return df.groupBy(pattern.alias("pattern"), count.alias("missing_columns")).agg(
        F.count(F.lit(1)).alias("rows"))


def unique_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct non-null values per column, compared exactly."""
    cols = cols or df.columns
    stats = df.agg(*[F.count_distinct(col_of(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    return stats.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"_d{i}").alias("distinct")) for i, c in enumerate(cols)])))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per value of each column, null included, with the share of all rows."""
    vals = long_form(df, [], {c: col_of(c).cast("string") for c in cols})
    counts = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # Totals per column come from their own aggregate (one row per column),
    # so a column with many distinct values never meets a single window task.
    totals = counts.groupBy("column").agg(F.sum("n").alias("_total"))
    return (counts.join(F.broadcast(totals), "column")
            .select("column", "value", "n", (F.col("n") / F.col("_total")).alias("share")))


def _min_max(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    row = df.agg(*[F.min(numeric_value(df, c)).alias(f"_a{i}") for i, c in enumerate(cols)],
                 *[F.max(numeric_value(df, c)).alias(f"_b{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"_a{i}"], row[f"_b{i}"]) for i, c in enumerate(cols)}


def _bin_expr(x: Column, a: float, b: float, bins: int) -> Column:
    """Equal-width bin of x over [a, b]; b lands in the last bin, a == b in bin 0."""
    if a == b:
        return F.when(x.isNotNull(), F.lit(0))
    # least() skips nulls, so a null value must be kept out explicitly.
    return F.when(x.isNotNull(), F.least(F.floor(F.lit(float(bins)) * (x - F.lit(a)) / F.lit(b - a)),
                                         F.lit(bins - 1)).cast("int"))


def histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms: column, bin, lower, upper, n; empty bins included.
    One pass counts every (column, bin) cell at once."""
    ranges = _min_max(df, cols)
    aggs, entries = [], []
    for i, c in enumerate(cols):
        a, b = ranges[c]
        if a is None:
            continue
        x = numeric_value(df, c)
        w = (b - a) / bins
        if a == b:
            bin_of = F.when(x.isNotNull(), F.lit(0))
        else:
            bin_of = F.when(x.isNotNull(), F.least(F.floor((x - F.lit(a)) / F.lit(w)), F.lit(bins - 1)))
        for k in range(bins):
            aggs.append(F.count_if(bin_of == k).alias(f"_h{i}_{k}"))
            entries.append(F.struct(F.lit(c).alias("column"), F.lit(k).alias("bin"),
                                    (F.lit(a) + F.lit(k) * F.lit(w)).alias("lower"),
                                    (F.lit(a) + F.lit(k + 1) * F.lit(w)).alias("upper"),
                                    F.col(f"_h{i}_{k}").alias("n")))
    spark = df.sparkSession
    if not aggs:
        return spark.createDataFrame([], "column string, bin int, lower double, upper double, n bigint")
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts per (row, col) pair that occurs, with the share within the row value;
    null is a value of its own on both sides."""
    counts = df.groupBy(col_of(row), col_of(col)).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(col_of(row)).agg(F.sum("n").alias("_total"))
    out = _join_on(counts, totals, [row])
    return out.select(col_of(row), col_of(col), "n", (F.col("n") / F.col("_total")).alias("share"))


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every unordered pair (x before y in ``cols`` order) on
    pairwise-complete rows; null when fewer than two rows or a side is constant.

    Each partition adds up one matrix of counts, sums and products for all
    pairs. Values are taken relative to their column's mean, so that large
    means leave small variances accurate."""
    center = df.agg(*[F.avg(numeric_value(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    center = np.array([m or 0.0 for m in center], float)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(center)
        sums, low, high = np.zeros((4, k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - center
            there = ~np.isnan(x)
            z, m = np.where(there, x, 0.0), there.astype(float)
            sums += [m.T @ m, z.T @ m, (z * z).T @ m, z.T @ z]
            for j in range(k):  # of every column, where column j has a value too
                both = x[there[:, j]]
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(both, axis=0, initial=np.inf))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(both, axis=0, initial=-np.inf))
        at = np.indices((k, k)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (*at, *sums.reshape(4, -1), low.ravel(), high.ravel())],
                                         ["i", "j", "n", "x", "xx", "xy", "low", "high"])

    cells = df.select(*[numeric_value(df, c).alias(f"_v{i}") for i, c in enumerate(cols)]).mapInArrow(
        add_up, "i long, j long, n double, x double, xx double, xy double, low double, high double")
    cells = cells.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")], F.min("low").alias("low"), F.max("high").alias("high"))
    cell = {(r["i"], r["j"]): r for r in cells.collect()}
    rows = []
    for i, j in itertools.combinations(range(len(cols)), 2):
        a, b, r = cell.get((i, j)), cell.get((j, i)), None
        if a and a["n"] > 1 and a["low"] < a["high"] and b["low"] < b["high"]:
            n = a["n"]
            spread = math.sqrt((a["xx"] - a["x"] ** 2 / n) * (b["xx"] - b["x"] ** 2 / n))
            r = max(-1.0, min(1.0, (a["xy"] - a["x"] * b["x"] / n) / spread)) if spread > 0 else None
        rows.append((cols[i], cols[j], int(a["n"]) if a else 0, r))
    return df.sparkSession.createDataFrame(rows, "x string, y string, n long, r double")


def pair_grid(df: DataFrame, cols: list[str], label: str, bins: int = 20) -> DataFrame:
    """Joint counts of every column pair on a bins x bins grid, per label value:
    x, y, label, x_bin, y_bin, n for non-empty cells. Each row emits one cell
    per complete pair; partial aggregation collapses them before the shuffle."""
    ranges = _min_max(df, cols)
    binned = {c: _bin_expr(numeric_value(df, c), *ranges[c], bins)
              for c in cols if ranges[c][0] is not None}
    pairs = []
    for i, x in enumerate(cols):
        for y in cols[i + 1:]:
            if x in binned and y in binned:
                pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                      binned[x].alias("x_bin"), binned[y].alias("y_bin")))
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], f"x string, y string, {label} int, x_bin int, y_bin int, n bigint")
    cells = df.select(col_of(label), F.inline(F.array(*pairs)))
    cells = cells.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return cells.groupBy("x", "y", col_of(label), "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n"))


# Beyond this many bandwidths a Gaussian kernel term is exactly 0.0 in double
# precision (exp(-800) underflows), so skipping those terms changes no sum.
_KERNEL_REACH = 40.0
# Values are summed in bins of this many bandwidths by the first moments about
# the bin's centre; within the reach, the rest of the series is below 1e-10 of a term.
_BIN_WIDTH, _MOMENTS = 0.1, 18


def class_density(df: DataFrame, cols: list[str], label: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per column and label value on an evenly spaced
    grid from the column minimum to maximum, weighted by the class share:
    (n_c/N) * 1/(n_c h_c) * sum phi((x - v)/h_c), with Scott's bandwidth
    h_c = s_c * n_c^(-1/5). Classes with fewer than 2 values or s_c = 0 get no
    rows.

    A fast Gauss transform: with s and t the distances of a value and a grid
    point from a bin's centre, in bandwidths, exp(-(t - s)^2 / 2) is
    exp(-t^2 / 2) times the sum over k of t^k / k! * s^k exp(-s^2 / 2). The
    factors of s are summed once for each bin, and only bins meet grid points."""
    spark = df.sparkSession
    lab = col_of(label)
    df = df.where(lab.isNotNull())
    vals = {c: numeric_value(df, c) for c in cols}
    overall = df.agg(*[F.count(vals[c]).alias(f"_N{i}") for i, c in enumerate(cols)],
                     *[F.min(vals[c]).alias(f"_a{i}") for i, c in enumerate(cols)],
                     *[F.max(vals[c]).alias(f"_b{i}") for i, c in enumerate(cols)]).first()
    per_class = df.groupBy(lab.alias("_cls")).agg(
        *[F.count(vals[c]).alias(f"_n{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(vals[c]).alias(f"_s{i}") for i, c in enumerate(cols)]).collect()
    specs = []
    for i, c in enumerate(cols):
        big_n, a, b = overall[f"_N{i}"], overall[f"_a{i}"], overall[f"_b{i}"]
        if not big_n:
            continue
        step = (b - a) / (points - 1)
        for r in per_class:
            n_c, s_c = r[f"_n{i}"], r[f"_s{i}"]
            if n_c is None or n_c < 2 or not s_c:
                continue
            h = s_c * n_c ** (-0.2)
            specs.append((c, r["_cls"], float(a), float(b), step, h, 1.0 / (big_n * h * math.sqrt(2 * math.pi))))
    schema = f"column string, {label} int, point int, x double, density double"
    if not specs:
        return spark.createDataFrame([], schema)
    spec_df = spark.createDataFrame(
        specs, "column string, _cls int, _a double, _b double, _step double, _h double, _k double")
    grid = spec_df.select("column", "_cls", "_a", "_b", "_step",
                          F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.select("column", "_cls", "point", F.when(F.col("point") == points - 1, F.col("_b"))
                       .otherwise(F.col("_a") + F.col("point") * F.col("_step")).alias("x"))
    values = long_form(df, [label], vals).where(F.col("value").isNotNull()).withColumnRenamed(label, "_cls")
    away = (F.col("value") - F.col("_a")) / F.col("_h")
    placed = (values.join(F.broadcast(spec_df.select("column", "_cls", "_a", "_h")), ["column", "_cls"])
              .select("column", "_cls", F.round(away / _BIN_WIDTH).cast("long").alias("_bin"), away.alias("_away"))
              .withColumn("_s", F.col("_away") - F.col("_bin") * _BIN_WIDTH).withColumn("_w", F.exp(F.lit(-0.5) * F.col("_s") * F.col("_s"))))
    power, moments = F.col("_w"), []
    for k in range(_MOMENTS):
        moments.append(F.sum(power).alias(f"_m{k}"))
        power = power * F.col("_s")
    bins = placed.groupBy("column", "_cls", "_bin").agg(*moments)
    near = bins.join(F.broadcast(spec_df), ["column", "_cls"]).withColumn("_center", F.col("_a") + F.col("_bin") * _BIN_WIDTH * F.col("_h"))
    reach = F.lit(_KERNEL_REACH) * F.col("_h")
    lo_j = F.greatest(F.lit(0), F.ceil((F.col("_center") - reach - F.col("_a")) / F.col("_step")))
    hi_j = F.least(F.lit(points - 1), F.floor((F.col("_center") + reach - F.col("_a")) / F.col("_step")))
    terms = near.where(lo_j <= hi_j).withColumn("point", F.explode(F.sequence(lo_j.cast("int"), hi_j.cast("int"))))
    xj = F.when(F.col("point") == points - 1, F.col("_b")).otherwise(
        F.col("_a") + F.col("point") * F.col("_step"))
    terms = terms.withColumn("_t", (xj - F.col("_center")) / F.col("_h"))
    series = F.lit(0.0)
    for k in reversed(range(_MOMENTS)):
        series = series * F.col("_t") / (k + 1) + F.col(f"_m{k}")
    sums = terms.groupBy("column", "_cls", "point").agg(
        F.sum(series * F.exp(F.lit(-0.5) * F.col("_t") * F.col("_t"))).alias("_sum"))
    dens = grid.join(sums, ["column", "_cls", "point"], "left").join(
        F.broadcast(spec_df.select("column", "_cls", "_k")), ["column", "_cls"])
    return dens.select("column", F.col("_cls").alias(label), "point", "x",
                       (F.coalesce(F.col("_sum"), F.lit(0.0)) * F.col("_k")).alias("density"))
