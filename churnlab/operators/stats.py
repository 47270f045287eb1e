"""Hypothesis tests between features and a label, from grouped moments.

Each test reduces the data to counts, means and central moments per (feature,
group) in one aggregation; the statistics and p-values are then computed on
that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import col_of, long_form, numeric_value
from churnlab.functions.distributions import chi2_upper, f_upper, t_two_sided


def welch_t(df: DataFrame, features: list[str], label: str, neg=0, pos=1) -> DataFrame:
    """Welch's two-sample t-test of each feature between label ``pos`` and
    ``neg``: n0, n1, mean0, mean1, t, df (Welch-Satterthwaite), two-sided p."""
    vals = long_form(df.where(col_of(label).isin(neg, pos)), [label],
                     {f: numeric_value(df, f) for f in features}, "feature")
    g = vals.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.count_if(col_of(label) == neg).alias("n0"), F.count_if(col_of(label) == pos).alias("n1"),
        F.avg(F.when(col_of(label) == neg, F.col("value"))).alias("mean0"),
        F.avg(F.when(col_of(label) == pos, F.col("value"))).alias("mean1"),
        F.var_samp(F.when(col_of(label) == neg, F.col("value"))).alias("v0"),
        F.var_samp(F.when(col_of(label) == pos, F.col("value"))).alias("v1"))
    a = F.col("v0") / F.col("n0")
    b = F.col("v1") / F.col("n1")
    ok = (F.col("n0") >= 2) & (F.col("n1") >= 2) & ((F.col("v0") > 0) | (F.col("v1") > 0))
    t = F.when(ok, (F.col("mean1") - F.col("mean0")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n0") - 1) + b * b / (F.col("n1") - 1)))
    out = g.withColumn("t", t).withColumn("df", dof)
    names = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")
    out = names.join(out, "feature", "left")
    return out.orderBy("_pos").select(
        "feature", F.coalesce("n0", F.lit(0)).cast("long").alias("n0"),
        F.coalesce("n1", F.lit(0)).cast("long").alias("n1"), "mean0", "mean1", "t", "df",
        t_two_sided(F.col("t"), F.col("df")).alias("p_value"))


def chi_square(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson chi-square test of independence of each feature and the label
    over the observed values (no continuity correction): n, statistic, dof, p."""
    vals = long_form(df, [label], {f: col_of(f).cast("string") for f in features}, "feature")
    vals = vals.where(F.col("value").isNotNull() & col_of(label).isNotNull())
    obs = vals.groupBy("feature", "value", col_of(label).alias("_y")).agg(F.count(F.lit(1)).alias("o"))
    levels = obs.groupBy("feature").agg(F.collect_set("value").alias("_xs"), F.collect_set("_y").alias("_ys"))
    grid = levels.select("feature", F.explode("_xs").alias("value"), "_ys").select(
        "feature", "value", F.explode("_ys").alias("_y"))
    cells = grid.join(obs, ["feature", "value", "_y"], "left").fillna(0, ["o"])
    by_feature = Window.partitionBy("feature")
    cells = (cells.withColumn("_row", F.sum("o").over(Window.partitionBy("feature", "value")))
             .withColumn("_col", F.sum("o").over(Window.partitionBy("feature", "_y")))
             .withColumn("_n", F.sum("o").over(by_feature)))
    e = F.col("_row") * F.col("_col") / F.col("_n")
    g = cells.groupBy("feature").agg(
        F.first("_n").alias("n"), F.sum((F.col("o") - e) * (F.col("o") - e) / e).alias("_stat"),
        F.count_distinct("value").alias("_r"), F.count_distinct("_y").alias("_c"))
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    stat = F.when(dof > 0, F.col("_stat"))
    out = g.select("feature", F.col("n").cast("long").alias("n"), stat.alias("statistic"), dof.alias("dof"))
    names = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")
    out = names.join(out, "feature", "left")
    return out.orderBy("_pos").select(
        "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "statistic",
        F.coalesce("dof", F.lit(0)).cast("int").alias("dof"),
        chi2_upper(F.col("statistic"), F.col("dof")).alias("p_value"))


def anova(df: DataFrame, features: list[str], group: str) -> DataFrame:
    """One-way ANOVA of each feature across the values of ``group``: groups,
    n, f, df_between, df_within, p. Sums of squares come from per-group
    counts, means and population variances, which are numerically stable."""
    vals = long_form(df.where(col_of(group).isNotNull()), [group],
                     {f: numeric_value(df, f) for f in features}, "feature")
    per = vals.where(F.col("value").isNotNull()).groupBy("feature", col_of(group)).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_m"), F.var_pop("value").alias("_v"))
    by_f = Window.partitionBy("feature")
    per = per.withColumn("_grand", F.sum(F.col("_n") * F.col("_m")).over(by_f) / F.sum("_n").over(by_f))
    g = per.groupBy("feature").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("_n").alias("n"),
        F.sum(F.col("_n") * (F.col("_m") - F.col("_grand")) * (F.col("_m") - F.col("_grand"))).alias("_ssb"),
        F.sum(F.col("_n") * F.col("_v")).alias("_ssw"))
    k, n = F.col("groups"), F.col("n")
    ok = (k >= 2) & (n > k) & (F.col("_ssw") > 0)
    f = F.when(ok, (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (n - k)))
    out = g.select("feature", k.cast("int").alias("groups"), n.cast("long").alias("n"), f.alias("f"),
                   (k - 1).cast("int").alias("df_between"), (n - k).cast("long").alias("df_within"))
    names = df.sparkSession.createDataFrame([(x, i) for i, x in enumerate(features)], "feature string, _pos int")
    out = names.join(out, "feature", "left")
    return out.orderBy("_pos").select(
        "feature", F.coalesce("groups", F.lit(0)).cast("int").alias("groups"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "f",
        F.coalesce("df_between", F.lit(-1)).cast("int").alias("df_between"),
        F.coalesce("df_within", F.lit(0)).cast("long").alias("df_within"),
        f_upper(F.col("f"), F.col("df_between"), F.col("df_within")).alias("p_value"))
