"""Significance tests on the cleaned admissions.

Every test reduces the table to a small aggregate (a contingency table, group
moments, counts per distinct stay) and finishes with arithmetic on those few
rows. Tail probabilities come from the special functions of Apache Commons
Math, which ships with Spark, called through `try_reflect` so the plan stays
lazy and JVM-side. Where a statistic is undefined (a zero expected count, a
constant column) the result is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.measures import count_true, round_ratio, rows
from cardiolake.operators.ranks import running_totals
from cardiolake.schema import ALPHA


def _expired() -> Column:
    return F.col("outcome") == "Expired"


def _special(cls: str, method: str, *args: Column) -> Column:
    """A static double function of org.apache.commons.math3.special, null on failure."""
    return F.try_reflect(F.lit(f"org.apache.commons.math3.special.{cls}"), F.lit(method),
                         *[a.cast("double") for a in args]).cast("double")


def chi_square_upper_tail(stat: Column, dof: Column) -> Column:
    return _special("Gamma", "regularizedGammaQ", dof / 2.0, stat / 2.0)


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    return _special("Beta", "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def normal_two_sided(z: Column) -> Column:
    return F.least(_special("Erf", "erfc", z / F.sqrt(F.lit(2.0))), F.lit(1.0))


# --- contingency and chi-square -----------------------------------------------------------

def contingency(cleaned: DataFrame, by: str = "locality") -> DataFrame:
    """Group × died counts over every observed group value, missing cells as 0."""
    rows_ = cleaned.where(F.col(by).isNotNull()).select(F.col(by).cast("string").alias("group_value"),
                                                         F.coalesce(_expired(), F.lit(False)).alias("died"))
    counts = rows_.groupBy("group_value", "died").agg(rows().alias("count"))
    grid = (counts.select("group_value").distinct()
            .select("group_value", F.explode(F.array(F.lit(False), F.lit(True))).alias("died")))
    full = grid.join(counts, ["group_value", "died"], "left").select(
        "group_value", "died", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    g = Window.partitionBy("group_value")
    deaths = F.sum(F.when(F.col("died"), F.col("count")).otherwise(0)).over(g)
    rate = F.try_divide(deaths.cast("double") * 100.0, F.sum("count").over(g))
    return full.select("group_value", "died", "count", rate.alias("group_rate"))


def chi_square_parts(table: DataFrame) -> DataFrame:
    """χ² (Yates-corrected when dof is 1), dof and the number of rows and columns."""
    all_ = Window.partitionBy()
    row_t = F.sum("count").over(Window.partitionBy("group_value"))
    col_t = F.sum("count").over(Window.partitionBy("died"))
    n = F.sum("count").over(all_)
    r = F.size(F.collect_set("group_value").over(all_))
    c = F.size(F.collect_set("died").over(all_))
    cells = table.select("count", (row_t.cast("double") * col_t / n).alias("e"),
                         r.alias("r"), c.alias("c"))
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    corr = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    term = F.try_divide(F.pow(F.greatest(F.abs(F.col("count") - F.col("e")) - corr, F.lit(0.0)), 2),
                        F.col("e"))
    agg = cells.agg(
        F.first(dof).alias("dof"), F.first("r").alias("r"), F.first("c").alias("c"),
        # any zero expected count makes the statistic undefined
        F.when(F.min("e") > 0, F.sum(term)).alias("stat"))
    return agg.select(F.col("dof").cast("int").alias("dof"), "r", "c",
                      F.when(F.col("dof") > 0, F.col("stat")).alias("statistic"))


def chi_square(cleaned: DataFrame, by: str = "locality") -> DataFrame:
    p = chi_square_parts(contingency(cleaned, by))
    pv = chi_square_upper_tail(F.col("statistic"), F.col("dof"))
    return p.select(F.lit(by).alias("grouping"), "statistic", "dof",
                    F.when(F.col("statistic").isNotNull(), pv).alias("p_value")) \
        .withColumn("significant", F.col("p_value") < ALPHA)


def cramers_v(cleaned: DataFrame, by: str = "locality") -> DataFrame:
    """√(χ² / (n·(min(r, c) − 1))) with the corrected χ² and n = all rows."""
    p = chi_square_parts(contingency(cleaned, by))
    n = cleaned.agg(rows()).scalar()
    k = F.least(F.col("r"), F.col("c")) - 1
    v = F.sqrt(F.try_divide(F.col("statistic"), n.cast("double") * k))
    return p.select(F.lit(by).alias("grouping"), F.when(k > 0, v).alias("v"))


# --- correlation, ANOVA, odds ratio ---------------------------------------------------------

CORRELATION_VARIABLES = ["ef", "creatinine", "age", "los_days", "risk_score"]


def target_correlation(cleaned: DataFrame, variables: Sequence[str] = CORRELATION_VARIABLES,
                       threshold: float = 0.15) -> DataFrame:
    """Sample Pearson r of each variable with death over complete pairs, in one aggregate."""
    death = F.when(_expired(), 1.0).otherwise(0.0)
    aggs = []
    for v in variables:
        x = F.col(v).cast("double")
        y = F.when(x.isNotNull(), death)
        r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        aggs.append(F.when(F.count(x) >= 2, r).alias(v))
    wide = cleaned.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.round(F.col(v), 3).alias("r")) for v in variables])))
    return long.select("variable", F.when(F.col("r").isNaN(), None).otherwise(F.col("r")).alias("r")) \
        .withColumn("notable", F.coalesce(F.abs("r") > threshold, F.lit(False)))


def one_way_anova(cleaned: DataFrame, by: str = "age_group") -> DataFrame:
    """F test of death across the non-empty groups; each group's death rate beside it."""
    death = F.when(_expired(), 1.0).otherwise(0.0)
    g = (cleaned.where(F.col(by).isNotNull()).groupBy(by)
         .agg(rows().alias("n"), F.avg(death).alias("m"), F.var_pop(death).alias("v")))
    allw = Window.partitionBy()
    big_n = F.sum("n").over(allw)
    k = F.count(F.lit(1)).over(allw)
    grand = F.sum(F.col("n") * F.col("m")).over(allw) / big_n
    ssb = F.sum(F.col("n") * F.pow(F.col("m") - grand, 2)).over(allw)
    ssw = F.sum(F.col("n") * F.col("v")).over(allw)
    f = F.when((k >= 2) & (ssw > 0), (ssb / (k - 1)) / (ssw / (big_n - k)))
    out = g.select(F.col(by), "n", (F.col("m") * 100.0).alias("death_rate"), f.alias("f_stat"),
                   (k - 1).cast("double").alias("_d1"), (big_n - k).cast("double").alias("_d2"))
    p = F.when(F.col("f_stat").isNotNull(), f_upper_tail(F.col("f_stat"), F.col("_d1"), F.col("_d2")))
    return out.select(F.col(by).alias(by), "n", "death_rate", "f_stat", p.alias("p_value")).orderBy(by)


def odds_ratio(cleaned: DataFrame, by: str = "admission_type", exposed: str = "Emergency",
               unexposed: str = "OPD") -> DataFrame:
    g = cleaned.agg(
        count_true((F.col(by) == exposed) & _expired()).alias("emergency_deaths"),
        count_true((F.col(by) == exposed) & ~F.coalesce(_expired(), F.lit(False))).alias("emergency_survivors"),
        count_true((F.col(by) == unexposed) & _expired()).alias("opd_deaths"),
        count_true((F.col(by) == unexposed) & ~F.coalesce(_expired(), F.lit(False))).alias("opd_survivors"))
    a = F.try_divide(F.col("emergency_deaths").cast("double"), F.col("emergency_survivors"))
    b = F.try_divide(F.col("opd_deaths").cast("double"), F.col("opd_survivors"))
    return g.select("*", F.when(b != 0, F.try_divide(a, b)).alias("odds_ratio"))


def group_summary(cleaned: DataFrame, value: str = "los_days", by: str = "outcome") -> DataFrame:
    """Mean, exact median, sample deviation and interpolated 90th percentile per group."""
    g = (cleaned.where(F.col(by).isNotNull() & F.col(value).isNotNull()).groupBy(by)
         .agg(rows().alias("n"), F.sum(F.col(value).cast("long")).alias("_s"),
              F.median(value).alias("_med"), F.stddev_samp(value).alias("_sd"),
              F.percentile(value, 0.9).alias("_p90")))
    return g.select(by, "n", round_ratio(F.col("_s"), F.col("n"), 2).alias("mean"),
                    F.round(F.col("_med").cast("decimal(30,9)"), 0).cast("double").alias("median"),
                    F.when(F.col("n") >= 2, F.round(F.col("_sd"), 2)).alias("sd"),
                    F.round(F.col("_p90").cast("decimal(30,9)"), 0).cast("double").alias("p90")) \
        .orderBy(by)


def mann_whitney(cleaned: DataFrame, value: str = "los_days", first: str = "Expired",
                 second: str = "Discharged", by: str = "outcome") -> DataFrame:
    """Two-sided Mann-Whitney U with midranks, tie correction and continuity correction.

    Rows are never ranked individually: counts per distinct value are aggregated
    first, and midranks come from a running sum over those distinct values.
    """
    s = cleaned.where(F.col(value).isNotNull() & F.col(by).isin(first, second))
    per_value = s.groupBy(F.col(value).alias("v")).agg(
        count_true(F.col(by) == first).alias("a"), count_true(F.col(by) == second).alias("b"))
    t = F.col("a") + F.col("b")
    ranked = running_totals(per_value.withColumn("t", t), ["v"], ["t"]).select(
        "a", "b", "t", (F.col("t_before").cast("double") + (F.col("t").cast("double") + 1.0) / 2.0).alias("midrank"))
    agg = ranked.agg(F.sum("a").cast("double").alias("n1"), F.sum("b").cast("double").alias("n2"),
                     F.sum(F.col("a") * F.col("midrank")).alias("r1"),
                     F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"))
    n1, n2 = F.col("n1"), F.col("n2")
    big = n1 + n2
    u = F.when((n1 > 0) & (n2 > 0), F.col("r1") - n1 * (n1 + 1) / 2)
    sigma = F.sqrt(n1 * n2 / 12.0 * (big + 1 - F.try_divide(F.col("ties"), big * (big - 1))))
    z = F.try_divide(F.abs(u - n1 * n2 / 2.0) - 0.5, sigma)
    return agg.select(F.coalesce(n1, F.lit(0.0)).cast("long").alias("n1"),
                      F.coalesce(n2, F.lit(0.0)).cast("long").alias("n2"),
                      u.alias("u"), z.alias("z"), normal_two_sided(z).alias("p_value"))


def statistics_report(cleaned: DataFrame) -> DataFrame:
    """One row per test: statistic, p-value and verdict at the 5 % level."""
    def row(name: str, df: DataFrame, stat: str, p: str | None) -> DataFrame:
        pv = F.col(p) if p else F.lit(None).cast("double")
        return df.select(F.lit(name).alias("test"), F.col(stat).cast("double").alias("statistic"),
                         pv.cast("double").alias("p_value"))

    anova = one_way_anova(cleaned).select("f_stat", "p_value").limit(1)
    parts = [
        row("chi_square_locality", chi_square(cleaned, "locality"), "statistic", "p_value"),
        row("chi_square_route", chi_square(cleaned, "admission_type"), "statistic", "p_value"),
        row("cramers_v_locality", cramers_v(cleaned, "locality"), "v", None),
        row("cramers_v_route", cramers_v(cleaned, "admission_type"), "v", None),
        row("odds_ratio_route", odds_ratio(cleaned), "odds_ratio", None),
        row("anova_age_group", anova, "f_stat", "p_value"),
        row("mann_whitney_los", mann_whitney(cleaned), "u", "p_value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("significant", F.col("p_value") < ALPHA)
