"""Dashboard measures over the flat cleaned admissions.

Each card or chart of the dashboard becomes a small table. Rates are
percentages rounded half away from zero to two places; an empty cohort gives
0 counts and null rates. The whole-table baseline is aggregated before any
filter and enters the segment rows as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.measures import count_true, exact_rate, mean, pct, round_ratio, rows
from cardiolake.schema import DASHBOARD_CONDITIONS


def _expired() -> Column:
    return F.col("outcome") == "Expired"


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _cross_difference(d1: Column, n1: Column, d0: Column, n0: Column) -> Column:
    """Numerator of d1/n1 - d0/n0 over the common denominator n1*n0, in exact decimals."""
    return _dec(d1) * _dec(n0) - _dec(d0) * _dec(n1)


def headline_kpis(cleaned: DataFrame) -> DataFrame:
    return cleaned.agg(
        rows().alias("admissions"),
        pct(_expired(), 2).alias("mortality_rate"),
        count_true(F.col("stemi") == 1).alias("stemi_count"),
        pct(F.col("admission_type") == "Emergency", 2).alias("emergency_rate"),
        mean("los_days", 2).alias("avg_los"),
    )


def named_cohorts() -> dict[str, Column]:
    """The dashboard's cohort cards as predicates."""
    return {
        "rural": F.col("locality") == "Rural",
        "critical": F.col("risk_category") == "Critical Risk",
        "ckd_htn": (F.col("ckd") == 1) & (F.col("hypertension") == 1),
        "cardiogenic_shock": F.col("cardiogenic_shock") == 1,
        "diabetes": F.col("diabetes") == 1,
        "ckd_only": ((F.col("ckd") == 1) & (F.col("diabetes") == 0)
                     & (F.col("hypertension") == 0) & (F.col("cad") == 0)),
    }


def cohort_kpis(cleaned: DataFrame, cohorts: dict[str, Column] | None = None) -> DataFrame:
    """Count and mortality per named cohort, all in one pass."""
    cohorts = cohorts or named_cohorts()
    wide = cleaned.agg(*[x for name, cond in cohorts.items() for x in (
        count_true(cond).alias(f"{name}__n"), count_true(cond & _expired()).alias(f"{name}__d"))])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("cohort"), F.col(f"{name}__n").alias("admissions"),
                 round_ratio(F.col(f"{name}__d"), F.col(f"{name}__n"), 2, 100).alias("mortality_rate"))
        for name in cohorts])))


def _monthly(cleaned: DataFrame) -> DataFrame:
    return (cleaned.where(F.col("admission_date").isNotNull())
            .groupBy(F.year("admission_date").alias("year"), F.month("admission_date").alias("month"))
            .agg(rows().alias("admissions")))


def monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Admissions per month beside the mean of all monthly counts (months are few)."""
    m = _monthly(cleaned)
    avg = round_ratio(F.sum("admissions").over(Window.partitionBy()),
                      F.count(F.lit(1)).over(Window.partitionBy()), 2)
    return m.select("year", "month", "admissions", avg.alias("mean_monthly")).orderBy("year", "month")


def month_over_month(cleaned: DataFrame) -> DataFrame:
    """Change from the immediately preceding calendar month; null across a gap."""
    m = _monthly(cleaned).withColumn("_idx", F.col("year") * 12 + F.col("month"))
    w = Window.orderBy("_idx")
    prev_idx = F.lag("_idx").over(w)
    prev_n = F.lag("admissions").over(w)
    return (m.select("year", "month", "admissions",
                     F.when(prev_idx == F.col("_idx") - 1, F.col("admissions") - prev_n).alias("change"))
            .orderBy("year", "month"))


def outcomes_by_age(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("age_group").agg(
        count_true(F.col("outcome") == "Discharged").alias("discharged"),
        count_true(_expired()).alias("expired"),
        count_true(F.col("outcome") == "DAMA").alias("dama"))


def route_share(cleaned: DataFrame) -> DataFrame:
    g = (cleaned.where(F.col("admission_type").isNotNull()).groupBy("admission_type")
         .agg(rows().alias("admissions")))
    total = F.sum("admissions").over(Window.partitionBy())
    return (g.select("admission_type", "admissions",
                     round_ratio(F.col("admissions"), total, 2, 100).alias("share_pct"))
            .orderBy(F.desc("admissions"), "admission_type"))


def mortality_by_risk(cleaned: DataFrame) -> DataFrame:
    """Mortality by tier and by score in one grouping-sets aggregate."""
    g = (cleaned.groupingSets([["risk_category"], ["risk_score"]], "risk_category", "risk_score")
         .agg(F.grouping_id().alias("_gid"), rows().alias("admissions"),
              count_true(_expired()).alias("deaths")))
    return g.select(
        F.when(F.col("_gid") == 1, "tier").otherwise("score").alias("level"),
        F.when(F.col("_gid") == 1, F.col("risk_category"))
        .otherwise(F.col("risk_score").cast("string")).alias("value"),
        "admissions", "deaths",
        round_ratio(F.col("deaths"), F.col("admissions"), 2, 100).alias("mortality_rate"))


def locality_cards(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("locality").agg(
        rows().alias("admissions"),
        pct(_expired(), 2).alias("mortality_rate"),
        pct(F.col("outcome") == "DAMA", 2).alias("dama_rate"),
        pct(F.col("admission_type") == "Emergency", 2).alias("emergency_rate"),
        mean("los_days", 2).alias("avg_los"))


def cohort_detail(cleaned: DataFrame, tier: str = "Critical Risk") -> DataFrame:
    return cleaned.where(F.col("risk_category") == F.lit(tier))


def mortality_vs_cohort(cleaned: DataFrame, by: str = "locality",
                        where: Column | None = None) -> DataFrame:
    """Segment mortality, the unfiltered whole-table baseline and their difference."""
    base = cleaned.agg(count_true(_expired()).alias("d"), rows().alias("n"))
    base_d = base.select("d").scalar()
    base_n = base.select("n").scalar()
    seg = cleaned if where is None else cleaned.where(where)
    g = seg.groupBy(F.col(by).cast("string").alias("segment")).agg(
        rows().alias("admissions"), count_true(_expired()).alias("deaths"))
    exact_diff = _cross_difference(F.col("deaths"), F.col("admissions"), base_d, base_n)
    return g.select("segment", "admissions",
                    round_ratio(F.col("deaths"), F.col("admissions"), 2, 100).alias("segment_rate"),
                    round_ratio(base_d, base_n, 2, 100).alias("baseline_rate"),
                    round_ratio(exact_diff, _dec(F.col("admissions")) * base_n, 2, 100).alias("difference"))


def _condition_stats(cleaned: DataFrame, conditions: list[str]) -> DataFrame:
    labels = F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in conditions])
    return (cleaned.select("outcome", "los_days", F.explode(labels).alias("condition"))
            .where(F.col("condition").isNotNull())
            .groupBy("condition")
            .agg(rows().alias("admissions"), count_true(_expired()).alias("deaths"),
                 mean("los_days", 2).alias("avg_los")))


def _dense(stats: DataFrame) -> DataFrame:
    exact = exact_rate("deaths", "admissions")
    return stats.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc(exact))))


def condition_dense_rank(cleaned: DataFrame, conditions: list[str] = DASHBOARD_CONDITIONS) -> DataFrame:
    """Dense descending rank of conditions by unrounded mortality (no gaps after ties)."""
    s = _dense(_condition_stats(cleaned, conditions))
    return s.select("condition", "admissions",
                    round_ratio(F.col("deaths"), F.col("admissions"), 2, 100).alias("mortality_rate"),
                    "rank").orderBy("rank", "condition")


def condition_profile(cleaned: DataFrame, conditions: list[str] = DASHBOARD_CONDITIONS) -> DataFrame:
    """Rank, volume, mean stay and difference from the whole-table rate per condition."""
    base = cleaned.agg(count_true(_expired()).alias("d"), rows().alias("n"))
    base_d = base.select("d").scalar()
    base_n = base.select("n").scalar()
    s = _dense(_condition_stats(cleaned, conditions))
    diff = _cross_difference(F.col("deaths"), F.col("admissions"), base_d, base_n)
    return s.select("condition", "rank", "admissions", "avg_los",
                    round_ratio(F.col("deaths"), F.col("admissions"), 2, 100).alias("mortality_rate"),
                    round_ratio(diff, _dec(F.col("admissions")) * base_n, 2, 100).alias("vs_baseline")) \
        .orderBy("rank", "condition")


MEASURES = {
    "headline_kpis": headline_kpis,
    "cohort_kpis": cohort_kpis,
    "monthly_trend": monthly_trend,
    "month_over_month": month_over_month,
    "outcomes_by_age": outcomes_by_age,
    "route_share": route_share,
    "mortality_by_risk": mortality_by_risk,
    "locality_cards": locality_cards,
    "mortality_vs_cohort": mortality_vs_cohort,
    "condition_dense_rank": condition_dense_rank,
    "condition_profile": condition_profile,
}
