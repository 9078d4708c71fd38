"""Report queries and views over the warehouse star.

Reports that group by a patient attribute first reduce the fact to partial sums
per (patient, report key) and only then join the patient dimension. The join is
therefore one row per patient instead of one per admission, and a patient number
shared by many admissions (the walk-in number) is combined map-side rather than
landing in one reducer. Reports by calendar attributes reduce the fact to one
partial row per day before joining the date dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.clinical import ef_category, risk_band
from cardiolake.functions.measures import (count_true, mean, mean_of_sums, round_ratio, rows,
                                           scaled_sum)

# Partial sums every report measure is built from.


def partial_sums() -> dict[str, Column]:
    return {
        "n": rows(),
        "deaths": count_true(F.col("outcome") == "Expired"),
        "dama": count_true(F.col("outcome") == "DAMA"),
        "emergencies": count_true(F.col("admission_type") == "Emergency"),
        "stemi": count_true(F.col("stemi")),
        "heart_failure": count_true(F.col("heart_failure")),
        "shock": count_true(F.col("cardiogenic_shock")),
        "ckd_htn": count_true(F.col("ckd") & F.col("hypertension")),
        "los_sum": scaled_sum("los_days"),
        "los_cnt": F.count("los_days"),
        "ef_sum": scaled_sum("ef", 2),
        "ef_cnt": F.count("ef"),
    }


def _combine(names: Sequence[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def _reduce(fact: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    p = partial_sums()
    return fact.groupBy(*keys).agg(*[e.alias(n) for n, e in p.items()])


def by_patient_attribute(fact: DataFrame, patient: DataFrame, attrs: Sequence[str],
                         fact_keys: Sequence[Column | str] = ()) -> DataFrame:
    """Partial sums grouped by patient attributes (inner join on mrd_no) and fact keys."""
    per_patient = _reduce(fact.where(F.col("mrd_no").isNotNull()), ["mrd_no", *fact_keys])
    key_names = [c for c in per_patient.columns if c not in partial_sums() and c != "mrd_no"]
    joined = per_patient.join(patient.select("mrd_no", *attrs), "mrd_no")
    return joined.groupBy(*attrs, *key_names).agg(*_combine(list(partial_sums())))


def by_date_attribute(fact: DataFrame, date: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Partial sums grouped by calendar attributes (inner join of admission day to date_id)."""
    per_day = _reduce(fact.where(F.col("admission_date").isNotNull()), ["admission_date"])
    joined = per_day.join(date.select("date_id", *attrs),
                          per_day["admission_date"] == date["date_id"])
    return joined.groupBy(*attrs).agg(*_combine(list(partial_sums())))


def mortality_of(k: int) -> Column:
    return round_ratio(F.col("deaths"), F.col("n"), k, 100)


def los_of(k: int) -> Column:
    return mean_of_sums(F.col("los_sum"), F.col("los_cnt"), k)


def ef_of(k: int) -> Column:
    return mean_of_sums(F.col("ef_sum"), F.col("ef_cnt"), k, 2)


# --- reports ---------------------------------------------------------------------------------

def scorecard(fact: DataFrame) -> DataFrame:
    return fact.agg(
        rows().alias("total_admissions"),
        F.count_distinct("mrd_no").alias("unique_patients"),
        count_true(F.col("outcome") == "Expired").alias("total_deaths"),
        round_ratio(count_true(F.col("outcome") == "Expired"), rows(), 2, 100).alias("mortality_pct"),
        count_true(F.col("outcome") == "DAMA").alias("dama_count"),
        mean("los_days", 1).alias("avg_los_days"),
        mean("icu_days", 1).alias("avg_icu_days"),
        count_true(F.col("stemi")).alias("stemi_cases"),
        count_true(F.col("heart_failure")).alias("heart_failure_cases"),
        count_true(F.col("cardiogenic_shock")).alias("shock_cases"),
    )


def locality_outcomes(fact: DataFrame, patient: DataFrame) -> DataFrame:
    g = by_patient_attribute(fact, patient, ["locality"])
    return g.select("locality", F.col("n").alias("admissions"), los_of(1).alias("avg_los"),
                    F.col("deaths"), mortality_of(2).alias("mortality_pct"),
                    F.col("stemi").alias("stemi_cases"), ef_of(1).alias("avg_ef")) \
        .orderBy(F.desc("mortality_pct"), F.asc_nulls_last("locality"))


def age_group_mortality(fact: DataFrame, patient: DataFrame) -> DataFrame:
    g = by_patient_attribute(fact, patient, ["age_group"])
    return g.select("age_group", F.col("n").alias("patients"), los_of(1).alias("avg_los"),
                    F.col("deaths"), mortality_of(2).alias("mortality_pct"),
                    ef_of(1).alias("avg_ef")) \
        .orderBy(F.desc("mortality_pct"), F.asc_nulls_last("age_group"))


def seasonal_patterns(fact: DataFrame, date: DataFrame) -> DataFrame:
    g = by_date_attribute(fact, date, ["season", "month_name", "month_num"])
    return g.select("season", "month_name", "month_num", F.col("n").alias("admissions"),
                    F.col("stemi").alias("stemi_cases"), F.col("emergencies"),
                    mortality_of(2).alias("mortality_pct"), los_of(1).alias("avg_los")) \
        .orderBy("month_num")


COMORBIDITIES = ["diabetes", "hypertension", "cad", "ckd"]


def comorbidity_top(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k combinations of four comorbidities with the highest rounded mortality."""
    g = _reduce(fact, COMORBIDITIES)
    return (g.select(*COMORBIDITIES, F.col("n").alias("patients"), los_of(1).alias("avg_los"),
                     mortality_of(1).alias("mortality_pct"))
            .orderBy(F.desc_nulls_last("mortality_pct"), *[F.asc(c) for c in COMORBIDITIES])
            .limit(k))


def risk_band_validation(fact: DataFrame, patient: DataFrame) -> DataFrame:
    g = by_patient_attribute(fact, patient, [], [risk_band("risk_score").alias("risk_band")])
    return g.select("risk_band", F.col("n").alias("patients"), los_of(1).alias("avg_los"),
                    mortality_of(2).alias("mortality_pct"), ef_of(1).alias("avg_ef")) \
        .orderBy(F.desc("mortality_pct"), "risk_band")


def year_over_year(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Monthly counts beside the same month's count in the last earlier observed year."""
    g = by_date_attribute(fact, date, ["year", "month_name", "month_num"])
    prev = F.lag("n").over(Window.partitionBy("month_num").orderBy("year"))
    return (g.select("year", "month_name", "month_num", F.col("n").alias("admissions"),
                     F.col("stemi").alias("stemi_cases"), prev.alias("prev_year_count"))
            .withColumn("yoy_change", F.col("admissions") - F.col("prev_year_count"))
            .orderBy("year", "month_num"))


def ef_strata(fact: DataFrame) -> DataFrame:
    g = _reduce(fact, [ef_category("ef").alias("ef_category")])
    return g.select("ef_category", F.col("n").alias("patients"), los_of(1).alias("avg_los"),
                    mortality_of(2).alias("mortality_pct")).orderBy("ef_category")


def stemi_cohorts(fact: DataFrame, patient: DataFrame) -> DataFrame:
    g = by_patient_attribute(fact.where(F.col("stemi")), patient, ["locality", "age_group"])
    return g.select("locality", "age_group", F.col("n").alias("stemi_cases"),
                    los_of(1).alias("avg_los"), ef_of(1).alias("avg_ef"),
                    F.col("shock").alias("with_shock"), mortality_of(1).alias("mortality_pct")) \
        .orderBy(F.desc("mortality_pct"), F.asc_nulls_last("locality"),
                 F.asc_nulls_last("age_group"))


PERCENTILES = [("p25_days", 0.25), ("median_days", 0.5), ("p75_days", 0.75),
               ("p90_days", 0.9), ("p95_days", 0.95)]


def los_percentiles(fact: DataFrame) -> DataFrame:
    """Exact interpolated stay percentiles over positive stays, rounded after exact evaluation.

    One array-valued `percentile` aggregate (a count per distinct stay, merged
    across tasks). The double result is taken back to decimal before rounding,
    so 8.949999... from binary interpolation rounds as the exact 8.95.
    """
    pos = fact.where(F.col("los_days") > 0)
    agg = pos.agg(F.percentile("los_days", F.array(*[F.lit(p) for _, p in PERCENTILES])).alias("q"),
                  F.max("los_days").alias("max_days"), mean("los_days", 1).alias("mean_days"))
    return agg.select(
        *[F.round(F.col("q")[i].cast("decimal(20,9)"), 1).cast("double").alias(n)
          for i, (n, _) in enumerate(PERCENTILES)],
        "max_days", "mean_days")


VIEW_FACT_COLUMNS = [
    "sno", "admission_date", "discharge_date", "admission_type", "los_days", "icu_days",
    "outcome", "diabetes", "hypertension", "cad", "ckd", "prior_cmp", "smoking", "alcohol",
    "hb", "tlc", "ef", "bnp", "creatinine", "raised_cardiac_enzymes", "stemi",
    "heart_failure", "hfref", "hfnef", "cardiogenic_shock", "shock", "pulmonary_embolism",
    "chest_infection", "aki", "af", "risk_score", "risk_category",
]
VIEW_DATE_COLUMNS = ["day_name", "month_name", "month_num", "year", "quarter",
                     "fiscal_quarter", "season", "is_weekend"]


def v_clinical_overview(fact: DataFrame, patient: DataFrame, date: DataFrame) -> DataFrame:
    """Flat admission view: fact columns, patient attributes and calendar attributes."""
    f = fact.select("mrd_no", *VIEW_FACT_COLUMNS)
    joined = (f.join(patient.select("mrd_no", "age", "age_group", "gender", "locality"), "mrd_no")
              .join(date, F.col("admission_date") == F.col("date_id")))
    return joined.select(*VIEW_FACT_COLUMNS, "age", "age_group", "gender", "locality",
                         *VIEW_DATE_COLUMNS)


def v_monthly_summary(fact: DataFrame, date: DataFrame) -> DataFrame:
    g = by_date_attribute(fact, date, ["year", "month_name", "month_num", "fiscal_quarter", "season"])
    return g.select("year", "month_name", "month_num", "fiscal_quarter", "season",
                    F.col("n").alias("admissions"), "deaths", mortality_of(2).alias("mortality_pct"),
                    F.col("stemi").alias("stemi_cases"),
                    F.col("heart_failure").alias("heart_failure_cases"), "emergencies",
                    los_of(1).alias("avg_los"))


def v_risk_summary(fact: DataFrame) -> DataFrame:
    g = _reduce(fact, ["risk_category"])
    return g.select("risk_category", F.col("n").alias("patients"), los_of(1).alias("avg_los"),
                    mortality_of(2).alias("mortality_pct"), ef_of(1).alias("avg_ef"),
                    F.col("stemi").alias("stemi_cases"), F.col("ckd_htn").alias("ckd_htn_patients"))


# Named report builders over (fact, patient, date), in their default run order.
REPORTS: dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]] = {
    "scorecard": lambda f, p, d: scorecard(f),
    "locality_outcomes": lambda f, p, d: locality_outcomes(f, p),
    "age_group_mortality": lambda f, p, d: age_group_mortality(f, p),
    "seasonal_patterns": lambda f, p, d: seasonal_patterns(f, d),
    "comorbidity_top": lambda f, p, d: comorbidity_top(f),
    "risk_band_validation": lambda f, p, d: risk_band_validation(f, p),
    "year_over_year": lambda f, p, d: year_over_year(f, d),
    "ef_strata": lambda f, p, d: ef_strata(f),
    "stemi_cohorts": lambda f, p, d: stemi_cohorts(f, p),
    "los_percentiles": lambda f, p, d: los_percentiles(f),
}


def los_percentiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Stay percentiles from a mergeable quantile sketch, for inputs too large for exact ones.

    `percentile_approx` keeps a fixed-size summary per task instead of every
    distinct value; each result is an observed stay whose rank is within
    n / accuracy of the exact rank. Maximum and mean stay exact.
    """
    pos = fact.where(F.col("los_days") > 0)
    agg = pos.agg(F.percentile_approx("los_days", [p for _, p in PERCENTILES], accuracy).alias("q"),
                  F.max("los_days").alias("max_days"), mean("los_days", 1).alias("mean_days"))
    return agg.select(*[F.col("q")[i].cast("double").alias(n) for i, (n, _) in enumerate(PERCENTILES)],
                      "max_days", "mean_days")


def distinct_patients_approx(cleaned: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Admissions and an approximate distinct patient count per admission month.

    HyperLogLog++ sketches merge across tasks, so no patient number is
    shuffled; `rsd` is the relative standard deviation of the estimate.
    """
    return (cleaned.where(F.col("admission_date").isNotNull())
            .groupBy(F.year("admission_date").alias("year"), F.month("admission_date").alias("month"))
            .agg(rows().alias("admissions"), F.approx_count_distinct("mrd_no", rsd).alias("patients"))
            .orderBy("year", "month"))
