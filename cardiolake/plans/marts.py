"""The modelled layer: staging, the second star (latest-admission patients) and the marts.

Staging casts the cleaned table and adds death and DAMA indicators; the
second star takes each patient's latest admission instead of the first; the
condition mart scans the fact once and unpivots the six overlapping cohorts
instead of a six-way union of scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions import dates as D
from cardiolake.functions.measures import count_true, exact_rate, mean, round_ratio, rows
from cardiolake.operators.keys import pick_per_key
from cardiolake.schema import LOCALITIES, MART_CONDITIONS, OUTCOMES

SHARED = ["admission_type", "outcome", "is_expired", "is_dama", "los_days", "icu_days",
          "diabetes", "hypertension", "cad", "ckd", "stemi", "heart_failure",
          "cardiogenic_shock", "ef", "creatinine", "risk_score", "risk_category"]


def stg_admissions(cleaned: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleaned admissions with integer flags, expired and DAMA indicators and a load time.

    `loaded_at` defaults to the query's current timestamp (one value per run).
    """
    ts = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    return cleaned.select(
        "sno", "mrd_no", "admission_date", "discharge_date", "age", "age_group", "gender",
        "locality", "admission_type", "outcome",
        F.when(F.col("outcome") == "Expired", 1).otherwise(0).alias("is_expired"),
        F.when(F.col("outcome") == "DAMA", 1).otherwise(0).alias("is_dama"),
        "los_days", "icu_days", "diabetes", "hypertension", "cad", "ckd", "stemi",
        "heart_failure", "cardiogenic_shock", "ef", "creatinine", "risk_score", "risk_category",
        ts.alias("loaded_at"))


def mart_dim_patient_latest(stg: DataFrame) -> DataFrame:
    """One row per patient from the latest admission; a null date wins, then the larger sno."""
    order = F.struct(F.col("admission_date").isNull(), F.col("admission_date"), F.col("sno"))
    return pick_per_key(stg, "mrd_no", order, ["age", "gender", "locality", "age_group"],
                        smallest=False)


def mart_dim_date(stg: DataFrame) -> DataFrame:
    days = (stg.where(F.col("admission_date").isNotNull())
            .select(F.col("admission_date").alias("date_id")).distinct())
    d = "date_id"
    return days.select(d, F.year(d).alias("year"), F.month(d).alias("month_num"),
                       D.month_name(d).alias("month_name"), D.calendar_quarter(d).alias("quarter"),
                       D.season(d).alias("season"), D.day_name(d).alias("day_of_week"),
                       D.is_weekend(d).alias("is_weekend"))


def mart_fact_admissions(stg: DataFrame) -> DataFrame:
    return stg.select(F.col("sno").alias("fact_admission_id"), "mrd_no", "admission_date",
                      "discharge_date", *SHARED)


def condition_rows(df: DataFrame, conditions=MART_CONDITIONS, name: str = "condition_name",
                   keep: tuple[str, ...] = ("outcome", "los_days")) -> DataFrame:
    """One row per (admission, condition it has): a single scan with an exploded label array."""
    labels = F.array(*[F.when(F.col(flag) == 1, F.lit(label)) for label, flag in conditions])
    return (df.select(*keep, F.explode(labels).alias(name))
            .where(F.col(name).isNotNull()))


def _condition_totals(m_fact: DataFrame) -> DataFrame:
    return (condition_rows(m_fact, keep=("is_expired", "los_days"))
            .groupBy("condition_name")
            .agg(rows().alias("admissions"), F.sum("is_expired").cast("long").alias("deaths"),
                 mean("los_days", 2).alias("avg_los")))


def mart_mortality_by_condition(m_fact: DataFrame) -> DataFrame:
    t = _condition_totals(m_fact)
    return (t.select("condition_name", "admissions", "deaths",
                     round_ratio(F.col("deaths"), F.col("admissions"), 2, 100).alias("mortality_pct"),
                     "avg_los")
            .orderBy(F.desc("mortality_pct"), "condition_name"))


def condition_severity_rank(m_fact: DataFrame) -> DataFrame:
    """Cohorts ranked by unrounded mortality; ties share a rank and leave gaps."""
    t = _condition_totals(m_fact)
    # deaths / admissions compared exactly as a decimal quotient of whole numbers
    exact = exact_rate("deaths", "admissions")
    return (t.withColumn("_rate", exact)
            .select("condition_name", "admissions", "deaths",
                    round_ratio(F.col("deaths"), F.col("admissions"), 2, 100).alias("mortality_pct"),
                    F.rank().over(Window.orderBy(F.desc("_rate"))).alias("severity_rank"))
            .orderBy("severity_rank", "condition_name"))


def mart_rural_urban(m_fact: DataFrame, m_patient: DataFrame) -> DataFrame:
    """Rates by the patient's latest-admission locality (per-patient partial sums, then join)."""
    per_patient = (m_fact.where(F.col("mrd_no").isNotNull()).groupBy("mrd_no")
                   .agg(rows().alias("n"), F.sum("is_expired").alias("deaths"),
                        F.sum("is_dama").alias("dama"),
                        count_true(F.col("admission_type") == "Emergency").alias("emerg"),
                        F.sum("los_days").alias("los_sum"), F.count("los_days").alias("los_cnt")))
    g = (per_patient.join(m_patient.select("mrd_no", "locality"), "mrd_no")
         .groupBy("locality")
         .agg(*[F.sum(c).alias(c) for c in ["n", "deaths", "dama", "emerg", "los_sum", "los_cnt"]]))
    return g.select("locality", F.col("n").alias("admissions"),
                    round_ratio(F.col("deaths"), F.col("n"), 2, 100).alias("mortality_pct"),
                    round_ratio(F.col("dama"), F.col("n"), 2, 100).alias("dama_pct"),
                    round_ratio(F.col("los_sum"), F.col("los_cnt"), 2).alias("avg_los"),
                    round_ratio(F.col("emerg"), F.col("n"), 2, 100).alias("emergency_rate_pct")) \
        .orderBy(F.asc_nulls_first("locality"))


# --- declared model tests ---------------------------------------------------------------------

NOT_NULL_TESTS = [("stg_admissions", "sno"), ("stg_admissions", "mrd_no"),
                  ("stg_admissions", "outcome"), ("mart_fact_admissions", "fact_admission_id"),
                  ("mart_fact_admissions", "mrd_no"), ("mart_fact_admissions", "outcome"),
                  ("mart_dim_patient_latest", "mrd_no"), ("mart_dim_date", "date_id")]
ACCEPTED_TESTS = [("stg_admissions", "outcome", OUTCOMES),
                  ("mart_fact_admissions", "outcome", OUTCOMES),
                  ("mart_dim_patient_latest", "locality", LOCALITIES)]
UNIQUE_TESTS = [("mart_dim_patient_latest", "mrd_no"), ("mart_dim_date", "date_id")]


def model_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the declared not-null columns, one aggregate per model."""
    parts = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL_TESTS):
        cols = [c for m, c in NOT_NULL_TESTS if m == model]
        wide = models[model].agg(*[count_true(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                     F.col(c).alias("failures")) for c in cols]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def model_accepted_values(models: dict[str, DataFrame]) -> DataFrame:
    """Offending non-null values of the accepted-values tests with their row counts."""
    parts = [models[m].where(F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
             .groupBy(F.col(c).cast("string").alias("value")).agg(rows().alias("rows"))
             .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "rows")
             for m, c, allowed in ACCEPTED_TESTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_unique(models: dict[str, DataFrame]) -> DataFrame:
    """Non-null key values occurring more than once in the mart dimensions."""
    parts = [models[m].where(F.col(c).isNotNull())
             .groupBy(F.col(c).cast("string").alias("value")).agg(rows().alias("occurrences"))
             .where(F.col("occurrences") > 1).select(F.lit(m).alias("model"), "value", "occurrences")
             for m, c in UNIQUE_TESTS]
    return parts[0].unionByName(parts[1])


def model_relationships(m_fact: DataFrame, m_patient: DataFrame) -> DataFrame:
    """Non-null fact patient numbers missing from the patient dimension, with fact row counts."""
    keys = m_fact.where(F.col("mrd_no").isNotNull()).groupBy("mrd_no").agg(rows().alias("rows"))
    return keys.join(m_patient.select("mrd_no"), "mrd_no", "left_anti")


def mortality_bounds_violations(m_fact: DataFrame, lo: float = 6.5, hi: float = 7.5) -> DataFrame:
    """The overall mortality rate, only when outside [lo, hi]; no row means pass."""
    rate = F.try_divide(F.sum("is_expired").cast("double") * F.lit(100.0), rows())
    return (m_fact.agg(rate.alias("mortality_pct"))
            .where((F.col("mortality_pct") < lo) | (F.col("mortality_pct") > hi)))


def build_models(cleaned: DataFrame, loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    stg = stg_admissions(cleaned, loaded_at)
    m_patient = mart_dim_patient_latest(stg)
    m_date = mart_dim_date(stg)
    m_fact = mart_fact_admissions(stg)
    return {
        "stg_admissions": stg,
        "mart_dim_patient_latest": m_patient,
        "mart_dim_date": m_date,
        "mart_fact_admissions": m_fact,
        "mart_mortality_by_condition": mart_mortality_by_condition(m_fact),
        "mart_rural_urban": mart_rural_urban(m_fact, m_patient),
    }


def model_tests(models: dict[str, DataFrame], lo: float = 6.5, hi: float = 7.5) -> DataFrame:
    """Every declared test with its failure count; all run, none stops the others."""
    nn = model_not_null(models).select(
        F.concat(F.lit("not_null:"), "model", F.lit("."), "column_name").alias("test"), "failures")
    acc_counts = model_accepted_values(models).groupBy("model", "column_name").agg(rows().alias("failures"))
    acc = _complete([f"accepted_values:{m}.{c}" for m, c, _ in ACCEPTED_TESTS],
                    acc_counts.select(F.concat(F.lit("accepted_values:"), "model", F.lit("."),
                                               "column_name").alias("test"), "failures"))
    uni_counts = model_unique(models).groupBy("model").agg(rows().alias("failures"))
    uni = _complete([f"unique:{m}.{c}" for m, c in UNIQUE_TESTS],
                    uni_counts.select(F.concat(F.lit("unique:"), "model", F.lit("."),
                                               F.when(F.col("model") == "mart_dim_date", "date_id")
                                               .otherwise("mrd_no")).alias("test"), "failures"))
    rel = model_relationships(models["mart_fact_admissions"], models["mart_dim_patient_latest"]) \
        .agg(rows().alias("failures")) \
        .select(F.lit("relationships:mart_fact_admissions.mrd_no").alias("test"), "failures")
    bounds = mortality_bounds_violations(models["mart_fact_admissions"], lo, hi) \
        .agg(rows().alias("failures")).select(F.lit("mortality_bounds").alias("test"), "failures")
    out = nn.unionByName(acc).unionByName(uni).unionByName(rel).unionByName(bounds)
    return out.select("test", F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def _complete(tests: list[str], found: DataFrame) -> DataFrame:
    """Give every named test a row, 0 failures when it found nothing."""
    spark = found.sparkSession
    names = spark.createDataFrame([(t,) for t in tests], "test string")
    return names.join(found, "test", "left").select(
        "test", F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))

