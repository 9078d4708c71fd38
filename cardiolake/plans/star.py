"""The warehouse star schema: patients (first admission), dates and the admissions fact.

`dim_patient_first` is a grouped `min_by`, so the shared walk-in patient number
(a large share of all rows) is combined map-side. `dim_date` holds one row per
observed admission day, a set bounded by the calendar span rather than by the
data volume. The fact is a single projection of casts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions import dates as D
from cardiolake.functions.measures import count_true, rows
from cardiolake.operators.keys import pick_per_key
from cardiolake.schema import FLAGS, LAB_DECIMALS, LABS

PATIENT_ATTRIBUTES = ["age", "age_group", "gender", "locality"]

FACT_COLUMNS = (
    ["sno", "mrd_no", "admission_date", "discharge_date", "admission_type", "los_days",
     "icu_days", "outcome", "smoking", "alcohol", "diabetes", "hypertension", "cad",
     "prior_cmp", "ckd", "hb", "tlc", "platelets", "glucose", "urea", "creatinine", "bnp",
     "raised_cardiac_enzymes", "ef"]
    + FLAGS[8:] + ["risk_score", "risk_category"]
)


def dim_patient_first(cleaned: DataFrame) -> DataFrame:
    """One row per non-null patient number, from that patient's smallest serial number."""
    return pick_per_key(cleaned, "mrd_no", F.col("sno"), PATIENT_ATTRIBUTES, smallest=True)


def date_attributes(d: str = "date_id") -> list:
    return [
        D.day_name(d).alias("day_name"),
        D.month_name(d).alias("month_name"),
        F.month(d).alias("month_num"),
        F.year(d).alias("year"),
        D.calendar_quarter(d).alias("quarter"),
        D.fiscal_quarter(d).alias("fiscal_quarter"),
        D.season(d).alias("season"),
        D.is_weekend(d).alias("is_weekend"),
    ]


def dim_date(cleaned: DataFrame) -> DataFrame:
    """One row per distinct non-null admission date with calendar attributes."""
    days = (cleaned.where(F.col("admission_date").isNotNull())
            .select(F.col("admission_date").alias("date_id")).distinct())
    return days.select("date_id", *date_attributes("date_id"))


def fact_admissions(cleaned: DataFrame) -> DataFrame:
    """Every cleaned admission; flags as booleans, labs as two-place decimals.

    A lab value too large for its decimal type is null; `lab_misfits` counts these.
    """
    flag_set = set(FLAGS)

    def cast(c: str):
        if c in flag_set:
            return (F.col(c) == 1).alias(c)
        if c in LABS:
            return F.col(c).try_cast(LAB_DECIMALS[c]).alias(c)
        return F.col(c)

    return cleaned.select(*[cast(c) for c in FACT_COLUMNS])


def lab_misfits(cleaned: DataFrame) -> DataFrame:
    """One row: for each lab, how many values don't fit the type of the fact table."""
    return cleaned.agg(*[count_true(F.col(c).isNotNull() & F.col(c).try_cast(LAB_DECIMALS[c]).isNull()).alias(c)
                         for c in LABS])


def orphan_counts(fact: DataFrame, patient: DataFrame, date: DataFrame) -> DataFrame:
    """Fact rows without a patient and without a date row; a null key is an orphan.

    Fact rows are counted per key before the anti joins, so a number that many
    rows share reaches the join as one row.
    """
    def missing(key: str, dimension: DataFrame, dimension_key: str) -> DataFrame:
        counted = fact.groupBy(F.col(key).alias(dimension_key)).agg(rows().alias("n"))
        orphans = counted.join(dimension.select(dimension_key), dimension_key, "left_anti")
        return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))

    dates_missing = missing("admission_date", date, "date_id").scalar()
    return missing("mrd_no", patient, "mrd_no").select(F.col("n").alias("orphan_patients")).select("orphan_patients", dates_missing.alias("orphan_dates"))


def orphan_keys(fact: DataFrame, patient: DataFrame, date: DataFrame) -> DataFrame:
    o = orphan_counts(fact, patient, date)
    return o.select("orphan_patients", "orphan_dates",
                    ((F.col("orphan_patients") == 0) & (F.col("orphan_dates") == 0)).alias("passed"))


def star_reconciliation(fact: DataFrame, patient: DataFrame, date: DataFrame) -> DataFrame:
    """One row per star table: rows, outcome counts (fact only) and orphan counts (fact only)."""
    o = orphan_counts(fact, patient, date)
    f = fact.agg(rows().alias("rows"),
                 count_true(F.col("outcome") == "Discharged").alias("discharged"),
                 count_true(F.col("outcome") == "Expired").alias("expired"),
                 count_true(F.col("outcome") == "DAMA").alias("dama"))
    orphans = o.select(F.struct("orphan_patients", "orphan_dates")).scalar()
    fact_row = f.select(F.lit("fact_admissions").alias("table_name"), "rows",
                        "discharged", "expired", "dama",
                        orphans.getField("orphan_patients").alias("orphan_patients"),
                        orphans.getField("orphan_dates").alias("orphan_dates"))
    nl = F.lit(None).cast("long")

    def dim_row(df: DataFrame, name: str) -> DataFrame:
        return df.agg(rows().alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", nl.alias("discharged"), nl.alias("expired"),
            nl.alias("dama"), nl.alias("orphan_patients"), nl.alias("orphan_dates"))

    return (dim_row(patient, "dim_patient_first").unionByName(dim_row(date, "dim_date"))
            .unionByName(fact_row))


LOAD_RULES = ["patients", "dates", "admissions", "orphan_patients", "orphan_dates", "discharged", "expired", "dama"]


def load_reconciliation(fact: DataFrame, patient: DataFrame, date: DataFrame, cleaned: DataFrame,
                        expected: Mapping[str, int] | None = None) -> DataFrame:
    """One row per load rule: the count in the stored star and the one expected.

    Counts missing from `expected` are taken from the cleaned admissions that the star was loaded from.
    """
    def outcomes() -> list:
        return [count_true(F.col("outcome") == o).alias(n)
                for n, o in [("discharged", "Discharged"), ("expired", "Expired"), ("dama", "DAMA")]]

    def one_row(df: DataFrame, *columns) -> Column:
        return df.agg(*columns).select(F.struct("*")).scalar()

    source = one_row(cleaned, F.count_distinct("mrd_no").alias("patients"), F.count_distinct("admission_date").alias("dates"),
                     rows().alias("admissions"), count_true(F.col("mrd_no").isNull()).alias("orphan_patients"),
                     count_true(F.col("admission_date").isNull()).alias("orphan_dates"), *outcomes())
    facts = one_row(fact, rows().alias("admissions"), *outcomes())
    observed = {"patients": one_row(patient, rows().alias("n")).getField("n"), "dates": one_row(date, rows().alias("n")).getField("n")}
    observed |= {n: facts.getField(n) for n in ("admissions", "discharged", "expired", "dama")}
    orphans = orphan_counts(fact, patient, date)
    given = expected or {}
    rules = [F.struct(F.lit(n).alias("rule"),
                      observed.get(n, F.col(n)).cast("long").alias("observed"),
                      (F.lit(given[n]) if n in given else source.getField(n)).cast("long").alias("expected")) for n in LOAD_RULES]
    return (orphans.select(F.inline(F.array(*rules)))
            .select("rule", (F.col("observed") == F.col("expected")).alias("passed"), "observed", "expected"))
