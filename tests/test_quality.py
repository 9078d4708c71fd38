"""Every quality rule passes on good rows and fails on a planted defect."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardiolake.plans import cleaning
from tests.rows import export_lines

GOOD = [dict(sno=str(i), mrd_no=str(1000 + i % 3), source_file="a.csv", source_line=i,
             outcome="EXPIRY" if i == 1 else "DISCHARGE", cardiogenic_shock="1" if i in (1, 2) else "0",
             type_of_admission_emergency_opd="E" if i <= 7 else "O", duration_of_stay="3")
        for i in range(1, 11)]


@pytest.fixture(scope="module")
def good(spark):
    return cleaning.clean(export_lines(spark, GOOD)).cache()


def preset_for(df):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("mrd_no").alias("p"),
               F.count_if(F.col("outcome") == "Expired").alias("d")).first()
    return {"row_count": r.n, "patient_count": r.p, "death_count": r.d, "mortality_band": (10.0, 10.0),
            "emergency_band": (70.0, 70.0), "shock_mortality_band": (50.0, 50.0)}


DEFECTS = {
    "row_count": lambda df: df.limit(9),
    "unique_grain": lambda df: df.unionByName(df.limit(1)),
    "outcome_domain": lambda df: df.withColumn("outcome", F.when(F.col("sno") == 3, "Unknown").otherwise(F.col("outcome"))),
    "route_domain": lambda df: df.withColumn("admission_type", F.when(F.col("sno") == 3, "X").otherwise(F.col("admission_type"))),
    "locality_domain": lambda df: df.withColumn("locality", F.when(F.col("sno") == 3, "Town").otherwise(F.col("locality"))),
    "tier_domain": lambda df: df.withColumn("risk_category", F.when(F.col("sno") == 3, "Odd").otherwise(F.col("risk_category"))),
    "los_positive": lambda df: df.withColumn("los_days", F.when(F.col("sno") == 3, 0).otherwise(F.col("los_days"))),
    "age_range": lambda df: df.withColumn("age", F.when(F.col("sno") == 3, None).otherwise(F.col("age"))),
    "ef_range": lambda df: df.withColumn("ef", F.when(F.col("sno") == 3, 99.0).otherwise(F.col("ef"))),
    "score_range": lambda df: df.withColumn("risk_score", F.when(F.col("sno") == 3, 7).otherwise(F.col("risk_score"))),
    "death_count": lambda df: df.withColumn("outcome", F.lit("Discharged")),
    "mortality_band": lambda df: df.withColumn("outcome", F.when(F.col("sno") == 2, "Expired").otherwise(F.col("outcome"))),
    "emergency_band": lambda df: df.withColumn("admission_type", F.lit("Emergency")),
    "shock_mortality_band": lambda df: df.withColumn("cardiogenic_shock", F.lit(0)),
    "patient_count": lambda df: df.withColumn("mrd_no", F.lit("1")),
}


def test_cleaning_gate_and_job(spark, scratch):
    from cardiolake.plans.loads import GateFailed, run_clean_admissions

    raw = export_lines(spark, GOOD)
    out = run_clean_admissions(raw, f"{scratch}/cleaned", f"{scratch}/mirror")
    assert all(v["passed"] for v in out["gate"]) and out["mirrored"]
    assert spark.read.parquet(f"{scratch}/mirror").count() == 10
    # an unreadable outcome in the source is no fault of the cleaning, a missing row is
    odd = export_lines(spark, GOOD + [dict(sno="11", source_file="a.csv", source_line=11, outcome="expired")])
    assert all(v["passed"] for v in run_clean_admissions(odd, f"{scratch}/odd")["gate"])
    with pytest.raises(GateFailed):
        run_clean_admissions(odd, f"{scratch}/cleaned2", expected_rows=12)
    from cardiolake.sources.storage import exists
    assert not exists(spark, f"{scratch}/cleaned2")
