"""Answers worked out by hand on a few admissions (made up for the tests), for cases that real tables rarely hold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiolake import jobs
from cardiolake.plans import cleaning, dashboard, loads, marts, pollution, reports, star
from tests.rows import export_lines

DIED = "EXPIRY"


def admissions(spark, *lines):
    return cleaning.clean(export_lines(spark, [dict(sno=str(i), source_file="a.csv", source_line=i + 1) | line
                                               for i, line in enumerate(lines, 1)]))


def day(month, d, year=2017):
    names = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    return dict(doa=f"{month}/{d}/{year}", dod="", month_year=f"{names[month - 1]}-{year % 100}")


def test_tied_conditions_share_a_rank(spark):
    # heart failure and AKI lose 1 of 1, AF loses 1 of 2, CKD none of 1
    cleaned = admissions(spark, dict(heart_failure="1", aki="1", outcome=DIED), dict(af="1", outcome=DIED), dict(af="1"), dict(ckd="1"))
    dense = {r["condition"]: r["rank"] for r in
             dashboard.condition_dense_rank(cleaned, ["heart_failure", "aki", "af", "ckd"]).collect()}
    assert dense == {"heart_failure": 1, "aki": 1, "af": 2, "ckd": 3}
    conditions = [(label, flag) for label, flag in marts.MART_CONDITIONS if flag in cleaned.columns][:3]
    flags = [flag for _, flag in conditions]
    tied = admissions(spark, dict(outcome=DIED), {}).withColumns(
        {flags[0]: F.when(F.col("sno") == 1, 1).otherwise(0), flags[1]: F.when(F.col("sno") == 1, 1).otherwise(0), flags[2]: F.lit(1)})
    others = {flag: F.lit(0) for _, flag in marts.MART_CONDITIONS if flag not in flags}
    fact = marts.mart_fact_admissions(marts.stg_admissions(tied.withColumns(others)))
    assert [r["severity_rank"] for r in marts.condition_severity_rank(fact).collect()] == [1, 1, 3]


def test_change_is_unknown_after_a_month_without_admissions(spark):
    cleaned = admissions(spark, day(4, 1), day(5, 1), day(5, 2), day(7, 1))
    assert [(r["month"], r["change"]) for r in dashboard.month_over_month(cleaned).collect()] == [(4, None), (5, 1), (7, None)]


def test_first_and_latest_patient_row(spark):
    undated = dict(doa="unknown", dod="", month_year="")
    cleaned = admissions(spark, day(6, 1) | dict(age="40"), day(5, 1) | dict(age="41"), undated | dict(age="42"), day(7, 1) | dict(age="43"))
    assert star.dim_patient_first(cleaned).first()["age"] == 40  # smallest serial number, not the earliest date
    assert marts.mart_dim_patient_latest(marts.stg_admissions(cleaned)).first()["age"] == 42  # a missing date counts as latest
    dated = cleaned.where("admission_date IS NOT NULL")
    assert marts.mart_dim_patient_latest(marts.stg_admissions(dated)).first()["age"] == 43


def test_filter_leaves_the_baseline_alone(spark):
    cleaned = admissions(spark, dict(rural="R", outcome=DIED), dict(rural="R"), dict(rural="U"), dict(rural="U"))
    found = dashboard.mortality_vs_cohort(cleaned, "locality", F.col("locality") == "Rural").collect()
    assert [(r["segment"], r["segment_rate"], r["baseline_rate"], r["difference"]) for r in found] == [("Rural", 50.0, 25.0, 25.0)]


def test_repeated_and_orphan_model_keys_are_found(spark):
    models = marts.build_models(admissions(spark, dict(mrd_no="1"), dict(mrd_no="2"), dict(mrd_no="2")))
    patients = models["mart_dim_patient_latest"]
    doubled = models | {"mart_dim_patient_latest": patients.unionByName(patients.where("mrd_no = '1'"))}
    assert [(r["value"], r["occurrences"]) for r in marts.model_unique(doubled).collect()] == [("1", 2)]
    lost = marts.model_relationships(models["mart_fact_admissions"], patients.where("mrd_no = '1'"))
    assert [tuple(r) for r in lost.collect()] == [("2", 2)]


def test_approximate_answers_stay_within_their_error(spark):
    stays = spark.range(1, 20001).select((F.col("id") % 997 + 1).cast("int").alias("los_days"))
    about, exact = reports.los_percentiles_approx(stays).first(), reports.los_percentiles(stays).first()
    assert all(abs(about[n] - exact[n]) <= 2 for n, _ in reports.PERCENTILES)
    patients = spark.range(30000).select(F.lit(dt.date(2017, 4, 1)).alias("admission_date"), (F.col("id") % 10000).cast("string").alias("mrd_no"))
    found = reports.distinct_patients_approx(patients).first()
    assert found["admissions"] == 30000 and found["patients"] == pytest.approx(10000, rel=0.02)


def test_pollution_against_stemi(spark):
    cleaned = admissions(spark, *[day(4, 1) | dict(stemi="1")] * 1, *[day(5, 1) | dict(stemi="1")] * 2, day(6, 1), day(7, 1))
    days = [("1/4/2017", "10", "5"), ("01/04/2017", "30", "NA"), ("2/4/2017", "40", "-"), ("3/5/2017", "60", "5"), ("13/6/2017", "0", "5"), ("1/8/2017", "9", "9")]
    feed = spark.createDataFrame(days, "report_date string, aqi string, pm25_avg string").withColumns(
        {m: F.lit(None).cast("string") for m in pollution.MEASURES[2:]})
    levels = pollution.monthly_levels(cleaned, feed)
    assert [r["level"] for r in levels.where("measure = 'aqi'").orderBy("month").collect()] == [30.0, 60.0, 0.0]
    found = {r["measure"]: tuple(r)[1:] for r in pollution.pollution_correlation(levels).collect()}
    assert found["aqi"][0] == 3 and found["aqi"][1] == pytest.approx(1.0)  # levels 30, 60, 0 with 1, 2, 0 cases
    assert found["pm25_avg"] == (3, None, None) and found["no2_avg"] == (0, None, None)


def test_star_load_stops_on_a_mismatch(spark, scratch):
    cleaned = admissions(spark, {}, dict(mrd_no="2", outcome=DIED))
    loads.load_star_schema(cleaned, scratch)
    assert all(r["passed"] for r in loads.reconcile_star(cleaned, scratch).collect())
    with pytest.raises(loads.LoadMismatch, match="expired 1 instead of 5"):
        loads.reconcile_star(cleaned, scratch, {"expired": 5})
    spark.createDataFrame([dt.date(2030, 1, 1)], "date").toDF("date_id").write.mode("append").parquet(f"{scratch}/dim_date")
    with pytest.raises(loads.LoadMismatch, match="dates"):
        loads.reconcile_star(cleaned, scratch)


def test_failed_model_tests_are_logged(spark, data_dir, caplog):
    report = jobs.mart_model_tests(spark, f"{data_dir}/sf0.001").collect()
    failed = [r["test"] for r in report if not r["passed"]]
    assert failed and all(f"FAIL {name} " in caplog.text for name in failed)
