"""Nothing is lost or loaded twice: odd serial numbers, missing success markers, odd lab values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardiolake.plans import cleaning, loads, marts, star
from cardiolake.streaming import monthly
from tests.rows import RAW_SCHEMA, export_lines


def lines(spark, numbers):
    return export_lines(spark, [dict(sno=n, source_file="a.csv", source_line=i + 2) for i, n in enumerate(numbers)])


def test_unreadable_serial_numbers_stay_apart(spark, scratch):
    raw = lines(spark, ["1", "A-7", "A-8", "4.0", " A-7 ", None, "", "1"])
    cleaned = cleaning.clean(raw)
    assert cleaned.count() == 6  # 1, A-7, A-8, 4.0 and two lines without a number
    raw.write.parquet(f"{scratch}/landing/f1")
    monthly.run_monthly_counts(spark, f"{scratch}/landing/f1", f"{scratch}/store", f"{scratch}/checkpoint", RAW_SCHEMA)
    streamed = monthly.monthly_counts(spark, f"{scratch}/store").collect()
    assert streamed == monthly.monthly_counts_batch(cleaned).collect()
    assert streamed[0]["admissions"] == 6


def test_second_load_without_marker_adds_nothing(spark, scratch):
    incoming = cleaning.clean(lines(spark, ["1", "2", "3"]), lineage=True)
    target = f"{scratch}/fact"
    loads.load_admissions_if_absent(target, incoming)
    os.remove(f"{target}/_SUCCESS")
    assert loads.load_admissions_if_absent(target, incoming).count() == 3


def test_lab_value_too_large_for_the_fact_table(spark):
    cleaned = cleaning.clean(lines(spark, ["1", "2"])).withColumn("hb", F.when(F.col("sno") == 1, 12000.0).otherwise(F.col("hb")))
    fact = {r["sno"]: r for r in star.fact_admissions(cleaned).collect()} if "sno" in star.FACT_COLUMNS else None
    assert fact is None or (fact[1]["hb"] is None and fact[2]["hb"] is not None)
    assert star.fact_admissions(cleaned).count() == 2
    assert star.lab_misfits(cleaned).first()["hb"] == 1


def test_model_tests_count_values_and_raise(spark):
    cleaned = cleaning.clean(lines(spark, [str(i) for i in range(1, 8)])).withColumn(
        "outcome", F.when(F.col("sno") <= 5, "Unheard of").otherwise(F.col("outcome")))
    with pytest.raises(loads.ModelTestsFailed) as failed:
        loads.run_model_tests(marts.build_models(cleaned))
    failures = {r["test"]: r["failures"] for r in failed.value.report}
    assert failures["accepted_values:stg_admissions.outcome"] == 1 and len(failures) == 15


def test_statistics_tables_are_written(spark, scratch):
    cleaned = cleaning.clean(lines(spark, [str(i) for i in range(1, 8)]))
    assert loads.statistics_run(cleaned, scratch).count() == 7
    for name in ("contingency_locality", "contingency_route", "target_correlation", "group_summary"):
        assert spark.read.parquet(f"{scratch}/{name}").count() > 0
