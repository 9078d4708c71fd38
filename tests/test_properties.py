"""Properties: results do not depend on partitioning or row order; cleaning keeps one
row per serial number; the two Mann-Whitney U values add up to n1 * n2."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cardiolake.plans import cleaning, dashboard, reports, star, statistics


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_results_ignore_partitioning(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/admission_exports.parquet")
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3))
    a, b = cleaning.clean(raw), cleaning.clean(shuffled)
    assert _same(a, b)
    assert _same(reports.locality_outcomes(star.fact_admissions(a), star.dim_patient_first(a)),
                 reports.locality_outcomes(star.fact_admissions(b), star.dim_patient_first(b)))
    assert _same(dashboard.condition_profile(a), dashboard.condition_profile(b))
    assert _same(cleaning.imputation_report(raw), cleaning.imputation_report(shuffled))


def test_cleaning_keeps_one_row_per_serial_number(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/admission_exports.parquet")
    c = cleaning.clean(raw)
    keys = raw.select(F.trim("sno").try_cast("bigint").alias("k")).distinct().count()
    assert c.count() == keys == c.select("sno").distinct().count()


def test_mann_whitney_u_values_add_up(spark):
    rnd = random.Random(11)
    a = [rnd.randint(0, 9) for _ in range(30)]
    b = [rnd.randint(0, 9) for _ in range(45)]
    rows = [("Expired", v) for v in a] + [("Discharged", v) for v in b]
    df = spark.createDataFrame(rows, "outcome string, los_days int")
    u1 = statistics.mann_whitney(df).first().u
    u2 = statistics.mann_whitney(df, first="Discharged", second="Expired").first().u
    assert u1 + u2 == len(a) * len(b)
