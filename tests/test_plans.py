"""Plan shapes the jobs rely on at scale, read from the physical plans."""

from __future__ import annotations

import os
import re

import pytest

from cardiolake import jobs
from cardiolake.functions.text import to_key
from cardiolake.plans import cleaning
from cardiolake.sources.storage import stored_copy


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", ["clean_admissions", "locality_outcomes", "quality_suite", "statistics_report",
                                  "histogram", "mart_model_tests", "condition_profile", "threshold_outliers"])
def test_batch_jobs_run_no_python(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_reports_read_only_the_columns_they_use(spark, root):
    plan = plan_of(jobs.headline_kpis(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 5 for s in schemas)


@pytest.mark.parametrize("name", ["one_way_anova", "coerce_flags", "orphan_keys", "admission_frequency", "dq_domain_rules",
                                  "mart_dim_patient_latest"])
def test_a_single_report_stores_no_wide_table(spark, root, scratch, name):
    os.symlink(root, f"{scratch}/tables")  # a new place, of which nothing is stored
    assert getattr(jobs, name)(spark, f"{scratch}/tables").count() > 0
    key = jobs.stored_key(spark, f"{scratch}/tables")
    assert all(stored_copy(spark, table, key) is None for table in ("kept_lines", "cleaned_admissions"))


def test_the_cleaned_table_is_stored_without_the_lines_texts(spark, root, scratch):
    os.symlink(root, f"{scratch}/tables")
    cleaned = jobs.cleaned_from(spark, f"{scratch}/tables")
    assert stored_copy(spark, "kept_lines", jobs.stored_key(spark, f"{scratch}/tables")) is None
    expected = cleaning.clean(jobs.read_exports(spark, root))
    assert cleaned.dtypes == expected.dtypes
    assert cleaned.exceptAll(expected).isEmpty() and expected.exceptAll(cleaned).isEmpty()


def test_reading_all_columns_of_a_line_stays_small_enough_for_the_jit_compiler(spark, root, capsys):
    lines = jobs.read_exports(spark, root).withColumn("sno_key", to_key("sno"))
    cleaning.packed_admissions(lines).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes of a method, above which it is interpreted


def test_patient_reports_reduce_per_patient_before_the_join(spark, root):
    lines = plan_of(jobs.locality_outcomes(spark, root)).splitlines()
    join_at = min(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join_at:])
    assert re.search(r"HashAggregate\(keys=\[mrd_no", below)
    assert "min_by" not in below  # the patient dimension is read, not built again


@pytest.fixture
def no_broadcast(spark):
    """Joins as between tables too large to broadcast, with limits for skew that fit small tables."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40",
             "spark.sql.files.maxPartitionBytes": "64k", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_shared_patient_number_is_split_in_the_join(spark, data_dir, no_broadcast):
    view = jobs.v_clinical_overview(spark, f"{data_dir}/sf0.01")
    view.collect()
    assert re.search(r"SortMergeJoin\(skew=true\) \[mrd_no", plan_of(view))


def test_orphans_are_counted_per_key_before_the_join(spark, root, no_broadcast):
    lines = plan_of(jobs.orphan_keys(spark, root)).splitlines()
    join_at = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    assert "HashAggregate(keys=[mrd_no" in "\n".join(lines[join_at:])


def test_histogram_shuffles_no_raw_values(spark, root, no_broadcast):
    lines = plan_of(jobs.histogram(spark, root)).splitlines()
    # above every scan of the table, an aggregate comes before the first exchange
    scans = [i for i, line in enumerate(lines) if "FileScan" in line]
    for scan in scans:
        above = [line for line in reversed(lines[:scan]) if "Exchange" in line or "HashAggregate" in line]
        assert "HashAggregate" in above[0]


def test_stored_table_key_follows_the_cleaning_code():
    v = jobs.cleaning_code_version()
    assert len(v) == 12 and v == jobs.cleaning_code_version()
