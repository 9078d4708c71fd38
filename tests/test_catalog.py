"""The star in the catalog: described columns, joins by patient without a shuffle, and entry into a new catalog."""

from __future__ import annotations

import pytest

from cardiolake.plans import catalog, cleaning
from cardiolake.schema import WALK_IN_MRD
from tests.rows import export_lines

TABLES = [catalog.PATIENTS, catalog.DATES, catalog.ADMISSIONS]


@pytest.fixture
def filled(spark, scratch):
    numbers = [WALK_IN_MRD if n % 3 == 0 else None if n % 10 == 1 else str(100 + n % 7) for n in range(1, 60)]
    lines = [{"sno": str(i), "mrd_no": m, "source_file": "a.csv", "source_line": i, "age": str(20 + i)} for i, m in enumerate(numbers, 1)]
    cleaned = cleaning.clean(export_lines(spark, lines)).cache()
    headings = spark.createDataFrame([("MRD No.", "the patient's number \\ MRD"), ("D.O.A", "first day"), (" AGE ", None), ("age", "years")],
                                     "column_heading string, description string")
    catalog.fill_catalog(cleaned, headings, f"{scratch}/star", bucket_rows=10)
    yield cleaned, headings
    for name in TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_columns_are_described_and_survive_a_new_catalog(spark, scratch, filled):
    before = catalog.catalog_columns(spark).collect()
    described = {(r["table_name"], r["column_name"]): r["description"] for r in before if r["description"] is not None}
    number = "the patient's number \\ MRD"
    assert described == {("dim_patient_first", "mrd_no"): number, ("dim_patient_first", "age"): "years",
                         ("fact_admissions", "mrd_no"): number, ("fact_admissions", "admission_date"): "first day"}
    rows = {n: sorted(map(str, spark.table(n).collect())) for n in TABLES}
    for name in TABLES:
        spark.sql(f"DROP TABLE {name}")  # what a session without a metastore starts with
    catalog.open_catalog(spark, f"{scratch}/star")
    assert catalog.catalog_columns(spark).collect() == before
    assert {n: sorted(map(str, spark.table(n).collect())) for n in TABLES} == rows


def test_filling_again_replaces_the_tables(spark, scratch, filled):
    cleaned, headings = filled
    catalog.fill_catalog(cleaned.where("sno <= 5"), headings, f"{scratch}/star", bucket_rows=10)
    assert spark.table(catalog.ADMISSIONS).count() == 5


def test_joins_by_patient_need_no_shuffle(spark, filled):
    cleaned, _ = filled
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = catalog.admissions_with_patients(spark)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        got = {r["sno"]: r["patient"] and r["patient"]["age"] for r in joined.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    people = {r["sno"]: (r["mrd_no"], r["age"]) for r in cleaned.collect()}
    first = {m: people[min(s for s, (n, _) in people.items() if n == m)][1] for m, _ in people.values()}
    assert got == {s: first[m] if m else None for s, (m, _) in people.items()}
