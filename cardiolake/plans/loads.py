"""Batch jobs that write tables: cleaning with its gate, the star load, the marts,
the report run and the dashboard refresh.

Each job takes its output locations as arguments and returns a small
DataFrame describing what it wrote.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.plans import cleaning, dashboard, marts, quality, reports, star, statistics
from cardiolake.sources import releases
from cardiolake.sources.sinks import write_with_mirror
from cardiolake.sources.storage import delete_own, store
from cardiolake.sources.tables import checkpoint_root

log = logging.getLogger(__name__)


class GateFailed(RuntimeError):
    """The cleaned table failed its pre-write gate; nothing was written."""

    def __init__(self, verdicts: list[dict]):
        failed = [v["rule"] for v in verdicts if not v["passed"]]
        super().__init__(f"cleaning gate failed: {', '.join(failed)}")
        self.verdicts = verdicts


def run_clean_admissions(raw: DataFrame, out: str, mirror: str | None = None,
                         expected_rows: int | None = None,
                         expected_outcomes: str | None = None) -> dict:
    """Clean the raw exports, gate the result, write it and copy it to a mirror.

    The kept lines and the cleaned rows are each staged once; the medians, the
    gate, the counts and the output all read these. If a rule of the gate fails,
    GateFailed is raised and the output is left untouched. Returns the step
    counts (sentinels, date repairs, stay mismatches, imputations) and the
    gate verdicts.
    """
    spark = raw.sparkSession
    staging = f"{checkpoint_root(spark).rstrip('/')}/staging/{uuid.uuid4().hex}"
    try:
        lines = store(cleaning.kept_lines(raw), f"{staging}/lines")
        cleaned = store(cleaning.completed(cleaning.typed_once(lines)), f"{staging}/cleaned")
        verdicts = [r.asDict() for r in quality.cleaning_gate(
            cleaned, lines, expected_rows, expected_outcomes, raw).collect()]
        for v in verdicts:
            log.info("gate %s %s observed=%s expected=%s", "PASS" if v["passed"] else "FAIL",
                     v["rule"], v["observed"], v["expected"])
        if not all(v["passed"] for v in verdicts):
            raise GateFailed(verdicts)
        mirrored = write_with_mirror(cleaned, out, mirror)
        counts = cleaning.step_counts(lines, cleaned)
    finally:
        delete_own(spark, staging)
    log.info("cleaning counts: %s", counts)
    return {"counts": counts, "gate": verdicts, "mirrored": mirrored}


STAR_TABLES = ["dim_patient_first", "dim_date", "fact_admissions"]


def load_star_schema(cleaned: DataFrame, warehouse: str) -> DataFrame:
    """Full refresh of the warehouse star, then reconcile table and outcome counts and orphans.

    Each table is replaced as a whole (drop and recreate); keys are unique by
    construction (one patient row per number, one date row per day, one fact
    row per serial number), so a second load gives the same tables.
    """
    spark = cleaned.sparkSession
    built = {"dim_patient_first": star.dim_patient_first(cleaned),
             "dim_date": star.dim_date(cleaned),
             "fact_admissions": star.fact_admissions(cleaned)}
    for name in STAR_TABLES:
        built[name].write.mode("overwrite").parquet(posixpath.join(warehouse, name))
    stored = {n: spark.read.parquet(posixpath.join(warehouse, n)) for n in STAR_TABLES}
    return star.star_reconciliation(stored["fact_admissions"], stored["dim_patient_first"],
                                    stored["dim_date"])


def read_star(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact, patient, date) as stored by load_star_schema."""
    def r(n):
        return spark.read.parquet(posixpath.join(warehouse, n))
    return r("fact_admissions"), r("dim_patient_first"), r("dim_date")


class LoadMismatch(RuntimeError):
    """The stored star differs from what was expected; `report` holds every rule."""

    def __init__(self, report: list[dict]):
        super().__init__("star load differs: " + ", ".join(
            f"{r['rule']} {r['observed']} instead of {r['expected']}" for r in report if not r["passed"]))
        self.report = report


def reconcile_star(cleaned: DataFrame, warehouse: str, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Compare the stored star with what was expected, report every rule, and raise LoadMismatch if one fails."""
    report = star.load_reconciliation(*read_star(cleaned.sparkSession, warehouse), cleaned, expected)
    found = [r.asDict() for r in report.collect()]
    for r in found:
        log.info("load %s %s observed=%s expected=%s", "PASS" if r["passed"] else "FAIL", r["rule"], r["observed"], r["expected"])
    if not all(r["passed"] for r in found):
        raise LoadMismatch(found)
    return report


MODEL_ORDER = ["stg_admissions", "mart_dim_patient_latest", "mart_dim_date",
               "mart_fact_admissions", "mart_mortality_by_condition", "mart_rural_urban"]


def build_mart_models(cleaned: DataFrame, out: str) -> DataFrame:
    """Publish staging as a view and write the five other models as tables, in dependency order."""
    spark = cleaned.sparkSession
    stg = marts.stg_admissions(cleaned)
    stg.createOrReplaceTempView("stg_admissions")
    stored: dict[str, DataFrame] = {"stg_admissions": spark.table("stg_admissions")}

    def table(name: str, df: DataFrame) -> DataFrame:
        path = posixpath.join(out, name)
        df.write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)
        return stored[name]

    m_patient = table("mart_dim_patient_latest", marts.mart_dim_patient_latest(stored["stg_admissions"]))
    table("mart_dim_date", marts.mart_dim_date(stored["stg_admissions"]))
    m_fact = table("mart_fact_admissions", marts.mart_fact_admissions(stored["stg_admissions"]))
    table("mart_mortality_by_condition", marts.mart_mortality_by_condition(m_fact))
    table("mart_rural_urban", marts.mart_rural_urban(m_fact, m_patient))
    counts = [(m, "view" if m == "stg_admissions" else "table", stored[m].count()) for m in MODEL_ORDER]
    return spark.createDataFrame(counts, "model string, materialization string, rows bigint")


class ModelTestsFailed(RuntimeError):
    """At least one declared model test failed; `report` holds every verdict."""

    def __init__(self, report: list[dict]):
        super().__init__("model tests failed: " + ", ".join(r["test"] for r in report if not r["passed"]))
        self.report = report


def run_model_tests(models: dict[str, DataFrame]) -> list[dict]:
    """Run every declared model test, then raise if any failed."""
    report = [r.asDict() for r in marts.model_tests(models).collect()]
    if not all(r["passed"] for r in report):
        raise ModelTestsFailed(report)
    return report


def statistics_run(cleaned: DataFrame, out: str) -> DataFrame:
    """Write the contingency tables, correlations and group summaries, and return the test report."""
    tables = {"contingency_locality": statistics.contingency(cleaned, "locality"),
              "contingency_route": statistics.contingency(cleaned, "admission_type"),
              "target_correlation": statistics.target_correlation(cleaned),
              "group_summary": statistics.group_summary(cleaned)}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(posixpath.join(out, name))
    return statistics.statistics_report(cleaned)


DEFAULT_REPORTS = list(reports.REPORTS)


def sql_report_run(spark: SparkSession, warehouse: str, out: str,
                   names: Sequence[str] = DEFAULT_REPORTS) -> DataFrame:
    """Run the named reports over the stored star in turn, keep each as a table, list row counts.

    An unknown name fails the run before anything is written.
    """
    unknown = [n for n in names if n not in reports.REPORTS]
    if unknown:
        raise KeyError(f"no report named {', '.join(unknown)}")
    f, p, d = read_star(spark, warehouse)
    listed = []
    for i, name in enumerate(names, start=1):
        path = posixpath.join(out, name)
        reports.REPORTS[name](f, p, d).write.mode("overwrite").parquet(path)
        listed.append((name, i, spark.read.parquet(path).count()))
    return spark.createDataFrame(listed, "report string, position int, rows bigint")


def dashboard_refresh(cleaned: DataFrame, out: str) -> DataFrame:
    """Recompute every dashboard measure table and list each with its row count."""
    spark = cleaned.sparkSession
    listed = []
    for name, build in dashboard.MEASURES.items():
        path = posixpath.join(out, name)
        build(cleaned).write.mode("overwrite").parquet(path)
        listed.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(listed, "measure string, rows bigint")


def publish_release(raw: DataFrame, root: str) -> DataFrame:
    """Publish the cleaned admissions, the star and the dashboard tables of the same export lines as one release.

    Everything is written to a new folder. GateFailed or LoadMismatch ends the
    run when a check fails, and the release before stays current. Returns the
    tables of the new release with its number and their row counts.
    """
    spark, folder = raw.sparkSession, releases.new_folder(root)
    run_clean_admissions(raw, f"{folder}/clean_admissions")
    cleaned = spark.read.parquet(f"{folder}/clean_admissions")
    load_star_schema(cleaned, folder)
    reconcile_star(cleaned, folder)
    dashboard_refresh(cleaned, folder)
    names = ["clean_admissions", *STAR_TABLES, *dashboard.MEASURES]
    counts = {name: spark.read.parquet(f"{folder}/{name}").count() for name in names}
    release = releases.publish(spark, root, {"tables": {name: f"{folder}/{name}" for name in names}})
    return spark.createDataFrame([(name, release.number, n) for name, n in counts.items()],
                                 "table_name string, release bigint, rows bigint")


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the current release by name; empty before the first."""
    release = releases.current_release(spark, root)
    return {name: spark.read.parquet(path) for name, path in release.content["tables"].items()} if release else {}


def load_admissions_if_absent(target: str, incoming: DataFrame) -> DataFrame:
    """Append incoming cleaned admissions to the fact table at target, keeping existing keys.

    Among incoming rows of a new serial number, the one from the earliest
    (source_file, source_line) is added; the lineage columns are not stored.
    """
    from cardiolake.sources.sinks import insert_if_absent

    from cardiolake.schema import cleaned_columns

    spark = incoming.sparkSession
    order = [F.col("source_file"), F.col("source_line")]
    return insert_if_absent(spark, target, incoming, "sno", order, cleaned_columns())
