"""Jobs over a data root: each function takes (spark, root) and returns a DataFrame.

`root` is the folder (or URI) holding the landed source tables
(`admission_exports.parquet` and friends). The selected export lines, the
cleaned admissions and the star's dimensions are stored once per version of the
exports under the shared checkpoint folder, and every report here reads these
copies. They are not gated: a publishable table comes from `clean_admissions` or,
together with the star and the dashboard tables, from `publish_release`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardiolake.operators.impute import medians
from cardiolake.plans import (cleaning, conditions, dashboard, flow, forecast, marts, outcomes, pollution, profiling, quality,
                              reports, star, statistics)
from cardiolake.schema import LABS
from cardiolake.sources.storage import fingerprint, materialize, store, stored_copy
from cardiolake.sources.tables import ADMISSIONS, DEATHS, HEADINGS, POLLUTION, read_exports, read_table, table_path

log = logging.getLogger(__name__)


def stored_key(spark: SparkSession, root: str) -> str:
    """Names the version of the exports and of the code that stored tables are made from."""
    return f"{fingerprint(spark, table_path(root, ADMISSIONS))}-{cleaning_code_version()}"


def lines_from(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """The export line of every admission, selected once and shared by all cleaning steps."""
    return materialize(spark, lambda: cleaning.kept_lines(read_exports(spark, root)), "kept_lines", key or stored_key(spark, root))


def cleaned_from(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """The cleaned admissions of the raw exports under root, read and stored once for every report.

    Stored are the typed rows and, beside them, the medians of the labs. Filling
    gaps and deriving groups takes less time than storing all rows once more.
    """
    key = key or stored_key(spark, root)
    typed = materialize(spark, lambda: cleaning.typed_once(read_exports(spark, root)), "cleaned_admissions", key)
    return completed_from(spark, typed, key)


def completed_from(spark: SparkSession, typed: DataFrame, key: str) -> DataFrame:
    found = materialize(spark, lambda: medians(typed, LABS), "lab_medians", key).first()
    return cleaning.completed(typed, F.struct(*[F.lit(found[c]).cast("double").alias(c) for c in LABS]))


def cleaned_once(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned admissions for a report that goes over them once.

    Without a stored copy they are cleaned on the way: only the columns that the
    report uses are read, shuffled and parsed, and nothing is stored.
    """
    key = stored_key(spark, root)
    stored = stored_copy(spark, "cleaned_admissions", key)
    return cleaning.clean(read_exports(spark, root)) if stored is None else completed_from(spark, stored, key)


def cleaning_code_version() -> str:
    """A hash of the code that defines the cleaned table, so a stored copy made by other
    cleaning rules is never reused."""
    import hashlib
    from pathlib import Path

    package = Path(__file__).parent
    files = (sorted((package / "functions").glob("*.py")) + sorted((package / "operators").glob("*.py"))
             + [package / "schema.py", package / "plans" / "cleaning.py", package / "plans" / "star.py"])
    digest = hashlib.sha1()
    for f in files:
        digest.update(f.read_bytes())
    return digest.hexdigest()[:12]


def star_from(spark: SparkSession, root: str, patients: bool = True,
              dates: bool = True, cleaned: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """(fact_admissions, dim_patient_first, dim_date) over the cleaned admissions, without a dimension not asked for.

    The dimensions are stored once. A join with a stored dimension has nothing
    between its shuffle and itself, so Spark can split a number that many rows
    share. The fact table is a projection of the stored cleaned rows.
    """
    key = stored_key(spark, root)
    c = cleaned_from(spark, root, key) if cleaned is None else cleaned
    return (star.fact_admissions(c),
            materialize(spark, lambda: star.dim_patient_first(c), "dim_patient_first", key) if patients else None,
            materialize(spark, lambda: star.dim_date(c), "dim_date", key) if dates else None)


def models_from(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return marts.build_models(cleaned_from(spark, root))


# --- cleaning --------------------------------------------------------------------------------

def clean_admissions(spark, root):
    """The typed cleaned admissions table (one row per serial number): gated, written and copied."""
    from cardiolake.plans import loads

    folder = run_folder(spark, "cleaned")
    loads.run_clean_admissions(read_exports(spark, root), f"{folder}/table", f"{folder}/mirror")
    return spark.read.parquet(f"{folder}/table")


def repair_dates(spark, root):
    return cleaning.repair_dates(read_exports(spark, root))


def date_parse_audit(spark, root):
    return cleaning.date_parse_audit(read_exports(spark, root))


def los_reconciliation(spark, root):
    return cleaning.los_reconciliation(cleaned_once(spark, root))


def null_sentinels(spark, root):
    return cleaning.null_sentinels(read_exports(spark, root))


def decode_codes(spark, root):
    return cleaning.decode_codes(read_exports(spark, root))


def coerce_flags(spark, root):
    return cleaning.coerce_flags(read_exports(spark, root))


def impute_lab_medians(spark, root):
    return cleaning.impute_lab_medians(read_exports(spark, root))


def imputation_report(spark, root):
    return cleaning.imputation_report(read_exports(spark, root))


def derive_risk(spark, root):
    return cleaning.derive_risk(cleaned_once(spark, root))


def cleaning_summary(spark, root):
    return cleaning.cleaning_summary(lines_from(spark, root), cleaned_from(spark, root))


def cleaning_gate(spark, root):
    return quality.cleaning_gate(cleaned_from(spark, root), lines_from(spark, root), raw=read_exports(spark, root))


# --- warehouse star ---------------------------------------------------------------------------

def dim_patient_first(spark, root):
    return star.dim_patient_first(cleaned_once(spark, root))


def dim_date(spark, root):
    return star.dim_date(cleaned_once(spark, root))


def fact_admissions(spark, root):
    return star.fact_admissions(cleaned_once(spark, root))


def orphan_keys(spark, root):
    return star.orphan_keys(*star_from(spark, root, cleaned=cleaned_once(spark, root)))


# --- reports ---------------------------------------------------------------------------------

def _report(name, patients=False, dates=False):
    def run(spark, root):
        return reports.REPORTS[name](*star_from(spark, root, patients, dates))
    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} report over the warehouse star."
    return run


scorecard = _report("scorecard")
locality_outcomes = _report("locality_outcomes", patients=True)
age_group_mortality = _report("age_group_mortality", patients=True)
seasonal_patterns = _report("seasonal_patterns", dates=True)
comorbidity_top = _report("comorbidity_top")
risk_band_validation = _report("risk_band_validation", patients=True)
year_over_year = _report("year_over_year", dates=True)
ef_strata = _report("ef_strata")
stemi_cohorts = _report("stemi_cohorts", patients=True)
los_percentiles = _report("los_percentiles")


def v_clinical_overview(spark, root):
    return reports.v_clinical_overview(*star_from(spark, root))


def v_monthly_summary(spark, root):
    f, _, d = star_from(spark, root, patients=False)
    return reports.v_monthly_summary(f, d)


def v_risk_summary(spark, root):
    f, _, _ = star_from(spark, root, patients=False, dates=False)
    return reports.v_risk_summary(f)


# --- modelled layer ----------------------------------------------------------------------------

def stg_admissions(spark, root):
    return marts.stg_admissions(cleaned_once(spark, root))


def mart_dim_patient_latest(spark, root):
    return marts.build_models(cleaned_once(spark, root))["mart_dim_patient_latest"]


def mart_dim_date(spark, root):
    return marts.build_models(cleaned_once(spark, root))["mart_dim_date"]


def mart_fact_admissions(spark, root):
    return marts.build_models(cleaned_once(spark, root))["mart_fact_admissions"]


def mart_mortality_by_condition(spark, root):
    return models_from(spark, root)["mart_mortality_by_condition"]


def mart_rural_urban(spark, root):
    return models_from(spark, root)["mart_rural_urban"]


def condition_severity_rank(spark, root):
    return marts.condition_severity_rank(models_from(spark, root)["mart_fact_admissions"])


def model_not_null(spark, root):
    return marts.model_not_null(models_from(spark, root))


def model_accepted_values(spark, root):
    return marts.model_accepted_values(models_from(spark, root))


def model_unique(spark, root):
    return marts.model_unique(models_from(spark, root))


def model_relationships(spark, root):
    m = models_from(spark, root)
    return marts.model_relationships(m["mart_fact_admissions"], m["mart_dim_patient_latest"])


def mortality_bounds_violations(spark, root):
    return marts.mortality_bounds_violations(models_from(spark, root)["mart_fact_admissions"])


def mart_model_tests(spark, root):
    """The report of all model tests; logs those that failed, on which `plans.loads.run_model_tests` raises."""
    report = marts.model_tests(models_from(spark, root))
    found = report.collect()
    for r in found:
        if not r["passed"]:
            log.error("model test FAIL %s failures=%s", r["test"], r["failures"])
    return spark.createDataFrame(found, report.schema)


# --- dashboard ---------------------------------------------------------------------------------

def _measure(name):
    def run(spark, root):
        return dashboard.MEASURES[name](cleaned_from(spark, root))
    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} dashboard measure over the cleaned admissions."
    return run


headline_kpis = _measure("headline_kpis")
cohort_kpis = _measure("cohort_kpis")
monthly_trend = _measure("monthly_trend")
month_over_month = _measure("month_over_month")
outcomes_by_age = _measure("outcomes_by_age")
route_share = _measure("route_share")
mortality_by_risk = _measure("mortality_by_risk")
locality_cards = _measure("locality_cards")
mortality_vs_cohort = _measure("mortality_vs_cohort")
condition_dense_rank = _measure("condition_dense_rank")
condition_profile = _measure("condition_profile")


def cohort_detail(spark, root, tier: str = "Critical Risk"):
    return dashboard.cohort_detail(cleaned_from(spark, root), tier)


# --- profiling ---------------------------------------------------------------------------------

def table_overview(spark, root):
    return profiling.table_overview(read_exports(spark, root))


def null_profile(spark, root):
    return profiling.null_profile(read_exports(spark, root))


def duplicate_rows(spark, root):
    # export lines equal in file and line number are copies, so those two columns identify a row
    return profiling.duplicate_rows(read_exports(spark, root), ["source_file", "source_line"])


def repeat_admissions(spark, root):
    return profiling.repeat_admissions(cleaned_once(spark, root))


def admission_frequency(spark, root):
    return profiling.admission_frequency(cleaned_once(spark, root))


def value_distribution(spark, root):
    return profiling.value_distribution(cleaned_once(spark, root))


def flag_prevalence(spark, root):
    return profiling.flag_prevalence(cleaned_once(spark, root))


def numeric_summary(spark, root):
    return profiling.numeric_summary(read_exports(spark, root))


def threshold_outliers(spark, root):
    return profiling.threshold_outliers(read_exports(spark, root))


def histogram(spark, root):
    return profiling.histogram(cleaned_from(spark, root))


def date_validation(spark, root):
    return profiling.date_validation(read_exports(spark, root))


def presence_by_group(spark, root):
    return profiling.presence_by_group(read_exports(spark, root))


def measured_summary(spark, root):
    return profiling.measured_summary(read_exports(spark, root))


def eda_profile_report(spark, root):
    return profiling.eda_profile_report(read_exports(spark, root), cleaned_from(spark, root))


# --- statistics --------------------------------------------------------------------------------

def contingency(spark, root, by: str = "locality"):
    return statistics.contingency(cleaned_once(spark, root), by)


def chi_square(spark, root, by: str = "locality"):
    return statistics.chi_square(cleaned_once(spark, root), by)


def cramers_v(spark, root, by: str = "locality"):
    return statistics.cramers_v(cleaned_once(spark, root), by)


def target_correlation(spark, root):
    return statistics.target_correlation(cleaned_once(spark, root))


def one_way_anova(spark, root):
    return statistics.one_way_anova(cleaned_once(spark, root))


def odds_ratio(spark, root):
    return statistics.odds_ratio(cleaned_once(spark, root))


def group_summary(spark, root):
    return statistics.group_summary(cleaned_once(spark, root))


def mann_whitney(spark, root):
    return statistics.mann_whitney(cleaned_once(spark, root))


def statistics_report(spark, root):
    from cardiolake.plans import loads

    return loads.statistics_run(cleaned_from(spark, root), run_folder(spark, "statistics"))


# --- quality -----------------------------------------------------------------------------------

def dq_count_rules(spark, root):
    return quality.dq_count_rules(cleaned_once(spark, root))


def dq_domain_rules(spark, root):
    return quality.dq_domain_rules(cleaned_once(spark, root))


def dq_range_rules(spark, root):
    return quality.dq_range_rules(cleaned_once(spark, root))


def dq_unique_grain(spark, root):
    return quality.dq_unique_grain(cleaned_once(spark, root))


def dq_rate_bands(spark, root):
    return quality.dq_rate_bands(cleaned_once(spark, root))


def quality_suite(spark, root):
    """The verdict of every quality rule, logged with their tally; `plans.quality.run_quality_suite` raises on a failure."""
    return spark.createDataFrame(quality.report_suite(cleaned_from(spark, root)),
                                 "rule string, passed boolean, observed string, expected string")


def los_percentiles_approx(spark, root):
    f, _, _ = star_from(spark, root, patients=False, dates=False)
    return reports.los_percentiles_approx(f)


def distinct_patients_approx(spark, root):
    return reports.distinct_patients_approx(cleaned_from(spark, root))


# --- patient flow -----------------------------------------------------------------------------------

def bed_census(spark, root):
    """Occupied beds, arrivals and departures of every calendar day; logs how many admissions are no stay."""
    cleaned = cleaned_from(spark, root)
    log.info("bed census: %d admissions without a date or length take no bed", flow.not_stays(cleaned))
    return flow.bed_census(cleaned)


def readmission_analysis(spark, root):
    """Whether each admission's patient came back within thirty days; logs the readmitted share."""
    labels = flow.readmission_analysis(cleaned_from(spark, root))
    log.info("readmissions: share %s of the admissions with a known answer", flow.readmission_rate(labels))
    return labels


def survival_analysis(spark, root):
    """Survival in hospital by day of stay, for each risk tier."""
    return outcomes.survival_analysis(cleaned_from(spark, root))


def mortality_model(spark, root):
    """Every admission's learned probability of death; the model is stored, its ranking of unseen admissions logged."""
    return outcomes.mortality_model(cleaned_from(spark, root), run_folder(spark, "mortality_model"))


def readmission_model(spark, root):
    """Every living discharge's learned probability of coming back within thirty days."""
    return outcomes.readmission_model(cleaned_from(spark, root), run_folder(spark, "readmission_model"))


def severity_adjusted_mortality(spark, root):
    """Deaths by locality beside those expected of equally ill patients."""
    return outcomes.severity_adjusted_mortality(cleaned_from(spark, root))


def death_register_check(spark, root):
    """Deaths that the register and the admissions disagree on."""
    return flow.death_register_check(cleaned_from(spark, root), read_table(spark, root, DEATHS))


def demand_forecast(spark, root):
    """Expected and actual admissions per day and route for the months after the learned ones; logs the mean daily errors."""
    daily = store(forecast.daily_admissions(cleaned_from(spark, root)), run_folder(spark, "daily_admissions"))
    expected = store(forecast.demand_forecast(daily), run_folder(spark, "demand_forecast"))
    for r in forecast.daily_errors(expected).collect():
        log.info("demand forecast: %s admissions off by %.2f a day", r["admission_type"], r["mean_absolute_error"])
    return expected


def death_causes(spark, root):
    """Every cause of death that the register names, and how many deaths name it."""
    return conditions.death_causes(read_table(spark, root, DEATHS))


def condition_combinations(spark, root, min_share: float = 0.01):
    """Common combinations of conditions with their mortality, beside that of their deadliest part."""
    return conditions.condition_combinations(cleaned_from(spark, root), run_folder(spark, "combinations"), min_share)


def pollution_correlation(spark, root):
    """Write monthly air quality beside STEMI admissions, then correlate the two."""
    levels = pollution.monthly_levels(cleaned_from(spark, root), read_table(spark, root, POLLUTION))
    return pollution.pollution_correlation(store(levels, run_folder(spark, "pollution_levels")))


# --- jobs that write tables ---------------------------------------------------------------------
# These run against a fresh folder under the session's shared checkpoint folder
# and return the listing the job itself reports.

def run_folder(spark: SparkSession, name: str) -> str:
    import uuid

    from cardiolake.sources.tables import checkpoint_root

    return f"{checkpoint_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def load_star_schema(spark, root):
    from cardiolake.plans import loads

    return loads.load_star_schema(cleaned_from(spark, root), run_folder(spark, "warehouse"))


def warehouse_catalog(spark, root):
    """Fill the star's catalog tables, then list their columns as the catalog describes them."""
    from cardiolake.plans import catalog

    return catalog.warehouse_catalog(cleaned_from(spark, root), read_table(spark, root, HEADINGS), run_folder(spark, "catalog"))


def load_reconciliation(spark, root):
    """Load the star, then compare it with the cleaned admissions; a difference fails the job."""
    from cardiolake.plans import loads

    cleaned, warehouse = cleaned_from(spark, root), run_folder(spark, "warehouse")
    loads.load_star_schema(cleaned, warehouse)
    return loads.reconcile_star(cleaned, warehouse)


def scan_raw_csv(spark, root):
    """Exchange the raw exports as text files: write a primary and a fallback copy, and read them back."""
    from cardiolake.sources import csv

    raw, folder = read_exports(spark, root), run_folder(spark, "exchange")
    for copy in ("primary", "fallback"):
        csv.write_raw_csv(raw, f"{folder}/{copy}")
    types = {f.name: f.dataType for f in raw.schema if f.dataType != StringType()}
    return csv.read_raw_csv(spark, f"{folder}/primary", f"{folder}/fallback", types)


def build_mart_models(spark, root):
    from cardiolake.plans import loads

    return loads.build_mart_models(cleaned_from(spark, root), run_folder(spark, "marts"))


def sql_report_run(spark, root):
    from cardiolake.plans import loads

    warehouse = run_folder(spark, "warehouse")
    loads.load_star_schema(cleaned_from(spark, root), warehouse).collect()
    return loads.sql_report_run(spark, warehouse, run_folder(spark, "reports"))


def dashboard_refresh(spark, root):
    from cardiolake.plans import loads

    return loads.dashboard_refresh(cleaned_from(spark, root), run_folder(spark, "dashboard"))


def publish_release(spark, root):
    """Publish cleaned admissions, warehouse star and dashboard tables as one checked release."""
    from cardiolake.plans import loads

    return loads.publish_release(read_exports(spark, root), run_folder(spark, "published"))


def insert_if_absent_load(spark, root):
    """Initial load of the cleaned admissions into an empty fact table, then the same load again."""
    from cardiolake.plans import loads

    target = run_folder(spark, "fact_load")
    lineage = ["source_file", "source_line"]
    # both loads take the same rows, so they are read once
    typed = store(cleaning.typed_once(read_exports(spark, root), lineage), run_folder(spark, "fact_incoming"))
    incoming = cleaning.completed(typed, extra=lineage)
    loads.load_admissions_if_absent(target, incoming)
    return loads.load_admissions_if_absent(target, incoming)


def land_raw_exports(spark, root):
    from cardiolake.sources.landing import land_raw_exports as land

    return land(spark, root, run_folder(spark, "raw"))


def lake_inventory(spark, root):
    """Land the sources, run the cleaning job into a processed zone, then list the stored objects."""
    from cardiolake.plans import loads
    from cardiolake.sources import landing

    lake = run_folder(spark, "lake")
    landing.land_raw_exports(spark, root, f"{lake}/raw").collect()
    loads.run_clean_admissions(read_exports(spark, root), f"{lake}/processed/cleaned_admissions")
    inv = landing.lake_inventory(spark, lake)
    totals = landing.inventory_totals(inv).first()
    log.info("%d objects, %.2f MB", totals["objects"], totals["total_mb"])
    return inv


def histogram_notes(spark, root):
    """Figures shown beside the histograms: age mean and median, count and maximum of long stays."""
    return profiling.histogram_notes(cleaned_from(spark, root))


def first_rows(spark, root):
    """The first five raw export lines in landing order (file, then line), as shown beside the overview."""
    return profiling.first_rows(read_exports(spark, root))
