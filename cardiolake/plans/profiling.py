"""Profiling of the raw exports (as landed) and of the cleaned admissions.

Per-column statistics are computed in one aggregate over all columns and then
unpivoted, never one job per column. Value counts for several columns share
one exploded group-by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions import dates as D
from cardiolake.functions.measures import count_true, mean, round_ratio, rows
from cardiolake.functions.text import to_key, to_number
from cardiolake.schema import NUMERIC_SUMMARY_COLUMNS, OUTLIER_LIMITS, PREVALENCE_FLAGS


def _round_exact(x: Column, k: int) -> Column:
    """Round a double statistic half away from zero after taking it back to a decimal."""
    return F.round(x.cast("decimal(30,9)"), k).cast("double")


# --- raw table ----------------------------------------------------------------------------

def table_overview(raw: DataFrame) -> DataFrame:
    """One row per column with its position, name, the row count and the column count."""
    n = raw.agg(rows().alias("rows"))
    cols = raw.columns
    return n.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col("rows").alias("rows"), F.lit(len(cols)).alias("columns"))
        for i, c in enumerate(cols)])))


def first_rows(raw: DataFrame, n: int = 5, order: Sequence[str] = ("source_file", "source_line")) -> DataFrame:
    """The first n rows in landing order (a top-n, not a full sort)."""
    return raw.orderBy(*order).limit(n)


def null_profile(raw: DataFrame, critical_pct: float = 20.0) -> DataFrame:
    """Null count and share per column with nulls; EMPTY, blank and NA text are values."""
    wide = raw.agg(rows().alias("_n"), *[count_true(F.col(c).isNull()).alias(c) for c in raw.columns])
    long = wide.select("_n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in raw.columns])))
    share = round_ratio(F.col("null_count"), F.col("_n"), 2, 100)
    return (long.where(F.col("null_count") > 0)
            .select("column_name", "null_count", share.alias("null_pct"),
                    (share > critical_pct).alias("critical"))
            .orderBy(F.desc("null_count"), "column_name"))


def duplicate_rows(raw: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Rows identical in every column to an earlier row.

    `identity` names columns that determine the whole row, when the source
    promises that (export lines equal in file and line number are copies); the
    count then shuffles only those columns instead of every column.
    """
    key = list(identity) if identity else raw.columns
    distinct_rows = raw.select(*key).distinct().agg(rows()).scalar()
    return raw.agg((rows() - distinct_rows).alias("duplicates"))


def numeric_readings(raw: DataFrame, columns=NUMERIC_SUMMARY_COLUMNS) -> DataFrame:
    """(column_name, value) pairs of numerically read raw columns, one exploded scan."""
    return raw.select(F.inline(F.array(*[
        F.struct(F.lit(clean).alias("column_name"), to_number(rawc).alias("value"))
        for clean, rawc in columns])))


def numeric_summary(raw: DataFrame) -> DataFrame:
    """Min, max, mean, exact median (each to 1 place) and null count after numeric reading."""
    vals = numeric_readings(raw)
    g = vals.groupBy("column_name").agg(
        F.min("value").alias("min"), F.max("value").alias("max"),
        mean(F.col("value").cast("decimal(38,4)"), 1, 4, wide=True).alias("mean"),
        F.median("value").alias("median"), count_true(F.col("value").isNull()).alias("nulls"))
    order = F.array_position(F.array(*[F.lit(c) for c, _ in NUMERIC_SUMMARY_COLUMNS]),
                             F.col("column_name"))
    return g.select("column_name", _round_exact(F.col("min"), 1).alias("min"),
                    _round_exact(F.col("max"), 1).alias("max"), "mean",
                    _round_exact(F.col("median"), 1).alias("median"), "nulls").orderBy(order)


def threshold_outliers(raw: DataFrame, limits=OUTLIER_LIMITS, examples: int = 3) -> DataFrame:
    """Values strictly outside plausible limits, with the first high examples by serial number.

    The examples come from a ranked window with a row limit, which keeps at most
    `examples` rows per column in each task before the shuffle.
    """
    keyed = raw.select(to_key("sno").alias("_sno"), "source_file", "source_line",
                       F.inline(F.array(*[
                           F.struct(F.lit(clean).alias("column_name"), to_number(rawc).alias("value"),
                                    F.lit(lo).cast("double").alias("lo"),
                                    F.lit(hi).cast("double").alias("hi"))
                           for clean, rawc, lo, hi in limits])))
    high = F.col("value") > F.col("hi")
    outside = F.coalesce((F.col("value") < F.col("lo")) | high, F.lit(False))
    counts = keyed.groupBy("column_name").agg(count_true(outside).alias("outliers"))
    w = Window.partitionBy("column_name").orderBy(F.asc_nulls_last("_sno"), "source_file", "source_line")
    first = (keyed.where(F.coalesce(high, F.lit(False)))
             .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= examples)
             .groupBy("column_name")
             .agg(F.sort_array(F.collect_list(F.struct("_r", "value"))).alias("_ex")))
    return (counts.where(F.col("outliers") > 0).join(first, "column_name", "left")
            .select("column_name", "outliers",
                    F.coalesce(F.transform("_ex", lambda s: s["value"]),
                               F.array().cast("array<double>")).alias("examples"))
            .orderBy("column_name"))


def date_validation(raw: DataFrame) -> DataFrame:
    """Strict d/M/yyyy reading of both raw date columns with failures and ranges."""
    d = raw.select(D.strict_day_first("doa").alias("a"), D.strict_day_first("dod").alias("b"),
                   to_number("duration_of_stay").alias("stay"))
    same = F.datediff("b", "a").cast("double") == F.col("stay")
    agg = d.agg(count_true(F.col("a").isNull()).alias("a_fail"), F.min("a").alias("a_min"),
                F.max("a").alias("a_max"), count_true(F.col("b").isNull()).alias("b_fail"),
                F.min("b").alias("b_min"), F.max("b").alias("b_max"),
                count_true(F.col("b") < F.col("a")).alias("both"),
                count_true(~F.coalesce(same, F.lit(False))).alias("mismatch"))
    nd = F.lit(None).cast("date")
    return agg.select(F.inline(F.array(
        F.struct(F.lit("doa").alias("column_name"), F.col("a_fail").alias("failures"),
                 F.col("a_min").alias("min_date"), F.col("a_max").alias("max_date")),
        F.struct(F.lit("dod").alias("column_name"), F.col("b_fail").alias("failures"),
                 F.col("b_min").alias("min_date"), F.col("b_max").alias("max_date")),
        F.struct(F.lit("both").alias("column_name"), F.col("both").alias("failures"),
                 nd.alias("min_date"), nd.alias("max_date")),
        F.struct(F.lit("los_mismatch").alias("column_name"), F.col("mismatch").alias("failures"),
                 nd.alias("min_date"), nd.alias("max_date")))))


def presence_by_group(raw: DataFrame, column: str = "bnp",
                      groups: Sequence[tuple[str, str]] = (("outcome", "outcome"),
                                                           ("route", "type_of_admission_emergency_opd"))
                      ) -> DataFrame:
    """How often a column is present (not null, any text) by raw group values, one pass."""
    pairs = raw.select(F.col(column).isNotNull().alias("_p"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("grouping"), F.col(c).alias("group_value")) for name, c in groups
    ])).alias("g"))
    g = pairs.groupBy(F.col("g.grouping").alias("grouping"), F.col("g.group_value").alias("group_value")) \
        .agg(count_true(F.col("_p")).alias("present"), rows().alias("total"))
    return g.select("grouping", "group_value", "present", "total",
                    round_ratio(F.col("present"), F.col("total"), 1, 100).alias("present_pct"))


def measured_summary(raw: DataFrame, column: str = "bnp") -> DataFrame:
    v = raw.select(to_number(column).alias("v"))
    return v.agg(F.count("v").alias("count"), F.min("v").alias("min"), F.max("v").alias("max"),
                 F.avg("v").alias("mean"), F.median("v").alias("median"))


# --- cleaned table ------------------------------------------------------------------------

def patient_counts(cleaned: DataFrame, key: str = "mrd_no") -> DataFrame:
    """Admissions per non-null patient number (map-side combined, so a hot key stays cheap)."""
    return cleaned.where(F.col(key).isNotNull()).groupBy(key).agg(rows().alias("n"))


def repeat_admissions(cleaned: DataFrame, key: str = "mrd_no") -> DataFrame:
    pc = patient_counts(cleaned, key)
    return pc.agg(rows().alias("patients"), count_true(F.col("n") >= 2).alias("repeat_patients"),
                  F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("extra_records"),
                  round_ratio(F.sum("n"), rows(), 2).alias("mean_per_patient"),
                  F.max("n").cast("long").alias("max_per_patient"))


def admission_frequency(cleaned: DataFrame, key: str = "mrd_no", k: int = 10) -> DataFrame:
    """Patients per admission count, for the k smallest counts observed."""
    pc = patient_counts(cleaned, key)
    return (pc.groupBy(F.col("n").alias("admissions")).agg(rows().alias("patients"))
            .orderBy("admissions").limit(k))


VALUE_DISTRIBUTION = [("outcome", 2), ("locality", 1), ("admission_type", 1), ("gender", 1)]


def value_distribution(cleaned: DataFrame, columns=VALUE_DISTRIBUTION) -> DataFrame:
    """Count and share of each non-null value of several columns, in one exploded group-by."""
    pairs = cleaned.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c, _ in columns])).alias("p")).where(F.col("p.value").isNotNull())
    g = pairs.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")) \
        .agg(rows().alias("count"))
    total = F.sum("count").over(Window.partitionBy("column_name"))
    share = None
    for c, k in columns:
        r = round_ratio(F.col("count"), total, k, 100)
        share = F.when(F.col("column_name") == c, r) if share is None else share.when(
            F.col("column_name") == c, r)
    return g.select("column_name", "value", "count", share.alias("share_pct")) \
        .orderBy("column_name", F.desc("count"), "value")


def flag_prevalence(cleaned: DataFrame, flags: Sequence[str] = PREVALENCE_FLAGS) -> DataFrame:
    present = [f for f in flags if f in cleaned.columns]
    wide = cleaned.agg(rows().alias("_n"),
                       *[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in present])
    long = wide.select("_n", F.inline(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).alias("cases")) for f in present])))
    return long.select("flag", "cases", round_ratio(F.col("cases"), F.col("_n"), 1, 100).alias("pct"))


HISTOGRAM_SERIES = [("age", 20, None), ("ef", 20, None), ("los_days", 30, 30)]


def histogram(cleaned: DataFrame, series=HISTOGRAM_SERIES) -> DataFrame:
    """Equal-width bins over each series' observed range, empty bins included.

    One aggregate gives all ranges as a single row. Each value's bin is computed
    in place from it, so only counts per bin are shuffled, whatever the size.
    """
    def value(name: str, cap: int | None) -> Column:
        v = F.col(name).cast("double")
        return v if cap is None else F.when(v <= cap, v)

    ranges = cleaned.agg(*[F.struct(F.min(value(n, cap)).alias("lo"), F.max(value(n, cap)).alias("hi")).alias(n)
                           for n, _, cap in series])
    known = ranges.select(F.struct("*")).scalar()

    def bin_of(name: str, bins: int, cap: int | None) -> Column:
        lo, hi = known.getField(name).getField("lo"), known.getField(name).getField("hi")
        place = F.floor((value(name, cap) - lo) / ((hi - lo) / bins)).cast("int") + 1
        return F.when(value(name, cap).isNotNull(), F.when(hi == lo, 1).otherwise(F.least(place, F.lit(bins))))

    counts = (cleaned.select(F.inline(F.array(*[F.struct(F.lit(n).alias("series"), bin_of(n, bins, cap).alias("bin"))
                                                for n, bins, cap in series])))
              .where("bin IS NOT NULL").groupBy("series", "bin").agg(rows().alias("count")))
    nbins = F.when(F.col("hi") == F.col("lo"), 1).otherwise(F.col("bins"))
    edges = (ranges.select(F.inline(F.array(*[F.struct(F.lit(n).alias("series"), F.lit(bins).alias("bins"), F.col(f"{n}.lo"), F.col(f"{n}.hi"))
                                              for n, bins, _ in series])))
             .where("lo IS NOT NULL")
             .select("series", "lo", "hi", ((F.col("hi") - F.col("lo")) / F.col("bins")).alias("w"), nbins.alias("nb"),
                     F.explode(F.sequence(F.lit(1), nbins)).alias("bin")))
    return (edges.join(counts, ["series", "bin"], "left")
            .select("series", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
                    F.when(F.col("bin") == F.col("nb"), F.col("hi"))
                    .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("series", "bin"))


def histogram_notes(cleaned: DataFrame, cap: int = 30) -> DataFrame:
    """Figures shown beside the histograms: age mean and median, stays above the cap."""
    return cleaned.agg(mean("age", 1).alias("age_mean"), F.median("age").alias("age_median"),
                       count_true(F.col("los_days") > cap).alias("excluded_stays"),
                       F.max(F.when(F.col("los_days") > cap, F.col("los_days"))).alias("excluded_max"))


def as_records(name: str, df: DataFrame) -> DataFrame:
    """A result table as (section, record) rows, the record being the row as JSON."""
    return df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("record"))


def eda_profile_report(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every profile of the raw exports and of the cleaned admissions as one long table."""
    parts = [
        ("table_overview", table_overview(raw)),
        ("first_rows", first_rows(raw)),
        ("null_profile", null_profile(raw)),
        ("duplicate_rows", duplicate_rows(raw, ["source_file", "source_line"])),
        ("repeat_admissions", repeat_admissions(cleaned)),
        ("admission_frequency", admission_frequency(cleaned)),
        ("value_distribution", value_distribution(cleaned)),
        ("flag_prevalence", flag_prevalence(cleaned)),
        ("numeric_summary", numeric_summary(raw)),
        ("threshold_outliers", threshold_outliers(raw)),
        ("histogram", histogram(cleaned)),
        ("histogram_notes", histogram_notes(cleaned)),
        ("date_validation", date_validation(raw)),
        ("presence_by_group", presence_by_group(raw)),
        ("measured_summary", measured_summary(raw)),
    ]
    out = as_records(*parts[0])
    for name, df in parts[1:]:
        out = out.unionByName(as_records(name, df))
    return out
