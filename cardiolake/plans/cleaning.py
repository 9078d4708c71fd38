"""From raw export lines to the typed cleaned admissions table.

The flow is one chain of narrow projections around two exchanges: the
collapse of repeated lines to one per serial number (a shuffle on `sno`, of
typed rows where the whole table is stored) and the whole-table lab medians (one partial/final aggregate
whose single row feeds the fill as a scalar subquery). No row is dropped except
repeated lines; outliers are kept.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions import dates as D
from cardiolake.functions.clinical import age_group, decode, risk_category, risk_score
from cardiolake.functions.measures import count_true, round_ratio, rows
from cardiolake.functions.text import (admission_key, clean_text, is_numeric, is_sentinel, to_flag,
                                       to_key, to_number, to_whole)
from cardiolake.operators.impute import fill_with_medians, median_struct
from cardiolake.operators.keys import first_per_key
from cardiolake.schema import (GENDER_CODES, LABS, LOCALITY_CODES, OUTCOME_CODES, RAW_FLAGS,
                               RENAMES, ROUTE_CODES, cleaned_columns)

log = logging.getLogger(__name__)

# Columns of the cleaned table that are derived after imputation.
DERIVED = ["age_group", "season", "risk_score", "risk_category"]


# --- line selection -------------------------------------------------------------------------

def kept_lines(raw: DataFrame) -> DataFrame:
    """One export line per serial number: the latest export, then greatest file, then line.

    Adds `sno_key`, the trimmed serial number as bigint. Lines landed twice and
    admissions re-sent in later months collapse to one row. Serial numbers that
    are no numbers stay apart by their text, and lines without one by themselves.
    A stored result of this function comes back as it is, so that the steps below
    can share one selection.
    """
    if "sno_key" in raw.columns:
        return raw
    return latest_lines(raw.withColumns({"sno_key": to_key("sno"), "_admission": admission_key()}))


LATEST = ["exported_at", "source_file", "source_line"]


def latest_lines(keyed: DataFrame) -> DataFrame:
    """The latest line of each `_admission`, which the result no longer names."""
    return first_per_key(keyed, "_admission", [F.desc(c) for c in LATEST]).drop("_admission")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (source_file, source_line); a line landed twice is identical."""
    return raw.dropDuplicates(["source_file", "source_line"])


# --- column steps ---------------------------------------------------------------------------

def code_columns() -> dict[str, Column]:
    return {
        "locality": decode("rural", LOCALITY_CODES),
        "admission_type": decode("type_of_admission_emergency_opd", ROUTE_CODES),
        "outcome": decode("outcome", OUTCOME_CODES),
        "gender": decode("gender", GENDER_CODES),
    }


def flag_columns() -> dict[str, Column]:
    return {RENAMES.get(c, c): to_flag(c) for c in RAW_FLAGS}


def lab_columns() -> dict[str, Column]:
    return {c: to_number(c) for c in LABS}


def typed_admissions(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per-line reading of kept lines: keys, dates, codes, whole numbers, flags, raw labs, and the columns `extra` as they are.

    Each column is an expression of its own, so a report reads only those it uses.
    To read all of them, `packed_admissions` takes less time.
    """
    flags = flag_columns()
    return _dated(lines, [e.alias(n) for n, e in flags.items()], extra).select(*typed_columns(), *extra)


def packed_admissions(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The rows of `typed_admissions` with all flags in one array, `flags`; `unpacked` gives them their columns back.

    One expression reads every flag, and the short rows are cheap to shuffle. Dozens of
    copies of that expression would be more generated code than the JIT compiler takes.
    """
    return _dated(lines, [F.transform(F.array(*RAW_FLAGS), to_flag).alias("flags")], extra)


def unpacked(packed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The columns of `typed_admissions` from the rows of `packed_admissions`."""
    return (packed.select("*", *[F.col("flags")[i].alias(n) for i, n in enumerate(flag_columns())])
            .select(*typed_columns(), *extra))


def typed_columns() -> list[str]:
    return [c for c in cleaned_columns() if c not in DERIVED]


def _dated(lines: DataFrame, flags: Sequence[Column], extra: Sequence[str]) -> DataFrame:
    """Reads everything but the dates first, so that the steps which read dates carry no other texts."""
    codes = code_columns()
    read = lines.select(
        F.col("sno_key").alias("sno"), clean_text("mrd_no").alias("mrd_no"), "doa", "dod", F.col("month_year").alias("_label"),
        to_whole("age").alias("age"), *[e.alias(n) for n, e in codes.items()], clean_text("month_year").alias("month_year"),
        to_whole("duration_of_stay").alias("los_days"), to_whole("duration_of_intensive_unit_stay").alias("icu_days"),
        *flags, *[e.alias(n) for n, e in lab_columns().items()], *extra)
    return D.resolve_dates(read, label="_label").drop("doa", "dod", "_label")


def typed_once(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The rows of `typed_admissions` for a table that takes all columns, from raw lines or from kept ones.

    Raw lines are read before the latest of each admission is chosen: a typed row is
    a fraction of a line's texts, which would all have to be shuffled and sorted.
    """
    if "sno_key" in raw.columns:
        return unpacked(packed_admissions(raw, extra), extra)
    keyed = raw.withColumns({"sno_key": to_key("sno"), "_admission": admission_key()})
    return unpacked(latest_lines(packed_admissions(keyed, [*LATEST, "_admission"])), extra)


def derive_columns(df: DataFrame) -> DataFrame:
    """Append age group, season, additive risk score and tier (after imputation)."""
    score = risk_score("diabetes", "hypertension", "cad", "ckd", "ef", "creatinine")
    scored = df.select(
        *df.columns,
        age_group("age").alias("age_group"),
        D.season("admission_date").alias("season"),
        score.alias("risk_score"),
    )
    return scored.select("*", risk_category("risk_score").alias("risk_category"))


def completed(typed: DataFrame, medians: Column | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """The cleaned admissions from typed rows: labs imputed, groups and risk derived."""
    return derive_columns(fill_with_medians(typed, LABS, medians)).select(*cleaned_columns(), *extra)


def clean(raw: DataFrame, lineage: bool = False) -> DataFrame:
    """The cleaned admissions table: one typed row per serial number, labs imputed.

    With `lineage`, the file and line of each row's export line are kept too.
    """
    extra = ["source_file", "source_line"] if lineage else []
    return completed(typed_admissions(kept_lines(raw), extra), extra=extra)


# --- step reports ---------------------------------------------------------------------------

def repair_dates(raw: DataFrame) -> DataFrame:
    """Resolved dates for every distinct export line."""
    # copies of a line are identical, so only the columns the dates need are de-duplicated
    lines = distinct_lines(raw.select("source_file", "source_line", "doa", "dod", "month_year"))
    return D.resolve_dates(lines, keep_direct=True).select(
        "source_file", "source_line", "admission_date", "admission_direct", "discharge_date")


def date_parse_audit(raw: DataFrame) -> DataFrame:
    """How the kept lines' dates were resolved, in one aggregate."""
    lines = D.resolve_dates(kept_lines(raw).select("doa", "dod", "month_year"), keep_direct=True)
    lines = lines.select(F.col("admission_direct").alias("direct"), F.col("admission_date").alias("adm"),
                         F.col("discharge_date").alias("dis"), D.strict_day_first("doa").alias("strict"))
    return lines.agg(
        count_true(F.col("direct")).alias("label_matches"),
        count_true(~F.col("direct")).alias("fallbacks"),
        count_true(F.col("adm").isNull()).alias("unparsed_admissions"),
        count_true(F.col("strict").isNull()).alias("strict_dayfirst_failures"),
        count_true(F.col("dis").isNull()).alias("unparsed_discharges"),
    )


def los_reconciliation(cleaned: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Rows whose date difference differs from the reported stay (a null is a mismatch)."""
    same = F.datediff("discharge_date", "admission_date") == F.col("los_days")
    agg = cleaned.agg(rows().alias("total"),
                      count_true(~F.coalesce(same, F.lit(False))).alias("mismatches"))
    share = round_ratio(F.col("mismatches"), F.col("total"), 2, 100)
    return agg.select("total", "mismatches", share.alias("mismatch_pct"),
                      (share > F.lit(threshold_pct)).alias("above_threshold"))


def _unpivot_rows(df: DataFrame, key: str, names: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row of `<name>__<field>` columns into one row per name."""
    structs = [F.struct(F.lit(n).alias(key), *[F.col(f"{n}__{f}").alias(f) for f in fields])
               for n in names]
    return df.select(F.inline(F.array(*structs)))


def null_sentinels(raw: DataFrame) -> DataFrame:
    """Per lab: sentinel, null, junk and numeric cells among the kept lines."""
    lines = kept_lines(raw)
    aggs = []
    for c in LABS:
        x = F.col(c)
        aggs += [count_true(is_sentinel(x)).alias(f"{c}__sentinels"),
                 count_true(x.isNull()).alias(f"{c}__nulls_before"),
                 count_true(x.isNotNull() & ~is_sentinel(x) & ~is_numeric(x)).alias(f"{c}__junk"),
                 count_true(is_numeric(x)).alias(f"{c}__numeric")]
    return _unpivot_rows(lines.agg(*aggs), "lab", LABS,
                         ["sentinels", "nulls_before", "junk", "numeric"])


def decode_codes(raw: DataFrame) -> DataFrame:
    codes = code_columns()
    return kept_lines(raw).select(F.col("sno_key").alias("sno"),
                                  *[codes[c].alias(c) for c in
                                    ["locality", "admission_type", "outcome", "gender"]])


def coerce_flags(raw: DataFrame) -> DataFrame:
    return kept_lines(raw).select(F.col("sno_key").alias("sno"),
                                  *[e.alias(n) for n, e in flag_columns().items()])


def lab_values(raw: DataFrame) -> DataFrame:
    return kept_lines(raw).select(F.col("sno_key").alias("sno"),
                                  *[e.alias(n) for n, e in lab_columns().items()])


def impute_lab_medians(raw: DataFrame) -> DataFrame:
    return fill_with_medians(lab_values(raw), LABS)


def imputation_report(raw: DataFrame) -> DataFrame:
    """Per lab: the median used and the number of cells it filled."""
    labs = lab_values(raw)
    med = median_struct(labs, LABS)
    wide = labs.agg(*[count_true(F.col(c).isNull()).alias(f"{c}__cells_filled") for c in LABS])
    wide = wide.select("*", *[med.getField(c).alias(f"{c}__median_used") for c in LABS])
    return _unpivot_rows(wide, "lab", LABS, ["median_used", "cells_filled"])


def derive_risk(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("sno", "age_group", "season", "risk_score", "risk_category")


def cleaning_summary(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Shape, nulls and category counts before (raw text) and after cleaning."""
    lines = kept_lines(raw).drop("sno_key")
    cleaned = clean(raw) if cleaned is None else cleaned

    def side(df: DataFrame, stage: str, cats: Mapping[str, str]) -> DataFrame:
        shape = df.agg(rows().alias("n"),
                       *[count_true(F.col(c).isNull()).alias(f"null__{c}") for c in df.columns])
        pairs = [F.struct(F.lit("rows").alias("measure"), F.lit("").alias("value"),
                          F.col("n").alias("count")),
                 F.struct(F.lit("columns").alias("measure"), F.lit("").alias("value"),
                          F.lit(len(df.columns)).cast("long").alias("count"))]
        pairs += [F.struct(F.lit("nulls").alias("measure"), F.lit(c).alias("value"),
                           F.col(f"null__{c}").alias("count")) for c in df.columns]
        fixed = (shape.select(F.inline(F.array(*pairs)))
                 .where((F.col("measure") != "nulls") | (F.col("count") > 0)))
        cat = (df.select(F.explode(F.array(*[
                    F.struct(F.lit(m).alias("measure"),
                             F.coalesce(F.col(c), F.lit("(null)")).alias("value"))
                    for m, c in cats.items()])).alias("p"))
               .groupBy(F.col("p.measure").alias("measure"), F.col("p.value").alias("value"))
               .agg(rows().alias("count")))
        return fixed.unionByName(cat).select(F.lit(stage).alias("stage"), "measure", "value",
                                             F.col("count").cast("long").alias("count"))

    before = side(lines, "before", {"outcome": "outcome", "locality": "rural"})
    after = side(cleaned, "after", {"outcome": "outcome", "locality": "locality",
                                    "age_group": "age_group", "season": "season",
                                    "risk_category": "risk_category"})
    return before.unionByName(after)


def step_counts(raw: DataFrame, cleaned: DataFrame) -> dict[str, int]:
    """Counts the cleaning job reports: sentinels, date repairs, stay mismatches, imputations."""
    sent = null_sentinels(raw).agg(F.sum("sentinels").alias("s")).first()["s"]
    audit = date_parse_audit(raw).first().asDict()
    rec = los_reconciliation(cleaned).first().asDict()
    filled = imputation_report(raw).agg(F.sum("cells_filled").alias("f")).first()["f"]
    return {"sentinels": int(sent or 0), **{k: int(v) for k, v in audit.items()},
            "stay_mismatches": int(rec["mismatches"]), "cells_imputed": int(filled or 0)}

