"""Reading ambiguous date texts.

Exports mix month-first (``4/1/2017``) and day-first (``04/05/2018``) dates,
with occasional ISO and two-digit-year forms. Each text is split into parts with
a regular expression and both readings are built; an impossible reading (day 30
of February) is null, so the other one is taken. Everything stays a JVM-side
Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.text import col_of, trimmed
from cardiolake.schema import MONTH_ABBREVIATIONS, TWO_DIGIT_YEAR_PIVOT

SLASH_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
STRICT_DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
LABEL_PATTERN = r"^([A-Za-z]{3})-([0-9]{2})$"


def full_year(y: Column) -> Column:
    """Four-digit year from a year text; two digits pivot around 69."""
    n = y.cast("int")
    return (F.when(F.length(y) == 2,
                   F.when(n < TWO_DIGIT_YEAR_PIVOT, n + 2000).otherwise(n + 1900))
            .otherwise(n))


def days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))


def make_date(y: Column, m: Column, d: Column) -> Column:
    """A calendar date, or null when the parts do not form a real date.

    The parts are checked arithmetically before the date is built, so an
    impossible reading (30 February) costs no failed parse.
    """
    yi, mi, di = y.cast("int"), m.cast("int"), d.cast("int")
    valid = (yi.between(1, 9999) & mi.between(1, 12) & (di >= 1) & (di <= days_in_month(yi, mi)))
    return F.when(F.coalesce(valid, F.lit(False)), F.make_date(yi, mi, di))


def _part(t: Column, pattern: str, i: int) -> Column:
    return F.nullif(F.regexp_extract(t, pattern, i), F.lit(""))


def _readings(c: Column | str) -> tuple[Column, Column, Column]:
    t = trimmed(c)
    a = _part(t, SLASH_PATTERN, 1)
    b = _part(t, SLASH_PATTERN, 2)
    y = full_year(_part(t, SLASH_PATTERN, 3))
    iso = make_date(_part(t, ISO_PATTERN, 1).cast("int"), _part(t, ISO_PATTERN, 2),
                    _part(t, ISO_PATTERN, 3))
    return make_date(y, a, b), make_date(y, b, a), iso


def day_first(c: Column | str) -> Column:
    """Day/month reading when it is a real date, else month/day; ISO reads alike."""
    md, dm, iso = _readings(c)
    return F.coalesce(iso, dm, md)


def strict_day_first(c: Column | str) -> Column:
    """Only d/M/yyyy (one- or two-digit day and month, four-digit year); else null."""
    t = trimmed(c)
    return make_date(_part(t, STRICT_DAY_FIRST_PATTERN, 3).cast("int"),
                     _part(t, STRICT_DAY_FIRST_PATTERN, 2),
                     _part(t, STRICT_DAY_FIRST_PATTERN, 1))


def resolve_dates(df: DataFrame, doa: str = "doa", dod: str = "dod", label: str = "month_year",
                  keep_direct: bool = False) -> DataFrame:
    """Add admission_date, discharge_date (and admission_direct) to a frame of raw lines.

    The admission date is the month-first reading when it falls in the labelled
    month, else the day-first reading; the discharge date is the month-first
    reading when on or after admission, else the day-first one.

    Written as a few narrow projections, so that each text is tested and split
    once and each part is computed once. An ISO date is split into the same parts
    as a month-first one, but has no second reading. The generated code stays
    small enough for the JIT compiler if `df` has no more than some dozen columns.
    """
    base = df.columns
    both = ("_a", "_d")

    def each(*parts) -> list[Column]:
        return [part(p) for p in both for part in parts]

    def col(p: str, name: str) -> Column:
        return F.col(f"{p}_{name}")

    s0 = df.select(*base, trimmed(doa).alias("_a_text"), trimmed(dod).alias("_d_text"), trimmed(label).alias("_l_text"))
    s1 = s0.select(*base, *each(lambda p: col(p, "text"), lambda p: col(p, "text").rlike(SLASH_PATTERN).alias(f"{p}_slash")),
                   F.when(F.col("_l_text").rlike(LABEL_PATTERN), F.col("_l_text")).alias("_l_text"))

    def parts(p: str) -> Column:
        t = col(p, "text")  # most texts hold no dash and skip the second pattern
        return (F.when(col(p, "slash"), F.split(t, "/"))
                .when(t.contains("-") & t.rlike(ISO_PATTERN), F.array(t.substr(6, 2), t.substr(9, 2), t.substr(1, 4))))

    s2 = s1.select(*base, *each(lambda p: col(p, "slash"), lambda p: parts(p).alias(f"{p}_parts")), "_l_text")
    names = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])
    s3 = s2.select(*base, *each(lambda p: col(p, "slash"),
                                lambda p: col(p, "parts")[0].cast("int").alias(f"{p}_1"),
                                lambda p: col(p, "parts")[1].cast("int").alias(f"{p}_2"),
                                lambda p: full_year(col(p, "parts")[2]).alias(f"{p}_year")),
                   F.try_element_at(names, F.lower(F.col("_l_text").substr(1, 3))).alias("_l_month"),
                   full_year(F.col("_l_text").substr(5, 2)).alias("_l_year"))

    def month_start(p: str, month: str) -> Column:
        y, m = col(p, "year"), col(p, month)
        return F.when((y >= 1) & m.between(1, 12), F.make_date(y, m, F.lit(1)))

    s4 = s3.select(*base, *each(lambda p: col(p, "1"), lambda p: col(p, "2"),
                                lambda p: month_start(p, "1").alias(f"{p}_md"),
                                lambda p: F.when(col(p, "slash"), month_start(p, "2")).alias(f"{p}_dm")), "_l_month", "_l_year")

    def on_day(start: Column, day: Column) -> Column:
        return F.when(day.between(1, F.day(F.last_day(start))), F.date_add(start, day - 1))

    s5 = s4.select(*base, *each(lambda p: on_day(col(p, "md"), col(p, "2")).alias(f"{p}_md"),
                                lambda p: on_day(col(p, "dm"), col(p, "1")).alias(f"{p}_dm")), "_l_month", "_l_year")
    s5 = s5.select(*base, *each(lambda p: F.coalesce(f"{p}_md", f"{p}_dm").alias(f"{p}_mf"),
                                lambda p: F.coalesce(f"{p}_dm", f"{p}_md").alias(f"{p}_df")), "_l_month", "_l_year")
    direct = F.coalesce((F.month("_a_mf") == F.col("_l_month")) & (F.year("_a_mf") == F.col("_l_year")), F.lit(False))
    s6 = s5.select(*base, "_d_mf", "_d_df", direct.alias("admission_direct"), "_a_mf", "_a_df")
    s6 = s6.select(*base, "_d_mf", "_d_df", "admission_direct",
                   F.when(F.col("admission_direct"), F.col("_a_mf")).otherwise(F.col("_a_df")).alias("admission_date"))
    discharge = (F.when(F.col("admission_date").isNotNull() & (F.col("_d_mf") >= F.col("admission_date")),
                        F.col("_d_mf")).otherwise(F.col("_d_df")))
    extra = ["admission_direct"] if keep_direct else []
    return s6.select(*base, "admission_date", *extra, discharge.alias("discharge_date"))


def season(d: Column | str) -> Column:
    """Season of a date's month; null stays null."""
    from cardiolake.schema import SEASON_MONTHS

    m = F.month(col_of(d))
    out = None
    for name, months in SEASON_MONTHS.items():
        out = (F.when(m.isin(*months), F.lit(name)) if out is None
               else out.when(m.isin(*months), F.lit(name)))
    return out


def fiscal_quarter(d: Column | str) -> Column:
    """'Q1'..'Q4' of a fiscal year starting in April."""
    return F.concat(F.lit("Q"), F.quarter(F.add_months(col_of(d), -3)).cast("string"))


def calendar_quarter(d: Column | str) -> Column:
    return F.concat(F.lit("Q"), F.quarter(col_of(d)).cast("string"))


def day_name(d: Column | str) -> Column:
    """Full English weekday name ('Saturday')."""
    return F.date_format(col_of(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name ('April')."""
    return F.date_format(col_of(d), "MMMM")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday (weekday counts Monday as 0)."""
    return F.weekday(col_of(d)) >= 5
