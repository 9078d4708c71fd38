"""Expected daily admissions, from the season, the weekday and the growth of past admissions.

Admissions are counted per day first; everything after that works on a calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.measures import rows
from cardiolake.plans.flow import FIRST_DAY, LAST_DAY
from cardiolake.schema import ROUTES

CUTOFF = dt.date(2018, 10, 1)
YEAR = 365
#: A season's level on a day is the mean over so many days around it, in all years.
AROUND = 15
#: Admissions are taken to grow or shrink by no more than this factor a year.
LARGEST_GROWTH = 2.0


def daily_admissions(cleaned: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Admissions of every day and route, also of days when nobody came. Those without a date or route don't count."""
    counted = cleaned.groupBy(F.col("admission_date").alias("day"), "admission_type").agg(rows().alias("actual"))
    days = cleaned.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    every = days.select("day", F.explode(F.array(*[F.lit(r) for r in ROUTES])).alias("admission_type"))
    return every.join(counted, ["day", "admission_type"], "left").fillna(0, ["actual"])


def _place(day: Column | str, shift: Column | int = 0) -> Column:
    """The day's place in the year, from 0, `shift` days on; the last day of a leap year shares one."""
    return F.pmod(F.least(F.dayofyear(day), F.lit(YEAR)) - 1 + shift, F.lit(YEAR))


def _grown(cutoff: dt.date, towards_cutoff: bool) -> Column:
    days = F.datediff(F.lit(cutoff), "day") if towards_cutoff else F.datediff("day", F.lit(cutoff))
    return F.pow(F.coalesce("growth", F.lit(1.0)), days / YEAR)


def demand_forecast(daily: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Expected beside actual admissions for every day from `cutoff` on, learned from the days before it.

    The level of a season is that of the same weeks in past years, brought to
    the present by the growth between days a year apart. Weekdays differ by
    their share. Seasons that were never seen take the mean of all learned days,
    and with no learned days nobody is expected.
    """
    learned = daily.where(F.col("day") < F.lit(cutoff))
    year_before = learned.select(F.date_add("day", YEAR).alias("day"), "admission_type", F.col("actual").alias("before"))
    ratio = F.try_divide(F.sum("actual").cast("double"), F.sum("before"))
    growth = learned.join(year_before, ["day", "admission_type"]).groupBy("admission_type").agg(
        F.greatest(F.lit(1 / LARGEST_GROWTH), F.least(F.lit(LARGEST_GROWTH), F.coalesce(ratio, F.lit(1.0)))).alias("growth"))
    present = learned.join(growth, "admission_type", "left").select(
        "day", "admission_type", (F.col("actual") * _grown(cutoff, towards_cutoff=True)).alias("level"))
    shifts = F.explode(F.sequence(F.lit(-AROUND), F.lit(AROUND))).alias("shift")
    season = (present.select("*", shifts).groupBy("admission_type", _place("day", F.col("shift")).alias("place"))
              .agg(F.avg("level").alias("season")))
    weekday = (present.withColumn("place", _place("day")).join(season, ["admission_type", "place"])
               .groupBy("admission_type", F.weekday("day").alias("weekday"))
               .agg(F.try_divide(F.sum("level"), F.sum("season")).alias("factor")))
    overall = present.groupBy("admission_type").agg(F.avg("level").alias("overall"))
    ahead = (daily.where(F.col("day") >= F.lit(cutoff)).withColumns({"place": _place("day"), "weekday": F.weekday("day")})
             .join(season, ["admission_type", "place"], "left").join(weekday, ["admission_type", "weekday"], "left")
             .join(growth, "admission_type", "left").join(overall, "admission_type", "left"))
    expected = F.coalesce("season", "overall", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0)) * _grown(cutoff, towards_cutoff=False)
    return ahead.select("day", "admission_type", expected.alias("expected"), "actual")


def daily_errors(forecast: DataFrame) -> DataFrame:
    """The mean absolute error of a day, for each route."""
    return forecast.groupBy("admission_type").agg(F.avg(F.abs(F.col("expected") - F.col("actual"))).alias("mean_absolute_error"))
