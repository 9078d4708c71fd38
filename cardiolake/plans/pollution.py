"""Air quality beside STEMI admissions, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.dates import day_first
from cardiolake.functions.measures import count_true, rows
from cardiolake.functions.text import to_number

MEASURES = ["aqi", "pm25_avg", "pm10_avg", "no2_avg", "so2_avg", "co_avg", "ozone_avg"]


def monthly_levels(cleaned: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per measure and month that has both a level and admissions.

    A day reported more than once counts as its mean, and a month's level is
    the mean of its days. Both sides are one row per month before they are joined.
    """
    days = (feed.select(day_first("report_date").alias("day"), *[to_number(m).alias(m) for m in MEASURES])
            .where("day IS NOT NULL").groupBy("day").agg(*[F.avg(m).alias(m) for m in MEASURES]))
    levels = (days.groupBy(F.trunc("day", "month").alias("month")).agg(*[F.avg(m).alias(m) for m in MEASURES])
              .unpivot("month", MEASURES, "measure", "level").where("level IS NOT NULL"))
    cases = (cleaned.where("admission_date IS NOT NULL").groupBy(F.trunc("admission_date", "month").alias("month"))
             .agg(count_true(F.col("stemi") == 1).alias("stemi_cases"), rows().alias("admissions")))
    return levels.join(cases, "month").select("measure", "month", "level", "stemi_cases", "admissions")


def pollution_correlation(levels: DataFrame) -> DataFrame:
    """Pearson correlation of each measure with STEMI cases, and with their share of all admissions.

    Null with fewer than two months, or where one side never changes.
    """
    def r(other: Column) -> Column:
        varies = (F.min("level") < F.max("level")) & (F.min(other) < F.max(other))
        return F.when(varies, F.try_divide(F.covar_pop("level", other), F.stddev_pop("level") * F.stddev_pop(other)))

    found = levels.groupBy("measure").agg(
        rows().alias("months"), r(F.col("stemi_cases").cast("double")).alias("r_cases"),
        r(F.col("stemi_cases") / F.col("admissions")).alias("r_share"))
    # a measure without any common month is listed too
    listed = levels.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    return listed.join(found, "measure", "left").fillna(0, ["months"])
