"""Causes of death, combinations of conditions, and the forecast of daily admissions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from cardiolake.plans import conditions, forecast
from cardiolake.schema import FLAGS


def test_causes_ignore_case_spacing_order_and_separator(spark):
    register = spark.createDataFrame(  # made-up causes
        [("Sepsis; STEMI", "Y"), ("stemi  /\n sepsis ; STEMI", " y "), ("a/b / / c", "N"), (" ; ", "Y"), (None, None), ("", "N")],
        "cause_of_death string, brought_dead string")
    got = {r["cause"]: (r["deaths"], r["brought_dead"], r["share_pct"]) for r in conditions.death_causes(register).collect()}
    third = 100 / 3
    assert got == {"sepsis": (2, 2, 2 * 100.0 / 3), "stemi": (2, 2, 2 * 100.0 / 3), "a/b": (1, 0, third), "c": (1, 0, third),
                   None: (3, 1, None)}


def test_combinations_equal_brute_force(spark, scratch):
    rng = random.Random(3)
    used = rng.sample(FLAGS, 6)
    people = [({c for c in used if rng.random() < 0.5}, rng.choice(["Expired", "Discharged", None])) for _ in range(120)]
    people += [(set(FLAGS[:1]), None)] * 3 + [(set(), "Expired")] * 2
    cleaned = spark.createDataFrame([[int(c in has) for c in FLAGS] + [outcome] for has, outcome in people],
                                    ", ".join(f"{c} int" for c in FLAGS) + ", outcome string")

    def counts(wanted):
        outcomes = [o for has, o in people if set(wanted) <= has]
        return len(outcomes), outcomes.count("Expired")

    def rate(wanted):
        n, died = counts(wanted)
        return died * 100.0 / n

    expected = {" + ".join(s): (*counts(s), rate(s), max(rate(p) for p in itertools.combinations(s, size - 1)))
                for size in range(2, 7) for s in itertools.combinations(sorted(used), size) if counts(s)[0] >= 0.08 * len(people)}
    got = conditions.condition_combinations(cleaned, scratch + "/run", 0.08).collect()
    assert {r["conditions"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected) > 20
    assert conditions.condition_combinations(cleaned.limit(0), scratch + "/empty").count() == 0


def seasonal(spark, last: str = "2019-03-31"):
    """Made-up admissions: 2 emergencies a day, 6 in winter, and a planned admission every second day."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit("2017-04-01").cast("date"), F.lit(last).cast("date"))).alias("admission_date"))
    winter = F.month("admission_date").isin(11, 12, 1, 2)
    emergencies = days.select("admission_date", F.explode(F.array_repeat(F.lit("Emergency"), F.when(winter, 6).otherwise(2))).alias("admission_type"))
    return emergencies.unionByName(days.where("day(admission_date) % 2 = 0").withColumn("admission_type", F.lit("OPD")))


def test_forecast_follows_the_season_and_never_looks_ahead(spark):
    every = forecast.demand_forecast(forecast.daily_admissions(seasonal(spark))).collect()
    known = forecast.demand_forecast(forecast.daily_admissions(seasonal(spark, "2018-09-30"))).collect()
    assert len(every) == 2 * 182 and {r["actual"] for r in known} == {0}
    assert {(r["day"], r["admission_type"], r["expected"]) for r in every} == {(r["day"], r["admission_type"], r["expected"]) for r in known}
    emergencies = [r for r in every if r["admission_type"] == "Emergency"]
    assert abs(sum(r["expected"] for r in emergencies) / sum(r["actual"] for r in emergencies) - 1) < 0.05
    midwinter = next(r for r in emergencies if r["day"] == dt.date(2018, 12, 24))
    assert abs(midwinter["expected"] - 6) < 0.3


def test_forecast_without_admissions_expects_nobody(spark):
    got = forecast.demand_forecast(forecast.daily_admissions(seasonal(spark).limit(0))).collect()
    assert len(got) == 2 * 182 and {(r["expected"], r["actual"]) for r in got} == {(0.0, 0)}
