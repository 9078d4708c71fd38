"""Significance tests against published figures and brute-force computations."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cardiolake.plans import statistics as S


def groups(spark, cells):
    """One row per admission from (group, outcome, count) cells."""
    df = spark.createDataFrame(cells, "g string, outcome string, n int")
    return df.select(F.col("g"), "outcome", F.explode(F.sequence(F.lit(1), "n")).alias("_i")).drop("_i")


def test_published_locality_table(spark):
    # rural 278 deaths / 3,402 survivors, urban 827 / 11,250
    df = groups(spark, [("Rural", "Expired", 278), ("Rural", "Discharged", 3402),
                        ("Urban", "Expired", 827), ("Urban", "Discharged", 11250)]) \
        .withColumnRenamed("g", "locality")
    chi = S.chi_square(df, "locality").first()
    assert round(chi.statistic, 3) == 2.053 and chi.dof == 1
    assert round(chi.p_value, 4) == 0.1519 and chi.significant is False
    assert round(S.cramers_v(df, "locality").first().v, 3) == 0.011


def test_published_route_table(spark):
    # emergency 1,077 deaths / 9,847 survivors, OPD 28 / 4,805
    df = groups(spark, [("Emergency", "Expired", 1077), ("Emergency", "Discharged", 9847),
                        ("OPD", "Expired", 28), ("OPD", "DAMA", 4805)]).withColumnRenamed("g", "admission_type")
    assert round(S.chi_square(df, "admission_type").first().statistic, 3) == 441.043
    o = S.odds_ratio(df).first()
    assert (o.emergency_deaths, o.emergency_survivors, o.opd_deaths, o.opd_survivors) == (1077, 9847, 28, 4805)
    assert round(o.odds_ratio, 2) == 18.77


def test_contingency_fills_missing_cells_and_drops_null_groups(spark):
    df = groups(spark, [("Rural", "Discharged", 3), ("Urban", "Expired", 1), ("Urban", None, 1), (None, "Expired", 5)]) \
        .withColumnRenamed("g", "locality")
    got = {(r.group_value, r.died): (r["count"], r.group_rate) for r in S.contingency(df).collect()}
    assert got == {("Rural", False): (3, 0.0), ("Rural", True): (0, 0.0),
                   ("Urban", False): (1, 50.0), ("Urban", True): (1, 50.0)}


def test_zero_expected_count_gives_null(spark):
    df = groups(spark, [("Rural", "Discharged", 3), ("Urban", "Discharged", 4)]).withColumnRenamed("g", "locality")
    assert S.chi_square(df).first().statistic is None


def test_mann_whitney_small_example(spark):
    df = spark.createDataFrame([("Expired", v) for v in (1, 2, 2)] + [("Discharged", v) for v in (2, 3, 4)],
                               "outcome string, los_days int")
    assert S.mann_whitney(df).first().u == 1.0


def brute_mann_whitney(a, b):
    pooled = sorted(a + b)
    ranks = {}
    i = 0
    while i < len(pooled):
        j = i
        while j < len(pooled) and pooled[j] == pooled[i]:
            j += 1
        ranks[pooled[i]] = (i + 1 + j) / 2
        i = j
    n1, n2, n = len(a), len(b), len(a) + len(b)
    u = sum(ranks[x] for x in a) - n1 * (n1 + 1) / 2
    ties = sum(t ** 3 - t for t in (pooled.count(v) for v in set(pooled)))
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mann_whitney_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    a = [rnd.randint(0, 12) for _ in range(rnd.randint(5, 40))]
    b = [rnd.randint(0, 15) for _ in range(rnd.randint(5, 60))]
    rows = [("Expired", v) for v in a] + [("Discharged", v) for v in b] + [("DAMA", 3), ("Expired", None)]
    df = spark.createDataFrame(rows, "outcome string, los_days int").repartition(4)
    got = S.mann_whitney(df).first()
    u, z, p = brute_mann_whitney(a, b)
    assert (got.n1, got.n2) == (len(a), len(b))
    assert got.u == pytest.approx(u) and got.z == pytest.approx(z) and got.p_value == pytest.approx(p)


def test_one_way_anova_matches_direct_computation(spark):
    rnd = random.Random(7)
    rows = [(g, "Expired" if rnd.random() < pr else "Discharged")
            for g, pr, n in [("Under 40", 0.05, 80), ("40-60", 0.1, 120), ("Over 80", 0.3, 60)] for _ in range(n)]
    rows.append((None, "Expired"))
    df = spark.createDataFrame(rows, "age_group string, outcome string")
    got = S.one_way_anova(df).collect()
    data = {}
    for g, o in rows:
        if g is not None:
            data.setdefault(g, []).append(1.0 if o == "Expired" else 0.0)
    allv = [x for v in data.values() for x in v]
    grand = sum(allv) / len(allv)
    ssb = sum(len(v) * (sum(v) / len(v) - grand) ** 2 for v in data.values())
    ssw = sum(sum((x - sum(v) / len(v)) ** 2 for x in v) for v in data.values())
    f = (ssb / (len(data) - 1)) / (ssw / (len(allv) - len(data)))
    assert got[0].f_stat == pytest.approx(f)
    assert 0.0 < got[0].p_value < 1.0
    assert {r.age_group: r.n for r in got} == {g: len(v) for g, v in data.items()}


def test_target_correlation_handles_constant_and_missing(spark):
    df = spark.createDataFrame([(1.0, 5, "Expired"), (2.0, 5, "Discharged"), (3.0, 5, "Expired"), (None, 5, None)],
                               "ef double, age int, outcome string")
    got = {r.variable: (r.r, r.notable) for r in S.target_correlation(df, ["ef", "age"]).collect()}
    assert got["age"] == (None, False)
    assert got["ef"][0] == 0.0


def test_group_summary(spark):
    df = spark.createDataFrame([("Expired", v) for v in (1, 2, 3, 10)] + [("DAMA", 4), ("Discharged", None)],
                               "outcome string, los_days int")
    got = {r.outcome: r for r in S.group_summary(df).collect()}
    e = got["Expired"]
    assert (e.n, e.mean, e.median, e.p90) == (4, 4.0, 3.0, 8.0)
    assert got["DAMA"].sd is None and "Discharged" not in got
