"""Column expressions on small hand-made rows with hand-derived answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiolake.functions import dates as D
from cardiolake.functions.clinical import age_group, decode, ef_category, risk_category, risk_score
from cardiolake.functions.measures import round_ratio
from cardiolake.functions.text import to_flag, to_number, to_whole
from cardiolake.plans import cleaning
from cardiolake.schema import LOCALITY_CODES, OUTCOME_CODES
from tests.rows import export_lines


def d(y, m, day):
    return dt.date(y, m, day)


ADMISSION_CASES = [
    ("4/1/2017", "Apr-17", d(2017, 4, 1), True),
    ("04/05/2018", "May-18", d(2018, 5, 4), False),
    ("31/03/2019", "Mar-19", d(2019, 3, 31), True),     # only one reading is a real date
    ("4/1/2017", None, d(2017, 1, 4), False),
    ("4/1/2017", "Jun-17", d(2017, 1, 4), False),
    ("2/30/2018", "Feb-18", None, False),
    (" 12/10/2017 ", "Dec-17", d(2017, 12, 10), True),  # padded
    ("2018-01-02", "Jan-18", d(2018, 1, 2), True),      # ISO reads alike
    ("1/3/18", "Jan-18", d(2018, 1, 3), True),          # two-digit year
    ("1/3/95", "Jan-95", d(1995, 1, 3), True),          # 95 is 1995, not 2095
    ("unknown", "Jan-18", None, False),
    (None, "Jan-18", None, False),
    ("4/1/2017", " apr-17 ", d(2017, 4, 1), True),      # label trimmed, case ignored
]


@pytest.mark.parametrize("doa,label,expected,direct", ADMISSION_CASES)
def test_admission_date(spark, doa, label, expected, direct):
    df = spark.createDataFrame([(doa, None, label)], "doa string, dod string, month_year string")
    row = D.resolve_dates(df, keep_direct=True).first()
    assert row["admission_date"] == expected
    assert row["admission_direct"] is direct


@pytest.mark.parametrize("dod,admitted,expected", [
    ("5/2/2019", "2/1/2019", d(2019, 5, 2)),    # the rule keeps a wrong but valid reading
    ("03/06/2018", "6/1/2018", d(2018, 6, 3)),
    ("03/06/2018", None, d(2018, 6, 3)),
    ("NA", "6/1/2018", None),
    ("to be updated", "6/1/2018", None),
])
def test_discharge_date(spark, dod, admitted, expected):
    label = "Feb-19" if admitted == "2/1/2019" else "Jun-18"
    df = spark.createDataFrame([(admitted, dod, label)], "doa string, dod string, month_year string")
    assert D.resolve_dates(df).first()["discharge_date"] == expected


def test_strict_day_first(spark):
    df = spark.createDataFrame([("1/4/2017",), ("01/04/2017",), ("1/4/17",), ("31/2/2019",), (None,)], "t string")
    got = [r[0] for r in df.select(D.strict_day_first("t")).collect()]
    assert got == [d(2017, 4, 1), d(2017, 4, 1), None, None, None]


def test_numbers_sentinels_and_junk(spark):
    texts = ["EMPTY", " empty", "NaN", "1d", "12.5", "-3", ".5", "-", "..", None, " 7 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_number("t")).collect()]
    assert got == [None, None, None, None, 12.5, -3.0, 0.5, None, None, None, 7.0]


def test_whole_numbers(spark):
    df = spark.createDataFrame([("45",), ("45Y",), ("sixty",), ("",), ("NA",), ("45.0",), ("-1",)], "t string")
    assert [r[0] for r in df.select(to_whole("t")).collect()] == [45, None, None, None, None, 45, -1]


def test_flags(spark):
    texts = ["\\", None, "-1", "0.9", "1.0", "2", "yes", "N", "", "1", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_flag("t")).collect()] == [0, 0, 0, 0, 1, 1, 0, 0, 0, 1, 0]


def test_decode(spark):
    df = spark.createDataFrame([("r",), (" U",), ("X",), (None,)], "c string")
    assert [r[0] for r in df.select(decode("c", LOCALITY_CODES)).collect()] == ["Rural", "Urban", None, None]
    df = spark.createDataFrame([("Expiry",), (" discharge",), ("expired",), ("DAMA ",)], "c string")
    assert [r[0] for r in df.select(decode("c", OUTCOME_CODES)).collect()] == ["Expired", "Discharged", None, "DAMA"]


def test_age_groups(spark):
    ages = [0, 39, 40, 60, 61, 80, 81, 200, 201, None, -5]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    assert [r[0] for r in df.select(age_group("a")).collect()] == [
        None, "Under 40", "40-60", "40-60", "61-80", "61-80", "Over 80", "Over 80", None, None, None]


def test_risk_score_and_tier(spark):
    df = spark.createDataFrame([(0, 0, 0, 0, 40.0, 1.5), (0, 0, 0, 0, 39.9, 1.51), (1, 1, 1, 1, 10.0, 9.0),
                                (0, 0, 0, 0, None, None)],
                               "dm int, htn int, cad int, ckd int, ef double, cr double")
    s = risk_score("dm", "htn", "cad", "ckd", "ef", "cr")
    got = [(r[0], r[1]) for r in df.select(s, risk_category(s)).collect()]
    assert got == [(0, "Low Risk"), (2, "Moderate Risk"), (6, "Critical Risk"), (0, "Low Risk")]


def test_ef_bands(spark):
    df = spark.createDataFrame([(55.0,), (54.9,), (40.0,), (30.0,), (29.9,), (None,)], "ef double")
    got = [r[0][:2] for r in df.select(ef_category("ef")).collect()]
    assert got == ["1.", "2.", "2.", "3.", "4.", "5."]


def test_round_half_away_from_zero(spark):
    # 201 deaths in 20,000 rows is exactly 1.005 %: rounds up, where a double quotient rounds down
    df = spark.createDataFrame([(201, 20000), (1, 8), (-1, 8), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, 100)).collect()]
    assert got == [1.01, 12.5, -12.5, None, None]
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [0.0, 0.1, -0.1, None, None]


def test_calendar_attributes(spark):
    from cardiolake.plans.star import dim_date

    df = spark.createDataFrame([(d(2017, 4, 1),), (d(2019, 1, 6),), (None,)], "admission_date date")
    rows = {r["date_id"]: r for r in dim_date(df).collect()}
    a = rows[d(2017, 4, 1)]
    assert (a.day_name, a.month_name, a.quarter, a.fiscal_quarter, a.season, a.is_weekend) == \
        ("Saturday", "April", "Q2", "Q1", "Summer", True)
    b = rows[d(2019, 1, 6)]
    assert (b.day_name, b.quarter, b.fiscal_quarter, b.season, b.is_weekend) == ("Sunday", "Q1", "Q4", "Winter", True)
    assert len(rows) == 2


def test_white_space_around_values_means_nothing(spark):
    plain = {"rural": "R", "outcome": "EXPIRY", "hb": "12.5", "bnp": "EMPTY", "doa": "4/1/2017", "dod": "4/3/2017", "month_year": "Apr-17",
             "age": "50", "smoking": "1", "mrd_no": "77", "sno": "3"}
    padded = {c: f"\t {v}\r\n" for c, v in plain.items()}
    one, other = (cleaning.clean(export_lines(spark, [dict(v, source_file="a.csv", source_line=1)])).first() for v in (plain, padded))
    assert one["locality"] == "Rural" and one["hb"] == 12.5 and one["sno"] == 3
    assert one == other
