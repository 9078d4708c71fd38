"""Releases switch as a whole, and the live star always equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardiolake.plans import cleaning, dashboard, loads, star
from tests.rows import export_lines


def lines_of(file: str, month: int, numbers, **values) -> list[dict]:
    """Made-up lines of one export file; labs differ by line, some are missing."""
    return [{"sno": str(n), "mrd_no": str(1000 + n % 5), "source_file": file, "source_line": i, "age": str(30 + n % 50),
             "exported_at": dt.datetime(2017, month, 1), "ef": "EMPTY" if n % 4 == 0 else str(20 + (n * 7 + month) % 50),
             "creatinine": None if n % 3 == 0 else f"{1 + (n + month) % 3}.5", "doa": f"{month}/{1 + n % 20}/2017",
             "month_year": dt.date(2017, month, 1).strftime("%b-%y"), **values} for i, n in enumerate(numbers, 2)]


FILES = {"a": lines_of("a.csv", 5, range(1, 30)), "b": lines_of("b.csv", 6, range(25, 60), outcome="EXPIRY"),
         "c": lines_of("c.csv", 7, [3, 40, 70, 71], rural="R"), "d": lines_of("d.csv", 4, [3, 80]) * 2,
         "e": [*lines_of("e.csv", 8, [90], ef="12"), {"sno": "B-7", "source_file": "e.csv", "source_line": 9,
                                                      "exported_at": dt.datetime(2017, 8, 1)}]}


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def full(spark):
    """The star and dashboard of a rebuild from all lines."""
    cleaned = cleaning.clean(export_lines(spark, [ln for lines in FILES.values() for ln in lines])).cache()
    tables = {"fact_admissions": star.fact_admissions(cleaned), "dim_patient_first": star.dim_patient_first(cleaned),
              "dim_date": star.dim_date(cleaned)}
    return {n: rows(t) for n, t in tables.items()}, {m: rows(dashboard.MEASURES[m](cleaned)) for m in ("headline_kpis", "locality_cards")}


def test_release_is_seen_whole_or_not_at_all(spark, scratch, monkeypatch):
    raw = export_lines(spark, FILES["a"])
    assert loads.read_release(spark, scratch) == {}
    listed = {r["table_name"]: (r["release"], r["rows"]) for r in loads.publish_release(raw, scratch).collect()}
    assert listed["clean_admissions"] == listed["fact_admissions"] == (1, 29)
    reader = loads.read_release(spark, scratch)
    assert set(reader) == set(listed)
    # a row that is lost on the way to the warehouse ends the run
    monkeypatch.setattr(star, "fact_admissions", lambda cleaned, build=star.fact_admissions: build(cleaned).where("sno != 30"))
    with pytest.raises(loads.LoadMismatch):
        loads.publish_release(export_lines(spark, FILES["b"]), scratch)
    monkeypatch.undo()
    assert loads.read_release(spark, scratch)["fact_admissions"].count() == 29
    assert loads.publish_release(export_lines(spark, FILES["b"]), scratch).first()["release"] == 2
    assert loads.read_release(spark, scratch)["clean_admissions"].count() == 35
    assert reader["fact_admissions"].count() == 29  # an earlier reader can still finish
