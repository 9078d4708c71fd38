"""Every job with a SQL statement agrees with DuckDB running that statement
over the same Parquet tables, on a small scale and on the copy with odd rows
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from cardiolake import jobs
from cardiolake.plans.sql import names, expected_sql

TABLES = ["admission_exports", "mortality_exports", "pollution_daily", "column_headings"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", names())
def test_job_matches_expected_sql(spark, dataset, name):
    root, con = dataset
    got = getattr(jobs, name)(spark, root)
    want = con.execute(expected_sql(name)).fetchall()
    assert got.columns == [d[0] for d in con.description]
    assert _rows(got.collect()) == _rows(want)


def test_sorted_reports_keep_their_order(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lo = [r.mortality_pct for r in jobs.locality_outcomes(spark, root).collect()]
    assert lo == sorted(lo, reverse=True)
    yoy = [(r.year, r.month_num) for r in jobs.year_over_year(spark, root).collect()]
    assert yoy == sorted(yoy)
    top = jobs.comorbidity_top(spark, root).collect()
    assert len(top) <= 10 and [r.mortality_pct for r in top] == sorted((r.mortality_pct for r in top), reverse=True)
    assert isinstance(jobs.dim_date(spark, root).first().date_id, dt.date)
