"""Streaming jobs: exactly-once ingest across restarts and monthly counts equal to batch."""

from __future__ import annotations

import datetime as dt
import pathlib

from cardiolake.plans import cleaning
from cardiolake.streaming import  monthly
from tests.rows import RAW_SCHEMA, export_lines


def write_file(spark, lines, folder, name):
    export_lines(spark, lines).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    import glob
    import shutil

    part = glob.glob(f"{folder}/_tmp_{name}/*.parquet")[0]
    shutil.move(part, f"{folder}/{name}.parquet")


def jan(i, **kw):
    return dict(sno=str(i), source_file="admissions_2017_04.csv", source_line=i + 1,
                exported_at=dt.datetime(2017, 5, 1), **kw)


def test_monthly_stream_equals_batch(spark, scratch):
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/corr", f"{scratch}/ckpt"
    april = [jan(i, outcome="EXPIRY" if i == 2 else "DISCHARGE") for i in range(1, 6)]
    write_file(spark, april, landing, "f1")
    monthly.run_monthly_counts(spark, landing, store, ckpt, RAW_SCHEMA, files_per_batch=1)
    # a re-sent admission with another outcome, and a late line for April
    resent = [dict(sno="2", source_file="admissions_2017_06.csv", source_line=2, exported_at=dt.datetime(2017, 7, 1),
                   outcome="DISCHARGE"),
              dict(sno="7", source_file="admissions_2017_06.csv", source_line=3, exported_at=dt.datetime(2017, 7, 1),
                   outcome="EXPIRY", doa="4/20/2017")]
    write_file(spark, resent, landing, "f2")
    monthly.run_monthly_counts(spark, landing, store, ckpt, RAW_SCHEMA, files_per_batch=1)
    got = [tuple(r) for r in monthly.monthly_counts(spark, store).collect()]
    batch = monthly.monthly_counts_batch(cleaning.clean(export_lines(spark, april + resent)))
    assert got == [tuple(r) for r in batch.collect()]
    assert got == [(2017, 4, 6, 1, 16.67)]
