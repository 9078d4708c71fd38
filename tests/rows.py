"""Builders of small raw export lines for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cardiolake.schema import RAW_COLUMNS, RAW_FLAGS

RAW_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS]
                        + [StructField("source_file", StringType()), StructField("source_line", LongType()),
                           StructField("exported_at", TimestampNTZType())])

DEFAULTS = {c: "0" for c in RAW_FLAGS}
DEFAULTS.update({"mrd_no": "1000001", "doa": "4/1/2017", "dod": "4/3/2017", "age": "50", "gender": "M",
                 "rural": "U", "type_of_admission_emergency_opd": "E", "month_year": "Apr-17",
                 "duration_of_stay": "3", "duration_of_intensive_unit_stay": "1", "outcome": "DISCHARGE",
                 "hb": "12.0", "tlc": "9.0", "platelets": "200", "glucose": "120", "urea": "30",
                 "creatinine": "1.0", "bnp": "400", "ef": "50"})


def export_lines(spark: SparkSession, lines: list[dict]) -> DataFrame:
    """Raw export lines; each dict overrides the defaults and must give sno, source_file, source_line."""
    rows = []
    for ln in lines:
        v = {**DEFAULTS, **ln}
        v.setdefault("exported_at", dt.datetime(2017, 5, 1))
        rows.append(tuple(v.get(c) for c in RAW_COLUMNS) + (v["source_file"], v["source_line"], v["exported_at"]))
    return spark.createDataFrame(rows, RAW_SCHEMA)
