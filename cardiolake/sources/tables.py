"""Reading the landed source tables and writing result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ADMISSIONS = "admission_exports"
DEATHS = "mortality_exports"
POLLUTION = "pollution_daily"
HEADINGS = "column_headings"
SOURCES = [ADMISSIONS, DEATHS, POLLUTION, HEADINGS]


def table_path(root: str, name: str) -> str:
    """Location of a source table under a data root (`<root>/<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed source table: every value as stored."""
    return spark.read.parquet(table_path(root, name))


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Raw admission export lines, all text, with their landing columns."""
    return read_table(spark, root, ADMISSIONS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in `spark.checkpoint.dir` for lineage cuts and job state.

    On a cluster this must be set to shared storage; a folder is made up only
    when the session has none (local runs and tests).
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder of the cluster")
    import tempfile

    d = tempfile.mkdtemp(prefix="cardiolake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d
