"""The warehouse star as catalog tables that analysts find by name.

Columns carry their descriptions. Patients and admissions are stored in the same
number of buckets by patient number, so a join by patient shuffles neither.
The number that all unidentified patients share would make one bucket's task
read a large share of all admissions; `admissions_with_patients` gives these rows
their one patient row without a join.

The tables live in the session's catalog: with a metastore (`enableHiveSupport`)
every later session has them. Where a session starts with an empty catalog,
`open_catalog` enters the stored tables again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardiolake.plans import star
from cardiolake.schema import RENAMES, WALK_IN_MRD
from cardiolake.sources import releases

PATIENTS, DATES, ADMISSIONS = "dim_patient_first", "dim_date", "fact_admissions"
#: Admissions in a bucket; a table of a billion has 1,000 buckets.
BUCKET_ROWS = 1_000_000
#: Rows of one patient number are written by so many tasks.
SPREAD = 64


def heading_column(heading: Column | str) -> Column:
    """The landed column that a source heading names: lower case, no dots, one underscore for anything else."""
    plain = F.regexp_replace(F.translate(F.lower(heading), ".", ""), "[^a-z0-9]+", "_")
    return F.trim(plain, F.lit("_"))


def column_descriptions(headings: DataFrame) -> dict[str, str]:
    """The description of each cleaned column. The glossary has one row for each heading of the exports."""
    described = headings.where("description is not null").groupBy(heading_column("column_heading").alias("name"))
    found = described.agg(F.min_by("description", "column_heading").alias("description")).collect()
    return {RENAMES.get(r["name"], r["name"]): r["description"] for r in found}


def _described(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(c, metadata={"comment": descriptions[c]} if c in descriptions else {}) for c in df.columns])


def _replace(spark: SparkSession, name: str, df: DataFrame, path: str, buckets: int | None) -> None:
    """Fill a table aside, then give it the name; the files of the table before it stay for those who read them."""
    aside = f"{name}_{uuid.uuid4().hex}"
    writer = df.write.option("path", path)
    if buckets:
        writer = writer.bucketBy(buckets, "mrd_no").sortBy("mrd_no")
    writer.saveAsTable(aside)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {aside} RENAME TO {name}")


def fill_catalog(cleaned: DataFrame, headings: DataFrame, folder: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Create or replace the three tables in the session's current database, with their files in new folders below `folder`."""
    spark = cleaned.sparkSession
    descriptions = column_descriptions(headings)
    buckets = max(1, -(-cleaned.count() // bucket_rows))
    # rows meet by bucket, so that each has few files; a number that many rows share is written by several tasks
    spread = F.when(F.col("mrd_no") == WALK_IN_MRD, F.pmod(F.xxhash64("sno"), F.lit(SPREAD))).otherwise(F.lit(0))
    bucket = F.pmod(F.hash("mrd_no"), F.lit(buckets))
    tables = {PATIENTS: _described(star.dim_patient_first(cleaned).repartition(bucket), descriptions),
              DATES: star.dim_date(cleaned).coalesce(1),
              ADMISSIONS: _described(star.fact_admissions(cleaned).repartition(bucket, spread), descriptions)}
    stored = {}
    for name, df in tables.items():
        path = releases.new_folder(folder)
        _replace(spark, name, df, path, None if name == DATES else buckets)
        stored[name] = {"path": path, "buckets": None if name == DATES else buckets, "schema": spark.table(name).schema.jsonValue()}
    releases.publish(spark, folder, stored)


def open_catalog(spark: SparkSession, folder: str) -> None:
    """Enter the tables last filled below `folder` into a catalog that lacks them."""
    release = releases.current_release(spark, folder)
    for name, table in (release.content if release else {}).items():
        columns = ", ".join(f.simpleString().replace(":", " ", 1) + _comment(f.metadata.get("comment"))
                            for f in StructType.fromJson(table["schema"]))
        clustered = f"CLUSTERED BY (mrd_no) SORTED BY (mrd_no) INTO {table['buckets']} BUCKETS" if table["buckets"] else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {clustered} LOCATION '{table['path']}'")


def _comment(text: str | None) -> str:
    if text is None:
        return ""
    return " COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def admissions_with_patients(spark: SparkSession, unidentified: str = WALK_IN_MRD) -> DataFrame:
    """Every admission in the catalog beside its patient's attributes (`patient`), without a shuffle.

    Admissions without a patient number have a null `patient`.
    """
    facts, patients = spark.table(ADMISSIONS), spark.table(PATIENTS)
    attributes = F.struct(*star.PATIENT_ATTRIBUTES).alias("patient")
    shared = F.coalesce(F.col("mrd_no") == unidentified, F.lit(False))
    joined = facts.where(~shared).join(patients.where(~shared).select("mrd_no", attributes), "mrd_no", "left").select(*facts.columns, "patient")
    one = patients.where(shared).select(attributes).scalar()
    return joined.unionByName(facts.where(shared).select("*", one.alias("patient")))


def catalog_columns(spark: SparkSession) -> DataFrame:
    """One row per column of the three tables, as the catalog describes it."""
    rows = [(table, f.name, place, f.dataType.simpleString(), f.metadata.get("comment"))
            for table in (PATIENTS, DATES, ADMISSIONS) for place, f in enumerate(spark.table(table).schema, 1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, description string")


def warehouse_catalog(cleaned: DataFrame, headings: DataFrame, folder: str) -> DataFrame:
    """Fill the catalog tables and list their columns."""
    fill_catalog(cleaned, headings, folder)
    return catalog_columns(cleaned.sparkSession)
