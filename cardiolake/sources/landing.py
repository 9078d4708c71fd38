"""Landing raw sources in a raw zone and listing what a storage root holds."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.sources.storage import exists, list_objects
from cardiolake.sources.tables import SOURCES, table_path

log = logging.getLogger(__name__)

LANDED_FILE = "landed_file"


def land_source(spark: SparkSession, source_root: str, name: str, zone: str) -> int | None:
    """Copy one source table into `<zone>/<name>` unchanged; None when the source is missing.

    Values, column names and row multiplicity are kept as read; a column with
    the name of the file each row came from is added. The copy replaces the
    previous one, so a rerun (also after a stop midway) leaves the same zone.
    """
    src = table_path(source_root, name)
    if not exists(spark, src):
        log.warning("source %s is missing at %s; skipped", name, src)
        return None
    df = spark.read.parquet(src)
    target = posixpath.join(zone, name)
    df.select("*", F.col("_metadata.file_name").alias(LANDED_FILE)) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


def land_raw_exports(spark: SparkSession, source_root: str, zone: str,
                     names: Sequence[str] = SOURCES) -> DataFrame:
    """Land the listed sources; one row per source with whether it landed and its stored rows."""
    results = [(n, (r := land_source(spark, source_root, n, zone)) is not None, r) for n in names]
    landed = sum(1 for _, ok, _ in results if ok)
    log.info("landed %d of %d sources in %s", landed, len(results), zone)
    return spark.createDataFrame(results, "source string, landed boolean, rows bigint")


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stored data objects under root: key relative to root, size and modification time.

    Folder markers, empty objects and bookkeeping files (names starting with `_`
    or `.`) are left out; rows are ordered by key.
    """
    prefix = root.rstrip("/") + "/"
    objs = list_objects(spark, root)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(prefix.split("://", 1)[-1]), "")
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return (objs.where((F.col("size_bytes") > 0) & ~name.startswith("_") & ~name.startswith("."))
            .select(rel.alias("object_key"), "size_bytes", F.col("modified_at").cast("timestamp"))
            .orderBy("object_key"))


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """Object count and total size in megabytes, reported beside the inventory."""
    return inventory.agg(F.count(F.lit(1)).alias("objects"),
                         F.round(F.coalesce(F.sum("size_bytes"), F.lit(0)) / (1024 * 1024), 2)
                         .alias("total_mb"))


def _escape(text: str) -> str:
    import re

    return re.escape(text)
