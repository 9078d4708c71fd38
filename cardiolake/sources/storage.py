"""Object listings, fingerprints and materialised intermediate tables."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.sources.tables import checkpoint_root


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """(path, size_bytes, modified_at) of every data file under root, recursively.

    Uses the binary-file source with its content column pruned, so only file
    metadata is listed and nothing is read. Hidden files (`_…`, `.…`) are
    skipped by the source itself.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short key that changes when any file under path is added, removed, resized or touched.

    Folded on the cluster (file count and an XOR of per-file hashes of name,
    size and modification time), so even a listing of millions of files never
    passes through the driver.
    """
    r = list_objects(spark, path).agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "size_bytes", "modified_at")).alias("h")).first()
    return hashlib.sha1(f"{r['n']}:{r['h']}".encode()).hexdigest()[:16]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """The names of the files and folders that a pattern fits."""
    p, fs = _hadoop_path(spark, pattern)
    return sorted(s.getPath().getName() for s in fs.globStatus(p) or [])


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling function created itself."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a frame to a new folder and read it back from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(spark: SparkSession, build: Callable[[], DataFrame], name: str, key: str) -> DataFrame:
    """Write the frame `build()` returns once under the shared checkpoint folder and read it back.

    `key` should change whenever the inputs change (see `fingerprint`). Each
    attempt writes to a folder of its own below `<spark.checkpoint.dir>/<name>/<key>`
    and adds an empty marker file beside it when all rows are stored. Readers
    take the first marked copy, so none sees a half-written table, also on
    object stores, where renaming a folder is no single step. Later jobs read
    the stored table, and a lost executor only costs the tasks of the current job.
    """
    stored = stored_copy(spark, name, key)
    if stored is not None:
        return stored
    copy = f"{_place(spark, name, key)}/{uuid.uuid4().hex}"
    build().write.parquet(copy)
    marker, fs = _hadoop_path(spark, f"{copy}.complete")
    fs.create(marker).close()
    return spark.read.parquet(copy)


def stored_copy(spark: SparkSession, name: str, key: str) -> DataFrame | None:
    """The frame that `materialize` stored under this name and key, or None."""
    markers = folder_names(spark, f"{_place(spark, name, key)}/*.complete")
    return spark.read.parquet(f"{_place(spark, name, key)}/{markers[0].removesuffix('.complete')}") if markers else None


def _place(spark: SparkSession, name: str, key: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/{key}"
