"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.sources.tables import checkpoint_root


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to a new folder under the shared checkpoint folder and read it back.

    Later jobs then start from stored rows: nothing upstream runs twice, and a
    lost executor costs only the tasks of the current job.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_parts(df: DataFrame, struct: Column, fields: Sequence[str]) -> DataFrame:
    """Add the fields of a struct column to a frame; columns of the same names are replaced."""
    whole = df.withColumn("__parts", struct)
    return whole.withColumns({f: F.col("__parts").getField(f) for f in fields}).drop("__parts")


def uniform(key: str, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def sample_per_label(df: DataFrame, label: str, key: str, per_label: int, seed: int = 1) -> DataFrame:
    """About `per_label` rows of each non-null label, chosen by a hash of `key` (all rows of a rarer label).

    Only the counts per label reach the driver. The sample is for fitting
    models whose training set has to be bounded.
    """
    known = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in sorted(counts.items()):
        share = F.when(F.col(label) == F.lit(value), F.lit(per_label / n)).otherwise(share)
    return known.where(uniform(key, seed) < share)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a frame of few, narrow rows for broadcasting after counting them; a larger one is joined as Spark plans it.

    For the small side of a join with a table so large that shuffling it has to be avoided.
    """
    return F.broadcast(df) if df.count() <= rows else df
