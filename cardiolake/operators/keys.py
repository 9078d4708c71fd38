"""Choosing one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under `order`.

    Meant for keys with few rows each (serial numbers, export lines): the rows
    are hash-partitioned on the key first, so the map side only hashes and
    writes, and each reducer sorts its own share and keeps the top row per key
    (a ranked window with a row limit). A map-side top-1 would need a full sort
    of the input to remove a few repeats.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (df.repartition(key).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def pick_per_key(df: DataFrame, key: str, order: Column, columns: Sequence[str],
                 smallest: bool = True) -> DataFrame:
    """One row per non-null key: `columns` from the row with the smallest (or largest) `order`.

    Written as a grouped `min_by`/`max_by`, which Spark combines map-side. A hot
    key (one patient number shared by a large share of rows) therefore reaches
    the shuffle as one partial row per map task, never as one huge group.
    """
    pick = F.min_by if smallest else F.max_by
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(pick(F.struct(*[F.col(c) for c in columns]), order).alias("_row"))
            .select(key, *[F.col("_row").getField(c).alias(c) for c in columns]))
