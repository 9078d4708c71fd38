"""Exact whole-table medians and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def median_struct(df: DataFrame, columns: Sequence[str]) -> Column:
    """A scalar subquery holding the exact, interpolated median of each column.

    `median` keeps a count per distinct value and merges partial counts from
    every task, so the result does not depend on partitioning or row order.
    Memory grows with distinct values, which is small for measurements that
    carry one or two decimals.
    """
    return df.select(F.struct(*[F.median(c).alias(c) for c in columns]).alias("m")).scalar()


def fill_with_medians(df: DataFrame, columns: Sequence[str], medians: Column | None = None) -> DataFrame:
    """Replace each column's nulls with that column's exact median; other values are kept.

    A column with no values stays all null. `medians`, a struct with a field for
    each column, saves finding them where they are known.
    """
    med = median_struct(df, columns) if medians is None else medians
    wanted = set(columns)
    return df.select(*[F.coalesce(F.col(c), med.getField(c)).alias(c) if c in wanted else F.col(c)
                       for c in df.columns])


def medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the exact median of each column."""
    return df.agg(*[F.median(c).alias(c) for c in columns])
