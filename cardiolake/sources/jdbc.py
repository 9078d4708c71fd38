"""Round trip to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                 batch_size: int = 500, writers: int = 8) -> None:
    """Replace each table in the database, inserting in batches from at most `writers` tasks.

    Capping the writer tasks bounds the number of open connections; each task
    sends `batch_size` rows per round trip.
    """
    for name, df in tables.items():
        (df.coalesce(writers).write.mode("overwrite")
         .option("batchsize", batch_size).option("truncate", "false")
         .jdbc(url, name, properties=dict(properties)))


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str]) -> DataFrame:
    """The result of a query the database runs itself (pushed down as a derived table)."""
    return spark.read.jdbc(url, f"({sql}) AS report", properties=dict(properties))


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: Mapping[str, str]) -> DataFrame:
    """A table read by `partitions` parallel range queries on a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties))


def jdbc_round_trip(spark: SparkSession, star: Mapping[str, DataFrame], url: str,
                    properties: Mapping[str, str], report_sql: str, batch_size: int = 500) -> DataFrame:
    """Write the star tables to the database in batches and read a report back."""
    write_tables(star, url, properties, batch_size)
    return read_query(spark, url, report_sql, properties)
