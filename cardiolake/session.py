"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from measured sizes:
# dimensions are broadcast only when small at run time, skewed join partitions
# (the shared walk-in patient number) are split, and small shuffle partitions
# are coalesced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "cardiolake", **extra: str) -> SparkSession.Builder:
    """A session builder with the recommended settings; `extra` adds or overrides settings.

    On a cluster pass `spark.checkpoint.dir` (a shared folder) among `extra`:
    stored intermediates and streaming progress live there.
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        b = b.config(key, value)
    return b
