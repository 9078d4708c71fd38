"""Landing, inventory, sinks and key-preserving loads round-trip without loss."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardiolake.plans import cleaning
from cardiolake.plans.loads import load_admissions_if_absent
from cardiolake.sources import landing
from tests.rows import export_lines


def test_land_and_inventory(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    zone = f"{scratch}/lake/raw"
    names = ["admission_exports", "pollution_daily", "no_such_source"]
    first = {r.source: (r.landed, r.rows) for r in landing.land_raw_exports(spark, root, zone, names).collect()}
    assert first["no_such_source"] == (False, None)
    assert first["admission_exports"] == (True, spark.read.parquet(f"{root}/admission_exports.parquet").count())
    again = {r.source: (r.landed, r.rows) for r in landing.land_raw_exports(spark, root, zone, names).collect()}
    assert again == first
    landed = spark.read.parquet(f"{zone}/admission_exports")
    source = spark.read.parquet(f"{root}/admission_exports.parquet")
    assert landed.drop(landing.LANDED_FILE).exceptAll(source).count() == 0
    assert source.exceptAll(landed.drop(landing.LANDED_FILE)).count() == 0
    inv = landing.lake_inventory(spark, f"{scratch}/lake").collect()
    keys = [r.object_key for r in inv]
    assert keys == sorted(keys) and all(k.startswith("raw/") and k.endswith(".parquet") for k in keys)
    assert {k.split("/")[1] for k in keys} == {"admission_exports", "pollution_daily"}
    assert landing.inventory_totals(landing.lake_inventory(spark, f"{scratch}/lake")).first().objects == len(keys)


def test_insert_if_absent_keeps_existing_and_first_incoming(spark, scratch):
    target = f"{scratch}/fact"
    first = cleaning.clean(export_lines(spark, [
        dict(sno="1", source_file="a.csv", source_line=2, age="40"),
        dict(sno="2", source_file="a.csv", source_line=3, age="41")]), lineage=True)
    load_admissions_if_absent(target, first)
    incoming = cleaning.clean(export_lines(spark, [
        dict(sno="2", source_file="b.csv", source_line=2, age="99"),
        dict(sno="3", source_file="b.csv", source_line=3, age="50")]), lineage=True)
    # a new key offered twice: the row from the earlier (file, line) wins
    twice = incoming.unionByName(incoming.where(F.col("sno") == 3)
                                 .withColumn("age", F.lit(77)).withColumn("source_line", F.lit(9).cast("long")))
    after = {r.sno: r.age for r in load_admissions_if_absent(target, twice).collect()}
    assert after == {1: 40, 2: 41, 3: 50}
    again = load_admissions_if_absent(target, twice)
    assert again.count() == 3
