"""What patients have and die of: causes of death in free text, and conditions that are worse together.

Combinations are grown level by level. Admissions are first counted per set of
recorded conditions, so every level works on these sets and not on admissions. A
combination can only be common if it is without its last condition, so a set is
followed only into combinations that were common one level before.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.measures import count_true, is_expired, rows
from cardiolake.functions.text import WHITE_SPACE, trimmed
from cardiolake.schema import FLAGS
from cardiolake.sources.storage import store

#: Causes are parted by semicolons, and by slashes that stand free.
CAUSE_SEPARATOR = rf";|(?<=[{WHITE_SPACE}])/(?=[{WHITE_SPACE}])"


def named_causes(text: Column | str) -> Column:
    """The different causes that a text names, in lower case with single spaces; none for null."""
    parts = F.split(F.lower(text), CAUSE_SEPARATOR)
    single = F.transform(parts, lambda p: trimmed(F.regexp_replace(p, f"[{WHITE_SPACE}]+", " ")))
    return F.array_distinct(F.filter(F.coalesce(single, F.array().cast("array<string>")), lambda p: p != ""))


def death_causes(register: DataFrame) -> DataFrame:
    """Deaths per cause, how many of them were brought in dead, and the share of the deaths with any cause.

    A death counts once for each cause it names, so shares may add up to more
    than 100. Deaths without a cause are the row with a null cause.
    """
    deaths = register.select(named_causes("cause_of_death").alias("causes"), (F.upper(trimmed("brought_dead")) == "Y").alias("dead"))
    explained = deaths.agg(count_true(F.size("causes") > 0).alias("n")).scalar()
    each = deaths.select(F.explode_outer("causes").alias("cause"), "dead")
    counted = each.groupBy("cause").agg(rows().alias("deaths"), count_true(F.col("dead")).alias("brought_dead"))
    return counted.withColumn("share_pct", F.when(F.col("cause").isNotNull(), F.col("deaths") * 100.0 / explained))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _places(mask: Column | str, above: Column | None = None) -> Column:
    """Which bits of a mask are set, as their places; only those above the highest bit of `above`, if given."""
    every = F.array(*[F.lit(i) for i in range(len(FLAGS))])
    chosen = F.filter(every, lambda i: F.col(mask).bitwiseAND(_bit(i)) != 0)
    return chosen if above is None else F.filter(chosen, lambda i: _bit(i) > above)


def common_sets(patterns: DataFrame, least: int, folder: str) -> DataFrame:
    """Every set of conditions that at least `least` admissions have: `found` (a bit for each condition), admissions, deaths.

    `patterns` holds admissions and deaths for each `pattern` of conditions.
    There are at most as many levels as an admission has conditions.
    """
    reached, levels = patterns.withColumn("found", F.lit(0).cast("long")), []
    while True:
        grown = reached.select("pattern", "admissions", "deaths", "found", F.explode(_places("pattern", F.col("found"))).alias("next"))
        grown = grown.select("pattern", "admissions", "deaths", F.col("found").bitwiseOR(_bit(F.col("next"))).alias("found"))
        common = store(grown.groupBy("found").agg(F.sum("admissions").alias("admissions"), F.sum("deaths").alias("deaths"))
                       .where(F.col("admissions") >= least), f"{folder}/common-{len(levels)}")
        levels.append(f"{folder}/common-{len(levels)}")
        if common.isEmpty():
            return patterns.sparkSession.read.schema(common.schema).parquet(*levels)
        reached = store(grown.join(common.select("found"), "found", "left_semi"), f"{folder}/reached-{len(levels)}")


def condition_combinations(cleaned: DataFrame, folder: str, min_share: float = 0.01) -> DataFrame:
    """Every combination of two or more conditions that at least `min_share` of all admissions have.

    `highest_part_pct` is the highest mortality among the combinations with one
    condition less: what lies above it comes from having them together. `folder`
    takes the tables of each level.
    """
    names = sorted(FLAGS)
    pattern = sum((F.when(F.col(c) == 1, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(names)), F.lit(0).cast("long"))
    patterns = store(cleaned.groupBy(pattern.alias("pattern")).agg(rows().alias("admissions"), count_true(is_expired()).alias("deaths")),
                     f"{folder}/patterns")
    total = patterns.agg(F.coalesce(F.sum("admissions"), F.lit(0)).alias("n")).first()["n"]
    sets = common_sets(patterns, max(1, math.ceil(Decimal(str(min_share)) * total)), folder)
    rated = sets.withColumn("mortality_pct", F.col("deaths") * 100.0 / F.col("admissions"))
    combined = rated.where(F.bit_count("found") > 1)
    parts = combined.select("found", F.explode(_places("found")).alias("without")).select(
        "found", F.col("found").bitwiseXOR(_bit(F.col("without"))).alias("part"))
    highest = (parts.join(rated.select(F.col("found").alias("part"), "mortality_pct"), "part")
               .groupBy("found").agg(F.max("mortality_pct").alias("highest_part_pct")))
    labels = F.array(*[F.lit(n) for n in names])
    return combined.join(highest, "found").select(
        F.array_join(F.transform(_places("found"), lambda i: F.get(labels, i)), " + ").alias("conditions"),
        "admissions", "deaths", "mortality_pct", "highest_part_pct")
