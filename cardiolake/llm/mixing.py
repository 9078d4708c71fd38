"""Mixing sources to target weights, spread over output shards by a splitting tree.

Every source is cut into blocks by a hash of its documents. The words a source
shall give become a quota of blocks: whole passes over the source first, then
as many of its permuted blocks as are needed, the last one in part. A splitting
tree deals the quotas of all sources to the output shards: each node draws, from
a multivariate hypergeometric distribution, how many blocks of every source go
to its left half, so that shards are random samples of the mix while the totals
stay exact. Each shard then takes its own run of every source's permuted blocks
and is shuffled within buffers of a few blocks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolake.llm.common import store

#: Blocks over all sources; each source has at least one.
BLOCKS = 4096
#: Blocks of a shard that are shuffled together.
BUFFER = 8
# names with underscores, as a table to mix may have any columns
_PLAN = "array<struct<__at: int, __cut: boolean, __draws: array<struct<pass: int, shard: int, buffer: int, words: bigint>>>>"
_SOURCES = "array<struct<__source: string, __first: int, __blocks: int, source_size: bigint, target: double>>"


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], factor: float, most: float) -> list[float]:
    """Words for each source: `factor` times all words, shared by weight, at most `most` times the source's own.

    What a source can't take is shared among the others by weight until none
    is above its limit. Weights repeat over the sources in their order.
    """
    share = [weights[i % len(weights)] for i in range(len(sizes))]
    left, free, out = factor * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        unit = left / sum(share[i] for i in free)
        full = {i for i in free if unit * share[i] >= most * sizes[i]}
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else unit * share[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


@dataclass
class _Draw:
    """One use of a block: which pass over its source, and how many of its words (all, if None)."""

    block: int
    turn: int
    words: int | None = None
    shard: int = 0
    buffer: int = 0


def _draws(first: int, sizes: list[int], target: int, random: np.random.Generator) -> list[_Draw]:
    """Whole passes over the source's permuted blocks, the last pass up to the word that meets the target."""
    out: list[_Draw] = []
    turn, left = 0, target
    while left > 0 and sum(sizes):
        for b in random.permutation(len(sizes)).tolist():
            if left > 0 and sizes[b]:
                out.append(_Draw(first + b, turn, None if sizes[b] <= left else left))
                left -= sizes[b]
        turn += 1
    return out


def _split(quotas: np.ndarray, shards: int, random: np.random.Generator) -> list[np.ndarray]:
    """Deal the blocks of every source to the shards: rows of random counts that sum to the quotas."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    take = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return _split(take, left, random) + _split(quotas - take, shards - left, random)


def _table(spark: SparkSession, rows: list[dict], kind: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))


def mix_sources(docs: DataFrame, shards: int = 16, weights: Sequence[float] = (5, 2, 1), factor: float = 1.5,
                most: float = 2.0, key: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 11) -> DataFrame:
    """Decide for every document how often, and where, it goes into the mix.

    Adds `size` (words), `source_size`, `target` (of the source), `taken`
    (words of the document in the mix, repeats counted) and `draws`: for each
    use the pass, the shard, the buffer in it, an `order` within the buffer and
    the words used. In each source at most one document is used in part, so
    that the source gives its target to the word. Null is a source of its own,
    the last. Equal rows go together; a source without words gives none.
    Columns of the same names are replaced. Only totals per source and block
    reach the driver; reruns give the same mix.
    """
    spark = docs.sparkSession
    chance = F.xxhash64(F.lit(seed), F.col(key))
    columns = [c for c in docs.columns if c not in {"size", "source_size", "target", "taken", "draws"}]
    sized = docs.select(*columns, word_count(F.col(text)).alias("size"), chance.alias("__chance"))
    narrow = store(sized.select(F.col(source).alias("source"), "size", "__chance"), "sizes")
    totals = sorted(((r[0], r[1]) for r in narrow.groupBy("source").agg(F.sum("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    everything = max(1, sum(n for _, n in totals))
    targets = source_targets([n for _, n in totals], weights, factor, most)
    sources, first = [], 0
    for (name, size), target in zip(totals, targets, strict=True):
        sources.append({"__source": name, "__first": first, "__blocks": max(1, BLOCKS * size // everything),
                        "source_size": size, "target": target})
        first += sources[-1]["__blocks"]

    def in_blocks(rows: DataFrame, name: str) -> DataFrame:
        about = F.broadcast(_table(spark, sources, _SOURCES))
        return (rows.join(about, F.col(name).eqNullSafe(F.col("__source")), "left")
                .withColumn("__block", F.col("__first") + F.pmod("__chance", F.col("__blocks")).cast("int"))
                .drop("__source", "__first", "__blocks"))

    held = {r[0]: r[1] for r in in_blocks(narrow, "source").groupBy("__block").agg(F.sum("size")).collect()}
    random = np.random.default_rng(seed)
    drawn = [_draws(s["__first"], [held.get(s["__first"] + b, 0) for b in range(s["__blocks"])], round(s["target"]), random)
             for s in sources]
    dealt = _split(np.array([len(d) for d in drawn], np.int64), shards, random) if drawn else []
    used = [0] * len(drawn)
    uses: dict[int, list[_Draw]] = {}
    for shard, quota in enumerate(dealt):
        own = [d for s, n in enumerate(quota.tolist()) for d in drawn[s][used[s]:used[s] + n]]
        used = [u + n for u, n in zip(used, quota.tolist(), strict=True)]
        for place, i in enumerate(random.permutation(len(own)).tolist()):
            own[i].shard, own[i].buffer = shard, place // BUFFER
            uses.setdefault(own[i].block, []).append(own[i])
    plan = [{"__at": b, "__cut": any(d.words is not None for d in ds),
             "__draws": [{"pass": d.turn, "shard": d.shard, "buffer": d.buffer, "words": d.words} for d in ds]}
            for b, ds in sorted(uses.items())]

    placed = in_blocks(sized, source).join(F.broadcast(_table(spark, plan, _PLAN)), F.col("__block") == F.col("__at"), "left")
    # only the blocks that are used in part need the words before each document
    earlier = Window.partitionBy("__block").orderBy("__chance", "size").rowsBetween(Window.unboundedPreceding, -1)
    cut = placed.where("__cut").withColumn("__before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    whole = placed.where("not coalesce(__cut, false)").withColumn("__before", F.lit(0).cast("long"))

    def use(d: Column) -> Column:
        part = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), d["words"] - F.col("__before")))
        return F.struct(d["pass"].alias("pass"), d["shard"].alias("shard"), d["buffer"].alias("buffer"),
                        F.xxhash64("__chance", d["pass"]).alias("order"),
                        F.when(d["words"].isNull(), F.col("size")).otherwise(part).alias("words"))

    draws = F.filter(F.transform(F.coalesce("__draws", F.array()), use), lambda d: d["words"] > 0)
    return (whole.unionByName(cut).withColumn("draws", draws)
            .withColumn("taken", F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"]))
            .select(*columns, "size", "source_size", "target", "taken", "draws"))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each use of a document, with its `shard`, `buffer` and `order`.

    Sort a shard by buffer and order to read it shuffled. A document that is used
    in part, one of each source at most, is there as a whole. Columns of the same
    names are replaced.
    """
    one = (mixed.withColumn("__d", F.explode("draws"))
           .drop("size", "source_size", "target", "taken", "draws", "shard", "buffer", "order"))
    return one.select("*", "__d.shard", "__d.buffer", "__d.order").drop("__d")
