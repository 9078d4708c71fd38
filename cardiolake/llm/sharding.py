"""Sharding by histogram sort: near-equal bytes per shard with a single exchange of the rows.

Rows are ordered by a hash of their text, then by key, so equal texts lie side
by side. Splitters are found before anything moves: every round counts the
exact bytes below a set of probes in all partitions, and the next round probes
only between the two probes that enclose each wanted splitter, until it is
within tolerance or no row lies between. Then each row is exchanged once, to
the run of rows it belongs to.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm.common import store

#: A place in the order: hash of the text, then key. Rows below a probe (h, k) have a smaller pair.
Probe = tuple[int, int]
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
#: A run, which one task sorts, has about so many bytes at most, ...
RUN_BYTES = 1 << 26
#: ... unless there would be more runs than this: their splitters are found and kept on the driver.
MOST_RUNS = 1 << 14


def _below(hashes: np.ndarray, keys: np.ndarray, probes: list[Probe]) -> np.ndarray:
    """For each row, how many of the sorted probes are at or before its place."""
    h, k = (np.array(x, np.int64) for x in zip(*probes, strict=True)) if probes else (np.empty(0, np.int64),) * 2
    at, end = np.searchsorted(h, hashes, "left"), np.searchsorted(h, hashes, "right")
    for same in np.unique(hashes[at < end]):  # texts that some probes are within: the keys decide
        rows = np.flatnonzero(hashes == same)
        low, high = at[rows[0]], end[rows[0]]
        at[rows] = low + np.searchsorted(k[low:high], keys[rows], "right")
    return at


def _middle(low: int, high: int, parts: int) -> list[int]:
    return [low + (high - low) * i // parts for i in range(1, parts)]


def _next_probes(low: Probe, high: Probe, parts: int) -> list[Probe]:
    if high[0] - low[0] > 1:
        return [(h, LOWEST) for h in _middle(low[0], high[0], min(parts, high[0] - low[0]))]
    inside = [(low[0], k) for k in _middle(low[1], high[1] if high[0] == low[0] else HIGHEST, parts)]
    return inside if high[0] == low[0] else [*inside, (low[0], HIGHEST)]


def find_splitters(places: DataFrame, wanted: list[int], total: int, tolerance: int, whole: int,
                   parts: int = 16) -> list[Probe]:
    """A place for each number of wanted bytes, with about that many of all `total` bytes below it.

    `places` has `h`, `k` and `size`. A splitter is off by at most `tolerance`
    bytes or less than one row. Only where it has to part a group of equal
    hashes, it moves to the nearer border of the group if that is off by no
    more than `whole` bytes.
    """
    brackets = [((LOWEST, LOWEST), 0, (HIGHEST, HIGHEST), total) for _ in wanted]  # each place with the bytes below
    found: dict[int, Probe] = {}
    while open_ := [i for i in range(len(wanted)) if i not in found]:
        order = sorted({p for i in open_ for p in _next_probes(brackets[i][0], brackets[i][2], parts)})

        def count(batches: Iterator[pd.DataFrame], order: list[Probe] = order) -> Iterator[pd.DataFrame]:
            sums = np.zeros(len(order) + 1, np.int64)
            for b in batches:
                np.add.at(sums, _below(b["h"].to_numpy(), b["k"].to_numpy(), order), b["size"].to_numpy())
            yield pd.DataFrame({"part": np.flatnonzero(sums), "size": sums[sums > 0]})

        sums = [0] * (len(order) + 1)
        for part, size in places.mapInPandas(count, "part int, size bigint").groupBy("part").agg(F.sum("size")).collect():
            sums[part] = size
        below = list(accumulate(sums))[:-1]
        for i in open_:
            low, low_bytes, high, high_bytes = brackets[i]
            at = bisect_right(below, wanted[i])
            if at and order[at - 1] > low:
                low, low_bytes = order[at - 1], below[at - 1]
            if at < len(order) and order[at] < high:
                high, high_bytes = order[at], below[at]
            brackets[i] = (low, low_bytes, high, high_bytes)
            off = min(wanted[i] - low_bytes, high_bytes - wanted[i])
            group = low[1] == LOWEST and high == (low[0] + 1, LOWEST)
            last = high[0] == low[0] and high[1] - low[1] <= 1
            if off <= (whole if group else tolerance) or last or low_bytes == high_bytes:
                found[i] = low if wanted[i] - low_bytes == off else high
    return sorted(found.values())


def shard_by_bytes(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text",
                   tolerance: float = 0.001, whole: float = 0.02, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Add `size`, `shard` (from 0) and `slot` (the row's place in its shard, from 0) to every row.

    A row's size is the UTF-8 bytes of its text plus 1 (a null text has none).
    A border between shards is off by at most `tolerance` of a shard, or by one
    row where rows are larger. Equal texts share a shard if that puts the border
    off by no more than `whole` of a shard; larger groups are cut by key. Null keys come first, repeated rows are kept, and columns of the
    same names are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    placed = docs.withColumns({"__h": F.xxhash64(text), "__k": F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)),
                               "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1})
    places = store(placed.select(F.col("__h").alias("h"), F.col("__k").alias("k"), "size"), "places")
    total = places.agg(F.sum("size")).first()[0] or 0
    # a shard is exchanged as several runs, each to a task of its own, so that a task's share doesn't grow with the data
    runs = max(4, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards), min(-(-total // (shards * run_bytes)), MOST_RUNS // shards))
    wanted = [total * i // (shards * runs) for i in range(1, shards * runs)]
    splitters = find_splitters(places, wanted, total, int(total / shards * tolerance), int(total / shards * whole))

    @F.pandas_udf("int")
    def run_of(h: pd.Series, k: pd.Series) -> pd.Series:
        return pd.Series(_below(h.to_numpy(), k.to_numpy(), splitters))

    counts = {r[0]: r[1] for r in places.groupBy(run_of("h", "k")).count().collect()}
    before, rows = [], 0
    for run in range(shards * runs):
        rows = rows if run % runs else 0
        before.append(rows)
        rows += counts.get(run, 0)
    order = Window.partitionBy("__run").orderBy("__h", "__k")
    return (placed.withColumn("__run", run_of("__h", "__k")).repartitionById(shards * runs, F.col("__run"))
            .withColumn("slot", F.row_number().over(order) - 1 + F.get(F.lit(before), F.col("__run")).cast("long"))
            .withColumn("shard", (F.col("__run") / runs).cast("int")).drop("__h", "__k", "__run"))
