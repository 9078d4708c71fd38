"""Exact top-k search by inner product over integer vectors, with MaxScore.

Each dimension is a query term whose postings hold that component of every
vector. A term can add at most its bound to a score. The terms whose bounds
together stay below the score to beat are non-essential: the postings of the
others are summed up first, and the non-essential ones are only looked up for
vectors that can still reach the top k. Every query starts with a score to
beat: its k-th best among a small sample of all vectors. Vectors are split into
shards and queries into blocks; every pair of both is one task's work, and the
results of the shards are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm.common import uniform

#: A task holds one shard and one block. Vectors are copied once per block and queries once per shard, so both are large.
SHARD_ROWS, BLOCK_ROWS, LEAST_SHARDS = 16384, 16384, 12
#: About so many vectors give every query its first score to beat; any vectors do, as no result depends on them.
SAMPLE_ROWS = 2048
_NOTHING_TO_BEAT = -2 ** 63


def integer_vectors(df: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """Replace every component x by floor(scale * x); rows with a null or non-finite component, or none at all, go."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return df.where(x.isNotNull() & finite).withColumn(
        vector, F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")))


class _Shard:
    """Postings of some vectors: a row of components for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray], width: int, dtype: type):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = _matrix([vectors[i] for i in order], width, dtype).T.copy()
        self.low, self.high = self.postings.min(1), self.postings.max(1)

    def search(self, own: int, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (ids, scores) from `floor` on, ties to smaller ids; a repeated id counts once, with its best score."""
        least = np.minimum(query * self.low, query * self.high)
        bound = np.maximum(query * self.low, query * self.high) - least  # of what a term adds to the least score
        terms = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)  # the bound of all terms from each one on
        to_beat = -np.inf if floor == _NOTHING_TO_BEAT else floor - least.sum()
        essential = int(np.searchsorted(-rest, -to_beat, side="right")) if to_beat > -np.inf else len(terms)
        score = query[terms[:essential]] @ self.postings[terms[:essential]] - least[terms[:essential]].sum()
        alive = np.flatnonzero((score + rest[essential] >= to_beat) & (self.ids != own))
        score = score[alive]
        for at in range(essential, len(terms), 8):
            probed = terms[at:at + 8]
            score = score + query[probed] @ self.postings[np.ix_(probed, alive)] - least[probed].sum()
            competitive = score + rest[min(at + 8, len(terms))] >= to_beat
            alive, score = alive[competitive], score[competitive]
        order = np.lexsort((self.ids[alive], -score))
        ids, score = self.ids[alive][order], score[order] + least.sum()
        _, once = np.unique(ids, return_index=True)
        once.sort()
        return ids[once[:k]], score[once[:k]]


def _matrix(vectors: list[np.ndarray], width: int, dtype: type) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _exact_type(vectors: list[np.ndarray], width: int) -> type:
    """Floats where every inner product is exact in them, as they multiply faster; integers otherwise."""
    largest = max((float(np.abs(v.astype(float)).max()) for v in vectors if len(v)), default=0.0)
    return np.float64 if largest ** 2 * max(1, width) < 2 ** 52 else np.int64


def _with_floor(queries: DataFrame, sample: DataFrame, k: int) -> DataFrame:
    """Add `floor`, the k-th best score of each query among the sampled vectors but its own."""
    rows = sample.toPandas()
    ids, vectors = rows["id"].to_numpy(np.int64), [np.asarray(v, np.int64) for v in rows["vector"]]

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [*batch["vector"], *vectors]
            width = max(map(len, both), default=0)
            dtype = _exact_type(both, width)
            sampled, floors = _matrix(vectors, width, dtype), np.full(len(batch), _NOTHING_TO_BEAT)
            for i, (own, query) in enumerate(zip(batch["id"], _matrix(list(batch["vector"]), width, dtype), strict=True)):
                others = (sampled @ query)[ids != own]
                if len(others) >= k:
                    floors[i] = np.partition(others, len(others) - k)[len(others) - k]
            yield batch.assign(floor=floors)

    return queries.mapInPandas(best, "id bigint, vector array<bigint>, floor bigint")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row that is a query, the k other rows with the highest inner product.

    Takes integer vectors (see `integer_vectors`) and returns `query_id`,
    `rank` (from 1), the key and `score`. Ties go to the smaller key, and a
    query finds all others where there are fewer than k. Rows without a key are
    left out; a key that repeats is one row with the best of its scores;
    missing trailing components count as zero. No queries or no other rows:
    no result.
    """
    rows = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    total = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries")).first()
    shards = max(LEAST_SHARDS, -(-total["n"] // SHARD_ROWS))
    blocks = max(1, -(-total["queries"] // BLOCK_ROWS))

    def part(seed: int, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    sample = rows.where(uniform("id", 3) < SAMPLE_ROWS / max(1, total["n"])).select("id", "vector").dropDuplicates(["id"])
    asked = (_with_floor(rows.where("asks").select("id", "vector"), sample, k)
             .select("id", "vector", "floor", part(1, blocks).alias("block"), every(shards).alias("shard")))
    held = rows.select("id", "vector", part(2, shards).alias("shard"), every(blocks).alias("block"))

    def search(queries: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(postings):
            both = [*queries["vector"], *postings["vector"]]
            width = max(map(len, both))
            dtype = _exact_type(both, width)
            shard = _Shard(postings["id"].to_numpy(), list(postings["vector"]), width, dtype)
            asking = zip(queries["id"], _matrix(list(queries["vector"]), width, dtype), queries["floor"], strict=True)
            for own, query, floor in asking:
                ids, scores = shard.search(own, query, k, floor)
                out.append(pd.DataFrame({"query_id": own, key: ids, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], key: [], "score": []}, dtype="int64")

    found = (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
             .applyInPandas(search, f"query_id bigint, `{key}` bigint, score bigint")
             .groupBy("query_id", key).agg(F.max("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
