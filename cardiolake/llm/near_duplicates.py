"""Near-duplicate texts: an n-gram Jaccard join by chosen paths, and the groups it links.

Texts are sets of word n-grams, each set embedded into as many min-hash tokens
as SKETCH says; two sets share a token with the chance of their Jaccard
similarity. The join splits all sets on a sampled token: sets that share it
meet in a bucket. Small buckets are compared in full. Larger ones are split
again on tokens that their path so far selects, so two sets stay together as
long as they share the tokens on a path. Every further split follows several
paths, and the first is repeated in as many independent runs as a pair at the
threshold needs to meet with the wanted chance, however often it is split.

Comparing sketches gives groups that hold all similar pairs. The exact sets are
then compared within these groups alone, in blocks, and only counts and a few
edges leave a task, never all pairs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm.common import store

SKETCH = 96
#: Largest bucket that is compared in full, and how often a larger one is split before its sets count as one group.
BUCKET, DEPTH = 2048, 3
#: Paths on which a set leaves a bucket that is split again.
BRANCHES = 2
#: Exact n-grams in a block; two blocks are compared by one task.
BLOCK = 200_000
_random = np.random.default_rng(2)
_FACTORS = _random.integers(1, 1 << 32, (SKETCH, 1), np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, (SKETCH, 1), np.uint64)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Distinct hashes of all runs of n words, sorted; a shorter text is a single run, one without words is empty."""
    words = np.fromiter(map(zlib.crc32, (text or "").encode("utf-8", "replace").split()), np.uint64)
    n = min(n, len(words))
    if not n:
        return words
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ words[i:len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def sketch(ngrams: np.ndarray) -> bytes | None:
    """The smallest value of every hash function over the set; none for an empty set."""
    if not len(ngrams):
        return None
    parts = [(ngrams[i:i + 2048] * _FACTORS + _SHIFTS >> np.uint64(32)).min(1) for i in range(0, len(ngrams), 2048)]
    return np.min(parts, 0).astype("<u4").tobytes()


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with chance `recall`, even if all its buckets are split to the end."""
    def apart(share: float) -> float:
        """The chance that one run parts a pair with that share of equal tokens."""
        parted = 1 - share
        for _ in range(DEPTH):
            parted = 1 - share * (1 - parted ** BRANCHES)
        return parted

    # the equal tokens of a pair vary around its similarity
    chances = [(math.comb(SKETCH, k) * threshold ** k * (1 - threshold) ** (SKETCH - k), apart(k / SKETCH))
               for k in range(math.floor(SKETCH * _least_share(threshold)), SKETCH + 1)]
    runs = 1
    while sum(chance * parted ** runs for chance, parted in chances) > 1 - recall:
        runs += 1
    return runs


def _least_share(threshold: float) -> float:
    """The share of equal tokens from which a pair may reach the threshold."""
    return max(threshold - 3.5 * math.sqrt(threshold * (1 - threshold) / SKETCH), 1 / SKETCH)


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal keys, from batches that are sorted by them."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        starts = np.flatnonzero(np.any([(c := batch[k].to_numpy()) != np.roll(c, 1) for k in keys], 0))
        cuts = sorted({0, *starts.tolist()})
        for a, b in zip(cuts, cuts[1:]):
            yield batch.iloc[a:b]
        rest = batch.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield rest


def _in_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _join(labels: np.ndarray, members: np.ndarray) -> None:
    """Give all members' components the smallest of their labels."""
    found = np.unique(labels[members])
    if len(found) > 1:
        labels[np.isin(labels, found)] = found[0]


def _split(rows: DataFrame, branches: int) -> DataFrame:
    """Send every set on from its path along several branches, each to the token that it selects."""
    rows = rows.withColumn("path", F.explode(F.array(*[F.xxhash64("path", F.lit(b)) for b in range(branches)])))
    place = F.pmod(F.xxhash64("path"), F.lit(SKETCH)).cast("int") * 4 + 1
    return rows.withColumn("path", F.xxhash64("path", F.substring(F.col("sketch"), place, F.lit(4))))


def _candidates(sketches: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Edges (a, b) between texts whose sketches are similar enough, as few as link all that are linked in a bucket."""
    least = math.floor(SKETCH * _least_share(threshold))
    rows = sketches.select("text", "sketch", F.lit(0).cast("long").alias("path"))
    small, level = [], 0
    while True:
        level += 1
        paths = _split(rows, BRANCHES if level > 1 else runs_for(threshold, recall)).select("text", "path")
        sizes = paths.groupBy("path").count().where("count > 1")
        met = store(paths.join(sizes, "path"), "paths")
        small.append(met.where(F.col("count") <= BUCKET).select("text", "path"))
        large = met.where(F.col("count") > BUCKET).select("text", "path")
        if level > DEPTH or large.isEmpty():
            break
        rows = large.join(sketches, "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in _groups(batches, ["path"]):
            texts = bucket["text"].to_numpy()
            tokens = np.frombuffer(b"".join(bucket["sketch"]), "<u4").reshape(-1, SKETCH)
            labels = np.arange(len(texts))
            for i in range(len(texts) - 1):
                alike = (tokens[i + 1:] == tokens[i]).sum(1) >= least
                if alike.any():
                    _join(labels, np.append(np.flatnonzero(alike) + i + 1, i))
            linked = labels != np.arange(len(texts))
            if linked.any():
                yield pd.DataFrame({"a": texts[linked], "b": texts[labels[linked]]})

    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.union(more)
    edges = _in_groups(buckets.join(sketches, "text"), ["path"]).mapInPandas(compare, "a bigint, b bigint")
    # what no split makes small is compared exactly, as one group
    first = large.groupBy("path").agg(F.min("text").alias("b"))
    return edges.union(large.join(first, "path").select(F.col("text").alias("a"), "b")).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (`root`) that each node of the edges (a, b) is connected with.

    Alternates large and small stars: every node passes its smallest neighbour
    on to its larger or smaller ones, until all nodes point to their root. A
    round is a few shuffles of the edges, which are stored in between.
    """
    def star(pairs: DataFrame, large: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if large else pairs.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a")
        if large:
            out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        return out.where("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = store(edges.select("a", "b").where("a != b").distinct(), "edges")
    before = None
    while (now := state(current)) != before:
        before = now
        current = store(star(star(current, large=True), large=False), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct())


def _compare_sets(sets: Sequence[np.ndarray], copies: np.ndarray, split: int, threshold: float,
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Links of every set (counting copies), and component labels.

    With `split`, only pairs across that place are compared; without, all.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    inside = np.zeros(int(codes.max()) + 1, np.int32)
    links, labels = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for i in range(split or len(sets) - 1):
        first = split or i + 1
        own = codes[starts[i]:starts[i] + sizes[i]]
        inside[own] = 1
        shared = np.add.reduceat(inside[codes[starts[first]:]], starts[first:] - starts[first])
        inside[own] = 0
        alike = np.flatnonzero(shared >= threshold * (sizes[i] + sizes[first:] - shared) - 1e-9) + first
        if len(alike):
            links[i] += copies[alike].sum()
            links[alike] += copies[i]
            _join(labels, np.append(alike, i))
    return links, labels


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, its group of near-duplicates and how many other rows it is similar to.

    Returns the key, `class_id` (the smallest key of the group, which links
    connect) and `links` (other rows with a Jaccard similarity of the word
    n-grams of at least `threshold`, copies included). A row without any is its
    own group. Null texts are empty; texts without words are similar only to
    their equals. Equal texts are told by a 64-bit hash. Rows without a key
    count as copies, but a group of nothing else has no id.
    """
    rows, of_text = _grouped_texts(docs, n, threshold, recall, key, text)
    classes = of_text.groupBy("root").agg(F.min("first").alias("class_id"))
    return (rows.select("key", "text").join(of_text.join(classes, "root").select("text", "class_id", "links"), "text")
            .select(F.col("key").alias(key), "class_id", "links"))


def _grouped_texts(docs: DataFrame, n: int, threshold: float, recall: float, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Every row's key and the hash of its text (`text`), and for each hash the smallest key (`first`), its group and its links."""
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("content"),
                        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))

    @F.pandas_udf("binary")
    def sketched(content: pd.Series) -> pd.Series:
        return pd.Series([sketch(ngram_set(c, n)) for c in content], dtype=object)

    @F.pandas_udf("binary")
    def ngrams(content: pd.Series) -> pd.Series:
        return pd.Series([ngram_set(c, n).tobytes() for c in content], dtype=object)

    rows = store(texts.select("key", "text", sketched.asNondeterministic()("content").alias("sketch")), "sketches")
    copies = rows.groupBy("text").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    sketches = rows.where("sketch is not null").groupBy("text").agg(F.first("sketch").alias("sketch"))
    grouped = components(_candidates(store(sketches, "sketches"), threshold, recall))

    # exact sets of the texts in groups, one row each
    members = grouped.join(copies, grouped["node"] == copies["text"]).select("text", "root", "copies", "first")
    found = members.join(texts.select(F.col("text"), F.col("key"), "content"), "text").where(F.col("key").eqNullSafe(F.col("first")))
    sets = store(found.select("text", "root", "copies", ngrams.asNondeterministic()("content").alias("ngrams"))
                 .dropDuplicates(["text"]), "sets")
    blocks = sets.groupBy("root").agg(F.ceil(F.sum(F.octet_length("ngrams")) / (8 * BLOCK)).cast("int").alias("blocks"))
    dealt = (sets.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "text", "copies", "ngrams"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, ["root", "low", "high"]):
            group = group.sort_values(["own", "text"])
            own, names = group["own"].to_numpy(), group["text"].to_numpy()
            across = group["low"].iloc[0] != group["high"].iloc[0]
            if len(names) < 2 or across and own[0] == own[-1]:
                continue
            links, labels = _compare_sets([np.frombuffer(b, np.uint64) for b in group["ngrams"]],
                                          group["copies"].to_numpy(), int(np.searchsorted(own, own[-1])) if across else 0,
                                          threshold)
            yield pd.DataFrame({"text": names, "links": links, "to": names[labels]})[links > 0]

    keys = ["root", "low", "high"]
    compared = store(_in_groups(dealt, keys).mapInPandas(compare, "text bigint, links bigint, to bigint"), "links")
    groups = components(compared.select(F.col("text").alias("a"), F.col("to").alias("b")))
    links = compared.groupBy("text").agg(F.sum("links").alias("links"))
    return rows, copies.join(groups.withColumnRenamed("node", "text"), "text", "left").join(links, "text", "left").select(
        "text", "first", F.coalesce("root", "text").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))


def one_of_each_group(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates (see `near_duplicates`), with all its columns.

    It is the one with the smallest key, of rows without a key any one. A key that
    several texts share counts for each of them, so no group loses its last row.
    """
    _, of_text = _grouped_texts(docs, n, threshold, recall, key, text)
    chosen = of_text.groupBy("root").agg(F.min(F.struct(F.col("first").isNull(), "first", "text")).alias("row")).select(
        F.col("row.first").alias("__first"), F.col("row.text").alias("__chosen"))
    hashed = docs.withColumn("__text", F.xxhash64(F.coalesce(text, F.lit(""))))
    kept = hashed.join(chosen, (F.col("__text") == F.col("__chosen")) & F.col(key).eqNullSafe(F.col("__first")), "left_semi")
    same = Window.partitionBy(key, "__text").orderBy(F.lit(0))
    return kept.withColumn("__copy", F.row_number().over(same)).where("__copy = 1").select(docs.columns)
