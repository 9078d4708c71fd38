"""Packing, sharding and mixing: everything is placed, nothing twice, sizes as promised."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardiolake.llm.mixing import _split, mix_sources, mixed_documents, source_targets
from cardiolake.llm.packing import _Bins, pack_documents, pack_lengths
from cardiolake.llm.sharding import shard_by_bytes

DOCS = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    words = ["Der", "fox's", "naïve,", "ΣΑΣ", "x\u00a0y", "a\x1c!b", "!?", "42", "<|endoftext|>", "end.", "end.,"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 90))), rng.choice("aab")) for i in range(300)]
    return [*rows, (300, None, None), (301, "", "c"), (302, "long text " * 9000, "b"), *[(400 + i, "copy of a text", "a") for i in range(200)]]


def test_packing_round_trip(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, capacity = Tokenizer.from_str(definition), 256
    out = pack_documents(spark.createDataFrame(docs, DOCS), definition, capacity).collect()
    pieces, total = defaultdict(dict), 0
    for r in out:
        pieces[r["doc_id"]][r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
    for i, text, _ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [ids[a:a + capacity] for a in range(0, len(ids), capacity)]
        assert pieces[i] == {k: (k * capacity, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for k, c in enumerate(cuts)}
        total += len(ids)
    ends = Counter()
    for r in sorted(out, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= capacity
    assert len(ends) <= total / capacity + 2
    assert pack_documents(spark.createDataFrame([], DOCS), definition, capacity).count() == 0


def test_local_search_empties_bins():
    rng = np.random.default_rng(2)
    for lengths in (np.array([5, 4, 4, 6, 6, 5]), rng.integers(1, 60, 400), rng.geometric(0.02, 400).clip(1, 99)):
        capacity = 10 if len(lengths) < 10 else 100
        start = _Bins(lengths, capacity)
        bins, offsets = pack_lengths(lengths, capacity)
        assert len(set(bins)) < len(start.items)  # exchanges save bins that best fit alone needs
        assert len(set(bins)) <= -(-lengths.sum() // capacity) + 1
        for b in set(bins):
            inside = np.argsort(offsets[bins == b])
            ends = lengths[bins == b][inside].cumsum()
            assert ends[-1] <= capacity and (offsets[bins == b][inside] == [0, *ends[:-1]]).all()


def test_exchanges_find_any_pair_and_raise_squared_fill():
    bins = _Bins(np.array([]), 20)
    bins.items, bins.fills = [[7, 6, 2, 4], [6, 5]], np.array([19, 11])  # 6 for 2 and 3 would not fit, 5 for 4 does
    bins.sums = np.concatenate([bins._sums(0), bins._sums(1), [np.iinfo(np.int64).max]])
    target, given, taken = bins._step(1)
    assert (target, given - sum(taken)) == (0, 1)
    bins.items[0] = [8, 1, 7, 3]  # only a pair that does not stand together, 1 and 3, makes room for 5
    bins.items[1], bins.fills = [5], np.array([19, 5])
    bins.sums = np.concatenate([bins._sums(0), bins._sums(1), [np.iinfo(np.int64).max]])
    assert bins._step(1) == (0, 5, [1, 3])


def test_shards_have_equal_bytes_and_whole_groups(spark, docs):
    frame = spark.createDataFrame(docs, DOCS).withColumn("slot", F.lit("an older column"))
    out = shard_by_bytes(frame.where("doc_id != 302"), shards=4).collect()
    size, slots, shards_of = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shards_of[r["text"]].add(r["shard"])
    assert len(out) == len(docs) - 1 and set(size) == {0, 1, 2, 3}
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in out)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in shards_of.values()) <= 3


def test_one_hot_text_is_cut_by_key(spark):
    rows = [(i, "the same text", "a") for i in range(1000)]
    out = shard_by_bytes(spark.createDataFrame(rows, DOCS), shards=4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in out) == [250] * 4
    assert shard_by_bytes(spark.createDataFrame([], DOCS)).count() == 0


def test_no_task_sorts_more_than_a_run(spark, docs):
    frame = spark.createDataFrame(docs, DOCS).where("doc_id != 302")
    out = shard_by_bytes(frame, shards=2, run_bytes=2000)
    tasks = out.groupBy(F.spark_partition_id()).agg(F.sum("size").alias("size")).collect()
    assert len(tasks) > 20 and max(r["size"] for r in tasks) <= 2 * 2000
    slots = defaultdict(list)
    for r in out.collect():
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 2 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_targets_share_the_excess_by_weight():
    assert source_targets([100, 100, 100], (5, 2, 1), 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_targets([0, 10], (5, 2, 1), 1.5, 2) == pytest.approx([0, 15])
    assert source_targets([], (1,), 1.5, 2) == []


def test_splitting_tree_keeps_quotas():
    quotas = np.array([5, 0, 70, 12])
    dealt = np.array(_split(quotas, 7, np.random.default_rng(1)))
    assert (dealt.sum(0) == quotas).all() and dealt.min() >= 0
    assert dealt.sum(1).max() - dealt.sum(1).min() <= 2


def test_mix_meets_targets(spark, docs):
    frame = spark.createDataFrame(docs, DOCS)
    out = mix_sources(frame, shards=4)
    rows = out.collect()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(rows) == len(docs)
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    again = {(r["doc_id"], r["taken"]) for r in mix_sources(frame.repartition(5), shards=4).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in rows}
    used = mixed_documents(out)
    assert used.count() == sum(len(r["draws"]) for r in rows) and used.select("shard").distinct().count() == 4
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0
