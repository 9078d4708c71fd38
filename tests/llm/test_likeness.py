"""Search, fingerprints and near-duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiolake.llm import near_duplicates as nd
from cardiolake.llm.fingerprints import compare_with_edits
from cardiolake.llm.vector_search import integer_vectors, top_k

DOCS = "doc_id bigint, text string"


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(0, 0.2, (400, 8)), 1)  # coarse values give many ties
    vectors[300:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [float("nan")] * 8), (1020, [0.1, None] * 4), (1030, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit("an older column"))
    out = top_k(integer_vectors(frame, "embedding"), F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    ids = np.arange(len(whole))
    want = []
    for q in range(0, len(whole), 10):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        want += [(q, rank, i, score[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, out)) == want


def test_search_with_few_rows(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (0, [1, 2]), (7, [3]), (9, [])], "vec_id bigint, embedding array<bigint>")
    out = top_k(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in out] == [(0, 1, 7, 3), (0, 2, 9, 0)]
    assert top_k(frame.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]

    def near(text: str, edits: int) -> str:
        parts = text.split()
        for _ in range(edits):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        return " ".join(parts)

    rows = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(150)]
    rows += [near(rng.choice(rows), rng.randint(0, 4)) for _ in range(100)]
    base = " ".join(rng.choices(words, k=200))
    rows += [near(base, rng.randint(0, 6)) for _ in range(120)] + [base] * 60
    return [*enumerate(rows), (900, None), (901, ""), (902, " \n"), (903, "short"), (904, "short")]


def groups_by_brute_force(texts: list, n: int = 5, threshold: float = 0.8) -> dict:
    sets = [frozenset(nd.ngram_set(t, n).tolist()) for _, t in texts]
    links, group = dict.fromkeys((i for i, _ in texts), 0), {i: i for i, _ in texts}
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] | sets[b])
            if (texts[a][1] or "") == (texts[b][1] or "") or both and len(sets[a] & sets[b]) >= threshold * both:
                i, j = texts[a][0], texts[b][0]
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (group[i], links[i]) for i in links}


def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch):
    frame = spark.createDataFrame(texts, DOCS).withColumn("links", F.lit("an older column"))
    want = groups_by_brute_force(texts)
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in nd.near_duplicates(frame).collect()} == want
    # small limits: buckets split again, and groups are compared in blocks
    monkeypatch.setattr(nd, "BUCKET", 40)
    monkeypatch.setattr(nd, "BLOCK", 4000)
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in nd.near_duplicates(frame).collect()} == want


def test_pairs_at_the_threshold_meet_however_often_buckets_are_split(spark, monkeypatch):
    rng, pairs = np.random.default_rng(8), 4000
    one = rng.integers(0, 1 << 32, (pairs, nd.SKETCH), np.uint64)
    other = np.where(rng.random(one.shape) < 0.8, one, rng.integers(0, 1 << 32, one.shape, np.uint64))
    rows = [(i, tokens.astype("<u4").tobytes()) for i, tokens in enumerate(np.concatenate([one, other]))]
    monkeypatch.setattr(nd, "BUCKET", 1)  # every bucket counts as large
    edges = nd._candidates(spark.createDataFrame(rows, "text bigint, sketch binary"), 0.8, 0.999).collect()
    assert len({(r["a"], r["b"]) for r in edges if r["a"] == r["b"] + pairs}) >= 0.998 * pairs


def test_one_document_of_each_group_stays(spark, texts):
    frame = spark.createDataFrame([*texts, texts[3], texts[3]], DOCS)
    kept = [r["doc_id"] for r in nd.one_of_each_group(frame).collect()]
    assert sorted(kept) == sorted({g for g, _ in groups_by_brute_force(texts).values()})
    assert nd.one_of_each_group(frame.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(spark, texts):
    out = {r["doc_id"]: r for r in compare_with_edits(spark.createDataFrame(texts, DOCS)).collect()}
    order = sorted(((i, t or "") for i, t in texts), reverse=True)
    same: dict[str, str] = {}
    for at, (i, text) in enumerate(order):
        third = len(text) // 3
        edited = text[:len(text) - third] + order[(at + 1) % len(order)][1][:third]
        assert out[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert out[i]["n_chars"] == len(text)
        assert same.setdefault(text, out[i]["fingerprint"]) == out[i]["fingerprint"]
        assert 0 <= out[i]["near_edited"] <= 1 and 0 <= out[i]["near_next"] <= 1
    long = [out[i] for i, t in texts[:150] if len(t.split()) > 40]
    assert sum(r["near_edited"] for r in long) > 3 * sum(r["near_next"] for r in long)
    assert compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0
    alone = compare_with_edits(spark.createDataFrame([(1, "abcdef")], DOCS)).first()
    assert alone["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest() and alone["near_next"] == 1
