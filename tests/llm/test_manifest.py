"""The manifest's tree, checked against one that is built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardiolake.llm import manifest as M

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id bigint, lang string, text string, tree string, position int, digest string, root int"


def digest(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.fixture
def rows():
    plain = [(i, "de" if i % 3 else "en", f"naïve text {i}") for i in range(37)]
    odd = [(None, "de", "no key"), (None, None, None), (50, None, ""), (7, "en", "a second text of this key"), *plain[:2], plain[0],
           (99, "only one", "x" * 100_000)]
    return plain + odd


@pytest.mark.parametrize("levels", [2, 11])
def test_equals_a_tree_in_memory(spark, rows, levels):
    # the further columns are named like the operator's own
    docs = spark.createDataFrame([(*r, "t", 1, "d", 5) for r in rows], SCHEMA)
    out = M.manifest(docs, FIELDS, levels=levels).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    subroots = {}
    for lang, own in groups.items():
        leaves = [(r[0] is not None, r[0] or 0, digest(*r)) for r in own]
        subroots[lang] = top([leaf for *_, leaf in sorted(leaves)])
    root = top([subroots[lang] for lang in sorted(groups, key=lambda x: (x is not None, x or ""))])
    assert sorted(r["leaf"] for r in out) == sorted(digest(*r) for r in rows)
    assert {r["root"] for r in out} == {r["folded_root"] for r in out} == {root}
    assert {r["subroot"] for r in out} == set(subroots.values())
    assert all(M.fold(r["leaf"], r["proof"]) == root for r in out)
    assert out[0].asDict().keys() == {"doc_id", "leaf", "subroot", "root", "proof", "folded_root"}


def test_a_changed_row_leads_elsewhere(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    claimed = F.when(F.col("doc_id") == 5, M.row_digest(["doc_id", "lang", F.lit("tampered")]))
    wrong = M.manifest(docs, FIELDS, claimed=claimed).where("folded_root != root").collect()
    assert [r["doc_id"] for r in wrong] == [5]


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id bigint, lang string, text string")
    only = M.manifest(docs, FIELDS).first()
    assert only["leaf"] == only["subroot"] == only["root"] == digest(1, "en", "a") and only["proof"] == []
    assert M.manifest(docs.limit(0), FIELDS).count() == 0
