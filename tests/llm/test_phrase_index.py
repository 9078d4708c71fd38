"""Benchmark passages found through the index, against a search of every text."""

from __future__ import annotations

import random
import re

import pytest

from cardiolake.llm.phrase_index import (build_index, count_postings, find_benchmark, item_words, phrase_matches,
                                         proximity_matches)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, doc int, term int, place string, item string"
ITEMS = "item_id int, text string, word string, entry int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items, length):
    """Hit places and items of one text, by trying every window at every place."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        listed = words(passage)
        size = min(length, len(listed))
        for start in range(len(listed) - size + 1 if listed else 0):
            for place in range(len(own) - size + 1):
                if own[place:place + size] == listed[start:start + size]:
                    hit.update(range(place, place + size))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts of few words, so that windows also meet by chance and overlap."""
    rng = random.Random(3)
    vocabulary = ["The", "fox", "É", "é", "naïve", "42", "of", "of", "of", "ΣΑΣ", "end"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", ".\n", "-"]) for _ in range(n))

    items = [(i, text(rng.randint(4, 9))) for i in range(12)] + [(12, "of"), (13, ""), (14, None), (None, text(6)), (3, text(6))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (None, items[0][1]), (None, "x " + items[1][1] * 3), docs[0], docs[0],
             (103, "of " * 5000)]
    return docs, items


@pytest.mark.parametrize("length", [3, 5])
def test_equals_search_of_every_text(spark, tables, length):
    docs, items = tables
    # the further columns are named like the operator's own
    out = find_benchmark(spark.createDataFrame([(*d, 1, 2, "p", "i") for d in docs], DOCS),
                         spark.createDataFrame([(*i, "w", 1) for i in items], ITEMS), length)
    found = sorted((r["doc_id"] or -1, r["n_words"], r["n_hit"], r["items"]) for r in out.collect())
    assert found == sorted((key or -1, *searched(text, items, length)) for key, text in docs)
    assert any(0 < r[2] < r[1] for r in found)


def test_reworded_passages_are_near(spark):
    items = spark.createDataFrame([(1, "rare words stand here among all the others")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "here stand, among others, words so rare"), (2, "rare " + "the " * 50 + "words stand here among others"),
                                  (3, "the others")], "doc_id int, text string")
    tests = item_words(items)
    index = build_index(docs, tests.select("word", "term"))
    tests = count_postings(index, tests)
    assert phrase_matches(index, tests, 5).count() == 0
    keys = index.where("term = 0").select("doc", "key")

    def near(rarest, within):
        return {r["key"] for r in proximity_matches(index, tests, rarest, within).join(keys, "doc").collect()}

    assert near(9, 100) == set()  # no document has `all`
    assert near(2, 2) == set()
    tests = tests.where("postings > 0")
    assert near(6, 7) == {1} and near(6, 100) == {1, 2}


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert find_benchmark(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in find_benchmark(docs, items.limit(0)).collect()] == [(1, 2, 0, [], [])]
    assert [tuple(r) for r in find_benchmark(docs, items).collect()] == [(1, 2, 2, ["1"], ["1"])]
