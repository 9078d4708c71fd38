"""Language, toxicity and URL filters on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardiolake.llm.language import identify_language, learn_profiles
from cardiolake.llm.toxicity import learn_toxicity, score_toxicity
from cardiolake.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

SYLLABLES = {"north": ["ka", "ik", "tuk", "aq"], "south": ["lo", "ara", "mi", "eo"]}
DOCS = "doc_id bigint, text string, lang string"


def words(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(["north", "south"] * 60)]
    odd = [(900, None, "north"), (901, "", None), (902, "12 %% 34", "south"), (903, words(rng, "north", 20_000), None)]
    docs = spark.createDataFrame(rows + odd, DOCS).withColumn("score", F.lit("an older column"))
    profiles = learn_profiles(docs.where("doc_id < 80"))
    out = {r["doc_id"]: r for r in identify_language(docs, profiles).collect()}
    assert len(out) == len(rows) + len(odd)
    assert all(out[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [out[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "north"]
    assert all(0 <= r["score"] <= 1 for r in out.values())


def test_scripts_beyond_the_commonest_letters_stay_apart(spark):
    rng = random.Random(4)
    # made up for the test: pairs of languages share a script of rare letters and differ in its half they prefer
    starts = {"common": 0x61, "armenian": 0x561, "georgian": 0x10D0, "ethiopic": 0x1210, "cherokee": 0xAB70, "hangul": 0xAC00}
    halves = {f"{name} {half}": [chr(start + 10 * half + i) for i in range(10)] for name, start in starts.items() for half in (0, 1)}

    def text(name: str, n: int) -> str:
        return " ".join("".join(rng.choices(halves[name], k=4)) for _ in range(n))

    learnt = [(i, text(name, 300 if name.startswith("common") else 30), name) for i, name in enumerate([*halves] * 8)]
    asked = [(1000 + i, text(name, 20), name) for i, name in enumerate(halves)]
    profiles = learn_profiles(spark.createDataFrame(learnt, DOCS))
    out = identify_language(spark.createDataFrame(asked, DOCS), profiles).collect()
    assert [r["lang_pred"] for r in out] == [r["lang"] for r in out]


def test_language_distance_equals_brute_force(spark):
    rng = random.Random(5)
    docs = [(i, words(rng, lang, 40).replace("k", "\U00010400"), lang) for i, lang in enumerate(["north", "south"] * 10)]

    def ranking(text: str) -> list[str]:
        padded = " " + text.lower() + " "
        grams = Counter(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) + 1 - n))
        del grams[" "]
        return sorted(grams, key=lambda g: (-grams[g], len(g), [0 if c == " " else ord(c) for c in g]))

    length, profiles = 60, {}
    for lang in SYLLABLES:
        weights = Counter()
        for _, text, _ in (d for d in docs if d[2] == lang):
            weights.update({g: 10 ** 9 // (10 + i) for i, g in enumerate(ranking(text))})
        first = sorted(weights, key=lambda g: (-weights[g], len(g), [0 if c == " " else ord(c) for c in g]))[:length]
        profiles[lang] = {g: i for i, g in enumerate(first)}
    table = spark.createDataFrame(docs, DOCS)
    for r in identify_language(table, learn_profiles(table, length=length)).collect():
        own = ranking(r["text"])[:length]
        far = {lang: sum(abs(p[g] - i) if g in p else length for i, g in enumerate(own)) for lang, p in profiles.items()}
        nearest = min(far, key=far.get)
        assert (r["lang_pred"], r["score"]) == (nearest, pytest.approx(1 - far[nearest] / (len(own) * length)))


def test_no_labelled_text_leaves_all_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], DOCS)
    assert identify_language(docs, learn_profiles(docs)).first()["lang_pred"] == "und"
    assert identify_language(docs.limit(0), learn_profiles(docs.limit(0))).count() == 0


def test_toxicity_finds_unseen_misspellings(spark):
    rng = random.Random(2)
    insults = ["grobbelnase", "stinkmorchel", "dummbartel"]  # made up for the test

    def text(toxic: int) -> str:
        parts = words(rng, "south", 60).split()
        return " ".join([*parts, *(rng.choices(insults, k=3) if toxic else [])])

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = learn_toxicity(labelled.select("doc_id", "text"), labelled.where("doc_id < 450"))
    fresh = [(1000, words(rng, "south", 60) + " grobbbelnase stinkmorchell dummbarteln"), (1001, words(rng, "south", 60)),
             (1002, None), (1003, ""), (1004, "?!")]
    docs = labelled.where("doc_id >= 450").select("doc_id", "text").union(spark.createDataFrame(fresh, "doc_id bigint, text string"))
    out = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    held = [out[i]["predicted"] == toxic for i, _, toxic in rows if i >= 450]
    assert sum(held) >= 0.97 * len(held)
    assert (out[1000]["predicted"], out[1001]["predicted"]) == (1, 0)
    assert out[1002]["score"] == out[1003]["score"] == out[1004]["score"]


def test_toxicity_with_one_label_or_none(spark):
    clean = spark.createDataFrame([(1, "a b", 0), (2, None, 1), (3, "c", None)], "doc_id bigint, text string, toxic int")
    for rows in (clean, clean.limit(0)):
        assert {r["predicted"] for r in score_toxicity(clean, learn_toxicity(clean, rows)).collect()} == {0}


RULES = [Rule(ALLOW, "org/"), Rule(BLOCK, "good.org/bad/"), Rule(BLOCK, "com/")]


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("https://A.Good.org/bad/x?q=/y#z", "a.good.org", "/bad/x", "good.org/bad/"),
    ("http://good.org/ok", "good.org", "/ok", "org/"),
    ("http://good.org", "good.org", "", None),
    ("http://notgood.organic/x", "notgood.organic", "/x", None),
    ("no scheme.org/x", "", "", None),
    (None, "", "", None),
    ("x://h.com/a://b", "h.com", "/a://b", "com/"),
])
def test_url_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url)], "page_id bigint, url string")
    r = judge_urls(pages, RULES).first()
    assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
    assert r["verdict"] in (ALLOW, BLOCK)


def test_url_model_learns_from_the_ruled(spark):
    rng = random.Random(3)
    urls = [f"http://w{rng.randint(0, 99)}.org/story/{words(rng, 'south', 1)}" for _ in range(200)]
    urls += [f"http://w{rng.randint(0, 99)}.com/win/{words(rng, 'north', 1)}" for _ in range(200)]
    asked = ["http://w1.net/story/" + words(rng, "south", 2).replace(" ", "-"), "http://w2.net/win/" + words(rng, "north", 1)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + asked)], "page_id bigint, url string")
    out = {r["page_id"]: r["verdict"] for r in judge_urls(pages, RULES).collect()}
    assert (out[400], out[401]) == (ALLOW, BLOCK)


def test_url_model_knows_whole_words(spark):
    rng = random.Random(6)
    # made up for the test: both kinds of words have the same stretches of four letters and differ only as a whole
    halves = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(12)]
    good = [a + "zzzz" + b for a, b in zip(halves, halves[1:] + halves[:1], strict=True)]
    bad = [a + "zzzz" + b for a, b in zip(halves, halves[5:] + halves[:5], strict=True)]
    urls = [f"http://h.{end}/{rng.choice(of)}/{rng.choice(of)}" for end, of in [("org", good), ("com", bad)] * 400]
    asked = [f"http://h.net/{w}/{w}" for w in good + bad]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + asked + urls[:3] + [None, ""])], "page_id bigint, url string")
    out = {r["page_id"]: r for r in judge_urls(pages.withColumn("ratio", F.lit("an older column")), RULES).collect()}
    assert len(out) == len(urls) + len(asked) + 5
    ratios = [out[len(urls) + i]["ratio"] for i in range(len(asked))]
    assert min(ratios[:len(good)]) > max(ratios[len(good):])
