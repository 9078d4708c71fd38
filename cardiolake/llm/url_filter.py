"""URL filtering: host and path rules, and a character model for URLs that no rule fits.

The model compares two smoothed Markov models of variable order, one of
accepted and one of rejected URLs. A character depends on the few before it;
longer words are known as a whole and fall back to their characters where they
are rare. Their counts are a table of their own, which grows with the URLs. A
URL's mean log-likelihood ratio per character, against a cut calibrated on URLs
kept from the counts, gives the verdict.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.llm.common import store, uniform, with_parts

#: Characters the models tell apart: all digits are one, all that are not listed another.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_?=&%#:~+"
SYMBOLS = len(ALPHABET) + 1
#: A character depends on up to so many before it. The tables then have at most SYMBOLS ** (ORDER + 1) counts.
ORDER = 3
#: Words that no context of that length holds.
WORD = "[a-z]{%d,}" % (ORDER + 2)
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and how the path has to start."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


@dataclass(frozen=True)
class ClassModel:
    """What URLs of one verdict look like: log-chances of characters for every context length, and how many words they have."""

    characters: tuple[np.ndarray, ...]
    words: int
    kinds: int

    def by_character(self, grams: Sequence[np.ndarray]) -> np.ndarray:
        starts = [self.characters[n][grams[n][0]] for n in range(min(ORDER, len(grams[0])))]
        return np.concatenate((starts, self.characters[ORDER][grams[ORDER]]))

    def gain(self, spelt: float, times: int) -> float:
        """What a word seen so many times adds to its log-chance when spelt out (Witten-Bell)."""
        kinds = max(1, self.kinds)
        known = log(times + kinds * exp(spelt)) - spelt if times else log(kinds)
        return known - log(self.words + kinds)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty for null and for text without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, or null: the rule's host is the host or a parent of it, and the path starts so."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.pattern)).otherwise(found)
    return found


_TABLE = np.full(0x110000, SYMBOLS - 1, np.int64)
_TABLE[[ord(c) for c in ALPHABET]] = np.arange(SYMBOLS - 1)
_TABLE[[ord(c) for c in "123456789"]] = ALPHABET.index("0")


def _grams(url: str) -> Iterator[np.ndarray]:
    """For every context length, the number of each character with its context (which the URL's start cuts short)."""
    symbols = _TABLE[np.frombuffer(url.lower().encode("utf-32-le", "replace"), np.uint32)]
    gram = symbols
    yield gram
    for _ in range(ORDER):
        gram = gram[:-1] * SYMBOLS + symbols[len(symbols) - len(gram) + 1:]
        yield gram


def _counts(urls: DataFrame, url: str) -> list[np.ndarray]:
    """Counts of all n-grams, summed over all URLs on the executors."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [Counter() for _ in range(ORDER + 1)]
        for batch in batches:
            grams = [list(_grams(u)) for u in batch["url"]]
            for n in range(ORDER + 1):
                of, times = np.unique(np.concatenate([g[n] for g in grams] or [np.empty(0, np.int64)]), return_counts=True)
                sums[n].update(dict(zip(of.tolist(), times.tolist(), strict=True)))
        for n, counted in enumerate(sums):
            yield pd.DataFrame({"n": n, "gram": list(counted), "times": list(counted.values())}).astype("int64")

    tables = [np.zeros(SYMBOLS ** (n + 1)) for n in range(ORDER + 1)]
    rows = (urls.select(F.col(url).alias("url")).mapInPandas(count, "n bigint, gram bigint, times bigint")
            .groupBy("n", "gram").agg(F.sum("times").alias("times")).toPandas())
    for n, part in rows.groupby("n"):
        tables[n][part["gram"].to_numpy()] = part["times"].to_numpy()
    return tables


def _log_chances(tables: list[np.ndarray]) -> list[np.ndarray]:
    """Log-probability of a character after each context, smoothed with that after the next shorter one (Witten-Bell)."""
    chance = (tables[0] + 1) / (tables[0].sum() + SYMBOLS)
    out = [chance]
    for table in tables[1:]:
        by_context = table.reshape(-1, SYMBOLS)
        seen, kinds = by_context.sum(1, keepdims=True), (by_context > 0).sum(1, keepdims=True)
        shorter = np.tile(chance.reshape(-1, SYMBOLS), (SYMBOLS, 1)) if len(out) > 1 else chance[None, :]
        kinds = np.maximum(kinds, 1)
        chance = ((by_context + kinds * shorter) / (seen + kinds)).ravel()
        out.append(chance)
    return [np.log(c) for c in out]


def url_ratio(url: str, accepted: ClassModel, rejected: ClassModel, seen: dict[str, tuple[int, int]]) -> float:
    """Mean log-likelihood ratio per character; the higher, the more the URL looks accepted. An empty URL has 0.

    `seen` tells how often accepted and rejected URLs have the words of this one.
    """
    if not url:
        return 0.0
    grams = list(_grams(url))
    a, r = accepted.by_character(grams), rejected.by_character(grams)
    total = a.sum() - r.sum()
    for word in re.finditer(WORD, url.lower()):
        at, times = slice(*word.span()), seen.get(word[0], (0, 0))
        total += accepted.gain(a[at].sum(), times[0]) - rejected.gain(r[at].sum(), times[1])
    return float(total / len(url))


def _words(url: Column) -> Column:
    return F.regexp_extract_all(F.lower(url), F.lit(WORD), F.lit(0))


def _add_ratio(urls: DataFrame, accepted: ClassModel, rejected: ClassModel, words: DataFrame) -> DataFrame:
    """Add `ratio` to distinct URLs; the counts of their words are joined to them."""
    @F.pandas_udf("double")
    def ratio(url: pd.Series, word: pd.Series, allowed: pd.Series, blocked: pd.Series) -> pd.Series:
        def seen(w, a, b):
            return {} if w is None else dict(zip(w, zip(a, b, strict=True), strict=True))

        return pd.Series([url_ratio(u, accepted, rejected, seen(*known))
                          for u, *known in zip(url, word, allowed, blocked, strict=True)], dtype="float64")

    known = (urls.select("url", F.explode(F.array_distinct(_words(F.col("url")))).alias("word")).join(words, "word")
             .groupBy("url").agg(F.collect_list(F.struct("word", ALLOW, BLOCK)).alias("known")))
    columns = ["url", "known.word", f"known.{ALLOW}", f"known.{BLOCK}"]
    return urls.join(known, "url", "left").withColumn("ratio", ratio.asNondeterministic()(*columns)).drop("known")


def score_urls(judged: DataFrame) -> tuple[DataFrame, float]:
    """The `ratio` of every distinct `url`, and the cut from which on it looks accepted.

    Learns from all URLs with a `verdict` but a fifth of them, which sets the cut
    where both kinds err equally often. Null URLs are left out. Where one kind
    is missing, every URL gets the verdict of the other, and `allow` without any.
    """
    rows = judged.where(F.col("url").isNotNull()).withColumn("kept", uniform("url", 5) < 0.2)
    taught = rows.where(F.col("verdict").isNotNull() & ~F.col("kept"))
    counted = [_counts(taught.where(F.col("verdict") == v), "url") for v in (ALLOW, BLOCK)]
    urls = rows.select("url", "verdict", "kept").distinct()
    if not all(c[0].any() for c in counted):
        return urls.select("url", F.lit(0.0).alias("ratio")), 1.0 if counted[1][0].any() else -1.0
    words = store(taught.select("verdict", F.explode(_words(F.col("url"))).alias("word")).groupBy("word")
                  .agg(*[F.count_if(F.col("verdict") == v).alias(v) for v in (ALLOW, BLOCK)]), "url-words")
    models = []
    for verdict, tables in zip((ALLOW, BLOCK), counted, strict=True):
        total = words.agg(F.coalesce(F.sum(verdict), F.lit(0)), F.count_if(F.col(verdict) > 0)).first()
        models.append(ClassModel(tuple(_log_chances(tables)), *total))
    scored = store(_add_ratio(urls, *models, words), "url-ratios")
    steps = [i / 50 for i in range(51)]
    kept = scored.where(F.col("kept") & F.col("verdict").isNotNull())
    at = {r[0]: r[1] for r in kept.groupBy("verdict").agg(F.percentile_approx("ratio", steps, 1000)).collect()}
    if set(at) != {ALLOW, BLOCK}:
        return scored.select("url", "ratio"), 0.0
    # the share of rejected URLs above the cut equals the share of accepted ones below it
    crossing = min(range(51), key=lambda i: abs(at[ALLOW][i] - at[BLOCK][50 - i]))
    return scored.select("url", "ratio"), (at[ALLOW][crossing] + at[BLOCK][50 - crossing]) / 2


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule`, `ratio` and `verdict` (allow or block) to every row.

    A rule's verdict holds for the URLs it fits, the longest rule first; they
    also are the examples that the character model learns from, and the model
    judges all others, including null and empty ones. Columns of the same names
    are replaced.
    """
    host, path = url_parts(F.col(url))
    parted = with_parts(pages, F.struct(host.alias("host"), path.alias("path")), ["host", "path"])
    ruled = parted.withColumn("rule", match_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule in rules:
        verdict = F.when(F.col("rule") == rule.pattern, F.lit(rule.verdict)).otherwise(verdict)
    ruled = ruled.withColumn("verdict", verdict)
    ratios, cut = score_urls(ruled.select(F.col(url).alias("url"), "verdict"))
    ratios = ratios.select(F.col("url").alias("__url"), F.col("ratio").alias("__ratio"))
    likely = F.when(F.col("ratio") >= cut, ALLOW).otherwise(BLOCK)
    return (ruled.join(ratios, F.col(url) == F.col("__url"), "left")
            .withColumn("ratio", F.coalesce("__ratio", F.lit(0.0))).drop("__url", "__ratio")
            .withColumn("verdict", F.coalesce("verdict", likely)))
