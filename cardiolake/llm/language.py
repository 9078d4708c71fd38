"""Language identification by rank-order profiles of character n-grams.

Every language is described by its most frequent n-grams (one to three
characters) in order of frequency. A text gets such a ranking too, and goes to
the language whose ranking is nearest: for each n-gram of the text, the number
of places between its two ranks, or the profile's length where the language
lacks it (the out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm.common import sample_per_label, with_parts

UNDETERMINED = "und"
#: N-grams are numbers to the base of all code points, so letters of every script stay apart. 0 is anything but a letter.
_POINTS = 0x110000
_BIGRAMS, _TRIGRAMS = _POINTS, _POINTS + _POINTS ** 2
#: What the first n-gram of a text's ranking weighs in its language's profile, times ten. Integers add up alike in any order.
_WEIGHT = 10 ** 9


@dataclass(frozen=True)
class Profiles:
    """Languages and each one's n-grams from the most frequent one on."""

    languages: tuple[str, ...]
    ranked: tuple[np.ndarray, ...]
    length: int


@cache
def _letters() -> np.ndarray:
    """Every letter's own code point, and 0 for all other code points."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(_POINTS)), np.int64, _POINTS)


def _ranking(text: str, length: int | None = None) -> np.ndarray:
    """The text's n-grams by falling frequency (ties by number); empty without letters."""
    symbols = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    gap = symbols == 0
    if gap.all():
        return np.empty(0, np.int64)
    keep = ~gap
    keep[1:] |= ~gap[:-1]  # runs of other characters count as one gap
    s = np.concatenate(([0], symbols[keep], [0]))
    two = s[:-1] * _POINTS + s[1:]
    grams = np.concatenate((s[s > 0], two + _BIGRAMS, two[:-1] * _POINTS + s[2:] + _TRIGRAMS))
    grams.sort()
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    times = np.diff(np.append(first, len(grams)))
    return grams[first[np.argsort(-times, kind="stable")[:length]]]


def _weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the n-grams of each text weigh: by rank, so that no long text dominates its language."""
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"], strict=True):
            grams = _ranking(text)
            yield pd.DataFrame({"label": label, "gram": grams, "weight": _WEIGHT // (10 + np.arange(len(grams)))})


def learn_profiles(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                   per_language: int = 1000, length: int = 400) -> Profiles:
    """Profiles from about `per_language` texts of each label (the bound of the training sample).

    N-grams are counted where the texts are; only the profiles reach the
    driver. Rows without a text or label teach nothing. Without any labelled
    text there is no language to choose from, and every text is undetermined.
    """
    sample = (sample_per_label(labelled.where(F.col(text).isNotNull()), label, key, per_language)
              .select(F.col(label).cast("string").alias("label"), F.col(text).alias("text")))
    weights = (sample.mapInPandas(_weights, "label string, gram bigint, weight bigint")
               .groupBy("label", "gram").agg(F.sum("weight").alias("weight")))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("weight"), "gram"))
    rows = weights.withColumn("place", place).where(F.col("place") <= length).toPandas()
    ranked = {name: part.sort_values("place")["gram"].to_numpy() for name, part in rows.groupby("label")}
    return Profiles(tuple(sorted(ranked)), tuple(ranked[n] for n in sorted(ranked)), length)


@dataclass(frozen=True)
class Places:
    """The n-grams of all profiles in order, and their rank in each language.

    Where a language lacks an n-gram, its rank is twice the profiles' length: at
    least a whole length from every rank that a text can give it. The last
    column is for n-grams that no profile has.
    """

    grams: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, profiles: Profiles) -> Places:
        grams = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.ranked]))
        ranks = np.full((len(profiles.languages), len(grams) + 1), 2 * profiles.length, np.int32)
        for row, ranked in zip(ranks, profiles.ranked, strict=True):
            row[np.searchsorted(grams, ranked)] = np.arange(len(ranked))
        return cls(grams, ranks)

    def find(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.grams, grams)
        return self.ranks[:, np.where(np.append(self.grams, -1)[at] == grams, at, len(self.grams))]


def nearest_language(text: str | None, profiles: Profiles, places: Places) -> tuple[str, float]:
    """The language and its likeness: 1 for the same ranking, 0 where no n-gram is known."""
    grams = _ranking(text, profiles.length) if text and profiles.languages else ()
    if not len(grams):
        return UNDETERMINED, 0.0
    own = np.arange(len(grams), dtype=np.int32)
    distance = np.minimum(np.abs(places.find(grams) - own), profiles.length).sum(1)
    best = int(distance.argmin())
    return profiles.languages[best], max(0.0, 1.0 - float(distance[best]) / (len(grams) * profiles.length))


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to every row, from its whole text.

    A null text and a text without any letter are `und` with score 0. Equal
    texts get equal results; ties go to the first language by name. Columns of
    the same names are replaced, all others are kept.
    """
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places = Places.of(profiles)
        for batch in batches:
            yield pd.DataFrame([nearest_language(t, profiles, places) for t in batch], columns=["lang_pred", "score"])

    # not deterministic in name only: the planner then never evaluates it twice for one row
    udf = F.pandas_udf(identify, "lang_pred string, score double").asNondeterministic()
    return with_parts(docs, udf(F.col(text)), ["lang_pred", "score"])
