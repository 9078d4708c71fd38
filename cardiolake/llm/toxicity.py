"""Toxicity scores from averaged subword embeddings.

A word is the mean of the vectors of its character n-grams, a text the mean of
its words, and a softmax over that mean tells the chance that the text is
toxic. Vectors and softmax are trained together in numpy. A misspelling that
training never saw shares most n-grams with the word it comes from, so it
scores like that word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.llm.common import sample_per_label, with_parts

WORD = re.compile(r"[^\W\d_]+")
SIZES = (3, 4, 5)
BUCKETS = 1 << 18
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram bucket adds to the log-odds, and their offset."""

    weights: np.ndarray
    offset: float


def _subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of every word (marked at both ends), and the number of the word it is from."""
    points = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))  # characters up to the word's end
    owner = np.repeat(np.arange(len(words)), lengths)
    buckets, owners = [], []
    mixed = np.zeros(len(points), np.uint64)
    for n in range(1, max(SIZES) + 1):
        mixed = mixed[:len(points) - n + 1] ^ points[n - 1:]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        if n in SIZES:
            whole = left[:len(mixed)] >= n
            buckets.append((mixed[whole] >> np.uint64(7) & np.uint64(BUCKETS - 1)).astype(np.int64))
            owners.append(owner[:len(mixed)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class _Averages:
    """A sparse matrix, given by its entries, whose rows average the rows of another one."""

    rows: np.ndarray
    columns: np.ndarray
    shares: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.rows, self.shares * v[self.columns], self.shape[0]) for v in x.T], 1)

    def back(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.columns, self.shares * v[self.rows], self.shape[1]) for v in x.T], 1)


def train(texts: list[str], toxic: np.ndarray, importance: np.ndarray, dimensions: int = 3, steps: int = 100,
          rate: float = 100.0, sparsity: float = 3e-6, least: int = 5, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax together (full batches, Adam) on texts with 0/1 labels.

    Only words of at least `least` texts teach, and a penalty on the length of
    the vectors (`sparsity`) leaves those at zero that tell nothing. A fifth of
    the texts is kept from training to set the offset: a score of 0.5 is the
    cut that gets most of the corpus right, where a text counts for as many
    rows as its `importance` says.
    """
    every: dict[str, int] = {}
    bags = []
    for text in texts:
        found = WORD.findall(text.lower())
        bags.append(np.unique(np.fromiter((every.setdefault(w, len(every)) for w in found), np.int64), return_counts=True))
    rows = np.repeat(np.arange(len(bags)), [len(w) for w, _ in bags])
    columns, times = (np.concatenate(x) if bags else np.empty(0, np.int64) for x in (zip(*bags, strict=True) if bags else ((), ())))
    common = np.bincount(columns, minlength=len(every)) >= least
    number = [w for w, keep in zip(every, common.tolist(), strict=True) if keep]
    every.clear()
    held = np.arange(len(texts)) % 5 == 4
    if not number or any(len(np.unique(toxic[part])) < 2 for part in (held, ~held)):
        share = float(np.average(toxic, weights=importance)) if len(toxic) else 0.0
        share = min(max(share, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    shares = times / np.bincount(rows, times)[rows]
    known = common[columns]
    docs = _Averages(rows[known], np.cumsum(common)[columns[known]] - 1, shares[known], (len(texts), len(number)))
    grams, owners = _subwords(number)
    words = _Averages(owners, grams, 1 / np.bincount(owners)[owners], (len(number), BUCKETS))

    vectors = np.zeros((BUCKETS, dimensions))
    softmax = np.random.default_rng(seed).normal(0, 0.05, (dimensions, 2)) + [-0.5, 0.5] / np.sqrt(dimensions)
    bias = np.zeros(2)
    weight = ~held / np.bincount(toxic[~held])[toxic] / 2  # both classes count the same
    mean, square = np.zeros_like(vectors), np.zeros((BUCKETS, 1))
    for step in range(1, steps + 1):
        pooled = docs @ (words @ vectors)
        logits = pooled @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - np.eye(2)[toxic]) * weight[:, None]
        slope = words.back(docs.back(error @ softmax.T))
        softmax -= 0.001 * np.sign(pooled.T @ error)
        bias -= 0.1 * error.sum(0)
        mean += 0.1 * (slope - mean)
        square += 0.01 * ((slope * slope).sum(1, keepdims=True) - square)
        pace = rate / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        vectors -= pace * mean / (1 - 0.9 ** step)
        size = np.sqrt((vectors * vectors).sum(1, keepdims=True)) + 1e-12
        vectors *= np.maximum(0, 1 - pace * sparsity / size)
    weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    odds = (docs @ (words @ weights[:, None]))[held, 0]
    order = np.argsort(odds, kind="stable")
    rows_ = np.where(toxic[held] == 1, -1, 1) * importance[held]
    best = int(np.cumsum(rows_[order])[:-1].argmax())
    return ToxicityModel(weights, -float(odds[order[best]] + odds[order[best + 1]]) / 2)


class _WordScores(dict):
    def learn(self, words: set[str], weights: np.ndarray) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        if new := sorted(w for w in words if w not in self):
            grams, owners = _subwords(new)
            self.update(zip(new, (np.bincount(owners, weights[grams]) / np.bincount(owners)).tolist(), strict=True))


def toxic_chance(text: str | None, model: ToxicityModel, known: _WordScores) -> float:
    words = WORD.findall(text.lower()) if text else []
    odds = model.offset
    if words:
        known.learn(set(words), model.weights)
        odds += sum(map(known.__getitem__, words)) / len(words)
    return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                   per_label: int = 3000) -> ToxicityModel:
    """Train on the texts of about `per_label` labels of each kind, 0 and 1 (the bound of the training sample).

    Labels without a text and other labels teach nothing. With texts of one
    label only, every score is that label's share.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).cast("int").alias("__label"))
    totals = {r[0]: r[1] for r in usable.groupBy("__label").count().collect()}
    drawn = F.broadcast(sample_per_label(usable, "__label", key, per_label))  # its size is bounded
    rows = (docs.where(F.col(text).isNotNull()).join(drawn, key)
            .select(F.col(key).alias("key"), F.col("__label").alias("label"), F.col(text).alias("text"))
            .toPandas().sort_values(["key", "text"]))
    toxic = rows["label"].to_numpy(np.int64)
    found = np.bincount(toxic, minlength=2)
    importance = np.array([totals.get(y, 0) / max(1, found[y]) for y in (0, 1)])[toxic]
    return train(rows["text"].tolist(), toxic, importance)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1, higher: likelier toxic) and `predicted` (1 from 0.5 on) from the whole text.

    A null text and a text without words get the score of the model's offset
    alone. Equal texts get equal scores. Columns of the same names are
    replaced, all others are kept.
    """
    def chances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordScores()
        for batch in batches:
            yield pd.Series([toxic_chance(t, model, known) for t in batch], dtype="float64")

    # not deterministic in name only: the planner then never evaluates it twice for one row
    udf = F.pandas_udf(chances, "double").asNondeterministic()
    scored = with_parts(docs, F.struct(udf(F.col(text)).alias("score")), ["score"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
