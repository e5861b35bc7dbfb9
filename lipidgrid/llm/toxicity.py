"""Toxicity categories, each predicted with the ones before it in mind.

A chain of linear models over the words, and beginnings of words, that a
document holds. Every model after the first also reads the probabilities of
the earlier categories. In training these come from models that have not
seen the document (out-of-fold), so that later models learn how far to
trust them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lipidgrid.llm.linear import sigmoid
from lipidgrid.llm.shared import bound_batches, labelled_sample, numbered, slices

WORD = re.compile(r"\w+")
#: Bound of the labelled texts that are gathered to fit the chain.
SAMPLE_PER_LABEL, SAMPLE_BYTES = 2_500, 16_384
#: Lengths of the word beginnings, and how many words and beginnings a model weighs.
STEMS, MAX_FEATURES = (4, 5, 6), 4_000
FOLDS, STEPS, RATE, PENALTY = 3, 150, 0.5, 1e-5
#: Offset of a model that gives every text a chance near 0.
NEVER = -35.0


@dataclass
class Features:
    """The known words of each text: flat feature numbers, and each one's text."""

    words: np.ndarray
    texts: np.ndarray
    n_texts: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, weights[self.words], self.n_texts)

    def of(self, chosen: np.ndarray) -> Features:
        """The texts where ``chosen`` holds."""
        place, keep = np.cumsum(chosen) - 1, chosen[self.texts]
        return Features(self.words[keep], place[self.texts[keep]], int(chosen.sum()))


def _forms(word: str) -> list[str]:
    """A word and its beginnings, which inflected forms share."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)]


def _words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words: the words of all pairs, and their texts."""
    found = [sorted(set(WORD.findall(t.lower()))) if isinstance(t, str) else [] for t in texts]
    words = np.empty(sum(map(len, found)), object)
    words[:] = [w for f in found for w in f]
    return words, np.repeat(np.arange(len(found)), [len(f) for f in found])


def features(texts: Sequence[str | None], known: dict[str, int]) -> Features:
    """The known words and beginnings that each text holds."""
    words, text = _words(texts)
    codes, distinct = numbered(words)
    own = [[known[f] for f in _forms(w) if f in known] for w in distinct]
    sizes = np.array([len(o) for o in own], np.int64)
    flat = np.fromiter((f for o in own for f in o), np.int64, sizes.sum())
    size, first = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
    at = flat[np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)]
    pairs = np.unique(np.repeat(text, size) * max(1, len(known)) + at)
    return Features(pairs % max(1, len(known)), pairs // max(1, len(known)), len(texts))


def telling_forms(texts: Sequence[str], labels: pd.DataFrame, least: int) -> dict[str, int]:
    """The words and beginnings whose share of texts differs most between a category and the rest."""
    seen = Counter(f for t in texts for f in {f for w in set(WORD.findall(t.lower())) for f in _forms(w)})
    known = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= least))}
    x, gap = features(texts, known), np.zeros(len(known))
    for category in labels.columns:
        y = labels[category].to_numpy(float)
        if 0 < y.sum() < len(y):
            inside, outside = (np.bincount(x.words, z[x.texts], len(known)) / z.sum() for z in (y, 1 - y))
            gap = np.maximum(gap, np.abs(inside - outside) / np.sqrt(inside + outside + 1 / len(y)))
    best = np.argsort(-gap, kind="stable")[:MAX_FEATURES]
    names = list(known)
    return {names[i]: k for k, i in enumerate(sorted(best))}


@dataclass
class Linear:
    """Weights of words, of earlier categories, and the offset."""

    words: np.ndarray
    earlier: np.ndarray
    offset: float

    def probabilities(self, x: Features, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(x.sums(self.words) + earlier @ self.earlier + self.offset)

    @classmethod
    def fit(cls, x: Features, earlier: np.ndarray, labels: np.ndarray, weights: np.ndarray, size: int) -> Linear:
        """Adaptive gradient steps over all rows."""
        weights = weights / weights.sum()
        model = cls(np.zeros(size), np.zeros(earlier.shape[1]), 0.0)
        squares = [np.full(size, 1e-10), np.full(earlier.shape[1], 1e-10), 1e-10]
        for _ in range(STEPS):
            error = weights * (model.probabilities(x, earlier) - labels)
            slopes = [np.bincount(x.words, error[x.texts], size) + PENALTY * model.words,
                      error @ earlier + PENALTY * model.earlier, error.sum()]
            squares = [s + g**2 for s, g in zip(squares, slopes)]
            steps = [RATE * g / np.sqrt(s) for s, g in zip(squares, slopes)]
            model = cls(model.words - steps[0], model.earlier - steps[1], model.offset - steps[2])
        return model


@dataclass
class ToxicityChain:
    """One linear model per category, in order."""

    categories: list[str]
    known: dict[str, int]
    models: list[Linear]

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: pd.DataFrame, weights: np.ndarray, least: int = 3
    ) -> ToxicityChain:
        """``labels`` has a 0/1 column per category; words of fewer than ``least`` texts are ignored."""
        texts = list(texts)
        known = telling_forms(texts, labels, least)
        x, fold = features(texts, known), np.arange(len(texts)) % FOLDS
        earlier, models = np.zeros((len(texts), 0)), []
        for category in labels.columns:
            y = labels[category].to_numpy(float)
            models.append(Linear.fit(x, earlier, y, weights, len(known)))
            unseen = np.zeros(len(texts))
            for k in range(FOLDS):
                rest, own = fold != k, fold == k
                if own.any() and rest.any():
                    model = Linear.fit(x.of(rest), earlier[rest], y[rest], weights[rest], len(known))
                    unseen[own] = model.probabilities(x.of(own), earlier[own])
            earlier = np.column_stack([earlier, unseen])
        return cls(list(labels.columns), known, models)

    def predict(self, texts: Iterable[str | None]) -> np.ndarray:
        """A row per text with the probability of each category."""
        x = features(list(texts), self.known)
        earlier = np.zeros((x.n_texts, 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.probabilities(x, earlier)])
        return earlier


def fit(docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> ToxicityChain:
    """Fit a chain on documents (doc_id, text) and their labels (doc_id and a 0/1 column per category).

    Uses a bounded sample (see ``labelled_sample``), balanced on the last
    category and weighted back to its real share. Missing labels count as 0.
    Without labelled documents the chain finds nothing toxic.
    """
    last = categories[-1]
    sample, real = labelled_sample(docs, labels, last, SAMPLE_PER_LABEL, SAMPLE_BYTES, categories)
    if sample.empty:
        return ToxicityChain(list(categories), {}, [
            Linear(np.zeros(0), np.zeros(i), NEVER) for i in range(len(categories))])
    weights = (sample[last].map(real) / sample[last].map(sample[last].value_counts())).to_numpy(float)
    return ToxicityChain.fit(sample["text"], sample[list(categories)].fillna(0), weights)


def with_toxicity(spark: SparkSession, docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``docs`` with a column per category: its probability in each whole text.

    Null and empty texts are judged as texts without words. All rows are
    kept; columns named like a category are replaced.
    """
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(chain)

    @F.pandas_udf(ArrayType(DoubleType()))
    def judge(texts: pd.Series) -> pd.Series:
        rows = [row for part in slices([texts.to_frame("text")]) for row in sent.value.predict(part["text"])]
        return pd.Series(rows, dtype=object)

    judged = docs.drop(*chain.categories).withColumn("_toxicity", judge("text"))
    return judged.withColumns({c: judged["_toxicity"][i] for i, c in enumerate(chain.categories)}).drop("_toxicity")
