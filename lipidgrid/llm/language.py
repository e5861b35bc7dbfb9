"""Language identification by words first, then ever shorter letter runs.

A word seen in training adds its log frequency in every language. For an
unseen word the longest letter runs that training knows are taken, then the
next shorter ones, until one length matches.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lipidgrid.llm.shared import bound_batches, drawn_rows, numbered, slices

WORD = re.compile(r"[^\W\d_]+")
RUNS = (5, 4, 3, 2, 1)
#: Bound of the labelled texts that are gathered to fit the model.
SAMPLE_PER_LANGUAGE, SAMPLE_BYTES = 1_500, 16_384
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """Words in lower case that hold a letter; signs such as ½ alone are none."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def letter_runs(word: str, n: int) -> list[str]:
    """Runs of ``n`` letters of a word, its ends marked."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def _log_frequencies(counts: dict[str, Counter], least: int) -> tuple[dict[str, int], np.ndarray]:
    """Row of each entry, and its smoothed log frequency in every language."""
    seen = Counter()
    for own in counts.values():
        seen.update(own)
    rows = {x: i for i, x in enumerate(sorted(x for x, n in seen.items() if n >= least))}
    table = np.full((len(rows), len(counts)), 0.5)
    for column, own in enumerate(counts.values()):
        for x, n in own.items():
            if x in rows:
                table[rows[x], column] += n
    return rows, np.log(table / table.sum(axis=0))


@dataclass
class LanguageModel:
    """Log frequencies of words and letter runs in each language."""

    languages: list[str]
    words: tuple[dict[str, int], np.ndarray]
    runs: dict[int, tuple[dict[str, int], np.ndarray]]

    @classmethod
    def fit(cls, texts: Iterable[str], languages: Iterable[str], least: int = 2) -> LanguageModel:
        """Learn from labelled texts; entries seen fewer than ``least`` times count as unseen."""
        words: dict[str, Counter] = defaultdict(Counter)
        for text, language in zip(texts, languages):
            words[language].update(words_of(text))
        words = dict(sorted(words.items()))
        runs = {}
        for n in RUNS:
            counts = {language: Counter() for language in words}
            for language, own in words.items():
                for word, times in own.items():
                    for run in letter_runs(word, n):
                        counts[language][run] += times
            runs[n] = _log_frequencies(counts, least)
        return cls(list(words), _log_frequencies(words, least), runs)

    def _scores(self, words: np.ndarray) -> np.ndarray:
        """Log frequency of each word in every language; zeros where nothing of it is known."""
        rows, table = self.words
        at = np.fromiter((rows.get(w, -1) for w in words), np.int64, len(words))
        out = np.zeros((len(words), len(self.languages)))
        out[at >= 0] = table[at[at >= 0]]
        left = np.flatnonzero(at < 0)
        for n in RUNS:
            known, table = self.runs[n]
            found = [[known[r] for r in letter_runs(words[i], n) if r in known] for i in left]
            sizes = np.array([len(f) for f in found], np.int64)
            hit = sizes > 0
            if hit.any():
                flat = table[np.concatenate([f for f in found if f])]
                starts = np.cumsum(sizes[hit]) - sizes[hit]
                out[left[hit]] = np.add.reduceat(flat, starts, axis=0) / sizes[hit][:, None]
            left = left[~hit]
        return out

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        found = [words_of(t) if isinstance(t, str) else [] for t in texts]
        codes, words = numbered([w for f in found for w in f])
        counts = np.array([len(f) for f in found], np.int64)
        if not self.languages or not len(codes):
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        scores, text = self._scores(words)[codes], np.repeat(np.arange(len(counts)), counts)
        totals = np.column_stack([np.bincount(text, column, len(counts)) for column in scores.T])
        chance = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        share = 1 / chance.sum(axis=1)
        return (
            [self.languages[b] if n else UNKNOWN for b, n in zip(best, counts)], np.where(counts > 0, share, 0.0)
        )


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of documents with ``doc_id``, ``text`` and ``lang``."""
    known = labelled.select("doc_id", "text", "lang").where(F.octet_length("text") <= SAMPLE_BYTES)
    sample = drawn_rows(known, "lang", SAMPLE_PER_LANGUAGE)[0].toPandas().sort_values("doc_id", ignore_index=True)
    return LanguageModel.fit(sample["text"], sample["lang"])


def with_language(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    Texts that are null or have no letter get ``und`` and 0. All rows and
    other columns are kept.
    """
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(model)
    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    @F.pandas_udf(kind)
    def guess(texts: pd.Series) -> pd.DataFrame:
        found = [sent.value.predict(part["text"]) for part in slices([texts.to_frame("text")])]
        return pd.DataFrame({
            "lang_pred": [x for f in found for x in f[0]], "score": np.concatenate([f[1] for f in found] or [[]]),
        })

    guessed = docs.drop("lang_pred", "score").withColumn("_guess", guess("text"))
    return guessed.select("*", "_guess.lang_pred", "_guess.score").drop("_guess")
