"""Hashes of words and word shingles, for many texts at once.

A word is a run of characters without whitespace. A text of at least
``n`` words has one shingle per window of ``n`` words, a shorter one has a
single shingle of all its words, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from lipidgrid.llm.shared import letters_hash, mixed, numbered

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and the number of words of each text."""
    words: list[str] = []
    counts = []
    for text in texts:
        own = text.split() if isinstance(text, str) else []
        words += own
        counts.append(len(own))
    codes, distinct = numbered(words)
    return letters_hash(distinct)[codes] | np.uint64(1), np.array(counts, dtype=np.int64)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles' hashes in order, and the number of shingles of each text."""
    ends = np.cumsum(counts)
    padded = np.zeros(len(words) + (n - 1) * len(counts), np.uint64)
    padded[np.arange(len(words)) + (n - 1) * np.repeat(np.arange(len(counts)), counts)] = words
    rolled = np.zeros(len(padded), np.uint64)
    for k in range(n):
        rolled[: len(padded) - k] = rolled[: len(padded) - k] * _STEP + padded[k:]
    # words past a text's end are zero, so each window sees its own text alone
    sizes = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    first = ends - counts + (n - 1) * np.arange(len(counts))
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return mixed(rolled[np.repeat(first, sizes) + within]), sizes
