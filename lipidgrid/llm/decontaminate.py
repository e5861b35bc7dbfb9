"""Passages of benchmark items inside documents.

Each item is compared with windows of its own number of words, or with the
whole text if that is shorter. A window and an item are candidates if their 64-bit SimHash fingerprints differ in at
most ``RADIUS`` bits. The index cuts fingerprints into ``BLOCKS``
and stores each under every value within ``FLIPS`` changed bits of each
block, so by the pigeonhole principle no fingerprint within the radius is
missed. Candidates are verified by the weighted Jaccard similarity of their
word shingles, where a shingle counts less the more distinct items share it.

Windows that share no shingle with any item cannot pass that check and get
no fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from lipidgrid.llm.shared import bound_batches, letters_hash, slices
from lipidgrid.llm.shingles import shingle_hashes, word_hashes

#: Bits of each block; together they cover a fingerprint once.
BLOCKS, FLIPS = (13, 13, 13, 13, 12), 2
RADIUS = len(BLOCKS) * (FLIPS + 1) - 1
#: Benchmark items that one index sent to the executors may hold (about 6 KB each).
#: More items are searched in several passes.
ITEMS_PER_PASS = 4_000

LEAKS = ArrayType(StructType([
    StructField("item_id", LongType()), StructField("similarity", DoubleType()),
    StructField("start_word", IntegerType()), StructField("n_words", IntegerType()),
]))


def _simhashes(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every window of ``length`` words."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.vstack([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[length:] - sums[:-length]) > length, axis=1).view(np.uint64).ravel()


def _keys(prints: np.ndarray, block: int) -> np.ndarray:
    """The bits of one block."""
    return ((prints >> np.uint64(sum(BLOCKS[:block]))) & np.uint64((1 << BLOCKS[block]) - 1)).astype(np.int64)


def _item_shingles(n: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames):
            texts = np.array([" ".join(t.split()) for t in part["text"]], object)
            shingles, sizes = shingle_hashes(*word_hashes(texts), n)
            yield pd.DataFrame({
                "item": np.repeat(letters_hash(texts), sizes).view(np.int64), "shingle": shingles.view(np.int64),
            })

    return run


def _shared_shingles(items: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several items hold, in order, and how many do; items of equal words count once."""
    held = items.select("text").mapInPandas(_item_shingles(n), "item long, shingle long").distinct()
    found = held.groupBy("shingle").count().where("count > 1").toPandas()
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["count"].to_numpy(np.int64)[order]


class BenchmarkIndex:
    """Shingles and fingerprints of benchmark items.

    ``shared`` has the shingles that several items of the whole benchmark
    hold, in order, and the number of these items.
    """

    def __init__(
        self, item_ids: list[int], texts: list[str], shingle_words: int, threshold: float,
        shared: tuple[np.ndarray, np.ndarray],
    ):
        self.n, self.threshold, self.item_ids = shingle_words, threshold, item_ids
        words, counts = word_hashes(texts)
        self.lengths = counts
        shingles, sizes = shingle_hashes(words, counts, shingle_words)
        self.owners = np.repeat(np.arange(len(texts)), sizes)
        self.shingles = [np.unique(s) for s in np.split(shingles, np.cumsum(sizes)[:-1])]
        order = np.argsort(shingles, kind="stable")
        self.sorted, self.owners = shingles[order], self.owners[order]
        self.known, (self.shared, self.shared_by) = np.unique(shingles), shared
        self.prints = np.array([_simhashes(w, len(w))[0] for w in np.split(words, np.cumsum(counts)[:-1])], np.uint64)
        self.tables = []
        for block, bits in enumerate(BLOCKS):
            changes = [sum(1 << b for b in c) for f in range(FLIPS + 1) for c in combinations(range(bits), f)]
            keys = (_keys(self.prints, block)[:, None] ^ np.array(changes)).ravel()
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], order // len(changes)))

    def _weight(self, shingles: np.ndarray) -> float:
        if not len(self.shared):
            return float(len(shingles))
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return float(np.where(self.shared[at] == shingles, 1 / self.shared_by[at], 1.0).sum())

    def _candidates(self, prints: np.ndarray, fits: np.ndarray) -> set[tuple[int, int]]:
        """(window, item) pairs within the radius, for the items where ``fits`` holds."""
        found: set[tuple[int, int]] = set()
        for block, (keys, items) in enumerate(self.tables):
            wanted = _keys(prints, block)
            first, last = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
            size = last - first
            window = np.repeat(np.arange(len(prints)), size)
            item = items[np.arange(size.sum()) + np.repeat(last - np.cumsum(size), size)]
            apart = np.bitwise_count(prints[window] ^ self.prints[item])
            near = (apart <= RADIUS) & fits[item]
            found.update(zip(window[near].tolist(), item[near].tolist()))
        return found

    def leaks(self, texts: Iterable[str | None]) -> list[list[tuple]]:
        """For each text its best window per item, as (item_id, similarity, start_word, n_words)."""
        words, counts = word_hashes(texts)
        shingles, sizes = shingle_hashes(words, counts, self.n)
        ends, shingle_ends = np.cumsum(counts), np.cumsum(sizes)
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == shingles)
        texts_hit = np.searchsorted(shingle_ends, hits, side="right")
        out: list[list[tuple]] = [[] for _ in counts]
        for t in np.unique(texts_hit):
            places = hits[texts_hit == t]
            own = words[ends[t] - counts[t]:ends[t]]
            out[t] = self._in_text(own, shingles[places], places - (shingle_ends[t] - sizes[t]))
        return out

    def _in_text(self, words: np.ndarray, hits: np.ndarray, places: np.ndarray) -> list[tuple]:
        first, last = np.searchsorted(self.sorted, hits), np.searchsorted(self.sorted, hits, side="right")
        size = last - first
        item = self.owners[np.arange(size.sum()) + np.repeat(last - np.cumsum(size), size)]
        lengths, places = self.lengths[item], np.repeat(places, size)
        best: dict[int, tuple] = {}

        def compare(first: int, last: int, length: int, fits: np.ndarray) -> None:
            """Keep the best of the windows that start from ``first`` to ``last``."""
            for window, i in self._candidates(_simhashes(words[first:last + length], length), fits):
                start = first + window
                own = np.unique(shingle_hashes(words[start:start + length], np.array([length]), self.n)[0])
                both = self._weight(np.intersect1d(own, self.shingles[i], assume_unique=True))
                alike = both / (self._weight(own) + self._weight(self.shingles[i]) - both)
                if alike >= self.threshold and (-alike, start) < best.get(i, (0, 0))[:2]:
                    best[i] = (-alike, start, length)

        for length in np.unique(lengths[lengths <= len(words)]):
            length = int(length)
            near = np.zeros(len(words) + 1, np.int64)
            here = places[lengths == length]
            np.add.at(near, np.maximum(here - length + 1, 0), 1)
            np.add.at(near, here + 1, -1)
            starts = np.flatnonzero(near.cumsum()[: len(words) - length + 1] > 0)
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                if len(run):
                    compare(int(run[0]), int(run[-1]), length, self.lengths == length)
        if (lengths > len(words)).any():
            compare(0, 0, len(words), self.lengths > len(words))
        return [(self.item_ids[i], -b[0], b[1], b[2]) for i, b in sorted(best.items())]


def with_leaks(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark passages that each whole text holds.

    A leak gives the item, the similarity of its best window, and the
    window's first word and number of words. The array is empty for texts
    without any, null and empty ones included. Items without words are
    ignored; repeated items each count. An existing ``leaks`` column is
    replaced.
    """
    items = benchmark.where(F.col("text").rlike(r"(?U)\S")).select(F.col("item_id").cast("long"), "text")
    passes = -(-items.count() // ITEMS_PER_PASS)
    shared = _shared_shingles(items, shingle_words)
    found = F.array().cast(LEAKS)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        if rows:
            index = BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows], shingle_words, threshold, shared)
            found = F.concat(found, _finder(spark, index)("text"))
    return docs.withColumn("leaks", found)


def _finder(spark: SparkSession, index: BenchmarkIndex):
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(index)

    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        names = [f.name for f in LEAKS.elementType.fields]
        found = [x for part in slices([texts.to_frame("text")]) for x in sent.value.leaks(part["text"])]
        return pd.Series([[dict(zip(names, leak)) for leak in x] for x in found], dtype=object)

    return find
