"""Removal of lines that many documents share, kept up to date as documents come and go.

The index has two parts. An exact table counts for every line in how many
documents it stands. Sharded cuckoo filters hold the lines that have
reached the threshold; they are small, support deletion, and spare most
lines the exact lookup. A batch of documents is added or removed by its
line counts alone, so a removal undoes the matching addition exactly.

A line's key is the line without surrounding ASCII whitespace and with A-Z
in lower case. Lines with an empty key are never counted and always stay.
A null text is one empty line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lipidgrid.llm.shared import bound_batches, mixed, staged

SLOTS = 4
MAX_KICKS = 200
#: Filters are sent to the executors up to this size; larger ones are passed over
#: and every line takes the exact lookup.
MAX_FILTER_BYTES = 64 << 20


class CuckooFilter:
    """Approximate set of 64-bit hashes that supports deletion.

    A hash leaves a 16-bit fingerprint in one of two buckets. When a table
    has no room another of the same size is added, so an insertion never
    fails and no member is ever missed. Only delete what was inserted.
    """

    def __init__(self, tables: list[np.ndarray] | None = None, expected: int = 0):
        buckets = 1 << max(6, int(np.ceil(np.log2(max(1, expected / (0.8 * SLOTS))))))
        self.tables = tables or [np.zeros((buckets, SLOTS), np.uint16)]

    @staticmethod
    def _places(table: np.ndarray, hashes: np.ndarray):
        """Fingerprints and both buckets of each hash."""
        mask = np.uint64(len(table) - 1)
        marks = ((hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = hashes & mask
        return marks, first, first ^ (mixed(marks.astype(np.uint64)) & mask)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            marks, *places = self._places(table, hashes)
            for place in places:
                found |= (table[place] == marks[:, None]).any(axis=1)
        return found

    def insert(self, hashes: np.ndarray) -> None:
        table = self.tables[-1]
        marks, *places = self._places(table, hashes)
        places, left = [p.astype(int) for p in places], np.arange(len(hashes))
        # Free slots are dealt out for all hashes at once; only what finds none moves others.
        for place in places:
            left = left[np.argsort(place[left], kind="stable")]
            at = place[left]
            turn = np.arange(len(at)) - np.searchsorted(at, at)
            taken = table[at] != 0
            fits = turn < SLOTS - taken.sum(axis=1)
            slots = np.argsort(taken, axis=1, kind="stable")[fits, turn[fits]]
            table[at[fits], slots] = marks[left[fits]]
            left = left[~fits]
        for i in left:
            self._insert(marks[i], [int(place[i]) for place in places])

    def _insert(self, mark: np.uint16, places: list[int]) -> None:
        table = self.tables[-1]
        for kick in range(MAX_KICKS):
            for place in places:
                free = np.flatnonzero(table[place] == 0)
                if len(free):
                    table[place, free[0]] = mark
                    return
            place, slot = places[-1], kick % SLOTS
            mark, table[place, slot] = table[place, slot], mark
            places = [place ^ int(mixed(np.array([mark], np.uint64))[0] & np.uint64(len(table) - 1))]
        self.tables.append(np.zeros_like(table))
        self.tables[-1][places[0], 0] = mark

    def delete(self, hashes: np.ndarray) -> None:
        for value in hashes:
            self._delete(np.array([value], np.uint64))

    def _delete(self, value: np.ndarray) -> None:
        for table in self.tables:
            marks, *places = self._places(table, value)
            for place in places:
                slots = np.flatnonzero(table[int(place[0])] == marks[0])
                if len(slots):
                    table[int(place[0]), slots[0]] = 0
                    return


def line_digests(text: Column) -> Column:
    """Digest of each line's key, in line order; null for lines with an empty key."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    keys = F.transform(lines, lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")))

    def lowered(k: Column) -> Column:
        # Lines of ASCII alone take the faster function, which gives the same there.
        return F.when(F.octet_length(k) == F.char_length(k), F.lower(k)).otherwise(F.translate(k, upper, lower))

    return F.transform(keys, lambda k: F.when(k != "", F.md5(lowered(k).cast("binary"))))


def _halves(digests: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last 64 bits of each hexadecimal digest."""
    both = np.frombuffer(bytes.fromhex("".join(digests)), ">u8").astype(np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.Table]:
    """Small Arrow batches put together to tables of about ``rows`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _changed_filters(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply one task's changes to the filters of its shards.

    Rows come sorted by shard; within a shard the stored tables come first,
    then the lines to delete, then those to insert.
    """
    shard, current = None, None

    def stored():
        tables = current.tables
        return pd.DataFrame({
            "shard": [shard] * len(tables), "kind": [0] * len(tables), "digest": [None] * len(tables),
            "filter": [t.tobytes() for t in tables], "expected": [0] * len(tables),
        })

    for frame in frames:
        for key, rows in frame.groupby("shard", sort=False):
            if key != shard:
                if current is not None:
                    yield stored()
                shard, current = key, None
            for kind, part in rows.groupby("kind"):
                if kind == 0:
                    tables = [np.frombuffer(b, np.uint16).reshape(-1, SLOTS).copy() for b in part["filter"]]
                    current = CuckooFilter((current.tables if current else []) + tables)
                    continue
                current = current or CuckooFilter(expected=int(part["expected"].iloc[0]))
                (current.delete if kind == 1 else current.insert)(_halves(part["digest"])[0])
    if current is not None:
        yield stored()


@dataclass(frozen=True)
class LineIndex:
    """In how many documents each line stands, and filters of the shared ones.

    ``counts`` has (digest, n_docs); ``filters`` has one row per shard and
    cuckoo table. ``add`` and ``remove`` return a new index and leave the
    old one readable, so an interrupted update loses nothing.
    """

    spark: SparkSession
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int, shards: int = 64) -> LineIndex:
        if min_docs < 1 or shards < 1:
            raise ValueError("min_docs and shards must be positive")
        return cls(
            spark,
            spark.createDataFrame([], "digest string, n_docs long"),
            spark.createDataFrame([], "shard int, kind int, digest string, filter binary, expected long"),
            min_docs, shards,
        )

    def add(self, docs: DataFrame) -> LineIndex:
        """Count the lines of further documents (column ``text``)."""
        return self._updated(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """Take back documents that were added before."""
        return self._updated(docs, -1)

    def _updated(self, docs: DataFrame, sign: int) -> LineIndex:
        # The outer form keeps Spark from filtering by the array first, which would work out all digests again.
        new = docs.select(F.explode_outer(F.array_distinct(line_digests(F.col("text")))).alias("digest")).where(
            F.col("digest").isNotNull()
        )
        change = self.counts.select("digest", F.lit(0).alias("change"), "n_docs").unionByName(
            new.select("digest", F.lit(sign).alias("change"), F.lit(0).cast("long").alias("n_docs"))
        )
        totals = staged(
            self.spark,
            change.groupBy("digest").agg(
                F.sum("n_docs").alias("before"), (F.sum("n_docs") + F.sum("change")).alias("n_docs")
            ).where((F.col("n_docs") > 0) | (F.col("before") > 0)),
            "line_counts",
        )
        was, shared = F.col("before") >= self.min_docs, F.col("n_docs") >= self.min_docs
        crossing = totals.where(was != shared).select(
            F.conv(F.substring("digest", 17, 8), 16, 10).cast("long").alias("at"),
            F.when(was, 1).otherwise(2).alias("kind"), "digest",
        )
        crossing = staged(self.spark, crossing, "crossing_lines")
        rows = self.filters.unionByName(crossing.select(
            (F.col("at") % self.shards).cast("int").alias("shard"), "kind", "digest",
            F.lit(None).cast("binary").alias("filter"),
            F.lit(2 * crossing.count() // self.shards).cast("long").alias("expected"),
        ))
        filters = (
            rows.repartition(self.shards, "shard").sortWithinPartitions("shard", "kind")
            .mapInPandas(_changed_filters, rows.schema)
        )
        counts = totals.where("n_docs > 0").select("digest", "n_docs")
        return replace(self, counts=counts, filters=staged(self.spark, filters, "line_filters"))

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """The rows (text_digest, pos, digest) whose line may be shared."""
        size = self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
        if size > MAX_FILTER_BYTES:
            return lines
        tables: dict[int, list[np.ndarray]] = {}
        for row in self.filters.select("shard", "filter").toLocalIterator():
            tables.setdefault(row[0], []).append(np.frombuffer(row[1], np.uint16).reshape(-1, SLOTS))
        sent, shards = self.spark.sparkContext.broadcast(tables), self.shards

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter(own) for shard, own in sent.value.items()}
            for table in _gathered(batches):
                hashes, rest = _halves(table.column("digest").to_pylist())
                at, keep = (rest >> np.uint64(32)) % np.uint64(shards), np.zeros(len(hashes), bool)
                for shard, own in filters.items():
                    of_shard = np.flatnonzero(at == shard)
                    keep[of_shard] = own.contains(hashes[of_shard])
                yield from table.filter(pa.array(keep)).to_batches()

        # Arrow batches keep 64-bit ids whole, and only these columns are sent.
        return lines.mapInArrow(probe, lines.schema)

    def clean(self, docs: DataFrame, keep_first: bool = False) -> DataFrame:
        """``docs`` without the lines that stand in at least ``min_docs`` documents.

        Keeps every row and column; ``text`` holds the lines that stay, joined
        by line feeds. Adds ``n_lines`` (lines before) and ``n_dropped``.
        Columns of ``docs`` with these names are replaced. With ``keep_first``
        a shared line stays in the document with the least ``doc_id`` that
        holds it.
        """
        bound_batches(self.spark)
        docs = docs.drop("n_lines", "n_dropped")
        digest_of_text = F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
        lines = docs.select(
            digest_of_text.alias("text_digest"), *(["doc_id"] if keep_first else []),
            F.posexplode_outer(line_digests(F.col("text"))).alias("pos", "digest"),
        ).where(F.col("digest").isNotNull())
        shared = self.counts.where(F.col("n_docs") >= self.min_docs).select("digest")
        found = self._suspects(lines).join(shared, "digest")
        # Equal texts lose equal lines, so the text itself is the key and ids may repeat or be null.
        if keep_first:
            lost = self._all_but_first(found)
        else:
            lost = found.groupBy("text_digest").agg(F.collect_set("pos").alias("gone"))
        # A document travels as one struct, so its columns may have any names.
        marked = docs.select(digest_of_text.alias("text_digest"), F.struct(*docs.columns).alias("doc")).join(
            lost, "text_digest", "left")
        gone = F.col("gone")
        if keep_first:
            is_first = F.col("kept").isNotNull() & F.col("doc.doc_id").eqNullSafe(F.col("first_id"))
            gone = F.when(is_first, F.array_except("gone", "kept")).otherwise(gone)
        marked = marked.select("doc", gone.alias("gone"))
        text = F.coalesce(F.col("doc.text"), F.lit(""))
        return marked.select(
            *[_without(text, F.col("gone")).alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns],
            F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
            F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
        )

    def _all_but_first(self, found: DataFrame) -> DataFrame:
        """Per text: its shared lines, its least document, and the lines that this document keeps.

        ``found`` has a row (text_digest, doc_id, pos, digest) per shared line.
        """
        texts = staged(self.spark, found.groupBy("text_digest").agg(
            F.min("doc_id").alias("first_id"), F.collect_set(F.struct("pos", "digest")).alias("lines")
        ), "shared_lines")
        lines = texts.select("text_digest", "first_id", F.inline("lines"))
        holder = F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "text_digest")
        first = lines.groupBy("digest").agg(F.min(holder).alias("first")).select("digest", "first.text_digest")
        kept = lines.join(first, ["text_digest", "digest"]).groupBy("text_digest").agg(F.collect_set("pos").alias("kept"))
        return texts.select("text_digest", "first_id", F.col("lines.pos").alias("gone")).join(kept, "text_digest", "left")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Each text without the lines at the given positions."""

    def kept(text: str, positions) -> str:
        if positions is None:
            return text
        drop = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)

    return pd.Series([kept(t, g) for t, g in zip(texts, gone)], dtype=object)


def drop_shared_lines(
    spark: SparkSession, docs: DataFrame, min_docs: int = 10, keep_first: bool = False
) -> DataFrame:
    """Index all ``docs`` and drop every line that stands in at least ``min_docs`` of them.

    With ``keep_first`` one document, that with the least ``doc_id``, keeps the line.
    """
    return LineIndex.empty(spark, min_docs).add(docs).clean(docs, keep_first)
