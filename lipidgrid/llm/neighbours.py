"""Nearest neighbours by largest inner product, found by counting collisions.

Vectors are projected on random lines. On each line a block of the table
keeps its values sorted, and a query opens a window centred on its own
value. A vector that falls into enough windows is a candidate and is scored
exactly. While too few vectors pass, the windows widen (virtual rehashing),
on the same sorted values.

Vectors are scaled to at most unit length and get one more component that
makes their length one; then the nearest vector has the largest inner
product. One long vector would shrink all others until the lines hardly
tell them apart, so vectors of similar length are searched together, each
band scaled by its own longest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines, and the share of their windows that a candidate must fall into.
PROJECTIONS, COLLISIONS = 128, 0.8
#: First half-width of a window and the factor by which it widens.
WIDTH, WIDEN = 1.6, 1.08
#: Before the windows stop widening, this share of a band must pass, and this many times
#: the number of neighbours wanted.
VERIFIED, VERIFIED_PER_NEIGHBOUR = 0.15, 10
#: Least length in a band, as a share of its greatest.
SIMILAR_LENGTH = 0.8
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 1_024


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _bands(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of vectors of similar length, the longest first."""
    order = np.argsort(-lengths, kind="stable")
    while len(order):
        n = np.count_nonzero(lengths[order] >= SIMILAR_LENGTH * lengths[order[0]])
        yield order[:n]
        order = order[n:]


def _candidates(rows: np.ndarray, longest: float, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the rows that fall into enough of its windows."""
    enough, need = max(k + 1, VERIFIED_PER_NEIGHBOUR * k, int(VERIFIED * len(rows))), COLLISIONS * PROJECTIONS
    if len(rows) <= enough:
        yield from ((q, np.arange(len(rows))) for q in range(len(queries)))
        return
    lines = np.random.default_rng(7).standard_normal((rows.shape[1] + 1, PROJECTIONS))
    scaled = rows / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    placed = (np.column_stack([scaled, rest]) @ lines).T
    wanted = (queries / np.linalg.norm(queries, axis=1)[:, None] @ lines[:-1]).T
    order = np.argsort(placed, axis=1)
    in_order = np.take_along_axis(placed, order, axis=1)
    ranks = np.empty(placed.shape, np.uint16)
    np.put_along_axis(ranks, order, np.arange(len(rows), dtype=np.uint16)[None, :], axis=1)
    left, width = np.arange(len(queries)), WIDTH
    while len(left):
        ends = [np.stack([np.searchsorted(s, w[left] + d) for s, w in zip(in_order, wanted)], axis=1)
                for d in (-width, width)]
        again = []
        for q, low, high in zip(left, *ends):
            # Below the window the difference wraps round to a large number.
            inside = ranks - low.astype(np.uint16)[:, None] < (high - low).astype(np.uint16)[:, None]
            passed = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= need)
            if len(passed) < enough:
                again.append(q)
            else:
                yield q, passed
        left, width = np.array(again, int), width * WIDEN


def _searched(k: int):
    """The ``k`` best vectors of one block for each query of another."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        asked = group["asks"].to_numpy()
        vectors, ids = np.stack(group["vector"]).astype(np.float64), group["vec_id"].to_numpy()
        rows, row_ids, queries, query_ids = vectors[~asked], ids[~asked], vectors[asked], ids[asked]
        lengths, reach = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
        scores, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        for band in _bands(lengths):
            # No inner product exceeds the product of the lengths.
            open_ = np.flatnonzero(scores[:, -1] <= lengths[band[0]] * reach)
            if not len(open_):
                break
            for at, passed in _candidates(rows[band], lengths[band[0]], queries[open_], k):
                q, passed = open_[at], band[passed]
                passed = passed[row_ids[passed] != query_ids[q]]
                score = np.concatenate([scores[q], (rows[passed] * queries[q]).sum(axis=1)])
                own = np.concatenate([found[q], row_ids[passed]])
                best = np.lexsort((own, -score))[:k]
                scores[q], found[q] = score[best], own[best]
        q, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": found[q, place], "score": scores[q, place]})

    return run


def nearest(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``asks`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns query_id, rank from
    1, vec_id and score, the inner product in double precision; ties go to
    the smaller vec_id, and a query never finds its own row. Rows without an
    id, unusable vectors and vectors of another length than most take no part.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")
    )
    by_size = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("queries")
    ).orderBy(F.desc("n"), "size").first()
    if by_size is None:
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == by_size["size"])
    row_blocks, query_blocks = 1 + by_size["n"] // BLOCK_ROWS, 1 + by_size["queries"] // BLOCK_QUERIES

    def block(seed: int, count: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    searched = rows.select("vec_id", "vector", F.lit(False).alias("asks"), block(1, row_blocks).alias("rows"),
                           every(query_blocks).alias("queries"))
    asked = rows.where("asks").select("vec_id", "vector", "asks", block(2, query_blocks).alias("queries"),
                                      every(row_blocks).alias("rows"))
    found = searched.unionByName(asked).groupBy("rows", "queries").applyInPandas(
        _searched(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
