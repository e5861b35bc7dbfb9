"""How rows meet: broadcast only what was measured to be small, and deal out the rest in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of values up to which a side is broadcast.
BROADCAST_MAX_BYTES = 32 << 20
# Peak lines that one task sorts and groups at a time.
LINES_PER_TASK = 1 << 19


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the values of ``df`` take at most ``max_bytes`` as text."""
    row = F.length(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    return (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, small: bool | None) -> DataFrame:
    """Broadcast ``df`` when ``small`` is True, leave it when False, and
    measure it when the caller does not know (None)."""
    if small is None:
        small = is_small(df)
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if it was measured to be small. Otherwise
    Spark plans a shuffle join and splits skewed keys."""
    return maybe_broadcast(df, None)


def deal(df: DataFrame, lines: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in more tasks the more lines there are.

    Spark's own number of tasks is fixed, so their memory would grow with the
    table. A small table keeps that number, of which Spark merges the small ones.
    """
    tasks = lines // LINES_PER_TASK
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
