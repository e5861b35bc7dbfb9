"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lipidgrid.plans.storage import new_run_dir

#: Rows that Spark hands to Python at once, for texts of a few thousand letters.
ROWS_PER_BATCH = 1_000
#: Characters of text handled at once inside a task; bounds a worker's memory.
SLICE_CHARS = 1_000_000


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand whole texts to Python in small batches.

    Lowers ``spark.sql.execution.arrow.maxRecordsPerBatch`` in the session,
    whose default suits short rows; a lower setting stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS_PER_BATCH:
        spark.conf.set(name, ROWS_PER_BATCH)


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor never repeats earlier jobs and
    every later use sees the same rows.
    """
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_running_total(
    spark: SparkSession, df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the earlier rows of the same ``keys``.

    Rows are dealt to tasks by ranges of (keys, order). Each range adds up its
    own rows and gets the total of the ranges before it, so a key of any size
    spreads over many tasks. Null keys form a group. Rows that are equal in
    ``order`` follow each other in any order.
    """
    by = [F.col(k) for k in keys]
    ranges = staged(
        spark, df.withColumn("_value", value).repartitionByRange(*by, *order)
        .withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranges.groupBy(*keys, "_range").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*keys, F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.struct(*keys, "_range").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum("_value").over(within), F.lit(0))
    return ranges.withColumn("_own", own).join(starts, F.struct(*keys, "_range").eqNullSafe(F.col("_at"))).select(
        *df.columns, (F.col("_start") + F.col("_own")).alias(name))


def slices(frames: Iterator[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """Cut Arrow batches so that each piece holds a bounded amount of text."""
    for frame in frames:
        if frame.empty:
            continue
        size = np.cumsum([len(t) if isinstance(t, str) else 0 for t in frame[column]])
        for _, part in frame.groupby(size // SLICE_CHARS, sort=False):
            yield part.reset_index(drop=True)


def numbered(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A code for every string, and the distinct strings in order of their codes."""
    codes: defaultdict[str, int] = defaultdict()
    codes.default_factory = codes.__len__
    found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    distinct = np.empty(len(codes), object)
    distinct[:] = list(codes)
    return found, distinct


def letters_hash(values: np.ndarray) -> np.ndarray:
    """Stable 64-bit hash of each string, the same in every worker."""
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values, categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def drawn_rows(labels: DataFrame, label: str, per_value: int) -> tuple[DataFrame, dict]:
    """About ``per_value`` rows of each label, and how many rows have each.

    Rows are chosen by a hash of ``doc_id``, the same in every run. Rows
    without a label are left out.
    """
    known = labels.where(F.col(label).isNotNull())
    counts = dict(map(tuple, known.groupBy(label).agg(F.count(F.lit(1))).collect()))
    place = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_value / n)).otherwise(share)
    return known.where(place < share), counts


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_value: int, max_bytes: int, also: Sequence[str] = ()
) -> tuple[pd.DataFrame, dict]:
    """Up to about ``per_value`` documents of each label, for fitting a model on the driver.

    Returns their texts (of at most ``max_bytes`` bytes each, longer ones are
    left out) with the columns ``label`` and ``also`` of ``labels``, and how
    many rows each label has. Labels are drawn first and sent to the
    documents, so no text is shuffled and the result holds no more than
    values x per_value x max_bytes.
    """
    drawn, counts = drawn_rows(labels.select("doc_id", *dict.fromkeys([label, *also])), label, per_value)
    short = docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
    sample = short.join(F.broadcast(drawn), "doc_id").toPandas()
    return sample.sort_values("doc_id", ignore_index=True), counts
