"""Mixing of sources to target weights, in words.

Every source gets a share of the mix by its weight, up to a number of
repetitions; what a source can't give is shared among the others. A source
first gives all its documents as often as they fit in whole. The rest is
drawn by Efraimidis-Spirakis sampling: each document gets an exponential key
divided by its quality weight, and the documents with the least keys are
taken until their words fill the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.llm.shared import staged, with_running_total

WORD = r"[^\x20\x09-\x0D]+"


def size_in_words(text: str) -> Column:
    """Runs of other characters than ASCII whitespace; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``.

    The targets add up to ``share`` times all sizes and are in proportion to
    the weights, but none is above ``most`` times its source's size. Sources
    without a positive weight get nothing.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = most * F.col("source_size")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, known = 0.0, -1
    while True:
        full = weight * level >= limit
        n_full, given, left = sources.agg(
            F.count_if(full), F.sum(F.when(full & (weight > 0), limit)), F.sum(F.when(~full, weight))).first()
        if n_full == known or not left:
            return sources.withColumn("target", F.least(weight * level, limit))
        known, level = n_full, (budget - (given or 0)) / left


def _key(quality: Column, seed: int) -> Column:
    """Exponential key over quality; endless for documents without a positive quality."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return F.when(quality > 0, -F.log(draw) / quality).otherwise(float("inf"))


def mix(
    spark: SparkSession, docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
    quality: str | None = None, seed: int = 2024,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has doc_id, text, source and, if named, a column of quality
    weights; ``weights`` has (source, weight), each source once. Returns a
    row per row of ``docs``: doc_id, source, size, source_size, target and
    taken, which counts repetitions. A source's taken words add up to its
    target, rounded: the last document drawn gives only the words that are
    still missing. A null source is a source of its own; null and empty
    texts have size 0; documents whose quality is null or not positive are
    drawn last.
    """
    worth = F.col(quality).cast("double") if quality else F.lit(1.0)
    sized = staged(
        spark, docs.select("doc_id", "source", size_in_words("text").alias("size"), _key(worth, seed).alias("key")),
        "sizes")
    named = weights.select(F.col("source").alias("_named"), "weight")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(
        staged(spark, sources.join(named, F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named"), "sources"),
        share, most)

    order = [F.col(c).asc() for c in ("key", "doc_id", "size")]
    drawn = with_running_total(spark, sized, ["source"], order, F.col("size"), "before")
    quota = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0)
    rest = quota - epochs * F.col("source_size") - F.col("before")
    own = sources.withColumnRenamed("source", "_source")
    return drawn.join(own, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (epochs * F.col("size") + F.least("size", F.greatest(rest, F.lit(0)))).cast("long").alias("taken"))
