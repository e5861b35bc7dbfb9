"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.llm.shared import staged


def _with_least(links: DataFrame) -> DataFrame:
    """Each (node, near) row with the least label among the node and all its neighbours."""
    least = links.groupBy("node").agg(F.min("near").alias("low"))
    return links.join(least, "node").withColumn("low", F.least("low", "node"))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns ``a``, ``b``) with its component's least label.

    Returns (node, root). Alternates the large-star and small-star steps,
    which re-hang neighbours on the least label nearby: the edge table never
    grows and the number of steps follows the logarithm of the longest path.
    Each step is written to the shared folder. Edges with a null end and
    loops are ignored; an empty table gives no rows.
    """
    hung = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        .distinct()
    )
    hung, before = staged(spark, hung, "edges"), None
    while True:
        both = hung.unionByName(hung.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = (
            _with_least(both).where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.col("low").alias("near"))
            .distinct()
        )
        small = _with_least(large)
        moved = small.select(F.col("near").alias("node"), F.col("low").alias("near")).unionByName(
            small.select("node", F.col("low").alias("near"))
        )
        hung = staged(spark, moved.where(F.col("node") != F.col("near")).distinct(), "edges")
        state = hung.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = hung.select(F.col("near").alias("node"), F.col("near").alias("root")).distinct()
    return hung.select("node", F.col("near").alias("root")).unionByName(roots)
