"""Placement of documents into shards of equal size by vector bin packing.

Equal texts form a group. Groups are packed by bytes, tokens and rows at
once: each goes to the shard where the dot product of its size with the
room left is highest, largest groups first. Small groups are packed as
hash cells whose number depends on the number of shards alone, so what
reaches the driver is bounded. A group of over half a shard is split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lipidgrid.llm.shared import staged

#: Cells of small groups per shard, and the share of a shard over which a group is placed by itself.
CELLS_PER_SHARD = 256
PARTS_PER_SHARD = 64
MEASURES = ["bytes", "tokens", "rows"]


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item; ``sizes`` has a row per item and a column per measure."""
    shares = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    room = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        placed[i] = np.argmax(room @ shares[i])
        room[placed[i]] -= shares[i]
    return placed


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int) -> DataFrame:
    """Shard and position of every document.

    Returns one row per row of ``docs`` (columns ``doc_id``, ``text``):
    doc_id, size (UTF-8 bytes plus 16), text_crc32, shard from 0, and slot,
    which numbers the documents of each shard without gaps. Null texts count
    as empty. Shards are as equal as the largest document allows.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(spark, docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.size(F.split(text, r"\s+")).cast("long").alias("tokens"),
    ), "sizes")

    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    share = F.greatest(*[F.col(m) * shards / max(total[m] or 0, 1) for m in MEASURES])
    groups = rows.groupBy("text_key").agg(*sums).withColumn("share", share)
    # At most PARTS_PER_SHARD groups of each measure and shard are this large.
    large = groups.where(F.col("share") * PARTS_PER_SHARD > 1).select(
        "text_key", F.ceil(F.col("share") * PARTS_PER_SHARD).cast("int").alias("parts"), "share"
    )
    cell = F.when(F.col("parts").isNull(), F.pmod("text_key", F.lit(CELLS_PER_SHARD * shards))).otherwise(
        F.col("text_key"))
    part = F.when(F.col("parts").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    rows = staged(
        spark, rows.join(F.broadcast(large), "text_key", "left")
        .select("doc_id", "size", "text_crc32", "tokens", cell.alias("cell"), part.alias("part"), "share"),
        "cells",
    )
    cells = rows.groupBy("cell", "part").agg(*sums, F.max("share").alias("share")).orderBy("cell", "part").toPandas()
    if cells.empty:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # Parts of a group move together unless the group would fill half a shard.
    apart = cells["part"].where(cells["share"] > 0.5, -1).where(cells["part"] >= 0, -2)
    item = cells.groupby(["cell", apart], sort=False).ngroup().to_numpy()
    sizes = cells[MEASURES].groupby(item).sum().to_numpy(float)
    cells["shard"] = pack(sizes, shards)[item]
    cells["offset"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    places = spark.createDataFrame(
        cells[["cell", "part", "shard", "offset"]], "cell long, part int, shard int, offset long"
    )
    order = Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32", "size")
    return rows.join(F.broadcast(places), ["cell", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(order) - 1).alias("slot")
    )


def write_shards(docs: DataFrame, places: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder per shard, each sorted by slot; doc_id must be unique."""
    (
        docs.drop("shard", "slot").join(places.select("doc_id", "shard", "slot"), "doc_id")
        .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )
