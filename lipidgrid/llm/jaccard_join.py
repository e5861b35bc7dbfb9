"""Join of documents whose word shingles overlap, and the groups they form.

Candidates come from MinHash banding: each tree joins a fixed number of
minima into one hash, and two documents meet where this hash is equal in at
least one tree. The number is the largest with which a pair at the similarity
threshold meets with the wanted probability. Every candidate pair is then
verified on all its shingles.

Equal texts are one node of the join. Verification runs in blocks of
bounded size, each pair of blocks once, and returns counts and spanning
edges rather than pairs, so large groups of near copies cost neither a
large task nor quadratic output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.llm.components import components
from lipidgrid.llm.shared import bound_batches, mixed, slices, staged
from lipidgrid.llm.shingles import shingle_hashes, word_hashes

#: Size of one block of texts; two blocks meet in a task. A text counts as its
#: shingles and ``TEXT_SIZE`` more, which also bounds the number of short texts.
BLOCK_SIZE, TEXT_SIZE = 200_000, 20


def prefix_length(threshold: float, trees: int, recall: float, longest: int = 16) -> int:
    """Longest prefix with which a pair at ``threshold`` meets with chance ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def signatures(shingles: np.ndarray, sizes: np.ndarray, trees: int, length: int) -> np.ndarray:
    """One hash per text and tree: that of the first ``length`` minima in the tree."""
    seeds = mixed(np.arange(1, 2 * trees * length + 1, dtype=np.uint64)).astype(np.uint32)
    low, starts = (shingles >> np.uint64(32)).astype(np.uint32), np.cumsum(sizes) - sizes
    out = np.zeros((len(sizes), trees), np.uint64)
    for tree in range(trees):
        for level in range(length):
            k = 2 * (tree * length + level)
            minima = np.minimum.reduceat((low ^ seeds[k]) * (seeds[k + 1] | np.uint32(1)), starts)
            out[:, tree] = mixed(out[:, tree] ^ (minima.astype(np.uint64) + np.uint64(tree + 1)))
    return out.view(np.int64)


def _signed(n: int, trees: int, length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames):
            words, counts = word_hashes(part["text"])
            part, counts = part[counts > 0], counts[counts > 0]
            if len(part):
                shingles, sizes = shingle_hashes(words, counts, n)
                yield pd.DataFrame({
                    "digest": part["digest"].to_numpy(), "n_shingles": sizes,
                    "prefixes": list(signatures(shingles, sizes, trees, length)),
                })

    return run


def _shingled(n: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames):
            shingles, sizes = shingle_hashes(*word_hashes(part["text"]), n)
            own = np.split(shingles.view(np.int64), np.cumsum(sizes)[:-1])
            yield part.drop(columns="text").assign(shingles=[np.unique(s) for s in own])

    return run


def _links(group: pd.DataFrame, across: bool, threshold: float) -> pd.DataFrame:
    """Links of each text of a candidate group, and the first text it is connected to.

    Memory grows with the texts and their shingles, not with the links.
    """
    prefixes, block = np.stack(group["prefixes"].to_numpy()), group["block"].to_numpy()
    size, copies = group["shingles"].map(len).to_numpy(), group["copies"].to_numpy()
    _, flat = np.unique(np.concatenate(group["shingles"].to_numpy()), return_inverse=True)
    ends = np.cumsum(size)
    starts, marked = ends - size, np.zeros(len(flat), bool)
    label, links = np.arange(len(group)), np.zeros(len(group), np.int64)
    for i in range(len(group) - 1):
        rest = slice(i + 1, None)
        meets = (prefixes[rest] == prefixes[i]).any(axis=1)
        meets &= np.minimum(size[rest], size[i]) >= threshold * np.maximum(size[rest], size[i])
        if across:
            meets &= block[rest] != block[i]
        others = np.flatnonzero(meets) + i + 1
        if not len(others):
            continue
        own = flat[starts[i]:ends[i]]
        marked[own] = True
        if len(others) < 16:
            common = np.array([marked[flat[starts[j]:ends[j]]].sum() for j in others])
        else:
            common = np.add.reduceat(marked[flat[starts[i + 1]:]], starts[rest] - starts[i + 1], dtype=np.int64)
            common = common[others - i - 1]
        marked[own] = False
        alike = others[common >= threshold * (size[i] + size[others] - common) - 1e-9]
        links[i] += copies[alike].sum()
        links[alike] += copies[i]
        joined = np.unique(label[np.append(alike, i)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    digests = group["digest"].to_numpy()
    return pd.DataFrame({"digest": digests, "n_links": links, "near": digests[label]})[links > 0]


def _verified(threshold: float):
    """Links and component of each document of one pair of blocks.

    A pack of small candidate groups is verified group by group.
    """

    def run(pack: pd.DataFrame) -> pd.DataFrame:
        across = pack["low"].iloc[0] != pack["high"].iloc[0]
        groups = pack.drop_duplicates("digest").groupby("root", sort=False)
        return pd.concat([_links(group, across, threshold) for _, group in groups], ignore_index=True)

    return run


def similar_groups(
    spark: SparkSession, docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5,
    trees: int = 24, recall: float = 0.999,
) -> DataFrame:
    """Group id and number of similar documents of every document.

    Returns one row per row of ``docs`` (columns ``doc_id``, ``text``):
    doc_id; class_id, the least doc_id among all documents connected by
    links; n_links, the number of other documents whose shingle sets have a
    Jaccard similarity of at least ``threshold``. Equal texts always link.
    Null texts and texts without words link to nothing and have their own
    doc_id as class_id; so does any document without a partner.
    """
    bound_batches(spark)
    length = prefix_length(threshold, trees, recall)
    texts = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("digest")).where(
        F.col("text").isNotNull()
    )
    signed = staged(spark, texts.select("digest", "text").mapInPandas(
        _signed(shingle_words, trees, length), "digest string, n_shingles long, prefixes array<long>"
    ), "signatures")

    met = signed.select("digest", F.explode("prefixes").alias("prefix"))
    buckets = met.groupBy("prefix").agg(F.min("digest").alias("b"), F.max("digest").alias("last")).where("b < last")
    reach = components(spark, met.join(buckets, "prefix").select(F.col("digest").alias("a"), "b"))

    # One row per distinct text that met another, cut into blocks of bounded size.
    copies = staged(spark, docs.where(F.col("text").isNotNull()).groupBy(
        F.md5(F.col("text").cast("binary")).alias("digest")
    ).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "copies")
    size = signed.groupBy("digest").agg(F.max("n_shingles").alias("n_shingles"), F.first("prefixes").alias("prefixes"))
    nodes = staged(spark, reach.withColumnRenamed("node", "digest").join(size, "digest").join(copies, "digest"), "met")
    total = nodes.groupBy("root").agg(F.sum(F.col("n_shingles") + TEXT_SIZE).alias("total"))
    small = total.where(F.col("total") <= BLOCK_SIZE).agg(F.sum("total")).first()[0] or 0
    packs = 1 + int(small) // BLOCK_SIZE
    parts = F.ceil(F.col("total") / BLOCK_SIZE).cast("int")
    placed = (
        nodes.join(total, "root").withColumn("parts", parts)
        .withColumn("pack", F.when(F.col("parts") > 1, F.col("root")).otherwise(
            F.pmod(F.xxhash64("root"), F.lit(packs)).cast("string")))
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int"))
        .select("digest", "first_id", "copies", "prefixes", "root", "pack", "parts", "block")
    )
    shingled = (
        texts.join(placed, (texts["digest"] == placed["digest"]) & texts["doc_id"].eqNullSafe(placed["first_id"]))
        .select(placed["digest"], "text", "copies", "prefixes", "root", "pack", "parts", "block")
    )
    schema = (
        "digest string, copies long, prefixes array<long>, root string, pack string, parts int, block int, "
        "shingles array<long>"
    )
    pairs = (
        shingled.mapInPandas(_shingled(shingle_words), schema)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    found = staged(spark, pairs.groupBy("pack", "low", "high").applyInPandas(
        _verified(threshold), "digest string, n_links long, near string"
    ), "links")

    roots = components(spark, found.select(F.col("digest").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    known = (
        copies.join(links, "digest", "left").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
        .withColumn("root", F.coalesce("root", "digest"))
    )
    least = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = known.join(least, "root").select(
        "digest", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    worded = F.when(F.col("text").rlike(r"(?U)\S"), F.md5(F.col("text").cast("binary")))
    return docs.select("doc_id", worded.alias("digest")).join(known, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
