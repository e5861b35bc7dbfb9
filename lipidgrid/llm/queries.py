"""Each corpus operator applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.llm import (
    decontaminate,
    importance,
    jaccard_join,
    language,
    line_dedup,
    mixing,
    neighbours,
    pieces,
    quality,
    sharding,
    toxicity,
    whitening,
)
from lipidgrid.llm.shared import staged, with_running_total


WHITENED_SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them ten documents share, and a digest of what stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(spark, docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near copies and how many documents it resembles."""
    return jaccard_join.similar_groups(spark, _table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SentencePiece ids and whether they give the text back."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(spark, docs, _model_file()).withColumnRenamed("text", "original")
    return pieces.decode(spark, encoded, _model_file()).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.col("text") == F.coalesce("original", F.lit(""))).alias("round_trip"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of SentencePiece tokens."""
    return pieces.token_counts(spark, _table(spark, data_dir, "documents"), _model_file())


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its place in one of 40 shards of near equal size."""
    placed = sharding.assign_shards(spark, _table(spark, data_dir, "documents"), 40)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_leaks(spark, docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def _held_out(parts: int, left_out: int) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == left_out


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.CompressionModel:
    """A quality model fitted on the labelled documents that are not held out."""
    return quality.fit(docs, _table(spark, data_dir, "labels").where(~_held_out(5, 0)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that its quality is good."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.with_quality(spark, docs, quality_model(spark, docs, data_dir)).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, judged after the chance that it is of poor quality."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).cast("int").alias("poor"), "toxic")
    chain = toxicity.fit(docs, labels, ["poor", "toxic"])
    return toxicity.with_toxicity(spark, docs, chain).select(
        "doc_id", F.col("poor").alias("poor_score"), F.col("toxic").alias("score"),
        (F.col("toxic") >= 0.5).cast("int").alias("toxic"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its predicted language."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~_held_out(3, 1)))
    return language.with_language(spark, docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score"
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its likeness to the benchmark in single words, and its rank if it is among the tenth drawn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.resample(spark, docs, _table(spark, data_dir, "benchmark"), percent=10, longest=1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the words that a mix of one and a half times the corpus takes of it.

    In order of their names, sources weigh 3, 1 and 2 in turn. Good quality
    makes a document likelier to be drawn.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    by_name = [F.col("source").isNull().asc(), F.col("source").asc()]
    sources = with_running_total(spark, docs.select("source").distinct(), [], by_name, F.lit(1), "place")
    weights = sources.select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("place") % 3 + 1).cast("int")).alias("weight"))
    scored = quality.with_quality(spark, docs, quality_model(spark, docs, data_dir))
    return mixing.mix(spark, scored, weights, share=1.5, most=2.0, quality="score").select(
        "doc_id", "size", "source_size", "target", "taken")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector and axis: the vector's place on the 16 main axes of all distinct vectors, whitened.

    Entries are first rounded down to 64ths. ``deviation`` tells how far the
    vector lies from the mean.
    """
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    table = _table(spark, data_dir, "embeddings").where(whitening.finite("embedding"))
    rows = whitening.of_common_length(staged(spark, table.select("vec_id", x.alias("x")), "vectors"))
    axes = whitening.fit(staged(spark, rows.select("x").distinct(), "points"), 16)
    if axes is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    sums = F.lit(axes.sums).cast("array<long>")
    away = F.transform(F.zip_with("x", sums, lambda x, s: x * axes.count - s), lambda d: d.cast("decimal(19,0)"))
    squares = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    places = F.posexplode(whitening.whitened(spark, F.col("x"), axes)).alias("at", "whitened")
    return rows.select("vec_id", squares.try_cast("long").alias("deviation"), places).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(axes.count).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit((axes.variances / axes.total).tolist()), F.col("at") + 1).alias("explained"),
        F.lit(axes.identity_error).alias("identity_error"))
