"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps; the last one adds their token ids. ``run`` applies them in order to
the ``documents`` table and writes each stage's result to the shared
folder, so a restart or a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.llm import decontaminate, jaccard_join, line_dedup, pieces, quality, queries
from lipidgrid.llm.shared import staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose chance of good quality is below 0.3."""
    model = queries.quality_model(spark, docs, data_dir)
    return quality.with_quality(spark, docs, model).where("score >= 0.3").select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that stand in ten documents or more; documents left without text go.

    The first document that holds such a line keeps it, so one copy of a text
    that occurs often stays whole.
    """
    cleaned = line_dedup.drop_shared_lines(spark, docs, min_docs=10, keep_first=True)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"(?U)\S")
    return cleaned.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    first = jaccard_join.similar_groups(spark, docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.with_leaks(spark, docs, benchmark).where(F.size("leaks") == 0).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return pieces.encode(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, data_dir), name)
    return docs
