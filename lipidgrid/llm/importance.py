"""Importance resampling: draw the documents that read most like a target collection.

Features are runs of up to ``longest`` consecutive words, hashed into
buckets. A bucket's gain is the logarithm of how much more often the target
holds it than the corpus does; a document weighs the sum of its features'
gains. Gumbel noise on the weights turns the highest scores into a weighted
draw without replacement.

Corpora repeat many lines, so texts are cut at line feeds and the features of
each distinct line are worked out once: its counts are multiplied by its
occurrences, and its weight is looked up by every document that holds it.
Runs of words that reach over a line feed belong to no line and are added per
document, from the few words beside each line's ends.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.llm.shared import staged, with_running_total

#: What stands between words: ASCII other than digits and lower-case letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line that makes up more than one in so many lines is broadcast; there are fewer of them than this.
FREQUENT = 1000
#: Gains and scores are whole thousandths.
SCALE = 1000
NONE = "array<int>"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BREAKS), lambda w: w != "")


def _line_id(line: Column) -> Column:
    return F.unhex(F.md5(line.cast("binary")))


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature.cast("binary")) % buckets).cast("int")


def _run_starts(size: Column, k: int) -> Column:
    """Places from 1 at which runs of ``k`` of ``size`` words begin."""
    return F.when(size >= k, F.sequence(F.lit(1), size - k + 1)).otherwise(F.array().cast(NONE))


def _features(longest: int, buckets: int) -> Column:
    """Buckets of all runs of 1 to ``longest`` of the ``words`` of a line."""
    longer = [
        F.transform(_run_starts(F.size("words"), k), lambda i: _bucket(F.array_join(F.slice("words", i, k), " "), buckets))
        for k in range(2, longest + 1)
    ]
    return F.concat(F.transform("words", lambda w: _bucket(w, buckets)), *longer)


def _line_ends(lines: Column, edge: int) -> Column:
    """The first and last ``edge`` words of each line, with the line's number."""

    def near(found: Column) -> Column:
        return F.when(
            F.size(found) > 2 * edge, F.concat(F.slice(found, 1, edge), F.slice(found, -edge, edge))
        ).otherwise(found)

    return F.flatten(F.transform(F.transform(lines, words), lambda found, line: F.transform(
        near(found), lambda w: F.struct(w.alias("word"), line.alias("line")))))


def _crossing(longest: int, buckets: int) -> Column:
    """Buckets of the runs of the words in ``ends`` that reach over a line feed."""

    def runs(k: int) -> Column:
        over = F.filter(_run_starts(F.size("ends"), k), lambda i: (
            F.element_at("ends", i)["line"] != F.element_at("ends", i + (k - 1))["line"]))
        return F.transform(over, lambda i: _bucket(F.array_join(F.slice("ends.word", i, k), " "), buckets))

    return F.concat(F.array().cast(NONE), *[runs(k) for k in range(2, longest + 1)])


@dataclass(frozen=True)
class Segments:
    """A collection of texts as lines.

    ``lines`` has a row per distinct line: line_id, times, n_words and
    features. ``texts`` has a row per text: row, doc_id, the ids of its lines
    and the features that cross its lines.
    """

    lines: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, docs: DataFrame, longest: int, buckets: int) -> Segments:
        lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
        texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", lines.alias("lines"))
        ends = _line_ends(F.col("lines"), longest - 1) if longest > 1 else F.array().cast("array<struct<word:string,line:int>>")
        texts = texts.withColumn("ends", ends).select(
            "row", "doc_id", F.transform("lines", _line_id).alias("line_ids"), _crossing(longest, buckets).alias("crossing"))
        distinct = docs.select(F.explode(lines).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
        distinct = distinct.withColumn("words", words(F.col("line"))).select(
            _line_id(F.col("line")).alias("line_id"), "times", F.size("words").alias("n_words"),
            _features(longest, buckets).alias("features"))
        return cls(staged(spark, distinct, "lines"), staged(spark, texts, "texts"))

    def counts(self) -> dict[int, int]:
        """How often the collection holds each bucket; as many entries as buckets at most."""
        every = self.lines.select("times", F.explode("features").alias("bucket")).unionByName(
            self.texts.select(F.lit(1).cast("long").alias("times"), F.explode("crossing").alias("bucket")))
        return dict(map(tuple, every.groupBy("bucket").agg(F.sum("times")).collect()))

    def weights(self, gains: list[int]) -> DataFrame:
        """Per text: row, doc_id, n_words, n_features and weight."""
        # Text keeps the table one constant of the plan instead of one expression per bucket.
        table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")

        def gain(features: str) -> Column:
            return F.aggregate(features, F.lit(0).cast("long"), lambda total, b: total + table[b])

        worth = F.struct(
            F.col("n_words").cast("long").alias("n_words"), F.size("features").cast("long").alias("n_features"),
            gain("features").alias("weight"))
        n_lines = self.lines.agg(F.sum("times")).first()[0] or 0
        values = self.lines.select("line_id", "times", worth.alias("worth"))
        frequent = values.where(F.col("times") * FREQUENT > n_lines).select("line_id", "worth")
        held = self.texts.select("row", "doc_id", F.explode("line_ids").alias("line_id")).join(
            F.broadcast(frequent), "line_id", "left")
        rare = held.where(F.col("worth").isNull()).drop("worth").join(values.drop("times"), "line_id")
        own = self.texts.select("row", "doc_id", F.struct(
            F.lit(0).cast("long").alias("n_words"), F.size("crossing").cast("long").alias("n_features"),
            gain("crossing").alias("weight")).alias("worth"))
        parts = held.where(F.col("worth").isNotNull()).unionByName(rare).drop("line_id").unionByName(own)
        return parts.groupBy("row", "doc_id").agg(
            *[F.sum(f"worth.{c}").alias(c) for c in ("n_words", "n_features", "weight")])


def gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """The gain of each bucket in thousandths; one more of each is counted, so none is endless."""
    all_corpus, all_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    return [
        math.floor(SCALE * math.log(
            (target.get(b, 0) + 1) * all_corpus / ((corpus.get(b, 0) + 1) * all_target)))
        for b in range(buckets)
    ]


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by a document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 2**32)))


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2,
    buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more.

    ``docs`` has doc_id and text, ``target`` text. Returns a row per row of
    ``docs``: doc_id, n_features, weight, score, and rank, which numbers the
    drawn documents from the highest score and is null for the others. Equal
    scores are ordered by doc_id. Null and empty texts have no features and
    weigh 0; repeated rows are drawn one by one; a null id draws the noise of
    an empty one. An empty target favours words that are rare in the corpus.
    """
    corpus = Segments.of(spark, docs, longest, buckets)
    wanted = Segments.of(spark, target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets)
    weighed = corpus.weights(gains(corpus.counts(), wanted.counts(), buckets)).withColumns({
        "score": F.col("weight") + _noise(seed), "fit": F.col("n_words") >= least_words})
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("doc_id").asc()]
    placed = with_running_total(spark, weighed, [], order, F.lit(1), "before")
    drawn = placed.agg(F.count_if("fit")).first()[0] * percent // 100
    return placed.select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("before") < drawn, F.col("before") + 1).cast("long").alias("rank"))
