"""Resampling, mixing and whitening against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lipidgrid.llm import importance, mixing, queries, whitening
from lipidgrid.llm.shared import with_running_total

LINES = ["the amber brook", "", "a COPPER kettle, 7 cups", "Übung macht 漢字", "one", "two; three"]


def text(seed):
    draw = random.Random(seed)
    return "\n".join(draw.choice(LINES) for _ in range(draw.randrange(1, 12)))


DOCS = [(i, text(i)) for i in range(60)] + [
    (60, None), (61, ""), (62, " \n\t\n "), (5, text(5)), (5, "another text of that id"), (None, text(7)),
    (63, "long " * 50_000), (64, "the brook\n" * 400)]
TARGET = [(1, "amber kettle\nthe brook"), (2, None), (3, "")]


def features(content, longest):
    low = "".join(c.lower() if c.isascii() else c for c in content or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]


def resampled(docs, target, longest, percent):
    """Every step on all rows at once."""
    found = [features(t, longest) for _, t in docs]
    s, t = (Counter(b for _, own in all_ for b in own) for all_ in (found, [features(t, longest) for _, t in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    rows = []
    for (i, _), (n_words, own) in zip(docs, found):
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append([n_words, i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    fit = sorted((r for r in rows if r[0] >= 5), key=lambda r: (-r[4], -1 if r[1] is None else r[1]))
    ranks = {id(r): k + 1 for k, r in enumerate(fit[:len(fit) * percent // 100])}
    return Counter((*r[1:], ranks.get(id(r))) for r in rows)


@pytest.mark.parametrize("longest, frequent", [(1, 1000), (2, 1000), (3, 5), (4, 1000)])
def test_resampling_matches_brute_force(spark, monkeypatch, longest, frequent):
    monkeypatch.setattr(importance, "FREQUENT", frequent)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("rank", F.lit("clash"))
    target = spark.createDataFrame(TARGET, "item_id long, text string")
    got = importance.resample(
        spark, docs, target, percent=30, longest=longest, buckets=500, least_words=5, seed=7).collect()
    assert Counter(map(tuple, got)) == resampled(DOCS, TARGET, longest, 30)


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    assert importance.resample(spark, docs.limit(0), docs).collect() == []
    assert importance.resample(spark, docs, docs.limit(0)).count() == len(DOCS)


def test_running_total_spreads_a_key(spark):
    rows = [(k, i, i % 7) for k, n in (("a", 500), (None, 40), ("b", 1)) for i in range(n)]
    table = spark.createDataFrame(rows, "key string, at int, size int")
    got = with_running_total(spark, table, ["key"], [F.col("at").asc()], F.col("size"), "before").collect()
    assert len(got) == len(rows)
    assert all(r["before"] == sum(i % 7 for i in range(r["at"])) for r in got)


def mixed(spark, docs, weights, **more):
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, good double")
    weights = spark.createDataFrame(weights, "source string, weight int")
    return mixing.mix(spark, docs, weights, quality="good", **more)


def test_mix_meets_its_targets(spark):
    draw = random.Random(1)
    docs = [(i, "word " * draw.randrange(1, 60), "abc"[i % 3] if i % 10 else None, draw.choice([0.1, 1.0])) for i in range(900)]
    docs += [(900, None, "a", 1.0), (901, "", "empty", None), (902, "x y\fz", "small", 0.0), (902, "x y\fz", "small", 0.0)]
    weights = [("a", 8), ("b", 1), ("c", 0), (None, 2), ("small", 1), ("empty", 1)]
    got = mixed(spark, docs, weights).toPandas()
    assert len(got) == len(docs) and (got["taken"] <= 2 * got["size"]).all()
    per = got.fillna({"source": "-"}).groupby("source").agg(
        own=("size", "sum"), size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (per["own"] == per["size"]).all() and (abs(per["taken"] - per["target"]) <= 0.5).all()
    total = per["size"].sum()
    assert per["target"]["small"] == 8 and per["target"]["c"] == 0 == per["target"]["empty"]
    assert per["target"]["a"] == 2 * per["size"]["a"] and per["target"]["-"] == 2 * per["size"]["-"]
    assert per["target"].sum() == pytest.approx(min(1.5 * total, 2 * (total - per["size"]["c"])))
    again = mixed(spark, docs, weights).toPandas()
    assert got.sort_values(["doc_id", "size"], ignore_index=True).equals(again.sort_values(["doc_id", "size"], ignore_index=True))


def test_good_documents_are_drawn_more_often(spark):
    docs = [(i, "a b c d", "web", 4.0 if i % 2 else 1.0) for i in range(4000)]
    got = mixed(spark, docs, [("web", 1)], share=0.2).toPandas()
    drawn = got[got["taken"] > 0]
    assert len(drawn) == 800 and 0.72 < (drawn["doc_id"] % 2).mean() < 0.86
    assert mixed(spark, docs, [("web", 1)]).where("taken = 0").count() == 0
    assert mixed(spark, [], [("web", 1)]).collect() == []


def test_axes_match_an_eigensolver(spark):
    draw = np.random.default_rng(2)
    points = np.floor(draw.standard_normal((3000, 40)) * np.linspace(9, 3, 40)).astype(int) + 1_000_000
    table = spark.createDataFrame([(p.tolist(),) for p in points], "x array<long>").repartition(5)
    axes = whitening.fit(table, 6)
    centred = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(points))
    assert np.allclose(axes.variances, values[::-1][:6], rtol=1e-12)
    assert np.allclose(np.abs((axes.vectors * vectors[:, ::-1][:, :6]).sum(axis=0)), 1, atol=1e-12)
    assert axes.total == pytest.approx(values.sum()) and axes.identity_error < 1e-10
    white = np.array(table.select(whitening.whitened(spark, F.col("x"), axes).alias("w")).toPandas()["w"].tolist())
    assert np.allclose(white.T @ white / len(points), np.eye(6), atol=1e-10)


def test_flat_and_odd_vectors(spark, tmp_path):
    line = [(i, [0.5 + i % 9, 1.0 - i % 9, 2.0]) for i in range(30)]
    odd = [(40, None), (41, []), (42, [1.0, None, 2.0]), (43, [float("nan")] * 3), (44, [float("inf"), 0.0, 0.0]), (45, [1.0])]
    write = lambda rows, name: spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/{name}/embeddings.parquet")
    write(line + odd, "line")
    rows = queries.whitened_vectors(spark, f"{tmp_path}/line").toPandas()
    assert sorted(rows["vec_id"]) == list(range(30)) and set(rows["component"]) == {1} and set(rows["n"]) == {9}
    assert rows["explained"].to_numpy() == pytest.approx(1) and rows["identity_error"].max() < 1e-12
    x = np.floor(64 * np.array([v for _, v in line])) + 1_000_000
    sums = np.unique(x, axis=0).sum(axis=0)
    assert dict(zip(rows["vec_id"], rows["deviation"])) == {i: ((9 * p - sums) ** 2).sum() for i, p in enumerate(x)}
    write(odd[:5], "none")
    assert queries.whitened_vectors(spark, f"{tmp_path}/none").collect() == []
    write([(1, [1.0, 2.0])] * 3, "one")
    assert queries.whitened_vectors(spark, f"{tmp_path}/one").collect() == []
