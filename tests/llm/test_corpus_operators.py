"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

import os
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lipidgrid.llm import (
    components,
    decontaminate,
    jaccard_join,
    language,
    line_dedup,
    neighbours,
    pieces,
    quality,
    sharding,
    toxicity,
)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, n_lines string"


def prose(seed, n=60, words="amber brook cedar delta ember fjord grove heath inlet".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, a null id, and a column with a clashing name."""
    rows = [(1, None, "a"), (2, "", None), (3, " \n\t ", "b"), (4, prose(1), "c"), (4, prose(1), "c"),
            (5, prose(1) + " more", "d"), (None, prose(2), "e"), (7, prose(3, 30_000), "f"), (8, "one", "g"),
            (9, "Ünï 漢字 ☃ 😀\r\n  spaced   out.", "h")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(30, 31), (33, 31), (40, 40)]
    found = components.components(spark, spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 21)} | {(i, 30) for i in (30, 31, 33)}


def test_cuckoo_filter_forgets_what_is_deleted():
    hashes = np.random.default_rng(0).integers(0, 2**63, 3000).astype(np.uint64)
    found = line_dedup.CuckooFilter()
    found.insert(hashes)
    assert len(found.tables) > 1 and found.contains(hashes).all()
    found.delete(hashes[:2000])
    assert found.contains(hashes[2000:]).all() and found.contains(hashes[:2000]).mean() < 0.01


def test_cuckoo_filter_takes_many_hashes_at_once(monkeypatch):
    hashes = np.random.default_rng(5).integers(0, 2**64, 20_000, dtype=np.uint64)
    found, alone = line_dedup.CuckooFilter(expected=2 * len(hashes)), []
    insert = line_dedup.CuckooFilter._insert
    monkeypatch.setattr(line_dedup.CuckooFilter, "_insert", lambda self, *a: (alone.append(1), insert(self, *a)))
    found.insert(hashes)
    assert found.contains(hashes).all()
    assert len(alone) < len(hashes) / 20


def test_line_dedup_is_reversible(spark):
    first = spark.createDataFrame([(1, "Shared \nown one\n"), (2, " shared\nown two"), (3, None)], "doc_id int, text string")
    more = spark.createDataFrame([(4, "shared\nown one"), (5, "own two")], "doc_id int, text string")
    index = line_dedup.LineIndex.empty(spark, min_docs=3, shards=4).add(first)

    def cleaned(i):
        return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in i.clean(first).collect()}

    before = cleaned(index)
    assert before == {1: ("Shared \nown one\n", 3, 0), 2: (" shared\nown two", 2, 0), 3: ("", 1, 0)}
    grown = index.add(more)
    assert cleaned(grown) == {1: ("own one\n", 3, 1), 2: ("own two", 2, 1), 3: ("", 1, 0)}
    shrunk = grown.remove(more)
    assert cleaned(shrunk) == before
    assert sorted(shrunk.counts.collect()) == sorted(index.counts.collect())


def test_line_dedup_odd_rows(spark, odd, none):
    rows = line_dedup.drop_shared_lines(spark, odd, min_docs=2).collect()
    assert len(rows) == 10
    assert [r["text"] for r in rows if r["doc_id"] == 4] == ["", ""]
    assert line_dedup.drop_shared_lines(spark, none).collect() == []


def test_large_numbers_and_clashing_names_are_kept(spark):
    big = 2**60 + 1
    rows = [(big + i, "shared\nown", None if i else big, "kept") for i in range(3)] + [(None, "shared", big, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_digest long, gone string")
    for first in (False, True):
        got = line_dedup.drop_shared_lines(spark, docs, min_docs=4, keep_first=first).collect()
        assert sorted(map(str, (r[0] for r in got))) == sorted(map(str, (r[0] for r in rows)))
        assert {r["text_digest"] for r in got} == {big, None} and {r["gone"] for r in got} == {"kept"}
        assert sorted(r["text"] for r in got) == ["", *["own"] * 2, "shared\nown" if first else "own"]
    encoded = pieces.encode(spark, docs, MODEL).collect()
    assert sorted(map(str, (r["text_digest"] for r in encoded))) == sorted([str(big)] * 2 + ["None"] * 2)


def test_one_copy_of_a_common_text_stays_whole(spark):
    import corpus_pipeline

    common = f"{prose(1)}\nrefrain\n{prose(2)}\nrefrain"
    rows = [(i, common) for i in range(5, 30)] + [(i, f"{prose(i)}\nfooter") for i in range(30, 45)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.length("text").cast("long")})
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert kept == {5: common, 30: f"{prose(30)}\nfooter"} | {i: prose(i) for i in range(31, 45)}


def test_similar_groups_match_brute_force(spark, odd, none):
    draw, rows = random.Random(5), []
    for group in range(12):
        words = prose(group, 80).split()
        for _ in range(group + 1):
            copy = list(words)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(80)] = f"x{draw.random()}"
            rows.append((len(rows), " ".join(copy)))
    shingles = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [t.split()]}
    links = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in shingles.items()) for i, a in shingles.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["n_links"] for r in jaccard_join.similar_groups(spark, docs).collect()}
    assert got == links
    found = [tuple(r) for r in jaccard_join.similar_groups(spark, odd).collect()]
    assert sorted(r for r in found if r[0] in (1, 2, 3, 4, 5)) == [
        (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 2), (4, 4, 2), (5, 4, 2)]
    assert jaccard_join.similar_groups(spark, none).collect() == []


def test_ids_match_the_library_and_decode_exactly(spark, odd, none):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    encoded = pieces.encode(spark, odd, MODEL)
    for row in encoded.collect():
        assert row["ids"] == library.encode(row["text"] or "")
    back = pieces.decode(spark, encoded.withColumnRenamed("text", "was"), MODEL)
    assert all(r["text"] == (r["was"] or "") for r in back.collect())
    counts = pieces.token_counts(spark, odd, MODEL).collect()
    assert sorted(r["n_tokens"] for r in counts) == sorted(len(r["ids"]) for r in encoded.collect())
    assert pieces.encode(spark, none, MODEL).collect() == [] == pieces.token_counts(spark, none, MODEL).collect()


def test_shards_are_even_and_gapless(spark, odd, none):
    rows = [(i, prose(i % 300, 20 + i % 50)) for i in range(1500)] + [(i, "copy " * 50) for i in range(1500, 2500)]
    placed = sharding.assign_shards(spark, spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 2500 and sizes.max() < 1.03 * sizes.min()
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.assign_shards(spark, odd, 3).count() == 10
    assert sharding.assign_shards(spark, none, 3).collect() == []


def test_benchmark_passages_are_found(spark, odd, none):
    items = [(k, prose(100 + k, 15 + 3 * k)) for k in range(8)] + [(90, None), (91, "")]
    texts = [(k, f"{prose(k)} {t} {prose(k + 50)}") for k, t in items if t]
    texts += [(20, items[5][1].replace(items[5][1].split()[0], "changed", 1)), (21, prose(9))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontaminate.with_leaks(spark, docs, benchmark).select("doc_id", F.inline("leaks")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(8)} | {(20, 5)}
    assert all(r["start_word"] == 60 and r["similarity"] == 1 for r in found if r["doc_id"] < 8)
    assert decontaminate.with_leaks(spark, odd, benchmark).where(F.size("leaks") > 0).collect() == []
    assert decontaminate.with_leaks(spark, none, benchmark).collect() == []
    assert decontaminate.with_leaks(spark, odd, benchmark.limit(0)).where(F.size("leaks") > 0).collect() == []


@pytest.mark.parametrize("per_pass", [4000, 2])
def test_repeated_items_are_found_in_near_copies(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", per_pass)
    item = prose(300, 17)
    rows = [(1, item), (2, item), (3, item.replace(" ", "  ")), (4, prose(301, 20)), (5, prose(302, 20))]
    text = f"{prose(1)} {item.rsplit(' ', 1)[0]} changed {prose(2)}"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = decontaminate.with_leaks(spark, docs, benchmark).select(F.inline("leaks")).collect()
    assert {r["item_id"]: r["similarity"] for r in found} == pytest.approx({k: 12 / 14 for k in (1, 2, 3)})


def test_text_shorter_than_the_item_is_found(spark):
    item = prose(310, 38)
    docs = spark.createDataFrame([(1, item.rsplit(" ", 1)[0]), (2, prose(311, 30))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontaminate.with_leaks(spark, docs, benchmark).select("doc_id", F.inline("leaks")).collect()
    assert [tuple(r) for r in found] == [(1, 7, pytest.approx(33 / 34), 0, 37)]


def test_no_fingerprint_within_the_radius_is_missed():
    none_shared = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    index = decontaminate.BenchmarkIndex([1], [prose(320, 20)], 5, 0.8, none_shared)
    draw = random.Random(6)
    apart = [[0, 1, 2, 13, 14, 15, 26, 27, 28, 39, 40, 41, 52, 53]] + [draw.sample(range(64), 14) for _ in range(2000)]
    prints = index.prints[0] ^ np.array([sum(1 << b for b in bits) for bits in apart], np.uint64)
    assert index._candidates(prints, np.array([True])) == {(k, 0) for k in range(len(apart))}


def test_quality_separates_held_out_texts(spark, odd, none):
    rows = [(i, prose(i), 1) if i % 2 else (i, "BUY!! NOW!! " * (3 + i % 9) + prose(i, 6).upper(), 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs, docs.where("doc_id < 300"))
    scored = quality.with_quality(spark, docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality.with_quality(spark, odd, model).collect())
    assert quality.with_quality(spark, none, model).collect() == []
    untaught = quality.fit(docs, docs.where("quality = 2"))
    assert {r["score"] for r in quality.with_quality(spark, odd, untaught).collect()} == {0.5}


def test_chain_finds_inflected_words(spark, odd, none):
    stems = ["grumble", "snarl"]
    rows = []
    for i in range(600):
        kind = i % 6 if i % 6 < 2 else None
        word = "" if kind is None else f" {stems[kind]}{i % 7}x"
        rows.append((i, prose(i, 30) + word, int(kind == 0), int(kind is not None)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grumbling int, rude int")
    chain = toxicity.fit(docs, docs.where("doc_id < 400"), ["grumbling", "rude"])
    judged = toxicity.with_toxicity(spark, docs.where("doc_id >= 400").select("doc_id", "text"), chain).collect()
    assert np.mean([(r["rude"] >= 0.5) == (r["doc_id"] % 6 < 2) for r in judged]) > 0.97
    assert toxicity.with_toxicity(spark, odd, chain).count() == 10
    assert toxicity.with_toxicity(spark, none, chain).collect() == []
    untaught = toxicity.fit(docs, docs.limit(0), ["grumbling", "rude"])
    assert toxicity.with_toxicity(spark, odd, untaught).where("rude < 0.01").count() == 10


def test_language_backs_off_to_letters(spark, odd, none):
    words = {"aa": ["kalo", "kalomi", "rakalo"], "bb": ["zuth", "zuthen", "gezuth"]}
    rows = [(i, " ".join(random.Random(i).choices(words[k], k=9)), k) for i in range(60) for k in words]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "kalokalo"), (2, "Zuthzuth!"), (3, "12 34"), (4, None), (5, "½ ²")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.with_language(spark, docs, model).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert language.with_language(spark, odd, model).count() == 10
    assert language.with_language(spark, none, model).collect() == []


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((1500, 16)) * draw.uniform(0.2, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    truth = {(20 * q, i) for q, row in enumerate(np.argsort(-scores)[:, :10]) for i in row}
    assert len(found) == 750 and len(truth & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * 750
    few = neighbours.nearest(table.where("vec_id < 3 or vec_id > 1999"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert neighbours.nearest(table.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("count, longer", [(500, 1), (2000, 3), (2000, 10)])
def test_nearest_vectors_in_small_tables_and_beside_a_long_one(spark, count, longer):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((count, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= longer
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=20).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(count // 20), np.arange(0, count, 20)] = -np.inf
    truth = {(20 * q, i) for q, row in enumerate(np.argsort(-scores)[:, :20]) for i in row}
    assert len(found) == len(truth)
    assert len(truth & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(truth)


def test_pipeline_of_empty_tables(spark, tmp_path):
    import corpus_pipeline

    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    docs = [(i, prose(i) + ("\nfooter line" if i < 30 else "")) for i in range(60)]
    docs += [(60, prose(3) + " again"), (61, f"{prose(61)} {prose(200, 30)}"), (62, None)]
    docs += [(i, "BUY!! NOW!! " * 20 + prose(i, 6).upper()) for i in range(70, 110)]
    frame = pd.DataFrame(docs, columns=["doc_id", "text"]).assign(lang="en", source=None, n_chars=0)
    spark.createDataFrame(frame, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 70)) for i, _ in docs], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(200, 30))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(60)) <= set(kept) and not set(kept) & {60, 61, *range(70, 110)}
    assert "footer line" not in kept[3]["text"] and len(kept[3]["ids"]) > 60


def test_links_of_many_short_texts_need_no_square_matrix():
    # Four groups of a thousand texts that each have one shingle of their own.
    n = 4_000
    shingles = [np.array([10 * (i // 1000) + k for k in range(9)] + [10 * i + 10**6]) for i in range(n)]
    pack = pd.DataFrame({
        "digest": [f"{i:05d}" for i in range(n)], "copies": 1, "prefixes": [np.arange(4)] * n,
        "root": [str(i // 1000) for i in range(n)], "block": 0, "low": 0, "high": 0, "shingles": shingles})
    tracemalloc.start()
    got = jaccard_join._verified(0.8)(pack)
    assert tracemalloc.get_traced_memory()[1] < n * n
    tracemalloc.stop()
    assert len(got) == n and set(got["n_links"]) == {999} and got["near"].nunique() == 4
