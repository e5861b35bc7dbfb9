"""Jobs that write: restarts, incremental runs, manifest and results upserts,
wide matrices and empty results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labdata import tables
from lipidgrid.operators import matrix as M
from lipidgrid.plans import export as E
from lipidgrid.plans.assay import Assay
from lipidgrid.sources.tables import LabTables

CF = "c.csv"
CURVES = [(CF, 1, "PC", "lg(area)=1lg(pmol)+2", "PC", 5.0)]
RUN_SCHEMA = (
    "run_id bigint, export_id bigint, run_at timestamp, curve_file string, "
    "standard_size double, status string, files_written int"
)


def _lab(spark):
    rows = [(e, i, "PC 1", "s1", "100") for e in (1, 2, 3, 4) for i in (1, 2)]
    return tables(spark, rows, [(1, CF, 2.0), (2, CF, 2.0), (3, CF, 2.0), (4, CF, 1.0)], CURVES)


def test_pending_states(spark):
    t = _lab(spark)
    t0 = dt.datetime(2025, 1, 1)
    rr = spark.createDataFrame([
        (1, 1, t0, CF, 2.0, "succeeded", 5),          # done
        (2, 2, t0, CF, 2.0, "failed", 3),             # incomplete
        (3, 3, t0, CF, 1.0, "succeeded", 5),          # changed size
        (4, 3, t0 + dt.timedelta(days=1), CF, 2.0, "failed", 2),
        (5, 99, t0, CF, 2.0, "succeeded", 5),         # unknown export: ignored
    ], RUN_SCHEMA)
    got = {r["export_id"]: (r["state"], r["last_run_at"]) for r in
           E.pending_exports(Assay(t).accepted, rr).collect()}
    assert got == {2: ("incomplete", t0), 3: ("changed", t0 + dt.timedelta(days=1)), 4: ("never_run", None)}


def test_incremental_runs_only_pending_then_nothing(spark, tmp_path):
    t = _lab(spark)
    rr = spark.createDataFrame([(1, 1, dt.datetime(2025, 1, 1), CF, 2.0, "succeeded", 5)], RUN_SCHEMA)
    out = str(tmp_path / "out")
    first = E.incremental_run(spark, t, rr, out, f"{out}/run_records").collect()
    assert sorted(r["export_id"] for r in first) == [2, 3, 4]
    assert all(r["status"] == "succeeded" and r["files_written"] == 5 for r in first)
    assert len({r["run_id"] for r in first}) == 3
    names = sorted(p.name for p in (tmp_path / "out" / "files").glob("export_id=*/*.csv"))
    assert len(names) == 15
    assert not list((tmp_path / "out" / "files").glob("export_id=1/*"))
    again = E.incremental_run(spark, t, rr, out, f"{out}/run_records").collect()
    assert again == []


def test_manifest_replaces_rows(spark, tmp_path):
    t = _lab(spark)
    acc = Assay(t).accepted
    path = str(tmp_path / "manifest")
    E.write_manifest(acc, path, run_at=dt.datetime(2025, 1, 1))
    E.write_manifest(acc.filter("export_id in (1, 2)"), path, run_at=dt.datetime(2025, 2, 1))
    rows = {r["export_id"]: r["run_at"] for r in E.read_manifest(spark, path).collect()}
    assert rows == {1: dt.datetime(2025, 2, 1), 2: dt.datetime(2025, 2, 1),
                    3: dt.datetime(2025, 1, 1), 4: dt.datetime(2025, 1, 1)}


def test_latest_version_merge_order_does_not_matter(spark, tmp_path):
    rows = [(10, 1, "PC 1", "s1", "100"), (11, 1, "PC 1", "s1", "1000"), (11, 2, "PC 2", "s2", "10"),
            (12, 1, "PC 1", "s9", "5")]
    # exports 10 and 11 are versions 1 and 2 of batch 7; 12 is batch 8
    files = [(10, CF, 2.0, "Compound,Filename,Area", 7, 1), (11, CF, 2.0, "Compound,Filename,Area", 7, 2),
             (12, CF, 2.0, "Compound,Filename,Area", 8, 1)]
    t = tables(spark, rows, files, CURVES)
    a = Assay(t)
    p1, p2 = str(tmp_path / "r1"), str(tmp_path / "r2")
    E.merge_latest(spark, a.corrected_cells, a.accepted, p1)
    E.merge_latest(spark, a.corrected_cells, a.accepted.filter("export_id = 11"), p2)
    E.merge_latest(spark, a.corrected_cells, a.accepted.filter("export_id != 11"), p2)
    E.merge_latest(spark, a.corrected_cells, a.accepted, p2)

    def snap(p):
        return sorted(tuple(r) for r in E.read_results(spark, p).select(
            "batch_id", "export_id", "variable", "filename").collect())

    assert snap(p1) == snap(p2) == [(7, 11, "PC 1", "s1"), (7, 11, "PC 2", "s2"), (8, 12, "PC 1", "s9")]


def test_wide_matrix_colliding_sample_names(spark):
    rows = [(1, 1, "PC 1", "a.raw", "100"), (1, 2, "PC 1", "A.raw", "200"), (1, 3, "PC 1", "variable", "300")]
    a = Assay(tables(spark, rows, [(1, CF, 2.0)], CURVES))
    w = M.wide_matrix(a.cells_long, a.compound_axis, a.sample_axis, 1, M.RAW_SUFFIX)
    assert w.columns == ["variable", "a.raw", "A.raw_2", "variable_2"]
    assert [tuple(r) for r in w.collect()] == [("PC 1", 100.0, 200.0, 300.0)]


def test_empty_result_is_header_only(spark):
    rows = [(1, 1, "PC 1", "s1", "100")]
    a = Assay(tables(spark, rows, [(1, CF, 2.0)], CURVES))
    frames = a.accepted.select("export_id", F.explode(F.array(*[F.lit(s) for s in M.SUFFIXES])).alias("suffix"))
    text = {(r["suffix"], r["line_no"]): r["text"] for r in
            M.matrix_lines(a.cells_long, a.compound_axis, a.sample_axis, frames).collect()}
    assert text[(M.UNQUANT_SUFFIX, 0)] == "﻿variable"
    assert text[(M.STD_SUFFIX, 0)] == "﻿variable"
    assert not [k for k in text if k[0] == M.UNQUANT_SUFFIX and k[1] > 0]
    assert text[(M.RAW_SUFFIX, 0)] == "﻿variable,s1"


def test_csv_quoting(spark):
    rows = [(1, 1, 'PC "odd", label', "s,1", "100")]
    a = Assay(tables(spark, rows, [(1, CF, 2.0)], CURVES))
    text = {(r["suffix"], r["line_no"]): r["text"] for r in
            M.matrix_lines(a.cells_long, a.compound_axis, a.sample_axis).collect()}
    assert text[(M.RAW_SUFFIX, 0)] == '﻿variable,"s,1"'
    assert text[(M.RAW_SUFFIX, 1)] == '"PC ""odd"", label",100.0'


def test_written_files_read_back_as_dense_cells(spark, sf0001, tmp_path):
    import csv
    import io

    a = Assay.from_dir(spark, sf0001)
    out = str(tmp_path / "out")
    summary = E.export_outputs(spark, a, out).collect()
    dense = {}
    for r in M.dense_cells(a.cells_long, a.compound_axis, a.sample_axis).collect():
        dense.setdefault((r["export_id"], r["suffix"]), []).append(r)
    assert len(summary) == 5 * a.accepted.count()
    for s in summary:
        path = next((tmp_path / "out" / "files").glob(f"export_id={s['export_id']}/{s['output_name']}"))
        raw = path.read_bytes()
        assert raw.startswith(b"\xef\xbb\xbfvariable")
        table = list(csv.reader(io.StringIO(raw.decode("utf-8-sig"))))
        header, body = table[0], table[1:]
        cells = sorted(dense.get((s["export_id"], s["suffix"]), []), key=lambda r: (r["row_rank"], r["col_rank"]))
        cols = [r["filename"] for r in cells if r["row_rank"] == 1]
        assert header[1:] == ["" if c is None else c for c in cols]
        assert len(body) == s["compounds"] and len(header) - 1 == s["samples"]
        got = [(row[0], i + 1, None if v == "" else float(v))
               for row in body for i, v in enumerate(row[1:])]
        want = [("" if r["variable"] is None else r["variable"], r["col_rank"], r["value"]) for r in cells]
        assert got == want


def test_quarantine_releases_mended_exports(spark, tmp_path):
    curve = [("c.csv", 1, "PC", "lg(area)=1lg(pmol)+2", "PC", 5.0)]
    lines = [(1, 2, "PC 1", "s1", "100")]
    out = str(tmp_path / "out")
    # Every export is rejected first; then its mix size is mended.
    for size, held in ((0.0, [1]), (2.0, [])):
        a = Assay(tables(spark, lines, [(1, "c.csv", size)], curve))
        E.export_outputs(spark, a, out).collect()
        assert [r["export_id"] for r in E.read_quarantine(spark, f"{out}/quarantine").collect()] == held


def test_newest_export_without_results_replaces_the_one_before(spark, tmp_path):
    curve = [("c.csv", 1, "PC", "lg(area)=1lg(pmol)+2", "PC", 5.0)]
    lines = [(1, 2, "PC 1", "s1", "100"), (2, 2, "XX 1", "s1", "100")]
    header = "Compound,Filename,Area"
    a = Assay(tables(spark, lines, [(1, "c.csv", 2.0, header, 7, 1), (2, "c.csv", 2.0, header, 7, 2)], curve))
    path = str(tmp_path / "results")
    first = E.merge_latest(spark, a.corrected_cells, a.accepted.filter("export_id = 1"), path)
    assert [tuple(r)[:3] for r in first.collect()] == [(7, 1, "PC 1")]
    assert dict(first.dtypes)["batch_id"] == "bigint"
    assert E.merge_latest(spark, a.corrected_cells, a.accepted, path).collect() == []
