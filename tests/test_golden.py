"""End-to-end golden case: a small export and curve file read from CSV,
with every matrix worked out by hand (values, empty cells, infinity and the
order of both axes)."""

import math

import pytest

from lipidgrid.operators import matrix as M
from lipidgrid.plans import export as E
from lipidgrid.plans.assay import Assay
from lipidgrid.sources import csv_exports

# Invented measurements. Spaces in the header names are deliberate.
CURVES_CSV = """component, formula ,applyto,amount
PC,lg(area)=1lg(pmol)+2,"PC, LPC",5
SM,lg(area)=2lg(pmol)+1,SM,10
Cer,lg(area)=1lg(pmol)+3,Cer,1
PE,lg(area)=1lg(pmol)-1,PE,1
"""

PEAKS_CSV = """ Compound ,Filename,Area,RT
SM 34:1,run2,1000,5.1
SM 34:1,run1,4000,5.1
SM 36:1,run2,1000,5.6
SM 36:1,run2,9000,5.6
SM d7 ISTD,run2,1000,5.0
SM d9 ISTD,run2,4000,5.0
SM d7 ISTD,run1,0,5.0
PC 34:1,run2,1000,6.2
PC 34:1,run2,N/F,6.2
PC 34:1,run1,N/F,6.2
LPC 16:0,run2,0,2.3
LPC 16:0,run1,500,2.3
PC d7 ISTD,run2,500,6.1
PC d7 ISTD,run1,2000,6.1
Cer 18:1,run1,2000,7.4
Cer 24:0,run2,-5,8.0
PE 36:2,run1,700,6.6
TG 52:2,run1,900,9.9
TG d5 ISTD,run1,800,9.8
"""

EXPECTED = {
    "_01subset": """variable,run2,run1
SM 34:1,1000,4000
SM 36:1,5000,
SM d7 ISTD,1000,0
SM d9 ISTD,4000,
PC 34:1,1000,
LPC 16:0,0,500
PC d7 ISTD,500,2000
Cer 18:1,,2000
Cer 24:0,-5,
PE 36:2,,700
TG 52:2,,900
TG d5 ISTD,,800""",
    "_02unquantified": """variable,run1
TG 52:2,900
TG d5 ISTD,800""",
    "_03quantified": """variable,run2,run1
SM 34:1,10,20
SM 36:1,20,
SM d7 ISTD,10,0
SM d9 ISTD,20,
PC 34:1,10,
LPC 16:0,0,5
PC d7 ISTD,5,20
Cer 18:1,,2
Cer 24:0,,
PE 36:2,,""",
    "_04standards": """variable,run2,run1
SM d7 ISTD,10,0
SM d9 ISTD,20,
PC d7 ISTD,5,20""",
    "_matrix": """variable,run2,run1
SM 34:1,15,inf
SM 36:1,30,
PC 34:1,20,
LPC 16:0,0,2.5
Cer 18:1,,
Cer 24:0,,
PE 36:2,,""",
}


def _parse(text):
    lines = text.strip().split("\n")
    cols = lines[0].split(",")[1:]
    rows = []
    for ln in lines[1:]:
        parts = ln.split(",")
        rows.append((parts[0], [None if v == "" else float(v) for v in parts[1:]]))
    return cols, rows


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    (d / "curves.csv").write_text(CURVES_CSV)
    (d / "batch one.csv").write_text(PEAKS_CSV)
    tables = csv_exports.read_exports(spark, [str(d / "batch one.csv")], str(d / "curves.csv"), 2.0)
    return Assay(tables), d


def _matrix(assay, suffix):
    dense = M.dense_cells(assay.cells_long, assay.compound_axis, assay.sample_axis)
    rows = dense.filter(dense.suffix == suffix).orderBy("row_rank", "col_rank").collect()
    cols = []
    out = {}
    order = []
    for r in rows:
        if r["row_rank"] == 1:
            cols.append(r["filename"])
        if r["variable"] not in out:
            out[r["variable"]] = []
            order.append(r["variable"])
        out[r["variable"]].append(r["value"])
    return cols, [(v, out[v]) for v in order]


@pytest.mark.parametrize("suffix", M.SUFFIXES)
def test_golden_matrix(golden, suffix):
    assay, _ = golden
    want_cols, want_rows = _parse(EXPECTED[suffix])
    cols, rows = _matrix(assay, suffix)
    assert cols == want_cols
    assert [r[0] for r in rows] == [r[0] for r in want_rows]
    for (v, got), (_, want) in zip(rows, want_rows):
        for g, w in zip(got, want):
            if w is None:
                assert g is None, (v, got, want)
            elif math.isinf(w):
                assert g == w, (v, got, want)
            else:
                assert g == pytest.approx(w, rel=1e-9), (v, got, want)


def test_golden_recoveries(golden):
    assay, _ = golden
    rec = {(r["variable"], r["filename"]): r["recovery"] for r in assay.recoveries.collect()}
    assert rec[("SM d7 ISTD", "run2")] == pytest.approx(0.5)
    assert rec[("SM d7 ISTD", "run1")] == 0.0
    assert rec[("SM d9 ISTD", "run2")] == pytest.approx(1.0)
    assert rec[("PC d7 ISTD", "run2")] == pytest.approx(0.5)
    assert rec[("PC d7 ISTD", "run1")] == pytest.approx(2.0)


def test_golden_files(spark, golden):
    assay, d = golden
    out = str(d / "out")
    summary = {(r["suffix"]): r for r in E.export_outputs(spark, assay, out).collect()}
    assert set(summary) == set(M.SUFFIXES)
    assert summary["_02unquantified"]["compounds"] == 2
    assert summary["_02unquantified"]["samples"] == 1
    assert summary["_matrix"]["output_name"] == "batch one_matrix.csv"
    files = list((d / "out" / "files").glob("export_id=*/batch one_matrix.csv"))
    assert len(files) == 1
    raw = files[0].read_bytes()
    assert raw.startswith("﻿variable,run2,run1\n".encode("utf-8"))
    cols, rows = _parse(raw.decode("utf-8-sig"))
    want_cols, want_rows = _parse(EXPECTED["_matrix"])
    assert cols == want_cols
    assert [r[0] for r in rows] == [r[0] for r in want_rows]
    for (_, got), (_, want) in zip(rows, want_rows):
        assert got == pytest.approx(want, rel=1e-9, nan_ok=False) if None not in want else (
            [g is None for g in got] == [w is None for w in want]
        )
    # a second run replaces the files with the same content
    E.export_outputs(spark, assay, out).collect()
    assert files[0].read_bytes() == raw
