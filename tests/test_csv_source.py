"""Reading raw CSV exports: per-file headers, quoting, labels kept as text."""

import csv

import pytest

from lipidgrid.__main__ import main
from lipidgrid.plans.assay import Assay
from lipidgrid.sources import csv_exports

CURVES = "component,formula,applyto,amount\nPC,lg(area)=1lg(pmol)+2,PC,5\n"


def test_reordered_headers_bom_crlf_quotes(spark, tmp_path):
    # Invented exports: a BOM and CRLF line ends in one, columns reordered in the other.
    a = tmp_path / "a.csv"
    a.write_bytes("﻿Compound,Filename,Area\r\n\"x \"\"q\"\", y\",001,5\r\nPC 1,NA,10\r\n".encode("utf-8"))
    b = tmp_path / "b.csv"
    b.write_text("Area,RT,Filename,Compound\n7,1.5,s2,PC 2\n")
    c = tmp_path / "curves.csv"
    c.write_text(CURVES)
    t = csv_exports.read_exports(spark, [str(a), str(b)], str(c), 2.0)
    joined = t.peak_exports.join(t.export_files.select("export_id", "file_path"), "export_id")
    lines = sorted((r["file_path"].rsplit("/", 1)[-1], r["line_no"], r["compound"], r["filename"], r["area"])
                   for r in joined.collect())
    assert lines == [
        ("a.csv", 2, 'x "q", y', "001", "5"),
        ("a.csv", 3, "PC 1", "NA", "10"),
        ("b.csv", 2, "PC 2", "s2", "7"),
    ]
    headers = {r["file_path"].rsplit("/", 1)[-1]: r["header_line"] for r in t.export_files.collect()}
    assert headers["b.csv"] == "Area,RT,Filename,Compound"
    cells = {(r["variable"], r["filename"]): r["area"] for r in Assay(t).raw_area_cells.collect()}
    assert cells == {('x "q", y', "001"): 5.0, ("PC 1", None): 10.0, ("PC 2", "s2"): 7.0}


def test_missing_area_column_rejects_export(spark, tmp_path):
    a = tmp_path / "a.csv"
    a.write_text("Compound,Filename,Peak Area\nPC 1,s1,5\n")
    c = tmp_path / "curves.csv"
    c.write_text(CURVES)
    t = csv_exports.read_exports(spark, [str(a)], str(c), 2.0)
    reasons = [r["reason"] for r in Assay(t).validation.collect()]
    assert reasons == ["missing_column"]


def test_command_line_writes_renamed_files(spark, tmp_path, capsys):
    a = tmp_path / "run 7.csv"
    a.write_text("Compound,Filename,Area\nPC 1,s1,1000\nPC d7 ISTD,s1,500\n")
    c = tmp_path / "curves.csv"
    c.write_text(CURVES)
    out = tmp_path / "out"
    main(["--peaks", str(a), "--curves", str(c), "--standard-size", "2", "--out", str(out),
          "--suffix", "_matrix=_final"])
    names = sorted(p.name for p in out.glob("files/export_id=*/*.csv"))
    assert names == ["run 7_01subset.csv", "run 7_02unquantified.csv", "run 7_03quantified.csv",
                     "run 7_04standards.csv", "run 7_final.csv"]
    assert "run 7_final.csv: 1 compounds x 1 samples" in capsys.readouterr().out


def test_wide_files_quoted_breaks_and_missing_tokens(spark, tmp_path):
    # Invented export: Area stands in column 73, and one label holds a line break.
    a = tmp_path / "wide.csv"
    fill = ",".join(f"c{i}" for i in range(70))
    a.write_text(f'Compound,Filename,{fill},Area\n"PC\n1",s1,{"," * 69},100\n')
    c = tmp_path / "curves.csv"
    c.write_text("component,formula,applyto,amount\nPC,lg(area)=1lg(pmol)+2,PC,NA\n")
    t = csv_exports.read_exports(spark, [str(a)], str(c), 2.0)
    assert [(r["compound"], r["area"]) for r in t.peak_exports.collect()] == [("PC\n1", "100")]
    assert [r["amount"] for r in t.calibration_curves.collect()] == [None]
    assert [r["accepted"] for r in Assay(t).validation.collect()] == [True]


def _odd_records(n):
    """Invented records: line breaks, commas, quotes and blank lines inside quoted labels."""
    labels = ["PC 1", 'PC "a"', "PC\n\n1", "x,\r\ny", '"', "\n", " pad ", "NA", "", "Übung 漢字"]
    return [(labels[i % 10], f"s{i // 10}", str(i)) for i in range(n)]


@pytest.mark.parametrize("max_bytes", [150, 1 << 20])
def test_one_file_with_quoted_breaks_is_read_by_many_tasks(spark, tmp_path, max_bytes):
    rows = _odd_records(400)
    for name, order in (("a b+c.csv", ["Compound", "Filename", "Area"]), ("d.csv", ["Area", "x", " Filename", "Compound "])):
        with open(tmp_path / name, "w", encoding="utf-8-sig", newline="") as f:
            out = csv.writer(f)
            out.writerow(order)
            for r in rows:
                own = dict(zip(("Compound", "Filename", "Area"), r))
                out.writerow([own.get(c.strip(), "y") for c in order])
            f.write("\r\n")
    (tmp_path / "no_area.csv").write_text("Compound,Filename,Peak Area\nPC 1,s1,5\n")
    (tmp_path / "empty.csv").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    try:
        assert max_bytes > 1000 or spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        lines = csv_exports.import_peak_lines(spark, str(tmp_path / "*.csv"), str(tmp_path / "report"))
        got = {}
        for r in lines.collect():
            got.setdefault(r["file_path"].rsplit("/", 1)[-1], {})[r["record_no"]] = tuple(r)[2:]
        lacking = [(r[0].rsplit("/", 1)[-1], r[1]) for r in spark.read.parquet(str(tmp_path / "report")).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {i + 1: (None if c in ("", "NA") else c, f, float(a)) for i, (c, f, a) in enumerate(rows)}
    assert got == {"a b+c.csv": want, "d.csv": want}
    assert lacking == [("no_area.csv", ["Area"])]
