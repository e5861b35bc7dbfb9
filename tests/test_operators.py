"""Operator edge cases on small invented tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from labdata import curves, files, peaks, tables
from lipidgrid.functions import expressions as X
from lipidgrid.operators import curves as C
from lipidgrid.operators import validation as V
from lipidgrid.plans.assay import Assay

INF = float("inf")
CF = "c.csv"
BASIC_CURVES = [
    (CF, 1, "PC", "lg(area)=1lg(pmol)+2", "PC, LPC", 5.0),
    (CF, 2, "SM", "lg(area)=2lg(pmol)+1", "SM", 10.0),
]


def test_export_validation_reasons(spark):
    ef = files(spark, [
        (1, CF, 2.0),
        (2, CF, 2.0, "Compound,Filename,Peak Area"),
        (3, CF, 2.0, "compound,Filename,Area"),
        (4, CF, 0.0), (5, CF, -1.0), (6, CF, float("nan")), (7, CF, INF), (8, CF, None),
        (9, CF + " ", 2.0),
        (10, "bad.csv", 2.0),
        (11, "nullapply.csv", 2.0),
        (12, CF, 1.0, "﻿Compound , Filename , Area"),
        (13, "nofile.csv", 0.0, "Compound,Area"),
    ])
    cc = curves(spark, BASIC_CURVES + [
        ("bad.csv", 1, "PC", "lg(area)=1.2.3lg(pmol)+2", "PC", 1.0),
        ("nullapply.csv", 1, "PC", "lg(area)=1lg(pmol)+2", None, 1.0),
    ])
    got = {r["export_id"]: r["reason"] for r in V.export_validation(ef, cc).collect()}
    assert got == {
        1: None, 2: "missing_column", 3: "missing_column", 4: "bad_standard_size",
        5: "bad_standard_size", 6: "bad_standard_size", 7: "bad_standard_size",
        8: "bad_standard_size", 9: "unknown_curve_file", 10: "invalid_curve_file",
        11: "invalid_curve_file", 12: None, 13: "missing_column",
    }


def test_curve_file_validation_first_problem(spark):
    cc = curves(spark, [
        ("f.csv", 1, "A", "x", "A", 1.0),
        ("f.csv", 2, "B", "lg(area)=1.2.3lg(pmol)+2", "B", 1.0),
        ("f.csv", 3, "C", "lg(area)=1lg(pmol)+2", None, 1.0),
        ("g.csv", 1, "A", "lg(area)=1.2.3lg(pmol)+2", None, 1.0),
    ])
    got = {r["curve_file"]: (r["valid"], r["reason"], r["curves"], r["unparsed"])
           for r in V.curve_file_validation(cc).collect()}
    assert got == {"f.csv": (False, "bad_number", 3, 1), "g.csv": (False, "null_applyto", 1, 0)}


def test_lookup_items(spark):
    cc = curves(spark, [
        (CF, 1, "A", "lg(area)=1lg(pmol)+2", "A, B,", 1.0),
        (CF, 2, "D", "lg(area)=1lg(pmol)+2", "D，E", 1.0),
        (CF, 3, "T", "lg(area)=1lg(pmol)+2", "TG,\tDG\t, TG", 1.0),
    ])
    got = sorted((r["line_no"], r["item_no"], r["category"]) for r in C.curve_lookup(cc).collect())
    assert got == [(1, 1, "A"), (1, 2, "B"), (1, 3, ""), (2, 1, "D，E"),
                   (3, 1, "TG"), (3, 2, "DG"), (3, 3, "TG")]


def _cells(df, value):
    return {(r["variable"], r["filename"]): r[value] for r in df.collect()}


def test_category_in_two_curves_duplicates_and_averages(spark):
    t = tables(
        spark,
        [(1, 1, "PC 34:1", "s1", "1000")],
        [(1, CF, 2.0)],
        [(CF, 1, "PC", "lg(area)=1lg(pmol)+2", "PC", 5.0),
         (CF, 2, "PC2", "lg(area)=1lg(pmol)+1", "PC", 5.0)],
    )
    a = Assay(t)
    assert a.calibrated.count() == 2
    q = _cells(a.quantified_cells, "pmol_es")
    assert q[("PC 34:1", "s1")] == pytest.approx((10 + 100) / 2)


def test_unmatched_and_case(spark):
    t = tables(
        spark,
        [(1, 1, "pc 34:1", "s1", "5"), (1, 2, "PC(34:1)", "s1", "6"), (1, 3, None, "s1", "7"),
         (1, 4, "   ", "s1", "8"), (1, 5, "PC 1", "s1", "9")],
        [(1, CF, 2.0)],
        BASIC_CURVES,
    )
    a = Assay(t)
    u = _cells(a.unquantified_cells, "area")
    assert u == {("pc 34:1", "s1"): 5.0, ("PC(34:1)", "s1"): 6.0, (None, "s1"): 7.0, ("   ", "s1"): 8.0}
    assert set(_cells(a.quantified_cells, "pmol_es")) == {("PC 1", "s1")}


def test_null_component_matches_null(spark):
    t = tables(
        spark,
        [(1, 1, "X 1", "s1", "1000"), (1, 2, "X d7 ISTD", "s1", "100")],
        [(1, "n.csv", 1.0)],
        [("n.csv", 1, None, "lg(area)=1lg(pmol)+2", "X", 1.0)],
    )
    c = _cells(Assay(t).corrected_cells, "pmol_es_is")
    # pmol 10 corrected by recovery 1/1
    assert c[("X 1", "s1")] == pytest.approx(10.0)


def test_zero_amount_gives_infinite_recovery_and_zero_correction(spark):
    t = tables(
        spark,
        [(1, 1, "X 1", "s1", "1000"), (1, 2, "X d7 ISTD", "s1", "100")],
        [(1, "z.csv", 1.0)],
        [("z.csv", 1, "X", "lg(area)=1lg(pmol)+2", "X", 0.0)],
    )
    a = Assay(t)
    assert [r["recovery"] for r in a.recoveries.collect()] == [INF]
    assert _cells(a.corrected_cells, "pmol_es_is")[("X 1", "s1")] == 0.0


def test_zero_over_zero_recovery_is_null(spark):
    t = tables(
        spark,
        [(1, 1, "X 1", "s1", "0"), (1, 2, "X d7 ISTD", "s1", "0")],
        [(1, "z.csv", 1.0)],
        [("z.csv", 1, "X", "lg(area)=1lg(pmol)+2", "X", 3.0)],
    )
    assert _cells(Assay(t).corrected_cells, "pmol_es_is")[("X 1", "s1")] is None


def _brute_corrected(a):
    """Pairwise definition: every analyte line with every standard of its
    sample and component, then the mean of the non-null pair values."""
    cal = a.calibrated
    std = a.recoveries.select(
        F.col("export_id").alias("e"), F.col("filename").alias("f"),
        F.col("component").alias("c"), "recovery",
    )
    an = cal.filter(~F.col("is_standard"))
    cond = (an.export_id == std.e) & an.filename.eqNullSafe(std.f) & an.component.eqNullSafe(std.c)
    pairs = an.join(std, cond, "left").withColumn("v", X.div("pmol_es", "recovery"))
    return pairs.groupBy("export_id", "variable", "filename").agg(X.safe_mean("v").alias("pmol_es_is"))


def test_corrected_equals_pairwise_on_random_tables(spark):
    rnd = random.Random(7)
    areas = ["0", "-3", "N/F", "inf", "1e3", "250", "4000", "12.5", "", "99999"]
    rows, ln = [], 0
    for e in (1, 2):
        for s in ("s1", "s2", None, "s3"):
            for comp in ("A 1", "A 2", "B 1", "A d7 ISTD", "A d9 ISTD", "B d5 ISTD", "C 1", "C d1 ISTD"):
                for _ in range(rnd.randint(0, 2)):
                    ln += 1
                    rows.append((e, ln, comp, s, rnd.choice(areas)))
    t = tables(
        spark, rows, [(1, CF, 2.0), (2, CF, 0.5)],
        [(CF, 1, "A", "lg(area)=1lg(pmol)+2", "A", 5.0),
         (CF, 2, "B", "lg(area)=0lg(pmol)+2", "B", 0.0),
         (CF, 3, None, "lg(area)=2lg(pmol)+1", "C, A", 3.0)],
    )
    a = Assay(t)
    got = _cells_with_export(a.corrected_cells)
    want = _cells_with_export(_brute_corrected(a))
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        if w is None or math.isinf(w) or w == 0:
            assert g == w, k
        else:
            assert g == pytest.approx(w, rel=1e-12), k


def test_every_line_is_unquantified_or_calibrated(spark, sf0001):
    a = Assay.from_dir(spark, sf0001)
    lines = a.lines.select("export_id", "line_no").distinct()
    cal = a.calibrated.select("export_id", "line_no").distinct()
    unq = a.unquantified_lines.select("export_id", "line_no").distinct()
    assert cal.join(unq, ["export_id", "line_no"]).count() == 0
    assert cal.union(unq).distinct().count() == lines.count()


def test_standard_size_scales_only_corrected(spark):
    rows = [(1, 1, "PC 1", "s1", "1000"), (1, 2, "PC d7 ISTD", "s1", "300"), (1, 3, "PC 2", "s1", "70")]
    cur = [(CF, 1, "PC", "lg(area)=1.1lg(pmol)+2", "PC", 5.0)]
    a1 = Assay(tables(spark, rows, [(1, CF, 1.0)], cur))
    a2 = Assay(tables(spark, rows, [(1, CF, 2.0)], cur))
    c1, c2 = _cells(a1.corrected_cells, "pmol_es_is"), _cells(a2.corrected_cells, "pmol_es_is")
    for k in c1:
        assert c2[k] == pytest.approx(2 * c1[k], rel=1e-12)
    assert _cells(a1.quantified_cells, "pmol_es") == _cells(a2.quantified_cells, "pmol_es")


def test_intercept_cancels_with_one_standard(spark):
    rows = [(1, 1, "PC 1", "s1", "1000"), (1, 2, "PC d7 ISTD", "s1", "300")]
    a_, amount, size = 1.1, 5.0, 2.0
    for b in (0.5, 2.0, 3.7):
        cur = [(CF, 1, "PC", f"lg(area)={a_}lg(pmol)+{b}", "PC", amount)]
        c = _cells(Assay(tables(spark, rows, [(1, CF, size)], cur)).corrected_cells, "pmol_es_is")
        assert c[("PC 1", "s1")] == pytest.approx(amount * size * (1000 / 300) ** (1 / a_), rel=1e-12)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    a = Assay.from_dir(spark, sf0001)
    base = _cells(a.corrected_cells.filter("export_id = 7000000000001"), "pmol_es_is")
    t = a.tables
    spread = type(t)(t.peak_exports.repartition(13, "compound"), t.export_files, t.calibration_curves)
    other = _cells(Assay(spread).corrected_cells.filter("export_id = 7000000000001"), "pmol_es_is")
    assert base.keys() == other.keys()
    for k in base:
        assert (base[k] is None and other[k] is None) or base[k] == pytest.approx(other[k], rel=1e-12)


def test_adding_an_export_changes_no_other_value(spark, sf0001):
    from labdata import files as lab_files
    from labdata import peaks as lab_peaks

    base = Assay.from_dir(spark, sf0001)
    t = base.tables
    # an invented extra export that reuses sample and compound names
    extra_peaks = lab_peaks(spark, [(99, 1, "PC 34:1", "COHORT_0000000.raw", "5000"),
                                    (99, 2, "PC 15:0-18:1(d7) ISTD", "COHORT_0000000.raw", "700")])
    extra_file = lab_files(spark, [(99, "lipid_curves_2025a.csv", 2.0)])
    more = type(t)(
        t.peak_exports.unionByName(extra_peaks),
        t.export_files.unionByName(extra_file),
        t.calibration_curves,
    )
    after = {k: v for k, v in _cells_with_export(Assay(more).corrected_cells).items() if k[0] != 99}
    before = _cells_with_export(base.corrected_cells)
    assert before and before.keys() == after.keys()
    for k in before:
        assert (before[k] is None and after[k] is None) or before[k] == pytest.approx(after[k], rel=1e-12)


def _cells_with_export(df):
    return {(r["export_id"], r["variable"], r["filename"]): r["pmol_es_is"] for r in df.collect()}


def test_export_csv_files_rejects_bad_mix_size(spark, tmp_path):
    from lipidgrid.plans.export import export_csv_files

    for bad in (0.0, -1.0, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            export_csv_files(spark, [str(tmp_path / "x.csv")], str(tmp_path / "c.csv"), bad, str(tmp_path / "o"))


def test_blank_subtraction_by_hand(spark):
    # Invented amounts: one blank, one sample measured less than the blank, one compound without a blank value.
    cells = spark.createDataFrame(
        [(1, "PC 1", "b", 2.0), (1, "PC 1", "s", 5.0), (1, "PC 2", "b", None), (1, "PC 2", "s", 1.0),
         (1, None, "b", 3.0), (1, None, None, 1.0), (2, "PC 1", "b", 9.0)],
        "export_id bigint, variable string, filename string, pmol_es_is double")
    typed = spark.createDataFrame(
        [(1, "b", "Blank"), (1, "b", "Unknown"), (1, "s", "Unknown"), (1, None, "Blank")],
        "export_id bigint, filename string, sample_type string")
    from lipidgrid.operators import reports

    got = {tuple(r) for r in reports.blank_subtraction(cells, typed).collect()}
    assert got == {(1, "PC 1", "s", 5.0, 2.0, 3.0), (1, "PC 2", "s", 1.0, None, None),
                   (1, None, None, 1.0, 3.0, -2.0), (2, "PC 1", "b", 9.0, None, None)}
