"""Study reports against rows worked out by hand."""

import datetime as dt

import pytest

from labdata import tables
from lipidgrid.operators import peaks as P
from lipidgrid.operators import reports as R

# lg(area) = lg(pmol) + 2: an area of 100 is 1 pmol.
CURVES = [("c.csv", 1, "PC", "lg(area)=1lg(pmol)+2", "PC", 1.0)]
RECOVERIES = "export_id long, line_no long, variable string, filename string, component string, recovery double"


def test_drift_numbers_samples_by_first_line_and_skips_unmeasured(spark):
    rows = [
        (1, 10, "PC ISTD", "b", "PC", 1.0), (1, 20, "PC ISTD", "a", "PC", None),
        (1, 30, "PC ISTD", "c", "PC", 0.5), (1, 31, "PC ISTD", "c", "PC", 0.7),
        (2, 1, "PC ISTD", None, None, 0.9), (2, 2, "PC ISTD", "x", None, float("inf")),
    ]
    got = {r["export_id"]: tuple(r)[3:] for r in R.standard_drift(spark.createDataFrame(rows, RECOVERIES)).collect()}
    assert got[1][:2] == (3, 2) and got[1][2:4] == pytest.approx((1.0, 0.6)) and got[1][4] is True
    assert got[2] == (2, 1, None, None, None)


def test_alignment_brings_batches_to_the_median_level(spark):
    cells = [(1, 10, "PC 1", "qc", 2.0), (1, 10, "PC 1", "s", 3.0), (2, 20, "PC 1", "qc", 4.0),
             (2, 20, "PC 1", "s", float("inf")), (2, 20, "PC 2", "s", 5.0)]
    latest = spark.createDataFrame(
        cells, "batch_id long, export_id long, variable string, filename string, pmol_es_is double")
    typed = spark.createDataFrame(
        [(10, "qc", "QC"), (20, "qc", "QC"), (20, "qc", "QC"), (20, None, "QC"), (20, "s", "Unknown")],
        "export_id long, filename string, sample_type string")
    got = {tuple(r)[:1] + tuple(r)[2:4]: tuple(r)[5:] for r in R.aligned_study_results(latest, typed).collect()}
    assert got == {(1, "PC 1", "qc"): (2.0, 3.0), (1, "PC 1", "s"): (2.0, 4.5), (2, "PC 1", "qc"): (4.0, 3.0),
                   (2, "PC 1", "s"): (4.0, float("inf")), (2, "PC 2", "s"): (None, None)}


def test_overview_counts_amounts_and_infinities_apart(spark):
    cells = [(1, 10, "PC 1", "s", 1.0), (1, 10, "PC 1", "t", None), (2, 20, "PC 1", "s", 3.0),
             (2, 20, "PC 1", "t", float("inf"))]
    latest = spark.createDataFrame(
        cells, "batch_id long, export_id long, variable string, filename string, pmol_es_is double")
    row = R.compound_overview(latest).first().asDict()
    assert row == {"variable": "PC 1", "batches": 2, "samples": 2, "inf_cells": 1, "mean_pmol": 2.0,
                   "min_pmol": 1.0, "max_pmol": 3.0, "median_pmol": 2.0}


def test_retention_time_outliers(spark):
    # Invented lines: (line_no, compound, rt); line 6 was delivered twice.
    lines = [(1, "PC 1", 5.0), (2, "PC 1", 5.02), (3, "PC 1", 5.11), (4, "PC 1", 4.8), (5, "PC 1", None),
             (6, "PC 2", 3.0), (6, "PC 2", 3.0), (7, "PC 2", 3.2), (8, " ", 9.0), (9, "PC 1", float("nan"))]
    rows = [(1, n, c, "s1", "1", rt, "Unknown") for n, c, rt in lines]
    peaks = spark.createDataFrame(
        rows, "export_id long, line_no long, compound string, filename string, area string, rt double, sample_type string")
    got = R.retention_time_outliers(P.typed_lines(peaks, extra=("rt",)), 0.1).collect()
    assert [tuple(r) for r in got] == [(1, 4, "PC 1", "s1", 4.8, 5.01, -0.21)]
