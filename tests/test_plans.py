"""Physical plans: built-in expressions only, no nested-loop joins, the
curve lookup broadcast, and scans that read only the needed columns."""

import re

import pytest

from labdata import files, peaks
from lipidgrid.operators import joins as J
from lipidgrid.plans import export as E
from lipidgrid.plans import jobs


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["raw_area_cells", "quantified_cells", "corrected_cells",
                                  "compound_axis", "top_compounds_per_sample", "class_totals"])
def test_no_python_and_no_nested_loops(spark, sf0001, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, bad


def test_curve_lookup_is_broadcast(spark, sf0001, capsys):
    text = plan_text(jobs.calibrated_lines(spark, sf0001), capsys)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, sf0001, capsys):
    text = plan_text(jobs.raw_area_cells(spark, sf0001), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    peak_scans = [s for s in schemas if "compound:" in s]
    assert peak_scans
    for s in peak_scans:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"export_id", "line_no", "compound", "filename", "area"}, cols


def test_tasks_grow_with_the_lines(spark):
    rows = spark.range(10)
    assert J.deal(rows, 100 * J.LINES_PER_TASK, "id").rdd.getNumPartitions() == 100
    assert J.deal(rows, 10, "id").rdd.getNumPartitions() <= 8


@pytest.mark.parametrize("name", ["corrected_cells", "class_totals", "top_compounds_per_sample", "result_provenance"])
def test_cells_are_made_where_their_sample_lies(spark, sf0001, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001), capsys)
    moved = re.findall(r"hashpartitioning\((.*?), \d+\)", text)
    by_line_keys = [re.sub(r"#\d+L?", "", m) for m in moved if "export_id" in m and "curve_file" not in m]
    assert by_line_keys and set(by_line_keys) == {"export_id, filename"}
    assert "SortMergeJoin" not in text


def test_replicates_move_lines_once(spark, sf0001, capsys):
    assert plan_text(jobs.replicate_peaks(spark, sf0001), capsys).count("hashpartitioning(") == 1


def test_blanks_are_subtracted_from_cells_computed_once(spark, sf0001, capsys):
    text = plan_text(jobs.blank_subtraction(spark, sf0001), capsys)
    assert len([s for s in re.findall(r"ReadSchema: struct<([^>]*)>", text) if "compound:" in s]) == 1


def test_lines_of_some_exports_are_picked_in_place(spark, capsys):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        own = E.lines_of(peaks(spark, [(1, 1, "PC 1", "s", "1"), (2, 1, "PC 1", "s", "1")]), files(spark, [(2, "c", 1.0)]))
        text = plan_text(own, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in text and "hashpartitioning(" not in text
    assert [r["export_id"] for r in own.collect()] == [2]
