"""Matrices move their lines and cells as seldom as they can."""

import re

import pytest
from pyspark.sql import functions as F

from labdata import tables
from lipidgrid.operators import joins
from lipidgrid.operators import matrix as M
from lipidgrid.plans.assay import Assay

CURVES = [("c.csv", 1, "PC", "lg(area)=1lg(pmol)+2", "PC", 5.0)]


@pytest.fixture()
def assay(spark, monkeypatch):
    """A run whose axes count as too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(1, i, c, f, str(10 * i)) for i, (c, f) in enumerate([("PC 1", "s1"), ("PC ISTD", "s1"), (None, None)])]
    a = Assay(tables(spark, rows, [(1, "c.csv", 2.0)], CURVES))
    assert a.lookup_is_small and a.accepted_is_small
    monkeypatch.setattr(M, "broadcast_if_small", lambda df: joins.maybe_broadcast(df, False))
    yield a
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_moved_once_for_all_cells(assay):
    assert len(re.findall(r"Exchange hashpartitioning\(", _plan(assay.result_cells).split("InMemoryRelation")[0])) == 1


def _exchanges(df) -> int:
    """Shuffles on the way of the lines, without those of cached or joined tables."""
    return len(re.findall(r"Exchange hashpartitioning\(", _plan(df).split("InMemoryRelation")[0]))


def test_an_ordinary_export_is_laid_out_where_its_lines_are(assay):
    assert _exchanges(assay.whole_rows) == 1
    assert _exchanges(M.file_lines(assay.whole_rows)) == 1


@pytest.mark.parametrize("whole", [0, M.WHOLE_LINES])
def test_exports_of_any_size_give_the_same_matrices(assay, monkeypatch, whole):
    monkeypatch.setattr(M, "WHOLE_LINES", whole)
    assert assay.whole_exports.count() == (whole > 0)
    raw = assay.dense_cells.filter(F.col("suffix") == M.RAW_SUFFIX).orderBy("row_rank", "col_rank")
    assert [tuple(r)[2:] for r in raw.collect()] == [
        (1, 1, "PC 1", "s1", 0.0), (1, 2, "PC 1", None, None), (2, 1, "PC ISTD", "s1", 10.0),
        (2, 2, "PC ISTD", None, None), (3, 1, None, "s1", None), (3, 2, None, None, 20.0)]


def test_the_dense_grid_is_not_moved(assay):
    dense = M.dense_cells(assay.cells_long, assay.compound_axis, assay.sample_axis)
    assert "Exchange" not in _plan(dense).split("Generate posexplode")[0]
    assert dense.count() == 3 * 2 + 1 + 2 + 1 + 1


def test_a_wide_table_needs_no_expression_per_sample(assay):
    wide = M.wide_matrix(assay.cells_long, assay.compound_axis, assay.sample_axis, 1, M.RAW_SUFFIX)
    assert "pivotfirst" not in _plan(wide)
    assert [tuple(r) for r in wide.collect()] == [("PC 1", 0.0, None), ("PC ISTD", 10.0, None), (None, None, 20.0)]
