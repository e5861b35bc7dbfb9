"""Scalar rules: missing tokens, area parsing, categories, formulas, division."""

import math

import pytest
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X

INF = float("inf")


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


@pytest.mark.parametrize(
    "text,want",
    [
        ("1.2340E+05", 123400.0), ("-3.2", -3.2), ("0", 0.0), ("inf", INF), ("Infinity", INF),
        ("-inf", -INF), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("+7", 7.0),
        ("N/F", None), ("ND", None), ("NaN", None), ("NA", None), ("", None), (None, None),
        ("1,234.50", None), ("1d", None), ("1f", None), ("0x1p3", None), (" 12", None), ("12 ", None),
    ],
)
def test_area_value(spark, text, want):
    got = one(spark, X.area_value(F.col("v")), text)
    if want is None:
        assert got is None
    else:
        assert got == want


@pytest.mark.parametrize(
    "label,want",
    [
        ("PC 34:1", "PC"), ("PC(34:1)", "PC(34:1)"), ("pc 34:1", "pc"), ("PC　34:1", "PC"),
        ("PC 34:1", "PC"), ("  PC 34:1 ", "PC"), ("\tTG\t1", "TG"), ("   ", None), (None, None),
    ],
)
def test_category(spark, label, want):
    assert one(spark, X.category(F.col("v")), label) == want


@pytest.mark.parametrize("token", list(X.MISSING_TOKENS))
def test_missing_tokens_are_null(spark, token):
    assert one(spark, X.label(F.col("v")), token) is None


def test_other_labels_kept_exactly(spark):
    for v in (" NA", "na ", "QC_01.raw", "001", "variable"):
        assert one(spark, X.label(F.col("v")), v) == v


@pytest.mark.parametrize(
    "formula,a,b,bad",
    [
        ("fit: lg(area)=0.98lg(pmol)+3.1 R2=0.99", 0.98, 3.1, False),
        ("lg(area)=1lg(pmol)+2e-1", 1.0, 2.0, False),
        ("lg(area) = 1lg(pmol) + 2", None, None, False),
        ("lg(area)=lg(pmol)+2", None, None, False),
        ("lg(area)=1lg(pmol)-1", None, None, False),
        (None, None, None, False),
        ("lg(area)=1.2.3lg(pmol)+2", None, None, True),
        ("lg(area)=1lg(pmol)+2.4.", None, None, True),
    ],
)
def test_formula_parts(spark, formula, a, b, bad):
    ea, eb, ebad = X.formula_parts(F.col("v"))
    r = spark.createDataFrame([(formula,)], "v string").select(ea, eb, ebad).first()
    assert (r[0], r[1], r[2]) == (a, b, bad)


@pytest.mark.parametrize(
    "x,y,want",
    [(1.0, 0.0, INF), (-2.0, 0.0, -INF), (0.0, 0.0, None), (None, 1.0, None), (1.0, None, None),
     (INF, INF, None), (3.0, INF, 0.0), (1.0, 4.0, 0.25), (INF, 0.0, INF)],
)
def test_div(spark, x, y, want):
    got = spark.createDataFrame([(x, y)], "x double, y double").select(X.div("x", "y")).first()[0]
    assert got == want


@pytest.mark.parametrize(
    "area,a,b,want",
    [
        (0.0, 1.0, 2.0, 0.0),            # zero area is zero amount
        (-5.0, 1.0, 2.0, None),          # negative area has no amount
        (None, 1.0, 2.0, None),
        (1000.0, 0.0, 2.0, INF),         # zero slope, above the intercept
        (10.0, 0.0, 2.0, 0.0),           # zero slope, below
        (100.0, 0.0, 2.0, None),         # zero slope, equal
        (1000.0, 1.0, 2.0, 10.0),
        (1000.0, 2.0, 1.0, 10.0),
        (1000.0, None, 2.0, None),
    ],
)
def test_pmol_from_area(spark, area, a, b, want):
    got = spark.createDataFrame([(area, a, b)], "x double, a double, b double").select(
        X.pmol_from_area("x", "a", "b")
    ).first()[0]
    if want is None or math.isinf(want) or want == 0:
        assert got == want
    else:
        assert got == pytest.approx(want, rel=1e-12)


def test_header_names(spark):
    got = one(spark, X.header_names(F.col("v")), "﻿Compound , Filename ,Area,,RT ")
    assert got == ["Compound", "Filename", "Area", "", "RT"]


def test_strip_keeps_inner_space(spark):
    assert one(spark, X.strip_ws(F.col("v")), "\t Chol ester　") == "Chol ester"


def test_category_ends_at_any_white_space(spark):
    chars = [chr(i) for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000]
    rows = spark.createDataFrame([(c, f"{c}a{c}b") for c in chars], "c string, v string")
    got = dict(map(tuple, rows.select("c", X.category("v")).collect()))
    assert got == {c: "a" if c.isspace() else f"{c}a{c}b" for c in chars}
    stripped = dict(map(tuple, rows.select("c", X.strip_ws("v")).collect()))
    assert stripped == {c: f"a{c}b" if c.isspace() else f"{c}a{c}b" for c in chars}
