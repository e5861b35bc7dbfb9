"""Typed peak lines: labels cleaned, areas as numbers, categories derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X
from lipidgrid.operators.joins import maybe_broadcast


def area_values(peak_exports: DataFrame) -> DataFrame:
    """Area text of every line with its numeric value (NULL if unreadable)."""
    return peak_exports.select(
        "export_id",
        "line_no",
        F.col("area").alias("area_text"),
        X.area_value("area").alias("area_value"),
    )


def typed_lines(peak_exports: DataFrame, extra=()) -> DataFrame:
    """Peak lines with ``variable``, ``filename``, ``area_value``,
    ``category`` and ``is_standard``; ``extra`` columns are carried along."""
    base = peak_exports.select(
        "export_id",
        "line_no",
        X.label("compound").alias("variable"),
        X.label("filename").alias("filename"),
        X.area_value("area").alias("area_value"),
        *extra,
    )
    return base.select(
        "export_id",
        "line_no",
        "variable",
        "filename",
        "area_value",
        X.category("variable").alias("category"),
        X.is_standard("variable").alias("is_standard"),
        *extra,
    )


def compound_categories(peak_exports: DataFrame) -> DataFrame:
    """Category and standard flag of every distinct compound label."""
    per_label = (
        peak_exports.select(X.label("compound").alias("variable"))
        .groupBy("variable")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return per_label.select(
        "variable",
        X.category("variable").alias("category"),
        X.is_standard("variable").alias("is_standard"),
        "lines",
    )


def accepted_lines(lines: DataFrame, accepted: DataFrame, small: bool | None = None) -> DataFrame:
    """Lines of accepted exports, tagged with the export's curve file and
    mix size. Lines of rejected exports drop out here."""
    meta = maybe_broadcast(
        accepted.select("export_id", "batch_id", "curve_file", "standard_size"), small
    )
    return lines.join(meta, "export_id")
