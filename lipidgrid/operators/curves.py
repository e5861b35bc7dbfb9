"""Calibration curves expanded into a lookup from category to curve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X
from lipidgrid.operators.joins import broadcast_if_small
from lipidgrid.operators.validation import curve_file_validation


def curve_lookup(curves: DataFrame) -> DataFrame:
    """One row per line of a valid calibration file and ``applyto`` item.

    Items are split on the ASCII comma only and trimmed of Unicode
    whitespace; empty and repeated items stay, so a category named twice
    duplicates the peaks it matches (and the cells average the copies).
    """
    valid = broadcast_if_small(
        curve_file_validation(curves).filter("valid").select("curve_file")
    )
    a, b, _ = X.formula_parts("formula")
    return (
        curves.join(valid, "curve_file", "left_semi")
        .select(
            "curve_file",
            "line_no",
            "component",
            a.alias("a"),
            b.alias("b"),
            F.col("amount").cast("double").alias("amount"),
            F.posexplode(F.split("applyto", ",", -1)).alias("pos", "item"),
        )
        .select(
            "curve_file",
            "line_no",
            (F.col("pos") + 1).cast("int").alias("item_no"),
            X.strip_ws("item").alias("category"),
            "component",
            "a",
            "b",
            "amount",
        )
    )


def export_curve_lookup(accepted: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lookup rows of each accepted export's curve file, amounts scaled by
    the export's mix size."""
    return accepted.select("export_id", "curve_file", "standard_size").join(
        broadcast_if_small(lookup), "curve_file"
    ).select(
        "export_id",
        "line_no",
        "item_no",
        "category",
        "component",
        "a",
        "b",
        (F.col("amount") * F.col("standard_size")).alias("scaled_amount"),
    )


def overlapping_curve_items(lookup: DataFrame) -> DataFrame:
    """Categories claimed by more than one lookup row of one file."""
    return (
        lookup.filter(F.col("category") != "")
        .groupBy("curve_file", F.col("category").alias("item"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.array_sort(F.collect_set("line_no")).alias("curve_lines"),
        )
        .filter(F.col("claims") > 1)
    )
