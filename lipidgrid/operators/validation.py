"""Checks that decide which exports and calibration files can be processed.

An export is accepted when its header names ``Compound``, ``Filename`` and
``Area``, its mix size is a finite positive number, and it names a
calibration file that exists and is valid. Rejected exports keep a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X
from lipidgrid.operators.joins import broadcast_if_small

REQUIRED_COLUMNS = ("Compound", "Filename", "Area")


def export_header_columns(export_files: DataFrame) -> DataFrame:
    """Column names read from each export's header line."""
    names = X.header_names("header_line")
    has_required = F.lit(True)
    for name in REQUIRED_COLUMNS:
        has_required = has_required & F.array_contains(names, name)
    pos = F.array_position(names, "Area").cast("int")
    return export_files.select(
        "export_id",
        names.alias("names"),
        F.coalesce(has_required, F.lit(False)).alias("has_required"),
        F.when(pos > 0, pos).alias("area_position"),
    )


def parsed_curves(curves: DataFrame) -> DataFrame:
    """Slope and intercept of every calibration line."""
    a, b, bad = X.formula_parts("formula")
    return curves.select(
        "curve_file",
        "line_no",
        "component",
        a.alias("a"),
        b.alias("b"),
        F.col("amount").cast("double").alias("amount"),
        bad.alias("bad_number"),
    )


def curve_file_validation(curves: DataFrame) -> DataFrame:
    """One row per calibration file: whether it is usable, and why not.

    A file is invalid if a line has no ``applyto`` or a formula number with
    two dots. The reason is that of the earliest bad line; a line with both
    problems reports ``null_applyto``. Unparsed formulas do not invalidate.
    """
    a_txt = F.regexp_extract("formula", X.FORMULA_PATTERN, 1)
    _, _, bad = X.formula_parts("formula")
    problem = F.when(F.col("applyto").isNull(), "null_applyto").when(bad, "bad_number")
    first_problem = F.min(F.when(problem.isNotNull(), F.struct(F.col("line_no"), problem.alias("p"))))
    unparsed = F.coalesce(a_txt == "", F.lit(True))
    return (
        curves.groupBy("curve_file")
        .agg(
            first_problem.alias("fp"),
            F.count(F.lit(1)).alias("curves"),
            F.count(F.when(unparsed, 1)).alias("unparsed"),
        )
        .select(
            "curve_file",
            F.col("fp").isNull().alias("valid"),
            F.col("fp.p").alias("reason"),
            "curves",
            "unparsed",
        )
    )


def export_validation(export_files: DataFrame, curves: DataFrame) -> DataFrame:
    """Acceptance of every export with the first failing check as reason.

    Checks, in order: ``missing_column``, ``bad_standard_size``,
    ``unknown_curve_file``, ``invalid_curve_file``. The rejected rows are
    the quarantine list of a run.
    """
    headers = export_header_columns(export_files).select("export_id", "has_required")
    files = broadcast_if_small(
        curve_file_validation(curves).select(
            F.col("curve_file").alias("known_file"), F.col("valid").alias("file_valid")
        )
    )
    df = (
        export_files.select("export_id", "batch_id", "export_version", "file_path",
                            "curve_file", "standard_size")
        .join(headers, "export_id", "left")
        .join(files, F.col("curve_file") == F.col("known_file"), "left")
    )
    reason = (
        F.when(~F.coalesce(F.col("has_required"), F.lit(False)), "missing_column")
        .when(~X.positive_finite("standard_size"), "bad_standard_size")
        .when(F.col("known_file").isNull(), "unknown_curve_file")
        .when(~F.col("file_valid"), "invalid_curve_file")
    )
    return df.select(
        "export_id",
        "batch_id",
        "export_version",
        "file_path",
        "curve_file",
        "standard_size",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def accepted_exports(validation: DataFrame) -> DataFrame:
    """Exports that pass every check, with what processing needs of them."""
    return validation.filter("accepted").select(
        "export_id", "batch_id", "export_version", "file_path", "curve_file", "standard_size"
    )


def rejected_exports(validation: DataFrame) -> DataFrame:
    """Quarantine list: exports that failed a check, with the reason."""
    return validation.filter(~F.col("accepted")).select("export_id", "file_path", "reason")
