"""Readers for raw instrument CSV exports and calibration CSV files.

Exports from different instrument methods may order their columns
differently, so each line picks ``Compound``, ``Filename``, ``Area`` (and
optional ``RT`` / ``Sample Type``) by name through its own file's header.
All of it is one distributed scan: no file is opened on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X
from lipidgrid.sources.csv_records import csv_fields, read_csv_files
from lipidgrid.sources.tables import LabTables

REQUIRED = ("Compound", "Filename", "Area")


def _names(header: str) -> Column:
    """Trimmed header names by position."""
    return F.transform(csv_fields(F.col(header)), X.strip_ws)


def _pick(name: str) -> Column:
    """The field of a record under a header name; NULL if the file or the record lacks it."""
    return F.get("fields", F.nullif(F.array_position("names", name), F.lit(0)).cast("int") - 1)


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumns({"names": _names("header"), "fields": csv_fields(F.col("text"))})


def import_peak_lines(spark: SparkSession, paths, report_path: str | None = None) -> DataFrame:
    """Instrument CSV files as typed peak lines: file_path, record_no, variable, filename, area_value.

    One row per record of each file whose header has all three columns.
    Records are numbered from 1, however many text lines they span. The
    other files, and the columns that each lacks, are written to
    ``report_path`` if given (file_path, missing).
    """
    found = read_csv_files(spark, paths)
    missing = F.array_except(F.array(*map(F.lit, REQUIRED)), "names")
    if report_path:
        lacking = found.files.withColumn("names", _names("header")).select("file_path", missing.alias("missing"))
        lacking.where(F.size("missing") > 0).write.parquet(report_path)
    return _with_fields(found.records).where(F.size(missing) == 0).select(
        "file_path", "record_no", X.label(_pick("Compound")).alias("variable"),
        X.label(_pick("Filename")).alias("filename"), X.area_value(_pick("Area")).alias("area_value"))


def read_exports(
    spark: SparkSession,
    export_paths,
    curve_path: str,
    standard_size: float,
) -> LabTables:
    """Raw CSV exports and one calibration CSV as the lab's three tables.

    Each export file becomes one export (id: a hash of its path) that uses
    ``curve_path`` and ``standard_size``. Validation then applies as for
    any export: a file without ``Area`` in its header is rejected.
    """
    exports = read_csv_files(spark, export_paths)
    export_id = F.xxhash64("file_path")
    curve_name = curve_path.rstrip("/").split("/")[-1]
    export_files = exports.files.select(
        export_id.alias("export_id"),
        export_id.alias("batch_id"),
        F.lit(1).alias("export_version"),
        "file_path",
        F.col("header").alias("header_line"),
        F.lit(curve_name).alias("curve_file"),
        F.lit(float(standard_size)).alias("standard_size"),
        F.lit(None).cast("string").alias("instrument"),
        F.current_timestamp().alias("exported_at"),
    )
    peak_exports = _with_fields(exports.records).select(
        export_id.alias("export_id"),
        (F.col("record_no") + 1).alias("line_no"),
        _pick("Compound").alias("compound"),
        _pick("Filename").alias("filename"),
        _pick("Area").alias("area"),
        _pick("RT").try_cast("double").alias("rt"),
        _pick("Sample Type").alias("sample_type"),
        F.current_timestamp().alias("received_at"),
    )
    return LabTables(peak_exports, export_files, read_curves(spark, curve_path))


def read_curves(spark: SparkSession, path: str) -> DataFrame:
    """A calibration CSV (``component``, ``formula``, ``applyto``,
    ``amount``) as ``calibration_curves`` rows. Missing tokens are NULL in
    every column; another non-numeric amount is an error, as the file is
    unusable."""
    name = path.rstrip("/").split("/")[-1]
    return _with_fields(read_csv_files(spark, path).records).select(
        F.lit(name).alias("curve_file"),
        F.col("record_no").cast("int").alias("line_no"),
        *[X.label(_pick(c)).alias(c) for c in ("component", "formula", "applyto")],
        X.label(_pick("amount")).cast("double").alias("amount"),
    )
