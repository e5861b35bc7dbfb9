"""Readers for the lab's Parquet tables.

Each reader selects only the columns the jobs use, so Catalyst prunes the
scan down to them (``ReadSchema`` in the plan) and pushes filters into it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PEAK_EXPORT_COLUMNS = (
    "export_id",
    "line_no",
    "compound",
    "filename",
    "area",
    "rt",
    "sample_type",
    "received_at",
)
EXPORT_FILE_COLUMNS = (
    "export_id",
    "batch_id",
    "export_version",
    "file_path",
    "header_line",
    "curve_file",
    "standard_size",
    "instrument",
    "exported_at",
)
CURVE_COLUMNS = ("curve_file", "line_no", "component", "formula", "applyto", "amount")
RUN_RECORD_COLUMNS = (
    "run_id",
    "export_id",
    "run_at",
    "curve_file",
    "standard_size",
    "status",
    "files_written",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def peak_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "peak_exports", PEAK_EXPORT_COLUMNS)


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files", EXPORT_FILE_COLUMNS)


def calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calibration_curves", CURVE_COLUMNS)


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_records", RUN_RECORD_COLUMNS)


@dataclass(frozen=True)
class LabTables:
    """The three inputs every quantification job starts from."""

    peak_exports: DataFrame
    export_files: DataFrame
    calibration_curves: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "LabTables":
        return cls(
            peak_exports(spark, data_dir),
            export_files(spark, data_dir),
            calibration_curves(spark, data_dir),
        )
