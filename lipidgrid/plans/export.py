"""Batch jobs that write: the typed line table, matrix files, the manifest,
run records and the by-batch results table.

A full export runs in these stages:

1. typed lines of accepted exports, partitioned by export (the ingest job);
2. the cells of all five results, from one grouping of the lines, which go
   straight into the next stage;
3. the text lines of every matrix file, written one file per matrix and
   moved to ``<stem><suffix>.csv``; exports of ordinary size are laid out and
   written by one task each;
4. a manifest row per export, replacing that export's earlier row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lipidgrid.operators import matrix as M
from lipidgrid.operators import validation as V
from lipidgrid.operators.joins import broadcast_if_small
from lipidgrid.plans import storage as S
from lipidgrid.plans.assay import Assay
from lipidgrid.plans.log_table import LogTable
from lipidgrid.sources.tables import LabTables

LINE_COLUMNS = (
    "export_id", "line_no", "variable", "filename", "area_value", "category", "is_standard", "rt",
)
LINE_TABLE_COLUMNS = LINE_COLUMNS + ("sample_type",)
RUN_RECORD_SCHEMA = (
    "run_id bigint, export_id bigint, run_at timestamp, curve_file string, "
    "standard_size double, status string, files_written int"
)


LINE_TABLE_SCHEMA = (
    "export_id bigint, line_no bigint, variable string, filename string, area_value double, "
    "category string, is_standard boolean, rt double, sample_type string"
)
MANIFEST_SCHEMA = "export_id bigint, batch_id bigint, curve_file string, standard_size double, run_at timestamp"
RESULTS_SCHEMA = (
    "batch_id bigint, export_id bigint, export_version int, variable string, filename string, "
    "pmol_es_is double, is_cell boolean"
)


# -- stage 1: typed lines ---------------------------------------------------
def write_lines(assay: Assay, path: str) -> DataFrame:
    """Write the typed lines of accepted exports, partitioned by export,
    and return the written table.

    Range partitioning on (export, line) splits a very large export over
    several tasks instead of sending it to one, and keeps each file in
    line order.
    """
    lines = assay.lines.select(*LINE_TABLE_COLUMNS)
    (
        lines.repartitionByRange("export_id", "line_no")
        .sortWithinPartitions("export_id", "line_no")
        .write.partitionBy("export_id")
        .parquet(path)
    )
    spark = lines.sparkSession
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(path).select(*LINE_TABLE_COLUMNS)


# -- stage 2 and 3: cells and matrix files ---------------------------------
def file_stem(file_path: F.Column) -> F.Column:
    """Last element of a path without its final extension."""
    name = F.regexp_extract(file_path, r"([^/\\]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def matrix_frames(accepted: DataFrame) -> DataFrame:
    """Every (accepted export, result) pair: five files per export."""
    sfx = F.explode(F.array(*[F.lit(s) for s in M.SUFFIXES])).alias("suffix")
    return accepted.select("export_id", "file_path", sfx)


def write_matrix_files(
    spark: SparkSession, lines: DataFrame, files_dir: str, staging: str, laid_out: DataFrame | None = None
) -> None:
    """Write every matrix's text lines, one file per matrix, then move each
    to ``files_dir/export_id=<id>/<stem><suffix>.csv``.

    ``lines`` are (export_id, suffix, line_no, text, output_name). All lines
    of one matrix go to one task so that the matrix is one file in order;
    the matrices themselves spread over all tasks. ``laid_out`` are more such
    lines, of other matrices, which lie together by matrix already and are
    written where they are.
    """
    def write(together: DataFrame) -> None:
        # The sort starts with the partition columns of the write, so the file
        # writer keeps this order instead of sorting again (which would not
        # keep line order).
        (
            together.sortWithinPartitions("export_id", "output_name", "line_no")
            .select("export_id", "output_name", "text")
            .write.mode("append").partitionBy("export_id", "output_name")
            .option("maxRecordsPerFile", 0)
            .text(staging)
        )

    write(lines.repartition("export_id", "output_name"))
    if laid_out is not None:
        write(laid_out)
    for part in S.glob(spark, f"{staging}/export_id=*/output_name=*/part-*"):
        export_dir, name_dir = part.split("/")[-3], part.split("/")[-2]
        name = _unescape_partition_value(name_dir.split("=", 1)[1])
        S.move_replacing(spark, part, f"{files_dir}/{export_dir}/{name}")
    S.remove_own(spark, staging)


def _unescape_partition_value(v: str) -> str:
    """Undo the %XX escaping Spark applies to partition folder names."""
    out, i = [], 0
    while i < len(v):
        if v[i] == "%" and _is_hex(v[i + 1:i + 3]):
            out.append(chr(int(v[i + 1:i + 3], 16)))
            i += 3
        else:
            out.append(v[i])
            i += 1
    return "".join(out)


def _is_hex(s: str) -> bool:
    return len(s) == 2 and all(c in "0123456789abcdefABCDEF" for c in s)


def export_outputs(
    spark: SparkSession, assay: Assay, out_dir: str, run_at=None, suffix_names: dict[str, str] | None = None
) -> DataFrame:
    """Write the five matrix files of every accepted export in ``assay``,
    the quarantine list and the manifest; return one row per export and
    result with the file name and the matrix size.

    ``out_dir`` holds what users read and what later runs replace:
    ``files/``, ``manifest/`` and ``quarantine/``. File texts
    go to a fresh folder per run first, which is removed once all files are
    in place.
    ``suffix_names`` renames the file suffixes (for example
    ``{"_matrix": "_final"}``); results keep their standard suffix.
    """
    work_dir = f"{out_dir}/_work/run-{uuid.uuid4().hex[:12]}"
    write_quarantine(V.rejected_exports(assay.validation), f"{out_dir}/quarantine", assay.accepted)

    rows = assay.compound_axis.select("export_id", "suffix", "variable", "row_rank")
    cols = assay.sample_axis.select("export_id", "suffix", "filename", "col_rank")

    accepted = broadcast_if_small(assay.accepted.select("export_id", "file_path"))
    names = {**{sfx: sfx for sfx in M.SUFFIXES}, **(suffix_names or {})}
    file_suffix = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])[F.col("suffix")]
    frames = matrix_frames(accepted).withColumn(
        "output_name", F.concat(file_stem(F.col("file_path")), file_suffix, F.lit(".csv"))
    )
    output_names = broadcast_if_small(frames.select("export_id", "suffix", "output_name"))

    def named(text: DataFrame) -> DataFrame:
        return text.join(output_names, ["export_id", "suffix"])

    # Exports of ordinary size are written by the task that laid them out.
    # Larger ones and matrices without rows are not among those rows.
    laid_out = rows.filter("row_rank = 1").join(assay.whole_exports, "export_id", "left_semi")
    rest, others = assay.larger, frames.join(laid_out, ["export_id", "suffix"], "left_anti")
    text = M.matrix_lines(rest.cells_long, rest.compound_axis, rest.sample_axis, others.select("export_id", "suffix"))
    write_matrix_files(
        spark, named(text), f"{out_dir}/files", f"{work_dir}/staging", named(M.file_lines(assay.whole_rows)))

    write_manifest(assay.accepted, f"{out_dir}/manifest", run_at)

    n_rows = rows.groupBy("export_id", "suffix").agg(F.count(F.lit(1)).alias("compounds"))
    n_cols = cols.groupBy("export_id", "suffix").agg(F.count(F.lit(1)).alias("samples"))
    zero = F.lit(0).cast("long")
    summary = (
        frames.join(n_rows, ["export_id", "suffix"], "left")
        .join(n_cols, ["export_id", "suffix"], "left")
        .select(
            "export_id",
            "suffix",
            "output_name",
            F.coalesce("compounds", zero).alias("compounds"),
            F.coalesce("samples", zero).alias("samples"),
        )
    )
    S.shared_root(spark)
    summary = summary.checkpoint()
    for held in (assay.whole_exports, assay.compound_axis, assay.sample_axis):
        held.unpersist()
    S.remove_own(spark, work_dir)
    return summary


def _quarantine(spark: SparkSession, path: str) -> LogTable:
    return LogTable(spark, path, "export_id bigint, file_path string, reason string", "export_id")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The exports that are rejected at present, with their reason."""
    return _quarantine(spark, path).current().filter(F.col("reason").isNotNull())


def write_quarantine(rejected: DataFrame, path: str, accepted: DataFrame | None = None) -> None:
    """Record rejected exports with their reason, replacing earlier rows of
    the same exports. An export in ``accepted`` that the table holds from an
    earlier run gets an empty reason, which releases it."""
    spark = rejected.sparkSession
    rows = rejected.select("export_id", "file_path", "reason")
    if accepted is not None and S.exists(spark, path):
        mended = accepted.select("export_id", "file_path").join(
            read_quarantine(spark, path).select("export_id"), "export_id", "left_semi")
        rows = rows.unionByName(mended.withColumn("reason", F.lit(None).cast("string")))
    _quarantine(spark, path).append(rows)


def export_csv_files(
    spark: SparkSession,
    export_paths,
    curve_path: str,
    standard_size: float,
    out_dir: str,
    suffix_names: dict[str, str] | None = None,
) -> DataFrame:
    """Raw instrument CSV exports and a calibration CSV in, five matrix
    files per export out (plus manifest and quarantine under ``out_dir``)."""
    from lipidgrid.sources import csv_exports

    if not (standard_size > 0 and standard_size < float("inf")):
        raise ValueError(f"standard_size must be a finite positive number, got {standard_size}")
    tables = csv_exports.read_exports(spark, export_paths, curve_path, standard_size)
    return export_outputs(spark, Assay(tables), out_dir, suffix_names=suffix_names)


# -- stage 4: manifest -------------------------------------------------------
def manifest_rows(accepted: DataFrame, run_at=None) -> DataFrame:
    """One provenance row per processed export; one run time for the run."""
    ts = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    return accepted.select(
        "export_id", "batch_id", "curve_file", "standard_size", ts.alias("run_at")
    )


def _manifest(spark: SparkSession, path: str) -> LogTable:
    return LogTable(spark, path, MANIFEST_SCHEMA, "export_id")


def write_manifest(accepted: DataFrame, path: str, run_at=None) -> None:
    """Write or replace the manifest rows of these exports; other exports keep theirs."""
    _manifest(accepted.sparkSession, path).append(manifest_rows(accepted, run_at))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The newest manifest row of each export."""
    return _manifest(spark, path).current()


# -- restarts ---------------------------------------------------------------
def pending_exports(accepted: DataFrame, run_records: DataFrame) -> DataFrame:
    """Accepted exports that still need a complete run.

    Done means a succeeded run that wrote all five files with the export's
    current curve file and mix size. The state says why an export is
    pending: never run, only incomplete runs, or complete runs with other
    settings.
    """
    rr = run_records.select(
        "export_id",
        F.col("run_at"),
        F.col("curve_file").alias("r_curve"),
        F.col("standard_size").alias("r_size"),
        ((F.col("status") == "succeeded") & (F.col("files_written") == 5)).alias("complete"),
    )
    j = accepted.select("export_id", "curve_file", "standard_size").join(rr, "export_id", "left")
    matches = (
        F.col("complete")
        & (F.col("r_curve") == F.col("curve_file"))
        & (F.col("r_size") == F.col("standard_size"))
    )
    g = j.groupBy("export_id").agg(
        F.count("run_at").alias("records"),
        F.max(F.coalesce(F.col("complete"), F.lit(False))).alias("any_complete"),
        F.max(F.coalesce(matches, F.lit(False))).alias("done"),
        F.max("run_at").alias("last_run_at"),
    )
    state = (
        F.when(F.col("records") == 0, "never_run")
        .when(~F.col("any_complete"), "incomplete")
        .otherwise("changed")
    )
    return g.filter(~F.col("done")).select("export_id", state.alias("state"), "last_run_at")


def all_run_records(spark: SparkSession, base: DataFrame, own_path: str | None) -> DataFrame:
    """Earlier run records plus those this job appended before."""
    cols = ("run_id", "export_id", "run_at", "curve_file", "standard_size", "status", "files_written")
    out = base.select(*cols)
    if own_path and S.exists(spark, own_path):
        out = out.unionByName(spark.read.parquet(own_path).select(*cols))
    return out


def incremental_run(
    spark: SparkSession, tables: LabTables, run_records: DataFrame, out_dir: str, records_path: str
) -> DataFrame:
    """Process only the pending exports, then append one run record each.

    Files are written first and records only afterwards, so a run stopped
    part-way leaves its exports pending and the next run redoes them.
    """
    assay = Assay(tables)
    records = all_run_records(spark, run_records, records_path)
    pending = pending_exports(assay.accepted, records).select("export_id")
    todo = assay.accepted.join(broadcast_if_small(pending), "export_id", "left_semi")
    S.shared_root(spark)
    todo = todo.checkpoint()
    if todo.isEmpty():
        return spark.createDataFrame([], RUN_RECORD_SCHEMA).select(
            "export_id", "run_id", "curve_file", "standard_size", "status", "files_written", "run_at"
        )
    return export_and_record(spark, tables, todo, records, out_dir, records_path)


def lines_of(peak_exports: DataFrame, exports: DataFrame) -> DataFrame:
    """The lines of some exports, picked where they are: the list of exports comes to them."""
    return peak_exports.join(broadcast_if_small(exports.select("export_id")), "export_id", "left_semi")


def export_and_record(
    spark: SparkSession, tables: LabTables, todo: DataFrame, records: DataFrame, out_dir: str, records_path: str
) -> DataFrame:
    """Export the accepted exports in ``todo`` from all their lines, then append and return their run records."""
    run_at = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    sub = Assay(LabTables(lines_of(tables.peak_exports, todo), tables.export_files, tables.calibration_curves), accepted=todo)
    export_outputs(spark, sub, out_dir, run_at=run_at).count()

    base_id = records.agg(F.max("run_id")).first()[0] or 0
    new = todo.select(
        (F.lit(base_id + 1) + F.monotonically_increasing_id()).alias("run_id"),
        "export_id",
        F.lit(run_at).cast("timestamp").alias("run_at"),
        "curve_file",
        "standard_size",
        F.lit("succeeded").alias("status"),
        F.lit(5).cast("int").alias("files_written"),
    )
    new.write.mode("append").parquet(records_path)
    return spark.read.parquet(records_path).filter(F.col("run_at") == F.lit(run_at)).join(
        todo.select("export_id"), "export_id", "left_semi"
    ).select("export_id", "run_id", "curve_file", "standard_size", "status", "files_written", "run_at")


# -- results table keyed by batch -------------------------------------------
def newest_exports(accepted: DataFrame) -> DataFrame:
    """Per batch, the accepted export with the highest version (then id)."""
    w = Window.partitionBy("batch_id").orderBy(F.col("export_version").desc(), F.col("export_id").desc())
    return (
        accepted.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("batch_id", "export_id", "export_version")
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The cells of a results table keyed by batch."""
    held = spark.read.schema(RESULTS_SCHEMA).parquet(path).filter("is_cell")
    return held.select("batch_id", "export_id", "variable", "filename", "pmol_es_is")


def merge_latest(spark: SparkSession, corrected: DataFrame, accepted: DataFrame, path: str) -> DataFrame:
    """Upsert corrected cells into a results table keyed by batch.

    For every batch in ``accepted`` whose newest export is newer than what
    the table holds (or the table lacks the batch), that batch's partition
    is replaced with the newest export's cells; rows of superseded exports
    disappear with it. Merging again, or in another order, changes nothing.
    Each partition has one row without a cell, so that a newest export
    without results still replaces the one before.
    """
    S.shared_root(spark)
    incoming = newest_exports(accepted)
    if S.exists(spark, path):
        held = spark.read.schema(RESULTS_SCHEMA).parquet(path).select(
            "batch_id", F.col("export_id").alias("h_export"), F.col("export_version").alias("h_version")
        ).distinct()
        newer = incoming.join(held, "batch_id", "left").filter(
            F.col("h_export").isNull()
            | (F.struct("export_version", "export_id") > F.struct("h_version", "h_export"))
        ).select("batch_id", "export_id", "export_version")
        incoming = newer.checkpoint()
    cells = corrected.join(broadcast_if_small(incoming), "export_id").select(
        "batch_id", "export_id", "export_version", "variable", "filename", "pmol_es_is", F.lit(True).alias("is_cell")
    )
    heads = incoming.select("batch_id", "export_id", "export_version", F.lit(False).alias("is_cell"))
    (
        cells.unionByName(heads, allowMissingColumns=True)
        .repartitionByRange("batch_id", "variable", "filename")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
    return read_results(spark, path)
