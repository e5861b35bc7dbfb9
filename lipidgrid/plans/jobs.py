"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a
DataFrame.

``data_dir`` holds the lab's Parquet tables (``peak_exports``,
``export_files``, ``calibration_curves``, ``run_records``). Jobs that only
compute are lazy; jobs that write (ingest, export, manifest, streams) do
their writing before returning a DataFrame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.operators import curves as C
from lipidgrid.operators import joins as J
from lipidgrid.operators import matrix as M
from lipidgrid.operators import peaks as P
from lipidgrid.operators import quantify as Q
from lipidgrid.operators import reports as R
from lipidgrid.operators import study
from lipidgrid.operators import validation as V
from lipidgrid.plans import delivered
from lipidgrid.plans import export as E
from lipidgrid.plans import storage as S
from lipidgrid.plans.assay import Assay
from lipidgrid.plans.file_check import check_files
from lipidgrid.sources import tables as T


# -- inputs as they are --------------------------------------------------
def area_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported area text of every line with its numeric value."""
    return P.area_values(T.peak_exports(spark, data_dir))


def compound_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve category and standard flag of every distinct compound label."""
    return P.compound_categories(T.peak_exports(spark, data_dir))


def export_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of every export's header line."""
    return V.export_header_columns(T.export_files(spark, data_dir))


def parsed_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and intercept of every calibration line."""
    return V.parsed_curves(T.calibration_curves(spark, data_dir))


def curve_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usability of every calibration file."""
    return V.curve_file_validation(T.calibration_curves(spark, data_dir))


def export_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Acceptance of every export file, with the reason for a rejection.
    Rejected exports are kept in the quarantine table of ``out_dir``."""
    a = Assay.from_dir(spark, data_dir)
    out_dir = out_dir or S.new_run_dir(spark, "export_validation")
    E.write_quarantine(V.rejected_exports(a.validation), f"{out_dir}/quarantine", a.accepted)
    return a.validation.select("export_id", "accepted", "reason")


def curve_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-to-curve lookup of every valid calibration file."""
    return C.curve_lookup(T.calibration_curves(spark, data_dir))


def export_curve_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows of each accepted export with amounts scaled by its mix size."""
    a = Assay.from_dir(spark, data_dir)
    return C.export_curve_lookup(a.accepted, a.lookup)


def overlapping_curve_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories claimed by two or more lines of one calibration file."""
    return C.overlapping_curve_items(C.curve_lookup(T.calibration_curves(spark, data_dir)))


# -- calibration and correction -------------------------------------------
def calibrated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted line paired with each matching curve, in pmol."""
    return Assay.from_dir(spark, data_dir).calibrated.select(
        "export_id", "line_no", "variable", "filename", "curve_line", "component",
        "is_standard", "pmol_es",
    )


def recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery of every calibrated internal-standard line."""
    return Assay.from_dir(spark, data_dir).recoveries.select(
        "export_id", "line_no", "variable", "filename", "component", "recovery"
    )


def correction_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reciprocal recovery per export, sample and component."""
    return Q.correction_factor(Assay.from_dir(spark, data_dir).factors)


def standard_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyte and standard rows that correction pairs, per sample and
    component: the fan-out a pairwise join would create."""
    cal = Assay.from_dir(spark, data_dir).calibrated
    g = cal.groupBy(*Q.SAMPLE_KEYS).agg(
        F.count(F.when(~F.col("is_standard"), 1)).alias("analytes"),
        F.count(F.when(F.col("is_standard"), 1)).alias("standards"),
    )
    return g.withColumn("pairs", F.col("analytes") * F.col("standards"))


# -- the five results -----------------------------------------------------
def raw_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw area per export, compound and sample, standards included."""
    return Assay.from_dir(spark, data_dir).raw_area_cells


def unquantified_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw area of compounds whose category has no curve."""
    return Assay.from_dir(spark, data_dir).unquantified_cells


def quantified_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean calibrated amount (pmol) per export, compound and sample."""
    return Assay.from_dir(spark, data_dir).quantified_cells


def standard_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated amounts of the internal standards, for review."""
    return Assay.from_dir(spark, data_dir).standard_cells


def corrected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery-corrected amount (pmol) of every analyte: the final matrix."""
    return Assay.from_dir(spark, data_dir).corrected_cells


def compound_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row order of every result matrix."""
    return Assay.from_dir(spark, data_dir).compound_axis


def sample_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column order of every result matrix."""
    return Assay.from_dir(spark, data_dir).sample_axis


# -- reviews and reports ----------------------------------------------------
def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected amounts summed per sample and lipid category."""
    return R.class_totals(Assay.from_dir(spark, data_dir).corrected_cells)


def recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery of each standard per export, for release review."""
    return R.recovery_summary(Assay.from_dir(spark, data_dir).recoveries)


def recovery_out_of_range(spark: SparkSession, data_dir: str, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Standard measurements whose recovery is missing or outside [low, high]."""
    return R.recovery_out_of_range(Assay.from_dir(spark, data_dir).recoveries, low, high)


def missing_standard_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose analytes have a curve but no usable internal standard."""
    return R.missing_standard_samples(Assay.from_dir(spark, data_dir).calibrated)


def replicate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound-sample pairs with several lines in an export (all exports)."""
    lines = T.peak_exports(spark, data_dir)
    typed = P.typed_lines(lines).select(*Q.CELL_KEYS, "line_no", "area_value")
    return R.replicate_peaks(J.deal(typed, lines.count(), *Q.CELL_KEYS))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export, the lines delivered more than once."""
    return R.repeated_lines(T.peak_exports(spark, data_dir))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, samples, compounds, unreadable areas and arrival times per export."""
    return R.export_profile(T.peak_exports(spark, data_dir), T.export_files(spark, data_dir))


def top_compounds_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five analytes with the highest corrected amount in each sample."""
    return R.top_compounds(Assay.from_dir(spark, data_dir).corrected_cells, k=5)


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw areas that changed between consecutive exports of a batch."""
    lines = P.typed_lines(T.peak_exports(spark, data_dir))
    cells = Q.cell_means(lines, "area_value", "area")
    return R.version_changes(cells, T.export_files(spark, data_dir))


def qc_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibility of each analyte across an export's QC injections."""
    a = Assay.from_dir(spark, data_dir)
    lines = P.typed_lines(a.tables.peak_exports, extra=("sample_type",))
    return R.qc_variation(a.corrected_cells, lines)


def retention_time_outliers(spark: SparkSession, data_dir: str, max_shift: float = 0.1) -> DataFrame:
    """Peaks that eluted away from their compound's usual retention time in the export."""
    return R.retention_time_outliers(P.typed_lines(T.peak_exports(spark, data_dir), extra=("rt",)), max_shift)


def late_lines(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Per export, lines that arrived over a day after the file was written, or before it."""
    return R.late_lines(T.peak_exports(spark, data_dir), T.export_files(spark, data_dir), hours)


def unmatched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound categories that found no calibration curve, per curve file."""
    return R.unmatched_categories(Assay.from_dir(spark, data_dir).unquantified_lines)


def near_miss_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched categories that differ from a curve item only by case or a parenthesis."""
    a = Assay.from_dir(spark, data_dir)
    return R.near_miss_compounds(a.unquantified_lines, a.lookup)


def curve_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each calibration line quantifies peaks."""
    a = Assay.from_dir(spark, data_dir)
    return R.curve_usage(a.lookup, a.accepted, a.calibrated)


def approx_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of samples each compound was detected in."""
    return R.approx_distinct_samples(P.typed_lines(T.peak_exports(spark, data_dir)))


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of peak areas per compound category."""
    return R.approx_area_quantiles(P.typed_lines(T.peak_exports(spark, data_dir)))


def approx_recovery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate recovery quantiles of each internal-standard component."""
    return R.approx_recovery_quantiles(Assay.from_dir(spark, data_dir).recoveries)


# -- matrices ----------------------------------------------------------------
def dense_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every result matrix, empty ones included."""
    return Assay.from_dir(spark, data_dir).dense_cells


def matrix_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of every matrix file, header (with byte-order mark) first."""
    a = Assay.from_dir(spark, data_dir)
    frames = E.matrix_frames(a.accepted).select("export_id", "suffix")
    rest = a.larger
    return M.header_lines(a.sample_axis, frames).unionByName(M.row_lines(a.whole_rows)).unionByName(
        M.row_lines(M.row_cells(rest.cells_long, rest.compound_axis, rest.sample_axis)))


def wide_matrix(spark: SparkSession, data_dir: str, export_id: int | None = None,
                suffix: str = M.FINAL_SUFFIX) -> DataFrame:
    """One export's result as a wide table (default: the final matrix of the
    accepted export with the smallest id)."""
    a = Assay.from_dir(spark, data_dir)
    if export_id is None:
        first = a.accepted.agg(F.min("export_id")).first()[0]
        if first is None:
            return spark.createDataFrame([], "variable string")
        export_id = first
    one = F.col("export_id") == F.lit(export_id)
    own = T.LabTables(a.tables.peak_exports.filter(one), a.tables.export_files, a.tables.calibration_curves)
    a = Assay(own, accepted=a.accepted.filter(one))
    return M.wide_matrix(a.cells_long, a.compound_axis, a.sample_axis, export_id, suffix)


# -- jobs that write -------------------------------------------------------
def ingest_peak_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed, categorised lines of accepted exports as a table
    partitioned by export, and return that table."""
    out_dir = out_dir or S.new_run_dir(spark, "ingest_peak_lines")
    written = E.write_lines(Assay.from_dir(spark, data_dir), f"{out_dir}/lines")
    return written.select(*E.LINE_COLUMNS)


def full_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write five matrix files and a manifest row per accepted export, and
    the quarantine list of rejected ones; return one row per file."""
    out_dir = out_dir or S.new_run_dir(spark, "full_export")
    return E.export_outputs(spark, Assay.from_dir(spark, data_dir), out_dir)


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all matrix files, read them back and compare every cell with the computed results."""
    out_dir = out_dir or S.new_run_dir(spark, "csv_roundtrip")
    written = full_export(spark, data_dir, out_dir)
    return check_files(spark, f"{out_dir}/files", written, dense_matrix_cells(spark, data_dir))


def run_manifest(spark: SparkSession, data_dir: str, manifest_path: str | None = None) -> DataFrame:
    """Write (or replace) one provenance row per accepted export and return
    the manifest rows of those exports."""
    path = manifest_path or f"{S.new_run_dir(spark, 'run_manifest')}/manifest"
    a = Assay.from_dir(spark, data_dir)
    E.write_manifest(a.accepted, path)
    return E.read_manifest(spark, path).join(a.accepted.select("export_id"), "export_id", "left_semi")


def restart_pending_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish what a stop left open: export every accepted export without a
    complete run, replace its partial files and append its run record.
    Returns the exports that were open before, and why."""
    out_dir = out_dir or S.new_run_dir(spark, "restart_pending_exports")
    a, earlier = Assay.from_dir(spark, data_dir), T.run_records(spark, data_dir)
    records = f"{out_dir}/run_records"
    S.shared_root(spark)
    pending = E.pending_exports(a.accepted, E.all_run_records(spark, earlier, records)).checkpoint()
    E.incremental_run(spark, a.tables, earlier, out_dir, records)
    return pending


def incremental_export_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export only the pending exports and append a run record for each."""
    out_dir = out_dir or S.new_run_dir(spark, "incremental_export_run")
    return E.incremental_run(
        spark,
        T.LabTables.load(spark, data_dir),
        T.run_records(spark, data_dir),
        out_dir,
        f"{out_dir}/run_records",
    )


def reprocess_late_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the files of exports that received lines after their last complete run."""
    return delivered.reprocess_late_exports(
        spark, T.LabTables.load(spark, data_dir), T.run_records(spark, data_dir),
        out_dir or S.new_run_dir(spark, "reprocess_late_exports"))


def _newest_only(a: Assay) -> Assay:
    """The same run over the newest accepted export of each batch alone."""
    newest = E.newest_exports(a.accepted).select("export_id")
    return Assay(a.tables, accepted=a.accepted.join(newest, "export_id", "left_semi"))


def latest_version_results(spark: SparkSession, data_dir: str, results_path: str | None = None) -> DataFrame:
    """Corrected cells of each batch's newest accepted export, upserted into
    a results table keyed by batch."""
    path = results_path or f"{S.new_run_dir(spark, 'latest_version_results')}/results"
    a = _newest_only(Assay.from_dir(spark, data_dir))
    return E.merge_latest(spark, a.corrected_cells, a.accepted, path)


def compound_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analyte across all batches' newest exports: coverage and amounts."""
    a = _newest_only(Assay.from_dir(spark, data_dir))
    latest = a.corrected_cells.join(a.accepted.select("batch_id", "export_id"), "export_id")
    return R.compound_overview(latest)


def blank_subtraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected amounts less the mean of the same export's blank injections."""
    a = Assay.from_dir(spark, data_dir)
    return R.blank_subtraction(a.corrected_cells, P.typed_lines(a.tables.peak_exports, extra=("sample_type",)))


def standard_drift(spark: SparkSession, data_dir: str, max_loss: float = 0.2) -> DataFrame:
    """Internal standards whose recovery falls along an export's injections."""
    return R.standard_drift(Assay.from_dir(spark, data_dir).recoveries, max_loss)


def export_summary_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports, lines and median recovery per instrument and month."""
    a = Assay.from_dir(spark, data_dir)
    return R.export_summary_by_instrument(
        a.tables.export_files, a.validation, a.tables.peak_exports, a.recoveries
    )


def delivered_vs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final amounts as last delivered beside what a run gives today."""
    a = Assay.from_dir(spark, data_dir)
    return delivered.delivered_vs_current(a.tables, a.accepted, T.run_records(spark, data_dir))


def aligned_study_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One study table of all batches' newest amounts, aligned by QC samples."""
    latest = latest_version_results(spark, data_dir)
    return R.aligned_study_results(latest, P.typed_lines(T.peak_exports(spark, data_dir), extra=("sample_type",)))


def _aligned_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The aligned study results, written once for the steps that read them several times."""
    aligned = aligned_study_results(spark, data_dir)
    aligned.write.parquet(f"{out_dir}/aligned")
    return spark.read.schema(aligned.schema).parquet(f"{out_dir}/aligned")


def study_release(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  max_cv: float = 0.3, min_share: float = 0.8) -> DataFrame:
    """Decide which analytes are reliable over the whole study, and write the
    study table (``out_dir/study_table``) with only those."""
    out_dir = out_dir or S.new_run_dir(spark, "study_release")
    typed = P.typed_lines(T.peak_exports(spark, data_dir), extra=("sample_type",))
    samples = study.study_samples(_aligned_table(spark, data_dir, out_dir), typed)
    S.shared_root(spark)
    verdicts = study.study_release(samples, max_cv, min_share).checkpoint()
    samples.filter("is_study").join(verdicts.filter("released").select("variable"), "variable", "left_semi").select(
        "batch_id", "filename", "variable", "aligned_pmol"
    ).write.parquet(f"{out_dir}/study_table")
    return verdicts


def study_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples of the study on its two main axes of variation."""
    return study.study_pca(_aligned_table(spark, data_dir, S.new_run_dir(spark, "study_pca")))


def drift_corrected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final amounts scaled to the QC injections measured around them."""
    a = Assay.from_dir(spark, data_dir)
    cells = a.result_cells.filter(F.col("matched") & ~F.col("is_standard"))
    return study.drift_corrected_results(cells, P.typed_lines(a.tables.peak_exports, extra=("sample_type",)))


def result_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak lines, standard lines and calibration lines behind every final amount."""
    return study.result_provenance(Assay.from_dir(spark, data_dir).calibrated_by_sample)
