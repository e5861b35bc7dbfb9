"""Spark jobs against their reference SQL, run by DuckDB on the same tables."""

import pytest

from labdata import sf_dir
from rowcompare import assert_same_rows, duck_rows
from lipidgrid.plans import jobs as J
from lipidgrid.plans import reference_sql as R

CASES = [
    ("area_values", R.AREA_VALUES_SQL),
    ("compound_categories", R.COMPOUND_CATEGORIES_SQL),
    ("parsed_curves", R.PARSED_CURVES_SQL),
    ("curve_file_validation", R.CURVE_FILE_VALIDATION_SQL),
    ("export_validation", R.EXPORT_VALIDATION_SQL),
    ("curve_lookup", R.CURVE_LOOKUP_SQL),
    ("export_curve_lookup", R.EXPORT_CURVE_LOOKUP_SQL),
    ("calibrated_lines", R.CALIBRATED_LINES_SQL),
    ("recoveries", R.RECOVERIES_SQL),
    ("raw_area_cells", R.RAW_AREA_CELLS_SQL),
    ("unquantified_cells", R.UNQUANTIFIED_CELLS_SQL),
    ("quantified_cells", R.QUANTIFIED_CELLS_SQL),
    ("standard_cells", R.STANDARD_CELLS_SQL),
    ("corrected_cells", R.CORRECTED_CELLS_SQL),
    ("standard_pairing", R.STANDARD_PAIRING_SQL),
    ("correction_factor", R.CORRECTION_FACTOR_SQL),
    ("export_header_columns", R.EXPORT_HEADER_COLUMNS_SQL),
    ("overlapping_curve_items", R.OVERLAPPING_CURVE_ITEMS_SQL),
    ("class_totals", R.CLASS_TOTALS_SQL),
    ("recovery_summary", R.RECOVERY_SUMMARY_SQL),
    ("recovery_out_of_range", R.RECOVERY_OUT_OF_RANGE_SQL),
    ("missing_standard_samples", R.MISSING_STANDARD_SAMPLES_SQL),
    ("replicate_peaks", R.REPLICATE_PEAKS_SQL),
    ("repeated_lines", R.REPEATED_LINES_SQL),
    ("export_profile", R.EXPORT_PROFILE_SQL),
    ("unmatched_categories", R.UNMATCHED_CATEGORIES_SQL),
    ("near_miss_compounds", R.NEAR_MISS_COMPOUNDS_SQL),
    ("curve_usage", R.CURVE_USAGE_SQL),
    ("late_lines", R.LATE_LINES_SQL),
    ("restart_pending_exports", R.RESTART_PENDING_EXPORTS_SQL),
    ("version_changes", R.VERSION_CHANGES_SQL),
    ("top_compounds_per_sample", R.TOP_COMPOUNDS_PER_SAMPLE_SQL),
    ("qc_variation", R.QC_VARIATION_SQL),
    ("latest_version_results", R.LATEST_VERSION_RESULTS_SQL),
    ("ingest_peak_lines", R.INGEST_PEAK_LINES_SQL),
    ("compound_axis", R.COMPOUND_AXIS_SQL),
    ("sample_axis", R.SAMPLE_AXIS_SQL),
    ("dense_matrix_cells", R.DENSE_MATRIX_CELLS_SQL),
    ("full_export", R.FULL_EXPORT_SQL),
    ("compound_overview", R.COMPOUND_OVERVIEW_SQL),
    ("standard_drift", R.STANDARD_DRIFT_SQL),
    ("export_summary_by_instrument", R.EXPORT_SUMMARY_BY_INSTRUMENT_SQL),
    ("delivered_vs_current", R.DELIVERED_VS_CURRENT_SQL),
    ("aligned_study_results", R.ALIGNED_STUDY_RESULTS_SQL),
    ("drift_corrected_results", R.DRIFT_CORRECTED_RESULTS_SQL),
    ("result_provenance", R.RESULT_PROVENANCE_SQL),
    ("study_release", R.STUDY_RELEASE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, name, sql, scale):
    d = sf_dir(scale)
    df = getattr(J, name)(spark, d)
    cols, want = duck_rows(sql, d)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], want, rel=1e-9)
