"""Small invented lab tables for unit tests."""

import datetime as dt
import os

from lipidgrid.sources.tables import LabTables

PEAK_SCHEMA = (
    "export_id bigint, line_no bigint, compound string, filename string, area string, "
    "rt double, sample_type string, received_at timestamp"
)
FILE_SCHEMA = (
    "export_id bigint, batch_id bigint, export_version int, file_path string, header_line string, "
    "curve_file string, standard_size double, instrument string, exported_at timestamp"
)
CURVE_SCHEMA = "curve_file string, line_no int, component string, formula string, applyto string, amount double"
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def sf_dir(name: str) -> str:
    """A folder of the test tables, which TEST_DATA_DIR holds."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def peaks(spark, rows):
    """rows: (export_id, line_no, compound, filename, area[, sample_type])"""
    full = []
    for r in rows:
        st = r[5] if len(r) > 5 else "Unknown"
        full.append((r[0], r[1], r[2], r[3], r[4], 1.0, st, T0 + dt.timedelta(minutes=r[1])))
    return spark.createDataFrame(full, PEAK_SCHEMA)


def files(spark, rows):
    """rows: (export_id, curve_file, standard_size[, header, batch_id, version])"""
    full = []
    for r in rows:
        header = r[3] if len(r) > 3 else "Compound,Filename,Area"
        batch = r[4] if len(r) > 4 else r[0]
        version = r[5] if len(r) > 5 else 1
        full.append((r[0], batch, version, f"/x/export {r[0]}.csv", header, r[1], r[2], "QQQ", T0))
    return spark.createDataFrame(full, FILE_SCHEMA)


def curves(spark, rows):
    """rows: (curve_file, line_no, component, formula, applyto, amount)"""
    return spark.createDataFrame(rows, CURVE_SCHEMA)


def tables(spark, peak_rows, file_rows, curve_rows):
    return LabTables(peaks(spark, peak_rows), files(spark, file_rows), curves(spark, curve_rows))
