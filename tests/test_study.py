"""Study release reports against small rows and a plain numpy decomposition."""

import numpy as np
import pytest

from labdata import sf_dir
from lipidgrid.operators import study
from lipidgrid.plans import jobs as J

ALIGNED = "batch_id long, filename string, variable string, aligned_pmol double"


def numpy_places(rows):
    """Samples on the first two singular vectors of the centred log amounts."""
    usable = {(r[0], r[1], r[2]): np.log10(r[3]) for r in rows if r[1] and r[3] and 0 < r[3] < np.inf}
    samples, variables = sorted({k[:2] for k in usable}), sorted({k[2] for k in usable})
    x = np.full((len(samples), len(variables)), np.nan)
    for (batch, name, variable), value in usable.items():
        x[samples.index((batch, name)), variables.index(variable)] = value
    x = np.nan_to_num(x - np.nanmean(x, axis=0))
    axes = np.linalg.svd(x, full_matrices=False)[2][:2]
    axes = axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    return dict(zip(samples, (x @ axes.T).tolist()))


def test_pca_equals_numpy_and_ignores_unusable_amounts(spark):
    rng = np.random.default_rng(5)
    rows = [(b, f"s{i}", f"PC {v}", float(np.exp(rng.normal(v * i / 9, 1)))) for b in (1, 2) for i in range(9) for v in range(6)]
    rows += [(1, None, "PC 1", 5.0), (3, "t", "PC 1", 0.0), (1, "s1", "PC 9", float("inf")), (3, "u", "PC 2", None)]
    rows[7] = rows[7][:3] + (None,)
    got = {(r[0], r[1]): [r[2], r[3]] for r in study.study_pca(spark.createDataFrame(rows, ALIGNED)).collect()}
    want = numpy_places(rows)
    assert got.keys() == want.keys() and len(got) == 18
    assert np.allclose([got[k] for k in want], list(want.values()), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, "s", "PC 1", 2.0)], [(1, "s", "PC 1", 2.0), (1, "s", "PC 2", 3.0)]])
def test_pca_of_fewer_than_two_samples_is_the_origin(spark, rows):
    got = study.study_pca(spark.createDataFrame(rows, ALIGNED)).collect()
    assert [tuple(r) for r in got] == [(1, "s", 0.0, 0.0)][:len(rows)]


def test_drift_follows_neighbouring_qc_samples(spark):
    # Sample c lies half way between two QC injections whose signal halves.
    cells = [(1, "PC 1", f, n, p) for f, n, p in [
        ("a", 3, 8.0), ("q1", 5, 4.0), ("c", 6, 6.0), ("q2", 9, 2.0), ("d", 12, None), ("e", 13, float("inf"))]]
    cells.append((1, "PC 2", "c", 7, 1.0))
    typed = spark.createDataFrame(
        [(1, "q1", "QC"), (1, "q1", "Unknown"), (1, "q2", "QC"), (1, None, "QC"), (2, "c", "QC")],
        "export_id long, filename string, sample_type string")
    frame = spark.createDataFrame(cells, "export_id long, variable string, filename string, line_no long, pmol_es_is double")
    got = {tuple(r)[1:3]: (r[3], *r[5:]) for r in study.drift_corrected_results(frame, typed).collect()}
    assert got == {
        ("PC 1", "a"): (1, 4.0, 6.0), ("PC 1", "q1"): (2, 4.0, 3.0), ("PC 1", "c"): (3, 3.0, 6.0),
        ("PC 1", "q2"): (4, 2.0, 3.0), ("PC 1", "d"): (5, 2.0, None), ("PC 1", "e"): (6, 2.0, float("inf")),
        ("PC 2", "c"): (1, None, None)}


def test_study_table_holds_released_analytes_only(spark, tmp_path):
    verdicts = J.study_release(spark, sf_dir("sf0.001"), str(tmp_path), max_cv=0.5, min_share=0.5).collect()
    released = {r["variable"] for r in verdicts if r["released"]}
    table = spark.read.parquet(f"{tmp_path}/study_table")
    assert released and {r[0] for r in table.select("variable").distinct().collect()} == released
    assert table.filter("filename IS NULL").isEmpty()
