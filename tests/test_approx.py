"""Sketch-based summaries against exact values computed by brute force."""

import math

import pytest

from lipidgrid.plans import jobs
from lipidgrid.plans.assay import Assay


def exact_quantile(sorted_vals, p):
    """Smallest value with at least max(1, ceil(p * n)) values at or below it."""
    n = len(sorted_vals)
    k = max(1, math.ceil(p * n))
    return sorted_vals[k - 1]


def check_quantiles(rows, key, exact_groups, probs, names):
    assert {r[key] for r in rows} == set(exact_groups)
    for r in rows:
        vals = sorted(exact_groups[r[key]])
        assert r["n"] == len(vals)
        for p, name in zip(probs, names):
            lo = exact_quantile(vals, max(0.0, p - 0.01))
            hi = exact_quantile(vals, min(1.0, p + 0.01))
            assert lo <= r[name] <= hi, (r[key], name, lo, r[name], hi)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_area_quantiles(spark, scale):
    from labdata import sf_dir

    d = sf_dir(scale)
    from lipidgrid.operators import peaks as P
    from lipidgrid.sources import tables as T

    typed = P.typed_lines(T.peak_exports(spark, d)).select("category", "area_value").toPandas()
    typed = typed[typed.area_value.notna() & (typed.area_value > 0) & (typed.area_value < math.inf)]
    groups = {k if not (isinstance(k, float) and math.isnan(k)) else None: list(g.area_value)
              for k, g in typed.groupby("category", dropna=False)}
    rows = jobs.approx_area_quantiles(spark, d).collect()
    check_quantiles(rows, "category", groups, (0.1, 0.5, 0.9), ("p10", "p50", "p90"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recovery_quantiles(spark, scale):
    from labdata import sf_dir

    d = sf_dir(scale)
    rec = Assay.from_dir(spark, d).recoveries.select("component", "recovery").toPandas()
    rec = rec[rec.recovery.notna() & rec.recovery.abs().lt(math.inf)]
    groups = {k if isinstance(k, str) else None: list(g.recovery) for k, g in rec.groupby("component", dropna=False)}
    rows = jobs.approx_recovery_quantiles(spark, d).collect()
    check_quantiles(rows, "component", groups, (0.05, 0.5, 0.95), ("p05", "p50", "p95"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_samples_within_five_percent(spark, scale):
    from labdata import sf_dir
    from lipidgrid.operators import peaks as P
    from lipidgrid.sources import tables as T

    d = sf_dir(scale)
    t = P.typed_lines(T.peak_exports(spark, d)).select("variable", "export_id", "filename", "area_value").toPandas()
    t = t[t.area_value.notna() & (t.area_value > 0)]
    t["filename"] = t["filename"].astype(object).where(t["filename"].notna(), "\0null")
    exact = t.groupby("variable", dropna=False).apply(
        lambda g: len(set(zip(g.export_id, g.filename))), include_groups=False
    )
    exact = {(k if isinstance(k, str) else None): v for k, v in exact.items()}
    rows = {r["variable"]: r["samples"] for r in jobs.approx_distinct_samples(spark, d).collect()}
    assert set(rows) == set(exact)
    for k, v in exact.items():
        assert abs(rows[k] - v) <= 0.05 * v, (k, rows[k], v)
