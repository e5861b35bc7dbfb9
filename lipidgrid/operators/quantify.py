"""Calibration and internal-standard correction of peak lines.

Calibration joins each line to every lookup row of its export's curve file
whose item equals the line's category, and inverts the log-log curve:
``pmol_es = 10 ** ((log10(area) - b) / a)``.

Correction divides each analyte's amount by the recovery of the internal
standards measured in the same sample for the same component. When one
sample has several such standards, the corrected value of a line is the mean
of ``pmol_es / recovery`` over all of them. Rather than emitting every
(analyte, standard) pair, the standards of a (export, sample, component) are
first reduced to a small summary (counts by kind and the sum of reciprocal
recoveries), and each analyte line takes its values from that summary. The
per-line sum and count of the pair values follow exactly from the summary,
so the correction needs no pairwise fan-out however many standards a sample
has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X
from lipidgrid.operators.joins import maybe_broadcast

SAMPLE_KEYS = ("export_id", "filename", "component")
CELL_KEYS = ("export_id", "variable", "filename")


def calibrate(
    lines: DataFrame, lookup: DataFrame, small: bool | None = None, keep_unmatched: bool = False
) -> DataFrame:
    """Pair each accepted line with every matching lookup row.

    ``lines`` carry ``curve_file`` and ``standard_size`` (see
    ``accepted_lines``); ``lookup`` is ``curve_lookup``. A line matched
    through two items is two rows. ``small`` says whether the lookup may be
    broadcast (None: check its size). With ``keep_unmatched`` lines without a
    curve stay; ``matched`` tells them apart, and ``counts_once`` is true for
    one row of each line.
    """
    extra = []
    if keep_unmatched:
        items = Window.partitionBy("curve_file", "category").orderBy("line_no", "item_no")
        extra = [(F.row_number().over(items) == 1).alias("counts_once")]
    curves = maybe_broadcast(
        lookup.select(
            *extra,
            F.col("curve_file").alias("lk_file"),
            F.col("category").alias("lk_category"),
            F.col("line_no").alias("curve_line"),
            "component",
            "a",
            "b",
            "amount",
        ),
        small,
    )
    joined = lines.join(
        curves,
        (F.col("curve_file") == F.col("lk_file")) & (F.col("category") == F.col("lk_category")),
        "left" if keep_unmatched else "inner",
    )
    if keep_unmatched:
        joined = joined.withColumns({
            "matched": F.col("lk_file").isNotNull(), "counts_once": F.coalesce("counts_once", F.lit(True))})
    return joined.drop("lk_file", "lk_category").withColumns(
        {
            "pmol_es": X.pmol_from_area("area_value", "a", "b"),
            "scaled_amount": F.col("amount") * F.col("standard_size"),
        }
    )


def unquantified(lines: DataFrame, lookup: DataFrame, small: bool | None = None) -> DataFrame:
    """Lines whose category is NULL or names no item of their curve file."""
    items = maybe_broadcast(
        lookup.select(
            F.col("curve_file").alias("lk_file"), F.col("category").alias("lk_category")
        ).distinct(),
        small,
    )
    return lines.join(
        items,
        (F.col("curve_file") == F.col("lk_file")) & (F.col("category") == F.col("lk_category")),
        "left_anti",
    )


def recoveries(calibrated: DataFrame) -> DataFrame:
    """Recovery of every calibrated internal-standard row: measured amount
    over the spiked amount, by the IEEE division rule (not capped)."""
    return calibrated.filter("is_standard").withColumn(
        "recovery", X.div("pmol_es", "scaled_amount")
    )


def recovery_factors(recs: DataFrame) -> DataFrame:
    """Per export, sample and component: the standards' recoveries reduced
    to what the correction needs.

    ``n_pos``/``n_neg`` count finite non-zero recoveries by sign, ``inv_sum``
    is the sum of their reciprocals, ``n_zero`` and ``n_inf`` count zero and
    infinite recoveries, ``n_null`` the missing ones, ``standards`` all rows.
    """
    r = F.col("recovery")
    summary = {name: total.alias(name) for name, total in _recovery_totals(r).items()}
    summary["inv_sum"] = F.coalesce(_recovery_totals(r)["inv_sum"], F.lit(0.0)).alias("inv_sum")
    return recs.groupBy(*SAMPLE_KEYS).agg(
        F.count(F.lit(1)).alias("standards"),
        *summary.values(),
        F.count(F.when(r.isNull(), 1)).alias("n_null"),
    )


def _recovery_totals(r: Column) -> dict[str, Column]:
    """The aggregates over recoveries ``r`` from which corrected values follow."""
    finite_nz = X.is_finite(r) & (r != 0)
    return {
        "n_pos": F.count(F.when(finite_nz & (r > 0), 1)),
        "n_neg": F.count(F.when(finite_nz & (r < 0), 1)),
        "inv_sum": F.sum(F.when(finite_nz, F.lit(1.0) / r)),
        "n_zero": F.count(F.when(r == 0, 1)),
        "n_inf": F.count(F.when(F.abs(r) == F.lit(X.POS_INF), 1)),
    }


def correction_factor(factors: DataFrame) -> DataFrame:
    """Mean reciprocal recovery per export, sample and component.

    1/0 is inf and 1/inf is 0; missing recoveries are skipped. For an
    analyte line with a finite non-zero amount and no missing recovery, the
    corrected amount is ``pmol_es * inv_recovery_mean``.
    """
    n_pos, n_neg, n_zero, n_inf = (F.col(c) for c in ("n_pos", "n_neg", "n_zero", "n_inf"))
    usable = n_pos + n_neg + n_zero + n_inf
    total = F.when(n_zero > 0, F.lit(X.POS_INF)).otherwise(F.col("inv_sum"))
    return factors.select(
        *SAMPLE_KEYS,
        "standards",
        F.when(usable > 0, X.nan_to_null(total / usable)).alias("inv_recovery_mean"),
    )


def _pair_sum_and_count(p: Column) -> tuple[Column, Column]:
    """Sum and count of the non-NULL values ``div(p, r)`` over a summary's
    recoveries ``r``, for one analyte amount ``p``."""
    n_pos, n_neg, n_zero, n_inf = (
        F.coalesce(F.col(c), F.lit(0)) for c in ("n_pos", "n_neg", "n_zero", "n_inf")
    )
    inv_sum = F.coalesce(F.col("inv_sum"), F.lit(0.0))
    inf = F.lit(X.POS_INF)
    finite_nz = X.is_finite(p) & (p != 0)
    infinite = F.abs(p) == inf
    # finite p: p/r for finite r, sign(p)*inf for r = 0, 0 for infinite r
    s_finite = p * inv_sum + F.when(n_zero > 0, F.signum(p) * inf).otherwise(F.lit(0.0))
    # infinite p: sign follows r; p/0 keeps p's sign; p/inf is NaN (skipped)
    s_infinite = F.when(n_pos + n_zero > 0, p).otherwise(F.lit(0.0)) + F.when(
        n_neg > 0, -p
    ).otherwise(F.lit(0.0))
    s = (
        F.when(finite_nz, s_finite)
        .when(p == 0, F.lit(0.0))
        .when(infinite, s_infinite)
        .otherwise(F.lit(0.0))
    )
    c = (
        F.when(finite_nz, n_pos + n_neg + n_zero + n_inf)
        .when(p == 0, n_pos + n_neg + n_inf)
        .when(infinite, n_pos + n_neg + n_zero)
        .otherwise(F.lit(0))
    )
    return s, c


def with_pair_terms_by_sample(rows: DataFrame) -> DataFrame:
    """Each row with the sum (``pair_sum``) and count (``pair_count``) of its
    recovery-corrected values.

    ``rows`` are calibrated lines of whole samples, standards included. NULL
    sample and component labels match each other. The recoveries are summed
    up over each sample and component in place, so rows that lie together by
    (export, sample) are not moved again. Lines are taken in file order, so
    that sums come out alike to the last digit in every run.
    """
    recovery = F.when(F.col("is_standard"), X.div("pmol_es", "scaled_amount"))
    same = Window.partitionBy(*SAMPLE_KEYS).orderBy("line_no", "curve_line").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    totals = {name: total.over(same) for name, total in _recovery_totals(F.col("_recovery")).items()}
    s, c = _pair_sum_and_count(F.col("pmol_es"))
    return rows.withColumn("_recovery", recovery).withColumns(totals).withColumns(
        {"pair_sum": s, "pair_count": c.cast("long")}).drop("_recovery", *totals)


def cell_means(rows: DataFrame, value: str, out: str, keys=CELL_KEYS) -> DataFrame:
    """Average per (export, compound, sample) of the non-NULL values."""
    return rows.groupBy(*keys).agg(X.safe_mean(value).alias(out))


def corrected_cells(terms: DataFrame, keys=CELL_KEYS) -> DataFrame:
    """Recovery-corrected cells: mean of all (line, standard) pair values."""
    agg = terms.groupBy(*keys).agg(
        F.sum("pair_sum").alias("s"), F.sum("pair_count").alias("n")
    )
    return agg.select(
        *keys, F.when(F.col("n") > 0, X.nan_to_null(F.col("s") / F.col("n"))).alias("pmol_es_is")
    )


def result_cells(rows: DataFrame) -> DataFrame:
    """The cells of all five results in one grouping of the lines.

    ``rows`` are calibrated lines, unmatched ones kept, with their pair terms.
    Each cell has its first line (``line_no``), the flags that tell in which
    results it stands, and the mean of each measure.
    """
    return rows.groupBy(*CELL_KEYS, "matched", "is_standard").agg(
        F.min("line_no").alias("line_no"),
        X.safe_mean(F.when(F.col("counts_once"), F.col("area_value"))).alias("area"),
        X.safe_mean("pmol_es").alias("pmol_es"),
        X.nan_to_null(F.sum("pair_sum") / F.nullif(F.sum("pair_count"), F.lit(0))).alias("pmol_es_is"),
    )


def flag_matched(lines: DataFrame, lookup: DataFrame, small: bool | None = None) -> DataFrame:
    """Add ``matched``: whether the line's category names an item of its
    export's curve file. It depends only on the export and the compound."""
    items = maybe_broadcast(
        lookup.select(
            F.col("curve_file").alias("lk_file"),
            F.col("category").alias("lk_category"),
            F.lit(True).alias("lk_hit"),
        ).distinct(),
        small,
    )
    joined = lines.join(
        items,
        (F.col("curve_file") == F.col("lk_file")) & (F.col("category") == F.col("lk_category")),
        "left",
    )
    return joined.withColumn("matched", F.coalesce(F.col("lk_hit"), F.lit(False))).drop(
        "lk_file", "lk_category", "lk_hit"
    )
