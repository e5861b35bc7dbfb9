"""Review reports over peak lines, calibrated rows and result cells.

All of them are grouped aggregations or key joins, so each runs as a
partial (map-side) aggregate followed by one shuffle on its group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X
from lipidgrid.operators.joins import broadcast_if_small
from lipidgrid.operators.quantify import CELL_KEYS, SAMPLE_KEYS


def _finite(c: str) -> F.Column:
    return F.when(X.is_finite(c), F.col(c))


def class_totals(corrected: DataFrame) -> DataFrame:
    """Sum of corrected amounts per export, sample and lipid category."""
    with_cat = corrected.withColumn("category", X.category("variable"))
    return with_cat.groupBy("export_id", "filename", "category").agg(
        X.nan_to_null(F.sum("pmol_es_is")).alias("total_pmol"),
        F.count("pmol_es_is").alias("compounds"),
    )


def exact_median(df: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    for an even count), without sending a whole key to one task.

    Rows are range-partitioned by (key, value), so a large key spans several
    partitions in value order. Each row's rank within its key is the number
    of the key's rows in earlier partitions (a window over partitions only)
    plus its row number inside its partition. The middle ranks are then
    picked by a join on (key, rank).
    """
    from lipidgrid.plans.storage import shared_root

    spark = df.sparkSession
    shared_root(spark)
    counted = [partitions] if partitions else []
    vals = df.select(F.col(key).alias("_k"), F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    # Partition ids are fixed by writing the ranged rows once (a reliable
    # checkpoint); both uses below then see the same ids.
    ranged = (
        vals.repartitionByRange(*counted, "_k", "_v")
        .withColumn("_p", F.spark_partition_id())
        .checkpoint()
    )
    per_part = ranged.groupBy("_k", "_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_k").alias("_ok"), F.col("_p").alias("_op"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy("_k")).alias("_total"),
    )
    inner = Window.partitionBy("_k", "_p").orderBy("_v")
    cond = ranged["_k"].eqNullSafe(offsets["_ok"]) & (ranged["_p"] == offsets["_op"])
    ranked = ranged.join(offsets, cond).withColumn("_r", F.col("_off") + F.row_number().over(inner))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.ceil((F.col("_total") + 1) / 2)
    middle = ranked.filter((F.col("_r") == lo) | (F.col("_r") == hi))
    return middle.groupBy(F.col("_k").alias(key)).agg(F.avg("_v").alias("median"))


def compound_overview(latest: DataFrame) -> DataFrame:
    """Per analyte across batches: where it is quantified and how much.

    ``latest`` holds the newest export's corrected cells of every batch.
    """
    v = F.col("pmol_es_is")
    fin = _finite("pmol_es_is")
    g = latest.groupBy("variable").agg(
        F.countDistinct("batch_id").alias("batches"),
        F.count(fin).alias("samples"),
        F.count(F.when(F.abs(v) == F.lit(X.POS_INF), 1)).alias("inf_cells"),
        F.avg(fin).alias("mean_pmol"),
        F.min(fin).alias("min_pmol"),
        F.max(fin).alias("max_pmol"),
    )
    med = exact_median(latest.select("variable", fin.alias("fin")), "variable", "fin")
    m = med.select(F.col("variable").alias("_mv"), F.col("median").alias("median_pmol"))
    return g.join(m, g["variable"].eqNullSafe(m["_mv"]), "left").drop("_mv")


def recovery_summary(recs: DataFrame) -> DataFrame:
    """Recovery of each standard per export, for release review."""
    r = F.col("recovery")
    fin = _finite("recovery")
    return recs.groupBy("export_id", "variable", "component").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(r == 0, 1)).alias("zero"),
        F.count(F.when(F.abs(r) == F.lit(X.POS_INF), 1)).alias("infinite"),
        F.count(F.when(r.isNull(), 1)).alias("missing"),
        F.min(fin).alias("min_recovery"),
        F.max(fin).alias("max_recovery"),
        F.avg(fin).alias("mean_recovery"),
    )


def recovery_out_of_range(recs: DataFrame, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Standard measurements (averaged per sample) whose recovery is
    missing or outside ``[low, high]``."""
    cells = recs.groupBy("export_id", "variable", "filename", "component").agg(
        X.safe_mean("recovery").alias("recovery")
    )
    r = F.col("recovery")
    problem = (
        F.when(r.isNull(), "missing").when(r < F.lit(low), "low").when(r > F.lit(high), "high")
    )
    return cells.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def missing_standard_samples(calibrated: DataFrame) -> DataFrame:
    """Samples and components whose analytes have a curve but no usable
    internal standard, so their corrected values are empty."""
    std = F.col("is_standard")
    rec = X.div("pmol_es", "scaled_amount")
    g = calibrated.groupBy(*SAMPLE_KEYS).agg(
        F.count(F.when(~std, 1)).alias("analytes"),
        F.count(F.when(std, 1)).alias("standard_rows"),
        F.count(F.when(std, rec)).alias("usable"),
    )
    return g.filter((F.col("analytes") > 0) & (F.col("usable") == 0)).select(
        *SAMPLE_KEYS,
        "analytes",
        F.when(F.col("standard_rows") == 0, "no_standard").otherwise("standard_unusable").alias("reason"),
    )


def replicate_peaks(lines: DataFrame) -> DataFrame:
    """Compound-sample pairs with more than one line in an export.

    Lines that were dealt out by cell are grouped where they are.
    """
    area = [F.min("area_value").alias("min_area"), F.max("area_value").alias("max_area")]
    per_line = lines.groupBy(*CELL_KEYS, "line_no").agg(F.count(F.lit(1)).alias("n"), *area)
    g = per_line.groupBy(*CELL_KEYS).agg(
        F.sum("n").alias("lines"),
        F.count("line_no").alias("distinct_lines"),
        F.min("min_area").alias("min_area"),
        F.max("max_area").alias("max_area"),
    )
    return g.filter(F.col("lines") >= 2)


def repeated_lines(peak_exports: DataFrame) -> DataFrame:
    """Per export: lines delivered more than once."""
    per_line = peak_exports.groupBy("export_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    g = per_line.groupBy("export_id").agg(
        (F.sum("n") - F.count(F.lit(1))).alias("extra_copies"),
        F.count(F.when(F.col("n") > 1, 1)).alias("lines_affected"),
    )
    return g.filter(F.col("extra_copies") > 0)


def export_profile(peak_exports: DataFrame, export_files: DataFrame) -> DataFrame:
    """Lines, samples, compounds, unreadable areas and arrival times of every
    export file, including files without lines."""
    g = peak_exports.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(X.label("filename")).alias("samples"),
        F.countDistinct(X.label("compound")).alias("compounds"),
        F.count(F.when(X.area_value("area").isNull(), 1)).alias("null_areas"),
        F.count(F.when(F.col("compound").contains(X.STANDARD_MARKER), 1)).alias("standards"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    files = export_files.select("export_id")
    out = files.join(g, "export_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "export_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "samples", "compounds", "null_areas", "standards")],
        "first_received",
        "last_received",
    )


def top_compounds(corrected: DataFrame, k: int = 5, salt_buckets: int = 16) -> DataFrame:
    """The ``k`` analytes with the highest corrected amount in each sample.

    Ties go to the smaller variable (code-point order), NULL last. Runs in
    two rounds so no sample's analytes meet in one sort: the top ``k`` of
    each (sample, salt) bucket first, then the top ``k`` of those.
    """
    order = [F.col("pmol_es_is").desc(), F.col("variable").asc_nulls_last()]
    keys = ["export_id", "filename"]
    vals = corrected.filter(F.col("pmol_es_is").isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64("variable"), F.lit(salt_buckets))
    )
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    local = vals.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (
        local.withColumn("top_rank", F.row_number().over(w2).cast("int"))
        .filter(F.col("top_rank") <= k)
        .select("export_id", "filename", "top_rank", "variable", "pmol_es_is")
    )


def version_changes(area_cells: DataFrame, export_files: DataFrame) -> DataFrame:
    """Raw-area cells that differ between consecutive exports of a batch.

    ``area_cells`` are (export_id, variable, filename, area) over all
    exports, accepted or not.
    """
    w = Window.partitionBy("batch_id").orderBy("export_version", "export_id")
    chain = broadcast_if_small(
        export_files.select(
            "batch_id", "export_id", F.lag("export_id").over(w).alias("prev_id")
        ).filter(F.col("prev_id").isNotNull())
    )
    new = area_cells.join(chain.select("batch_id", "export_id"), "export_id").select(
        "batch_id", "export_id", "variable", "filename", F.col("area").alias("new_area"),
        F.lit(True).alias("in_new"),
    )
    old = area_cells.join(
        chain.select("batch_id", F.col("export_id").alias("later_id"), F.col("prev_id").alias("export_id")),
        "export_id",
    ).select(
        F.col("batch_id").alias("o_batch"), F.col("later_id").alias("o_export"),
        F.col("variable").alias("o_variable"), F.col("filename").alias("o_filename"),
        F.col("area").alias("old_area"), F.lit(True).alias("in_old"),
    )
    cond = (
        (new["export_id"] == old["o_export"])
        & new["variable"].eqNullSafe(old["o_variable"])
        & new["filename"].eqNullSafe(old["o_filename"])
    )
    j = new.join(old, cond, "full_outer")
    in_new = F.coalesce(F.col("in_new"), F.lit(False))
    in_old = F.coalesce(F.col("in_old"), F.lit(False))
    change = (
        F.when(in_new & ~in_old, "added")
        .when(in_old & ~in_new, "removed")
        .when(~F.col("new_area").eqNullSafe(F.col("old_area")), "changed")
    )
    return j.select(
        F.coalesce("batch_id", "o_batch").alias("batch_id"),
        F.coalesce("export_id", "o_export").alias("export_id"),
        F.when(in_new, F.col("variable")).otherwise(F.col("o_variable")).alias("variable"),
        F.when(in_new, F.col("filename")).otherwise(F.col("o_filename")).alias("filename"),
        change.alias("change"),
        "old_area",
        "new_area",
    ).filter(F.col("change").isNotNull())


def qc_variation(corrected: DataFrame, lines: DataFrame, qc_type: str = "QC") -> DataFrame:
    """Reproducibility of each analyte over an export's QC injections:
    count, mean and coefficient of variation of the finite cells."""
    qc = lines.filter(F.col("sample_type") == qc_type).select(
        F.col("export_id").alias("q_export"), F.col("filename").alias("q_file")
    ).distinct()
    cells = corrected.filter(X.is_finite("pmol_es_is"))
    cond = (cells["export_id"] == qc["q_export"]) & cells["filename"].eqNullSafe(qc["q_file"])
    picked = cells.join(qc, cond, "left_semi")
    g = picked.groupBy("export_id", "variable").agg(
        F.count(F.lit(1)).alias("qc_samples"),
        F.avg("pmol_es_is").alias("mean_pmol"),
        F.stddev_samp("pmol_es_is").alias("sd"),
    )
    cv = F.when((F.col("qc_samples") >= 2) & (F.col("mean_pmol") != 0), F.col("sd") / F.col("mean_pmol"))
    return g.select("export_id", "variable", "qc_samples", "mean_pmol", X.nan_to_null(cv).alias("cv"))


def late_lines(peak_exports: DataFrame, export_files: DataFrame, hours: float = 24.0) -> DataFrame:
    """Per export: lines that arrived more than ``hours`` after the file
    was written, or before it."""
    files = broadcast_if_small(export_files.select("export_id", "exported_at"))
    j = peak_exports.select("export_id", "received_at").join(files, "export_id")
    limit_us = int(hours * 3600 * 1_000_000)
    delay_us = F.unix_micros("received_at") - F.unix_micros("exported_at")
    g = j.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay_us > F.lit(limit_us), 1)).alias("late"),
        F.count(F.when(delay_us < 0, 1)).alias("early"),
        F.max("received_at").alias("last_received"),
        F.first("exported_at").alias("exported_at"),
    )
    delay_h = (F.unix_micros("last_received") - F.unix_micros("exported_at")) / F.lit(3_600_000_000.0)
    return g.select("export_id", "lines", "late", "early", "last_received", delay_h.alias("max_delay_hours"))


def unmatched_categories(unquantified_lines: DataFrame) -> DataFrame:
    """Categories that found no curve, per calibration file."""
    return unquantified_lines.groupBy("curve_file", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("export_id").alias("exports"),
        F.count(F.when(F.col("is_standard"), 1)).alias("standards"),
    )


def near_miss_compounds(unquantified_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unmatched categories that would match an item of their curve file if
    case and a trailing parenthesised part were ignored."""
    per_cat = (
        unquantified_lines.filter(F.col("category").isNotNull())
        .groupBy("curve_file", "category")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("_norm", F.upper(F.substring_index("category", "(", 1)))
    )
    items = broadcast_if_small(
        lookup.select(F.col("curve_file").alias("i_file"), F.col("category").alias("item")).distinct()
    )
    j = per_cat.join(
        items, (F.col("curve_file") == F.col("i_file")) & (F.upper("item") == F.col("_norm"))
    )
    return j.select("curve_file", "category", "item", "lines")


def curve_usage(lookup: DataFrame, accepted: DataFrame, calibrated: DataFrame) -> DataFrame:
    """How often each line of a valid calibration file quantifies peaks."""
    curve_lines = lookup.select("curve_file", "line_no").distinct()
    exports = accepted.groupBy("curve_file").agg(F.count(F.lit(1)).alias("exports"))
    used = calibrated.groupBy("curve_file", F.col("curve_line").alias("line_no")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_standard"), 1)).alias("standards"),
    )
    out = curve_lines.join(exports, "curve_file", "left").join(used, ["curve_file", "line_no"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "curve_file",
        "line_no",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("exports", "lines", "standards")],
    )


# -- approximate summaries -------------------------------------------------
# Relative rank error of percentile_approx is 1/accuracy; 1e-4 is well inside
# the 0.01 rank tolerance these reports promise.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_samples(lines: DataFrame) -> DataFrame:
    """Estimated number of samples (export, filename) each compound label
    was detected in (area above 0), over all exports."""
    detected = lines.filter(F.col("area_value") > 0)
    return detected.groupBy("variable").agg(
        F.approx_count_distinct(F.struct("export_id", "filename"), rsd=DISTINCT_RSD)
        .cast("double")
        .alias("samples")
    )


def approx_area_quantiles(lines: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of positive finite areas
    per compound category, with the exact count."""
    pos = lines.filter(X.is_finite("area_value") & (F.col("area_value") > 0))
    g = pos.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("area_value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return g.select("category", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def approx_recovery_quantiles(recs: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of finite recoveries per
    component, with the exact count."""
    fin = recs.filter(X.is_finite("recovery"))
    g = fin.groupBy("component").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("recovery", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return g.select("component", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])


def blank_subtraction(corrected_cells: DataFrame, typed: DataFrame) -> DataFrame:
    """Each cell less the background of its compound in the same export.

    A sample is a blank if any of its lines has the sample type ``Blank``.
    The background is the mean of the finite amounts of the export's blanks;
    without one the difference is NULL. Blanks themselves are left out.
    """
    blanks = typed.filter((F.col("sample_type") == "Blank") & F.col("filename").isNotNull()).select(
        "export_id", "filename", F.lit(True).alias("is_blank")
    ).distinct()
    marked = corrected_cells.join(blanks, ["export_id", "filename"], "left")
    finite = F.col("is_blank") & (F.abs("pmol_es_is") < F.lit(float("inf")))
    background = F.avg(F.when(finite, F.col("pmol_es_is"))).over(Window.partitionBy("export_id", "variable"))
    return marked.withColumn("blank_pmol", background).filter(F.col("is_blank").isNull()).select(
        "export_id", "variable", "filename", "pmol_es_is", "blank_pmol",
        (F.col("pmol_es_is") - F.col("blank_pmol")).alias("net_pmol"),
    )


def standard_drift(recs: DataFrame, max_loss: float = 0.2) -> DataFrame:
    """Recovery of each standard along an export's injections.

    Samples are numbered in the order of the standard's first line in each
    (equal lines by sample label). A straight line is fitted to the samples
    with a finite mean recovery; the standard declines if the line loses more
    than ``max_loss`` of its start by the last sample. Fewer than two such
    samples leave start, end and verdict NULL.
    """
    standard = ["export_id", "variable", "component"]
    samples = recs.groupBy(*standard, "filename").agg(
        X.safe_mean("recovery").alias("recovery"), F.min("line_no").alias("first_line")
    )
    order = Window.partitionBy(*standard).orderBy("first_line", "filename")
    numbered = samples.select(
        *standard, F.row_number().over(order).cast("double").alias("number"), _finite("recovery").alias("recovery")
    )
    fitted = numbered.groupBy(*standard).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("recovery").alias("measured"),
        F.regr_slope("recovery", "number").alias("slope"),
        F.regr_intercept("recovery", "number").alias("intercept"),
    )

    def at(number) -> F.Column:
        return F.when(F.col("measured") >= 2, F.col("intercept") + F.col("slope") * number)

    return fitted.select(
        *standard, "samples", "measured", at(F.lit(1)).alias("start_recovery"), at(F.col("samples")).alias("end_recovery")
    ).withColumn("declining", F.col("end_recovery") < (1 - max_loss) * F.col("start_recovery"))


def export_summary_by_instrument(
    export_files: DataFrame, validation: DataFrame, peak_exports: DataFrame, recs: DataFrame
) -> DataFrame:
    """Per instrument and month of export (UTC): accepted and rejected exports,
    their lines, and the exact median of their finite recoveries."""
    in_utc = F.to_utc_timestamp("exported_at", F.current_timezone())
    group = F.struct("instrument", F.trunc(in_utc, "month").alias("month")).alias("g")
    exports = export_files.select("export_id", group).join(validation.select("export_id", "accepted"), "export_id")
    lines = peak_exports.groupBy("export_id").agg(F.count(F.lit(1)).alias("lines"))
    totals = exports.join(lines, "export_id", "left").groupBy("g").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
    )
    values = recs.select("export_id", _finite("recovery").alias("recovery")).join(exports, "export_id")
    medians = exact_median(values, "g", "recovery")
    return totals.join(medians, "g", "left").select(
        "g.instrument", "g.month", "accepted", "rejected", "lines", F.col("median").alias("median_recovery")
    )


def aligned_study_results(latest: DataFrame, typed: DataFrame) -> DataFrame:
    """Newest amounts of all batches, scaled so that their QC samples agree.

    Per batch and analyte the median positive amount of the QC samples is
    brought to the median of these medians over all batches. Without a QC
    amount the aligned amount is NULL.
    """
    qc = typed.filter((F.col("sample_type") == "QC") & F.col("filename").isNotNull()).select(
        "export_id", "filename"
    ).distinct()
    positive = X.is_finite("pmol_es_is") & (F.col("pmol_es_is") > 0)
    measured = latest.filter(positive).join(qc, ["export_id", "filename"], "left_semi")
    levels = exact_median(
        measured.select(F.struct("batch_id", "variable").alias("g"), "pmol_es_is"), "g", "pmol_es_is"
    ).select("g", F.col("g.variable").alias("variable"), F.col("median").alias("qc_pmol"))
    targets = exact_median(levels, "variable", "qc_pmol").select(
        F.col("variable").alias("_v"), F.col("median").alias("target")
    )
    scales = levels.join(targets, F.col("variable").eqNullSafe(F.col("_v"))).select("g", "qc_pmol", "target")
    return latest.withColumn("g", F.struct("batch_id", "variable")).join(scales, "g", "left").select(
        "batch_id", "export_id", "variable", "filename", "pmol_es_is", "qc_pmol",
        (F.col("pmol_es_is") * F.col("target") / F.col("qc_pmol")).alias("aligned_pmol"),
    )


def retention_time_outliers(typed: DataFrame, max_shift: float) -> DataFrame:
    """Lines that eluted more than ``max_shift`` minutes away from their
    compound's median retention time in the export.

    ``typed`` are typed lines with ``rt``. Repeated deliveries of a line count
    once; lines without a category or a finite time are left out. A group
    holds one compound's injections of one export, so it stays small.
    """
    line = F.struct("line_no", "filename", "rt")
    groups = typed.filter(F.col("category").isNotNull() & X.is_finite("rt")).groupBy("export_id", "variable").agg(
        F.collect_set(line).alias("lines"))
    times = groups.withColumn("times", F.array_sort("lines.rt"))
    last = F.size("times") - 1
    usual = (F.get("times", F.floor(last / 2).cast("int")) + F.get("times", F.ceil(last / 2).cast("int"))) / 2
    return times.select("export_id", "variable", usual.alias("usual_rt"), F.inline("lines")).select(
        "export_id", "line_no", "variable", "filename", "rt", "usual_rt", F.round(F.col("rt") - F.col("usual_rt"), 6).alias("shift")
    ).filter(F.abs("shift") > max_shift)
