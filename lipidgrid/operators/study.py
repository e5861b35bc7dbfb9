"""Reports for releasing a study: drift correction, provenance, reliable
analytes and the main axes of variation."""

from __future__ import annotations

from pyspark.ml.feature import PCA, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X
from lipidgrid.operators.quantify import CELL_KEYS, SAMPLE_KEYS


def sample_kinds(typed: DataFrame) -> DataFrame:
    """Samples with any line of type QC or Blank, and which of them they have."""
    kind = F.col("sample_type")
    return typed.filter(kind.isin("QC", "Blank") & F.col("filename").isNotNull()).groupBy("export_id", "filename").agg(
        F.max(kind == "QC").alias("is_qc"), F.max(kind == "Blank").alias("is_blank")
    )


def drift_corrected_results(cells: DataFrame, typed: DataFrame) -> DataFrame:
    """Corrected amounts with the signal drift of their export removed.

    ``cells`` are corrected cells with their first line (``line_no``), which
    gives the order of injection. The level at an injection lies on the
    straight lines between the analyte's neighbouring positive QC amounts, and
    stays flat before the first and after the last. Every amount is scaled
    from its level to the median QC amount; without one it is NULL. A window
    holds one analyte's samples of one export.
    """
    analyte = Window.partitionBy("export_id", "variable")
    qc = sample_kinds(typed).filter("is_qc").select("export_id", "filename", "is_qc")
    numbered = cells.join(qc, ["export_id", "filename"], "left").withColumn(
        "injection", F.row_number().over(analyte.orderBy("line_no")).cast("long")
    )
    amount = F.col("pmol_es_is")
    point = F.when(F.col("is_qc") & X.is_finite(amount) & (amount > 0), F.struct("injection", amount.alias("pmol")))
    marked = numbered.withColumn("point", point)
    near = marked.withColumns({
        "before": F.last("point", ignorenulls=True).over(analyte.orderBy("injection")),
        "after": F.last("point", ignorenulls=True).over(analyte.orderBy(F.desc("injection"))),
        "usual": F.median("point.pmol").over(analyte),
    })
    start, end = F.coalesce("before", "after"), F.coalesce("after", "before")
    gap = end["injection"] - start["injection"]
    share = F.when(gap > 0, (F.col("injection") - start["injection"]) / gap).otherwise(F.lit(0.0))
    return near.withColumn("qc_level", start["pmol"] + share * (end["pmol"] - start["pmol"])).select(
        *CELL_KEYS, "injection", "pmol_es_is", "qc_level",
        (amount / F.col("qc_level") * F.col("usual")).alias("drift_pmol"),
    )


def _union(lists: str) -> F.Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))


def result_provenance(rows: DataFrame) -> DataFrame:
    """The peak, standard and calibration lines behind every corrected cell.

    ``rows`` are calibrated lines with their pair terms, standards included,
    which lie together by sample. Standards are listed once per sample and
    component, where they are. Repeated deliveries of a line are listed once.
    """
    paired = Window.partitionBy(*SAMPLE_KEYS)

    def standards(column: str) -> Column:
        return F.collect_set(F.when(F.col("is_standard"), F.col(column))).over(paired)

    analytes = rows.withColumns(
        {"standard_lines": standards("line_no"), "standard_curves": standards("curve_line")}
    ).filter(~F.col("is_standard"))
    cells = analytes.groupBy(*CELL_KEYS).agg(
        X.nan_to_null(F.sum("pair_sum") / F.nullif(F.sum("pair_count"), F.lit(0))).alias("pmol_es_is"),
        F.max("curve_file").alias("curve_file"),
        F.array_sort(F.collect_set("line_no")).alias("peak_lines"),
        _union("standard_lines").alias("standard_lines"),
        F.array_union(F.collect_set("curve_line"), F.flatten(F.collect_set("standard_curves"))).alias("curve_lines"),
    )
    return cells.withColumn("curve_lines", F.array_sort("curve_lines"))


def study_samples(aligned: DataFrame, typed: DataFrame) -> DataFrame:
    """Aligned results with ``is_qc`` and ``is_study`` (neither QC nor blank, and named)."""
    marked = aligned.join(sample_kinds(typed), ["export_id", "filename"], "left")
    return marked.withColumns({
        "is_qc": F.coalesce("is_qc", F.lit(False)),
        "is_study": F.col("filename").isNotNull() & F.col("is_qc").isNull(),
    }).drop("is_blank")


def study_release(samples: DataFrame, max_cv: float, min_share: float) -> DataFrame:
    """Which analytes are reliable enough to publish.

    ``samples`` come from ``study_samples``. An analyte is released if its QC
    amounts vary by at most ``max_cv`` (standard deviation over mean) and it
    was detected in at least ``min_share`` of the study samples of the batches
    that report it. Fewer than two QC amounts leave ``qc_cv`` NULL.
    """
    qc = F.when(F.col("is_qc") & X.is_finite("aligned_pmol"), F.col("aligned_pmol"))
    found = F.col("is_study") & X.is_finite("pmol_es_is") & (F.col("pmol_es_is") > 0)
    per_batch = samples.select("batch_id", "variable").distinct()
    sizes = samples.filter("is_study").select("batch_id", "filename").distinct().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"))
    counts = per_batch.join(sizes, "batch_id", "left").groupBy(F.col("variable").alias("_v")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("samples"))
    measured = samples.groupBy("variable").agg(
        (F.stddev_samp(qc) / F.nullif(F.avg(qc), F.lit(0.0))).alias("qc_cv"), F.count(F.when(found, 1)).alias("detected"))
    released = (F.col("qc_cv") <= max_cv) & (F.col("detected") >= min_share * F.col("samples")) & (F.col("samples") > 0)
    return measured.join(counts, F.col("variable").eqNullSafe(F.col("_v"))).select(
        "variable", "qc_cv", "samples", "detected", F.coalesce(released, F.lit(False)).alias("released"))


def study_pca(aligned: DataFrame) -> DataFrame:
    """Every sample's place on the study's two main axes of variation.

    Amounts are compared as log10, less the analyte's mean; missing, zero and
    infinite ones count as the mean. Each axis points to where its strongest
    analyte grows. The driver holds one matrix of analytes by analytes, whose
    size doesn't depend on the number of samples.
    """
    schema = "batch_id bigint, filename string, pc1 double, pc2 double"
    spark = aligned.sparkSession
    amount = F.col("aligned_pmol")
    logs = aligned.filter(F.col("filename").isNotNull() & X.is_finite(amount) & (amount > 0)).select(
        "batch_id", "filename", "variable", F.log10(amount).alias("x"))
    if logs.isEmpty():
        return spark.createDataFrame([], schema)
    analytes = StringIndexer(inputCol="variable", outputCol="at").fit(logs)
    size = max(2, len(analytes.labels))
    means = logs.groupBy("variable").agg(F.avg("x").alias("mean"))
    entry = F.struct(F.col("at").cast("int").alias("at"), (F.col("x") - F.col("mean")).alias("x"))
    rows = analytes.transform(logs.join(means, "variable")).groupBy("batch_id", "filename").agg(
        F.array_sort(F.collect_list(entry)).alias("entries"))
    vector = F.udf(lambda at, x: Vectors.sparse(size, at, x), VectorUDT())
    points = rows.select("batch_id", "filename", vector("entries.at", "entries.x").alias("point"))
    if len(points.take(2)) < 2:
        return points.select("batch_id", "filename", F.lit(0.0).alias("pc1"), F.lit(0.0).alias("pc2"))
    fitted = PCA(k=2, inputCol="point", outputCol="place").fit(points)
    signs = [1.0 if max(axis, key=abs) > 0 else -1.0 for axis in fitted.pc.toArray().T.tolist()]
    place = vector_to_array("place")
    return fitted.transform(points).select(
        "batch_id", "filename", *[(place[i] * signs[i]).alias(f"pc{i + 1}") for i in (0, 1)])
