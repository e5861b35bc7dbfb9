"""Whitening of vectors along their main axes of variation.

The axes are the leading eigenvectors of the covariance matrix V, found by
Chebyshev-filtered subspace iteration. V itself is never formed: a pass over
the table centres each vector and adds up its product with a block of trial
directions. A polynomial of such passes damps the part of the spectrum that
isn't wanted, QR makes the block orthonormal, and Rayleigh-Ritz turns it
towards the eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Trial directions per wanted axis, and passes of a filter.
BLOCK, DEGREE = 3, 8
#: Residual over the largest eigenvalue at which axes are certified, and the most filters until then.
TOLERANCE, MAX_FILTERS = 1e-13, 200
#: An eigenvalue below this part of the largest one counts as no variation.
FLAT = 1e-12


@dataclass(frozen=True)
class Axes:
    """Unit eigenvectors (columns of ``vectors``) by falling eigenvalue ``variances``.

    ``count`` and ``sums`` are exact over the fitted points. ``total`` is the
    trace of their covariance, ``identity_error`` the largest entry by which
    the covariance of the whitened points misses the identity.
    """

    count: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def _cells(name: str, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"cell": np.arange(values.size), name: values.ravel()})


def product(points: DataFrame, mean: np.ndarray, block: np.ndarray, count: int) -> np.ndarray:
    """The covariance of ``points`` times ``block``, in one pass over the table."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in batches:
            if batch.num_rows:
                centred = batch.column(0).flatten().to_numpy().reshape(-1, len(mean)) - mean
                total += centred.T @ (centred @ block)
        yield _cells("value", total)

    sums = points.select("x").mapInArrow(part, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    found = sums.toPandas().to_numpy()
    out = np.zeros(block.size)
    out[found[:, 0].astype(int)] = found[:, 1]
    return out.reshape(block.shape) / count


def _filtered(apply, block: np.ndarray, image: np.ndarray, top: float, bound: float) -> np.ndarray:
    """A Chebyshev polynomial of V times ``block``: small for eigenvalues in 0 to ``bound``, steep above.

    ``image`` is V times ``block``, which the Rayleigh-Ritz step has at hand.
    """
    half = bound / 2
    scale = first = half / (top - half)
    before, now = block, (image - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (apply(now) - half * now) - scale * following * before
        scale = following
    return now


def fit(points: DataFrame, axes: int) -> Axes | None:
    """The leading ``axes`` of the whole numbers in column ``x`` (arrays of one length, none null).

    There are fewer where the points vary in fewer directions, and none
    (None) for an empty table. Reads the table once per pass, so it should
    be a written one.
    """
    sums = points.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.sum("x").alias("sum"), F.count(F.lit(1)).alias("count")).orderBy("at").collect()
    if not sums:
        return None
    count, mean = sums[0]["count"], np.array([r["sum"] / r["count"] for r in sums])
    centred = F.aggregate(
        F.zip_with("x", F.lit(mean.tolist()), lambda x, m: (x - m) * (x - m)), F.lit(0.0), lambda a, b: a + b)
    total = points.agg(F.sum(centred)).first()[0] / count

    def apply(block: np.ndarray) -> np.ndarray:
        return product(points, mean, block, count)

    block = np.linalg.qr(np.random.default_rng(0).standard_normal((len(mean), min(len(mean), BLOCK * axes))))[0]
    for _ in range(MAX_FILTERS):
        image = apply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(values[0], 0.0)
        missing = np.linalg.norm(image - block * values, axis=0)[:axes].max()
        if missing <= TOLERANCE * top:
            break
        block = np.linalg.qr(_filtered(apply, block, image, top, max(values[-1], FLAT * top)))[0]
    else:
        raise ArithmeticError(f"axes not certified: residual {missing / top:.1e} of the largest eigenvalue")
    kept = int((values[:axes] > FLAT * max(top, np.finfo(float).tiny)).sum())
    vectors, variances = block[:, :kept], values[:kept]
    white = vectors / np.sqrt(variances)
    error = np.abs(white.T @ apply(white) - np.eye(kept)).max() if kept else 0.0
    return Axes(count, [r["sum"] for r in sums], vectors, variances, total, float(error))


def whitened(spark: SparkSession, x: Column, axes: Axes) -> Column:
    """Each array's place on the axes, in units of their standard deviation."""
    sent = spark.sparkContext.broadcast((axes.mean, axes.vectors / np.sqrt(axes.variances)))

    @F.pandas_udf(ArrayType(DoubleType()))
    def project(points: pd.Series) -> pd.Series:
        mean, white = sent.value
        return pd.Series(list((np.stack(points) - mean) @ white) if len(points) else [], dtype=object)

    return project(x)


def finite(vector: str) -> Column:
    """Whether an array has entries, and none that is null or not finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def of_common_length(rows: DataFrame) -> DataFrame:
    """The rows whose array ``x`` has the length that most rows have; of equally common ones the longest."""
    lengths = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("x") == (lengths["n"] if lengths else 0))
