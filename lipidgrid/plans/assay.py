"""One quantification run over a set of exports, as lazily built DataFrames.

``Assay`` wires the operators together once: validation, the curve lookup,
typed lines of accepted exports, calibration, recoveries and correction,
the five cell results and their matrix axes. Every attribute is a
DataFrame built on first use. The small per-run tables (validation, the
lookup, the axes) are cached, and broadcast decisions run bounded counts on
them; the line-sized work runs only when a job writes or collects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lipidgrid.functions import expressions as X
from lipidgrid.operators import curves as C
from lipidgrid.operators import joins as J
from lipidgrid.operators import matrix as M
from lipidgrid.operators import peaks as P
from lipidgrid.operators import quantify as Q
from lipidgrid.operators import validation as V
from lipidgrid.sources.tables import LabTables

#: What the cells of all results are computed from; the rest of a line follows from its export and compound.
CELL_LINE_COLUMNS = ("export_id", "line_no", "variable", "filename", "area_value")


class Assay:
    """Quantification of every export in ``peak_exports``.

    ``lines`` may be given directly (for example the typed table that the
    ingest job wrote); otherwise they are typed from ``peak_exports``.
    ``accepted`` may restrict the run to some accepted exports, and
    ``lookup`` may be a precomputed curve lookup.
    """

    def __init__(self, tables: LabTables, lines: DataFrame | None = None,
                 accepted: DataFrame | None = None, lookup: DataFrame | None = None):
        self.tables = tables
        self._lines = lines
        self._accepted = accepted
        self._lookup = lookup

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Assay":
        return cls(LabTables.load(spark, data_dir))

    # -- validation and curves -------------------------------------------
    @cached_property
    def validation(self) -> DataFrame:
        """One row per export file; cached, since every stage consults it
        and it is as small as the list of files."""
        return V.export_validation(self.tables.export_files, self.tables.calibration_curves).cache()

    @cached_property
    def accepted(self) -> DataFrame:
        if self._accepted is not None:
            return self._accepted
        return V.accepted_exports(self.validation)

    @cached_property
    def lookup(self) -> DataFrame:
        if self._lookup is not None:
            return self._lookup
        return C.curve_lookup(self.tables.calibration_curves).cache()

    @cached_property
    def lookup_is_small(self) -> bool:
        """Whether the lookup may be broadcast; decided once per run."""
        return J.is_small(self.lookup)

    @cached_property
    def accepted_is_small(self) -> bool:
        """Whether the accepted-export list may be broadcast; decided once."""
        return J.is_small(self.accepted)

    # -- lines -------------------------------------------------------------
    @cached_property
    def typed(self) -> DataFrame:
        """Typed lines of all exports."""
        if self._lines is not None:
            return self._lines
        return P.typed_lines(self.tables.peak_exports, extra=("rt", "sample_type"))

    @cached_property
    def lines(self) -> DataFrame:
        """Typed lines of accepted exports with curve file and mix size."""
        return P.accepted_lines(self.typed, self.accepted, self.accepted_is_small)

    @cached_property
    def line_count(self) -> int:
        """Lines of the run, rejected exports included; no column is read for it."""
        return (self.tables.peak_exports if self._lines is None else self._lines).count()

    @cached_property
    def flagged(self) -> DataFrame:
        return Q.flag_matched(self.lines, self.lookup, self.lookup_is_small)

    @cached_property
    def calibrated(self) -> DataFrame:
        return Q.calibrate(self.lines, self.lookup, self.lookup_is_small)

    @cached_property
    def unquantified_lines(self) -> DataFrame:
        return Q.unquantified(self.lines, self.lookup, self.lookup_is_small)

    @cached_property
    def recoveries(self) -> DataFrame:
        return Q.recoveries(self.calibrated)

    @cached_property
    def factors(self) -> DataFrame:
        return Q.recovery_factors(self.recoveries)

    @cached_property
    def calibrated_by_sample(self) -> DataFrame:
        """Calibrated lines with their pair terms, standards included.

        They are brought together by sample once. Correction, cells and totals
        of a sample follow without moving them again.
        """
        rows = self.calibrated.select(
            *Q.CELL_KEYS, "line_no", "curve_file", "curve_line", "component", "is_standard", "pmol_es", "scaled_amount")
        return Q.with_pair_terms_by_sample(J.deal(rows, self.line_count, "export_id", "filename"))

    # -- cells -------------------------------------------------------------
    @cached_property
    def raw_cells_flagged(self) -> DataFrame:
        return self.flagged.groupBy(*Q.CELL_KEYS, "matched", "is_standard").agg(
            X.safe_mean("area_value").alias("area")
        )

    @cached_property
    def raw_area_cells(self) -> DataFrame:
        return self.raw_cells_flagged.select(*Q.CELL_KEYS, "area")

    @cached_property
    def unquantified_cells(self) -> DataFrame:
        return self.raw_cells_flagged.filter(~F.col("matched")).select(*Q.CELL_KEYS, "area")

    @cached_property
    def quantified_cells_flagged(self) -> DataFrame:
        return self.calibrated.groupBy(*Q.CELL_KEYS, "is_standard").agg(
            X.safe_mean("pmol_es").alias("pmol_es")
        )

    @cached_property
    def quantified_cells(self) -> DataFrame:
        return self.quantified_cells_flagged.select(*Q.CELL_KEYS, "pmol_es")

    @cached_property
    def standard_cells(self) -> DataFrame:
        return self.quantified_cells_flagged.filter("is_standard").select(*Q.CELL_KEYS, "pmol_es")

    @cached_property
    def corrected_cells(self) -> DataFrame:
        return Q.corrected_cells(self.calibrated_by_sample.filter(~F.col("is_standard")))

    def _cells_dealt_by(self, *keys: str) -> DataFrame:
        exports = J.maybe_broadcast(self.accepted.select("export_id"), self.accepted_is_small)
        own = self.typed.select(*CELL_LINE_COLUMNS).join(exports, "export_id", "left_semi")
        dealt = J.deal(own, self.line_count, *keys).withColumns(
            {"category": X.category("variable"), "is_standard": X.is_standard("variable")})
        lines = P.accepted_lines(dealt, self.accepted, self.accepted_is_small)
        rows = Q.calibrate(lines, self.lookup, self.lookup_is_small, keep_unmatched=True)
        return Q.result_cells(Q.with_pair_terms_by_sample(rows))

    @cached_property
    def result_cells(self) -> DataFrame:
        """The cells of all five results, from one grouping of the lines.

        The lines are brought together by sample once. Correction, cells and
        the column order of matrices all work within a sample, so none of
        them moves the lines again.
        """
        return self._cells_dealt_by("export_id", "filename")

    @cached_property
    def cells_long(self) -> DataFrame:
        """All five results in one long table: (export_id, suffix, variable,
        filename, value)."""
        return M.long_cells(self.result_cells)

    # -- axes --------------------------------------------------------------
    @cached_property
    def compound_axis(self) -> DataFrame:
        """Row order of every matrix; one row per label and result, cached."""
        return M.compound_axis(self.flagged).cache()

    @cached_property
    def sample_axis(self) -> DataFrame:
        """Column order of every matrix; one row per label and result, cached."""
        return M.sample_axis(self.flagged).cache()

    # -- matrices ------------------------------------------------------------
    @cached_property
    def whole_exports(self) -> DataFrame:
        """Exports that one task can lay out alone: (export_id), cached."""
        lines = self.lines.groupBy("export_id").agg(F.count(F.lit(1)).alias("lines"))
        samples = self.sample_axis.groupBy("export_id").agg(F.max("col_rank").alias("samples"))
        few = (F.col("lines") <= M.WHOLE_LINES) & (F.col("samples") <= M.WHOLE_SAMPLES)
        return lines.join(samples, "export_id").filter(few).select("export_id").cache()

    def _only(self, exports: DataFrame, how: str = "left_semi") -> "Assay":
        """The same run over some of its exports, with their part of the axes."""
        exports = J.broadcast_if_small(exports)

        def own(df: DataFrame) -> DataFrame:
            return df.join(exports, "export_id", how)

        t = self.tables
        part = Assay(LabTables(own(t.peak_exports), t.export_files, t.calibration_curves),
                     None if self._lines is None else own(self._lines), own(self.accepted), self.lookup)
        part.compound_axis, part.sample_axis = own(self.compound_axis), own(self.sample_axis)
        part.line_count = self.line_count
        return part

    @cached_property
    def whole_rows(self) -> DataFrame:
        """The matrix rows of ``whole_exports``: their lines are moved once, by export, and nothing after them."""
        part = self._only(self.whole_exports)
        cells = M.long_cells(part._cells_dealt_by("export_id"))
        return M.whole_rows(cells, part.compound_axis, part.sample_axis)

    @cached_property
    def larger(self) -> "Assay":
        """The run over the exports that several tasks lay out together."""
        return self._only(self.whole_exports, "left_anti")

    @cached_property
    def dense_cells(self) -> DataFrame:
        """Every cell of every result matrix, empty ones included."""
        rest = self.larger
        return M.spread_cells(self.whole_rows).unionByName(
            M.dense_cells(rest.cells_long, rest.compound_axis, rest.sample_axis))
