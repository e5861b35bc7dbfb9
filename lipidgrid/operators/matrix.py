"""Compound-by-sample matrices built from long cells.

Results stay long (one row per export, result, compound and sample) until
the very end; a matrix is a view made of a row axis, a column axis and the
cells. Both axes follow first appearance in the export file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lipidgrid.operators.joins import broadcast_if_small

# Result files of one export, in the order they are written, with the
# measure each one holds.
SUFFIXES = ("_01subset", "_02unquantified", "_03quantified", "_04standards", "_matrix")
RAW_SUFFIX, UNQUANT_SUFFIX, QUANT_SUFFIX, STD_SUFFIX, FINAL_SUFFIX = SUFFIXES

AXIS_KEYS = ("export_id", "suffix")
RANK_BLOCK = 1 << 16
#: Cells of a wide table that a task holds at once.
WIDE_CELLS = 1 << 22
#: Matrix rows that share one copy of the column labels.
LABEL_BLOCK = 256
#: Lines and samples up to which one task lays out an export whole.
WHOLE_LINES, WHOLE_SAMPLES = 1 << 18, 1 << 9


def rank_within(df: DataFrame, keys, order_col: str, out: str, block: int = RANK_BLOCK) -> DataFrame:
    """``out`` = 1 + number of rows of the same ``keys`` with a smaller
    ``order_col``, computed without sending a whole key to one task.

    Rows are cut into blocks of ``block`` consecutive order values; block
    sizes give each block's offset (a window over blocks only), and a rank
    inside each block completes it. No window partition holds more than one
    block of rows.
    """
    keys = list(keys)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    counts = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    return (
        d.join(offsets, [*keys, "_blk"])
        .withColumn(out, (F.col("_off") + F.rank().over(inner)).cast("int"))
        .drop("_blk", "_off")
    )


def _result_flags() -> dict[str, Column]:
    """Which results a line of a (matched, is_standard) compound belongs to."""
    m, s = F.col("matched"), F.col("is_standard")
    return {
        RAW_SUFFIX: F.lit(True),
        UNQUANT_SUFFIX: ~m,
        QUANT_SUFFIX: m,
        STD_SUFFIX: m & s,
        FINAL_SUFFIX: m & ~s,
    }


def _suffixes_of_line() -> Column:
    flags = _result_flags()
    return F.filter(
        F.array(*[F.when(cond, F.lit(sfx)) for sfx, cond in flags.items()]),
        lambda x: x.isNotNull(),
    )


def long_cells(result_cells: DataFrame) -> DataFrame:
    """Cells with all measures as one row per result: (export_id, suffix, variable, filename, value)."""
    measures = dict(zip(SUFFIXES, ("area", "area", "pmol_es", "pmol_es", "pmol_es_is")))
    results = F.array(*[
        F.when(cond, F.struct(F.lit(sfx).alias("suffix"), F.col(measures[sfx]).alias("value")))
        for sfx, cond in _result_flags().items()
    ])
    return result_cells.select("export_id", "variable", "filename", F.inline(F.array_compact(results))).select(
        "export_id", "suffix", "variable", "filename", "value")


def compound_axis(flagged_lines: DataFrame) -> DataFrame:
    """Row order of every result of every export.

    ``flagged_lines`` are accepted lines with ``matched`` (category has a
    curve) and ``is_standard``; both depend only on the compound, so all
    lines of a compound land in the same results and share a first line.
    Cells with the number of their first line serve as well.
    """
    first = flagged_lines.groupBy("export_id", "variable", "matched", "is_standard").agg(
        F.min("line_no").alias("first_line")
    )
    per_result = first.select(
        "export_id", F.explode(_suffixes_of_line()).alias("suffix"), "variable", "first_line"
    )
    return rank_within(per_result, AXIS_KEYS, "first_line", "row_rank")


def sample_axis(flagged_lines: DataFrame) -> DataFrame:
    """Column order of every result of every export: samples by the first
    line that makes a row of that result."""
    first = flagged_lines.groupBy("export_id", "filename", "matched", "is_standard").agg(
        F.min("line_no").alias("first_line")
    )
    per_result = (
        first.select(
            "export_id", F.explode(_suffixes_of_line()).alias("suffix"), "filename", "first_line"
        )
        .groupBy("export_id", "suffix", "filename")
        .agg(F.min("first_line").alias("first_line"))
    )
    return rank_within(per_result, AXIS_KEYS, "first_line", "col_rank")


def _column_ranks(cells: DataFrame, cols: DataFrame) -> DataFrame:
    """Cells with the rank of their sample in their own result.

    The axis has one row per sample here, so cells that already lie together
    by (export, sample) meet it where they are. The unnamed sample of an
    export is looked up apart, since NULL equals nothing in a plain join.
    """
    def ranks(axis: DataFrame, keys: list[str], name: str) -> DataFrame:
        return axis.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("suffix", "col_rank"))).alias(name))

    named = ranks(cols.filter(F.col("filename").isNotNull()), ["export_id", "filename"], "_named")
    unnamed = broadcast_if_small(ranks(cols.filter(F.col("filename").isNull()), ["export_id"], "_unnamed"))
    found = F.when(F.col("filename").isNull(), F.col("_unnamed")[F.col("suffix")]).otherwise(
        F.col("_named")[F.col("suffix")])
    return (
        cells.join(named, ["export_id", "filename"], "left")
        .join(unnamed, "export_id", "left")
        .withColumn("col_rank", found)
        .filter(F.col("col_rank").isNotNull())
        .drop("_named", "_unnamed")
    )


def row_cells(cells: DataFrame, rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Per matrix row: its rank, label, column count and its cells ``m`` in
    column order.

    The row axis goes through the same grouping as the cells, so that no
    finished row is moved again to learn its rank.
    """
    placed = _column_ranks(cells, cols).select(
        *AXIS_KEYS, "variable", F.struct("col_rank", "value").alias("cell"))
    ranked = rows.select(*AXIS_KEYS, "variable", "row_rank")
    per_row = placed.unionByName(ranked, allowMissingColumns=True).groupBy(*AXIS_KEYS, "variable").agg(
        F.max("row_rank").alias("row_rank"), F.sort_array(F.collect_list("cell")).alias("m"))
    ncols = broadcast_if_small(cols.groupBy(*AXIS_KEYS).agg(F.max("col_rank").alias("ncols")))
    return per_row.filter(F.col("row_rank").isNotNull()).join(ncols, list(AXIS_KEYS))


def _name(label: Column) -> Column:
    """A label that equals itself even where it is NULL."""
    return F.coalesce(F.concat(F.lit("="), label), F.lit(""))


def whole_rows(cells: DataFrame, rows: DataFrame, cols: DataFrame) -> DataFrame:
    """The matrix rows of exports whose cells lie together, with their column labels.

    Cells that were dealt out by export are grouped where they are, and the
    axes come to them: neither cells nor rows are moved. Each row searches the
    labels for its samples, so this is for exports of ``WHOLE_SAMPLES`` at most.
    """
    def listed(axis: DataFrame, rank: str, label: str, out: str) -> DataFrame:
        return axis.groupBy(*AXIS_KEYS).agg(F.sort_array(F.collect_list(F.struct(rank, label))).alias(out)).withColumn(
            f"{out}_names", F.transform(out, lambda x: _name(x[label])))

    def rank(axis: str, label: Column) -> Column:
        place = F.array_position(F.col(f"axis.{axis}_names"), _name(label)) - 1
        return F.get(F.col(f"axis.{axis}"), place.cast("int"))

    axis = F.struct("labels", "labels_names", "compounds", "compounds_names")
    axes = (
        listed(cols, "col_rank", "filename", "labels")
        .join(listed(rows, "row_rank", "variable", "compounds"), list(AXIS_KEYS))
        .groupBy("export_id").agg(F.map_from_entries(F.collect_list(F.struct("suffix", axis))).alias("axes"))
    )
    found = cells.groupBy(*AXIS_KEYS, "variable").agg(F.collect_list(F.struct("filename", "value")).alias("found"))
    return found.join(axes, "export_id").withColumn("axis", F.col("axes")[F.col("suffix")]).select(
        *AXIS_KEYS, "variable", rank("compounds", F.col("variable"))["row_rank"].alias("row_rank"),
        F.sort_array(F.transform("found", lambda x: F.struct(
            rank("labels", x["filename"])["col_rank"].alias("col_rank"), x["value"].alias("value")))).alias("m"),
        F.element_at("axis.labels", -1)["col_rank"].alias("ncols"), F.col("axis.labels").alias("labels"),
    )


def labelled_rows(cells: DataFrame, rows: DataFrame, cols: DataFrame) -> DataFrame:
    """The matrix rows of exports of any size, with their column labels.

    Rows meet the labels a block of rows at a time.
    """
    last_block = rows.groupBy(*AXIS_KEYS).agg(F.floor(F.max("row_rank") / LABEL_BLOCK).alias("last"))
    labels = _column_labels(cols).join(last_block, list(AXIS_KEYS)).select(
        *AXIS_KEYS, "labels", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("_block"))
    laid = row_cells(cells, rows, cols).withColumn("_block", F.floor(F.col("row_rank") / LABEL_BLOCK))
    return laid.join(labels, [*AXIS_KEYS, "_block"]).drop("_block")


def _gap(i: Column, x: Column) -> Column:
    """Columns from the cell before ``x`` (number ``i`` of its row) to ``x``."""
    return (x["col_rank"] - F.coalesce(F.get("m", i - 1)["col_rank"], F.lit(0))).cast("int")


def _after_last(ncols: Column) -> Column:
    """Empty columns after the last cell of a row."""
    return (ncols - F.coalesce(F.get("m", F.size("m") - 1)["col_rank"], F.lit(0))).cast("int")


def dense_cells(cells: DataFrame, rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Every cell of every matrix, empty ones included.

    ``cells`` has (export_id, suffix, variable, filename, value).
    """
    return spread_cells(labelled_rows(cells, rows, cols))


def spread_cells(laid: DataFrame) -> DataFrame:
    """Matrix rows with their labels as one row per cell.

    Each row's cells are sorted by column and the gaps between them filled in
    one pass. The labels are there before rows are spread into cells, so the
    grid itself is never moved or joined.
    """
    empty = F.lit(None).cast("double")
    filled = F.flatten(F.transform(
        "m", lambda x, i: F.concat(F.array_repeat(empty, _gap(i, x) - 1), F.array(x["value"]))
    ))
    row = F.concat(filled, F.array_repeat(empty, _after_last(F.col("ncols"))))
    return laid.select(
        *AXIS_KEYS, "row_rank", "variable",
        F.posexplode(F.arrays_zip(F.col("labels.filename").alias("filename"), row.alias("value"))).alias("pos", "cell")
    ).select(
        *AXIS_KEYS, "row_rank", (F.col("pos") + 1).cast(laid.schema["ncols"].dataType).alias("col_rank"),
        "variable", "cell.filename", "cell.value",
    )


def _column_labels(cols: DataFrame) -> DataFrame:
    """The column labels of each matrix in order, as one array."""
    return cols.groupBy(*AXIS_KEYS).agg(F.sort_array(F.collect_list(F.struct("col_rank", "filename"))).alias("labels"))


def csv_field(c: Column) -> Column:
    """A text field as a CSV writer would put it: quoted when it holds a
    comma, a quote or a line break, quotes doubled; NULL as empty."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[",\\r\\n]'), quoted).otherwise(c), F.lit(""))


def number_text(c: Column) -> Column:
    """A cell value as text: empty for NULL, ``inf``/``-inf`` for infinities."""
    inf = float("inf")
    return (
        F.when(c.isNull(), F.lit(""))
        .when(c == F.lit(inf), F.lit("inf"))
        .when(c == F.lit(-inf), F.lit("-inf"))
        .otherwise(c.cast("string"))
    )


def _header_text(labels: Column) -> Column:
    """The header of a matrix file, starting with a byte-order mark."""
    return F.concat(F.lit("\ufeffvariable,"), F.array_join(F.transform(labels, lambda x: csv_field(x["filename"])), ","))


def _row_text() -> Column:
    """The text of a matrix row: each cell puts as many commas before its text as columns lie between."""
    return F.concat(
        csv_field(F.col("variable")),
        F.array_join(F.transform(
            "m", lambda x, i: F.concat(F.repeat(F.lit(","), _gap(i, x)), number_text(x["value"]))), ""),
        F.repeat(F.lit(","), _after_last(F.col("ncols"))),
    )


def matrix_lines(cells: DataFrame, rows: DataFrame, cols: DataFrame, frames: DataFrame | None = None) -> DataFrame:
    """Text lines of every matrix file: (export_id, suffix, line_no, text).

    Line 0 is the header; line ``r`` is the compound of row rank ``r``.
    ``frames`` (export_id, suffix) lists matrices that need a file even when
    empty; an empty matrix is its header alone.
    """
    return header_lines(cols, frames).unionByName(row_lines(row_cells(cells, rows, cols)))


def header_lines(cols: DataFrame, frames: DataFrame | None = None) -> DataFrame:
    """Line 0 of every matrix file."""
    header = _column_labels(cols).select(*AXIS_KEYS, _header_text(F.col("labels")).alias("text"))
    if frames is not None:
        header = frames.select(*AXIS_KEYS).join(header, list(AXIS_KEYS), "left").select(
            *AXIS_KEYS, F.coalesce("text", F.lit("\ufeffvariable")).alias("text")
        )
    return header.select(*AXIS_KEYS, F.lit(0).alias("line_no"), "text")


def row_lines(laid: DataFrame) -> DataFrame:
    """Matrix rows as lines of text."""
    return laid.select(*AXIS_KEYS, F.col("row_rank").alias("line_no"), _row_text().alias("text"))


def file_lines(laid: DataFrame) -> DataFrame:
    """Matrix rows with their labels as lines of text, the header put before the first row."""
    header = F.when(F.col("row_rank") == 1, F.concat(_header_text(F.col("labels")), F.lit("\n"))).otherwise("")
    return laid.select(*AXIS_KEYS, F.col("row_rank").alias("line_no"), F.concat(header, _row_text()).alias("text"))


def wide_matrix(cells: DataFrame, rows: DataFrame, cols: DataFrame, export_id: int, suffix: str) -> DataFrame:
    """One export's result as a wide table: ``variable`` then one column per
    sample, both in first-seen order.

    The sample list is needed on the driver (it becomes the schema);
    that list is one matrix header, read from the column axis of this one
    export. Labels that would collide as column names (``variable``, names
    equal but for case) get a numeric suffix.
    """
    sel = (F.col("export_id") == F.lit(export_id)) & (F.col("suffix") == F.lit(suffix))
    col_axis = cols.filter(sel).select("col_rank", "filename").orderBy("col_rank").collect()
    names, seen = [], {"variable"}
    for r in col_axis:
        base = "" if r["filename"] is None else r["filename"]
        name, k = base, 1
        while name.lower() in seen:
            k += 1
            name = f"{base}_{k}"
        seen.add(name.lower())
        names.append(name)
    laid = row_cells(cells.filter(sel), rows.filter(sel), cols.filter(sel)).orderBy("row_rank")
    schema = T.StructType([T.StructField("variable", T.StringType()), *[T.StructField(n, T.DoubleType()) for n in names]])
    return laid.select("variable", "m").mapInArrow(_spread_rows(names), schema)


def _spread_rows(names: list[str]):
    """Matrix rows with their cells in a list, as rows with one column per
    sample, a bounded number of cells at a time."""
    step = max(1, WIDE_CELLS // max(1, len(names)))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                m = part.column(1)
                ranks, values = m.flatten().flatten()
                row = np.repeat(np.arange(part.num_rows), m.value_lengths().to_numpy())
                grid = np.full((len(names), part.num_rows), np.nan)
                grid[ranks.to_numpy() - 1, row] = values.to_numpy(zero_copy_only=False)
                columns = [pa.array(c, from_pandas=True) for c in grid]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["variable", *names])

    return spread
