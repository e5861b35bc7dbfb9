"""Column expressions shared by every job.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and behaves the
same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that peak exports use for "no value"; a label or area spelt exactly
# like one of these is missing. These are the default missing-value tokens of
# the pandas CSV reader, which the lab's desktop tooling reads exports with.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace as Python's str.isspace() defines it: what \s means under
# the flag (?U), and the separators U+001C to U+001F. Every peak line is tested
# against it, and a list of single characters takes six times as long.
WHITESPACE_CLASS = r"\s\x1C-\x1F"

# A plain signed decimal or scientific number, as a whole.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity spelt out, any case, optionally signed.
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?\z"
# The calibration curve written as lg(area)=<slope>lg(pmol)+<intercept>.
FORMULA_PATTERN = r"lg\(area\)=([0-9.]+)lg\(pmol\)\+([0-9.]+)"
# A decimal number without sign or exponent: digits and at most one dot.
DECIMAL_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Marker that flags an internal standard in a compound label.
STANDARD_MARKER = "ISTD"

POS_INF = float("inf")
NEG_INF = float("-inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(c: str | Column) -> Column:
    """Compound or sample label: missing tokens become NULL, other text is kept."""
    c = col_(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs included)."""
    return F.regexp_replace(col_(c), f"(?U)^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def area_value(c: str | Column) -> Column:
    """Exported area text as a double; NULL for anything that is not a number.

    Missing tokens, thousands separators, units, ``NaN`` and Java/C literal
    forms such as ``1d`` or ``0x1p3`` are NULL, never zero.
    """
    c = col_(c)
    readable = c.rlike(NUMBER_PATTERN) | c.rlike(INFINITY_PATTERN)
    return F.when(~c.isin(*MISSING_TOKENS) & readable, c.try_cast("double"))


def category(variable: str | Column) -> Column:
    """First run of non-whitespace characters of a compound label, or NULL."""
    v = col_(variable)
    token = F.regexp_extract(v, f"(?U)([^{WHITESPACE_CLASS}]+)", 1)
    return F.nullif(token, F.lit(""))


def is_standard(variable: str | Column, marker: str = STANDARD_MARKER) -> Column:
    """True if the label names an internal standard; NULL labels are not."""
    return F.coalesce(col_(variable).contains(marker), F.lit(False))


def nan_to_null(c: Column) -> Column:
    """NaN as NULL (NULL stays NULL)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def div(x: str | Column, y: str | Column) -> Column:
    """IEEE-style division that works under ANSI mode.

    ``x / 0`` is ``sign(x) * inf`` and ``0 / 0`` is NULL; NaN results
    (``inf / inf``) are NULL; ``x / inf`` is 0. NULL in gives NULL out.
    """
    x, y = col_(x), col_(y)
    # x * inf is sign(x) * inf, and NaN for x = 0
    q = F.when(y == 0, x * F.lit(POS_INF)).otherwise(x / y)
    return nan_to_null(q)


def log10_ext(x: str | Column) -> Column:
    """log10 with log10(0) = -inf; NULL for negative or NULL input."""
    x = col_(x)
    return F.when(x == 0, F.lit(NEG_INF)).when(x > 0, F.log10(x))


def pmol_from_area(area: str | Column, a: str | Column, b: str | Column) -> Column:
    """Invert the log-log curve lg(area) = a lg(pmol) + b.

    Area 0 gives 0 for a positive slope; a zero slope gives inf, 0 or NULL
    as lg(area) is above, below or equal to b.
    """
    t = div(log10_ext(area) - col_(b), a)
    return nan_to_null(F.pow(F.lit(10.0), t))


def formula_parts(formula: str | Column) -> tuple[Column, Column, Column]:
    """Slope, intercept and a bad-number flag from a calibration formula.

    The first ``lg(area)=A lg(pmol)+B`` (no spaces) is used; text around it
    is ignored, so an exponent on B is dropped. A or B that are not decimal
    numbers (two dots) make both NULL and set the flag.
    """
    f = col_(formula)
    a_txt = F.regexp_extract(f, FORMULA_PATTERN, 1)
    b_txt = F.regexp_extract(f, FORMULA_PATTERN, 2)
    found = F.coalesce(a_txt != "", F.lit(False))
    bad = found & ~(a_txt.rlike(DECIMAL_PATTERN) & b_txt.rlike(DECIMAL_PATTERN))
    ok = found & ~bad
    a = F.when(ok, a_txt.cast("double"))
    b = F.when(ok, b_txt.cast("double"))
    return a, b, bad


def is_finite(c: str | Column) -> Column:
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(POS_INF))


def positive_finite(c: str | Column) -> Column:
    c = col_(c)
    return F.coalesce(is_finite(c) & (c > 0), F.lit(False))


def header_names(header_line: str | Column) -> Column:
    """Column names of an export header: one leading BOM dropped, split on
    ASCII commas, each name trimmed, empty names kept."""
    h = F.regexp_replace(col_(header_line), "^\\x{FEFF}", "")
    return F.transform(F.split(h, ",", -1), lambda n: strip_ws(n))


def safe_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values; NULL when none or when +inf meets -inf."""
    return nan_to_null(F.avg(col_(c)))
