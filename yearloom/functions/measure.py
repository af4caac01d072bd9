"""Column expressions that read count cells published as text.

Releases print counts as text: ``76``, ``76.0``, `` 12 ``, ``1e3``, sometimes
``12.5``, with missing cells written as ``NA`` and friends and the odd piece of
junk (``n.a.``, ``1,234``, ``-``). Every load reads a cell the same way:

* trim outer white space;
* a *decimal number* (optional sign, digits with an optional fraction, optional
  exponent) is read as a double;
* the missing markers below, and ``NaN`` in any letter case, are *missing*;
* anything else is *unreadable*.

A count is that double truncated toward zero, with missing and unreadable cells
counted as 0. All of it is built from Spark's own expressions, so it stays in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a cell before it is read.
WHITESPACE = " \t\n\r\f\x0b"

# Cell texts, after trimming, that mean "no value" (NaN in any case is missing too).
MISSING_MARKERS = ("NA", "N/A", "null")

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent. Java's parser also takes "1d", "0x1p3" or
# "Infinity"; this pattern keeps those out.
# "$" would also match before a final line break of any kind, hence "\z".
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A year field of the raw zone and a typed whole number of a release file.
DIGITS_PATTERN = r"\A[0-9]+\z"
WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(cell: Column | str) -> Column:
    """The cell without outer white space."""
    return F.btrim(_col(cell), F.lit(WHITESPACE))


def is_nan_text(text: Column) -> Column:
    return F.lower(text) == F.lit("nan")


def is_missing(cell: Column | str) -> Column:
    """True for a null or empty cell, a missing marker, or NaN in any case."""
    c = _col(cell)
    t = trimmed(c)
    return F.coalesce(
        c.isNull() | (t == F.lit("")) | t.isin(*MISSING_MARKERS) | is_nan_text(t),
        F.lit(True),
    )


def is_decimal(cell: Column | str) -> Column:
    """True when the trimmed cell is a decimal number; never null."""
    return F.coalesce(trimmed(cell).rlike(DECIMAL_PATTERN), F.lit(False))


def is_unreadable(cell: Column | str) -> Column:
    """True for a cell that is neither missing nor a decimal number."""
    return ~is_missing(cell) & ~is_decimal(cell)


def cell_number(cell: Column | str) -> Column:
    """The decimal number in the cell as a double, else null (NaN included).

    This is the measure of the raw zone, where missing stays null.
    """
    t = trimmed(cell)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def cell_value(cell: Column | str) -> Column:
    """Like :func:`cell_number`, but NaN (any case) is kept as NaN."""
    t = trimmed(cell)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double")).when(
        is_nan_text(t), F.lit(float("nan"))
    )


def truncate_to_int(value: Column | str) -> Column:
    """Double to int, truncating toward zero; NaN gives 0 and null stays null.

    Under ANSI mode a value outside the int range raises rather than wrapping.
    """
    return F.nanvl(_col(value), F.lit(0.0)).cast("int")


def fill_zero(count: Column | str) -> Column:
    """A null count becomes 0."""
    return F.coalesce(_col(count), F.lit(0))


def cell_count(cell: Column | str) -> Column:
    """The cleaned count of a cell: truncated number, or 0 when missing or junk."""
    return fill_zero(truncate_to_int(cell_number(cell)))


def raw_year(field: Column | str) -> Column:
    """A raw-zone year field: its value if made only of digits, else null."""
    f = _col(field)
    return F.when(f.rlike(DIGITS_PATTERN), f.try_cast("int"))


def raw_measure(field: Column | str) -> Column:
    """A raw-zone measure field as the CSV reader binds a double column.

    A decimal number is read as such, exactly ``NaN`` is NaN, anything else null.
    """
    f = _col(field)
    return F.when(f.rlike(DECIMAL_PATTERN), f.cast("double")).when(
        f == F.lit("NaN"), F.lit(float("nan"))
    )


def raw_count(field: Column | str) -> Column:
    """A raw-zone measure as a cleaned count: NaN in any case, null and junk give 0."""
    return fill_zero(truncate_to_int(F.when(_col(field).rlike(DECIMAL_PATTERN), _col(field).cast("double"))))


def whole_number(field: Column | str) -> Column:
    """A field that is an optional minus and digits only, as bigint; else null."""
    f = _col(field)
    return F.when(f.rlike(WHOLE_NUMBER_PATTERN), f.try_cast("bigint"))
