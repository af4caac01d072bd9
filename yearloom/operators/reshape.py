"""Reshaping a wide release (one column per year) into long rows.

The core is :func:`unpivot_years`: one pass of ``DataFrame.unpivot`` over only
the year columns that are asked for, so Parquet scans read just those columns
and every selected year comes out of the same ``Expand``. Missing cells are
kept (rows out = rows in x years). The other functions are the single-year
steps a slice goes through; they exist so each step can be used and checked on
its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.functions import measure as M
from yearloom.functions.headers import PREFIXED_YEAR, YearColumn, quoted, year_columns


def drop_serial_column(wide: DataFrame) -> DataFrame:
    """Everything but the first column (the printed serial), order kept."""
    return wide.select(*[F.col(quoted(c)) for c in wide.columns[1:]])


def year_column_name(wide: DataFrame, year: int, pattern: str = PREFIXED_YEAR) -> str:
    """The name of the column holding ``year``."""
    for yc in year_columns(wide.columns, pattern):
        if yc.year == year:
            return yc.header
    raise KeyError(f"no column for year {year}")


def select_year_slice(wide: DataFrame, key_header: str, year: int, pattern: str = PREFIXED_YEAR) -> DataFrame:
    """The key and one year's column, both as stored."""
    return wide.select(F.col(quoted(key_header)), F.col(quoted(year_column_name(wide, year, pattern))))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by an {old: new} mapping; others are left alone."""
    return df.withColumnsRenamed(mapping)


def add_year_literal(df: DataFrame, year: int, name: str = "year") -> DataFrame:
    """Add the year as a constant int column."""
    return df.withColumn(name, F.lit(year).cast("int"))


def reorder_columns(df: DataFrame, key: str, measure: str, year: str = "year") -> DataFrame:
    """Long layout order: year, key, measure."""
    return df.select(year, key, measure)


def unpivot_years(
    wide: DataFrame,
    key_header: str,
    years: Iterable[YearColumn],
    key: str,
    measure: str,
    cell: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Wide to long for the given year columns: (year int, key, measure).

    ``cell`` maps a cell column to the measure (default: the text as stored).
    It is applied to the unpivoted text, so that its code is compiled once and not for each year.
    An empty year list gives an empty frame of the right schema.
    """
    years = list(years)
    shape = cell or (lambda c: c)
    if not years:
        sample = wide.select(
            F.lit(None).cast("int").alias("year"),
            F.col(quoted(key_header)).alias(key),
            shape(F.lit(None).cast("string")).alias(measure),
        )
        return sample.limit(0)
    staged = wide.select(
        F.col(quoted(key_header)).alias(key),
        *[(F.col(quoted(y.header)).cast("string") if cell else F.col(quoted(y.header))).alias(str(y.year)) for y in years],
    )
    long = staged.unpivot(key, [str(y.year) for y in years], "year", measure)
    return long.select(F.col("year").cast("int").alias("year"), key, shape(F.col(measure)).alias(measure))


def widen_years(long: DataFrame, years: Iterable[int], key: str, measure: str) -> DataFrame:
    """Long to wide: one row per key, null being one, and a column per year headed by its digits.

    A cell is the sum of the key's rows of that year, null without any. Rows of other years, or of none, are left out.
    """
    years = sorted(years)
    return filter_years(long, years).groupBy(key).pivot("year", years).agg(F.sum(measure))


def filter_years(long: DataFrame, years: Sequence[int]) -> DataFrame:
    """Long rows of the listed years only."""
    return long.where(F.col("year").isin(list(years)))


def union_year_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of batches matched by column name; nothing removed."""
    if not batches:
        raise ValueError("no batches")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def long_counts(wide: DataFrame, key_header: str, years: Iterable[YearColumn], key: str, measure: str) -> DataFrame:
    """Cleaned long rows: measure is the count, 0 where missing or unreadable."""
    return unpivot_years(wide, key_header, years, key, measure, cell=M.cell_count)


def long_raw(wide: DataFrame, key_header: str, years: Iterable[YearColumn], key: str, measure: str) -> DataFrame:
    """Raw-zone long rows: measure is the number as a double, null when missing."""
    return unpivot_years(wide, key_header, years, key, measure, cell=M.cell_number)


def select_years(years: Iterable[YearColumn], wanted: Iterable[int]) -> list[YearColumn]:
    """The year columns whose year is in ``wanted``, in column order."""
    wanted = set(wanted)
    return [y for y in years if y.year in wanted]
