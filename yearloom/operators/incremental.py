"""Which years does the next load need?

Loading is by whole year: a year with any row in the warehouse table counts as
loaded, so the work list is the release's year columns minus the table's
distinct non-null years. There is no high-water mark, so gaps are filled and
years that exist only in the table stay. The loaded-year check reads only the
table's ``year`` column (a partition column in our tables) and brings back one
row per distinct year; that short list and the column names are all that
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearloom.functions.headers import YearColumn


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def scan_table_years(spark: SparkSession, table: str) -> DataFrame:
    """The ``year`` column of every table row; no rows when the table is absent."""
    if not table_exists(spark, table):
        return spark.createDataFrame([], T.StructType([T.StructField("year", T.IntegerType())]))
    return spark.table(table).select(F.col("year").cast("int").alias("year"))


def distinct_years(rows: DataFrame) -> DataFrame:
    """Distinct values of ``year``; a null year is a value of its own."""
    return rows.select("year").distinct()


def loaded_year_set(rows: DataFrame | None) -> set[int]:
    """The distinct non-null years of a table's rows (None for an absent table)."""
    if rows is None:
        return set()
    found = rows.where(F.col("year").isNotNull()).select("year").distinct().collect()
    return {int(r["year"]) for r in found}


def table_loaded_years(spark: SparkSession, table: str, among: Iterable[int] | None = None) -> set[int]:
    """The table's distinct non-null years; of ``among`` only, if given, so that other partitions aren't read."""
    if not table_exists(spark, table):
        return set()
    rows = spark.table(table)
    return loaded_year_set(rows if among is None else rows.where(F.col("year").isin([int(y) for y in among])))


def missing_year_columns(source: Iterable[YearColumn], loaded: set[int]) -> list[YearColumn]:
    """Source year columns not yet loaded, ascending by year."""
    return sorted((y for y in source if y.year not in loaded), key=lambda y: y.year)


def years_frame(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """A one-column frame of years, built from a list that came from names."""
    return spark.createDataFrame([(int(y),) for y in years], "year int")


def except_years(source_years: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Source years minus the table's non-null years, as a left anti join.

    A null year in the table removes nothing (unlike ``NOT IN``).
    """
    loaded = loaded_rows.where(F.col("year").isNotNull()).select("year").distinct()
    return source_years.join(loaded, "year", "left_anti")


def sort_years(years: DataFrame) -> DataFrame:
    """The work list: (position, year) ascending.

    The list has one row per year, so numbering it in one window is cheap.
    """
    from pyspark.sql import Window

    return years.select(
        F.row_number().over(Window.orderBy("year")).cast("int").alias("position"), "year"
    )
