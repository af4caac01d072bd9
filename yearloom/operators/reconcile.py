"""Comparing a release with its warehouse table.

Whole-year loading never revisits a loaded year, so corrections, new
entities, half-written years and doubled loads stay in the table unnoticed.
These checks find them. The per-year comparisons aggregate each side to one
row per year first; the row-level comparison counts copies of each
(year, key, measure) on both sides in a single grouped pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.functions.headers import quoted, year_columns
from yearloom.operators import incremental, reshape
from yearloom.spec import DatasetSpec


def compared_years(wide: DataFrame, loaded_rows: DataFrame, spec: DatasetSpec):
    """Year columns of the release whose year the table already has."""
    loaded = incremental.loaded_year_set(loaded_rows)
    return [y for y in year_columns(wide.columns, spec.year_pattern) if y.year in loaded]


def reconcile_year_sums(wide: DataFrame, loaded_rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """(year, source_rows, source_sum, table_rows, table_sum) per source or table year.

    Both sides are grouped by year (the release after unpivoting its cleaned
    counts), each task combining its rows before the shuffle.
    """
    years = year_columns(wide.columns, spec.year_pattern)
    counted = (
        reshape.long_counts(wide, spec.key_header, years, spec.key, spec.measure)
        .groupBy("year")
        .agg(F.count(F.lit(1)).cast("long").alias("source_rows"), F.sum(spec.measure).cast("long").alias("source_sum"))
    )
    # every year column is a source year, even when the release has no rows
    source = incremental.years_frame(wide.sparkSession, [y.year for y in years]).join(counted, "year", "left")
    table = (
        loaded_rows.where(F.col("year").isNotNull())
        .groupBy(F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).cast("long").alias("table_rows"), F.sum(spec.measure).cast("long").alias("table_sum"))
    )
    joined = source.join(table, "year", "full_outer")
    return joined.select(
        "year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("source_rows", "source_sum", "table_rows", "table_sum")],
    )


def source_table_diff(wide: DataFrame, loaded_rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Triples (year, key, measure) whose copies differ between release and table.

    Only years both sides have are compared. ``side`` names the side with more
    copies and ``copies`` the difference. Null keys group together.
    """
    years = compared_years(wide, loaded_rows, spec)
    source = reshape.long_counts(wide, spec.key_header, years, spec.key, spec.measure).withColumn("_d", F.lit(1))
    table = (
        loaded_rows.where(F.col("year").isin([y.year for y in years]))
        .select(F.col("year").cast("int").alias("year"), spec.key, F.col(spec.measure).cast("int"))
        .withColumn("_d", F.lit(-1))
    )
    delta = (
        source.unionByName(table)
        .groupBy("year", spec.key, spec.measure)
        .agg(F.sum("_d").cast("long").alias("_delta"))
        .where(F.col("_delta") != 0)
    )
    return delta.select(
        "year",
        spec.key,
        spec.measure,
        F.when(F.col("_delta") > 0, F.lit("source_only")).otherwise(F.lit("table_only")).alias("side"),
        F.abs(F.col("_delta")).alias("copies"),
    )


def unloaded_new_entities(wide: DataFrame, loaded_rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """(year, key, source_rows): release keys a loaded year of the table lacks.

    Each distinct release key (null left out) stands in every compared year;
    an anti join on (year, key) against the table's distinct pairs keeps those
    the table does not carry.
    """
    years = [y.year for y in compared_years(wide, loaded_rows, spec)]
    keys = (
        wide.where(F.col(quoted(spec.key_header)).isNotNull())
        .groupBy(F.col(quoted(spec.key_header)).alias(spec.key))
        .agg(F.count(F.lit(1)).cast("long").alias("source_rows"))
    )
    if not years:
        return keys.select(F.lit(None).cast("int").alias("year"), spec.key, "source_rows").limit(0)
    per_year = keys.select(F.explode(F.array(*[F.lit(int(y)).cast("int") for y in years])).alias("year"), spec.key, "source_rows")
    have = (
        loaded_rows.where(F.col("year").isin(years) & F.col(spec.key).isNotNull())
        .select(F.col("year").cast("int").alias("year"), spec.key)
        .distinct()
    )
    return per_year.join(have, ["year", spec.key], "left_anti")


def loaded_year_gaps(loaded_rows: DataFrame) -> DataFrame:
    """Years strictly between a table's first and last non-null year that it lacks."""
    years = loaded_rows.where(F.col("year").isNotNull()).select(F.col("year").cast("int").alias("year")).distinct()
    bounds = years.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    span = bounds.where(F.col("hi") - F.col("lo") >= 2).select(
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("year")
    )
    return span.join(years, "year", "left_anti")
