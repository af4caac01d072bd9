"""Dashboard feeds over a loaded table, and the table as the next load leaves it.

The feeds read "the table after the next load" without writing anything: the
table's rows plus the rows the next incremental load would append. All sums
are map-side combined before any shuffle, so a key holding a large share of the
rows is collapsed to one row per task early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearloom.functions.headers import year_columns
from yearloom.operators import incremental, reshape
from yearloom.spec import DatasetSpec


def next_load_rows(wide: DataFrame, loaded_rows: DataFrame | None, spec: DatasetSpec) -> DataFrame:
    """The rows the next incremental load would append: (year, key, measure int)."""
    source = year_columns(wide.columns, spec.year_pattern)
    todo = incremental.missing_year_columns(source, incremental.loaded_year_set(loaded_rows))
    return reshape.long_counts(wide, spec.key_header, todo, spec.key, spec.measure)


def table_after_next_load(wide: DataFrame, loaded_rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Every table row plus the next load's rows, matched by name."""
    return table_and_years_after_next_load(wide, loaded_rows, spec)[0]


def table_and_years_after_next_load(
    wide: DataFrame, loaded_rows: DataFrame, spec: DatasetSpec
) -> tuple[DataFrame, set[int]]:
    """The table after the next load, and the set of its non-null years.

    The years are known on the driver anyway (the table's loaded years and the
    release's year columns), so later steps can rely on their number.
    """
    loaded = incremental.loaded_year_set(loaded_rows)
    source = year_columns(wide.columns, spec.year_pattern)
    todo = incremental.missing_year_columns(source, loaded)
    table = loaded_rows.select(F.col("year").cast("int").alias("year"), spec.key, F.col(spec.measure).cast("int"))
    rows = table.unionByName(reshape.long_counts(wide, spec.key_header, todo, spec.key, spec.measure))
    return rows, loaded | {y.year for y in todo}


def yearly_totals(base: DataFrame, measure: str) -> DataFrame:
    """(year, rows, measure sum) for every non-null year; repeats count."""
    return (
        base.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.sum(measure).cast("long").alias(measure))
    )


def key_year_sums(base: DataFrame, key: str, measure: str) -> DataFrame:
    """Sum of the measure per (year, key), leaving out null years and null keys."""
    return (
        base.where(F.col("year").isNotNull() & F.col(key).isNotNull())
        .groupBy("year", key)
        .agg(F.sum(measure).cast("long").alias(measure))
    )


def top_keys_by_year(base: DataFrame, key: str, measure: str, n: int = 10, buckets: int = 64) -> DataFrame:
    """The ``n`` keys with the largest sums in each year: (year, rank, key, sum).

    Ties go to the smaller key by code point. Ranking happens in two rounds:
    first within (year, hash bucket of the key), keeping ``n`` per bucket, then
    over the at most ``n * buckets`` survivors of each year, so no task ever
    has to sort all keys of a year.
    """
    sums = key_year_sums(base, key, measure)
    order = [F.col(measure).desc(), F.col(key).asc()]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = (
        sums.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("year", "_bucket").orderBy(*order)))
        .where(F.col("_r") <= n)
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select("year", F.col("rank").cast("int"), key, measure)


def year_over_year(base: DataFrame, key: str, measure: str) -> DataFrame:
    """(key, year, sum, previous, change, pct) where the key has sums for year and year-1."""
    sums = key_year_sums(base, key, measure)
    w = Window.partitionBy(key).orderBy("year")
    prev = sums.select(
        key,
        "year",
        measure,
        F.lag("year").over(w).alias("_prev_year"),
        F.lag(measure).over(w).alias("previous"),
    )
    change = F.col(measure) - F.col("previous")
    return prev.where(F.col("_prev_year") == F.col("year") - 1).select(
        key,
        "year",
        measure,
        "previous",
        change.alias("change"),
        F.when(F.col("previous") != 0, change / F.col("previous")).alias("pct"),
    )


def share_by_year(base: DataFrame, key: str, measure: str) -> DataFrame:
    """(year, key, sum, share of the year's total); share null when the total is 0.

    The year totals have one row per year; adaptive execution measures them at
    run time and broadcasts them while they are small.
    """
    sums = key_year_sums(base, key, measure)
    totals = sums.groupBy("year").agg(F.sum(measure).alias("_total"))
    return sums.join(totals, "year").select(
        "year",
        key,
        measure,
        F.when(F.col("_total") != 0, F.col(measure) / F.col("_total")).cast("double").alias("share"),
    )
