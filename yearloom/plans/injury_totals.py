"""Yearly injury totals that each month's run brings up to date from the new files alone.

A run sums the files that landed in its month and stores the sums; it then takes each
office's latest file from what this and earlier runs stored, and stores the month's totals. No
release file is read twice. Both tables are partitioned by month and a run replaces its own
partition, so repeating it changes nothing.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.functions import measure as M
from yearloom.sources import release_lines as R


def _replace_month(rows: DataFrame, table: str, month: datetime.date) -> None:
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        rows.limit(0).withColumn("run_month", F.lit(month)).write.partitionBy("run_month").saveAsTable(table)
    view = f"yearloom_month_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (run_month = DATE '{month}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def file_year_sums(lines: DataFrame) -> DataFrame:
    """``office, file_name, modified_at, year, persons_injured`` of each file and year that it names.

    A file without years has one row with a null year, as it still replaces the file before it. Files that
    name a year twice are passed over.
    """
    heads = R.file_headers(lines).where(F.col("status") != F.lit(R.DUPLICATE_YEAR))
    count = F.coalesce(M.cell_number(F.col("cell")).cast("long"), F.lit(0).cast("long"))
    sums = R.year_cells(lines, heads, "road_category").groupBy("file_name", "year").agg(F.sum(count).alias("persons_injured"))
    named = R.file_stats(lines).join(heads, "file_name").select("office", "file_name", "modified_at", F.explode_outer("year_cols.year").alias("year"))
    return named.join(sums, ["file_name", "year"], "left").select(
        "office", "file_name", "modified_at", "year", F.coalesce("persons_injured", F.lit(0).cast("long")).alias("persons_injured")
    )


def run_month(spark: SparkSession, landed: DataFrame, month: datetime.date, sums_table: str, totals_table: str) -> None:
    """Bring the totals up to date with the files that ``landed`` in ``month``."""
    _replace_month(file_year_sums(landed), sums_table, month)
    known = spark.table(sums_table).where(F.col("run_month") <= F.lit(month))
    latest = known.groupBy("office").agg(F.max(F.struct("modified_at", "file_name"))["file_name"].alias("file_name"))
    figures = known.join(latest, ["office", "file_name"], "left_semi").where("year is not null")
    _replace_month(figures.groupBy("year").agg(F.count("*").alias("offices"), F.sum("persons_injured").alias("persons_injured")), totals_table, month)


def run_all_months(spark: SparkSession, lines: DataFrame, sums_table: str, totals_table: str) -> DataFrame:
    """One run for each month in which a file landed that counts; returns the stored totals."""
    heads = R.file_headers(lines).where(F.col("status") != F.lit(R.DUPLICATE_YEAR)).select("file_name")
    month = F.trunc("modified_at", "month")
    landed = R.file_stats(lines).join(heads, "file_name", "left_semi").select(month.alias("month")).distinct()
    for row in landed.orderBy("month").collect():
        run_month(spark, lines.where(month == F.lit(row.month)), row.month, sums_table, totals_table)
    if not spark.catalog.tableExists(totals_table):
        return spark.createDataFrame([], "run_month date, year int, offices long, persons_injured long")
    return spark.table(totals_table).select("run_month", "year", "offices", "persons_injured")
