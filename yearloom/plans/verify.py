"""Checking that the curated zone and the warehouse table agree, year by year.

The table is filled from the curated zone, so after a load each year folder and
the table's rows of that year should hold the same multiset of rows. Both sides'
counts and sums of two 64-bit hashes of each row are compared first, in buckets of every
year, for which no row is shuffled. Only the rows of buckets whose counts or sums differ
are then compared themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.sinks import zones
from yearloom.spec import DatasetSpec

# Into how many buckets the rows of each year are divided by their hash.
BUCKETS = 1024


def verify_zones(spark: SparkSession, spec: DatasetSpec, parquet_root: str) -> DataFrame:
    """(year, parquet_rows, table_rows, differing_rows, matches) per year.

    Years of either side are checked, rows without a year included, so a year
    that one side lacks is a mismatch; ``differing_rows`` is the size of the
    multiset difference in both directions.
    """
    cols = ["year", *spec.data_columns]
    curated = zones.read_parquet_zone(spark, spec, parquet_root)
    table = zones.read_table(spark, spec)
    both = curated.select(*cols, F.lit(1).alias("_side")).unionByName(table.select(*cols, F.lit(-1).alias("_side")))
    # a hash passes over nulls, so it is also told where they are
    content = [*cols, *(F.col(c).isNull() for c in cols)]
    both = both.withColumns({"_hash": F.xxhash64(*content), "_other": F.xxhash64(F.lit(1), *content)})
    both = both.withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)))
    # halves of a hash can be summed without overflow
    halves = [half for h in ("_hash", "_other") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    counts = [F.count_if(F.col("_side") == side).alias(name) for side, name in ((1, "parquet_rows"), (-1, "table_rows"))]
    sums = F.array(F.sum("_side"), *(F.sum(half * F.col("_side")) for half in halves))
    buckets = both.groupBy("year", "_bucket").agg(sums.alias("_sums"))
    suspects = buckets.where(F.exists("_sums", lambda s: s != 0)).select(F.col("year").alias("_year"), F.col("_bucket").alias("_suspect"))
    suspect = F.col("year").eqNullSafe(F.col("_year")) & (F.col("_bucket") == F.col("_suspect"))
    per_row = both.join(F.broadcast(suspects), suspect, "left_semi").groupBy(*cols).agg(F.sum("_side").alias("_more"))
    differing = per_row.groupBy(F.col("year").alias("_of")).agg(F.sum(F.abs("_more")).alias("_differing"))
    # counting rows needs no column but the year, which is in the folder names
    per_year = both.groupBy("year").agg(*counts)
    found = per_year.join(differing, F.col("year").eqNullSafe(F.col("_of")), "left")
    found = found.select("year", "parquet_rows", "table_rows", F.coalesce("_differing", F.lit(0)).cast("long").alias("differing_rows"))
    return found.withColumn("matches", F.col("differing_rows") == 0)
