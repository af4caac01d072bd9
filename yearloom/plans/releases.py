"""Loading release files that arrive as text lines (road injuries by road category).

Each regional office sends a wide CSV and sometimes a revision; the current
release of an office is its file that landed last. A file whose header names
a year twice, has a year of other than four digits or no year at all is
rejected whole and listed apart. The rows keep the file they came from, so the
table can say which release a number was taken from.

The first load creates the table with every year the current files hold; later
loads add the years that the table lacks *of an office*. So an office whose first
file lands late is loaded whole, a revision's new year is picked up, and its revised
values for years already loaded are not. Each run writes zone folders of its own,
since a year's rows come from many runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.functions import measure as M
from yearloom.plans.load import Zones
from yearloom.sinks import zones
from yearloom.sources import release_lines as R
from yearloom.spec import DatasetSpec


def release_spec(spec: DatasetSpec) -> DatasetSpec:
    """The spec with the source file carried as an extra column."""
    return spec if "file_name" in spec.extra else spec.with_extra("file_name")


@dataclass
class ReleaseLoad:
    years: list[int] = field(default_factory=list)
    rejected_files: int = 0
    #: Curated folder of the rows that this run added.
    parquet: str | None = None


def rejected_root(where: Zones) -> str:
    return f"{where.root.rstrip('/')}/{where.spec.prefix}/rejected"


def _cells(lines: DataFrame, heads: DataFrame, spec: DatasetSpec) -> DataFrame:
    """(year, key, cell text, file_name) per data line and year column of accepted files."""
    cells = R.year_cells(lines, heads, spec.key)
    return cells.select(F.col("year").cast("int").alias("year"), spec.key, F.col("cell").alias("_cell"), "file_name")


def load_release_files(
    spark: SparkSession, spec: DatasetSpec, lines: DataFrame, where: Zones, *, only_missing: bool = True
) -> ReleaseLoad:
    """Load the current release files into the raw zone, curated zone and table.

    With ``only_missing`` the years that the table already has of a file's office
    are skipped (an absent table has none). Rejected files are appended to ``<prefix>/rejected``.
    """
    spec = release_spec(spec)
    run_id = uuid.uuid4().hex
    # one row per file, written so that the lines aren't read again for each use
    lists = f"{where.root.rstrip('/')}/{spec.prefix}/lists/{run_id}"
    heads = R.current_heads(lines)
    heads.write.parquet(f"{lists}/headers")
    heads = spark.read.schema(heads.schema).parquet(f"{lists}/headers")
    rejected = heads.where(F.col("status") != F.lit(R.OK)).select("file_name", "status")
    listed = rejected.withColumn("run_id", F.lit(run_id)).withColumn("listed_at", F.current_timestamp())
    listed.write.mode("append").parquet(rejected_root(where))
    rejected_count = rejected.count()

    wanted = heads.where(F.col("status") == F.lit(R.OK)).select("file_name", F.explode("year_cols").alias("column")).where("column.year is not null")
    if only_missing and spark.catalog.tableExists(spec.table):
        held = spark.table(spec.table).select("file_name", "year").distinct()
        held = held.select(R.office_of(F.col("file_name")).alias("_office"), F.col("year").alias("_year")).distinct()
        new = (R.office_of(F.col("file_name")) == F.col("_office")) & (F.col("column.year") == F.col("_year"))
        wanted = wanted.join(held, new, "left_anti")
    wanted = wanted.groupBy("file_name").agg(F.collect_list("column").alias("year_cols"))
    wanted.write.parquet(f"{lists}/wanted")
    wanted = spark.read.schema(wanted.schema).parquet(f"{lists}/wanted")
    by_year = wanted.select("file_name", F.explode("year_cols.year").alias("year"))
    by_year = by_year.groupBy("year").agg(F.sum(F.xxhash64("file_name", "year").cast("decimal(38,0)")).alias("files")).collect()
    years = sorted(row.year for row in by_year)
    if not years:
        return ReleaseLoad([], rejected_count)
    # the same files and years give the same name, so a rerun writes over what a failed run left
    run = f"run={sum(int(row.files) for row in by_year) % (1 << 64):016x}"
    raw, parquet = f"{where.raw}/{run}", f"{where.parquet}/{run}"

    # the lines of other files are dropped where they are read, and no line is shuffled
    cells = _cells(lines, F.broadcast(wanted), spec)
    long = cells.select("year", spec.key, M.cell_number(F.col("_cell")).alias(spec.measure), "file_name")
    long = zones.arrange_to_keep(long, None).persist(StorageLevel.DISK_ONLY)
    try:
        zones.write_raw(long, spec, raw, arranged=True)
        cleaned = long.select("year", spec.key, M.fill_zero(M.truncate_to_int(F.col(spec.measure))).alias(spec.measure), "file_name")
        zones.write_parquet(cleaned, spec, parquet, arranged=True)
    finally:
        long.unpersist()
    zones.append_table(zones.read_parquet_zone(spark, spec, parquet, years), spec)
    return ReleaseLoad(years, rejected_count, parquet)


def release_rows(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """What a first load of ``lines`` appends, without writing: (file_name, year, key, measure)."""
    current_lines, accepted, _ = R.current_release(lines)
    cells = _cells(current_lines, accepted, spec)
    return cells.select("file_name", "year", spec.key, M.cell_count(F.col("_cell")).alias(spec.measure))


def landing_month() -> Column:
    """First day of the UTC month in which a line's file landed."""
    return F.trunc(F.to_utc_timestamp("modified_at", F.current_timezone()), "month")


def load_by_month(spark: SparkSession, spec: DatasetSpec, lines: DataFrame, where: Zones) -> DataFrame:
    """Run the monthly load once per month with a landing, oldest first, on what had landed by its end.

    Returns what each run added: (run_month, office, year, file_name, rows, measure sum).
    Only the months reach the driver.
    """
    spec = release_spec(spec)
    months = sorted(row.month for row in lines.select(landing_month().alias("month")).distinct().collect())
    added = spark.createDataFrame(
        [], f"run_month date, office string, year int, file_name string, rows bigint, `{spec.measure}` bigint"
    )
    for month in months:
        run = load_release_files(spark, spec, lines.where(landing_month() <= F.lit(month)), where)
        if run.parquet is None:
            continue
        rows = zones.read_parquet_zone(spark, spec, run.parquet, run.years)
        sums = rows.groupBy("file_name", "year").agg(F.count(F.lit(1)).alias("rows"), F.sum(spec.measure).alias(spec.measure))
        added = added.unionByName(
            sums.select(F.lit(month).alias("run_month"), R.office_of(F.col("file_name")).alias("office"), "year", "file_name", "rows", spec.measure)
        )
    return added
