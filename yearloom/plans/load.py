"""The load jobs: incremental load, single-year reload, backfill, rebuild.

All of them follow one order of writes, so that a failure at any point is
repaired by running the job again:

1. raw zone (CSV, missing cells empty), one folder per year;
2. curated zone (Parquet, cleaned counts), one folder per year;
3. warehouse table, last, because the table is also the record of which years
   are loaded.

Every year to load comes out of one unpivot of the wide release, restricted to
those years' columns. The long rows are kept where they are read, on the
executors' disks, for the two zone writes (the first write fills the
cache, the second reads it instead of scanning and unpivoting
again), then released; no row of a large release is shuffled or sorted. The table is filled from the curated zone it must
equal, reading only those years' folders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.functions import measure as M
from yearloom.functions.headers import YearColumn, quoted, year_columns
from yearloom.operators import incremental, reshape
from yearloom.operators.profile import unreadable_cells
from yearloom.sinks import zones
from yearloom.spec import DatasetSpec


@dataclass
class Zones:
    """Where one dataset's zones live: ``root/<prefix>/raw``, ``.../parquet``."""

    spec: DatasetSpec
    root: str

    @property
    def raw(self) -> str:
        return self.spec.raw_root(self.root)

    @property
    def parquet(self) -> str:
        return self.spec.parquet_root(self.root)

    @property
    def quarantine(self) -> str:
        return self.spec.quarantine_root(self.root)


@dataclass
class LoadReport:
    dataset: str
    years: list[int] = field(default_factory=list)


def missing_years(spark: SparkSession, spec: DatasetSpec, wide: DataFrame) -> list[YearColumn]:
    """Year columns of the release that the table lacks, ascending.

    Raises before anything is read when the header's years are malformed.
    """
    source = year_columns(wide.columns, spec.year_pattern)
    return incremental.missing_year_columns(source, incremental.table_loaded_years(spark, spec.table))


def write_year_zones(
    spark: SparkSession,
    spec: DatasetSpec,
    wide: DataFrame,
    years: list[YearColumn],
    where: Zones,
    *,
    files_per_year: int | None = None,
    serial_header: str | None = None,
) -> None:
    """Write raw and curated folders for ``years`` (and the quarantine list)."""
    long = reshape.long_raw(wide, spec.key_header, years, spec.key, spec.measure)
    # the cached rows feed both zone writes
    long = zones.arrange_to_keep(long, files_per_year).persist(StorageLevel.DISK_ONLY)
    try:
        zones.write_raw(long, spec, where.raw, arranged=True)
        cleaned = long.select("year", spec.key, M.fill_zero(M.truncate_to_int(F.col(spec.measure))).alias(spec.measure))
        zones.write_parquet(cleaned, spec, where.parquet, arranged=True)
    finally:
        long.unpersist()
    if serial_header is not None:
        cells = unreadable_cells(wide, serial_header, spec.key_header, years, spec.key)
        zones.write_quarantine(cells, where.quarantine)


def load_incremental(
    spark: SparkSession,
    spec: DatasetSpec,
    wide: DataFrame,
    where: Zones,
    *,
    files_per_year: int | None = None,
    serial_header: str | None = None,
) -> LoadReport:
    """Load the years the table lacks; write nothing when none is missing.

    An absent table means no year is loaded (the first run creates it). Years
    already in the table are never touched, even if their source values have
    changed since.
    """
    todo = missing_years(spark, spec, wide)
    if not todo:
        return LoadReport(spec.name)
    write_year_zones(spark, spec, wide, todo, where, files_per_year=files_per_year, serial_header=serial_header)
    years = [y.year for y in todo]
    zones.append_table(zones.read_parquet_zone(spark, spec, where.parquet, years), spec)
    return LoadReport(spec.name, years)


def load_year_by_year(spark: SparkSession, spec: DatasetSpec, wide: DataFrame, where: Zones) -> list[tuple[int, int]]:
    """Load one missing year per step, oldest first, until none is missing.

    Each step re-reads the table, so a year appended by an earlier step (or by
    anyone else meanwhile) is not loaded again. Years found loaded before stay so, and only
    the partitions of the others are read again. Returns (step, year) pairs.
    """
    steps: list[tuple[int, int]] = []
    todo = missing_years(spark, spec, wide)
    while todo:
        first = todo[:1]
        write_year_zones(spark, spec, wide, first, where)
        zones.append_table(zones.read_parquet_zone(spark, spec, where.parquet, [first[0].year]), spec)
        steps.append((len(steps) + 1, first[0].year))
        todo = incremental.missing_year_columns(todo, incremental.table_loaded_years(spark, spec.table, [y.year for y in todo]))
    return steps


def pending_rows(wide: DataFrame, years: list[YearColumn]) -> tuple[int, dict[int, int]]:
    """The release's rows, and how many of them are pending for each of its ``years``.

    A row is pending for a year if it reported an earlier one but neither that year nor a
    later one, so entities created later aren't pending. One row for each year a series can end in reaches the driver.
    """
    latest_first = sorted(years, key=lambda y: -y.year)
    last = F.coalesce(F.lit(None).cast("int"), *(F.when(M.is_decimal(F.col(quoted(y.header))), y.year) for y in latest_first))
    ends = {r["_last"]: r["count"] for r in wide.groupBy(last.alias("_last")).count().collect()}
    pending = {y.year: sum(n for end, n in ends.items() if end is not None and end < y.year) for y in years}
    return sum(ends.values()), pending


def load_settled_years(
    spark: SparkSession, spec: DatasetSpec, wide: DataFrame, where: Zones, *, pending_percent: int = 2
) -> DataFrame:
    """Load the missing years that nearly all rows have reported, and hold the others for a later run.

    A loaded year is never revisited, so what it lacks would stay 0 for good. A year is
    held while more than ``pending_percent`` of all rows are pending for it, and leaves nothing
    in the zones or the table. Returns (year, rows, pending, loaded, measure sum), one row
    per missing year; the sum is null for a held one.
    """
    todo = missing_years(spark, spec, wide)
    rows, pending = pending_rows(wide, year_columns(wide.columns, spec.year_pattern)) if todo else (0, {})
    settled = [y for y in todo if 100 * pending[y.year] <= pending_percent * rows]
    sums = dict.fromkeys((y.year for y in settled), 0)
    if settled:
        write_year_zones(spark, spec, wide, settled, where)
        loaded = zones.read_parquet_zone(spark, spec, where.parquet, list(sums))
        sums |= {r["year"]: r["sum"] for r in loaded.groupBy("year").agg(F.sum(spec.measure).alias("sum")).collect()}
        zones.append_table(loaded, spec)
    report = [(y.year, rows, pending[y.year], y.year in sums, sums.get(y.year)) for y in todo]
    return spark.createDataFrame(report, f"year int, rows bigint, pending bigint, loaded boolean, {spec.measure} bigint")


def backfill_raw(spec: DatasetSpec, wide: DataFrame, where: Zones) -> list[int]:
    """Write every source year to the raw zone, nulls kept; the table is not read."""
    years = year_columns(wide.columns, spec.year_pattern)
    zones.write_raw(reshape.long_raw(wide, spec.key_header, years, spec.key, spec.measure), spec, where.raw)
    return [y.year for y in years]


def rebuild_from_source(spark: SparkSession, spec: DatasetSpec, wide: DataFrame, where: Zones) -> list[int]:
    """Replace every source year in the table with the current release.

    Corrections and new entities in loaded years are picked up; table years
    that the release does not have (and null years) stay as they are. The
    result does not depend on what the table held for the source years.
    """
    years = year_columns(wide.columns, spec.year_pattern)
    write_year_zones(spark, spec, wide, years, where)
    replaced = [y.year for y in years]
    zones.replace_table_years(spark, spec, zones.read_parquet_zone(spark, spec, where.parquet, replaced), replaced)
    return replaced


def raw_rows_of_year(raw_fields: DataFrame, year: int) -> DataFrame:
    """Raw-zone rows of folder ``year`` whose year field is digits equal to it.

    Rows one year off, with a leading space, or repeating the header are left out.
    """
    return raw_fields.where((F.col("dir_year") == F.lit(year)) & (M.raw_year(F.col("year")) == F.lit(year)))


def reload_year(spark: SparkSession, spec: DatasetSpec, raw_fields: DataFrame, year: int, where: Zones) -> None:
    """Take one year from the raw zone to the curated zone and the table.

    ``raw_fields`` are the raw zone's text fields (year, entity, measure,
    dir_year), as :func:`yearloom.sinks.zones.read_raw_zone` gives them. The
    year's curated folder is overwritten and its table partition replaced,
    so running it twice leaves the same table. A year that the raw zone doesn't
    have raises before anything is written; one without a valid row is emptied.
    So does a dataset whose years are loaded in several runs, as the raw zone can't
    say which of them to replace.
    """
    if spec.many_runs:
        raise ValueError(f"{spec.name} loads a year in several runs, so no year of it can be reloaded by itself")
    if raw_fields.where(F.col("dir_year") == F.lit(year)).isEmpty():
        raise ValueError(f"the raw zone has no rows of {year}, so it can't be reloaded")
    rows = raw_rows_of_year(raw_fields, year).select(
        F.lit(year).cast("int").alias("year"),
        F.col("entity").alias(spec.key),
        M.raw_count(F.col("measure")).alias(spec.measure),
    )
    zones.replace_parquet_year(rows, spec, where.parquet, year)
    zones.replace_table_year(spark, spec, zones.read_parquet_zone(spark, spec, where.parquet, [year]), year)


def leftover_years(raw_fields: DataFrame) -> list[int]:
    """The year folders present in a raw zone (one row per folder reaches the driver)."""
    return sorted(int(r["dir_year"]) for r in raw_fields.select("dir_year").distinct().collect())


def repair_from_raw(
    spark: SparkSession, spec: DatasetSpec, raw_fields: DataFrame, where: Zones, years: list[int] | None = None
) -> list[int]:
    """Reload every year folder of the raw zone, each on its own.

    ``years`` may come from :func:`yearloom.sinks.zones.raw_zone_years` (a
    file listing); otherwise the folders are read from ``raw_fields``.
    """
    years = leftover_years(raw_fields) if years is None else sorted(years)
    for y in years:
        reload_year(spark, spec, raw_fields, y, where)
    return years


def run_for_each(
    jobs: dict[str, Callable[[], LoadReport]],
) -> tuple[list[LoadReport], dict[str, BaseException]]:
    """Run one job per dataset; a failure in one leaves the others' writes intact."""
    done: list[LoadReport] = []
    failed: dict[str, BaseException] = {}
    for name, job in jobs.items():
        try:
            done.append(job())
        except Exception as exc:  # each dataset stands alone
            failed[name] = exc
    return done, failed


def monthly_load(
    spark: SparkSession,
    specs: dict[str, DatasetSpec],
    wides: dict[str, DataFrame],
    root: str,
    *,
    quarantine: bool = True,
) -> tuple[list[LoadReport], dict[str, BaseException]]:
    """The scheduled run: an incremental load of every dataset that has a wide release.

    Each dataset is gated on its own missing years and loaded on its own; a
    failure in one is reported and leaves the others' writes intact. With
    ``quarantine`` the unreadable cells of the loaded years are listed beside
    the zones, keyed by the release's first column (its printed serial).
    """

    def job(spec: DatasetSpec, wide: DataFrame) -> LoadReport:
        serial = wide.columns[0] if quarantine else None
        return load_incremental(spark, spec, wide, Zones(spec, root), serial_header=serial)

    jobs = {name: (lambda s=specs[name], w=wides[name]: job(s, w)) for name in specs if name in wides}
    return run_for_each(jobs)


class LoadFailed(RuntimeError):
    def __init__(self, failed: dict[str, BaseException]):
        super().__init__("; ".join(f"{k}: {v!r}" for k, v in failed.items()))
        self.failed = failed
