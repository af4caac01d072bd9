"""Writing and reading the raw zone, the curated zone and the warehouse table.

Layout, under a dataset's prefix:

* raw zone: ``raw/dir_year=YYYY/part-*.csv``, header ``year,<key>,<measure>``,
  the measure a double that is empty where the cell was missing. The year is
  kept inside the file as well as in the folder, so a file read on its own
  still says which year it holds, and reading binds the three fields by
  position whatever the header says.
* curated zone: ``parquet/year=YYYY/part-*.parquet``, cleaned counts.
* warehouse table: a catalog table partitioned by ``year``.

Every path write uses dynamic partition overwrite, so writing some years
replaces those years' folders and leaves all others alone. The table is
appended to by column name, or has single years replaced with
``INSERT OVERWRITE ... PARTITION (year = Y)``; a plain overwrite (or
``insertInto`` with an overwrite flag) would erase every other year.

Keys go through the CSV files exactly as written: outer spaces, commas and
quotes survive because the writer's white-space trimming is off and quotes are
doubled. An empty key is quoted and a null one is not, so both read back as written.

Writes by year don't sort: a task keeps one file open for each year it meets.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearloom.spec import DatasetSpec

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Keys may hold line breaks; such a field is quoted, and reading must allow it.
# An empty key is written as "" and a null one as nothing; a null marker other than the
# empty string keeps the two apart.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\0"}

RAW_FIELDS = "year string, entity string, measure string"

# How many years a write task can keep a file open for; it sorts the rows of any further ones.
OPEN_YEARS = 100


@contextmanager
def open_years(spark: SparkSession) -> Iterator[None]:
    """Write by year without sorting each task's rows first, whose memory and spills grow with the task."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_YEARS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def raw_schema(extra: tuple[str, ...] = ()) -> str:
    """Text fields of a raw file by position, then the folder's year."""
    return ", ".join([RAW_FIELDS, *[f"`{c}` string" for c in extra], "dir_year int"])


def arrange_for_write(df: DataFrame, files_per_year: int | None, by: str = "year") -> DataFrame:
    """Decide how rows are spread over write tasks.

    ``files_per_year`` deals each year's rows in turn over that many partitions, so
    that a year gets so many files, or one for each row if it has fewer. Otherwise rows are rebalanced on the
    year and adaptive execution sizes the tasks, splitting a big year over
    several files and packing small years together. Without adaptive execution
    a rebalance would put each year in one task, so rows are then dealt
    round-robin over the shuffle partitions instead (more files, no hot task).
    """
    if files_per_year:
        return _dealt_in_turn(df, files_per_year, by)
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() != "true":
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.hint("rebalance", by)


def arrange_to_keep(df: DataFrame, files_per_year: int | None, by: str = "year") -> DataFrame:
    """Like :func:`arrange_for_write`, for rows that are cached before they are written.

    Adaptive execution doesn't split a cached year over tasks. So rows stay with the tasks that
    read them, which Spark sizes. Where these are too few for the cores, as with one large CSV file,
    each year is dealt by the tasks that read it.
    """
    if files_per_year:
        return arrange_for_write(df, files_per_year, by)
    if 2 * df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.withColumn("_task", F.spark_partition_id()).repartition(by, "_task").select(df.columns)


def _dealt_in_turn(df: DataFrame, files: int, by: str) -> DataFrame:
    """Number each year's rows and deal them to partitions by that number.

    Rows are numbered within the task that reads them, so no task sees a whole year. Only
    what is left of each task after full rounds, fewer than ``files`` rows, is numbered together.
    Each year has partitions of its own, so a write task holds one file's rows. Only the years reach the driver.
    """
    years = [row[0] for row in df.select(by).distinct().collect()]
    own = Window.partitionBy(by, "_task")
    placed = df.withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    placed = placed.withColumns({"_rows": F.count("*").over(own), "_number": F.row_number().over(own.orderBy("_at"))})
    placed = placed.withColumn("_round", F.when(F.col("_number") <= F.col("_rows") - F.col("_rows") % files, F.col("_task")).otherwise(-1))
    turn = F.row_number().over(Window.partitionBy(by, "_round").orderBy("_at")) % files
    first = F.coalesce(*(F.when(F.col(by).eqNullSafe(F.lit(year)), i * files) for i, year in enumerate(years)), F.lit(0))
    return placed.withColumn("_turn", (first + turn).cast("int")).repartitionById(files * max(len(years), 1), "_turn").select(df.columns)


def _layout(df: DataFrame, files_per_year: int | None, by: str, arranged: bool) -> DataFrame:
    return df if arranged else arrange_for_write(df, files_per_year, by)


def write_raw(
    long_raw: DataFrame, spec: DatasetSpec, raw_root: str, files_per_year: int | None = None, *, arranged: bool = False
) -> None:
    """Write (year, key, measure double) rows to the raw zone, one folder per year.

    ``arranged`` says the rows are already spread for writing (see
    :func:`arrange_for_write`), so no further shuffle is added.
    """
    out = long_raw.select(
        "year",
        F.col(spec.key),
        F.col(spec.measure).cast("double"),
        *spec.extra,
        F.col("year").alias("dir_year"),
    )
    with open_years(out.sparkSession):
        (
            _layout(out, files_per_year, "dir_year", arranged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**CSV_OPTIONS)
            .partitionBy("dir_year")
            .csv(raw_root)
        )


def read_raw_zone(spark: SparkSession, raw_root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The raw zone's fields as text, bound by position: year, entity, measure, dir_year.

    Header names play no part; fields that are absent come back null.
    """
    return spark.read.schema(raw_schema(extra)).options(**CSV_READ_OPTIONS).csv(raw_root)


def raw_zone_years(spark: SparkSession, raw_root: str) -> list[int]:
    """The year folders of a raw zone, from the file listing alone (no file is read)."""
    files = read_raw_zone(spark, raw_root).inputFiles()
    found = {re.search(r"/dir_year=([0-9]+)/", f) for f in files}
    return sorted({int(m.group(1)) for m in found if m})


def read_raw_long(spark: SparkSession, spec: DatasetSpec, raw_root: str) -> DataFrame:
    """The raw zone as long rows (year int, key, measure double), as written."""
    fields = read_raw_zone(spark, raw_root, spec.extra)
    return fields.select(
        F.col("year").cast("int").alias("year"),
        F.col("entity").alias(spec.key),
        F.col("measure").cast("double").alias(spec.measure),
        *spec.extra,
    )


def write_parquet(
    long_counts: DataFrame,
    spec: DatasetSpec,
    parquet_root: str,
    files_per_year: int | None = None,
    *,
    arranged: bool = False,
) -> None:
    """Write cleaned (year, key, measure int) rows to the curated zone, replacing those years."""
    out = long_counts.select(F.col(spec.key), F.col(spec.measure).cast("int"), *spec.extra, F.col("year").cast("int"))
    with open_years(out.sparkSession):
        (
            _layout(out, files_per_year, "year", arranged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(parquet_root)
        )


def replace_parquet_year(rows: DataFrame, spec: DatasetSpec, parquet_root: str, year: int) -> None:
    """Make cleaned ``rows`` the whole curated folder of one year, also when there are none."""
    out = rows.select(F.col(spec.key), F.col(spec.measure).cast("int"), *spec.extra)
    out.hint("rebalance").write.mode("overwrite").parquet(f"{parquet_root.rstrip('/')}/year={int(year)}")


def curated_schema(spec: DatasetSpec) -> str:
    extra = "".join(f", `{c}` string" for c in spec.extra)
    return f"`{spec.key}` string, `{spec.measure}` int{extra}, year int"


def read_parquet_zone(spark: SparkSession, spec: DatasetSpec, parquet_root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Curated rows (year, key, measure); restricted to ``years`` by partition pruning."""
    df = spark.read.schema(curated_schema(spec)).parquet(parquet_root)
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df.select("year", *spec.data_columns)


def write_quarantine(cells: DataFrame, quarantine_root: str) -> None:
    """Keep the unreadable cells of the written years beside the zones, by year."""
    with open_years(cells.sparkSession):
        (
            cells.hint("rebalance", "year")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(quarantine_root)
        )


def read_quarantine(spark: SparkSession, spec: DatasetSpec, quarantine_root: str, serial: str = "sl_no") -> DataFrame:
    """The listed cells: (serial, key, year, cell)."""
    schema = f"`{serial}` string, `{spec.key}` string, cell string, year int"
    return spark.read.schema(schema).parquet(quarantine_root).select(serial, spec.key, "year", "cell")


def append_table(rows: DataFrame, spec: DatasetSpec) -> None:
    """Append rows to the warehouse table by column name, partitioned by year.

    The table is created on the first append. Nothing is de-duplicated.
    """
    with open_years(rows.sparkSession):
        rows.select(*spec.data_columns, "year").write.mode("append").partitionBy("year").saveAsTable(spec.table)


def replace_table_year(spark: SparkSession, spec: DatasetSpec, rows: DataFrame, year: int) -> None:
    """Make ``rows`` the whole content of one year of the table; other years stay.

    ``rows`` must hold only that year. A static-partition ``INSERT OVERWRITE``
    touches that one partition; an absent table is created by appending.
    """
    if not spark.catalog.tableExists(spec.table):
        append_table(rows, spec)
        return
    data_columns = [c for c in spark.table(spec.table).columns if c != "year"]
    view = f"yearloom_replace_{uuid.uuid4().hex}"
    rows.select(*data_columns).createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in data_columns)
        spark.sql(f"INSERT OVERWRITE TABLE {spec.table} PARTITION (year = {int(year)}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_table_years(spark: SparkSession, spec: DatasetSpec, rows: DataFrame, years: Iterable[int]) -> None:
    """Make ``rows`` the whole content of ``years`` in the table, in one write; other years stay.

    ``rows`` must hold only those years. A dynamic overwrite replaces just the years
    that have rows, so the others of ``years`` are emptied one by one.
    """
    if not spark.catalog.tableExists(spec.table):
        append_table(rows, spec)
        return
    held = {row.year for row in rows.select("year").distinct().collect()}
    # without this property the statement would erase every other year
    spark.sql(f"ALTER TABLE {spec.table} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')")
    view = f"yearloom_replace_{uuid.uuid4().hex}"
    columns = [c for c in spark.table(spec.table).columns if c != "year"]
    rows.select(*columns, "year").createOrReplaceTempView(view)
    try:
        with open_years(spark):
            spark.sql(f"INSERT OVERWRITE TABLE {spec.table} PARTITION (year) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    for year in sorted(set(years) - held):
        replace_table_year(spark, spec, rows.where(F.col("year") == year), year)


def read_table(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """The warehouse table in long layout order."""
    return spark.table(spec.table).select(F.col("year").cast("int").alias("year"), *spec.data_columns)


def files_per_year(spark: SparkSession, spec: DatasetSpec, parquet_root: str, years: Iterable[int]) -> DataFrame:
    """Rows and data files of each year folder in the curated zone."""
    df = (
        spark.read.schema(curated_schema(spec))
        .parquet(parquet_root)
        .where(F.col("year").isin([int(y) for y in years]))
        .select("year", F.col("_metadata.file_path").alias("file"))
    )
    return df.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file").cast("int").alias("files")
    )
