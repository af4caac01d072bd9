"""Upkeep of the warehouse table's files.

Every load appends files of its own, so a year ends up in many small ones. Compaction
rewrites such years into few files. The new files go to a folder of their own; only when
they are complete and hold as many rows as before is the year's partition pointed at them,
one catalog change for each year. Whatever fails before leaves the table as it was. The files
of before stay in place for the storage's own clean-up, as readers may still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.spec import DatasetSpec

#: Size of a file that a year is cut into when it has more data than that.
FILE_BYTES = 128 << 20


def year_files(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """``year, rows, files, bytes`` of the table, from its files' footers; a null year is one too."""
    files = spark.table(spec.table).select("year", "_metadata.file_path", "_metadata.file_size")
    files = files.groupBy("year", "file_path").agg(F.count("*").alias("rows"), F.max("file_size").alias("bytes"))
    return files.groupBy("year").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def _partition(year: int | None) -> str:
    return f"PARTITION (year = {'null' if year is None else int(year)})"


def compact_table(spark: SparkSession, spec: DatasetSpec, new_root: str, file_bytes: int = FILE_BYTES) -> list[int | None]:
    """Rewrite each year that has more files than its size asks for; returns these years.

    A year under ``file_bytes`` ends in one file, a larger one in files of about that size.
    No row changes. ``new_root`` is a new folder for the files, on the table's storage. A second run
    finds nothing to do. Nobody else may write to the table meanwhile.
    """
    # one row for each year
    found = [(row, -(-row.bytes // file_bytes)) for row in year_files(spark, spec).collect()]
    crowded = [(row, files) for row, files in found if row.files > files]
    if not crowded:
        return []
    places, total = [], 0
    for row, files in crowded:
        places.append((row.year, total, files))
        total += files
    places = spark.createDataFrame(places, "to_year int, first int, n int")
    rows = spark.table(spec.table).join(F.broadcast(places), F.col("year").eqNullSafe(F.col("to_year")))
    # each partition writes one file, as it holds rows of one year only
    file = (F.col("first") + F.pmod(F.monotonically_increasing_id(), F.col("n"))).cast("int")
    rows = rows.withColumn("file", file).repartitionById(total, "file")
    rows.select(*spec.data_columns, "year").write.partitionBy("year").parquet(new_root)

    schema = spark.table(spec.table).schema
    written = {row.year: row.n for row in spark.read.schema(schema).parquet(new_root).groupBy("year").agg(F.count("*").alias("n")).collect()}
    short = [row.year for row, _ in crowded if written.get(row.year) != row.rows]
    if short:
        raise RuntimeError(f"{spec.table} changed while it was compacted, or files are missing: {short}")
    for row, _ in crowded:
        folder = "__HIVE_DEFAULT_PARTITION__" if row.year is None else row.year
        spark.sql(f"ALTER TABLE {spec.table} {_partition(row.year)} SET LOCATION '{new_root}/year={folder}'")
    spark.catalog.refreshTable(spec.table)
    return [row.year for row, _ in crowded]
