"""Reading a wide release published as a CSV file.

The header gives the column names: a serial, the key, one column per year and
perhaps notes such as ``Total`` or ``2024 (P)``. Every cell is read as text and
cleaned later, so a stray ``76.0`` or ``NA`` never changes a column's type.
Empty lines (a blank last line, say) are not rows, and CRLF line ends are fine.
A quoted empty field is empty text and an unquoted one null.

Keys may hold line breaks, and a file that may have them is read by one task. A release
known to have none can be read with ``line_breaks=False``, which splits large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from yearloom.functions.headers import BARE_YEAR, parse_year_label

WIDE_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """The column names of a wide CSV file, from its header line."""
    return spark.read.options(**WIDE_CSV_OPTIONS).csv(path).columns


def read_wide_csv(spark: SparkSession, path: str, *, line_breaks: bool = True) -> DataFrame:
    """The wide file with every column as text, names from the header."""
    names = header_columns(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    # a null marker that no field has keeps empty text apart from null
    reader = spark.read.options(**WIDE_CSV_OPTIONS).option("multiLine", line_breaks).option("nullValue", "\0")
    return reader.schema(schema).csv(path)


def read_wide_csv_typed(spark: SparkSession, path: str, year_pattern: str = BARE_YEAR) -> DataFrame:
    """The wide file with a schema made from its header.

    Year columns are nullable 64-bit whole numbers (``NA``, empty and anything
    that is not a whole number read as null); every other column is text.
    """
    names = header_columns(spark, path)
    fields = [
        T.StructField(n, T.LongType() if parse_year_label(n, year_pattern) is not None else T.StringType())
        for n in names
    ]
    return spark.read.options(**WIDE_CSV_OPTIONS).option("nullValue", "NA").schema(T.StructType(fields)).csv(path)
