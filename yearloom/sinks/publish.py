"""Publishing a loaded table as a wide CSV release, the form in which releases are received."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yearloom.sinks.zones import CSV_OPTIONS


def write_wide_csv(wide: DataFrame, path: str) -> None:
    """Write a wide release to a new folder of CSV files, each with the header.

    Fields are text as they stand: outer white space, quotes, commas and line breaks in
    keys survive, an empty key is quoted and a null one is not.
    :func:`yearloom.sources.wide.read_wide_csv` reads it back unchanged. The number of files follows the
    size of the release, as one task writes each.
    """
    wide.write.options(**CSV_OPTIONS).csv(path)
