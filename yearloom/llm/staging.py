"""Tables written between two steps of a job, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yearloom.workspace import fresh_folder


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once and return them as read back.

    Later steps don't recompute what led here, also when an executor is lost.
    """
    path = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
