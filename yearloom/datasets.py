"""The datasets this library loads, and how their tables are laid out on disk.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``):
the wide releases ``area_wide`` and ``collision_wide``, the warehouse tables
they feed (``area_loaded``, ``collision_loaded``), the raw zone a failed run
left (``raw_zone``), release files as text lines (``csv_lines``) and the
dataset registry (``dataset_specs``). The specs below repeat the registry's
rows for the two wide datasets so that single-dataset jobs need not read it;
the registry stays the authority for jobs that handle every dataset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from yearloom.functions.headers import BARE_YEAR
from yearloom.sources.wide import read_wide_csv
from yearloom.spec import DatasetSpec, specs_from_registry

# Registry rows of the two wide datasets and of the release-file dataset.
AREA = DatasetSpec("area", "area_unit", "area", "accidents", "area_road_accidents", "area_road_accidents", "double")
COLLISION = DatasetSpec(
    "collision",
    "type_of_collision",
    "type_of_collision",
    "people_killed",
    "people_killed_by_collision",
    "people_killed_by_collision_type",
    "int",
)
ROAD_INJURIES = DatasetSpec(
    "road_injuries",
    "Road Category",
    "road_category",
    "persons_injured",
    "injuries_by_road",
    "injuries_by_road_category",
    "double",
    year_pattern=BARE_YEAR,
    many_runs=True,
)

SERIAL_HEADER = "sl_no"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def wide(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return table(spark, root, f"{dataset}_wide")


def _found(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None when its path doesn't exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def release_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """The regional offices' release files as text lines, or None when none have landed."""
    return _found(lambda: table(spark, root, "csv_lines"))


def release(spark: SparkSession, root: str, spec: DatasetSpec) -> tuple[DatasetSpec, DataFrame] | None:
    """The dataset's wide release and the spec that reads it, or None when there is none.

    A release is a Parquet table or else a CSV file (``<dataset>_wide.csv``), whose
    year columns are bare years. One that exists but can't be read raises.
    """
    parquet = _found(lambda: wide(spark, root, spec.name))
    if parquet is not None:
        return spec, parquet
    csv = _found(lambda: read_wide_csv(spark, f"{root.rstrip('/')}/{spec.name}_wide.csv"))
    return None if csv is None else (replace(spec, year_pattern=BARE_YEAR), csv)


def loaded(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """A loaded table; before the first load there is none, which reads as no rows."""
    rows = _found(lambda: table(spark, root, f"{dataset}_loaded"))
    if rows is None:
        spec = {AREA.name: AREA, COLLISION.name: COLLISION}[dataset]
        return spark.createDataFrame([], f"year int, {spec.key} string, {spec.measure} int")
    return rows


def registry(spark: SparkSession, root: str) -> dict[str, DatasetSpec]:
    specs = specs_from_registry(table(spark, root, "dataset_specs"))
    if ROAD_INJURIES.name in specs:
        # release files print bare years in their headers
        specs[ROAD_INJURIES.name] = replace(specs[ROAD_INJURIES.name], year_pattern=BARE_YEAR, many_runs=True)
    return specs
