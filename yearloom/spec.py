"""Dataset specifications.

The load is one pipeline parameterised by a dataset spec: which column of the
wide release is the key, what the key and measure are called once loaded, where
the zones live and which warehouse table receives the rows. The registry is a
small table (one row per dataset) kept beside the data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from yearloom.functions.headers import PREFIXED_YEAR


class UnknownDatasetError(KeyError):
    """A dataset name that the registry does not hold."""


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    key_header: str  # key column as published in the wide release
    key: str  # key column once loaded
    measure: str  # measure column once loaded
    prefix: str  # folder of the dataset's raw and curated zones
    table: str  # warehouse table name
    # The registry's raw measure type is kept as information only: every dataset
    # reads its raw measure through the same decimal path, so a "76.0" in an
    # integer dataset is 76, never null.
    raw_measure_type: str = "double"
    year_pattern: str = PREFIXED_YEAR  # how year columns are named in the release
    extra: tuple[str, ...] = ()  # columns carried through every zone after key and measure
    many_runs: bool = False  # a year's rows come from several runs, each with zone folders of its own

    @property
    def data_columns(self) -> tuple[str, ...]:
        """Columns stored beside the year, in file order."""
        return (self.key, self.measure, *self.extra)

    def with_table(self, table: str) -> "DatasetSpec":
        return replace(self, table=table)

    def with_extra(self, *columns: str) -> "DatasetSpec":
        return replace(self, extra=tuple(columns))

    def raw_root(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.prefix}/raw"

    def parquet_root(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.prefix}/parquet"

    def quarantine_root(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.prefix}/quarantine"


SPEC_COLUMNS = ("dataset", "key_header", "key_column", "measure_column", "raw_measure_type", "prefix", "table_name")


def specs_from_registry(registry: DataFrame) -> dict[str, DatasetSpec]:
    """Read the dataset registry (one row per dataset) into specs by name.

    The registry is a handful of rows, so it is collected.
    """
    rows = registry.select(*SPEC_COLUMNS).collect()
    specs = {}
    for r in rows:
        specs[r["dataset"]] = DatasetSpec(
            name=r["dataset"],
            key_header=r["key_header"],
            key=r["key_column"],
            measure=r["measure_column"],
            prefix=r["prefix"],
            table=r["table_name"],
            raw_measure_type=r["raw_measure_type"],
        )
    return specs


def lookup(specs: dict[str, DatasetSpec], name: str) -> DatasetSpec:
    """The spec of ``name``; an unknown name is rejected before anything is read."""
    if name not in specs:
        raise UnknownDatasetError(f"unknown dataset {name!r}; known: {sorted(specs)}")
    return specs[name]
