"""Command line for the load jobs, for a scheduler or ``spark-submit``.

    python -m yearloom monthly --data ROOT --zones ROOT --database DB
    python -m yearloom reload  --data ROOT --zones ROOT --database DB --dataset area --year 2017
    python -m yearloom rebuild --data ROOT --zones ROOT --database DB --dataset area
    python -m yearloom backfill --data ROOT --zones ROOT --database DB --dataset area
    python -m yearloom repair  --data ROOT --zones ROOT --database DB --dataset area

``--data`` is a folder of Parquet tables (the wide releases and the dataset
registry, see :mod:`yearloom.datasets`); a wide release may be a CSV file instead.
The monthly run includes the regional offices' release files where the folder has
them. ``backfill`` writes every year to the raw zone, and ``repair`` reloads every
year that the raw zone holds. ``--zones`` is where the raw and
curated zones live; ``--database`` holds the warehouse tables. The session is
taken from the environment (``spark-submit`` settings), never configured here.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from yearloom import datasets as D
from yearloom.plans import load
from yearloom.plans.releases import load_release_files
from yearloom.sinks import zones
from yearloom.spec import DatasetSpec, lookup


def _specs(spark: SparkSession, data: str, database: str):
    return {name: spec.with_table(f"{database}.{spec.table}") for name, spec in D.registry(spark, data).items()}


def _monthly(spark: SparkSession, spec: DatasetSpec, args: argparse.Namespace) -> load.LoadReport | None:
    """Load one dataset; None when its release has not been published."""
    if spec.name == D.ROAD_INJURIES.name:
        lines = D.release_lines(spark, args.data)
        if lines is None:
            return None
        return load.LoadReport(spec.name, load_release_files(spark, spec, lines, load.Zones(spec, args.zones)).years)
    found = D.release(spark, args.data, spec)
    if found is None:
        return None
    spec, wide = found
    return load.load_incremental(spark, spec, wide, load.Zones(spec, args.zones), serial_header=wide.columns[0])


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="yearloom")
    parser.add_argument("command", choices=["monthly", "reload", "rebuild", "backfill", "repair"])
    parser.add_argument("--data", required=True)
    parser.add_argument("--zones", required=True)
    parser.add_argument("--database", required=True)
    parser.add_argument("--dataset")
    parser.add_argument("--year", type=int)
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.getOrCreate()
    specs = _specs(spark, args.data, args.database)

    if args.command == "monthly":
        done, failed = load.run_for_each({n: (lambda s=spec: _monthly(spark, s, args)) for n, spec in specs.items()})
        result = {
            "loaded": {r.dataset: r.years for r in done if r is not None},
            "failed": {k: repr(v) for k, v in failed.items()},
        }
        if failed:
            print(json.dumps(result))
            raise load.LoadFailed(failed)
        print(json.dumps(result))
        return result

    if args.dataset is None or (args.command == "reload" and args.year is None):
        parser.error(f"{args.command} needs --dataset" + " and --year" * (args.command == "reload"))
    spec = lookup(specs, args.dataset)
    where = load.Zones(spec, args.zones)
    if args.command == "reload":
        load.reload_year(spark, spec, zones.read_raw_zone(spark, where.raw), args.year, where)
        result = {"reloaded": {spec.name: [args.year]}}
    elif args.command == "repair":
        years = zones.raw_zone_years(spark, where.raw)
        result = {"repaired": {spec.name: load.repair_from_raw(spark, spec, zones.read_raw_zone(spark, where.raw), where, years)}}
    else:
        found = D.release(spark, args.data, spec)
        if found is None:
            parser.error(f"{args.data} has no wide release of {spec.name}")
        spec, wide = found
        if args.command == "rebuild":
            result = {"rebuilt": {spec.name: load.rebuild_from_source(spark, spec, wide, where)}}
        else:
            result = {"backfilled": {spec.name: load.backfill_raw(spec, wide, where)}}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
