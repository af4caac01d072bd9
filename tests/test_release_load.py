"""Loading release files: first load, then monthly loads that add only new years."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from yearloom.functions.headers import BARE_YEAR
from yearloom.plans.load import Zones
from yearloom.plans.releases import load_release_files, rejected_root, release_spec
from yearloom.sinks import zones
from yearloom.sources import release_lines
from yearloom.spec import DatasetSpec
from yearloom.workspace import fresh_database, fresh_folder

T0 = datetime.datetime(2024, 1, 1)

# Made-up release files of two offices; the second office's first file names a
# year twice, and the first office later sends a revision with one more year
# and a revised value for 2021.
FIRST = {
    "r/office_000_001_2021.csv": (T0, [(1, "S.No.,Road Category,2020,2021\r"), (2, "1,Others,1,2\r"), (3, "2,Ring Road,NA,5\r")]),
    "r/office_000_002_2021.csv": (T0, [(1, "S.No.,Road Category,2021,2021"), (2, "1,Others,9,9")]),
}
REVISION = {
    "r/office_000_001_2022_rev1.csv": (
        T0 + datetime.timedelta(days=45),
        [(1, "S.No.,Road Category,2020,2021,2022"), (2, "1,Others,1,20,3"), (3, "2,Ring Road,0,5,6")],
    ),
}


def _lines(spark, *groups):
    rows = [(f, m, n, s) for g in groups for f, (m, ls) in g.items() for n, s in ls]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, line_no long, line string")


def test_first_then_monthly_loads(spark):
    spec = release_spec(
        DatasetSpec(
            "road_injuries", "Road Category", "road_category", "persons_injured", "injuries_by_road",
            f"{fresh_database(spark, 'r')}.injuries", year_pattern=BARE_YEAR,
        )
    )
    where = Zones(spec, fresh_folder(spark, "r"))
    first = load_release_files(spark, spec, _lines(spark, FIRST), where)
    assert first.years == [2020, 2021] and first.rejected_files == 1
    table = Counter((r["year"], r["road_category"], r["persons_injured"]) for r in zones.read_table(spark, spec).collect())
    assert table == Counter({(2020, "Others", 1): 1, (2021, "Others", 2): 1, (2020, "Ring Road", 0): 1, (2021, "Ring Road", 5): 1})

    again = load_release_files(spark, spec, _lines(spark, FIRST), where)
    assert again.years == []

    later = load_release_files(spark, spec, _lines(spark, FIRST, REVISION), where)
    assert later.years == [2022]
    rows = zones.read_table(spark, spec)
    assert {tuple(r) for r in rows.where(F.col("year") == 2022).select("road_category", "persons_injured", "file_name").collect()} == {
        ("Others", 3, "r/office_000_001_2022_rev1.csv"),
        ("Ring Road", 6, "r/office_000_001_2022_rev1.csv"),
    }
    # the revised 2021 value is not picked up by a whole-year load
    assert rows.where((F.col("year") == 2021) & (F.col("road_category") == "Others")).first()["persons_injured"] == 2
    listed = {r["file_name"]: r["status"] for r in spark.read.parquet(rejected_root(where)).collect()}
    assert listed == {"r/office_000_002_2021.csv": "duplicate_year"}


def test_an_office_that_lands_later_is_loaded_whole(spark):
    spec = release_spec(
        DatasetSpec(
            "road_injuries", "Road Category", "road_category", "persons_injured", "injuries_by_road",
            f"{fresh_database(spark, 'r')}.injuries", year_pattern=BARE_YEAR,
        )
    )
    where = Zones(spec, fresh_folder(spark, "r"))
    # a made-up file of a third office, for years that the first office already has
    late = {"r/office_000_003_2021.csv": (T0 + datetime.timedelta(days=60), [(1, "S.No.,Road Category,2020,2021"), (2, "1,Others,7,8")])}
    load_release_files(spark, spec, _lines(spark, FIRST), where)
    report = load_release_files(spark, spec, _lines(spark, FIRST, late), where)
    assert report.years == [2020, 2021]
    table = Counter((r["year"], r["road_category"], r["persons_injured"]) for r in zones.read_table(spark, spec).collect())
    assert table == Counter([(2020, "Others", 1), (2021, "Others", 2), (2020, "Ring Road", 0), (2021, "Ring Road", 5), (2020, "Others", 7), (2021, "Others", 8)])
    assert zones.read_parquet_zone(spark, spec, where.parquet).count() == 6
    assert load_release_files(spark, spec, _lines(spark, FIRST, late), where).years == []


def test_lines_are_not_dealt_by_file(spark):
    # a later run needs few of the lines, so they are chosen where they are read
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current, _, _ = release_lines.current_release(_lines(spark, FIRST, REVISION))
        explained = current._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in explained and "SortMergeJoin" not in explained
