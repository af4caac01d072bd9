"""The command line runs the monthly load, a reload and a rebuild."""

import os
import tempfile

import pytest

from yearloom.__main__ import main
from yearloom.plans.load import LoadFailed
from yearloom.spec import UnknownDatasetError
from yearloom.workspace import fresh_folder


def _data(spark):
    # a made-up data folder: one tiny wide release, its table and the registry
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(
        [("1", " North", "10", "NA"), ("2", "South", "7.0", "8")], "sl_no string, area_unit string, y2001 string, y2002 string"
    ).write.parquet(os.path.join(root, "area_wide.parquet"))
    spark.createDataFrame(
        [("area", "area_unit", "area", "accidents", "double", "area_road_accidents", "area_road_accidents")],
        "dataset string, key_header string, key_column string, measure_column string, raw_measure_type string, prefix string, table_name string",
    ).write.parquet(os.path.join(root, "dataset_specs.parquet"))
    return root


def test_monthly_reload_rebuild(spark):
    data, zones_root = _data(spark), fresh_folder(spark, "cli")
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_wh LOCATION '" + fresh_folder(spark, "cliwh") + "'")
    args = ["--data", data, "--zones", zones_root, "--database", "cli_wh"]
    assert main(["monthly", *args], spark)["loaded"] == {"area": [2001, 2002]}
    assert main(["monthly", *args], spark)["loaded"] == {"area": []}
    rows = sorted(tuple(r) for r in spark.table("cli_wh.area_road_accidents").select("year", "area", "accidents").collect())
    assert rows == [(2001, " North", 10), (2001, "South", 7), (2002, " North", 0), (2002, "South", 8)]
    assert main(["reload", *args, "--dataset", "area", "--year", "2002"], spark)["reloaded"] == {"area": [2002]}
    assert main(["rebuild", *args, "--dataset", "area"], spark)["rebuilt"] == {"area": [2001, 2002]}
    assert spark.table("cli_wh.area_road_accidents").count() == 4
    with pytest.raises(UnknownDatasetError):
        main(["reload", *args, "--dataset", "state", "--year", "2002"], spark)


def test_monthly_lists_unreadable_cells(spark):
    data, zones_root = _data(spark), fresh_folder(spark, "cli")
    # a made-up second release with a junk cell
    spark.createDataFrame([("9", "East", "n.a.", "4")], "sl_no string, area_unit string, y2001 string, y2002 string").write.mode(
        "append"
    ).parquet(os.path.join(data, "area_wide.parquet"))
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_wh2 LOCATION '" + fresh_folder(spark, "cliwh") + "'")
    main(["monthly", "--data", data, "--zones", zones_root, "--database", "cli_wh2"], spark)
    listed = spark.read.schema("sl_no string, area string, cell string, year int").parquet(
        f"{zones_root}/area_road_accidents/quarantine"
    )
    assert [tuple(r) for r in listed.select("sl_no", "area", "year", "cell").collect()] == [("9", "East", 2001, "n.a.")]


def test_csv_release_backfill_and_repair(spark):
    data, zones_root = tempfile.mkdtemp(prefix="run-"), fresh_folder(spark, "cli")
    # a made-up CSV release: a key with a line break, an empty key and a missing one
    with open(os.path.join(data, "area_wide.csv"), "w", newline="") as f:
        f.write('S.No.,area_unit,2001,2002,2003 (P)\n1,"North\nEast",10,NA,1\n2,"",7.0,8,1\n3,,1,2,1\n')
    spark.read.parquet(os.path.join(_data(spark), "dataset_specs.parquet")).write.parquet(os.path.join(data, "dataset_specs.parquet"))
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_wh3 LOCATION '" + fresh_folder(spark, "cliwh") + "'")
    args = ["--data", data, "--zones", zones_root, "--database", "cli_wh3", "--dataset", "area"]
    want = {(2001, "North\nEast", 10), (2001, "", 7), (2001, None, 1), (2002, "North\nEast", 0), (2002, "", 8), (2002, None, 2)}

    def table():
        return {tuple(r) for r in spark.table("cli_wh3.area_road_accidents").select("year", "area", "accidents").collect()}

    assert main(["backfill", *args], spark)["backfilled"] == {"area": [2001, 2002]}
    assert main(["repair", *args], spark)["repaired"] == {"area": [2001, 2002]}
    assert table() == want
    assert main(["rebuild", *args], spark)["rebuilt"] == {"area": [2001, 2002]}
    assert table() == want
    assert main(["monthly", *args], spark)["loaded"] == {"area": []}


def test_monthly_loads_release_files_and_reports_unreadable_releases(spark):
    data, zones_root = _data(spark), fresh_folder(spark, "cli")
    injuries = ("road_injuries", "Road Category", "road_category", "persons_injured", "double", "injuries", "injuries")
    broken = ("collision", "type", "type", "killed", "int", "collisions", "collisions")
    specs = spark.read.parquet(os.path.join(data, "dataset_specs.parquet"))
    specs = spark.createDataFrame([injuries, broken], specs.schema)
    specs.write.mode("append").parquet(os.path.join(data, "dataset_specs.parquet"))
    # made up: one office's file, and a release that isn't Parquet
    lines = [("office_001_001_2020.csv", 1, "S.No.,Road Category,2020"), ("office_001_001_2020.csv", 2, "1,Ring,5")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").selectExpr(
        "file_name", "timestamp'2024-01-01' AS modified_at", "line_no", "line"
    ).write.parquet(os.path.join(data, "csv_lines.parquet"))
    with open(os.path.join(data, "collision_wide.parquet"), "w") as f:
        f.write("not a table")
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_wh4 LOCATION '" + fresh_folder(spark, "cliwh") + "'")
    with pytest.raises(LoadFailed) as error:
        main(["monthly", "--data", data, "--zones", zones_root, "--database", "cli_wh4"], spark)
    assert set(error.value.failed) == {"collision"}
    assert spark.table("cli_wh4.injuries").count() == 1
    assert spark.table("cli_wh4.area_road_accidents").count() == 4
