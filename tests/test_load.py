"""Incremental loads, reloads and rebuilds on small made-up wide files."""

import os
import re
import tempfile
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.sqlcheck import counts, duck
from yearloom import datasets, jobs
from yearloom.expected_sql import AREA_SETTLED_YEARS
from yearloom.functions.headers import BARE_YEAR, PREFIXED_YEAR, HeaderError
from yearloom.plans import load
from yearloom.sinks import zones
from yearloom.sources.wide import read_wide_csv, read_wide_csv_typed
from yearloom.spec import DatasetSpec, UnknownDatasetError, lookup
from yearloom.workspace import fresh_database, fresh_folder

# Made-up sparse release: CRLF line ends, a trailing blank line, a quoted key.
SPARSE = 'Row No.,Zone/Area,2001,2002,2003\r\n1,North,10,11,12\r\n2,South,7,NA,NA\r\n3,"East, Far",NA,5,6\r\n\r\n'
SPARSE_ROWS = {
    (2001, "North", 10), (2001, "South", 7), (2001, "East, Far", 0),
    (2002, "North", 11), (2002, "South", 0), (2002, "East, Far", 5),
    (2003, "North", 12), (2003, "South", 0), (2003, "East, Far", 6),
}
# Made-up dense release.
DENSE = "Row No.,Kind of Event,2001,2002\n1,Slip and Fall,40,41\n2,Slip on ice,30,31\n"


def _file(text, name="wide.csv"):
    d = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(d, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def _spec(spark, key_header="Zone/Area", key="zone", measure="incidents"):
    db = fresh_database(spark, "t")
    return DatasetSpec("sparse", key_header, key, measure, "zone_incidents", f"{db}.incidents", year_pattern=BARE_YEAR)


def _table(spark, spec):
    return Counter(tuple(r) for r in zones.read_table(spark, spec).collect())


def _seed(spark, spec, rows):
    df = spark.createDataFrame(rows, f"year int, {spec.key} string, {spec.measure} int")
    zones.append_table(df, spec)


@pytest.fixture()
def sparse(spark):
    return read_wide_csv(spark, _file(SPARSE))


@pytest.fixture()
def where(spark):
    return fresh_folder(spark, "zones")


def test_cold_start_loads_every_year(spark, sparse, where):
    spec = _spec(spark)
    report = load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    assert report.years == [2001, 2002, 2003]
    assert _table(spark, spec) == Counter(SPARSE_ROWS)
    raw = {tuple(r) for r in zones.read_raw_long(spark, spec, spec.raw_root(where)).collect()}
    assert (2002, "South", None) in raw and (2001, "East, Far", None) in raw
    parquet = {tuple(r) for r in zones.read_parquet_zone(spark, spec, spec.parquet_root(where)).collect()}
    assert parquet == SPARSE_ROWS


def test_rerun_writes_nothing(spark, sparse, where):
    spec = _spec(spark)
    load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    before = sorted(os.path.join(r, f) for r, _, fs in os.walk(where) for f in fs)
    report = load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    assert report.years == []
    assert sorted(os.path.join(r, f) for r, _, fs in os.walk(where) for f in fs) == before
    assert sum(_table(spark, spec).values()) == 9


@pytest.mark.parametrize(
    "seed, written, rows_after",
    [
        ([(2001, "North", 10), (2001, "South", 7), (2001, "East, Far", 0), (2003, "North", 12), (2003, "South", 0), (2003, "East, Far", 6)], [2002], 9),
        ([(1999, "Old", 3)], [2001, 2002, 2003], 10),
        ([(2001, "North", 10)], [2002, 2003], 7),
        ([(2001, "North", 99), (2002, "North", 11), (2003, "North", 12)], [], 3),
        ([(None, "Lost", 1)], [2001, 2002, 2003], 10),
    ],
)
def test_load_sequences(spark, sparse, where, seed, written, rows_after):
    spec = _spec(spark)
    _seed(spark, spec, seed)
    report = load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    assert report.years == written
    assert sum(_table(spark, spec).values()) == rows_after


def test_new_year_column_needs_no_code_change(spark, where):
    spec = _spec(spark)
    load.load_incremental(spark, spec, read_wide_csv(spark, _file(SPARSE)), load.Zones(spec, where))
    grown = SPARSE.replace("2003\r\n", "2003,2004\r\n").replace("12\r\n", "12,13\r\n").replace("NA,NA\r\n", "NA,NA,1\r\n").replace("5,6\r\n", "5,6,2\r\n")
    report = load.load_incremental(spark, spec, read_wide_csv(spark, _file(grown)), load.Zones(spec, where))
    assert report.years == [2004]
    assert sum(_table(spark, spec).values()) == 12


def test_failed_run_leftovers_are_replaced(spark, sparse, where):
    spec = _spec(spark)
    _seed(spark, spec, [(2001, "North", 10)])
    stale = spark.createDataFrame([(2002, "Stale", 1), (2003, "Stale", 1)], f"year int, {spec.key} string, {spec.measure} int")
    zones.write_parquet(stale, spec, spec.parquet_root(where))
    load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    parquet = {tuple(r) for r in zones.read_parquet_zone(spark, spec, spec.parquet_root(where)).collect()}
    assert parquet == {r for r in SPARSE_ROWS if r[0] != 2001}
    assert sum(_table(spark, spec).values()) == 7


def test_reload_year_twice_replaces_it(spark, sparse, where):
    spec = _spec(spark)
    load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    raw = zones.read_raw_zone(spark, spec.raw_root(where))
    load.reload_year(spark, spec, raw, 2002, load.Zones(spec, where))
    load.reload_year(spark, spec, raw, 2002, load.Zones(spec, where))
    assert _table(spark, spec) == Counter(SPARSE_ROWS)


def test_reload_uses_only_matching_year_fields(spark, where):
    spec = _spec(spark)
    _seed(spark, spec, [(2013, "Old", 5), (2014, "Keep", 1)])
    raw = spark.createDataFrame(
        [
            (2013, "2013", " A ", "76.0"),
            (2013, " 2013", "B", "1"),
            (2013, "2014", "C", "1"),
            (2013, "year", "zone", "incidents"),
            (2013, "2013", "D", "NaN"),
            (2013, "2013", "E", None),
        ],
        "dir_year int, year string, entity string, measure string",
    )
    load.reload_year(spark, spec, raw, 2013, load.Zones(spec, where))
    assert _table(spark, spec) == Counter({(2013, " A ", 76): 1, (2013, "D", 0): 1, (2013, "E", 0): 1, (2014, "Keep", 1): 1})


def test_reload_of_an_absent_year_changes_nothing(spark, where):
    spec = _spec(spark)
    _seed(spark, spec, [(2013, "Old", 5), (2014, "Keep", 1)])
    raw = spark.createDataFrame([(2013, "2013", "A", "1")], "dir_year int, year string, entity string, measure string")
    with pytest.raises(ValueError, match="2014"):
        load.reload_year(spark, spec, raw, 2014, load.Zones(spec, where))
    assert _table(spark, spec) == Counter({(2013, "Old", 5): 1, (2014, "Keep", 1): 1})


def test_reload_without_valid_rows_empties_the_year(spark, where):
    spec = _spec(spark)
    _seed(spark, spec, [(2013, "Old", 5), (2014, "Keep", 1)])
    zones.write_parquet(zones.read_table(spark, spec), spec, spec.parquet_root(where))
    raw = spark.createDataFrame([(2013, "2012", "A", "1")], "dir_year int, year string, entity string, measure string")
    load.reload_year(spark, spec, raw, 2013, load.Zones(spec, where))
    assert _table(spark, spec) == Counter({(2014, "Keep", 1): 1})
    assert [r["year"] for r in zones.read_parquet_zone(spark, spec, spec.parquet_root(where)).collect()] == [2014]


def test_empty_and_null_keys_survive_the_raw_zone(spark, where):
    spec = _spec(spark)
    rows = [(2001, "", 1.0), (2001, None, 2.0), (2001, "A", None)]
    zones.write_raw(spark.createDataFrame(rows, f"year int, {spec.key} string, {spec.measure} double"), spec, spec.raw_root(where))
    assert {tuple(r) for r in zones.read_raw_long(spark, spec, spec.raw_root(where)).collect()} == set(rows)


def test_an_absent_table_reads_as_empty(spark, where):
    assert datasets.loaded(spark, where, "area").columns == ["year", "area", "accidents"]
    assert datasets.loaded(spark, where, "collision").count() == 0


def test_unknown_dataset_is_rejected():
    with pytest.raises(UnknownDatasetError):
        lookup({}, "state")


def test_one_missing_cell_zeroes_only_that_cell(spark, where):
    spec = _spec(spark, key_header="Kind of Event", key="kind", measure="events")
    dense = read_wide_csv(spark, _file(DENSE.replace(",30,", ",NA,")))
    load.load_incremental(spark, spec, dense, load.Zones(spec, where))
    sums = {r["year"]: r["s"] for r in zones.read_table(spark, spec).groupBy("year").agg(F.sum("events").alias("s")).collect()}
    assert sums == {2001: 40, 2002: 72}


def test_keys_pass_through_every_sink(spark, where):
    spec = _spec(spark)
    # made-up keys with outer spaces, a no-break space, doubled quotes and a comma
    text = 'n,Zone/Area,2001\n1," North ",1\n2,"say ""hi"", ok",2\n3, South,3\n4,North,4\n4,North,4\n'
    load.load_incremental(spark, spec, read_wide_csv(spark, _file(text)), load.Zones(spec, where))
    want = Counter({" North ": 1, 'say "hi", ok': 1, " South": 1, "North": 2})
    assert Counter(r[spec.key] for r in zones.read_table(spark, spec).collect()) == want
    assert Counter(r[spec.key] for r in zones.read_raw_long(spark, spec, spec.raw_root(where)).collect()) == want
    assert Counter(r[spec.key] for r in zones.read_parquet_zone(spark, spec, spec.parquet_root(where)).collect()) == want


def test_bad_headers_stop_before_writing(spark, where):
    spec = _spec(spark)
    wide = spark.createDataFrame([("1", "k", "1", "2")], "`Row No.` string, `Zone/Area` string, `2002` string, `02002` string")
    with pytest.raises(HeaderError):
        load.load_incremental(spark, spec, wide, load.Zones(spec, where))
    assert not os.path.exists(where)
    assert not spark.catalog.tableExists(spec.table)


def test_rebuild_replaces_source_years_and_keeps_others(spark, sparse, where):
    spec = _spec(spark)
    _seed(spark, spec, [(2001, "North", 99), (2001, "North", 99), (1999, "Old", 3), (None, "Lost", 1)])
    load.rebuild_from_source(spark, spec, sparse, load.Zones(spec, where))
    assert _table(spark, spec) == Counter(SPARSE_ROWS | {(1999, "Old", 3), (None, "Lost", 1)})


def test_year_by_year_equals_all_at_once(spark, sparse):
    one, steps = _spec(spark), _spec(spark)
    _seed(spark, one, [(2002, "X", 1)])
    _seed(spark, steps, [(2002, "X", 1)])
    load.load_incremental(spark, one, sparse, load.Zones(one, fresh_folder(spark, "a")))
    done = load.load_year_by_year(spark, steps, sparse, load.Zones(steps, fresh_folder(spark, "b")))
    assert done == [(1, 2001), (2, 2003)]
    assert _table(spark, one) == _table(spark, steps)


def test_typed_read_of_wide_csv(spark):
    df = read_wide_csv_typed(spark, _file(SPARSE))
    assert dict(df.dtypes)["2001"] == "bigint" and dict(df.dtypes)["Zone/Area"] == "string"
    rows = {r["Zone/Area"]: r["2002"] for r in df.collect()}
    assert rows == {"North": 11, "South": None, "East, Far": 5}


def test_backfill_writes_every_year_without_the_table(spark, sparse, where):
    spec = _spec(spark)
    years = load.backfill_raw(spec, sparse, load.Zones(spec, where))
    assert years == [2001, 2002, 2003]
    assert not spark.catalog.tableExists(spec.table)
    assert zones.read_raw_long(spark, spec, spec.raw_root(where)).count() == 9


def test_failure_in_one_dataset_leaves_the_other(spark, sparse, where):
    spec = _spec(spark)

    def broken():
        raise RuntimeError("boom")

    done, failed = load.run_for_each(
        {"bad": broken, "good": lambda: load.load_incremental(spark, spec, sparse, load.Zones(spec, where))}
    )
    assert list(failed) == ["bad"] and done[0].years == [2001, 2002, 2003]
    assert sum(_table(spark, spec).values()) == 9


def test_long_layout_order_and_raw_header(spark, sparse, where):
    spec = _spec(spark)
    load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    assert zones.read_table(spark, spec).columns == ["year", "zone", "incidents"]
    header = None
    for root, _, files in os.walk(spec.raw_root(where)):
        for f in files:
            if f.endswith(".csv"):
                with open(os.path.join(root, f)) as fh:
                    header = fh.readline().strip()
    assert header == "year,zone,incidents"


def test_raw_files_bind_by_position(spark, where):
    spec = _spec(spark)
    folder = os.path.join(spec.raw_root(where), "dir_year=2005")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write("Year,States/UTs,Accidents\n2005, Spaced ,76.0\n2005,Plain,\n")
    rows = {tuple(r) for r in zones.read_raw_long(spark, spec, spec.raw_root(where)).collect()}
    assert rows == {(2005, " Spaced ", 76.0), (2005, "Plain", None)}


def test_empty_year_list_gives_typed_empty_frame(spark, sparse):
    from yearloom.operators import reshape

    df = reshape.long_counts(sparse, "Zone/Area", [], "zone", "incidents")
    assert df.count() == 0 and df.dtypes == [("year", "int"), ("zone", "string"), ("incidents", "int")]


def test_absent_table_scans_as_no_rows(spark):
    from yearloom.operators import incremental

    assert incremental.scan_table_years(spark, "no_such_db_table").count() == 0
    assert incremental.table_loaded_years(spark, "no_such_db_table") == set()


def test_curated_zone_equals_table_after_loads(spark, sparse, where):
    from yearloom.plans.verify import verify_zones

    spec = _spec(spark)
    _seed(spark, spec, [(2001, "North", 10)])
    load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    checks = {r["year"]: (r["parquet_rows"], r["table_rows"], r["matches"]) for r in verify_zones(spark, spec, spec.parquet_root(where)).collect()}
    # 2001 came from elsewhere and has no folder
    assert checks == {2001: (0, 1, False), 2002: (3, 3, True), 2003: (3, 3, True)}
    spark.sql(f"INSERT INTO {spec.table} PARTITION (year = 2003) SELECT 'Extra', 1")
    bad = {r["year"]: r["differing_rows"] for r in verify_zones(spark, spec, spec.parquet_root(where)).collect()}
    assert bad == {2001: 1, 2002: 0, 2003: 1}


def test_zones_are_compared_row_by_row_only_where_they_differ(spark, where):
    from yearloom.plans.verify import verify_zones

    spec = _spec(spark)
    rows = [(2001, "North", 1), (2001, "South", 2), (2001, None, 3), (None, "North", 1), (2002, "East", 4), (2002, "East", 4), (2002, "West", 5)]
    _seed(spark, spec, rows)
    schema = f"year int, {spec.key} string, {spec.measure} int"
    zones.write_parquet(spark.createDataFrame(rows, schema), spec, f"{where}/same")
    same = verify_zones(spark, spec, f"{where}/same")
    assert {tuple(r) for r in same.collect()} == {(None, 1, 1, 0, True), (2001, 3, 3, 0, True), (2002, 3, 3, 0, True)}
    final = same._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange" in final and not re.search(rf"hashpartitioning\([^)]*{spec.key}#", final)

    # as many rows and the same sums: two counts exchanged, and another row stored twice
    other = [(2001, "North", 2), (2001, "South", 1), (2001, None, 3), (None, None, 1), (2002, "East", 4), (2002, "West", 5), (2002, "West", 5)]
    zones.write_parquet(spark.createDataFrame(other, schema), spec, f"{where}/other")
    found = {tuple(r) for r in verify_zones(spark, spec, f"{where}/other").collect()}
    assert found == {(None, 1, 1, 2, False), (2001, 3, 3, 4, False), (2002, 3, 3, 2, False)}


def test_each_step_reads_only_years_that_were_missing(spark, sparse, where, monkeypatch):
    spec = _spec(spark)
    _seed(spark, spec, [(2002, "North", 11)])
    read, loaded_years = [], load.incremental.loaded_year_set

    def noted(rows):
        read.append({r["year"] for r in rows.collect()})
        return loaded_years(rows)

    monkeypatch.setattr(load.incremental, "loaded_year_set", noted)
    assert load.load_year_by_year(spark, spec, sparse, load.Zones(spec, where)) == [(1, 2001), (2, 2003)]
    assert read == [{2002}, {2001}, {2003}]


def test_listed_cells_are_written_without_sorting(spark, where, monkeypatch):
    opened, open_years = [], zones.open_years
    monkeypatch.setattr(zones, "open_years", lambda session: opened.append(session) or open_years(session))
    cells = [("1", "North", 2001, "n.a."), ("2", "South", 2002, "1,234"), ("2", "South", 2001, "-")]
    zones.write_quarantine(spark.createDataFrame(cells, "sl_no string, zone string, year int, cell string"), f"{where}/listed")
    assert len(opened) == 1
    assert Counter(tuple(r) for r in zones.read_quarantine(spark, _spec(spark), f"{where}/listed").collect()) == Counter(cells)


def test_listing_cells_for_review_sorts_no_rows_in_any_zone(spark, monkeypatch):
    # made-up counts
    root, rows = tempfile.mkdtemp(prefix="run-"), [("1", "North", "n.a.", "5"), ("2", None, "NA", "1,234"), ("2", None, "NA", "1,234")]
    spark.createDataFrame(rows, "sl_no string, area_unit string, y2001 string, y2002 string").write.parquet(f"{root}/area_wide.parquet")
    files_open, partition_by = [], DataFrameWriter.partitionBy

    def noted(writer, *columns):
        files_open.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", noted)
    listed = Counter(tuple(r) for r in jobs.area_unreadable_cells(spark, root).collect())
    assert listed == Counter([("1", "North", 2001, "n.a."), *[("2", None, 2002, "1,234")] * 2])
    assert files_open == [zones.OPEN_YEARS] * 3  # raw zone, curated zone and the list


def test_raw_zone_years_from_listing(spark, sparse, where):
    spec = _spec(spark)
    load.backfill_raw(spec, sparse, load.Zones(spec, where))
    assert zones.raw_zone_years(spark, spec.raw_root(where)) == [2001, 2002, 2003]
    raw = zones.read_raw_zone(spark, spec.raw_root(where))
    years = load.repair_from_raw(spark, spec, raw, load.Zones(spec, where), zones.raw_zone_years(spark, spec.raw_root(where)))
    assert years == [2001, 2002, 2003]
    assert _table(spark, spec) == Counter(SPARSE_ROWS)


def test_file_with_a_year_twice_is_an_error(spark, where):
    spec = _spec(spark)
    # made-up release whose header repeats 2002, with a provisional and a total column
    wide = read_wide_csv(spark, _file("n,Zone/Area,2001,2002,2002,2003 (P),Total\n1,North,1,2,3,4,10\n"))
    with pytest.raises(HeaderError):
        load.load_incremental(spark, spec, wide, load.Zones(spec, where))
    ok = read_wide_csv(spark, _file("n,Zone/Area,2001,2002,2003 (P),Total\n1,North,1,2,4,7\n"))
    assert load.load_incremental(spark, spec, ok, load.Zones(spec, where)).years == [2001, 2002]


def test_layout_without_adaptive_execution(spark, sparse):
    from yearloom.functions.headers import year_columns
    from yearloom.operators import reshape
    from yearloom.sinks.zones import arrange_for_write

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    long = reshape.long_counts(sparse, "Zone/Area", year_columns(sparse.columns, BARE_YEAR), "zone", "incidents")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "RoundRobinPartitioning" in plan(arrange_for_write(long, None))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "RoundRobinPartitioning" not in plan(arrange_for_write(long, None))


def test_each_year_gets_its_own_number_of_files(spark, where):
    spec = _spec(spark)
    rows = [(year, f"k{i}", i) for year, size in ((2001, 1), (2002, 3), (2003, 5), (2004, 40)) for i in range(size)]
    df = spark.createDataFrame(rows, "year int, zone string, incidents int").repartition(7)
    zones.write_parquet(df, spec, where, files_per_year=4)
    found = zones.files_per_year(spark, spec, where, range(2001, 2005)).collect()
    assert sorted(map(tuple, found)) == [(2001, 1, 1), (2002, 3, 3), (2003, 5, 4), (2004, 40, 4)]


def test_a_write_task_holds_one_file_of_one_year(spark):
    rows = [(year, f"k{i}", i) for year in (2001, 2002, None) for i in range(40)]
    df = spark.createDataFrame(rows, "year int, zone string, incidents int").repartition(7)
    dealt = zones.arrange_for_write(df, 4).groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.size(F.collect_set(F.coalesce("year", F.lit(0)))).alias("years"))
    assert [(r.n, r.years) for r in dealt.collect()] == [(10, 1)] * 12


def test_a_kept_year_is_spread_over_tasks(spark):
    df = spark.range(0, 8000, 1, 8).select(F.lit(2001).alias("year"), F.col("id").cast("string").alias("zone"))
    kept = zones.arrange_to_keep(df, None).persist()
    try:
        tasks = kept.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        kept.unpersist()
    assert sum(r["count"] for r in tasks) == 8000 and max(r["count"] for r in tasks) < 8000


def test_kept_rows_stay_with_the_tasks_that_read_them(spark, capsys):
    df = spark.range(0, 8000, 1, 8).select(F.lit(2001).alias("year"), F.col("id").cast("string").alias("zone"))
    zones.arrange_to_keep(df, None).explain()
    assert "Exchange" not in capsys.readouterr().out
    zones.arrange_to_keep(df.coalesce(1), None).explain()
    assert "Exchange" in capsys.readouterr().out


def test_replaced_years_are_written_where_they_are_read(spark, sparse, where):
    spec = _spec(spark)
    load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    rows = spark.range(0, 40, 1, 4).select(F.lit(2001).alias("year"), F.col("id").cast("string").alias(spec.key), F.lit(1).alias(spec.measure))
    zones.replace_table_years(spark, spec, rows, [2001])
    replaced = spark.table(spec.table).where("year = 2001")
    assert replaced.count() == 40
    assert replaced.select("_metadata.file_path").distinct().count() == 4


def test_rows_are_not_sorted_to_be_written_by_year(spark, sparse, where):
    spec = _spec(spark)
    load.load_incremental(spark, spec, sparse, load.Zones(spec, where))
    insert = f"EXPLAIN INSERT INTO {spec.table} SELECT * FROM {spec.table}"
    with zones.open_years(spark):
        assert "Sort" not in spark.sql(insert).first()[0]
    assert "Sort" in spark.sql(insert).first()[0]


def test_a_dataset_loaded_in_several_runs_is_not_reloaded(spark, where):
    spec = replace(_spec(spark), many_runs=True)
    fields = spark.createDataFrame([("2015", "Others", "1", 2015)], "year string, entity string, measure string, dir_year int")
    with pytest.raises(ValueError, match="several runs"):
        load.reload_year(spark, spec, fields, 2015, load.Zones(spec, where))
    assert not spark.catalog.tableExists(spec.table)


def test_only_settled_years_are_loaded(spark, where):
    # made-up counts: 50 areas, one of which stopped in 2001 and two more in 2002
    cells = [("5", None, " "), ("5", "6", "NA"), ("5", "6", "n.a."), *[("NA", "7.9", "8")] * 46, (None, None, None)]
    wide = spark.createDataFrame([(f"k{i}", *c) for i, c in enumerate(cells)], "`Zone/Area` string, `2001` string, `2002` string, `2003` string")
    spec = _spec(spark)
    zone = load.Zones(spec, where)
    report = [tuple(r) for r in load.load_settled_years(spark, spec, wide, zone).collect()]
    assert report == [(2001, 50, 0, True, 15), (2002, 50, 1, True, 12 + 46 * 7), (2003, 50, 3, False, None)]
    assert {y: n for y, n in zones.read_table(spark, spec).groupBy("year").count().collect()} == {2001: 50, 2002: 50}
    assert zones.raw_zone_years(spark, zone.raw) == [2001, 2002]
    before = _table(spark, spec)
    assert [tuple(r) for r in load.load_settled_years(spark, spec, wide, zone).collect()] == report[2:]
    assert _table(spark, spec) == before
    # once the late areas report, the year is loaded
    late = wide.withColumn("2003", F.lit("1"))
    assert [tuple(r) for r in load.load_settled_years(spark, spec, late, zone).collect()] == [(2003, 50, 0, True, 50)]


def test_settled_years_match_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    spec = _spec(spark, "area_unit", "area", "accidents")
    spec = replace(spec, year_pattern=PREFIXED_YEAR)
    zones.append_table(datasets.loaded(spark, root, "area"), spec)
    found = load.load_settled_years(spark, spec, datasets.wide(spark, root, "area"), load.Zones(spec, fresh_folder(spark, "zones")))
    columns, expected = duck(root, AREA_SETTLED_YEARS)
    assert found.columns == columns and {r[3] for r in expected} == {True, False}
    assert counts(tuple(r) for r in found.collect()) == counts(expected)
