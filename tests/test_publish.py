"""A loaded table published as a wide CSV release, and changes among those that reported both years."""

from yearloom.operators import reshape
from yearloom.sinks import publish
from yearloom.sources.wide import read_wide_csv
from yearloom.workspace import fresh_folder

# Keys that a CSV file could damage, made up for the test.
KEYS = [None, "", " ", " outer ", 'a "quoted", key', "two\nlines", "two\r\nlines", "lone\rreturn", "\ttab", "NA", "null", "#1", "a\\b", '\\"', "é  "]


def test_a_published_table_reads_back_unchanged(spark):
    rows = [(2001, key, i) for i, key in enumerate(KEYS)] + [(2003, key, 0) for key in KEYS[:3]]
    rows += [(2001, "", 3_000_000_000), (None, "without a year", 1), (1990, "of another year", 1)]
    long = spark.createDataFrame(rows, "year int, kind string, killed bigint")
    path = f"{fresh_folder(spark, 'published')}/kinds.csv"
    publish.write_wide_csv(reshape.widen_years(long, [2003, 2001, 2002], "kind", "killed"), path)
    found = read_wide_csv(spark, path)
    assert found.columns == ["kind", "2001", "2002", "2003"]
    want = {(key, str(i + (3_000_000_000 if key == "" else 0)), None, "0" if i < 3 else None) for i, key in enumerate(KEYS)}
    got = [tuple(r) for r in found.collect()]
    assert set(got) == want and len(got) == len(want)


def test_an_empty_table_is_published_as_a_header(spark):
    path = f"{fresh_folder(spark, 'published')}/kinds.csv"
    none = spark.createDataFrame([], "year int, kind string, killed bigint")
    publish.write_wide_csv(reshape.widen_years(none, [2001], "kind", "killed"), path)
    found = read_wide_csv(spark, path)
    assert found.columns == ["kind", "2001"] and found.count() == 0
