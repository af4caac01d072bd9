"""Feeds, reconciliation and profiling on small made-up tables, against plain Python."""

from collections import Counter, defaultdict


from yearloom.functions.headers import year_columns
from yearloom.operators import feeds, incremental, profile, reconcile
from yearloom.spec import DatasetSpec

SPEC = DatasetSpec("area", "area_unit", "area", "accidents", "p", "t")

# Made-up wide release with repeated rows, a null key, a hot key and junk cells.
WIDE = [
    ("1", "North", "10", "11", "12"),
    ("2", "South", "7", "NA", " 8 "),
    ("3", None, "1", "1", "1"),
    ("4", "Unspecified Area", "5", "5", "5"),
    ("4", "Unspecified Area", "5", "5", "5"),
    ("5", "Unspecified Area", "6", "n.a.", "1,234"),
    ("6", "north", "2.9", "-2.9", "1e3"),
    ("7", "East", "0", "0", "NaN"),
]
# Made-up table: 2001 loaded (one entity short), 2002 doubled, a null year, an old year.
LOADED = [
    (2001, "North", 10), (2001, "South", 7), (2001, "Unspecified Area", 5), (2001, "Unspecified Area", 5),
    (2001, "Unspecified Area", 6), (2001, "north", 2), (2001, "East", 0), (2001, None, 1),
    (2002, "North", 11), (2002, "North", 11), (2002, "Gone", 4),
    (None, "North", 3), (1998, "North", 1),
]


def _frames(spark):
    wide = spark.createDataFrame(WIDE, "sl_no string, area_unit string, y2001 string, y2002 string, y2003 string")
    loaded = spark.createDataFrame(LOADED, "year int, area string, accidents int")
    return wide, loaded


def _count(cell):
    from tests.brute import count

    return count(cell)


def _after_next_load():
    rows = list(LOADED)
    for r in WIDE:
        rows.append((2003, r[1], _count(r[4])))
    return rows


def test_next_load_is_only_missing_year(spark):
    wide, loaded = _frames(spark)
    got = Counter(tuple(r) for r in feeds.next_load_rows(wide, loaded, SPEC).collect())
    assert got == Counter((2003, r[1], _count(r[4])) for r in WIDE)


def test_missing_years_ignore_null_year(spark):
    wide, loaded = _frames(spark)
    source = year_columns(wide.columns)
    assert [y.year for y in incremental.missing_year_columns(source, incremental.loaded_year_set(loaded))] == [2003]
    got = incremental.sort_years(incremental.except_years(incremental.years_frame(spark, [2001, 2002, 2003]), loaded))
    assert [tuple(r) for r in got.collect()] == [(1, 2003)]


def test_top_keys_match_python(spark):
    wide, loaded = _frames(spark)
    base = feeds.table_after_next_load(wide, loaded, SPEC)
    got = {(r["year"], r["rank"]): (r["area"], r["accidents"]) for r in feeds.top_keys_by_year(base, "area", "accidents", n=2, buckets=3).collect()}
    sums = defaultdict(int)
    for y, k, v in _after_next_load():
        if y is not None and k is not None:
            sums[(y, k)] += v
    want = {}
    for y in {y for y, _ in sums}:
        ranked = sorted(((k, s) for (yy, k), s in sums.items() if yy == y), key=lambda t: (-t[1], t[0].encode()))
        for i, (k, s) in enumerate(ranked[:2], start=1):
            want[(y, i)] = (k, s)
    assert got == want


def test_year_over_year_and_totals(spark):
    wide, loaded = _frames(spark)
    base = feeds.table_after_next_load(wide, loaded, SPEC)
    yoy = {(r["area"], r["year"]): (r["previous"], r["change"], r["pct"]) for r in feeds.year_over_year(base, "area", "accidents").collect()}
    assert yoy[("North", 2002)] == (10, 12, 1.2)
    assert ("East", 2003) not in yoy  # East has no 2002 sum
    assert yoy[("North", 2003)] == (22, -10, -10 / 22)
    assert ("North", 1998) not in yoy and ("North", 2001) not in yoy
    totals = {r["year"]: (r["rows"], r["accidents"]) for r in feeds.yearly_totals(base, "accidents").collect()}
    assert totals[2002] == (3, 26) and None not in totals


def test_share_null_when_total_zero(spark):
    base = spark.createDataFrame([(2001, "a", 0), (2001, "b", 0), (2002, "a", 1), (2002, "b", 3)], "year int, k string, m int")
    got = {(r["year"], r["k"]): r["share"] for r in feeds.share_by_year(base, "k", "m").collect()}
    assert got == {(2001, "a"): None, (2001, "b"): None, (2002, "a"): 0.25, (2002, "b"): 0.75}


def test_source_table_diff(spark):
    wide, loaded = _frames(spark)
    got = {(r["year"], r["area"], r["accidents"]): (r["side"], r["copies"]) for r in reconcile.source_table_diff(wide, loaded, SPEC).collect()}
    assert got[(2002, "North", 11)] == ("table_only", 1)
    assert got[(2002, "Gone", 4)] == ("table_only", 1)
    assert got[(2002, "South", 0)] == ("source_only", 1)
    assert (2001, None, 1) not in got  # null keys match each other
    assert (2001, "North", 10) not in got


def test_unloaded_entities_and_gaps(spark):
    wide, loaded = _frames(spark)
    got = {(r["year"], r["area"]): r["source_rows"] for r in reconcile.unloaded_new_entities(wide, loaded, SPEC).collect()}
    assert got[(2002, "Unspecified Area")] == 3 and (2001, "North") not in got and (2002, None) not in got
    gaps = sorted(r["year"] for r in reconcile.loaded_year_gaps(loaded).collect())
    assert gaps == [1999, 2000]
    one = spark.createDataFrame([(2001, "a", 1)], "year int, area string, accidents int")
    assert reconcile.loaded_year_gaps(one).count() == 0


def test_reconcile_year_sums(spark):
    wide, loaded = _frames(spark)
    got = {r["year"]: tuple(r)[1:] for r in reconcile.reconcile_year_sums(wide, loaded, SPEC).collect()}
    assert got[2003] == (8, sum(_count(r[4]) for r in WIDE), 0, 0)
    assert got[1998] == (0, 0, 1, 1)
    assert got[2002] == (8, sum(_count(r[3]) for r in WIDE), 3, 26)


def test_duplicate_keys_and_profile(spark):
    wide, _ = _frames(spark)
    dups = {r["area"]: (r["rows"], r["distinct_rows"]) for r in profile.duplicate_source_keys(wide, "area_unit", "area").collect()}
    assert dups == {"Unspecified Area": (3, 2)}
    nulls = spark.createDataFrame([("1", None), ("1", None), ("2", None)], "a string, b string")
    assert {r["b"]: tuple(r)[1:] for r in profile.duplicate_source_keys(nulls, "b", "b").collect()} == {None: (3, 2)}
    prof = {r["column"]: (r["position"], r["type"], r["non_null"]) for r in profile.profile_columns(wide).collect()}
    assert prof["area_unit"] == (2, "string", 7) and prof["y2002"] == (4, "string", 8)
    approx = {r["column"]: r["approx_distinct"] for r in profile.approx_distinct_values(wide).collect()}
    assert approx["area_unit"] == 5 and approx["sl_no"] == 7
    assert {tuple(r) for r in profile.approx_distinct_values(wide.limit(0)).collect()} == {(c, 0) for c in wide.columns}


def test_missing_and_unreadable_cells(spark):
    wide, _ = _frames(spark)
    years = year_columns(wide.columns)
    got = {r["year"]: tuple(r)[1:] for r in profile.missing_cell_counts(wide, years).collect()}
    assert got == {2001: (8, 0, 0), 2002: (8, 1, 1), 2003: (8, 1, 1)}
    cells = {tuple(r) for r in profile.unreadable_cells(wide, "sl_no", "area_unit", years, "area").collect()}
    assert cells == {("5", "Unspecified Area", 2002, "n.a."), ("5", "Unspecified Area", 2003, "1,234")}


def test_preview_order(spark):
    _, loaded = _frames(spark)
    rows = [tuple(r) for r in profile.preview_rows(loaded, "area", "accidents").collect()]
    assert rows[0] == (1, None, "North", 3)
    assert rows[1] == (2, 1998, "North", 1)
    assert rows[2] == (3, 2001, None, 1)
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]


def test_key_variants(spark):
    # made-up keys: case, inner and outer spaces, a no-break space, a decomposed accent
    keys = ["Kédo Block", "KÉDO BLOCK", " Kédo  Block ", "Kédo Block", "Kédo Block", "Kedo Block", "Solo", None, None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: (r["canonical"], r["rows"], r["variants"]) for r in profile.key_variants(df, "k", "k").collect()}
    assert set(got) == {"Kédo Block", "KÉDO BLOCK", " Kédo  Block ", "Kédo Block", "Kédo Block"}
    assert {v for v in got.values()} == {(" Kédo  Block ", 1, 5)}


def test_empty_release_still_lists_its_years(spark):
    wide = spark.createDataFrame([], "sl_no string, area_unit string, y2001 string, y2002 string")
    loaded = spark.createDataFrame([(2002, "a", 5)], "year int, area string, accidents int")
    cells = {tuple(r) for r in profile.missing_cell_counts(wide, year_columns(wide.columns)).collect()}
    assert cells == {(2001, 0, 0, 0), (2002, 0, 0, 0)}
    sums = {tuple(r) for r in reconcile.reconcile_year_sums(wide, loaded, SPEC).collect()}
    assert sums == {(2001, 0, 0, 0, 0), (2002, 0, 0, 1, 5)}
