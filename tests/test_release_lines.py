"""Release files as text lines, against plain-Python parsing of the same lines."""

import csv
import datetime
import io
from collections import Counter

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from yearloom.plans.releases import release_rows
from yearloom.sources import release_lines as R
from yearloom.spec import DatasetSpec

SPEC = DatasetSpec("road_injuries", "Road Category", "road_category", "persons_injured", "p", "t")
T0 = datetime.datetime(2024, 1, 1)


def _lines_frame(spark, files):
    rows = []
    for name, (mod, lines) in files.items():
        rows += [(name, mod, no, line) for no, line in lines]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, line_no long, line string")


# made-up field texts with commas, quotes and spaces
field_text = st.text(alphabet=st.sampled_from(list('ab ,"é\t1.')), max_size=8)


# Made-up release files: a BOM, CRLF, a trailing empty line, a quoted key with a
# comma and doubled quotes, a short line, a provisional column, a revision, and
# a file that names a year twice.
FILES = {
    "injuries_by_road/office_000_001_2021.csv": (
        T0,
        [
            (1, "﻿S.No.,Road Category,2020,2021,2022 (P)\r"),
            (2, '1," Ring Road ""old"", east ",10,11.0,9\r'),
            (3, "2,Others,NA,7\r"),
            (4, "3,Others\r"),
            (5, "\r"),
        ],
    ),
    "injuries_by_road/office_000_001_2022_rev1.csv": (
        T0 + datetime.timedelta(days=40),
        [(1, "Sr No,Road type,2020,2021,2022"), (2, "1,Others,1,2,3"), (3, "2,Expressway,1e3,-,12.5")],
    ),
    "injuries_by_road/office_000_002_2021.csv": (
        T0 + datetime.timedelta(days=3),
        [(1, "S.No.,Road Category,2020,2021,2021"), (2, "1,Others,1,2,3")],
    ),
    "injuries_by_road/office_000_003_2021.csv": (
        T0 + datetime.timedelta(days=5),
        [(1, "S.No.,Road Category,201,2021"), (2, "1,Others,1,2")],
    ),
    "injuries_by_road/office_000_004_2021.csv": (
        T0 + datetime.timedelta(days=6),
        [(1, "S.No.,Road Category,Total"), (2, "1,Others,1")],
    ),
}


def test_headers_and_status(spark):
    lines = _lines_frame(spark, FILES)
    got = {r["file_name"]: r for r in R.validate_headers(lines).collect()}
    assert got["injuries_by_road/office_000_001_2021.csv"]["status"] == "ok"
    assert got["injuries_by_road/office_000_001_2021.csv"]["fields"] == 5
    assert got["injuries_by_road/office_000_001_2021.csv"]["first_year"] == 2020
    assert got["injuries_by_road/office_000_002_2021.csv"]["status"] == "duplicate_year"
    assert got["injuries_by_road/office_000_003_2021.csv"]["status"] == "bad_year"
    assert got["injuries_by_road/office_000_004_2021.csv"]["status"] == "no_year_columns"
    assert got["injuries_by_road/office_000_004_2021.csv"]["first_year"] is None
    names = [r["name"] for r in R.header_fields(lines).where(F.col("file_name").contains("000_001_2021")).orderBy("position").collect()]
    assert names == ["S.No.", "Road Category", "2020", "2021", "2022 (P)"]


def test_wide_cells_short_lines_and_markers(spark):
    lines = _lines_frame(spark, {k: v for k, v in FILES.items() if "000_001_2021" in k})
    got = {(r["line_no"], r["position"]): r["value"] for r in R.wide_cells(lines).collect()}
    assert got[(2, 2)] == ' Ring Road "old", east '
    assert got[(3, 3)] is None  # NA
    assert got[(3, 5)] is None  # absent
    assert got[(4, 3)] is None
    assert (5, 1) not in got  # empty line skipped


def test_latest_file_per_office(spark):
    lines = _lines_frame(spark, FILES)
    got = {r["office"]: r for r in R.latest_files(lines).collect()}
    assert got["office_000_001"]["file_name"].endswith("_rev1.csv")
    assert got["office_000_001"]["versions"] == 2
    assert got["office_000_001"]["lines"] == 3


def test_first_load_rows_match_python(spark):
    lines = _lines_frame(spark, FILES)
    got = Counter(tuple(r) for r in release_rows(lines, SPEC).collect())
    files = brute.files_of([(f, m, n, s) for f, (m, ls) in FILES.items() for n, s in ls])
    want = Counter(brute.long_rows(files, brute.latest_per_office(files)))
    assert got == want
    assert ("injuries_by_road/office_000_001_2022_rev1.csv", 2020, "Expressway", 1000) in got


@pytest.fixture(scope="module")
def table_lines(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/csv_lines.parquet")
    files = brute.files_of([tuple(r) for r in df.select("file_name", "modified_at", "line_no", "line").collect()])
    return df, files


def test_table_first_load_matches_python(spark, table_lines):
    df, files = table_lines
    got = Counter(tuple(r) for r in release_rows(df, SPEC).collect())
    assert got == Counter(brute.long_rows(files, brute.latest_per_office(files)))


def test_table_typed_cells_match_python(spark, table_lines):
    df, files = table_lines
    got = Counter(tuple(r) for r in R.typed_cells(df).collect())
    want = Counter()
    for name, (_, lines) in files.items():
        parsed = brute.parse_file(lines)
        header = parsed[0][1]
        for no, fields in parsed[1:]:
            key = fields[1] if len(fields) > 1 else None
            for pos, year in brute.year_positions(header):
                cell = fields[pos] if pos < len(fields) else None
                value = int(cell) if cell is not None and brute.re.fullmatch(r"-?[0-9]+", cell) else None
                want[(name, no, year, key, value)] += 1
    assert got == want


def test_table_header_status_matches_python(spark, table_lines):
    df, files = table_lines
    got = {r["file_name"]: r["status"] for r in R.validate_headers(df).collect()}
    want = {name: brute.status(brute.parse_file(lines)[0][1]) for name, (_, lines) in files.items()}
    assert got == want


def test_revision_changes_match_python(spark, table_lines):
    df, files = table_lines
    got = Counter(tuple(r) for r in R.revision_changes(df).collect())
    by_office = {}
    for name, (mod, _) in files.items():
        office = brute.re.search(r"office_[0-9]+_[0-9]+", name).group(0)
        by_office.setdefault(office, []).append((mod, name))
    want = Counter()
    for office, versions in by_office.items():
        versions.sort()
        for (_, prev), (_, cur) in zip(versions, versions[1:]):
            heads = {n: brute.parse_file(files[n][1])[0][1] for n in (prev, cur)}
            if any(brute.status(h) != "ok" for h in heads.values()):
                continue
            common = {y for _, y in brute.year_positions(heads[prev])} & {y for _, y in brute.year_positions(heads[cur])}
            cur_rows = Counter((y, k, c) for _, y, k, c in brute.long_rows(files, [cur]) if y in common)
            prev_rows = Counter((y, k, c) for _, y, k, c in brute.long_rows(files, [prev]) if y in common)
            for t in set(cur_rows) | set(prev_rows):
                d = cur_rows[t] - prev_rows[t]
                if d:
                    want[(office, cur, prev, *t, "revision_only" if d > 0 else "previous_only", abs(d))] += 1
    assert got == want


def test_revision_changes_small(spark):
    lines = _lines_frame(spark, {k: v for k, v in FILES.items() if "office_000_001" in k})
    got = {(r["year"], r["road_category"], r["persons_injured"]): (r["side"], r["copies"]) for r in R.revision_changes(lines).collect()}
    assert got[(2020, "Others", 1)] == ("revision_only", 1)
    assert got[(2020, "Others", 0)] == ("previous_only", 2)
    assert all(y in (2020, 2021) for y, _, _ in got)


def test_office_coverage_matches_python(spark, table_lines):
    df, files = table_lines
    got = {r["office"]: tuple(r)[1:] for r in R.office_coverage(df).collect()}
    current = brute.latest_per_office(files)
    spans = {}
    for name in current:
        header = brute.parse_file(files[name][1])[0][1]
        if brute.status(header) != "ok":
            continue
        years = sorted({y for _, y in brute.year_positions(header)})
        spans[name] = (years[0], years[-1], len(years))
    newest = max(last for _, last, _ in spans.values())
    want = {
        brute.re.search(r"office_[0-9]+_[0-9]+", n).group(0): (n, a, b, c, b - a + 1 - c, newest - b)
        for n, (a, b, c) in spans.items()
    }
    assert got == want
