"""Feeds over the offices' release files against plain Python."""

import calendar
import datetime
import itertools
import re
from collections import Counter, defaultdict

import pytest

from tests import brute
from yearloom import jobs
from yearloom.plans import injury_totals
from yearloom.workspace import fresh_database


@pytest.fixture(scope="module")
def files(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/csv_lines.parquet").select("file_name", "modified_at", "line_no", "line")
    return brute.files_of([tuple(r) for r in lines.collect()])


def office(name):
    return re.search(r"office_[0-9]+_[0-9]+", name).group(0)


def header(files, name):
    parsed = brute.parse_file(files[name][1])
    return parsed[0][1] if parsed and parsed[0][0] == 1 else []


def test_subtotals(spark, data_dir, files):
    sums, offices = Counter(), defaultdict(set)
    for name, year, key, count in brute.long_rows(files, brute.latest_per_office(files)):
        whole = {"office": office(name), "road_category": key, "year": year}
        for size in range(4):
            for chosen in itertools.combinations(whole, size):
                place = (",".join(chosen) or "all", *(whole[c] if c in chosen else None for c in whole))
                sums[place] += count
                offices[place].add(office(name))
    found = jobs.injury_subtotals(spark, f"{data_dir}/sf0.01").collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == {place: (len(offices[place]), sums[place]) for place in sums}
    assert len(found) == len(sums)


def _months(files):
    first, last = (f(m for m, _ in files.values()) for f in (min, max))
    at = (first.year, first.month)
    while at <= (last.year, last.month):
        yield datetime.date(*at, calendar.monthrange(*at)[1])
        at = (at[0] + at[1] // 12, at[1] % 12 + 1)


def test_files_by_month(spark, data_dir, files):
    want = set()
    for end in _months(files):
        landed = {name: x for name, x in files.items() if x[0].date() <= end}
        for name in brute.latest_per_office(landed):
            years = [y for _, y in brute.year_positions(header(files, name))]
            want.add((end, office(name), name, files[name][0], (end - files[name][0].date()).days, max(years, default=None)))
    found = jobs.injury_files_by_month(spark, f"{data_dir}/sf0.01").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_totals_of_every_month(spark, data_dir, files):
    good = {name: x for name, x in files.items() if brute.status(header(files, name)) != "duplicate_year"}
    want = set()
    for month in {x[0].date().replace(day=1) for x in good.values()}:
        landed = {name: x for name, x in good.items() if x[0].date().replace(day=1) <= month}
        sums, offices = Counter(), Counter()
        for name in brute.latest_per_office(landed):
            offices.update(y for _, y in brute.year_positions(header(files, name)))
            for _, year, _, count in brute.long_rows(files, [name]):
                sums[year] += count
        want |= {(month, year, offices[year], sums[year]) for year in offices}
    lines = spark.read.parquet(f"{data_dir}/sf0.01/csv_lines.parquet")
    database = fresh_database(spark, "totals")
    tables = f"{database}.sums", f"{database}.totals"
    assert {tuple(r) for r in injury_totals.run_all_months(spark, lines, *tables).collect()} == want
    # a repeated run changes nothing
    month = max(x[0] for x in want)
    injury_totals.run_month(spark, lines.where(f"trunc(modified_at, 'month') = DATE '{month}'"), month, *tables)
    again = spark.table(tables[1]).select("run_month", "year", "offices", "persons_injured").collect()
    assert {tuple(r) for r in again} == want and len(again) == len(want)
