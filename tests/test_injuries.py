"""Totals, history and monthly loads of the offices' release files, against plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from tests import brute
from yearloom import datasets as D
from yearloom import jobs


def _office(name):
    return re.search(r"office_[0-9]+_[0-9]+", name).group(0)


def _figures(files, name):
    sums = Counter()
    for _, year, key, count in brute.long_rows(files, [name]):
        sums[key, year] += count
    return sums


@pytest.fixture(scope="module")
def files(spark, data_dir):
    rows = D.table(spark, f"{data_dir}/sf0.01", "csv_lines").select("file_name", "modified_at", "line_no", "line").collect()
    return brute.files_of([tuple(r) for r in rows])


def test_national_totals(spark, data_dir, files):
    totals, offices = Counter(), Counter()
    for name in brute.latest_per_office(files):
        for (key, year), count in _figures(files, name).items():
            totals[year, key] += count
            offices[year, key] += 1
    got = jobs.national_injury_totals(spark, f"{data_dir}/sf0.01").collect()
    assert {(r.year, r.road_category): (r.persons_injured, r.offices) for r in got} == {k: (totals[k], offices[k]) for k in offices}
    assert len(got) == len(offices)


def _history(files):
    by_office = defaultdict(dict)
    for name, (landed, lines) in sorted(files.items()):
        parsed = brute.parse_file(lines)
        if not parsed or brute.status(parsed[0][1]) != "duplicate_year":
            by_office[_office(name)][landed] = _figures(files, name)
    out = set()
    for office, versions in by_office.items():
        moments = sorted(versions)
        for figure in {f for v in versions.values() for f in v}:
            since, held = None, None
            for moment in [*moments, None]:
                now = versions[moment].get(figure) if moment else None
                if moment is None or now != held:
                    if held is not None:
                        out.add((office, *figure, held, since, moment))
                    since, held = moment, now
    return out


def test_figure_history(spark, data_dir, files):
    got = [tuple(r) for r in jobs.injury_figure_history(spark, f"{data_dir}/sf0.01").collect()]
    assert len(got) == len(set(got))
    assert set(got) == _history(files)


def test_every_office_reaches_the_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = D.table(spark, root, "csv_lines").select("file_name", "modified_at", "line_no", "line").collect()
    files = brute.files_of([tuple(r) for r in rows])
    held, want = set(), set()
    for month in sorted({landed.replace(day=1).date() for landed, _ in files.values()}):
        so_far = {n: f for n, f in files.items() if f[0].replace(day=1).date() <= month}
        for name in brute.latest_per_office(so_far):
            counts = defaultdict(list)
            for _, year, _, count in brute.long_rows(files, [name]):
                counts[year].append(count)
            for year, cells in counts.items():
                if (_office(name), year) not in held:
                    held.add((_office(name), year))
                    want.add((month, _office(name), year, name, len(cells), sum(cells)))
    got = [tuple(r) for r in jobs.road_injuries_by_month(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
