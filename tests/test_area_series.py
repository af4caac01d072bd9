"""Area series, spread and misspelt names against SQL and plain Python."""

import unicodedata
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.sqlcheck import counts, duck
from yearloom import expected_sql as S
from yearloom import jobs
from yearloom.operators import series, spread


@pytest.mark.parametrize(("job", "sql", "value"), [(jobs.area_filled_years, S.AREA_FILLED_YEARS, "accidents"), (jobs.area_unusual_counts, S.AREA_UNUSUAL_COUNTS, "score")])
def test_matches_sql(spark, data_dir, job, sql, value):
    root = f"{data_dir}/sf0.01"
    found = job(spark, root)
    columns, expected = duck(root, sql)
    assert found.columns == columns and expected
    assert counts(tuple(r) for r in found.withColumn(value, F.round(value, 6)).collect()) == counts(expected)


def _number(cell):
    return brute.count(cell) if cell is not None and brute.DECIMAL.fullmatch(cell.strip(brute.WS)) else None


def _rows(spark, data_dir):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/sf0.001/area_wide.parquet").collect()]


def _plan(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_unusual_counts_join_without_dealing_rows_by_year(spark, tmp_path):
    rows = [(f"area {i}", str(100 + i), str(100 + i * (i % 3))) for i in range(1, 40)] + [("odd", "10", "100000")]
    wide = spark.createDataFrame(rows, "area_unit string, y2001 string, y2002 string")
    found = spread.unusual_counts(wide, "area_unit", "area", "accidents", str(tmp_path / "changes"), score=3)
    assert "odd" in {r.area for r in found.collect()}
    # a join by year would have a task for each year, which grows with the release
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = _plan(spread.unusual_counts(wide, "area_unit", "area", "accidents", str(tmp_path / "again")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in joins
    top = joins.split("Exchange", 1)[0]
    assert "SortMergeJoin" not in top


def _deviations(xs):
    return sum((x - Fraction(sum(xs), len(xs))) ** 2 for x in xs)


def test_level_shifts(spark, data_dir):
    sums = {}
    for row in _rows(spark, data_dir):
        for name, cell in row.items():
            if name[0] == "y" and name[1:].isdigit() and row["area_unit"] is not None and _number(cell) is not None:
                own = sums.setdefault(row["area_unit"], {})
                own[int(name[1:])] = own.get(int(name[1:]), 0) + _number(cell)
    want = {}
    for area, own in sums.items():
        years, ys = sorted(own), [own[y] for y in sorted(own)]
        cuts = [(_deviations(ys[:k]) + _deviations(ys[k:]), k) for k in range(3, len(ys) - 2)]
        if not cuts:
            continue
        rest, k = min(cuts)
        middle, mean = Fraction(sum(years), len(years)), Fraction(sum(ys), len(ys))
        slope = sum((x - middle) * (y - mean) for x, y in zip(years, ys, strict=True)) / sum((x - middle) ** 2 for x in years)
        if rest < sum((y - mean - slope * (x - middle)) ** 2 for x, y in zip(years, ys, strict=True)):
            want[area] = years[k], sum(ys[:k]) / k, sum(ys[k:]) / (len(ys) - k), float(1 - rest / _deviations(ys))
    found = {r.area: tuple(r)[1:] for r in jobs.area_level_shifts(spark, f"{data_dir}/sf0.001").collect()}
    assert want and found.keys() == want.keys()
    assert all(found[area] == pytest.approx(want[area]) for area in want)


def test_constant_series_and_short_ones_do_not_shift():
    assert series.level_shift(list(range(8)), [5] * 8) is None
    assert series.level_shift(list(range(8)), list(range(8))) is None
    assert series.level_shift(list(range(5)), [0, 0, 0, 9, 9]) is None
    assert series.level_shift(list(range(6)), [1, 1, 1, 9, 9, 9]) == (3, 1.0, 9.0, 1.0)


def test_quantiles_of_spans_are_near_the_exact_ones(spark, data_dir):
    by_year = {}
    for row in _rows(spark, data_dir):
        for name, cell in row.items():
            if name[0] == "y" and name[1:].isdigit() and _number(cell) is not None:
                by_year.setdefault(int(name[1:]), []).append(_number(cell))
    found = jobs.area_count_quantiles(spark, f"{data_dir}/sf0.001").collect()
    years = sorted(by_year)
    assert len(found) == 6 * len(years) * (len(years) + 1) // 2
    for row in found:
        values = [x for y in years if row.from_year <= y <= row.to_year for x in by_year[y]]
        assert row.counts == len(values) and row.accidents in values
        assert 100 * sum(x < row.accidents for x in values) <= (row.percent + 1) * len(values)
        assert 100 * sum(x <= row.accidents for x in values) >= (row.percent - 1) * len(values)


def test_medians_with_ties_and_few_values(spark):
    values = {1: [3.0], 2: [1.0, 2.0], 3: [5.0] * 900 + [float(i) for i in range(101)], 4: [0.1 * i for i in range(4000)]}
    rows = spark.createDataFrame([(y, v) for y, own in values.items() for v in own], "year int, v double")
    want = {y: (sorted(own)[(len(own) - 1) // 2] + sorted(own)[len(own) // 2]) / 2 for y, own in values.items()}
    assert {r.year: r.median for r in spread._medians(rows, "v").collect()} == want


def _one_error(a, b):
    if sorted((len(a), len(b))) == [len(a)] * 2:
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
