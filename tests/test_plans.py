"""Physical plans: only the needed columns are scanned and no Python runs per row."""

import pytest

from yearloom import datasets as D
from yearloom import jobs
from yearloom.datasets import AREA
from yearloom.functions.headers import year_columns
from yearloom.operators import feeds, reshape


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_unpivot_reads_only_chosen_year_columns(spark, root):
    wide = D.table(spark, root, "area_wide")
    chosen = [y for y in year_columns(wide.columns) if y.year in (2013, 2015)]
    plan = _plan(reshape.long_counts(wide, AREA.key_header, chosen, AREA.key, AREA.measure))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "y2013" in scan and "y2015" in scan
    assert "y2014" not in scan and "remarks" not in scan and "sl_no" not in scan


def test_cells_of_all_years_are_read_by_one_expression(spark, root):
    wide = D.table(spark, root, "area_wide")
    plan = _plan(reshape.long_raw(wide, AREA.key_header, year_columns(wide.columns), AREA.key, AREA.measure))
    assert plan.count("RLIKE") == 1


def test_year_slice_has_no_shuffle(spark, root):
    assert "Exchange" not in _plan(jobs.area_year_slice(spark, root))


@pytest.mark.parametrize(
    "job",
    [jobs.next_load_by_dataset, jobs.top_areas_by_year, jobs.area_year_over_year, jobs.release_cells, jobs.road_injury_rows],
)
def test_no_python_evaluation(spark, root, job):
    plan = _plan(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_next_load_plan_has_no_shuffle(spark, root):
    wide, loaded = D.table(spark, root, "area_wide"), D.table(spark, root, "area_loaded")
    plan = _plan(feeds.next_load_rows(wide, loaded, AREA))
    assert "Exchange" not in plan and "Expand" in plan


def test_year_totals_broadcast_under_a_known_bound(spark, root):
    plan = _plan(jobs.collision_type_share(spark, root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
