"""Each job in yearloom.jobs that has SQL returns what its SQL states, at sf0.01."""

import pytest

from tests.sqlcheck import counts, duck
from yearloom import expected_sql as S
from yearloom import jobs

CASES = [
    (jobs.raw_area_year_fields, S.RAW_AREA_YEAR_FIELDS),
    (jobs.area_table_years, S.AREA_TABLE_YEARS),
    (jobs.latest_release_files, S.LATEST_RELEASE_FILES),
    (jobs.area_missing_years_to_csv, S.AREA_MISSING_YEARS_TO_CSV),
    (jobs.area_missing_years_to_parquet, S.AREA_MISSING_YEARS_TO_PARQUET),
    (jobs.area_files_per_year, S.AREA_FILES_PER_YEAR),
    (jobs.area_year_columns, S.AREA_YEAR_COLUMNS),
    (jobs.area_column_years, S.AREA_COLUMN_YEARS),
    (jobs.area_without_serial, S.AREA_WITHOUT_SERIAL),
    (jobs.area_year_slice, S.AREA_YEAR_SLICE),
    (jobs.area_slice_renamed, S.AREA_SLICE_RENAMED),
    (jobs.area_slice_with_year, S.AREA_SLICE_WITH_YEAR),
    (jobs.area_slice_long_order, S.AREA_SLICE_LONG_ORDER),
    (jobs.area_long_cells, S.AREA_LONG_CELLS),
    (jobs.area_long_cells_of_years, S.AREA_LONG_CELLS_OF_YEARS),
    (jobs.area_unloaded_years, S.AREA_UNLOADED_YEARS),
    (jobs.area_batches_union, S.AREA_BATCHES_UNION),
    (jobs.area_distinct_years, S.AREA_DISTINCT_YEARS),
    (jobs.area_work_list, S.AREA_WORK_LIST),
    (jobs.missing_years_by_dataset, S.MISSING_YEARS_BY_DATASET),
    (jobs.next_load_by_dataset, S.NEXT_LOAD_BY_DATASET),
    (jobs.area_cell_values, S.AREA_CELL_VALUES),
    (jobs.area_cell_ints, S.AREA_CELL_INTS),
    (jobs.area_cell_counts, S.AREA_CELL_COUNTS),
    (jobs.area_missing_cells, S.AREA_MISSING_CELLS),
    (jobs.area_unreadable_cells, S.AREA_UNREADABLE_CELLS),
    (jobs.area_column_profile, S.AREA_COLUMN_PROFILE),
    (jobs.area_duplicate_keys, S.AREA_DUPLICATE_KEYS),
    (jobs.area_table_preview, S.AREA_TABLE_PREVIEW),
    (jobs.area_yearly_totals, S.AREA_YEARLY_TOTALS),
    (jobs.top_areas_by_year, S.TOP_AREAS_BY_YEAR),
    (jobs.area_year_over_year, S.AREA_YEAR_OVER_YEAR),
    (jobs.collision_type_share, S.COLLISION_TYPE_SHARE),
    (jobs.killed_per_accident, S.KILLED_PER_ACCIDENT),
    (jobs.area_trends, S.AREA_TRENDS),
    (jobs.area_like_for_like, S.AREA_LIKE_FOR_LIKE),
    (jobs.published_collisions, S.PUBLISHED_COLLISIONS),
    (jobs.area_places, S.AREA_PLACES),
    (jobs.area_unloaded_entities, S.AREA_UNLOADED_ENTITIES),
    (jobs.area_source_table_diff, S.AREA_SOURCE_TABLE_DIFF),
    (jobs.year_sums_by_dataset, S.YEAR_SUMS_BY_DATASET),
    (jobs.loaded_year_gaps, S.LOADED_YEAR_GAPS),
    (jobs.area_backfill_raw, S.AREA_BACKFILL_RAW),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    root = f"{data_dir}/sf0.01"
    df = job(spark, root)
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = counts(tuple(r) for r in df.collect())
    want = counts(expected)
    assert got == want, (
        [k for k in got if got[k] != want.get(k)][:3],
        [k for k in want if want[k] != got.get(k)][:3],
    )
