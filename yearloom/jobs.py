"""Ready-to-run jobs over a data folder: each takes ``(spark, root)``.

``root`` is a folder of Parquet tables as described in :mod:`yearloom.datasets`.
Every job reads those tables whole and returns a DataFrame; jobs that write
put their zones in a fresh folder under the session's checkpoint folder and
return what they read back. The building blocks live in ``operators``,
``sources``, ``sinks`` and ``plans``; these functions only wire them to the
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom import datasets as D
from yearloom.datasets import AREA, COLLISION, SERIAL_HEADER
from yearloom.functions import measure as M
from yearloom.functions.headers import label_years, year_columns
from yearloom.operators import feeds, incremental, injuries, misspelt, profile, reconcile, reshape, series, spread, trends
from yearloom.plans import injury_totals, load
from yearloom.plans.releases import load_by_month, load_release_files, release_rows, release_spec
from yearloom.sinks import publish, zones
from yearloom.sources import release_lines as R
from yearloom.sources.wide import read_wide_csv
from yearloom.spec import DatasetSpec
from yearloom.workspace import fresh_database, fresh_folder

# The year whose column the single-slice jobs project.
SLICE_YEAR = 2010
# The years the next area load needs, as a fixed work list for the year filter.
NEXT_AREA_YEARS = (2001, 2002, 2003, 2013, 2015, 2018, 2019, 2020, 2021, 2022, 2023, 2024)
# The raw-zone year folder the raw scan reads.
RAW_AREA_FOLDER = 2013


def _area(spark: SparkSession, root: str) -> DataFrame:
    return D.wide(spark, root, "area")


def _area_years(spark: SparkSession, root: str):
    return year_columns(_area(spark, root).columns, AREA.year_pattern)


# --- header and column steps -------------------------------------------------


def area_year_columns(spark: SparkSession, root: str) -> DataFrame:
    """Year columns of the area release: (position, header, year); fails on bad years."""
    rows = [(y.position, y.header, y.year) for y in _area_years(spark, root)]
    return spark.createDataFrame(rows, "position int, header string, year int")


def area_column_years(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the area release with its year, or null when not a year."""
    rows = label_years(_area(spark, root).columns, AREA.year_pattern)
    return spark.createDataFrame(rows, "position int, header string, year int")


def area_without_serial(spark: SparkSession, root: str) -> DataFrame:
    """Every area release row with all columns but the printed serial, values unchanged."""
    return reshape.drop_serial_column(_area(spark, root))


def area_year_slice(spark: SparkSession, root: str) -> DataFrame:
    """The key and the 2010 column of every area release row, as stored."""
    return reshape.select_year_slice(_area(spark, root), AREA.key_header, SLICE_YEAR)


def area_slice_renamed(spark: SparkSession, root: str) -> DataFrame:
    """The 2010 slice with the key named ``area`` and the year column named ``accidents``."""
    wide = _area(spark, root)
    slice_ = reshape.select_year_slice(wide, AREA.key_header, SLICE_YEAR)
    column = reshape.year_column_name(wide, SLICE_YEAR)
    return reshape.rename_columns(slice_, {AREA.key_header: AREA.key, column: AREA.measure})


def area_slice_with_year(spark: SparkSession, root: str) -> DataFrame:
    """The renamed 2010 slice with the year added as a constant int column."""
    return reshape.add_year_literal(area_slice_renamed(spark, root), SLICE_YEAR)


def area_slice_long_order(spark: SparkSession, root: str) -> DataFrame:
    """The 2010 slice in long layout order: year, area, accidents (text as stored)."""
    return reshape.reorder_columns(area_slice_with_year(spark, root), AREA.key, AREA.measure)


def area_long_cells(spark: SparkSession, root: str) -> DataFrame:
    """The area release unpivoted: one row per source row and year, cell text kept."""
    return reshape.unpivot_years(_area(spark, root), AREA.key_header, _area_years(spark, root), AREA.key, AREA.measure)


def area_long_cells_of_years(spark: SparkSession, root: str, years=NEXT_AREA_YEARS) -> DataFrame:
    """Unpivoted area rows of the listed years only; only those columns are read."""
    wide = _area(spark, root)
    chosen = reshape.select_years(year_columns(wide.columns, AREA.year_pattern), years)
    return reshape.filter_years(reshape.unpivot_years(wide, AREA.key_header, chosen, AREA.key, AREA.measure), years)


# --- cell parsing ------------------------------------------------------------


def _area_cells(spark: SparkSession, root: str, cell) -> DataFrame:
    wide = _area(spark, root)
    return reshape.unpivot_years(wide, AREA.key_header, _area_years(spark, root), AREA.key, "value", cell=cell)


def area_cell_values(spark: SparkSession, root: str) -> DataFrame:
    """Each area cell as a double: numbers read, NaN kept, markers and junk null."""
    return _area_cells(spark, root, M.cell_value)


def area_cell_ints(spark: SparkSession, root: str) -> DataFrame:
    """Each area cell truncated to int; NaN gives 0, missing stays null."""
    cells = _area_cells(spark, root, lambda c: M.truncate_to_int(M.cell_value(c)))
    return cells.withColumnRenamed("value", AREA.measure)


def area_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each area cell as the count the load writes: missing and junk give 0."""
    cells = _area_cells(spark, root, lambda c: M.fill_zero(M.truncate_to_int(M.cell_value(c))))
    return cells.withColumnRenamed("value", AREA.measure)


def area_missing_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per year column of the area release: cells, missing cells and unreadable cells."""
    return profile.missing_cell_counts(_area(spark, root), _area_years(spark, root))


def area_unreadable_cells(spark: SparkSession, root: str) -> DataFrame:
    """Load the area release into fresh zones and return the cells that it listed for review.

    These are neither missing nor numbers: (sl_no, area, year, cell). The load counts them 0.
    """
    where = load.Zones(AREA, fresh_folder(spark, "review"))
    load.write_year_zones(spark, AREA, _area(spark, root), _area_years(spark, root), where, serial_header=SERIAL_HEADER)
    return zones.read_quarantine(spark, AREA, where.quarantine)


# --- profiling ---------------------------------------------------------------


def area_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Name, position, type and non-null count of every area release column."""
    return profile.profile_columns(_area(spark, root))


def area_approx_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null values of every area release column (HyperLogLog++)."""
    return profile.approx_distinct_values(_area(spark, root))


def area_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Area keys on two or more release rows, with row and distinct-row counts."""
    return profile.duplicate_source_keys(_area(spark, root), AREA.key_header, AREA.key)


def area_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Area keys that differ only in case, spacing or Unicode form, for review."""
    return profile.key_variants(_area(spark, root), AREA.key_header, AREA.key)


def area_table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five area table rows in a repeatable order, numbered."""
    return profile.preview_rows(D.loaded(spark, root, "area"), AREA.key, AREA.measure)


# --- the loaded-years check --------------------------------------------------


def area_table_years(spark: SparkSession, root: str) -> DataFrame:
    """The year column of every area table row (input of the loaded-years check)."""
    return D.loaded(spark, root, "area").select(F.col("year").cast("int").alias("year"))


def area_distinct_years(spark: SparkSession, root: str) -> DataFrame:
    """The distinct year values of the area table, a null year being one of them."""
    return incremental.distinct_years(area_table_years(spark, root))


def area_unloaded_years(spark: SparkSession, root: str) -> DataFrame:
    """Area release years that the area table lacks (a null table year removes nothing)."""
    source = incremental.years_frame(spark, [y.year for y in _area_years(spark, root)])
    return incremental.except_years(source, D.loaded(spark, root, "area"))


def area_work_list(spark: SparkSession, root: str) -> DataFrame:
    """The missing area years numbered in ascending order: the run's work list."""
    return incremental.sort_years(area_unloaded_years(spark, root))


def _missing(spark: SparkSession, root: str, spec: DatasetSpec) -> list[int]:
    source = year_columns(D.wide(spark, root, spec.name).columns, spec.year_pattern)
    loaded = incremental.loaded_year_set(D.loaded(spark, root, spec.name))
    return [y.year for y in incremental.missing_year_columns(source, loaded)]


def missing_years_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """(dataset, year, position) of every year each release has and its table lacks."""
    rows = []
    for spec in (AREA, COLLISION):
        rows += [(spec.name, y, i) for i, y in enumerate(_missing(spark, root, spec), start=1)]
    return spark.createDataFrame(rows, "dataset string, year int, position int")


def next_load_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The rows the next load of each dataset would append; nothing is written."""
    parts = []
    for spec in (AREA, COLLISION):
        rows = feeds.next_load_rows(D.wide(spark, root, spec.name), D.loaded(spark, root, spec.name), spec)
        parts.append(
            rows.select(
                F.lit(spec.name).alias("dataset"),
                "year",
                F.col(spec.key).alias("entity"),
                F.col(spec.measure).alias("measure"),
            )
        )
    return reshape.union_year_batches(parts)


def area_batches_union(spark: SparkSession, root: str) -> DataFrame:
    """The area table's rows followed by one cleaned batch per missing year."""
    wide, table = _area(spark, root), D.loaded(spark, root, "area")
    todo = incremental.missing_year_columns(
        year_columns(wide.columns, AREA.year_pattern), incremental.loaded_year_set(table)
    )
    # one scan of the release gives the batches of all missing years
    missing = reshape.long_counts(wide, AREA.key_header, todo, AREA.key, AREA.measure)
    return reshape.union_year_batches([table.select("year", AREA.key, AREA.measure), missing])


# --- dashboard feeds ---------------------------------------------------------


def _area_after_next_load(spark: SparkSession, root: str) -> DataFrame:
    return feeds.table_after_next_load(_area(spark, root), D.loaded(spark, root, "area"), AREA)


def area_yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and accidents per year of the area table as the next load leaves it."""
    return feeds.yearly_totals(_area_after_next_load(spark, root), AREA.measure)


def top_areas_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten areas with the most accidents per year, after the next load."""
    return feeds.top_keys_by_year(_area_after_next_load(spark, root), AREA.key, AREA.measure, n=10)


def area_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Change in accidents per area from one year to the next, after the next load."""
    return feeds.year_over_year(_area_after_next_load(spark, root), AREA.key, AREA.measure)


def collision_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Each collision type's share of the year's people killed, after the next load."""
    base, years = feeds.table_and_years_after_next_load(
        D.wide(spark, root, "collision"), D.loaded(spark, root, "collision"), COLLISION
    )
    return feeds.share_by_year(base, COLLISION.key, COLLISION.measure)


def published_collisions(spark: SparkSession, root: str) -> DataFrame:
    """The collision table after the next load, published as a wide CSV release and read back."""
    base, years = feeds.table_and_years_after_next_load(
        D.wide(spark, root, "collision"), D.loaded(spark, root, "collision"), COLLISION
    )
    path = f"{fresh_folder(spark, 'published')}/{COLLISION.name}.csv"
    publish.write_wide_csv(reshape.widen_years(base, years, COLLISION.key, COLLISION.measure), path)
    cells = (M.whole_number(F.col(str(y))).alias(f"y{y}") for y in sorted(years))
    return read_wide_csv(spark, path).select(COLLISION.key, *cells)


def area_like_for_like(spark: SparkSession, root: str) -> DataFrame:
    """Change in accidents from one year to the next among the areas that reported both."""
    return trends.like_for_like(_area(spark, root), AREA.measure)


def killed_per_accident(spark: SparkSession, root: str) -> DataFrame:
    """People killed per 100 accidents in each year, from the two current releases."""
    return trends.killed_per_accident(_area(spark, root), AREA.key_header, D.wide(spark, root, "collision"), COLLISION.key_header)


def area_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each area's straight trend line over the years it reported, and the next year's expected value."""
    return trends.trend_lines(_area(spark, root), AREA.key_header, AREA.key)


def area_places(spark: SparkSession, root: str) -> DataFrame:
    """One accident series per place, its spellings merged; the spelling table is written to a fresh folder."""
    wide, names = _area(spark, root), f"{fresh_folder(spark, 'places')}/spellings"
    trends.spellings(wide, AREA.key_header, AREA.key).write.parquet(names)
    return trends.place_totals(wide, AREA.key_header, spark.read.parquet(names), AREA.key, AREA.measure)


def area_filled_years(spark: SparkSession, root: str) -> DataFrame:
    """Each area's series for charts, with years left unreported between two reported ones estimated."""
    return series.filled_years(_area(spark, root), AREA.key_header, AREA.key, AREA.measure)


def area_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Areas whose accidents jumped to a lasting new level, and when."""
    return series.level_shifts(_area(spark, root), AREA.key_header, AREA.key)


def area_unusual_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the area release that jump or drop far more than is usual that year."""
    return spread.unusual_counts(_area(spark, root), AREA.key_header, AREA.key, AREA.measure, f"{fresh_folder(spark, 'changes')}/by_year")


def area_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """How counts are spread over areas in any span of years, from one stored sketch a year."""
    wide, path = _area(spark, root), f"{fresh_folder(spark, 'sketches')}/by_year"
    spread.yearly_sketches(wide, AREA.key_header).write.parquet(path)
    return spread.span_quantiles(spark.read.parquet(path), [y.year for y in _area_years(spark, root)])


def area_misspelt_names(spark: SparkSession, root: str) -> DataFrame:
    """Area names that are one typing error apart, for a person to decide."""
    return misspelt.misspelt_pairs(_area(spark, root), AREA.key_header, scratch=f"{fresh_folder(spark, 'names')}/compared")


# --- reconciliation ----------------------------------------------------------


def area_unloaded_entities(spark: SparkSession, root: str) -> DataFrame:
    """Release keys that a loaded area year lacks in the table (never picked up by whole-year loads)."""
    return reconcile.unloaded_new_entities(_area(spark, root), D.loaded(spark, root, "area"), AREA)


def area_source_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows where the area table and the current release disagree for loaded years."""
    return reconcile.source_table_diff(_area(spark, root), D.loaded(spark, root, "area"), AREA)


def year_sums_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and year: release rows and cleaned sum against table rows and sum."""
    parts = [
        reconcile.reconcile_year_sums(D.wide(spark, root, s.name), D.loaded(spark, root, s.name), s).select(
            F.lit(s.name).alias("dataset"), "*"
        )
        for s in (AREA, COLLISION)
    ]
    return reshape.union_year_batches(parts)


def loaded_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Years missing inside each table's loaded range, which the next load will fill."""
    parts = [
        reconcile.loaded_year_gaps(D.loaded(spark, root, s.name)).select(F.lit(s.name).alias("dataset"), "year")
        for s in (AREA, COLLISION)
    ]
    return reshape.union_year_batches(parts)


# --- release files as text lines ---------------------------------------------


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return D.table(spark, root, "csv_lines")


def release_header_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every header field of every release file, by position."""
    return R.header_fields(_lines(spark, root))


def release_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every release file as text, bound to its header field by position."""
    return R.wide_cells(_lines(spark, root))


def release_typed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every year cell of every release file as a whole number, with the row's key."""
    return R.typed_cells(_lines(spark, root), key="road_category")


def release_header_checks(spark: SparkSession, root: str) -> DataFrame:
    """Header check of every release file: field and year counts, year span, status."""
    return R.validate_headers(_lines(spark, root))


def latest_release_files(spark: SparkSession, root: str) -> DataFrame:
    """The current release file of each regional office (the one that landed last)."""
    return R.latest_files(_lines(spark, root))


def office_release_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per office: the year span of its current release and how many years it trails the newest."""
    return R.office_coverage(_lines(spark, root))


def release_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cells each revised release file changed against the file it replaces, for years both hold."""
    return R.revision_changes(_lines(spark, root))


def national_injury_totals(spark: SparkSession, root: str) -> DataFrame:
    """Persons injured per road category and year over the current files of all offices."""
    return injuries.national_totals(_lines(spark, root))


def injury_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Persons injured by office, road category and year, with every subtotal."""
    return injuries.subtotals(_lines(spark, root))


def injury_files_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Which file stood behind each office's figures at the end of each month, and how old it was."""
    return injuries.current_files_by_month(_lines(spark, root))


def injury_totals_by_run(spark: SparkSession, root: str) -> DataFrame:
    """National injury totals after each month's run, brought up to date from new files alone."""
    database = fresh_database(spark, "totals")
    return injury_totals.run_all_months(spark, _lines(spark, root), f"{database}.file_sums", f"{database}.totals")


def injury_figure_history(spark: SparkSession, root: str) -> DataFrame:
    """Every figure an office ever published, with the time for which it was valid."""
    return injuries.figure_history(_lines(spark, root))


def road_injury_rows(spark: SparkSession, root: str) -> DataFrame:
    """What a first load of the current release files holds, without writing."""
    spec = D.registry(spark, root)["road_injuries"]
    return release_rows(_lines(spark, root), spec)


# --- raw zone ----------------------------------------------------------------


def raw_area_year_fields(spark: SparkSession, root: str, year: int = RAW_AREA_FOLDER) -> DataFrame:
    """One raw-zone year folder of the area dataset, typed by position."""
    raw = D.table(spark, root, "raw_zone").where((F.col("dataset") == AREA.name) & (F.col("dir_year") == year))
    return raw.select(
        M.raw_year(F.col("year")).alias("year"),
        F.col("entity").alias(AREA.key),
        M.raw_measure(F.col("measure")).alias(AREA.measure),
    )


# --- writes to a fresh folder ------------------------------------------------


def area_backfill_raw(spark: SparkSession, root: str) -> DataFrame:
    """Write every area year to a fresh raw zone and read it back."""
    where = load.Zones(AREA, fresh_folder(spark, "backfill"))
    load.backfill_raw(AREA, _area(spark, root), where)
    return zones.read_raw_long(spark, AREA, where.raw)


def _area_missing_columns(spark: SparkSession, root: str):
    wide = _area(spark, root)
    source = year_columns(wide.columns, AREA.year_pattern)
    return wide, incremental.missing_year_columns(source, incremental.loaded_year_set(D.loaded(spark, root, "area")))


def area_missing_years_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the missing area years to a fresh raw zone and read them back."""
    wide, todo = _area_missing_columns(spark, root)
    where = load.Zones(AREA, fresh_folder(spark, "raw"))
    zones.write_raw(reshape.long_raw(wide, AREA.key_header, todo, AREA.key, AREA.measure), AREA, where.raw)
    return zones.read_raw_long(spark, AREA, where.raw)


def area_missing_years_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned missing area years to a fresh curated zone and read them back."""
    wide, todo = _area_missing_columns(spark, root)
    where = load.Zones(AREA, fresh_folder(spark, "curated"))
    zones.write_parquet(reshape.long_counts(wide, AREA.key_header, todo, AREA.key, AREA.measure), AREA, where.parquet)
    return zones.read_parquet_zone(spark, AREA, where.parquet, [y.year for y in todo])


def area_files_per_year(spark: SparkSession, root: str, files: int = 4) -> DataFrame:
    """Write the missing area years over ``files`` partitions, each year dealt in turn; rows and files per year."""
    wide, todo = _area_missing_columns(spark, root)
    where = load.Zones(AREA, fresh_folder(spark, "curated"))
    rows = reshape.long_counts(wide, AREA.key_header, todo, AREA.key, AREA.measure)
    zones.write_parquet(rows, AREA, where.parquet, files_per_year=files)
    return zones.files_per_year(spark, AREA, where.parquet, [y.year for y in todo])


def road_injuries_first_load(spark: SparkSession, root: str) -> DataFrame:
    """First load of the release files into a new table; returns the table afterwards.

    No table exists yet, so every year of the current files is loaded. Raw
    and curated zones and the rejected-file list go to a fresh folder.
    """
    spec = release_spec(D.registry(spark, root)["road_injuries"])
    spec = spec.with_table(f"{fresh_database(spark, 'injuries')}.{spec.table}")
    where = load.Zones(spec, fresh_folder(spark, "injuries"))
    load_release_files(spark, spec, _lines(spark, root), where)
    if not spark.catalog.tableExists(spec.table):
        return release_rows(_lines(spark, root), spec).limit(0)
    return zones.read_table(spark, spec).select("file_name", "year", spec.key, spec.measure)


def road_injuries_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Run the monthly road-injury load for every month with a landing, into a new table; what each run added."""
    spec = D.registry(spark, root)["road_injuries"]
    spec = spec.with_table(f"{fresh_database(spark, 'injuries')}.{spec.table}")
    return load_by_month(spark, spec, _lines(spark, root), load.Zones(spec, fresh_folder(spark, "injuries")))
