"""What the jobs in :mod:`yearloom.jobs` return, stated as DuckDB SQL.

Each constant is one query over the data folder's tables, registered as views
under their table names (``area_wide``, ``area_loaded``, ...). Tests run them
in DuckDB and compare with the Spark jobs, ignoring row order. They are an
independent statement of each result, written straight from the rules (cell
reading, whole-year loading), not a second implementation of the jobs.

DuckDB rounds when it casts a double to an integer where Spark truncates, so
every count goes through ``trunc`` first.
"""

from __future__ import annotations

# White space trimmed from cells: space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
# A plain decimal number.
_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_YEAR_COLS = "'^y[0-9]+$'"


def _t(v: str) -> str:
    return f"trim({v}, {_WS})"


def _is_num(v: str) -> str:
    return f"coalesce(regexp_full_match({_t(v)}, {_NUM}), false)"


def _is_nan(v: str) -> str:
    return f"coalesce(lower({_t(v)}) = 'nan', false)"


def _number(v: str) -> str:
    return f"CASE WHEN {_is_num(v)} THEN CAST({_t(v)} AS DOUBLE) END"


def _value(v: str) -> str:
    return f"CASE WHEN {_is_num(v)} THEN CAST({_t(v)} AS DOUBLE) WHEN {_is_nan(v)} THEN CAST('NaN' AS DOUBLE) END"


def _int(v: str) -> str:
    return f"CASE WHEN {_is_num(v)} THEN CAST(trunc(CAST({_t(v)} AS DOUBLE)) AS INTEGER) WHEN {_is_nan(v)} THEN 0 END"


def _count(v: str) -> str:
    return f"CASE WHEN {_is_num(v)} THEN CAST(trunc(CAST({_t(v)} AS DOUBLE)) AS INTEGER) ELSE 0 END"


def _missing(v: str) -> str:
    return f"({v} IS NULL OR {_t(v)} = '' OR {_t(v)} IN ('NA', 'N/A', 'null') OR {_is_nan(v)})"


def _long(table: str, key: str) -> str:
    """(year, k, v) per wide row and year column, nulls kept."""
    return (
        f"(SELECT CAST(substr(col, 2) AS INTEGER) AS year, {key} AS k, v "
        f"FROM (SELECT {key}, COLUMNS({_YEAR_COLS}) FROM {table}) "
        f"UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS({_YEAR_COLS}))))"
    )


def _loaded_years(table: str) -> str:
    return f"(SELECT DISTINCT year FROM {table} WHERE year IS NOT NULL)"


def _source_years(table: str, key: str) -> str:
    return f"(SELECT DISTINCT year FROM {_long(table, key)})"


def _missing_years(wide: str, key: str, loaded: str) -> str:
    return f"(SELECT year FROM {_source_years(wide, key)} WHERE year NOT IN {_loaded_years(loaded)})"


def _next_rows(wide: str, key: str, loaded: str) -> str:
    """(year, k, n) that the next incremental load appends."""
    return f"(SELECT year, k, {_count('v')} AS n FROM {_long(wide, key)} WHERE year IN {_missing_years(wide, key, loaded)})"


AREA_LONG = _long("area_wide", "area_unit")
COLLISION_LONG = _long("collision_wide", "type_of_collision")

AREA_LONG_CELLS = f"SELECT year, k AS area, v AS accidents FROM {AREA_LONG}"

AREA_LONG_CELLS_OF_YEARS = (
    f"SELECT year, k AS area, v AS accidents FROM {AREA_LONG} "
    "WHERE year IN (2001, 2002, 2003, 2013, 2015, 2018, 2019, 2020, 2021, 2022, 2023, 2024)"
)

AREA_CELL_VALUES = f"SELECT year, k AS area, {_value('v')} AS value FROM {AREA_LONG}"
AREA_CELL_INTS = f"SELECT year, k AS area, {_int('v')} AS accidents FROM {AREA_LONG}"
AREA_CELL_COUNTS = f"SELECT year, k AS area, coalesce({_int('v')}, 0) AS accidents FROM {AREA_LONG}"

AREA_MISSING_CELLS = (
    f"SELECT year, count(*) AS cells, count(*) FILTER (WHERE {_missing('v')}) AS missing, "
    f"count(*) FILTER (WHERE NOT {_missing('v')} AND NOT {_is_num('v')}) AS unreadable "
    f"FROM {AREA_LONG} GROUP BY year"
)

AREA_UNREADABLE_CELLS = (
    f"SELECT sl_no, area_unit AS area, CAST(substr(col, 2) AS INTEGER) AS year, v AS cell "
    f"FROM (SELECT sl_no, area_unit, COLUMNS({_YEAR_COLS}) FROM area_wide) "
    f"UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS({_YEAR_COLS}))) "
    f"WHERE NOT {_missing('v')} AND NOT {_is_num('v')}"
)

AREA_WITHOUT_SERIAL = "SELECT * EXCLUDE (sl_no) FROM area_wide"
AREA_YEAR_SLICE = "SELECT area_unit, y2010 FROM area_wide"
AREA_SLICE_RENAMED = "SELECT area_unit AS area, y2010 AS accidents FROM area_wide"
AREA_SLICE_WITH_YEAR = "SELECT area_unit AS area, y2010 AS accidents, CAST(2010 AS INTEGER) AS year FROM area_wide"
AREA_SLICE_LONG_ORDER = "SELECT CAST(2010 AS INTEGER) AS year, area_unit AS area, y2010 AS accidents FROM area_wide"

AREA_COLUMN_YEARS = (
    "SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS header, "
    "CASE WHEN regexp_full_match(column_name, 'y[0-9]+') THEN CAST(substr(column_name, 2) AS INTEGER) END AS year "
    "FROM information_schema.columns WHERE table_name = 'area_wide'"
)
AREA_YEAR_COLUMNS = f"SELECT * FROM ({AREA_COLUMN_YEARS}) WHERE year IS NOT NULL"

AREA_TABLE_YEARS = "SELECT year FROM area_loaded"
AREA_DISTINCT_YEARS = "SELECT DISTINCT year FROM area_loaded"

AREA_UNLOADED_YEARS = f"SELECT year FROM {_missing_years('area_wide', 'area_unit', 'area_loaded')}"
AREA_WORK_LIST = (
    f"SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position, year "
    f"FROM {_missing_years('area_wide', 'area_unit', 'area_loaded')}"
)

MISSING_YEARS_BY_DATASET = (
    f"SELECT 'area' AS dataset, year, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position "
    f"FROM {_missing_years('area_wide', 'area_unit', 'area_loaded')} "
    f"UNION ALL "
    f"SELECT 'collision', year, CAST(row_number() OVER (ORDER BY year) AS INTEGER) "
    f"FROM {_missing_years('collision_wide', 'type_of_collision', 'collision_loaded')}"
)

NEXT_LOAD_BY_DATASET = (
    f"SELECT 'area' AS dataset, year, k AS entity, n AS measure FROM {_next_rows('area_wide', 'area_unit', 'area_loaded')} "
    f"UNION ALL SELECT 'collision', year, k, n FROM {_next_rows('collision_wide', 'type_of_collision', 'collision_loaded')}"
)

AREA_NEXT_ROWS = f"SELECT year, k AS area, n AS accidents FROM {_next_rows('area_wide', 'area_unit', 'area_loaded')}"
COLLISION_NEXT_ROWS = (
    f"SELECT year, k AS type_of_collision, n AS people_killed "
    f"FROM {_next_rows('collision_wide', 'type_of_collision', 'collision_loaded')}"
)

# The area table after the next load: its rows plus the appended ones.
AREA_AFTER_NEXT_LOAD = f"SELECT year, area, accidents FROM area_loaded UNION ALL {AREA_NEXT_ROWS}"
COLLISION_AFTER_NEXT_LOAD = (
    f"SELECT year, type_of_collision, people_killed FROM collision_loaded UNION ALL {COLLISION_NEXT_ROWS}"
)

AREA_YEARLY_TOTALS = (
    f"SELECT year, count(*) AS rows, CAST(sum(accidents) AS BIGINT) AS accidents "
    f"FROM ({AREA_AFTER_NEXT_LOAD}) WHERE year IS NOT NULL GROUP BY year"
)

_AREA_SUMS = (
    f"(SELECT year, area, CAST(sum(accidents) AS BIGINT) AS accidents FROM ({AREA_AFTER_NEXT_LOAD}) "
    f"WHERE year IS NOT NULL AND area IS NOT NULL GROUP BY year, area)"
)

TOP_AREAS_BY_YEAR = (
    f"SELECT year, rank, area, accidents FROM ("
    f"SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY accidents DESC, area COLLATE \"binary\") AS INTEGER) AS rank, "
    f"area, accidents FROM {_AREA_SUMS}) WHERE rank <= 10"
)

AREA_YEAR_OVER_YEAR = (
    f"SELECT c.area, c.year, c.accidents, p.accidents AS previous, c.accidents - p.accidents AS change, "
    f"CASE WHEN p.accidents <> 0 THEN (c.accidents - p.accidents) / p.accidents END AS pct "
    f"FROM {_AREA_SUMS} c JOIN {_AREA_SUMS} p ON c.area = p.area AND p.year = c.year - 1"
)

COLLISION_TYPE_SHARE = (
    f"WITH s AS (SELECT year, type_of_collision, CAST(sum(people_killed) AS BIGINT) AS people_killed "
    f"FROM ({COLLISION_AFTER_NEXT_LOAD}) WHERE year IS NOT NULL AND type_of_collision IS NOT NULL GROUP BY 1, 2) "
    f"SELECT year, type_of_collision, people_killed, "
    f"CASE WHEN sum(people_killed) OVER (PARTITION BY year) <> 0 "
    f"THEN people_killed / sum(people_killed) OVER (PARTITION BY year) END AS share FROM s"
)

AREA_BATCHES_UNION = AREA_AFTER_NEXT_LOAD

_COMPARED_YEARS = (
    f"(SELECT year FROM {_loaded_years('area_loaded')} WHERE year IN {_source_years('area_wide', 'area_unit')})"
)

AREA_UNLOADED_ENTITIES = (
    f"WITH keys AS (SELECT area_unit AS area, count(*) AS source_rows FROM area_wide WHERE area_unit IS NOT NULL GROUP BY 1) "
    f"SELECT y.year, k.area, k.source_rows FROM keys k, {_COMPARED_YEARS} y "
    f"WHERE NOT EXISTS (SELECT 1 FROM area_loaded l WHERE l.year = y.year AND l.area = k.area)"
)

AREA_SOURCE_TABLE_DIFF = (
    f"WITH s AS (SELECT year, k AS area, {_count('v')} AS accidents, 1 AS d FROM {AREA_LONG} WHERE year IN {_COMPARED_YEARS} "
    f"UNION ALL SELECT year, area, accidents, -1 FROM area_loaded WHERE year IN {_COMPARED_YEARS}), "
    f"g AS (SELECT year, area, accidents, sum(d) AS delta FROM s GROUP BY ALL HAVING sum(d) <> 0) "
    f"SELECT year, area, accidents, CASE WHEN delta > 0 THEN 'source_only' ELSE 'table_only' END AS side, "
    f"CAST(abs(delta) AS BIGINT) AS copies FROM g"
)


def _year_sums(dataset: str, wide: str, key: str, loaded: str, measure: str) -> str:
    long = _long(wide, key)
    return (
        f"SELECT '{dataset}' AS dataset, year, "
        f"CAST(coalesce(s.rows, 0) AS BIGINT) AS source_rows, CAST(coalesce(s.total, 0) AS BIGINT) AS source_sum, "
        f"CAST(coalesce(t.rows, 0) AS BIGINT) AS table_rows, CAST(coalesce(t.total, 0) AS BIGINT) AS table_sum "
        f"FROM (SELECT year, count(*) AS rows, sum({_count('v')}) AS total FROM {long} GROUP BY year) s "
        f"FULL OUTER JOIN (SELECT year, count(*) AS rows, sum({measure}) AS total FROM {loaded} "
        f"WHERE year IS NOT NULL GROUP BY year) t USING (year)"
    )


YEAR_SUMS_BY_DATASET = (
    _year_sums("area", "area_wide", "area_unit", "area_loaded", "accidents")
    + " UNION ALL "
    + _year_sums("collision", "collision_wide", "type_of_collision", "collision_loaded", "people_killed")
)


def _gaps(dataset: str, loaded: str) -> str:
    years = _loaded_years(loaded)
    return (
        f"SELECT '{dataset}' AS dataset, CAST(g.year AS INTEGER) AS year FROM "
        f"(SELECT unnest(range(min(year) + 1, max(year))) AS year FROM {years}) g "
        f"WHERE g.year NOT IN {years}"
    )


LOADED_YEAR_GAPS = _gaps("area", "area_loaded") + " UNION ALL " + _gaps("collision", "collision_loaded")

AREA_DUPLICATE_KEYS = (
    "WITH k AS (SELECT area_unit, count(*) AS rows FROM area_wide GROUP BY area_unit HAVING count(*) >= 2), "
    "d AS (SELECT area_unit, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM area_wide) GROUP BY area_unit) "
    "SELECT k.area_unit AS area, k.rows, d.distinct_rows FROM k JOIN d ON k.area_unit IS NOT DISTINCT FROM d.area_unit"
)

AREA_COLUMN_PROFILE = (
    "WITH c AS (SELECT col, count(v) AS non_null FROM "
    "(SELECT * FROM area_wide) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*))) GROUP BY col) "
    "SELECT i.column_name AS \"column\", CAST(i.ordinal_position AS INTEGER) AS position, 'string' AS type, "
    "CAST(coalesce(c.non_null, 0) AS BIGINT) AS non_null "
    "FROM information_schema.columns i LEFT JOIN c ON c.col = i.column_name WHERE i.table_name = 'area_wide'"
)

AREA_TABLE_PREVIEW = (
    "SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, area COLLATE \"binary\" NULLS FIRST, accidents NULLS FIRST) AS INTEGER) "
    "AS position, year, area, accidents FROM area_loaded "
    "ORDER BY year NULLS FIRST, area COLLATE \"binary\" NULLS FIRST, accidents NULLS FIRST LIMIT 5"
)

RAW_AREA_YEAR_FIELDS = (
    "SELECT CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, entity AS area, "
    f"CASE WHEN measure = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(measure, {_NUM}) THEN CAST(measure AS DOUBLE) END "
    "AS accidents FROM raw_zone WHERE dataset = 'area' AND dir_year = 2013"
)

AREA_BACKFILL_RAW = f"SELECT year, k AS area, {_number('v')} AS accidents FROM {AREA_LONG}"

AREA_MISSING_YEARS_TO_CSV = (
    f"SELECT year, k AS area, {_number('v')} AS accidents FROM {AREA_LONG} "
    f"WHERE year IN {_missing_years('area_wide', 'area_unit', 'area_loaded')}"
)

AREA_MISSING_YEARS_TO_PARQUET = AREA_NEXT_ROWS

AREA_FILES_PER_YEAR = (
    f"SELECT year, count(*) AS rows, CAST(least(4, count(*)) AS INTEGER) AS files "
    f"FROM {_next_rows('area_wide', 'area_unit', 'area_loaded')} GROUP BY year"
)

LATEST_RELEASE_FILES = (
    "WITH f AS (SELECT file_name, regexp_extract(file_name, 'office_[0-9]+_[0-9]+', 0) AS office, "
    "max(modified_at) AS modified_at, count(*) AS lines FROM csv_lines GROUP BY file_name), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY office ORDER BY modified_at DESC, file_name DESC) AS rn, "
    "count(*) OVER (PARTITION BY office) AS versions FROM f) "
    "SELECT office, file_name, modified_at, CAST(versions AS INTEGER) AS versions, lines FROM r WHERE rn = 1"
)

# 64-bit counts per release row and year: null where a cell holds no number.
_BIG = f"CASE WHEN {_is_num('v')} THEN CAST(trunc(CAST({_t('v')} AS DOUBLE)) AS BIGINT) END"

KILLED_PER_ACCIDENT = (
    f"WITH a AS (SELECT year, CAST(coalesce(sum({_BIG}), 0) AS BIGINT) AS accidents FROM {AREA_LONG} GROUP BY year), "
    f"c AS (SELECT year, CAST(coalesce(sum({_BIG}), 0) AS BIGINT) AS people_killed FROM {COLLISION_LONG} GROUP BY year) "
    "SELECT year, accidents, people_killed, 100.0 * people_killed / nullif(accidents, 0) AS killed_per_100 "
    "FROM a FULL JOIN c USING (year)"
)

AREA_TRENDS = (
    f"WITH f AS (SELECT k, year - 2025 AS x, sum({_BIG}) AS y FROM {AREA_LONG} WHERE k IS NOT NULL GROUP BY k, year), "
    "n AS (SELECT k, count(y) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS expected FROM f WHERE y IS NOT NULL GROUP BY k) "
    "SELECT k AS area, CAST(n AS INTEGER) AS years, CASE WHEN n > 1 THEN round(slope, 6) END AS slope, "
    "CASE WHEN n > 1 THEN round(expected, 6) END AS expected FROM n"
)

AREA_PLACES = (
    "WITH s AS (SELECT area_unit AS k, count(*) AS n, "
    "lower(trim(regexp_replace(nfc_normalize(area_unit), '[\\s\\p{Z}\\x{85}]+', ' ', 'g'))) AS place "
    "FROM area_wide WHERE area_unit IS NOT NULL GROUP BY area_unit), "
    "p AS (SELECT k, first_value(k) OVER (PARTITION BY place ORDER BY n DESC, k) AS area, "
    "count(*) OVER (PARTITION BY place) AS spellings FROM s) "
    f"SELECT p.area, year, spellings, CAST(coalesce(sum({_BIG}), 0) AS BIGINT) AS accidents "
    f"FROM {AREA_LONG} JOIN p USING (k) GROUP BY ALL"
)

# Each release row's counts in year order, as one list of (year, count or null).
_ROW_CELLS = (
    f"SELECT r, year, k, {_BIG} AS n FROM (SELECT r, CAST(substr(col, 2) AS INTEGER) AS year, area_unit AS k, v FROM "
    f"(SELECT row_number() OVER () AS r, area_unit, COLUMNS({_YEAR_COLS}) FROM area_wide) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS({_YEAR_COLS}))))"
)

AREA_FILLED_YEARS = (
    f"WITH c AS ({_ROW_CELLS}), w AS (SELECT *, "
    "last_value(CASE WHEN n IS NOT NULL THEN year END IGNORE NULLS) OVER before AS ya, last_value(n IGNORE NULLS) OVER before AS a, "
    "first_value(CASE WHEN n IS NOT NULL THEN year END IGNORE NULLS) OVER after AS yb, first_value(n IGNORE NULLS) OVER after AS b FROM c "
    "WINDOW before AS (PARTITION BY r ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    "after AS (PARTITION BY r ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) "
    "SELECT k AS area, year, round(sum(CASE WHEN n IS NOT NULL THEN n ELSE a + (b - a) * (year - ya) / (yb - ya) END), 6) AS accidents, "
    "count(*) FILTER (n IS NULL) AS estimated FROM w WHERE k IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL GROUP BY k, year"
)

AREA_UNUSUAL_COUNTS = (
    f"WITH c AS ({_ROW_CELLS}), p AS (SELECT c.k, c.year, q.n AS previous, c.n AS accidents, ln(c.n / q.n) AS change "
    "FROM c JOIN c AS q ON q.r = c.r AND q.year = c.year - 1 WHERE c.n > 0 AND q.n > 0), "
    "m AS (SELECT year, median(change) AS usual FROM p GROUP BY year), "
    "s AS (SELECT year, median(abs(change - usual)) AS spread FROM p JOIN m USING (year) GROUP BY year) "
    "SELECT k AS area, year, previous, accidents, round((change - usual) / spread, 6) AS score "
    "FROM p JOIN m USING (year) JOIN s USING (year) WHERE spread > 0 AND abs((change - usual) / spread) > 10"
)

AREA_LIKE_FOR_LIKE = (
    f"WITH c AS ({_ROW_CELLS}), p AS (SELECT c.year, c.n AS now, q.n AS before FROM c JOIN c AS q ON q.r = c.r AND q.year = c.year - 1), "
    "s AS (SELECT year, count(*) FILTER (both_known) AS rows, CAST(coalesce(sum(now) FILTER (both_known), 0) AS BIGINT) AS accidents, "
    "CAST(coalesce(sum(before) FILTER (both_known), 0) AS BIGINT) AS previous "
    "FROM (SELECT *, now IS NOT NULL AND before IS NOT NULL AS both_known FROM p) GROUP BY year) "
    "SELECT *, (accidents - previous) / nullif(previous, 0) AS pct FROM s"
)

# Each row's years after its last reported one are pending.
AREA_SETTLED_YEARS = (
    f"WITH c AS ({_ROW_CELLS}), l AS (SELECT r, max(year) FILTER (n IS NOT NULL) AS latest FROM c GROUP BY r), "
    "s AS (SELECT year, count(*) AS rows, count(*) FILTER (latest < year) AS pending, CAST(coalesce(sum(n), 0) AS BIGINT) AS accidents "
    f"FROM c JOIN l USING (r) WHERE year NOT IN {_loaded_years('area_loaded')} GROUP BY year) "
    "SELECT year, rows, pending, 100 * pending <= 2 * rows AS loaded, CASE WHEN 100 * pending <= 2 * rows THEN accidents END AS accidents FROM s"
)

PUBLISHED_COLLISIONS = "SELECT type_of_collision, " + ", ".join(
    f"CAST(sum(people_killed) FILTER (year = {year}) AS BIGINT) AS y{year}" for year in range(2006, 2025)
) + f" FROM ({COLLISION_AFTER_NEXT_LOAD}) WHERE year IS NOT NULL GROUP BY type_of_collision"
