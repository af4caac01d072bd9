"""Release files given as lines of text.

Regional offices send wide CSV files (serial, key, one column per year), each
with its own header and year span, and sometimes a later revision. Here a file
is a set of rows ``(file_name, modified_at, line_no, line)``. Parsing is a
column expression per line; the only cross-line step is binding each data line
to its file's header, a join on ``file_name`` against one row per file. That
side is small (a header per file) and adaptive execution broadcasts it when its
measured size allows, and otherwise splits a file with very many lines over
several tasks.

Rules shared by every reader here: lines in ``line_no`` order, one trailing
``\\r`` dropped, a byte-order mark at the start of the file dropped, empty
lines skipped, comma-separated with double-quote quoting, nothing trimmed.
Line 1 is the header, bound by position: field 2 is the key and fields made
only of ASCII digits are year columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearloom.functions import measure as M
from yearloom.functions.csvline import line_text, split_fields

# The regional office a release file comes from, as named in its file name.
OFFICE_PATTERN = r"office_[0-9]+_[0-9]+"
# A header field that is a year column: ASCII digits only.
DIGITS = r"\A[0-9]+\z"

# Header statuses, in the order they are checked; only "ok" files are loaded.
OK = "ok"
DUPLICATE_YEAR = "duplicate_year"
BAD_YEAR = "bad_year"
NO_YEAR_COLUMNS = "no_year_columns"


def office_of(file_name: Column) -> Column:
    """The office a file name names; a file that names none stands for itself."""
    office = F.regexp_extract(file_name, OFFICE_PATTERN, 0)
    return F.when(office != F.lit(""), office).otherwise(file_name)


def text_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, text) of the non-empty lines, cleaned."""
    text = line_text(F.col("line"), F.col("line_no"))
    return lines.select("file_name", F.col("line_no").cast("long").alias("line_no"), text.alias("text")).where(
        F.col("text") != F.lit("")
    )


def _year_columns(header: Column) -> Column:
    """array<struct<position int, year int, digits string>> of the header's year fields."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1)))
    fields = F.transform(idx, lambda i: F.struct(i.alias("position"), F.get(header, i - 1).alias("digits")))
    years = F.filter(fields, lambda s: F.coalesce(s["digits"].rlike(DIGITS), F.lit(False)))
    return F.transform(
        years,
        lambda s: F.struct(
            s["position"].cast("int").alias("position"),
            s["digits"].try_cast("int").alias("year"),
            s["digits"].alias("digits"),
        ),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, header (array of fields), year_cols, status.

    A file whose first line is empty or absent has no fields, and so no year
    columns. ``status`` is ``duplicate_year`` when a year field occurs twice, else
    ``bad_year`` when a year field has other than four digits, else
    ``no_year_columns`` when there is none, else ``ok``.
    """
    head = (
        text_lines(lines)
        .where(F.col("line_no") == 1)
        .select("file_name", split_fields(F.col("text")).alias("header"))
        .dropDuplicates(["file_name"])
    )
    head = lines.select("file_name").distinct().join(head, "file_name", "left")
    head = head.withColumn("header", F.coalesce("header", F.array().cast("array<string>")))
    yc = _year_columns(F.col("header"))
    # compared as text, since a field too long for a number has no year
    digits = F.transform(yc, lambda s: s["digits"])
    status = (
        F.when(F.size(F.array_distinct(digits)) < F.size(yc), F.lit(DUPLICATE_YEAR))
        .when(F.exists(yc, lambda s: F.length(s["digits"]) != 4), F.lit(BAD_YEAR))
        .when(F.size(yc) == 0, F.lit(NO_YEAR_COLUMNS))
        .otherwise(F.lit(OK))
    )
    return head.select("file_name", "header", yc.alias("year_cols"), status.alias("status"))


def header_fields(lines: DataFrame) -> DataFrame:
    """(file_name, position, name) for every header field of every file."""
    heads = file_headers(lines)
    return heads.select("file_name", F.posexplode("header").alias("pos", "name")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "name"
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """(file_name, fields, years, first_year, last_year, status) per file."""
    heads = file_headers(lines)
    years = F.transform(F.col("year_cols"), lambda s: s["year"])
    return heads.select(
        "file_name",
        F.size("header").cast("int").alias("fields"),
        F.size("year_cols").cast("int").alias("years"),
        F.array_min(years).cast("int").alias("first_year"),
        F.array_max(years).cast("int").alias("last_year"),
        "status",
    )


def _data_with_headers(lines: DataFrame, heads: DataFrame) -> DataFrame:
    data = text_lines(lines).where(F.col("line_no") > 1).select(
        "file_name", "line_no", split_fields(F.col("text")).alias("fields")
    )
    return data.join(heads, "file_name")


def wide_cells(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, position, header, value) per data line and header field.

    ``value`` is the unquoted field, null when empty, exactly ``NA``, or absent
    because the line is short; fields beyond the header are dropped.
    """
    joined = _data_with_headers(lines, file_headers(lines).select("file_name", "header"))
    cells = joined.select("file_name", "line_no", "fields", F.posexplode("header").alias("pos", "header"))
    value = F.get(F.col("fields"), F.col("pos"))
    return cells.select(
        "file_name",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "header",
        F.when((value == F.lit("")) | (value == F.lit("NA")), F.lit(None).cast("string")).otherwise(value).alias("value"),
    )


def year_cells(lines: DataFrame, heads: DataFrame, key: str) -> DataFrame:
    """(file_name, line_no, year, key, cell) per data line and year column.

    ``heads`` names the files to read and their year columns (a
    :func:`file_headers` frame, possibly filtered); ``cell`` is the field's
    unquoted text, null when the line is too short to have it.
    """
    return _year_cells(_data_with_headers(lines, heads.select("file_name", "year_cols")), key)


def _year_cells(joined: DataFrame, key: str) -> DataFrame:
    """Explode each data line over its file's year columns: (..., year, key, cell)."""
    exploded = joined.select(
        "file_name", "line_no", F.get(F.col("fields"), 1).alias(key), "fields", F.explode("year_cols").alias("yc")
    )
    return exploded.select(
        "file_name",
        "line_no",
        F.col("yc.year").alias("year"),
        key,
        F.get(F.col("fields"), F.col("yc.position") - 1).alias("cell"),
    )


def typed_cells(lines: DataFrame, key: str = "road_category") -> DataFrame:
    """(file_name, line_no, year, key, value bigint) per data line and year column.

    A schema is made from each header: the key is text and each year column a
    nullable whole number, so ``76.0``, ``NA`` and empty fields are null. A
    year named twice gives a row for each of its columns.
    """
    heads = file_headers(lines).select("file_name", "year_cols")
    cells = _year_cells(_data_with_headers(lines, heads), key)
    return cells.select("file_name", "line_no", "year", key, M.whole_number(F.col("cell")).alias("value"))


def file_stats(lines: DataFrame) -> DataFrame:
    """One row per file: office, file_name, modified_at, lines (empty lines counted)."""
    return lines.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).cast("long").alias("lines")
    ).withColumn("office", office_of(F.col("file_name")))


def latest_files(lines: DataFrame) -> DataFrame:
    """Per office, the file that landed last (ties: greater file_name).

    (office, file_name, modified_at, versions, lines).
    """
    latest = file_stats(lines).groupBy("office").agg(
        F.max(F.struct("modified_at", "file_name", "lines")).alias("f"), F.count(F.lit(1)).cast("int").alias("versions")
    )
    return latest.select("office", "f.file_name", "f.modified_at", "versions", "f.lines")


def release_counts(lines: DataFrame, heads: DataFrame, key: str, measure: str) -> DataFrame:
    """(file_name, year, key, measure) cleaned counts of the files in ``heads``.

    ``heads`` is a :func:`file_headers` frame, already limited to the files to
    load. An absent field counts 0, like a missing or unreadable one.
    """
    cells = year_cells(lines, heads, key)
    return cells.select("file_name", F.col("year").cast("int").alias("year"), key, M.cell_count(F.col("cell")).alias(measure))


def current_heads(lines: DataFrame) -> DataFrame:
    """:func:`file_headers` of the latest file of each office, for which no line is shuffled."""
    chosen = F.broadcast(latest_files(lines).select("file_name"))
    return file_headers(lines.join(chosen, "file_name", "left_semi"))


def current_release(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the latest file of each office into (lines, accepted heads, rejected).

    Only a file whose header is ``ok`` is loaded; the others are listed as
    rejected (file_name, status) and left out whole.
    """
    chosen = F.broadcast(latest_files(lines).select("file_name"))
    current_lines = lines.join(chosen, "file_name", "left_semi")
    heads = file_headers(current_lines)
    accepted = heads.where(F.col("status") == F.lit(OK))
    rejected = heads.where(F.col("status") != F.lit(OK)).select("file_name", "status")
    return current_lines, accepted, rejected


def revision_pairs(lines: DataFrame) -> DataFrame:
    """(office, file_name, previous_file): each file and the file of its office it replaces.

    Files of an office are ordered by landing time (then name); the window
    holds one row per file of one office.
    """
    w = Window.partitionBy("office").orderBy("modified_at", "file_name")
    files = file_stats(lines).select("office", "file_name", F.lag("file_name").over(w).alias("previous_file"))
    return files.where(F.col("previous_file").isNotNull())


def revision_changes(lines: DataFrame, key: str = "road_category", measure: str = "persons_injured") -> DataFrame:
    """What each revised file changed against the file it replaces, for years both hold.

    Both files must have an ``ok`` header. Rows of the two files are compared
    as multisets of (year, key, count): (office, file_name, previous_file,
    year, key, count, side, copies), where ``side`` is ``revision_only`` or
    ``previous_only`` and ``copies`` how many more copies that side has.
    """
    heads = file_headers(lines).where(F.col("status") == F.lit(OK))
    years = heads.select("file_name", F.transform("year_cols", lambda s: s["year"]).alias("years"))
    pairs = (
        revision_pairs(lines)
        .join(years, "file_name")
        .join(years.withColumnRenamed("file_name", "previous_file").withColumnRenamed("years", "previous_years"), "previous_file")
        .select("office", "file_name", "previous_file", F.array_intersect("years", "previous_years").alias("common"))
    )
    cells = year_cells(lines, heads, key).select(
        "file_name", "year", key, M.cell_count(F.col("cell")).alias(measure)
    )
    as_revision = cells.join(pairs, "file_name").withColumn("_d", F.lit(1))
    as_previous = (
        cells.withColumnRenamed("file_name", "previous_file").join(pairs, "previous_file").withColumn("_d", F.lit(-1))
    )
    cols = ["office", "file_name", "previous_file", "year", key, measure, "_d"]
    both = as_revision.where(F.array_contains("common", F.col("year"))).select(*cols).unionByName(
        as_previous.where(F.array_contains("common", F.col("year"))).select(*cols)
    )
    delta = both.groupBy(*cols[:-1]).agg(F.sum("_d").alias("_delta")).where(F.col("_delta") != 0)
    return delta.select(
        *cols[:-1],
        F.when(F.col("_delta") > 0, F.lit("revision_only")).otherwise(F.lit("previous_only")).alias("side"),
        F.abs("_delta").cast("long").alias("copies"),
    )


def office_coverage(lines: DataFrame) -> DataFrame:
    """Per office, the years its current release file covers and how far it lags.

    (office, file_name, first_year, last_year, years, gaps, behind): ``years``
    counts the file's distinct year columns, ``gaps`` the years missing inside
    its span, and ``behind`` how many years its last year trails the newest
    year of any office's current file. Only files with an ``ok`` header count.
    The newest year is one number, computed once and brought to the driver.
    """
    current = latest_files(lines).select("office", "file_name")
    heads = file_headers(lines.join(current.select("file_name"), "file_name", "left_semi")).where(
        F.col("status") == F.lit(OK)
    )
    spans = heads.select(
        "file_name",
        F.array_min(F.transform("year_cols", lambda s: s["year"])).alias("first_year"),
        F.array_max(F.transform("year_cols", lambda s: s["year"])).alias("last_year"),
        F.size(F.array_distinct(F.transform("year_cols", lambda s: s["year"]))).alias("years"),
    )
    newest = spans.agg(F.max("last_year")).first()[0]
    return current.join(spans, "file_name").select(
        "office",
        "file_name",
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        F.col("years").cast("int").alias("years"),
        (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("int").alias("gaps"),
        (F.lit(newest) - F.col("last_year")).cast("int").alias("behind"),
    )
