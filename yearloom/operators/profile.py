"""Looking at a release or a table before (or instead of) loading it.

Per-column and per-year summaries cost one scan of the wide table: values are
turned into one row per column or year and grouped by it, so each task keeps
one small partial aggregate per column or year and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearloom.functions import measure as M
from yearloom.functions.headers import YearColumn, quoted


def _rows_of(one_row: DataFrame, structs: list) -> DataFrame:
    """Turn a one-row aggregate into rows, one per struct."""
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """(column, position, type, non_null) for every column, in one scan."""
    names = df.columns
    agg = df.agg(*[F.count(F.col(quoted(c))).alias(f"c{i}") for i, c in enumerate(names)])
    types = dict(df.dtypes)
    return _rows_of(
        agg,
        [
            F.struct(
                F.lit(c).alias("column"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(types[c]).alias("type"),
                F.col(f"c{i}").cast("long").alias("non_null"),
            )
            for i, c in enumerate(names)
        ],
    )


def approx_distinct_values(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column, approx_distinct): HyperLogLog++ estimates of distinct non-null values.

    Each row is turned into one (column, value) pair per column and the pairs
    are grouped by column, so every task keeps one sketch per column and
    updates it in place; the sketches merge after a shuffle of a few rows per
    task. With ``rsd=0.01`` the estimates stay well inside 5%.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(quoted(c)).cast("string").alias("v")) for c in df.columns])
        ).alias("p")
    ).select("p.column", "p.v")
    # a column without a value, as in an empty release, has a row too
    names = df.sparkSession.createDataFrame([(c, None) for c in df.columns], "column string, v string")
    return pairs.unionByName(names).groupBy("column").agg(F.approx_count_distinct("v", rsd).cast("long").alias("approx_distinct"))


def missing_cell_counts(wide: DataFrame, years: Iterable[YearColumn]) -> DataFrame:
    """Per year column: (year, cells, missing, unreadable).

    Cells are unpivoted and counted per year: each task keeps one small
    partial count per year, so the work is one scan and a shuffle of a few
    rows per task whatever the number of year columns. Every year column gets
    a row, with zeros when the release has no rows.
    """
    from yearloom.operators.reshape import unpivot_years

    years = list(years)
    marked = wide.withColumn("_row", F.lit(None).cast("string"))
    cells = unpivot_years(marked, key_header="_row", years=years, key="_k", measure="_cell")
    counted = cells.groupBy("year").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(M.is_missing(F.col("_cell"))).alias("missing"),
        F.count_if(M.is_unreadable(F.col("_cell"))).alias("unreadable"),
    )
    all_years = wide.sparkSession.createDataFrame([(y.year,) for y in years], "year int")
    return all_years.join(counted, "year", "left").select(
        "year", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("cells", "missing", "unreadable")]
    )


def unreadable_cells(
    wide: DataFrame, serial_header: str, key_header: str, years: Iterable[YearColumn], key: str
) -> DataFrame:
    """Cells that are neither missing nor numbers: (serial, key, year, cell as published).

    The load counts these as 0; listing them lets a person review them.
    """
    years = list(years)
    staged = wide.select(
        F.col(quoted(serial_header)).alias(serial_header),
        F.col(quoted(key_header)).alias(key),
        *[F.col(quoted(y.header)).alias(str(y.year)) for y in years],
    )
    cells = staged.unpivot([serial_header, key], [str(y.year) for y in years], "year", "cell")
    return cells.where(M.is_unreadable(F.col("cell"))).select(
        serial_header, key, F.col("year").cast("int").alias("year"), "cell"
    )


def duplicate_source_keys(wide: DataFrame, key_header: str, key: str) -> DataFrame:
    """Keys on two or more rows: (key, rows, distinct_rows).

    Keys compare exactly and a null key is one key. First the repeated keys are
    found from the key column alone (map-side combined); only rows with those
    keys are then grouped by their complete content, which spreads even a key
    holding a large share of the rows over many tasks.
    """
    k = quoted(key_header)
    repeated = (
        wide.groupBy(F.col(k).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_k")
    )
    rows = wide.join(repeated, wide[k].eqNullSafe(repeated["_k"]), "left_semi")
    complete = rows.groupBy(*[F.col(quoted(c)) for c in wide.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return complete.groupBy(F.col(k).alias(key)).agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )


def preview_rows(table_rows: DataFrame, key: str, measure: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1.

    Order: year (null first), key by code point (null first), measure. Each
    task keeps its own first ``n`` and only those are merged.
    """
    order = [F.col("year").asc_nulls_first(), F.col(key).asc_nulls_first(), F.col(measure).asc_nulls_first()]
    first = table_rows.select("year", key, measure).orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "year", key, measure
    )


# Runs of white space, including no-break spaces and Unicode line ends.
SPACE_RUNS = r"[\s\h\v]+"


def key_variants(wide: DataFrame, key_header: str, key: str) -> DataFrame:
    """Keys that differ only in case, spacing or Unicode form: (canonical, key, rows, variants).

    A key's comparison form collapses runs of white space (no-break spaces
    included) to one space, trims it, and compares under the case-insensitive
    Unicode collation, which also equates composed and decomposed accents
    but keeps different accents apart. One row per published variant of a
    form that has two or more variants; ``canonical`` is the smallest variant
    by code point. Keys are first counted per variant (map-side combined), so
    the window over a form sees one row per variant, not per source row.
    """
    k = F.col(quoted(key_header))
    form = F.collate(F.btrim(F.regexp_replace(k, SPACE_RUNS, " "), F.lit(" ")), "UNICODE_CI")
    per_variant = (
        wide.where(k.isNotNull())
        .groupBy(form.alias("_form"), k.alias(key))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    w = Window.partitionBy("_form")
    ranked = per_variant.select(
        key, "rows", F.count(F.lit(1)).over(w).cast("long").alias("variants"), F.min(key).over(w).alias("canonical")
    )
    return ranked.where(F.col("variants") >= 2).select("canonical", key, "rows", "variants")
