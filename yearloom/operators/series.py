"""Each area's series of yearly counts: gaps closed by estimates, and lasting changes of level."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from yearloom.functions.headers import PREFIXED_YEAR, quoted, year_columns
from yearloom.operators import reshape
from yearloom.operators.trends import reported

#: Least number of years before and after a change of level.
LEAST_YEARS = 3


def filled_years(wide: DataFrame, key_header: str, key: str, measure: str, pattern: str = PREFIXED_YEAR) -> DataFrame:
    """(key, year, measure double, estimated): counts, with unreported years between two reported ones estimated.

    An estimate lies on the straight line between the row's nearest reported years. Years before a
    row's first or after its last reported one stay out. ``estimated`` counts the estimates in a sum.
    """
    years = sorted(year_columns(wide.columns, pattern), key=lambda y: y.year)
    cells = F.array(*(F.struct(F.lit(y.year).alias("year"), F.col(quoted(y.header)).alias("cell")) for y in years))
    cells = F.transform(cells, lambda x: F.struct(x["year"].alias("year"), reported(x["cell"]).alias("n")))
    rows = wide.where(F.col(quoted(key_header)).isNotNull()).select(F.col(quoted(key_header)).alias(key), cells.alias("_cells"))
    rows = rows.select(key, F.filter("_cells", lambda x: x["n"].isNotNull()).alias("_known")).where(F.size("_known") > 0)
    # each reported year stands for itself and for the unreported ones up to the next
    spans = F.transform("_known", lambda x, i: F.struct(x.alias("a"), F.get("_known", i + 1).alias("b")))
    spans = rows.select(key, F.explode(spans).alias("_span")).select(key, "_span.*")
    a, b, year = F.col("a"), F.col("b"), F.col("year")
    filled = spans.select(key, "a", "b", F.explode(F.sequence(a["year"], F.coalesce(b["year"] - 1, a["year"]))).alias("year"))
    filled = filled.where(year.isin([y.year for y in years]))
    line = a["n"] + (b["n"] - a["n"]) * (year - a["year"]) / (b["year"] - a["year"])
    value = F.when(year == a["year"], a["n"].cast("double")).otherwise(line)
    filled = filled.select(key, "year", value.alias("_value"), (year != a["year"]).alias("_estimated"))
    return filled.groupBy(key, "year").agg(F.sum("_value").alias(measure), F.count_if("_estimated").alias("estimated"))


def level_shift(years: list[int], counts: list[int]) -> tuple[int, float, float, float] | None:
    """Where a series jumps to a lasting new level: year, mean before and after, share of the variation explained.

    None if a straight line fits at least as well. Running sums give the squared deviations of every cut;
    they are compared as whole numbers, so exactly.
    """
    n, total, squares = len(years), sum(counts), sum(x * x for x in counts)
    best, left = None, 0
    for k in range(1, n - LEAST_YEARS + 1):
        left += counts[k - 1]
        # what the two means take off the sum of squares, as a fraction
        gain = (left * left * (n - k) + (total - left) ** 2 * k, k * (n - k), k, left)
        if k >= LEAST_YEARS and (best is None or gain[0] * best[1] > best[0] * gain[1]):
            best = gain
    if best is None:
        return None
    by_year = n * sum(x * y for x, y in zip(years, counts, strict=True)) - sum(years) * total
    spread = n * sum(x * x for x in years) - sum(years) ** 2
    line = (total * total * spread + by_year * by_year, n * spread)
    if best[0] * line[1] <= line[0] * best[1]:
        return None
    top, bottom, k, left = best
    rest, whole = (squares * bottom - top) * n, (squares * n - total * total) * bottom
    return years[k], left / k, (total - left) / (n - k), 1 - rest / whole


_SHIFT = StructType([StructField("shift_year", IntegerType()), *(StructField(name, DoubleType()) for name in ("before", "after", "explained"))])


@F.pandas_udf(_SHIFT)
def _shifts(series: pd.Series) -> pd.DataFrame:
    found = [level_shift([int(x["year"]) for x in own], [int(x["n"]) for x in own]) for own in series]
    return pd.DataFrame([x or (None,) * 4 for x in found], columns=_SHIFT.names).astype({"shift_year": "Int32"})


def level_shifts(wide: DataFrame, key_header: str, key: str, pattern: str = PREFIXED_YEAR) -> DataFrame:
    """(key, shift_year, before, after, explained) of each key whose yearly sums jump to a new level for good.

    Python sees each key's series once, of one number a year.
    """
    long = reshape.unpivot_years(wide, key_header, year_columns(wide.columns, pattern), key, "_n", cell=reported)
    sums = long.where(F.col(key).isNotNull() & F.col("_n").isNotNull()).groupBy(key, "year").agg(F.sum("_n").alias("n"))
    series = sums.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("year", "n"))).alias("_series")).where(F.size("_series") >= 2 * LEAST_YEARS)
    return series.select(key, _shifts("_series").alias("_shift")).where("_shift.shift_year is not null").select(key, "_shift.*")
