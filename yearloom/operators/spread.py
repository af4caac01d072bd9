"""How counts are spread over areas: stored sketches for any span of years, and odd ones out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.functions.headers import PREFIXED_YEAR, quoted, year_columns
from yearloom.operators import reshape
from yearloom.operators.trends import reported

PERCENTS = (10, 25, 50, 75, 90, 99)
#: Size of a sketch; its rank error is about 0.2 percentage points, and it stays under 100 KB.
SKETCH_SIZE = 2000


def yearly_sketches(wide: DataFrame, key_header: str, pattern: str = PREFIXED_YEAR) -> DataFrame:
    """``year, sketch``: a quantile sketch (KLL) of each year's counts, null for a year without any."""
    years = year_columns(wide.columns, pattern)
    counts = reshape.unpivot_years(wide, key_header, years, "_key", "_count", cell=reported).where("_count is not null")
    return counts.groupBy("year").agg(F.kll_sketch_agg_bigint("_count", F.lit(SKETCH_SIZE)).alias("sketch"))


def span_quantiles(sketches: DataFrame, years: list[int], percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """``from_year, to_year, percent, counts, accidents`` for every span of ``years``, from the sketches alone."""
    every = F.array(*map(F.lit, sorted(years)))
    spans = sketches.select("year", "sketch", F.explode(F.filter(every, lambda y: y <= F.col("year"))).alias("from_year"))
    spans = spans.select("from_year", "sketch", F.explode(F.filter(every, lambda y: y >= F.col("year"))).alias("to_year"))
    merged = spans.groupBy("from_year", "to_year").agg(F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantiles = [F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100.0)).alias("accidents")) for p in percents]
    each = merged.select("from_year", "to_year", F.kll_sketch_get_n_bigint("sketch").alias("counts"), F.explode(F.array(*quantiles)).alias("_at"))
    return each.select("from_year", "to_year", "_at.percent", "counts", "_at.accidents")


def _medians(rows: DataFrame, value: str) -> DataFrame:
    """``year, median``: exact, although no task sees more than the middle of a year.

    Rough percentiles on both sides of the median bound it. What lies below is only counted,
    and the median is picked by rank from the few values between them. The bounds are one row
    a year and go to the rows, as a join by year would put each year into one task.
    """
    bounds = rows.groupBy("year").agg(F.count("*").alias("_n"), F.percentile_approx(value, [0.49, 0.51], 2000).alias("_near"))
    placed = rows.join(F.broadcast(bounds), "year")
    below = placed.groupBy("year").agg(F.count_if(F.col(value) < F.col("_near")[0]).alias("_below"))
    middle = placed.where(F.col(value).between(F.col("_near")[0], F.col("_near")[1]))
    # equal values are one entry, so a value on many rows takes no more room
    middle = middle.groupBy("year", value).agg(F.count("*").alias("_times"), F.max("_n").alias("_n")).groupBy("year", "_n")
    middle = middle.agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), "_times"))).alias("_values")).join(below, "year")

    def at(rank: Column) -> Column:
        """The value of this rank in its year."""

        def step(state: Column, x: Column) -> Column:
            seen = state["seen"] + x["_times"]
            return F.struct(seen.alias("seen"), F.when((state["seen"] < rank) & (seen >= rank), x["v"]).otherwise(state["v"]).alias("v"))

        start = F.struct(F.col("_below").alias("seen"), F.lit(None).cast("double").alias("v"))
        return F.aggregate("_values", start, step)["v"]

    low, high = at(F.floor((F.col("_n") + 1) / 2)), at(F.floor(F.col("_n") / 2) + 1)
    return middle.select("year", ((low + high) / 2).alias("median"))


def unusual_counts(wide: DataFrame, key_header: str, key: str, measure: str, scratch: str, pattern: str = PREFIXED_YEAR, score: float = 10) -> DataFrame:
    """``key, year, previous, measure, score`` of counts that changed far more than is usual that year.

    A change is the logarithm of a count over the row's count of the year before. Its score is
    its distance from the year's median change, in medians of such distances. The changes are read
    several times, so they are written to the new folder ``scratch`` first.
    """
    years = {y.year: F.col(quoted(y.header)) for y in year_columns(wide.columns, pattern)}
    pairs = [F.struct(F.lit(y).alias("year"), years[y - 1].alias("_a"), cell.alias("_b")) for y, cell in years.items() if y - 1 in years]
    cells = wide.select(F.col(quoted(key_header)).alias(key), F.explode(F.array(*pairs)).alias("_pair"))
    changes = cells.select(key, "_pair.year", reported(F.col("_pair._a")).alias("previous"), reported(F.col("_pair._b")).alias(measure))
    changes = changes.where((F.col("previous") > 0) & (F.col(measure) > 0)).withColumn("_change", F.log(F.col(measure) / F.col("previous")))
    changes.write.parquet(scratch)
    changes = wide.sparkSession.read.schema(changes.schema).parquet(scratch)
    changes = changes.join(F.broadcast(_medians(changes.select("year", "_change"), "_change")), "year").withColumn("_off", F.abs(F.col("_change") - F.col("median")))
    spread = _medians(changes.select("year", "_off"), "_off").withColumnRenamed("median", "_spread")
    scored = changes.join(F.broadcast(spread.where("_spread > 0")), "year").withColumn("score", (F.col("_change") - F.col("median")) / F.col("_spread"))
    return scored.where(F.abs("score") > score).select(key, "year", "previous", measure, "score")
