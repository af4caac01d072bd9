"""Reading count cells: numbers, missing markers, junk, truncation."""

import math

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from yearloom.functions import measure as M

# Made-up cells, junk included on purpose:
# (cell text, count the load writes, value kept by the parser, missing?, unreadable?)
CELLS = [
    ("76", 76, 76.0, False, False),
    ("76.0", 76, 76.0, False, False),
    ("2.9", 2, 2.9, False, False),
    ("-2.9", -2, -2.9, False, False),
    (" 12  ", 12, 12.0, False, False),
    ("\t12\t", 12, 12.0, False, False),
    ("1e3", 1000, 1000.0, False, False),
    ("12.5", 12, 12.5, False, False),
    (".5", 0, 0.5, False, False),
    ("", 0, None, True, False),
    ("   ", 0, None, True, False),
    ("NA", 0, None, True, False),
    ("N/A", 0, None, True, False),
    ("null", 0, None, True, False),
    ("NaN", 0, float("nan"), True, False),
    ("nan", 0, float("nan"), True, False),
    ("NAN", 0, float("nan"), True, False),
    (None, 0, None, True, False),
    ("abc", 0, None, False, True),
    ("1,234", 0, None, False, True),
    ("n.a.", 0, None, False, True),
    ("-", 0, None, False, True),
    ("*", 0, None, False, True),
    ("..", 0, None, False, True),
    ("(P)", 0, None, False, True),
    ("1d", 0, None, False, True),
    ("Infinity", 0, None, False, True),
    ("0x10", 0, None, False, True),
]


@pytest.fixture(scope="module")
def cells(spark):
    df = spark.createDataFrame([(c,) for c, *_ in CELLS], "c string")
    return df.select(
        "c",
        M.cell_count("c").alias("count"),
        M.cell_value("c").alias("value"),
        M.is_missing("c").alias("missing"),
        M.is_unreadable("c").alias("unreadable"),
        M.cell_number("c").alias("number"),
    ).collect()


def test_counts_values_and_classes(cells):
    got = {r["c"]: r for r in cells}
    for text, count, value, missing, unreadable in CELLS:
        r = got[text]
        assert r["count"] == count, text
        assert r["missing"] is missing, text
        assert r["unreadable"] is unreadable, text
        if value is None:
            assert r["value"] is None, text
        elif math.isnan(value):
            assert math.isnan(r["value"]) and r["number"] is None, text
        else:
            assert r["value"] == pytest.approx(value), text
            assert r["number"] == pytest.approx(value), text


def test_int_cast_keeps_null_and_zeroes_nan(spark):
    df = spark.createDataFrame([("NaN",), ("NA",), ("-7.9",)], "c string")
    rows = df.select(M.truncate_to_int(M.cell_value("c")).alias("i")).collect()
    assert [r["i"] for r in rows] == [0, None, -7]


def test_overflow_raises_under_ansi(spark):
    df = spark.createDataFrame([("3000000000",)], "c string")
    with pytest.raises(ArithmeticException):
        df.select(M.cell_count("c")).collect()


def test_raw_fields(spark):
    df = spark.createDataFrame(
        [("2013", "76.0"), (" 2013", "NaN"), ("year", "nan"), ("2014", None), ("02013", "accidents")],
        "y string, m string",
    )
    rows = df.select(M.raw_year("y").alias("y"), M.raw_measure("m").alias("m"), M.raw_count("m").alias("n")).collect()
    assert [r["y"] for r in rows] == [2013, None, None, 2014, 2013]
    assert rows[0]["m"] == 76.0 and math.isnan(rows[1]["m"]) and rows[2]["m"] is None
    assert [r["n"] for r in rows] == [76, 0, 0, 0, 0]


def test_whole_number(spark):
    df = spark.createDataFrame([("76",), ("-3",), ("76.0",), (" 5",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(M.whole_number(F.col("c"))).collect()] == [76, -3, None, None, None, None]


def test_a_final_line_end_is_no_part_of_a_number(spark):
    ends = ["\u0085", "\u2028", "\u2029", "\n"]
    df = spark.createDataFrame([(f"76{end}",) for end in ends], "cell string")
    # a plain line feed is white space and trimmed; the others make the cell unreadable
    assert [r[0] for r in df.select(M.cell_count("cell")).collect()] == [0, 0, 0, 76]
    assert [r[0] for r in df.select(M.is_unreadable("cell")).collect()] == [True, True, True, False]
    assert [r[0] for r in df.select(M.raw_year("cell")).collect()] == [None] * 4
    assert [r[0] for r in df.select(M.whole_number("cell")).collect()] == [None] * 4
