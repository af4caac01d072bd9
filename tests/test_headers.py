"""Year columns come from header names alone."""

import pytest

from yearloom.functions.headers import BARE_YEAR, HeaderError, label_years, parse_year_label, year_columns


def test_prefixed_years_and_others():
    cols = ["sl_no", "area_unit", "y2001", "y2002", "y2025_p", "remarks"]
    assert [(y.position, y.header, y.year) for y in year_columns(cols)] == [(3, "y2001", 2001), (4, "y2002", 2002)]
    assert [y for _, _, y in label_years(cols)] == [None, None, 2001, 2002, None, None]


def test_bare_years_ignore_total_and_provisional():
    cols = ["Row No.", "Zone/Area", "2001", "2002", "Total", "2003 (P)"]
    assert [y.year for y in year_columns(cols, BARE_YEAR)] == [2001, 2002]


def test_non_ascii_digits_are_not_years():
    assert parse_year_label("y２００１") is None
    assert parse_year_label("２００１", BARE_YEAR) is None


def test_no_year_columns():
    assert year_columns(["a", "b"]) == []


def test_repeated_year_is_an_error():
    with pytest.raises(HeaderError):
        year_columns(["k", "2002", "2002"], BARE_YEAR)
    with pytest.raises(HeaderError):
        year_columns(["k", "y2002", "y02002"])


def test_year_must_have_four_digits():
    with pytest.raises(HeaderError):
        year_columns(["k", "y201"])
