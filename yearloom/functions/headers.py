"""Recognising year columns from header names.

A wide release has one column per year. Which columns are years is decided
from the names alone, so a release that gains a year needs no code change.
Warehouse-style tables name them ``y2001``; release files print bare ``2001``.
Both are expressed as a pattern whose one group holds the year digits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Year columns of a wide table: "y" followed only by ASCII digits.
PREFIXED_YEAR = r"y([0-9]+)"
# Year columns of a release file header: ASCII digits only.
BARE_YEAR = r"([0-9]+)"


class HeaderError(ValueError):
    """A header whose year columns cannot be trusted: bad width or a repeat."""


@dataclass(frozen=True)
class YearColumn:
    position: int  # 1-based place among all columns
    header: str
    year: int


def parse_year_label(name: str, pattern: str = PREFIXED_YEAR) -> int | None:
    """The year a column name stands for, or None when it is not a year column."""
    m = re.fullmatch(pattern, name, flags=re.ASCII)
    return int(m.group(1)) if m else None


def label_years(columns: list[str], pattern: str = PREFIXED_YEAR) -> list[tuple[int, str, int | None]]:
    """(position, name, year or None) for every column, in order."""
    return [(i, c, parse_year_label(c, pattern)) for i, c in enumerate(columns, start=1)]


def year_columns(columns: list[str], pattern: str = PREFIXED_YEAR) -> list[YearColumn]:
    """The year columns among ``columns``, validated.

    Raises :class:`HeaderError` when a year has other than four digits or two
    columns give the same year, before anything is read or written.
    """
    found: list[YearColumn] = []
    seen: dict[int, str] = {}
    for position, name in enumerate(columns, start=1):
        m = re.fullmatch(pattern, name, flags=re.ASCII)
        if not m:
            continue
        digits = m.group(1)
        if len(digits) != 4:
            raise HeaderError(f"year column {name!r} does not have four digits")
        year = int(digits)
        if year in seen:
            raise HeaderError(f"year {year} appears twice: {seen[year]!r} and {name!r}")
        seen[year] = name
        found.append(YearColumn(position, name, year))
    return found


def quoted(name: str) -> str:
    """A column name quoted for Spark, safe for names like ``Sl. No.`` or ``2001``."""
    return "`" + name.replace("`", "``") + "`"
