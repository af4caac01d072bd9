"""Plain-Python versions of the release-file rules, to check the Spark readers against."""

import csv
import re

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\r\f\v"


def count(cell):
    if cell is None:
        return 0
    t = cell.strip(WS)
    return int(float(t)) if DECIMAL.fullmatch(t) else 0


def parse_file(lines):
    """[(line_no, fields)] of a file's non-empty lines; ``lines`` is [(line_no, text)]."""
    out = []
    for no, line in sorted(lines):
        t = line[:-1] if line.endswith("\r") else line
        if no == 1 and t.startswith("﻿"):
            t = t[1:]
        if t == "":
            continue
        out.append((no, next(csv.reader([t]))))
    return out


def status(header):
    years = [f for f in header if re.fullmatch(r"[0-9]+", f)]
    if len({int(y) for y in years}) < len(years):
        return "duplicate_year"
    if any(len(y) != 4 for y in years):
        return "bad_year"
    if not years:
        return "no_year_columns"
    return "ok"


def year_positions(header):
    return [(i, int(f)) for i, f in enumerate(header) if re.fullmatch(r"[0-9]+", f)]


def files_of(rows):
    """{file_name: (modified_at, [(line_no, line)])} from (file_name, modified_at, line_no, line) rows."""
    files = {}
    for f, m, no, line in rows:
        mod, lines = files.setdefault(f, (m, []))
        files[f] = (max(mod, m), lines)
        lines.append((no, line))
    return files


def long_rows(files, names):
    """(file_name, year, key, count) for every data line and year column of ``names``."""
    out = []
    for name in names:
        parsed = parse_file(files[name][1])
        if not parsed or parsed[0][0] != 1 or status(parsed[0][1]) != "ok":
            continue
        header = parsed[0][1]
        for no, fields in parsed[1:]:
            key = fields[1] if len(fields) > 1 else None
            for pos, year in year_positions(header):
                out.append((name, year, key, count(fields[pos] if pos < len(fields) else None)))
    return out


def latest_per_office(files):
    best = {}
    for name, (mod, _) in files.items():
        m = re.search(r"office_[0-9]+_[0-9]+", name)
        office = m.group(0) if m else ""
        if office not in best or (mod, name) > best[office]:
            best[office] = (mod, name)
    return [name for _, name in best.values()]
