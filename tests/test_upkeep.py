"""Compaction of the warehouse table's files."""

from collections import Counter

import pytest

from yearloom.sinks import upkeep, zones
from yearloom.spec import DatasetSpec
from yearloom.workspace import fresh_database, fresh_folder


@pytest.fixture()
def spec(spark):
    spec = DatasetSpec("area", "area_unit", "area", "accidents", "areas", f"{fresh_database(spark, 'upkeep')}.areas")
    rows = [(year, f"k{i % 50}" if i else None, i) for year in (2001, 2002, None) for i in range(600)] + [(2003, "one", 1)]
    zones.append_table(spark.createDataFrame(rows, "year int, area string, accidents int").repartition(6), spec)
    return spec


def _state(spark, spec):
    rows = Counter(tuple(r) for r in zones.read_table(spark, spec).collect())
    return rows, {r.year: r.files for r in upkeep.year_files(spark, spec).collect()}


def test_crowded_years_are_rewritten_once(spark, spec):
    rows, files = _state(spark, spec)
    assert files == {2001: 6, 2002: 6, None: 6, 2003: 1}
    assert set(upkeep.compact_table(spark, spec, fresh_folder(spark, "compact"))) == {2001, 2002, None}
    assert _state(spark, spec) == (rows, dict.fromkeys(files, 1))
    assert upkeep.compact_table(spark, spec, fresh_folder(spark, "compact")) == []
    # later loads go on as before
    zones.append_table(spark.createDataFrame([(2001, "new", 7), (2004, "new", 8)], "year int, area string, accidents int"), spec)
    more, files = _state(spark, spec)
    assert more - rows == Counter([(2001, "new", 7), (2004, "new", 8)]) and files[2001] == 2


def test_large_years_keep_several_files(spark, spec):
    rows, _ = _state(spark, spec)
    size = max(r.bytes for r in upkeep.year_files(spark, spec).collect())
    upkeep.compact_table(spark, spec, fresh_folder(spark, "compact"), file_bytes=size // 2)
    found, files = _state(spark, spec)
    assert found == rows and files[2003] == 1 and 2 <= files[2001] <= 3


def test_a_failed_rewrite_leaves_the_table_as_it_was(spark, spec, monkeypatch):
    before = _state(spark, spec)
    known = upkeep.year_files(spark, spec).collect()
    monkeypatch.setattr(upkeep, "year_files", lambda *_: spark.createDataFrame([(r.year, r.rows + 1, r.files, r.bytes) for r in known], "year int, rows long, files long, bytes long"))
    with pytest.raises(RuntimeError, match="missing"):
        upkeep.compact_table(spark, spec, fresh_folder(spark, "compact"))
    monkeypatch.undo()
    assert _state(spark, spec) == before
