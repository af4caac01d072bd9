"""Repeated passages against a plain search through all runs of words."""

import pytest

from tests.llm.made_up import SCHEMA, WORD, counted, odd_rows, prose
from yearloom.llm import passages


def brute(rows):
    size = passages.PASSAGE
    words = [WORD.findall(row[1] or "") for row in rows]
    ids = [float("inf") if row[0] is None else row[0] for row in rows]
    least = {}
    for own, i in zip(words, ids, strict=True):
        for at in range(len(own) - size + 1):
            run = tuple(own[at : at + size])
            least[run] = min(i, least.get(run, i))
    out = []
    for row, own, i in zip(rows, words, ids, strict=True):
        gone, seen = set(), set()
        for at in range(len(own) - size + 1):
            run = tuple(own[at : at + size])
            if least[run] < i or run in seen:
                gone.update(range(at, at + size))
            seen.add(run)
        out.append((row[0], " ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone)))
    return out


def passage_rows():
    """One passage at every shift of the period, runs one word too short, and repeats inside a text."""
    shared, short = prose(70, 20), " ".join(prose(71, 20).split()[:19])
    rows = [(i, f"{prose(700 + i, i)} {shared}\n{prose(800 + i, 3)} {short} {prose(900 + i, 2)}") for i in range(30)]
    text = prose(72, 45)
    return [*rows, (40, f"{text} {text} and {text}"), (41, text), (None, text), (None, prose(73, 25)), (42, prose(73, 25)), (42, prose(73, 25))]


@pytest.mark.parametrize("sizes", [(2 << 20, 32 << 20), (3000, 9000)])
def test_passages_stay_where_they_start_first(spark, monkeypatch, sizes):
    monkeypatch.setattr(passages, "SHARD_BYTES", sizes[0])
    monkeypatch.setattr(passages, "BUCKET_BYTES", sizes[1])
    for rows, schema in ((odd_rows(), SCHEMA), (passage_rows(), "doc_id long, text string")):
        found = passages.remove_repeated_passages(spark.createDataFrame(rows, schema).repartition(3))
        assert found.columns == ["doc_id", "kept", "n_words", "n_removed"]
        assert counted(found.collect()) == counted(brute(rows))


def test_no_documents(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_any_two_positions_share_a_cover_shift():
    for a in range(passages.PERIOD):
        for b in range(passages.PERIOD):
            assert any(passages.COVER[(a + k) % passages.PERIOD] and passages.COVER[(b + k) % passages.PERIOD] for k in range(passages.PERIOD))
