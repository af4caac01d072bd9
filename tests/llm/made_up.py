"""Small made-up tables with odd rows, and plain Python versions of what operators compute."""

from __future__ import annotations

import random
import re
from collections import Counter

SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, n_lines string, score string"


def prose(seed: int, words: int) -> str:
    """Invented words, so that no two seeds share more than a few."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulmnrstbdk") for _ in range(rng.randint(3, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null and empty texts, copies, near copies, repeated rows, null ids, shared lines and a very long text."""
    base, passage = prose(1, 80), prose(2, 60)
    words = base.split()
    texts = [None, "", " \n\t ", "one", "ONE", "a b c", "é" * 150, base, base, base.upper(), " ".join([*words[:70], "changed", *words[71:]])]
    texts += [f"{prose(i, 40)}\n  Shared LINE of {'Many' if i % 2 else 'many'} \n{prose(i + 50, 30)}" for i in range(10, 24)]
    texts += [f"{prose(30, 5)} {passage} {prose(31, 9)}", f"{prose(32, 33)} {passage}", "again and again " * 60, prose(40, 30_000), "x\n\nx\n", "<|endoftext|> 1 2"]
    rows = [(i, text, "aa" if i % 2 else None, "extra", "column") for i, text in enumerate(texts)]
    return [*rows, rows[7], (None, texts[-3], None, None, None), (None, None, None, None, None)]


def counted(rows: list) -> Counter:
    return Counter(tuple(row) for row in rows)
