"""Repaired conversations against a search through all edits."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.made_up import WORD, counted
from yearloom.llm import turns as T

ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Grow all edits turn by turn; for each role that may stand last, keep the best one."""
    states = {"": (0, "", ())}
    for role, text, fault in [*rows, (None, None, None)]:
        # at most two insertions can be of use in one place
        for _ in range(2):
            for last, (cost, audit, out) in list(states.items()):
                new = "a" if last == "u" else "u"
                found = (cost + 5, audit + "I", (*out, (ROLES[new], "")))
                states[new] = min(found, states.get(new, found))
        if role is None:
            return min(states[x] for x in ("", "a") if x in states)
        after = {}
        for last, (cost, audit, out) in states.items():
            ways = [(last, (cost + 2, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                extra, new = cost + 5 * (fault == "truncated"), "a" if last == "u" else "u"
                if role[:1] == new or (role[:1] == "s" and not last):
                    ways.append((role[:1], (extra, audit + "K", (*out, (role, text)))))
                if role[:1] != new:
                    ways.append((new, (extra + 1, audit + "R", (*out, (ROLES[new], text)))))
            for last_role, found in ways:
                after[last_role] = min(found, after.get(last_role, found))
        states = after


def brute(rows):
    conversations = defaultdict(list)
    for conversation, turn, role, text in rows:
        conversations[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    out = []
    for conversation, own in conversations.items():
        own.sort()
        seen, marked = set(), []
        for _, _, role, text in own:
            spoken = "".join(WORD.findall(text))
            fault = "blank" if not spoken else "duplicate" if (role, text) in seen else "truncated" if spoken[-1] not in ".!?" else ""
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = {x[1] for x in own if x[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:], strict=False)]
        cost, audit, kept = cheapest(marked)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest() if kept else None
        faults = [sum(x[2] == name for x in marked) for name in ("blank", "duplicate", "truncated")]
        out.append((conversation, gaps, *faults, sum(x not in ("su", "ua", "au") for x in pairs), cost, audit, digest))
    return out


def made_up_turns(conversations, most, seed):
    """Chat turns invented for the test, with every kind of fault."""
    rng = random.Random(seed)
    rows = []
    for conversation in range(conversations):
        for turn in range(rng.randint(1, most)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", None, "tool", "", "umpire"])
            text = rng.choice([f"word {rng.random()}."] * 6 + ["Yes.", "no end", "cut off \n", " \t", "", None, "Sure! \n"])
            rows += [(conversation if conversation else None, rng.choice([turn] * 8 + [None, turn + 3]), role, text)] * rng.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize(("conversations", "most"), [(150, 9), (4, 150)])
def test_conversations_are_repaired_at_least_cost(spark, conversations, most):
    rows = made_up_turns(conversations, most, most)
    turns = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn long, role string, text string, said string").repartition(4)
    repairs = T.conversation_repairs(turns)
    digests = {row.conv_id: row.sha256 for row in T.conversation_digests(T.repaired_turns(turns, repairs)).collect()}
    found = [(*tuple(row)[:-1], digests.get(row.conv_id)) for row in repairs.collect()]
    assert counted(found) == counted(brute(rows))
    roles = defaultdict(str)
    for row in T.repaired_turns(turns, repairs).orderBy("position").collect():
        roles[row.conv_id] += row.role[0]
    assert all(re.fullmatch("s?(ua)+", x) for x in roles.values())


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = T.conversation_repairs(turns)
    assert repairs.count() == 0 and T.conversation_digests(T.repaired_turns(turns, repairs)).count() == 0
