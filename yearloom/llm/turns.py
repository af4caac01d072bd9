"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn, so the initials of its roles spell ``(s?(ua)+)?``. The cheapest edits that make a
conversation sound are found by aligning its turns with each target of that form, length by
length (Wagner and Fischer's table). The best cost so far bounds the next length: cells that
can't stay under it are left out (Ukkonen's band), and lengths that can't are not tried.
Among equally cheap alignments the traced-back edits are compared as text.

Turns are sorted over all tasks and aligned in blocks of at most ``BLOCK`` turns, once for
each role that may stand before a block, so a very long conversation is many tasks' work.
What joins the blocks sees about 30 bytes for each turn and no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 32
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
#: The role that must follow each one; at the start, a kept system turn may stand before it.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 40

_STEPS = "array<struct<edit: string, role: string, said: binary>>"
_REPAIRS = f"gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, steps {_STEPS}"
_WAYS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))


def _edits(initial: str, fault: str, wanted: str) -> Iterator[tuple[str, int, int, int]]:
    """Edits of one turn when ``wanted`` comes next in the target: initial, cost, steps in turns and target."""
    yield "D", DELETE, 1, 0
    if wanted in ROLES:
        yield "I", INSERT, 0, 1
    if fault not in "bd" and wanted:
        cut_off = CUT_OFF if fault == "t" else 0
        if wanted == initial:
            yield "K", cut_off, 1, 1
        elif wanted in ROLES:
            yield "R", REROLE + cut_off, 1, 1


def _to_target(initials: str, faults: str, target: str, most: int) -> tuple[int, str] | None:
    """Least cost up to ``most`` and first audit in ASCII order that turn all turns into the target.

    Nothing is inserted after the last turn; what joins blocks does that at the end.
    """
    n, m = len(initials), len(target)
    left = [[NEVER] * (m + 2) for _ in range(n + 1)]
    left[n][m] = 0

    def least(gap: int) -> int:
        return gap * DELETE if gap > 0 else -gap * INSERT

    for i in range(n - 1, -1, -1):
        for j in range(m, -1, -1):
            if least(i - j) + least((n - i) - (m - j)) <= most:
                left[i][j] = min(cost + left[i + a][j + b] for _, cost, a, b in _edits(initials[i], faults[i], target[j : j + 1]))
    if left[0][0] > most:
        return None
    i, j, audit = 0, 0, []
    while i < n:
        edit, _, a, b = next(x for x in _edits(initials[i], faults[i], target[j : j + 1]) if x[1] + left[i + x[2]][j + x[3]] == left[i][j])
        audit.append(edit)
        i, j = i + a, j + b
    return left[0][0], "".join(audit)


def _targets(before: str, length: int) -> Iterator[str]:
    """What may follow ``before``, with so many turns."""
    target, last = "", before
    for _ in range(length):
        last = NEXT[last]
        target += last
    yield target
    if not before and length:
        yield ("s" + "ua" * length)[:length]


@lru_cache(1 << 16)
def aligned(initials: str, faults: str, before: str) -> dict[str, tuple[int, str]]:
    """Cheapest edits of some turns for each role that may stand last after them.

    ``faults`` has a letter for each turn: ``b`` blank, ``d`` duplicate, ``t`` truncated, else a dot.
    """
    best: dict[str, tuple[int, str]] = {}
    stay = sum(fault not in "bd" for fault in faults)
    forced = DELETE * (len(faults) - stay)
    for lengths in (range(stay, -1, -1), range(stay + 1, 2 * len(faults) + 2)):
        for length in lengths:
            floor = forced + (DELETE * (stay - length) if length < stay else INSERT * (length - stay))
            known = [best[x][0] for x in ("", "s", "u", "a") if x in best]
            if len(known) >= (2 if before else 4) and floor > max(known):
                break
            for target in _targets(before, length):
                after = target[-1:] or before
                found = _to_target(initials, faults, target, best[after][0] if after in best else NEVER - 1)
                if found and (after not in best or found < best[after]):
                    best[after] = found
    return best


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into blocks and align each of them."""
    part, number, own, last = TaskContext.get().partitionId(), 0, [], None
    first_conversation = True

    def block() -> dict:
        initials, faults = "".join(x[2] for x in own), "".join(x[3] for x in own)
        # only at a task's start or after another block can anything stand before these turns
        befores = ("", "s", "u", "a") if first_conversation or continued else ("",)
        ways = [{"before": x, "after": y, "cost": c, "audit": a} for x in befores for y, (c, a) in aligned(initials, faults, x).items()]
        turns = [x[1] for x in own if x[1] is not None]
        return {
            "conv_id": own[0][0], "part": part, "number": number, "initials": initials, "faults": faults,
            "said": [x[4] for x in own], "first_turn": min(turns, default=None), "last_turn": max(turns, default=None),
            "turns": len(set(turns)), "ways": ways,
        }

    continued = False
    for batch in batches:
        kinds = {"conv_id": batch.schema.field("conv_id").type, "part": pa.int64(), "number": pa.int64(), "initials": pa.string(), "faults": pa.string()}
        kinds |= {"said": pa.list_(pa.binary()), "first_turn": pa.int64(), "last_turn": pa.int64(), "turns": pa.int64(), "ways": _WAYS}
        schema = pa.schema(list(kinds.items()))
        done = []
        for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "initial", "fault", "said")), strict=True):
            conversation, turn, initial, fault, said = row
            same = last is not None and last[0] == conversation
            if own and (not same or len(own) == BLOCK):
                done.append(block())
                number, own, continued = number + 1, [], same
            if last is not None and not same:
                first_conversation = False
            if same and fault != "b" and last[1] == turn and last[4] == said:
                fault = "d"
            own.append((conversation, turn, initial, fault, said))
            last = row
        yield pa.RecordBatch.from_pylist(done, schema)
    if own:
        yield pa.RecordBatch.from_pylist([block()], schema)


def _steps(initials: str, audit: str, said: list[bytes]) -> list[dict]:
    """The turns that an audit leaves or adds: a new role if it changes, and which turn they were."""
    at, last, out = 0, "", []
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        last = initials[at] if edit == "K" else NEXT[last]
        out.append({"edit": edit, "role": None if edit == "K" else ROLES[last], "said": None if edit == "I" else said[at]})
        at += edit != "I"
    return out


def _repair(blocks: list[dict]) -> dict:
    """Join the blocks of one conversation."""
    states = {"": (0, "")}
    initials, faults = "".join(x["initials"] for x in blocks), "".join(x["faults"] for x in blocks)
    turns, last_turn = 0, None
    for block in blocks:
        after: dict[str, tuple[int, str]] = {}
        for way in block["ways"]:
            if way["before"] in states:
                cost, audit = states[way["before"]]
                found = cost + way["cost"], audit + way["audit"]
                after[way["after"]] = min(found, after.get(way["after"], found))
        states = after
        if block["turns"]:
            turns += block["turns"] - (block["first_turn"] == last_turn)
            last_turn = block["last_turn"]
    ends = {"": "", "a": "", "u": "I", "s": "II"}
    cost, audit = min((cost + INSERT * len(ends[x]), audit + ends[x]) for x, (cost, audit) in states.items())
    first_turn = next((x["first_turn"] for x in blocks if x["turns"]), None)
    said = [x for block in blocks for x in block["said"]]
    pairs = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
    return {
        "conv_id": blocks[0]["conv_id"], "gaps": last_turn - first_turn + 1 - turns if turns else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"), "illegal": pairs,
        "cost": cost, "audit": audit, "steps": _steps(initials, audit, said),
    }


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("said", pa.binary())]))
    counts = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    own: list[dict] = []
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *counts, ("audit", pa.string()), ("steps", steps)])
        done = []
        for block in batch.to_pylist():
            if own and own[0]["conv_id"] != block["conv_id"]:
                done.append(_repair(own))
                own = []
            own.append(block)
        yield pa.RecordBatch.from_pylist(done, schema)
    if own:
        yield pa.RecordBatch.from_pylist([_repair(own)], schema)


def _said(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("said")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Returns one row for
    each ``conv_id``, null being one of them, with ``gaps`` (turn numbers missing between the
    first and the last), the numbers of ``blank``, ``duplicate`` (role and text stood earlier) and
    ``truncated`` turns (no closing mark at the end), each turn counting for the first of these
    that holds, ``illegal`` neighbours, the ``cost`` and ``audit`` of the edits (K keep, R change the
    role, D delete, I insert an empty turn) and ``steps``, the turns after them.

    Turns are read in order of ``turn``, nulls first; ties by role and text. A null role or text
    is empty. A very long text is read whole, by Spark alone. A very long conversation is
    aligned in many tasks; its audit is one cell, so one task joins it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    initial = F.substring(role, 1, 1)
    light = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.substring(text, 1, 40).alias("opening"),
        _said(role, text),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "b").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise(".").alias("fault"),
    )
    place = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = light.groupBy(F.col("conv_id").alias("in_conv"), F.col("said").alias("again")).agg(F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1")
    found = light.join(repeated, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("again")), "left")
    # copies with the same turn number are neighbours, and told apart when turns are read in order
    later = F.col("first").isNotNull() & ~place.eqNullSafe(F.col("first"))
    found = found.withColumn("fault", F.when(later & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    order = ["conv_id", "turn", "role", "opening", "said"]
    ordered = found.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "initial", "fault", "said")
    kind = turns.schema["conv_id"].dataType.simpleString()
    ways = "array<struct<before: string, after: string, cost: long, audit: string>>"
    schema = f"conv_id {kind}, part long, number long, initials string, faults string, said array<binary>, first_turn long, last_turn long, turns long, ways {ways}"
    blocks = ordered.mapInArrow(_blocks, schema).repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return blocks.mapInArrow(_conversations, f"conv_id {kind}, {_REPAIRS}")


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out further copies of the turn at a position."""
    last = None
    for batch in batches:
        keep = []
        for place in zip(batch.column("conv_id").to_pylist(), batch.column("position").to_pylist(), strict=True):
            keep.append(place != last)
            last = place
        yield batch.filter(pa.array(keep, pa.bool_()))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`conversation_repairs`.

    Returns ``conv_id, position`` (from 0), ``edit, role, text``. Each conversation is whole in one
    partition and in order there.
    """
    steps = repairs.select("conv_id", F.posexplode("steps").alias("position", "step")).select("conv_id", "position", "step.*")
    steps = steps.withColumnRenamed("role", "new_role")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = turns.select(F.col("conv_id").alias("in_conv"), role.alias("role"), text.alias("text"), _said(role, text).alias("was"))
    kept = texts.join(steps.where("said is not null"), F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("was")))
    kept = kept.select("conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    added = steps.where("said is null").select("conv_id", "position", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    every = kept.unionByName(added).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return every.mapInArrow(_first_of_each, every.schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, last = None, None
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("sha256", pa.string())])
        done = []
        for conversation, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")), strict=True):
            if digest and conversation == last:
                digest.update(b"\n")
            else:
                if digest:
                    done.append({"conv_id": last, "sha256": digest.hexdigest()})
                digest, last = hashlib.sha256(), conversation
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv_id": last, "sha256": digest.hexdigest()}], schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Digest of each conversation of :func:`repaired_turns`, as lines of role, colon and text.

    Turns pass one by one, so a conversation of any length takes no more memory than its longest text.
    """
    return repaired.mapInArrow(_digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
