"""Repairing the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn, or nothing. Turns can be kept, given the other role, deleted or
inserted, each at a price; blank and repeated turns must go, and cut-off ones cost
extra if they stay.

The search is a shortest path with four states, from the last turn to the first. The
differences between the states' costs stay within a few units, so only a few dozen
cost vectors exist apart from a common amount. As in the method of the Four Russians,
a table made once holds what every block of ``BLOCK`` turns does to every such vector, and
conversations are solved block by block. For the trace, each block is expanded from
the vector behind it, which gives the exact rest cost of every step, so ties can be
broken from the front.

Both passes stream a conversation's turns in order through one task, which holds a few
bytes for each turn and never a whole conversation's texts. Its edits are one string
in the result anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLOCK = 4
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state that a user's or assistant's turn leads to: whichever is due.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Kinds of turns: 0 must go; 1 to 4 begin with s, u, a or something else; 5 to 8 are the same, cut off.
KINDS = 9
SPACES = " \t\n\x0b\x0c\r"

Vector = tuple[int, ...]
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def kept_state(kind: int, state: int) -> int | None:
    """The state after keeping a turn of this kind as it is, if that is sound."""
    initial = (kind - 1) % 4 + 1 if kind else 0
    if initial == SYSTEM:
        return SYSTEM if state == NOTHING else None
    return initial if initial == DUE[state] else None


def with_inserts(costs: list[float]) -> list[float]:
    """Costs when turns may also be inserted first; two are enough to reach any state."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return costs


END = tuple(int(c) for c in with_inserts([0, float("inf"), float("inf"), 0]))


def before(kind: int, rest: Vector) -> Vector:
    """Least cost from each state of a turn and all after it, given that of those after it."""
    costs = []
    for state in range(4):
        options = [DELETE + rest[state]]
        if kind:
            extra = CUT_OFF if kind > 4 else 0
            options.append(REROLE + extra + rest[DUE[state]])
            kept = kept_state(kind, state)
            if kept is not None:
                options.append(KEEP + extra + rest[kept])
        costs.append(min(options))
    return tuple(with_inserts(costs))


@cache
def block_tables() -> tuple[list[Vector], list[np.ndarray], list[np.ndarray]]:
    """Every cost vector less its minimum, and for blocks of 0 to ``BLOCK`` turns the next vector and the cost added.

    Tables are indexed by the block's kinds, read as digits, and the vector's number.
    """
    vectors, step = [END], {}
    for vector in vectors:
        for kind in range(KINDS):
            costs = before(kind, vector)
            rest = tuple(c - min(costs) for c in costs)
            if rest not in vectors:
                vectors.append(rest)
            step[kind, vector] = vectors.index(rest), min(costs)
    one = np.array([[step[kind, vector] for vector in vectors] for kind in range(KINDS)])
    after, added = [np.arange(len(vectors))[None]], [np.zeros((1, len(vectors)), int)]
    for _ in range(BLOCK):
        # The first turn of the longer block comes before the shorter block's.
        longer = [(one[kind, after[-1], 0], added[-1] + one[kind, after[-1], 1]) for kind in range(KINDS)]
        after.append(np.concatenate([a for a, _ in longer]))
        added.append(np.concatenate([c for _, c in longer]))
    return vectors, after, added


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones, those first in ASCII order."""
    vectors, after, added = block_tables()
    blocks = [kinds[at : at + BLOCK] for at in range(0, len(kinds), BLOCK)]
    vector, cost, behind = 0, 0, []
    for block in reversed(blocks):
        behind.append(vector)
        code = reduce(lambda n, kind: n * KINDS + kind, block, 0)
        cost += int(added[len(block)][code, vector])
        vector = int(after[len(block)][code, vector])
    state, edits = NOTHING, []
    total = cost + vectors[vector][NOTHING]
    for block, vector in zip(blocks, reversed(behind), strict=True):
        rest = [vectors[vector]]
        for kind in reversed(block):
            rest.append(before(kind, rest[-1]))
        for kind in block:
            here, later = rest.pop(), rest[-1]
            state = trace(kind, state, here, later, edits)
    while state in (SYSTEM, USER):
        state = DUE[state]
        edits.append("I")
    return total, "".join(edits)


def trace(kind: int, state: int, here: Vector, later: Vector, edits: list[str]) -> int:
    """Adds the edits up to and including this turn's to ``edits``; returns the state after it."""
    while True:
        if here[state] == DELETE + later[state]:
            edits.append("D")
            return state
        if here[state] == INSERT + here[DUE[state]]:
            edits.append("I")
            state = DUE[state]
            continue
        kept = kept_state(kind, state)
        if kept is not None and here[state] == KEEP + (CUT_OFF if kind > 4 else 0) + later[kept]:
            edits.append("K")
            return kept
        edits.append("R")
        return DUE[state]


def ordered(turns: DataFrame) -> DataFrame:
    """Whole conversations in each partition, in order of turn (nulls first), role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")


def conversations(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[tuple[object, Iterator[dict]]]:
    """Each conversation's id and rows, read as they come."""
    parts = (batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size))
    return groupby((row for part in parts for row in part.to_pylist()), itemgetter("conv_id"))


def in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(part, schema=schema)


def described(conv_id: object, rows: Iterator[dict]) -> dict:
    """One conversation's faults and cheapest edits."""
    seen, kinds, turns = set(), bytearray(), []
    counts = dict(blank=0, duplicate=0, truncated=0, illegal=0)
    before_it = None
    for row in rows:
        if row["part"] == 0:
            continue
        initial = row["role"][:1]
        counts["illegal"] += before_it is not None and before_it + initial not in ("su", "ua", "au")
        before_it = initial
        # Turns are in order: the first, the last and the number of distinct ones will do.
        if row["turn"] is not None and (not turns or row["turn"] != turns[1]):
            turns = [turns[0] if turns else row["turn"], row["turn"], turns[2] + 1 if turns else 1]
        kind = INITIALS.get(initial, 4)
        for fault, found in (
            ("blank", row["blank"]), ("duplicate", row["digest"] in seen), ("truncated", row["cut_off"])
        ):
            if found:
                counts[fault] += 1
                kind = kind + 4 if fault == "truncated" else 0
                break
        seen.add(row["digest"])
        kinds.append(kind)
    cost, audit = cheapest_edits(bytes(kinds))
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
    return dict(conv_id=conv_id, gaps=gaps, **counts, cost=cost, audit=audit)


def described_turns(turns: DataFrame) -> DataFrame:
    """Turns with what the search needs to know of their texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    end = F.rtrim(text, F.lit(SPACES))
    return turns.select(
        "conv_id",
        F.lit(1).alias("part"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.unhex(F.md5(F.concat(role, F.lit("\0"), text))).alias("digest"),
        (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
        text.alias("text"),
    )


def find_edits(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that make it sound.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. ``ids`` may name conversations (``conv_id``) to report even without a turn.
    Turns are taken in order, those without a number first, equal ones by role and text.
    A null role or text counts as empty, and rows without a ``conv_id`` are one
    conversation. Returns for each conversation:

    * ``gaps``, the turn numbers missing between its first and last;
    * ``blank``, ``duplicate`` and ``truncated`` turns, each counted once in this order;
    * ``illegal``, neighbours whose roles can't follow each other;
    * ``cost`` of the edits and ``audit``, their initials: Keep, Rerole, Delete, Insert.
    """
    marks = (turns if ids is None else ids).select("conv_id").distinct().withColumn("part", F.lit(0))
    rows = described_turns(turns).drop("text").unionByName(marks, allowMissingColumns=True)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {COUNTS}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return ordered(rows).mapInArrow(
        lambda part: in_batches((described(*each) for each in conversations(part)), arrow), schema
    )


def repaired(rows: Iterator[dict], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    state = NOTHING
    for edit in audit:
        row = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and row["role"].startswith("s") else DUE[state]
        yield (row["role"] if edit == "K" else ROLES[state]), row["text"] if row else ""


def with_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Each conversation's edits, followed by its turns."""
    heads = edits.select("conv_id", F.lit(0).alias("part"), F.struct("*").alias("edits"))
    rows = described_turns(turns).drop("blank", "cut_off")
    return ordered(rows.unionByName(heads, allowMissingColumns=True))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def rows(part: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, lines in conversations(part):
            for turn, (role, text) in enumerate(repaired(lines, next(lines)["edits"]["audit"])):
                yield dict(conv_id=conv_id, turn=turn, role=role, text=text)

    return with_edits(turns, edits).mapInArrow(lambda part: in_batches(rows(part), arrow), schema)


def repair_digests(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``edits`` with the SHA-256 of each repaired conversation's ``role:text`` lines, joined by newlines."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {COUNTS}, repaired_sha256 string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def rows(part: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, lines in conversations(part):
            found, digest = next(lines)["edits"], hashlib.sha256()
            for at, (role, text) in enumerate(repaired(lines, found["audit"])):
                digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
            yield dict(found, repaired_sha256=digest.hexdigest())

    return with_edits(turns, edits).mapInArrow(lambda part: in_batches(rows(part), arrow), schema)
