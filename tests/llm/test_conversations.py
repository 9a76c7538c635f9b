"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from repricer.llm.conversations import BLOCK, block_tables, cheapest_edits, find_edits, repair_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def by_search(kinds: bytes) -> tuple[int, str]:
    """Uniform-cost search over edit strings; the first sound result popped is the least one."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        nexts = [(5, "I", at, r) for r in "ua"]
        if at < len(kinds):
            kind = kinds[at]
            nexts.append((2, "D", at + 1, ""))
            if kind:
                extra = 5 * (kind > 4)
                nexts.append((extra, "K", at + 1, " suax"[(kind - 1) % 4 + 1]))
                nexts += [(1 + extra, "R", at + 1, r) for r in "ua"]
        for price, edit, then, role in nexts:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, audit + edit, then, roles + role))


@pytest.mark.parametrize("seed", range(8))
def test_edits_equal_an_exhaustive_search(seed):
    pick = random.Random(seed)
    for _ in range(60):
        kinds = bytes(pick.choices(range(9), [2, 1, 6, 6, 1, 1, 2, 2, 1], k=pick.randrange(0, 2 * BLOCK + 2)))
        assert cheapest_edits(kinds) == by_search(kinds), list(kinds)


def test_few_cost_vectors_exist():
    vectors, after, _ = block_tables()
    assert len(vectors) < 100 and after[BLOCK].shape == (9**BLOCK, len(vectors))


def test_long_conversations_take_one_pass():
    assert cheapest_edits(bytes([2, 3]) * 200_000) == (0, "K" * 400_000)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, None, "user", "Where?", "x"), (2, 3, "user", "Where?", "x"), (2, 3, "assistant", "Here", "x"),
        (2, 7, "assistant", "Over there. ", "x"),
        (3, 0, None, None, "x"), (None, 1, "user", "Is it?", "x"), (None, 2, "user", "It is.", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_faults_and_repairs(spark, turns):
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    edits = find_edits(turns, ids)
    rows = {r["conv_id"]: tuple(r)[1:] for r in repair_digests(turns, edits).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert rows[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Hello."))
    # Both turns 3 go: the answer is cut off, and the question, ordered after it by role, is a repeat.
    assert rows[2] == (3, 0, 1, 1, 0, 4, "KDDK", digest("user:Where?", "assistant:Over there. "))
    assert rows[3] == (0, 1, 0, 0, 0, 2, "D", digest())
    assert rows[4] == (0, 0, 0, 0, 0, 0, "", digest())
    assert rows[None] == (0, 0, 0, 0, 1, 1, "KR", digest("user:Is it?", "assistant:It is."))
    texts = [tuple(r) for r in repaired_turns(turns, edits).where("conv_id = 2").orderBy("turn").collect()]
    assert texts == [(2, 0, "user", "Where?"), (2, 1, "assistant", "Over there. ")]


def test_empty_table(turns):
    none = turns.limit(0)
    assert repair_digests(none, find_edits(none)).count() == 0
