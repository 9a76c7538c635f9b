"""Fingerprints against the exact share of common shingles."""

from __future__ import annotations

import random

import numpy as np
import pytest

from repricer.llm.fingerprints import BINS, likeness, with_fingerprints


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs():
    pick = random.Random(3)
    rows = []
    for n in (8, 40, 300, 3000):
        for share in range(0, 11):
            words = [f"w{pick.randrange(10**6)}" for _ in range(n)]
            kept = n * share // 10
            rows.append((len(rows), " ".join(words), " ".join(words[:kept] + [f"x{w}" for w in words[kept:]])))
    return rows


def test_likeness_is_near_the_exact_one(spark, pairs):
    df = with_fingerprints(spark.createDataFrame(pairs, "id int, a string, b string"), {"a": "x", "b": "y"})
    got = {r["id"]: r for r in df.select("id", "x", "y", likeness("x", "y").alias("near")).collect()}
    errors = []
    for n, a, b in pairs:
        exact = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        assert len(got[n]["x"]) == BINS
        errors.append(got[n]["near"] - exact)
        assert exact not in (0, 1) or abs(errors[-1]) < 0.08
    # A text of few shingles has few values to compare, so single errors are larger there.
    assert abs(np.mean(errors)) < 0.02 and np.std(errors[22:]) < 0.04


def test_odd_texts(spark):
    rows = [("one two", "One  two"), ("", None), (" \n", "a"), ("x" * 300_000, "x" * 300_000)]
    df = with_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"})
    assert [r[0] for r in df.select(likeness("x", "y")).collect()] == [1, 1, 0, 1]
    assert with_fingerprints(spark.createDataFrame([], "a string, b string"), {"a": "x"}).columns == ["b", "x"]
    empty = with_fingerprints(spark.createDataFrame([], "a string, n int"), {"a": "x"})
    assert empty.count() == 0
