"""Span lookups against a comparison with every span."""

from __future__ import annotations

import random

from repricer.llm.spans import Span, Taken


def test_overlaps_equal_a_full_comparison():
    pick = random.Random(5)
    for _ in range(200):
        spans = [Span("x", a, a + pick.randrange(1, 9)) for a in pick.choices(range(60), k=pick.randrange(6))]
        taken = Taken(spans)
        for start in range(60):
            for end in (start + 1, start + 5):
                assert taken.overlaps(start, end) == any(s.start < end and start < s.end for s in spans)
