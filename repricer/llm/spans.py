"""Character spans found in texts, and their compact text form."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from typing import NamedTuple


class Span(NamedTuple):
    """A finding: its kind, and where it starts and ends in code points."""

    kind: str
    start: int
    end: int


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def digest(spans: list[Span]) -> str:
    """Lower-case hex SHA-256 of the spans' text form."""
    return hashlib.sha256(joined(spans).encode()).hexdigest()


class Taken:
    """The places that spans cover, for many lookups in a long text."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for start, end in sorted((s.start, s.end) for s in spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end) - 1
        return at >= 0 and start < self.ends[at]
