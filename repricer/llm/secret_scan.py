"""Finding credentials in texts, source code and configuration.

Fixed patterns find assigned passwords and keys of known shape. An
assignment-aware lexer then reads source and configuration syntax into pairs
of a name and a literal, follows constants through later assignments, and
scores each literal by how sensitive the names are that it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repricer.llm.spans import Span, Taken, digest, joined

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run of at least 24 digits is the only match its characters can give.
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

NAME = r"[A-Za-z_][\w.\-]*+"
# name = "text", "name": 'text', name := OTHER, export NAME=text, table["name"] = text. A name
# starts where its run of characters does, so that long runs are read once.
ASSIGNMENT = re.compile(
    rf"""(?<![\w.\-])[\d.\-]*+(?P<name>{NAME})["']?\]?[ \t]*+(?:=>|:=|=(?![=~])|:(?!:))[ \t]*+(?=[^\s#;,])""", re.A
)
# The type between a name and its value, as in name: str = "text"
TYPE = re.compile(
    r"[A-Za-z_][\w.]*+(?:\[[^\]\n=:]*+\]++)?(?:[ \t]*+\|[ \t]*+\w++)*+[ \t]*+=(?![=~>])[ \t]*+", re.A
)
# A literal or a name, perhaps in brackets, with + before the next one. Literals may have a prefix, as in b"text".
PART = re.compile(
    rf"""[ \t]*+(?:\(\s*+)*+(?:[bBfFrRuU]{{1,2}}(?=["']))?
    (?: "{{3}}(?P<text>(?s:.*?))"{{3}} | '{{3}}(?P<lines>(?s:.*?))'{{3}}
      | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | (?P<name>{NAME}) )
    [ \t]*+(?P<plus>\+?)""",
    re.A | re.X,
)
LITERALS = ("text", "lines", "double", "single")
# Commas belong to a value without quotes unless a space or another name's value follows.
BARE = re.compile(r"""(?:[^\s"'#;,(){}\[\]]|,(?=[^\s"'#;,(){}\[\]])(?![\w.\-]++[ \t]*+[=:]))++""")

# How much a word in a name says that its value is confidential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.8, "apikey": 1.0, "auth": 0.6, "private": 0.5, "access": 0.4,
    "api": 0.4, "key": 0.5, "signing": 0.4, "session": 0.3, "salt": 0.6, "cookie": 0.4,
}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|changeme|example|your.*|<.*>|\$\{?.*|%.*%)$")
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
THRESHOLD = 0.6


def sensitivity(name: str) -> float:
    """0 to 1: how likely a value under this name is a credential."""
    words = {w.lower() for w in WORD.findall(name)}
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in words))


def strength(literal: str) -> float:
    """0 to 1: how much a literal looks like a generated credential (bits in all, against 40)."""
    if len(literal) < 6 or " " in literal or PLACEHOLDER.match(literal):
        return 0.0
    n = len(literal)
    bits = -sum(c * math.log2(c / n) for c in Counter(literal).values())
    mixed = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]")) >= 2
    return min(1.0, bits / 40) * (1.0 if mixed else 0.5)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int]], list[str]]]:
    """Name, literal parts (start, end) and referenced names of each assignment in the text."""
    resume = 0
    while found := ASSIGNMENT.search(text, resume):
        resume = found.end()
        typed = TYPE.match(text, resume) if ":" in found[0] else None
        start = at = typed.end() if typed else resume
        literals, names = [], []
        while part := PART.match(text, at):
            if part["name"]:
                names.append(part["name"])
            else:
                literals += [part.span(k) for k in LITERALS if part[k] is not None]
            at = part.end()
            if not part["plus"]:
                break
        if not literals and (bare := BARE.match(text, start)):
            literals.append(bare.span())
        # What looks like a type can be a name with a value of its own.
        resume = resume if typed else at
        yield found["name"], literals, names


def named_literals(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants."""
    if "=" not in text and ":" not in text:
        return []
    latest: dict[str, int] = {}  # the last assignment of each name so far
    sources: list[tuple[list[tuple[int, int]], list[int]]] = []
    weights: list[float] = []  # the most sensitive name that each assignment reached
    for name, literals, names in assignments(text):
        sources.append((literals, [latest[n] for n in names if n in latest]))
        weights.append(0.0)
        latest[name] = len(sources) - 1
        weight, reached = sensitivity(name), [latest[name]]
        while reached:
            at = reached.pop()
            if weights[at] < weight:
                weights[at] = weight
                reached += sources[at][1]
    found = {
        at for (literals, _), w in zip(sources, weights, strict=True) if w
        for at in literals if w * strength(text[slice(*at)]) >= THRESHOLD
    }
    return [Span("literal", *at) for at in sorted(found)]


def pattern_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns, by start, then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [Span("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans with the lexer's added where they tell something new."""
    base = pattern_spans(text)
    taken = Taken(base)
    added = [s for s in named_literals(text) if not taken.overlaps(s.start, s.end)]
    return base, sorted(base + added, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(text.as_py() or "") for text in batch.column(1)]
        counts = [Counter(s.kind for s in spans) for _, spans in found]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                *(pa.array([c[k] for c in counts], pa.int64()) for k in KINDS),
                pa.array([digest(base) for base, _ in found], pa.string()),
                pa.array([joined(spans) for _, spans in found], pa.string()),
            ],
            names=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
        )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the credentials found in its whole text.

    Returns ``id_col``, n_assign, n_access, n_hex, base_sha256 (of the fixed
    patterns' spans), spans (all, as kind:start:end) and n_literal. A null
    text counts as empty. Documents are independent: repeated ids, missing
    ids and an empty table need no special case.
    """
    schema = "id long, n_assign long, n_access long, n_hex long, n_literal long, base_sha256 string, spans string"
    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
    return found.select(
        F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal"
    )
