"""Exact copies against grouping the normalised texts in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa

from repricer.llm.exact_copies import exact_copies, frequent_items
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[plain(r["text"])].append(r["doc_id"])
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return Counter(out)


def test_copies_match_brute_force(spark):
    texts = ODD_TEXTS + ["hot text"] * 400 + [f"text  {i % 90}" for i in range(200)] + ["hot\ttext"] * 5
    docs = with_odd_ids(documents(spark, texts).repartition(5))
    for counters in (1, 8, 4096):
        assert Counter(map(tuple, exact_copies(docs, counters=counters).collect())) == expected(docs)


def test_empty_table(spark):
    assert exact_copies(documents(spark, [])).collect() == []


def test_summary_keeps_every_frequent_item():
    items = [b"a", b"b"] * 300 + [str(i).encode() for i in range(300)]
    batches = [pa.RecordBatch.from_arrays([pa.array(items[i : i + 70])], ["digest"]) for i in range(0, 900, 70)]
    (found,) = frequent_items(iter(batches), 5)
    held = dict(zip(found["digest"].to_pylist(), found["held"].to_pylist(), strict=True))
    assert len(held) <= 5
    assert all(300 - 900 / 6 <= held[x] <= 300 for x in (b"a", b"b"))
