"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict, deque

import numpy as np
import pyarrow as pa
import pytest

from repricer.llm import phrases
from repricer.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_counting(rows, support, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                for i in range(len(found) - size + 1):
                    counts[lang][tuple(found[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        covered = set()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if 100 * a >= 80 * f[q := p[i : i + size]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    common = [f"{a}{b}" for a in ("Ba", "re", "öl", "x") for b in ("n", "É", "-t", "'s")]
    fixed = ["New York City Hall", "new  york", "Öl und\tGas", "ab cd ef"]
    out = []
    for _ in range(1500):
        parts = []
        for _ in range(pick.randrange(1, 12)):
            parts += [pick.choice(fixed)] if pick.random() < 0.3 else pick.choices(common, k=pick.randrange(1, 6))
            parts.append(pick.choice([" ", ", ", ".\n", " ", "?", "\r"]))
        out.append((pick.choice(["en", "de", "de", None]), " ".join(parts)))
    return out + [("en", None), ("fr", ""), ("fr", "..."), ("en", "a b " * 5000), ("de", "q" * 100_000)]


@pytest.mark.parametrize("shard", [phrases.SHARD, 50_000])
def test_equals_a_plain_count(spark, rows, shard):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for support, top in ((30, 2000), (3, 40)):
        got = sorted(tuple(r) for r in collocations(docs, support=support, top=top, shard=shard).collect())
        assert got == by_counting(rows, support, top)


def test_chunks_end_with_a_piece():
    text = b"one two, three four. five\nsix seven eight!"
    parts = list(phrases.chunks(text, 3))
    assert b"".join(parts) == text and len(parts) == 4
    assert all(part[-1:] in b",.\n!" for part in parts)


def test_mining_a_shard_needs_little_memory():
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randrange(50_000)}" for _ in range(400)) + "." for _ in range(8000)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    deque(phrases.local_phrases(iter([batch]), 30, 1 << 27), maxlen=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 110 << 20


def test_what_is_shuffled_grows_with_the_text_not_with_the_frequent_phrases():
    pick = random.Random(3)
    texts = [" ".join(f"w{pick.randrange(5000)}" for _ in range(100)) + "." for _ in range(500)]
    # With five copies, phrases that occur six times reach a support of 30.
    sizes = []
    for copies in (1, 5):
        batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 500 * copies, "text": texts * copies})
        sizes.append(sum(rows.nbytes for rows in phrases.local_phrases(iter([batch]), 4, 4_000_000)))
    assert sizes[0] < 9 * 4 * 500 * 100 and sizes[1] < 5.1 * sizes[0]


def test_packets_keep_hashes_counts_and_labels():
    hashes = np.array([0, 1, 255, 1 << 40, (1 << 64) - 1], "u8")
    counts, labels = np.array([1, 70_000, 3, 1 << 31, 2]), np.array([0, 255, 7, 1, 2], "u1")
    for got, given in zip(phrases.unpacked(phrases.packed(hashes, counts, labels), 5), (hashes, counts, labels), strict=True):
        assert got.tolist() == given.tolist()


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "hash string, n string, lang string, text string")
    assert collocations(docs).count() == 0
    docs = spark.createDataFrame([("h", "n", "en", "a b.")] * 40, docs.schema)
    assert [tuple(r) for r in collocations(docs).collect()] == [("en", 1, "a b", 40, 40, 40, 80, 1000000)]


def test_phrases_with_just_enough_occurrences_in_short_texts(spark):
    docs = spark.createDataFrame([("en", "a b.")] * 30, "lang string, text string")
    assert [tuple(r) for r in collocations(docs).collect()] == [("en", 1, "a b", 30, 30, 30, 60, 1000000)]
