"""Packing: right ids and checksums, no gaps, no needless cuts, few sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from repricer.llm.packing import BestFit, cut, pack_documents
from repricer.llm.tokenizers import tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids

FILE = tokenizer_file("byte_bpe_50k.json")
SPECIAL = ["a <|endoftext|>", "<|endoftext|><|endoftext|> b  <|endoftext|>  c", "<|endoftext |>"]


def test_pieces_and_places(spark):
    docs = with_odd_ids(documents(spark, ODD_TEXTS + SPECIAL + [f"word{i} " * (i * 7 % 900) for i in range(120)]))
    rows = pack_documents(docs, FILE).collect()
    tokenizer = Tokenizer.from_str(FILE)
    want = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        for k, (start, length) in enumerate(cut(len(ids), 1024)):
            part = np.array(ids[start : start + length], "<u4").tobytes()
            want.append((r["doc_id"], k, start, length, zlib.crc32(part)))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_cut_keeps_short_documents_whole():
    assert cut(1, 8) == [(0, 1)] and cut(8, 8) == [(0, 8)]
    assert cut(9, 8) == [(0, 1), (1, 8)] and cut(16, 8) == [(0, 8), (8, 8)]


def test_best_fit_is_nearly_full():
    random.seed(1)
    sizes = [random.randint(1, 100) for _ in range(20_000)]
    packer = BestFit(100, open_bins=256)
    fill = defaultdict(int)
    for n in sizes:
        found, offset = packer.place(n)
        assert offset == fill[found]
        fill[found] += n
    assert max(fill.values()) <= 100 and packer.n_open <= 256
    assert len(fill) <= 1.02 * sum(sizes) / 100


def test_fullest_bin_closes_first():
    packer = BestFit(10, open_bins=2)
    assert [packer.place(n)[0] for n in (6, 7, 8)] == [0, 1, 2]  # the bin with 7 closes
    assert packer.place(3) == (0, 6)
    assert packer.place(2) == (2, 8)


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), FILE).collect() == []
