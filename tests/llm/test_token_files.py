"""Token files: exact round trip, direct access, ascending order."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from repricer.llm.token_files import Segment, encode_segment, token_index, write_tokens
from repricer.llm.tokenizers import WordEncoder, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids

FILE = tokenizer_file("word_bpe_49k.json")
SPECIAL = ["a <|endoftext|>", "<|startoftext|>B<|endoftext|> c", "<|endoftext |>"]


def tokenizer():
    return Tokenizer.from_str(FILE)


def test_any_token_and_any_range():
    random = np.random.default_rng(3)
    top = 2 ** random.integers(1, 32, 4000)
    ids = (random.random(4000) * top).astype("<u4")
    segment = Segment(encode_segment(1, 2, [None, 5, 6], [ids[:10], ids[10:10], ids[10:]]) + b"\n")
    assert [segment.token(i) for i in range(4000)] == ids.tolist()
    for a, b in random.integers(0, 4001, (200, 2)):
        a, b = min(a, b), max(a, b)
        assert segment.tokens(a, b).tolist() == ids[a:b].tolist()
    assert segment.doc_ids == [None, 5, 6] and segment.document(1).tolist() == []
    assert segment.document(2).tolist() == ids[10:].tolist()


def test_empty_segment():
    assert Segment(encode_segment(0, 0, [], [])).n_tokens == 0


def test_encoder_agrees_with_the_tokenizer():
    encoder, whole = WordEncoder(FILE), tokenizer()
    common = list("abcdefghijklmnopqrstuvwxyz''  .,") * 20
    random = np.random.default_rng(5)
    mixed = ["".join(random.choice([*map(chr, range(256)), *common], 50)) for _ in range(2000)]
    for text in [t or "" for t in ODD_TEXTS] + SPECIAL + mixed:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_files_hold_all_documents_in_order(spark, scratch):
    docs = with_odd_ids(documents(spark, ODD_TEXTS + SPECIAL + [f"word{i} " * (i % 50) for i in range(150)]).repartition(4))
    write_tokens(docs, f"{scratch}/tokens", FILE, segment_tokens=4000)
    assert spark.read.format("binaryFile").load(f"{scratch}/tokens").count() > 3
    whole, want, at = tokenizer(), {}, 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    for r in rows:
        ids = np.array([*whole.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        want[at] = (r["doc_id"], at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    found = token_index(spark, f"{scratch}/tokens").collect()
    assert len(found) == len(rows) and {r["start"]: tuple(r) for r in found} == want


def test_empty_table(spark, scratch):
    write_tokens(documents(spark, []), f"{scratch}/tokens", FILE)
    assert token_index(spark, f"{scratch}/tokens").collect() == []
