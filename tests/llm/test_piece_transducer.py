"""The transducer's ids against the SentencePiece library, and decoding."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from repricer.llm.piece_transducer import PieceTransducer, encode_pieces, model_pieces
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
library = SentencePieceProcessor(model_file=MODEL)
transducer = PieceTransducer(*model_pieces(MODEL))

PARTS = ["the", "ing", "tion", "er", "on", " ", " ", "  ", "\n", "é", "ö", "ß", "中", "😀", "\t", "A", "S", "ea", "q", "1", ".", "%"]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PARTS), max_size=40).map("".join), st.text(max_size=40)))
def test_same_ids_as_the_library(text):
    text = text.replace("\x00", "")
    ids = transducer.encode(text)
    assert ids.tolist() == library.encode(text)
    assert transducer.decode(ids) == text.replace("▁", " ")


def test_long_runs():
    for text in ("x" * 5000, " " * 501 + "end", "ab " * 5000):
        assert transducer.encode(text).tolist() == library.encode(text)


def test_new_words_take_few_lookups():
    class Counted(dict):
        lookups = 0

        def __contains__(self, piece):
            Counted.lookups += 1
            return super().__contains__(piece)

    fresh = PieceTransducer(*model_pieces(MODEL))
    fresh.id_of = Counted(fresh.id_of)
    # Words made up for the test, which no piece holds whole.
    words = [f"{a}{b}{c}" for a in ("thering", "ouatation", "ellement") for b in ("edly", "ines", "ofant") for c in ("shan", "erst")]
    assert [fresh.shortest_path("▁" + w) for w in words] == [library.encode(w) for w in words]
    assert Counted.lookups < 3 * sum(map(len, words))


def test_documents(spark):
    docs = with_odd_ids(documents(spark, ODD_TEXTS))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = encode_pieces(docs, MODEL).collect()
    assert len(rows) == docs.count() and all(r["exact"] and r["n_pieces"] == len(r["ids"]) for r in rows)
    assert all(r["ids"] == library.encode(texts[r["doc_id"]]) for r in rows if "\x00" not in texts[r["doc_id"]])
    assert encode_pieces(documents(spark, []), MODEL).collect() == []
