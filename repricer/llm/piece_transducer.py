"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer composes three steps: the normaliser (a leading space, spaces
as ``▁``), the vocabulary's pieces, and bytes for characters that no piece
has. Its states remember the last piece. An arc to the next piece weighs
nothing if merging the two pieces' characters by rank gives back just these
two, and is infinitely heavy if not; bytes weigh one. In the tropical
semiring, where weights add up and the least wins, the shortest path is then
the one segmentation that the vocabulary's merges produce.

Pieces never continue past a word's end, so each word is solved once and
remembered.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MAX_WORDS = 1_000_000
CHUNK = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceTransducer:
    """Encodes and decodes with the pieces, scores and byte fallback of a BPE model."""

    def __init__(self, pieces: tuple[tuple[str, float], ...], byte_ids: tuple[int, ...], special: frozenset[int]):
        kept = [i for i in range(len(pieces)) if i not in special and i not in set(byte_ids)]
        self.id_of = {pieces[i][0]: i for i in kept}
        self.score = {pieces[i][0]: pieces[i][1] for i in kept}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.id_of):
            raise ValueError("pieces that continue past a word's end are not supported")
        self.longest = max(map(len, self.id_of))
        sizes = defaultdict(lambda: {1, 2, 3})
        for p in self.id_of:
            sizes[p[:4]].add(len(p))
        self.sizes = {start: tuple(sorted(found, reverse=True)) for start, found in sizes.items()}
        self.byte_ids = byte_ids
        text = {i: p.replace(SPACE, " ").encode() for p, i in self.id_of.items()}
        text |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.bytes_of = [text.get(i, b"") for i in range(len(pieces))]
        self.joins: dict[tuple[str, str], bool] = {}
        self.ids_of_word: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merges characters, the best-ranked pair first, the leftmost among equals."""
        parts = list(text)
        while True:
            ranked = [(-self.score[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not ranked:
                return parts
            k = min(ranked)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def passes(self, last: str, piece: str) -> bool:
        """Whether the arc from the state ``last`` (empty at a start) to ``piece`` has a finite weight."""
        found = self.joins.get((last, piece))
        if found is None:
            if len(self.joins) > 2 * MAX_WORDS:
                self.joins.clear()
            found = self.joins[last, piece] = self.merged(last + piece) == ([last, piece] if last else [piece])
        return found

    def shortest_path(self, word: str) -> list[int]:
        """Ids along the shortest path through one word.

        Only one last piece has a finite weight at each place. So the search goes
        ahead by the longest piece that fits, and a place that it had to leave
        once is never entered again.
        """
        id_of, joins = self.id_of, self.joins
        path, left = [""], set()
        at, most, end = 0, self.longest, len(word)
        while at < end:
            last = path[-1]
            for size in self.sizes.get(word[at : at + 4], (3, 2, 1)):
                piece = word[at : at + size]
                if piece in id_of and size <= most and at + size <= end and at + size not in left:
                    found = joins.get((last, piece))
                    if found or found is None and self.passes(last, piece):
                        path.append(piece)
                        at, most = at + size, self.longest
                        break
            else:
                if word[at] not in id_of and at + 1 not in left:  # bytes; nothing merges across them
                    path.append("")
                    at, most = at + 1, self.longest
                else:
                    left.add(at)
                    most = (len(path.pop()) or 1) - 1
                    at -= most + 1
        ids: list[int] = []
        at = 0
        for piece in path[1:]:
            ids += [id_of[piece]] if piece else [self.byte_ids[b] for b in word[at].encode()]
            at += len(piece) or 1
        return ids

    def _word(self, word: str) -> bytes:
        found = self.ids_of_word.get(word)
        if found is None:
            if len(self.ids_of_word) >= MAX_WORDS:
                self.ids_of_word.clear()
            found = self.ids_of_word[word] = array("i", self.shortest_path(word)).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; none for an empty one."""
        if not text:
            return np.empty(0, "i4")
        words = CHUNK.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self._word, words)), "i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids, without the leading space that encoding added."""
        table = self.bytes_of
        return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def model_pieces(path: str) -> tuple:
    """Pieces with scores, the ids of the 256 bytes, and the special ids of a SentencePiece file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    every = range(model.get_piece_size())
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in every)
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    return pieces, byte_ids, frozenset(i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))


@lru_cache(maxsize=1)
def _transducer(pieces: tuple) -> PieceTransducer:
    return PieceTransducer(*pieces)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its piece ids, decoded again as a check.

    ``model`` is the path of a SentencePiece BPE model file with byte fallback
    and no character normalisation. Returns ``id_col``, ``n_pieces``, ``ids``
    and ``exact`` (the decoded ids give the text). A null text counts as
    empty and has no ids. Repeated and missing ids keep their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model_pieces(model))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [transducer.encode(t) for t in texts]
                exact = [transducer.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, texts, strict=True)]
                ends = np.cumsum([0, *map(len, ids)])
                flat = np.concatenate([*ids, np.empty(0, "i4")])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())),
                        pa.array(exact, pa.bool_()),
                    ],
                    names=["id", "n_pieces", "ids", "exact"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encoded, "id long, n_pieces long, ids array<int>, exact boolean").withColumnRenamed("id", id_col)
