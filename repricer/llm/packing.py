"""Packing tokenised documents into fixed-length training sequences.

Documents are encoded where they lie; only piece lengths are shuffled. Each
partition packs its pieces online by best fit: a fixed number of sequences is
open, held in a bitset keyed by free space, and when one more must open the
fullest closes. Memory per task does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repricer.llm.tokenizers import byte_level_encoder, crc32

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"
OPEN_SEQUENCES = 2048


class BestFit:
    """Online best fit over at most ``open_bins`` open bins of one capacity.

    Bit f of ``spaces`` is set while some open bin has f free places, so the
    tightest bin for an item and the fullest bin are each the lowest set bit
    of the bitset, shifted or not.
    """

    def __init__(self, capacity: int, open_bins: int = OPEN_SEQUENCES):
        self.capacity, self.open_bins = capacity, open_bins
        self.spaces = 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = self.n_bins = 0

    def _take(self, free: int) -> int:
        found = self.bins[free].pop()
        if not self.bins[free]:
            self.spaces ^= 1 << free
        self.n_open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes an item of this length, and the item's offset in it."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            found = self._take(free)
        else:
            free, found = self.capacity, self.n_bins
            self.n_bins += 1
        left = free - length
        if left:
            if self.n_open == self.open_bins:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.bins[left].append(found)
            self.spaces |= 1 << left
            self.n_open += 1
        return found, self.capacity - free


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but perhaps the first."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n, capacity))]


def document_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pieces of each document, with the checksum of each piece's token ids."""
    encoder = byte_level_encoder(tokenizer)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
            for k, (start, length) in enumerate(cut(len(ids), capacity)):
                rows.append((doc_id, k, start, length, crc32(ids[start : start + length])))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["id", "piece", "start", "length", "ids_crc32"],
        )


def place_pieces(batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int) -> Iterator[pa.RecordBatch]:
    """Each piece with its sequence and offset, decided as it arrives."""
    packer = BestFit(capacity, open_bins)
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        placed = [packer.place(n) for n in batch.column("length").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns,
                pa.array([first + s for s, _ in placed], pa.int64()),
                pa.array([o for _, o in placed], pa.int64()),
            ],
            names=[*batch.schema.names, "sequence_id", "offset"],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    capacity: int = 1024,
    open_bins: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Every document's pieces placed into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file. Each
    document is its token ids and ``end_id``; one that fits a sequence is
    never cut. Returns ``id_col``, piece, start, length, ids_crc32,
    sequence_id and offset. A null or empty text is a document of just
    ``end_id``; rows that repeat an id, or have none, are each packed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    pieces = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda part: document_pieces(part, shared.value, end_id, capacity), PIECES
    )
    # A random but repeatable order mixes long and short pieces, which best fit
    # needs, and gives a repeated task the same sequences.
    mixed = F.xxhash64("id", "piece", "ids_crc32")
    return (
        pieces.repartition(mixed)
        .sortWithinPartitions(mixed, "id", "piece", "ids_crc32")
        .mapInArrow(lambda part: place_pieces(part, capacity, open_bins), PLACED)
        .withColumnRenamed("id", id_col)
    )
