"""A binary file format for token ids with direct access to any token.

Ids are split into 8-bit chunks. The first level holds the low chunk of every
id and one bit per id that tells whether more chunks follow; the next level
holds the next chunk of just those ids, and so on. A directory of bit counts
leads from an id's place in one level to its place in the next, so any token
is read with a few lookups and no block is decoded.

A file is one segment of consecutive documents:

    header    magic "DACS", then little-endian: part u32, number u32,
              documents u64, without id u64, tokens u64, levels u32
    ids       i64 for each document (0 where it has none; these come first)
    ends      u64 for each document: tokens up to its end in this segment
    level     entries u64, chunks u8[entries], more u8[ceil(entries / 8)],
              counts u32[ceil(entries / 512)]: set bits before each 512 entries

Parts and segment numbers give the order of the files. Spark's own writer
publishes them, so a repeated task leaves no partial file; it ends each file
with one line feed, which readers ignore.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repricer.llm.staging import staged
from repricer.llm.tokenizers import crc32, word_encoder

MAGIC = b"DACS"
HEADER = struct.Struct("<4sIIQQQI")
COUNTED = 512
SEGMENT_TOKENS = 1 << 22


def encode_level(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """One level's bytes, and the rest of the ids that go on to the next."""
    rest = ids >> 8
    more = rest > 0
    bits = np.packbits(more, bitorder="little")
    edges = np.arange(0, len(ids), COUNTED)
    counts = np.concatenate([[0], np.cumsum(np.add.reduceat(more, edges, dtype="u4"))[:-1]]) if len(ids) else []
    chunks = (ids & 0xFF).astype("u1")
    body = struct.pack("<Q", len(ids)) + chunks.tobytes() + bits.tobytes() + np.asarray(counts, "<u4").tobytes()
    return body, rest[more]


def encode_segment(part: int, number: int, doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    """The file content for these documents, those without an id first."""
    ends = np.cumsum([len(t) for t in tokens], dtype="<u8")
    ids = np.concatenate([*tokens, np.empty(0, "<u4")]).astype("<u4")
    total, levels = len(ids), []
    while len(ids) or not levels:
        level, ids = encode_level(ids)
        levels.append(level)
    missing = sum(d is None for d in doc_ids)
    head = HEADER.pack(MAGIC, part, number, len(doc_ids), missing, total, len(levels))
    return b"".join([head, np.array([d or 0 for d in doc_ids], "<i8").tobytes(), ends.tobytes(), *levels])


class Segment:
    """Reads tokens and documents from one file's content."""

    def __init__(self, content: bytes):
        magic, self.part, self.number, n, missing, self.n_tokens, n_levels = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEADER.size
        ids = np.frombuffer(content, "<i8", n, at).tolist()
        self.doc_ids = [None] * missing + ids[missing:]
        self.ends = np.frombuffer(content, "<u8", n, at + 8 * n).astype("i8")
        at += 16 * n
        self.levels = []
        for _ in range(n_levels):
            (size,) = struct.unpack_from("<Q", content, at)
            chunks = np.frombuffer(content, "u1", size, at + 8)
            at += 8 + size
            more = np.frombuffer(content, "u1", -(-size // 8), at)
            at += len(more)
            counts = np.frombuffer(content, "<u4", -(-size // COUNTED), at)
            at += 4 * len(counts)
            self.levels.append((chunks, more, counts))

    @staticmethod
    def _rank(more: np.ndarray, counts: np.ndarray, i: int) -> int:
        """Set bits before entry i: the directory's count, then at most 512 bits."""
        block = i // COUNTED
        before = more[block * COUNTED // 8 : i // 8]
        rest = int(more[i // 8]) & ((1 << i % 8) - 1)
        return int(counts[block]) + int(np.bitwise_count(before).sum()) + rest.bit_count()

    def token(self, i: int) -> int:
        """Token i of the segment, by direct access."""
        value = shift = 0
        for chunks, more, counts in self.levels:
            value |= int(chunks[i]) << shift
            if not more[i // 8] >> (i % 8) & 1:
                break
            i, shift = self._rank(more, counts, i), shift + 8
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Tokens start to end (exclusive), level by level."""
        values = np.zeros(end - start, "<u4")
        where = np.arange(end - start)
        for depth, (chunks, more, counts) in enumerate(self.levels):
            if start == end:
                break
            values[where] |= chunks[start:end].astype("<u4") << (8 * depth)
            first = start // 8 * 8
            bits = np.unpackbits(more[first // 8 : -(-end // 8)], bitorder="little")[start - first : end - first]
            where = where[bits.astype(bool)]
            start = self._rank(more, counts, start)
            end = start + len(where)
        return values

    def document(self, k: int) -> np.ndarray:
        """Token ids of the segment's document k."""
        return self.tokens(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


def segments(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, segment_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Encodes sorted documents and yields one file content per segment."""
    encoder, part, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
    ids: list[int | None] = []
    tokens: list[np.ndarray] = []
    held = 0
    end = np.array([end_id], "<u4")

    def full() -> pa.RecordBatch:
        content = encode_segment(part, number, ids, tokens)
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            found = encoder.encode(text.as_py() or "")
            if ids and held + len(found) >= segment_tokens:
                yield full()
                ids, tokens, held, number = [], [], 0, number + 1
            ids.append(doc_id.as_py())
            tokens.append(np.concatenate([found, end]))
            held += len(found) + 1
    if ids:
        yield full()


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Writes all documents' token ids to the new folder ``path``, in ascending id order.

    ``tokenizer`` is the content of a tokenizer file whose tokenizer drops
    white space. Each document is its ids and ``end_id``. A null text counts
    as empty; documents without an id come first; repeated ids stay next to
    each other. An empty table leaves a folder without segments.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(lambda part: segments(part, shared.value, end_id, segment_tokens), "content binary")
        .select(F.col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of each file: place, size and checksum of its tokens."""
    for batch in batches:
        for content in batch.column(0):
            if len(content.as_py()) <= 1:
                continue
            segment = Segment(content.as_py())
            n = len(segment.doc_ids)
            ids = segment.tokens(0, segment.n_tokens)
            ends = segment.ends.tolist()
            starts = [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment.part] * n, pa.int32()),
                    pa.array([segment.number] * n, pa.int32()),
                    pa.array(segment.doc_ids, pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array([b - a for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    pa.array([crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                ],
                names=["part", "number", "id", "start", "n_tokens", "ids_crc32"],
            )


def token_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Where each document's tokens lie in the whole store, read back from its files.

    Returns ``id_col``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32``.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    rows = staged(
        files.mapInArrow(
            read_documents, "part int, number int, id long, start long, n_tokens long, ids_crc32 long"
        ),
        "token-indexes",
    )
    # One row per file: a few for each terabyte's worth of documents' index.
    in_order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = staged(
        rows.groupBy("part", "number")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", "number", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before")),
        "token-indexes",
    )
    return rows.join(before, ["part", "number"]).select(
        F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
