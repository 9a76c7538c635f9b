"""Exact de-duplication with a separate way for very frequent texts.

Texts are compared by the SHA-256 of their white-space-normalised form. A
Misra-Gries pass over the digests finds every text that could hold a large
share of the rows; exact counts verify them. These few winners are broadcast
and resolved where their rows lie, so a text that fills a third of the table
never meets in one task. All other digests are shuffled as usual.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repricer.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"
COUNTERS = 4096


def text_digest(text) -> F.Column:
    """SHA-256 (binary) of the text with each run of white space as one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def frequent_items(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of one partition's digests: at most ``counters`` of them.

    Whole batches are counted at once; when too many counters are held, the
    next largest count is subtracted from all. A digest's counter falls short
    of its true count by at most rows / (counters + 1).
    """
    held: Counter = Counter()
    for batch in batches:
        for item in pc.value_counts(batch.column(0)).to_pylist():
            held[item["values"]] += item["counts"]
        if len(held) > counters:
            cut = sorted(held.values(), reverse=True)[counters]
            held = Counter({d: n - cut for d, n in held.items() if n > cut})
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
        names=["digest", "held"],
    )


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """One row per document, with the copy that stays for its text.

    Returns ``id_col``, ``keep_id`` (smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty.
    Rows without an id are counted in their group but never stay in place of
    one with an id; a group without any id has a null ``keep_id`` and keeps
    its rows. Rows that repeat an id are all reported, each with the same
    decision. Other columns are ignored; an empty table gives an empty result.
    """
    digests = staged(
        docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests"
    )
    rows = digests.count()
    # Counters add up to at most the number of rows, so at most `counters`
    # digests reach this bar: the broadcast side is bounded at any size. Each
    # digest of more than 2 * rows / counters documents is among them.
    candidates = (
        digests.select("digest")
        .mapInArrow(lambda part: frequent_items(part, counters), "digest binary, held long")
        .groupBy("digest")
        .agg(F.sum("held").alias("held"))
        .where(F.col("held") * counters >= rows)
        .select("digest")
    )
    winners = staged(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "digests",
    )
    frequent = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "id", F.min("id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
