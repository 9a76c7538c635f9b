"""Fingerprints of whole texts: one-permutation MinHash in a quarter of a kilobyte.

The hashes of a text's five-word shingles are dealt once into ``BINS`` bins by their
high bits; each bin keeps its smallest. An empty bin borrows from a full one, found by
going through the bins in a random order of its own (optimal densification), so two
texts borrow alike and any text, however short, fills all bins. Only the lowest four
bits of each value are stored, one hexadecimal digit each. Unequal values agree in
these bits once in 16 times, which the estimate allows for.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from repricer.llm.shingles import mix, shingle_sets

BINS = 512
BITS = 4  # one hexadecimal digit
CHANCE = 1 / 2**BITS
# Where a bin's hashes begin among a text's sorted (signed) ones.
EDGES = np.arange(-BINS // 2, BINS // 2) * (2**64 // BINS)
# For each bin, every bin's place in its order of borrowing.
TURNS = mix(np.arange(BINS * BINS, dtype="u8")).reshape(BINS, BINS).argsort(axis=1).argsort(axis=1).astype("u2")


def fingerprint(shingles: np.ndarray) -> str:
    """Fingerprint of a text's sorted distinct shingle hashes; empty without any."""
    if not len(shingles):
        return ""
    starts = np.searchsorted(shingles, EDGES)
    full = starts < np.append(starts[1:], len(shingles))
    low = np.zeros(BINS, "u1")
    low[full] = shingles[starts[full]] & (2**BITS - 1)
    lenders = np.flatnonzero(full)
    low[~full] = low[lenders[TURNS[~full][:, lenders].argmin(axis=1)]]
    return (low[::2] << BITS | low[1::2]).tobytes().hex()


def with_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``df`` with fingerprints in the place of texts.

    ``columns`` maps each text column to its fingerprint's name; the other columns stay.
    Equal texts have equal fingerprints, and so have texts that differ in white space or
    the case of A-Z only. A text with fewer than five words counts as one shingle; one
    without words, or null, has an empty fingerprint.
    """
    kept = [field for field in df.schema.fields if field.name not in columns]
    schema = StructType([*kept, *(StructField(name, StringType()) for name in columns.values())])
    arrow = to_arrow_schema(schema)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [[fingerprint(s) for s in shingle_sets(batch.column(text))] for text in columns]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept), *(pa.array(p, pa.string()) for p in prints)],
                schema=arrow,
            )

    return df.select(*(field.name for field in kept), *columns).mapInArrow(described, schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of common shingles (0 to 1) of two texts, from their fingerprints.

    Texts without words are like each other and unlike all others; null gives null.
    """
    out = (a == b).astype("float64")
    both = (a.str.len() == BINS) & (b.str.len() == BINS)
    digits = [np.frombuffer("".join(side[both]).encode(), "u1").reshape(-1, BINS) for side in (a, b)]
    agreeing = (digits[0] == digits[1]).mean(axis=1)
    out[both] = np.clip((agreeing - CHANCE) / (1 - CHANCE), 0, 1)
    return out.where(a.notna() & b.notna())
