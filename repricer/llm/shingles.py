"""Hashed word shingles of whole texts, computed on Arrow buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 18  # bytes of text worked on at once, with some 50 bytes of arrays each
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(max(n, 1), MULTIPLIER))


SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE = mix(np.arange(1, 257, dtype="u8"))
BYTE[ord("A") : ord("Z") + 1] = BYTE[ord("a") : ord("z") + 1]
PLACES = mix(np.arange(1001, 1065, dtype="u8")) | np.uint64(1)


def word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, A-Z like a-z, and the number of words in each document.

    ``data`` holds the documents' UTF-8 bytes, ``edges`` where each starts and ends.
    """
    letter = ~SPACE[data]
    follows = np.concatenate([[False], letter[:-1]])
    follows[edges[:-1][edges[:-1] < len(data)]] = False
    at = np.flatnonzero(letter)
    begins = np.flatnonzero((letter & ~follows)[at])
    if not len(begins):
        return np.empty(0, "u8"), np.zeros(len(edges) - 1, int)
    lengths = np.diff(np.append(begins, len(at)))
    inside = np.arange(len(at)) - np.repeat(begins, lengths)
    words = mix(np.add.reduceat(BYTE[data[at]] * powers(int(lengths.max()))[inside], begins))
    return words, np.diff(np.searchsorted(at[begins], edges))


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes (signed) of each text.

    A text with fewer words than ``width`` has its whole sequence as one
    shingle; one without words, or null, has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        part = data[offsets[row] : offsets[end]]
        words, counts = word_hashes(part, offsets[row : end + 1] - offsets[row])
        full = max(0, len(words) - width + 1)
        shingles = mix(sum((words[j : j + full] * PLACES[j] for j in range(width)), np.zeros(full, "u8")))
        at = 0
        for n in counts.tolist():
            if n >= width:
                yield np.unique(shingles[at : at + n - width + 1].view("i8"))
            else:
                own = (words[at : at + n] * PLACES[:n]).sum(dtype="u8", keepdims=True) + np.uint64(n)
                yield mix(own).view("i8")[: min(n, 1)]
            at += n
        row = end
