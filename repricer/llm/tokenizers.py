"""Loading public tokenizer files and encoding texts inside Spark tasks.

A tokenizer file is read on the driver and broadcast as text (a few MB,
whatever the data), so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex

BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# What stands between runs of letters, apart from spaces: English endings, digits, punctuation, other white space.
BETWEEN_WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\t-\r\x20\x85\xa0\p{L}\p{N}]+|[\t-\r\x85\xa0]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def crc32(ids: np.ndarray) -> int:
    """Checksum of token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())


def _byte_of_character() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(b): b for b in printable}
    for i, b in enumerate(b for b in range(256) if b not in set(printable)):
        table[chr(256 + i)] = b
    return table


@lru_cache(maxsize=2)
def byte_level_encoder(content: str):
    """A fast encoder for a byte-level BPE file whose ids follow its merge order.

    ``encode(text, allowed_special="all")`` reads the strings of special tokens
    as those tokens, as the tokenizer itself does.
    """
    import tiktoken

    spec = json.loads(content)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = _byte_of_character()
    ranks = {
        bytes(to_byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special
    }
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class WordEncoder:
    """Encodes with a lower-casing BPE tokenizer that drops white space and marks where words end.

    A space after each word, digit and run of punctuation stands for the end
    mark, so that tiktoken can merge by the same ranks, several times faster.
    Its ids are the tokenizer's own as long as ids follow the merge order.
    Texts with characters beyond Latin-1, whose case and composition have
    rules of their own, go through the tokenizer itself, and so do texts that
    hold the string of a special token.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        spec = json.loads(content)
        self.special = special = {t["content"] for t in spec["added_tokens"]}
        suffix = spec["model"]["end_of_word_suffix"]
        to_byte = _byte_of_character()
        ranks = {
            bytes(to_byte[c] for c in piece.removesuffix(suffix)) + b" " * piece.endswith(suffix): i
            for piece, i in spec["model"]["vocab"].items()
            if piece not in special
        }
        self.words = tiktoken.Encoding("words", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids."""
        try:
            text.encode("latin-1")
            plain = not any(token in text for token in self.special)
        except UnicodeEncodeError:
            plain = False
        if not plain:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return self.words.encode_to_numpy(BETWEEN_WORDS.sub(r" \g<0> ", text.lower()) + " ")


@lru_cache(maxsize=1)
def word_encoder(content: str) -> WordEncoder:
    """The worker process's shared encoder for this tokenizer."""
    return WordEncoder(content)
