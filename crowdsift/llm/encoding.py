"""Byte-level BPE encoding and decoding.

Texts are split into the tokenizer's own pieces (words, numbers, runs of marks or of white space), and
each piece is encoded by its merges. A very long piece, such as a text without spaces, is encoded as a
tree: its halves are encoded in parallel, down to short parts, and joined again. The tokens around
a join may be wrong, so a window around it is encoded anew and grows until its first and last tokens
agree with those of both sides. Any two neighbouring tokens then occur side by side in a right
encoding, which makes the whole sequence right.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE splits a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of more characters than this are encoded as a tree, with leaves of at most this size.
LONG_PIECE = 4096


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizer:
    """Encodes and decodes with a vocabulary whose ids rise in the order of the merges."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], threads: int = 1):
        self.ranks, self.special, self.threads = ranks, special, threads
        self._bpe = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self._first_byte = {i: token[0] for token, i in ranks.items()}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._long = re.compile(r"\S{%d}|\s{%d}" % (LONG_PIECE, LONG_PIECE))

    @classmethod
    def from_file(cls, path: str, threads: int = 1) -> Tokenizer:
        """Read a tokenizers JSON file of a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        symbols = _byte_symbols()
        vocabulary = content["model"]["vocab"]
        ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        merged = [vocabulary[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError(f"{path}: the ids do not rise in the order of the merges")
        return cls(ranks, special, threads)

    def __reduce__(self):
        return Tokenizer, (self.ranks, self.special, self.threads)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. The special tokens' strings stand for their ids."""
        if self._specials and self._specials.search(text):
            parts = self._specials.split(text)
            return [i for part in parts for i in ([self.special[part]] if part in self.special else self.encode(part))]
        if self._long.search(text) is None:
            return self._bpe.encode_ordinary(text)
        ids: list[int] = []
        short = 0
        for piece in regex.finditer(PIECES, text):
            if piece.end() - piece.start() > LONG_PIECE:
                ids += self._bpe.encode_ordinary(text[short : piece.start()])
                ids += self._tree(piece.group())
                short = piece.end()
        return ids + self._bpe.encode_ordinary(text[short:])

    def _tree(self, piece: str) -> list[int]:
        """Encode one long piece from leaves that are encoded in parallel."""
        leaves = [piece[i : i + LONG_PIECE] for i in range(0, len(piece), LONG_PIECE)]
        level = self._bpe.encode_ordinary_batch(leaves, num_threads=self.threads)
        while len(level) > 1:
            pairs = zip(level[::2], level[1::2], strict=False)
            level = [self._join(a, b) for a, b in pairs] + level[len(level) & ~1 :]
        return level[0]

    def _join(self, left: list[int], right: list[int], reach: int = 8) -> list[int]:
        """Tokens of two neighbouring parts of one piece."""
        while True:
            start, end = max(0, len(left) - reach), min(len(right), reach)
            # The window must hold whole characters, so its ends move outwards to where one begins.
            while start > 0 and self._first_byte[left[start]] & 0xC0 == 0x80:
                start -= 1
            while end < len(right) and self._first_byte[right[end]] & 0xC0 == 0x80:
                end += 1
            window = self._bpe.encode_ordinary(self._text(left[start:] + right[:end]))
            if (start == 0 or window[0] == left[start]) and (end == len(right) or window[-1] == right[end - 1]):
                return left[:start] + window + right[end:]
            reach *= 2

    def _text(self, ids: list[int]) -> str:
        return self._bpe.decode_bytes(ids).decode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included; broken characters become U+FFFD."""
        return self._text(ids)


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""

    @F.pandas_udf("binary")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.array(tokenizer.encode(t or ""), "<u4").tobytes() for t in texts], dtype=object)

    return token_ids(text)


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """The text of token ids packed by :func:`encode`."""

    @F.pandas_udf("string")
    def token_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([tokenizer.decode(np.frombuffer(p or b"", "<u4").tolist()) for p in packed], dtype=object)

    return token_text(ids)
