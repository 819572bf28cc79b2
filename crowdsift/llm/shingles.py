"""Word shingles of many texts at once, as hashed sets in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Words in a shingle, and bits of a shingle's hash; the bits above name the text it is in.
WORDS = 5
HASH_BITS = 44
_BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes that separate words: all of ASCII but letters and digits.
_SPACE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: Sequence[str | None], size: int = 1 << 20, each: int = 0) -> Iterator[slice]:
    """Cut a list of texts where about ``size`` characters are full, to keep arrays small. Every text
    counts as ``each`` characters more than it has."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "") + each
        if chars >= size:
            yield slice(start, i + 1)
            start, chars = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in one array with each text's shingles side by side, and the
    place in the array where each text begins (one more entry than texts).

    Words are runs of letters and digits in lower case, so marks and capitals make no difference. A
    text with fewer than WORDS words is one shingle, and one without words has none.
    """
    data = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
    space = _SPACE[joined]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # A word's hash is its bytes' polynomial, taken from running sums and moved back to power 0.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((joined + np.uint64(1)) * _powers(_BASE, len(joined)), dtype=np.uint64)])
    back = _powers(pow(_BASE, -1, 2**64), len(joined))
    word = mixed((sums[ends] - sums[starts]) * back[starts])

    first_byte = np.cumsum([1] + [len(d) + 1 for d in data])
    first = np.searchsorted(starts, first_byte)
    count = np.diff(first)
    shingles = np.where(count > 0, np.maximum(count - WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), shingles)
    at = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    value = np.zeros(len(at), np.uint64)
    for i in range(WORDS):
        inside = at + i < first[text + 1]
        value = mixed(value * np.uint64(3) + np.where(inside, word[np.minimum(at + i, len(word) - 1)], np.uint64(i)))
    keyed = np.sort((text.astype(np.uint64) << np.uint64(HASH_BITS)) | (value >> np.uint64(64 - HASH_BITS)))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
    begin = np.searchsorted(keyed >> np.uint64(HASH_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    return keyed & np.uint64(2**HASH_BITS - 1), begin


def jaccard(left: list[str], right: list[str]) -> np.ndarray:
    """Jaccard similarity of the shingle sets of each pair of texts; 0 without words."""
    both, begin = shingle_sets([*left, *right])
    size = np.diff(begin)
    pair = np.repeat(np.arange(len(size)) % max(1, len(left)), size)
    keyed = np.sort((pair.astype(np.uint64) << np.uint64(HASH_BITS)) | both)
    shared = keyed[1:][keyed[1:] == keyed[:-1]] >> np.uint64(HASH_BITS)
    common = np.bincount(shared.astype(np.int64), minlength=len(left)).astype(float)
    union = size[: len(left)] + size[len(left) :] - common
    return np.where(union > 0, common / np.maximum(union, 1), 0.0)
