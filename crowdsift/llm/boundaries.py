"""A compressed set of text offsets with fast selection, after the layout of Roaring bitmaps.

Offsets are split into chunks of 65,536. Each chunk is held in the smallest of three containers: a
sorted array for few offsets, a bitmap for many, or runs for stretches without gaps. Cumulative
cardinalities lead from "the k-th offset" to its container by binary search, and a local search finishes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK = 1 << 16
_BITS = np.array([bin(byte).count("1") for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class ArrayContainer:
    """Sorted 16-bit offsets: 2 bytes each."""

    values: np.ndarray

    def select(self, k: int) -> int:
        return int(self.values[k])


@dataclass(frozen=True)
class BitmapContainer:
    """One bit for each offset of the chunk: 8 KiB."""

    octets: np.ndarray

    def select(self, k: int) -> int:
        before = np.cumsum(_BITS[self.octets])
        octet = int(np.searchsorted(before, k, side="right"))
        rest = k - (int(before[octet - 1]) if octet else 0)
        return 8 * octet + int(np.flatnonzero(np.unpackbits(self.octets[octet : octet + 1], bitorder="little"))[rest])


@dataclass(frozen=True)
class RunContainer:
    """First offsets and lengths of stretches without gaps: 4 bytes a stretch."""

    starts: np.ndarray
    lengths: np.ndarray

    def select(self, k: int) -> int:
        before = np.cumsum(self.lengths, dtype=np.int64)
        run = int(np.searchsorted(before, k, side="right"))
        return int(self.starts[run]) + k - (int(before[run - 1]) if run else 0)


def _container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The container that takes the fewest bytes for these sorted offsets within a chunk."""
    first = np.flatnonzero(np.diff(values, prepend=-2) != 1)
    if 4 * len(first) < min(2 * len(values), CHUNK // 8):
        lengths = np.diff(first, append=len(values))
        return RunContainer(values[first].astype(np.uint16), lengths.astype(np.uint32))
    if 2 * len(values) <= CHUNK // 8:
        return ArrayContainer(values.astype(np.uint16))
    bits = np.zeros(CHUNK, np.uint8)
    bits[values] = 1
    return BitmapContainer(np.packbits(bits, bitorder="little"))


@dataclass(frozen=True)
class BoundarySet:
    """Offsets in chunks: the number of each chunk that holds any, its container, and how many offsets
    there are up to its end."""

    chunks: tuple[int, ...]
    containers: tuple[ArrayContainer | BitmapContainer | RunContainer, ...]
    cumulative: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray) -> BoundarySet:
        """The set of these offsets, which are in rising order without repeats."""
        chunks, first = np.unique(offsets // CHUNK, return_index=True)
        ends = np.append(first, len(offsets))[1:]
        held = (_container(offsets[a:b] % CHUNK) for a, b in zip(first, ends, strict=True))
        return cls(tuple(chunks.tolist()), tuple(held), ends)

    def __len__(self) -> int:
        return int(self.cumulative[-1]) if self.chunks else 0

    def select(self, k: int) -> int:
        """The ``k``-th smallest offset, counted from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.cumulative, k, side="right"))
        before = int(self.cumulative[at - 1]) if at else 0
        return self.chunks[at] * CHUNK + self.containers[at].select(k - before)
