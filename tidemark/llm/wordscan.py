"""Vectorised scanning of text columns inside Arrow batches.

Python stages of this package receive whole Arrow batches. The helpers here
view a text column as one byte array, find its words (runs of bytes other
than space and 0x09-0x0D) and give every word a 64-bit hash, all with numpy
over the whole block, so no Python code runs per word. Hashes depend on the
bytes alone: they agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SEED = np.random.Generator(np.random.PCG64(20))
_BYTE_CODES = _SEED.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64; kept for the worker's next block."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class SpanHasher:
    """Hashes of any spans of a sequence, each in constant time after one pass."""

    def __init__(self, codes: np.ndarray) -> None:
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(_BASE, len(codes)), out=self._sums[1:])
        self._shift = powers(_BASE_INVERSE, len(codes) + 1)

    def each(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length``, by start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._shift[:n])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._shift[start])


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``BLOCK_BYTES`` of text.

    Yields (rows, bytes, offsets): row i's UTF-8 text is
    ``bytes[offsets[i]:offsets[i + 1]]``; a null text is empty. A text is
    never cut, so one longer than a block is a block of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def code_bytes(data: np.ndarray) -> SpanHasher:
    """A hasher of byte spans."""
    return SpanHasher(_BYTE_CODES[data])


@dataclass
class Words:
    """Words of a block: byte spans, hashes, and ``first[i]:first[i + 1]`` as row i's words."""

    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first) of the words of each row; a word never crosses rows."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    return start, end, np.searchsorted(start, offsets)


def scan(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of each row, with A-Z lower-cased first if ``lower``."""
    start, end, first = word_spans(data, offsets)
    return Words(start, end, code_bytes(_LOWER[data] if lower else data)(start, end), first)
