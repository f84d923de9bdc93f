"""Winnowed anchors: few positions that equal passages are sure to share.

A passage of ``length`` units (words or bytes) holds several seeds of
``seed`` units; its anchor is the seed with the smallest hash, leftmost on
ties. The choice depends on the passage alone, so equal passages have equal
anchors wherever they stand, and documents that share none of their anchors
share no passage. Neighbouring passages mostly have the same anchor: such a
run is a *family*.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordscan import SpanHasher

_LOW = np.uint64(0xFFFFFFFF)


@dataclass
class Families:
    """Runs of passage starts ``start..stop-1`` in one row that have one anchor, with the anchor's hash."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray

    def take(self, chosen: np.ndarray) -> Families:
        return Families(self.row[chosen], self.start[chosen], self.stop[chosen], self.anchor[chosen])

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """(start, index of its family) of every passage."""
        sizes = self.stop - self.start
        which = np.repeat(np.arange(len(sizes)), sizes)
        return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.start[which], which


def families(hasher: SpanHasher, first: np.ndarray, length: int, seed: int) -> Families:
    """Families of all passages of ``length`` units; row i has the units ``first[i]:first[i + 1]``."""
    hashes = hasher.each(seed)
    # High half: hash, low half: position, so that a minimum also tells where it is.
    lowest = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = length - seed + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        reach += step
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(lowest)]
    starts = np.flatnonzero(np.arange(len(lowest)) + length <= first[row + 1])
    at = (lowest[starts] & _LOW).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (np.diff(starts) != 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(starts))[: len(begin)]
    return Families(row[starts[begin]], starts[begin], starts[end - 1] + 1, hashes[at[begin]])


def cover(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Flags of the units that lie in a passage beginning at one of ``starts``."""
    steps = np.zeros(size + 1, dtype=np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def keyed(row: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Codes that differ between rows, to look up a row's own list in a whole block at once."""
    return codes ^ ((row.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def row_of_each(lists: pa.ListArray) -> np.ndarray:
    """The row of every listed value; a null list has none."""
    return np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))


def listed(lists: pa.ListArray) -> np.ndarray:
    """All listed codes, keyed by their row."""
    return keyed(row_of_each(lists), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))


def distinct(*columns: np.ndarray) -> np.ndarray:
    """Index of one row for each distinct combination of the columns."""
    if not len(columns[0]):
        return np.zeros(0, dtype=np.int64)
    order = np.lexsort(columns)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
    return order[new]


def per_document(codes: DataFrame, name: str) -> DataFrame:
    """One row per doc_id with its ``code`` values as an array called ``name``."""
    return codes.groupBy("doc_id").agg(F.collect_list("code").alias(name))
