"""Word shingles of texts, and the shingle sets of chosen documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm import wordscan
from tidemark.llm.packing import pack_texts, unpacked


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased; a shorter text is one shingle."""
    found = wordscan.scan(data, offsets, lower=True)
    hasher = wordscan.SpanHasher(found.codes)
    shingles = hasher.each(words)
    sets = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(shingles[a : b - words + 1]))
        else:
            sets.append(hasher(np.array([a]), np.array([b])) if b > a else shingles[:0])
    return sets


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wordscan.blocks(unpacked(batches)):
            sets = pa.array([s.tobytes() for s in shingle_sets(data, offsets, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["node", "shingles"])

    return run


def sets_of(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the documents whose id is in ``chosen`` (doc_id): sorted 64-bit hashes, packed.

    ``docs`` has no null id. Texts travel compressed.
    """
    return pack_texts(docs.select("doc_id", "text")).join(chosen, "doc_id").mapInArrow(_sets(words), "node long, shingles binary")
