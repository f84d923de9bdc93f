"""Remove passages that an earlier document already has.

1. Documents meet on winnowed anchors, which every common passage of
   ``PASSAGE_WORDS`` words shares. Anchors of a single document end here.
2. Every passage of ``PASSAGE_WORDS`` words that holds a shared anchor is
   hashed. It repeats if a document with a smaller id has the same hash.
3. The words of repeating passages go. A longer match is a run of overlapping
   passages, so it goes as a whole.

Documents are never paired: a passage is compared with the smallest document
that has it, which an aggregate finds, so the work grows with the text also
where thousands of documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import anchors, wordscan
from tidemark.llm.scratch import written
from tidemark.session import table_path

PASSAGE_WORDS = 50
SEED_WORDS = 16

_CODES = "code long, doc_id long"
_RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def _code_rows(codes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    one = anchors.distinct(codes, ids)
    return pa.RecordBatch.from_arrays([pa.array(codes[one].view(np.int64)), pa.array(ids[one])], ["code", "doc_id"])


def _anchor_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wordscan.blocks(batches):
        words = wordscan.scan(data, offsets)
        found = anchors.families(wordscan.SpanHasher(words.codes), words.first, PASSAGE_WORDS, SEED_WORDS)
        yield _code_rows(found.anchor, rows.column("doc_id").to_numpy()[found.row])


def _passage_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wordscan.blocks(batches):
        words = wordscan.scan(data, offsets)
        hasher = wordscan.SpanHasher(words.codes)
        found = anchors.families(hasher, words.first, PASSAGE_WORDS, SEED_WORDS)
        found = found.take(np.isin(anchors.keyed(found.row, found.anchor), anchors.listed(rows.column("seeds"))))
        start, family = found.passages()
        yield _code_rows(hasher(start, start + PASSAGE_WORDS), rows.column("doc_id").to_numpy()[found.row[family]])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wordscan.blocks(batches):
        words = wordscan.scan(data, offsets)
        own = anchors.listed(rows.column("repeats"))
        removed = np.zeros(len(words.start), dtype=bool)
        if len(own):
            codes = wordscan.SpanHasher(words.codes).each(PASSAGE_WORDS)
            row = words.row_of_each()[: len(codes)]
            starts = np.flatnonzero(np.arange(len(codes)) + PASSAGE_WORDS <= words.first[row + 1])
            repeated = np.isin(anchors.keyed(row[starts], codes[starts]), own)
            removed = anchors.cover(starts[repeated], PASSAGE_WORDS, len(removed))
        kept = [
            b" ".join(data[s:e].tobytes() for s, e in zip(words.start[a:b][~removed[a:b]].tolist(), words.end[a:b][~removed[a:b]].tolist(), strict=True))
            for a, b in zip(words.first[:-1], words.first[1:], strict=True)
        ]
        gone = np.concatenate([[0], np.cumsum(removed)])
        columns = [rows.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(gone[words.first])), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Words left of every row of ``docs`` (doc_id, text), joined by one space.

    A word goes if it lies in 50 consecutive words that also stand in a
    document with a smaller id, judged on the input texts. Returns doc_id,
    n_words, n_removed and kept_text. Rows that repeat an id are one document
    and don't remove each other's words. A row without an id has no place in
    the order: it stays whole and removes nothing. Null texts have no words.
    """
    docs = docs.select("doc_id", "text")
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    seeds = known.mapInArrow(_anchor_codes, _CODES)
    shared = seeds.groupBy("code").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("code")
    seeds = anchors.per_document(seeds.join(shared, "code"), "seeds")
    passages = written(known.join(seeds, "doc_id").mapInArrow(_passage_codes, _CODES), "passages")
    first = passages.groupBy("code").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    repeats = passages.join(first.select("code", "first"), "code").filter("doc_id > first")
    repeats = written(anchors.per_document(repeats, "repeats"), "repeats")
    return docs.join(repeats, "doc_id", "left").mapInArrow(_without_repeats, _RESULT)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and a digest of the words it keeps."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
