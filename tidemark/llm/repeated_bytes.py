"""Remove byte strings that occur earlier in the corpus (suffix order).

A string of ``MATCH_BYTES`` bytes is a repeat if it also starts earlier: in a
document with a smaller id, or further left in the same one. The test is the
longest-previous-factor rule: in suffix order, the nearest suffix that starts
earlier in the corpus shares at least ``MATCH_BYTES`` bytes.

Sorting all suffixes of a corpus isn't needed. Equal strings share a winnowed
anchor, so only the surroundings of anchors that occur twice are sorted, and
surroundings of one anchor meet in one task. There, suffixes are ranked by
prefix doubling up to the match length; ties stand in corpus order, so the
previous smaller position of a repeat is the entry right before it.

Exact copies of a surrounding need no sorting either: all but the first are
repeats from end to end, so each block of texts sends only its first one.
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

MATCH_BYTES = 100
SEED_BYTES = 16
_CHUNK_BYTES = 1 << 21

_REGIONS = "anchor long, doc_id long, start long, region binary"
_FIRSTS = "doc_id long, code long, begin int, stop int"
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, which makes its way through a shuffle a third smaller."""
    for batch in batches:
        texts = [(x.as_py() or "").encode() for x in batch.column("text")]
        columns = [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array([pa.compress(x, "zstd", asbytes=True) for x in texts], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``_pack`` and other columns with ``text`` restored, some rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            texts = [pa.decompress(p.as_buffer(), n.as_py(), "zstd", asbytes=True) for p, n in zip(rows.column("packed"), rows.column("size"), strict=True)]
            yield rows.append_column("text", pa.array(texts, pa.large_binary()))


def _families(data: np.ndarray, offsets: np.ndarray) -> tuple[wordscan.SpanHasher, anchors.Families]:
    hasher = wordscan.code_bytes(data)
    return hasher, anchors.families(hasher, offsets, MATCH_BYTES, SEED_BYTES)


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in wordscan.blocks(batches):
        codes, counts = np.unique(_families(data, offsets)[1].anchor, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "n"])


def _anchor_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wordscan.blocks(batches):
        found = _families(data, offsets)[1]
        ids = rows.column("doc_id").to_numpy()[found.row]
        one = anchors.distinct(found.anchor, ids)
        yield pa.RecordBatch.from_arrays([pa.array(found.anchor[one].view(np.int64)), pa.array(ids[one])], ["code", "doc_id"])


def _entry(region_codes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Code of a surrounding at its place in the document."""
    return wordscan.mix(region_codes + start.astype(np.uint64))


def _shared_regions(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[anchors.Families, np.ndarray, np.ndarray]:
    """Families of the row's shared anchors, their surroundings' codes and their starts in the document."""
    hasher, found = _families(data, offsets)
    own = anchors.listed(rows.column("seeds"))
    found = found.take(np.isin(anchors.keyed(found.row, found.anchor), own))
    return found, hasher(found.start, found.stop + MATCH_BYTES - 1), found.start - offsets[found.row]


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wordscan.blocks(_unpack(batches)):
        found, codes, start = _shared_regions(rows, data, offsets)
        ids = rows.column("doc_id").to_numpy()[found.row]
        order = np.lexsort((start, ids, codes))
        first = order[np.flatnonzero(np.diff(codes[order], prepend=~codes[order[:1]]) != 0)]
        regions = [data[a:b].tobytes() for a, b in zip(found.start[first].tolist(), (found.stop[first] + MATCH_BYTES - 1).tolist(), strict=True)]
        columns = [pa.array(found.anchor[first].view(np.int64)), pa.array(ids[first]), pa.array(start[first]), pa.array(regions, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "region"])


def _rank(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), dtype=np.uint64)
    ranks[order] = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) != 0)
    return ranks


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes, 8 or more; the end counts as zero bytes."""
    def ahead(values: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([values[by:], np.zeros(min(by, len(values)), dtype=np.uint64)])

    ranks, known = data.astype(np.uint64), 1
    while known < 8:
        ranks = ranks << np.uint64(8 * known) | ahead(ranks, known)
        known *= 2
    ranks = _rank(ranks)
    while known < length:
        step = min(known, length - known)
        ranks = _rank(ranks << np.uint64(32) | ahead(ranks, step))
        known += step
    return ranks


def _earlier_elsewhere(chunk: pa.Table) -> pa.RecordBatch:
    """For the first copy of each surrounding, the runs of passages that start earlier elsewhere.

    Only anchors with several different surroundings need suffix order: all
    passages of one surrounding differ.
    """
    ids, start, anchor = (chunk[c].to_numpy() for c in ("doc_id", "start", "anchor"))
    codes = _hash_texts(chunk["region"])[2]
    order = np.lexsort((start, ids, codes))
    order = order[np.flatnonzero(np.diff(codes[order], prepend=~codes[order[:1]]) != 0)]
    order = order[np.lexsort((start[order], ids[order]))]
    ids, start, anchor, codes = ids[order], start[order], anchor[order], codes[order]
    _, which, counts = np.unique(anchor, return_inverse=True, return_counts=True)
    varied = np.flatnonzero(counts[which] > 1)
    data, offsets, _ = _hash_texts(chunk["region"].take(pa.array(order[varied])))
    ranks = prefix_ranks(data, MATCH_BYTES)
    sizes = np.diff(offsets) - MATCH_BYTES + 1
    which = np.repeat(varied, sizes)
    place = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ranks = ranks[place + np.repeat(offsets[:-1], sizes)]
    # Ties of the stable sort stand in corpus order: a repeat follows an earlier start.
    suffixes = np.argsort(ranks, kind="stable")
    repeated = np.zeros(len(ranks), dtype=bool)
    repeated[suffixes[1:]] = ranks[suffixes[1:]] == ranks[suffixes[:-1]]
    at = np.flatnonzero(repeated)
    edge = (np.diff(at) != 1) | (np.diff(which[at]) != 0)
    first, last = at[np.append(True, edge)[: len(at)]], at[np.append(edge, True)[: len(at)]]
    clean = np.setdiff1d(np.arange(len(codes)), which[at])
    none = np.zeros(len(clean), dtype=np.int64)
    row = np.concatenate([which[first], clean])
    begin, stop = np.concatenate([place[first], none]), np.concatenate([place[last] + 1, none])
    entries = _entry(codes[row], start[row]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(entries), pa.array(begin, pa.int32()), pa.array(stop, pa.int32())], ["doc_id", "code", "begin", "stop"])


def _hash_texts(regions: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, offsets, hash of each) of a column of byte strings."""
    texts = regions.to_pylist()
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    return data, offsets, wordscan.code_bytes(data)(offsets[:-1], offsets[1:])


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run ``_earlier_elsewhere`` on chunks of whole anchors; rows come sorted by anchor."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= _CHUNK_BYTES:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield _earlier_elsewhere(table.slice(0, cut))
                held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
    if sum(b.num_rows for b in held):
        yield _earlier_elsewhere(pa.Table.from_batches(held))


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wordscan.blocks(_unpack(batches)):
        found, codes, start = _shared_regions(rows, data, offsets)
        entries = anchors.keyed(found.row, _entry(codes, start))
        listed = rows.column("firsts").flatten()
        keys = anchors.keyed(anchors.row_of_each(rows.column("firsts")), listed.field("code").to_numpy(zero_copy_only=False).view(np.uint64))
        later = found.take(~np.isin(entries, keys))
        # Start of each listed surrounding in this block, by its entry code.
        order = np.argsort(entries, kind="stable")
        place = np.searchsorted(entries[order], keys)
        here = np.flatnonzero(place < len(order))
        here = here[entries[order[place[here]]] == keys[here]]
        base = found.start[order[place[here]]]
        begin = np.concatenate([later.start, base + listed.field("begin").to_numpy()[here]])
        stop = np.concatenate([later.stop, base + listed.field("stop").to_numpy()[here]])
        full = stop > begin
        steps = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(steps, begin[full], 1)
        np.add.at(steps, stop[full] + MATCH_BYTES - 1, -1)
        removed = np.cumsum(steps)[:-1] > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        opens[inner] = removed[inner]
        gone, spans = np.concatenate([[0], np.cumsum(removed)]), np.concatenate([[0], np.cumsum(opens)])
        kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        columns = [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(gone[offsets])), pa.array(np.diff(spans[offsets])), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Bytes left of every row of ``docs`` (doc_id, text), as ``kept``.

    A byte goes if it lies in a string of 100 bytes that also starts earlier,
    judged on the input texts; matches never cross documents. ``n_spans``
    counts the removed runs. Rows that repeat an id are one document: equal
    places in them don't remove each other. A row without an id has no place
    in the order: it stays whole and removes nothing. A null text is empty.
    """
    docs = docs.select("doc_id", "text")
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    shared = known.mapInArrow(_anchor_counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).filter("n > 1").select("code")
    seeds = written(anchors.per_document(known.mapInArrow(_anchor_codes, "code long, doc_id long").join(shared, "code"), "seeds"), "seeds")
    packed = docs.mapInArrow(_pack, "doc_id long, size long, packed binary")
    regions = packed.join(seeds, "doc_id").mapInArrow(_regions, _REGIONS)
    firsts = regions.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_first_copies, _FIRSTS)
    firsts = firsts.groupBy("doc_id").agg(F.collect_list(F.struct("code", "begin", "stop")).alias("firsts"))
    repeats = written(seeds.join(firsts, "doc_id", "left"), "first-copies")
    return packed.join(repeats, "doc_id", "left").mapInArrow(_without_repeats, _RESULT)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte and span counts of every document and a digest of the bytes it keeps."""
    kept = remove_repeated_bytes(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
