"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Encoding has two tiers. A text is cut into pre-tokens; a minimal perfect hash
over the vocabulary resolves, for a whole block at once, every pre-token that
is itself a token. Only the others are merged pair by pair, once per distinct
pre-token of a block: short ones together, round by round, and long ones with a
heap of candidate merges. Both link their parts in a list.

The vocabulary comes from a rank file (base64 token and rank per line). Its
size bounds what is sent to the executors.

Pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import wordscan
from tidemark.session import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
# Longer pre-tokens are merged one by one: a round costs the same however few are left.
_SHORT_PIECE = 48
_NO_PAIR = (1 << 30) - 1
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
# Code points with the White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _character_classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], dtype=np.uint8)
    classes[_WHITE_SPACE] = _SPACE
    return classes


class PerfectHash:
    """Minimal perfect hash from 64-bit codes to 0..n-1 by hash and displace.

    Codes fall into buckets; each bucket stores the displacement that sends
    its codes to free slots, or, for a single code, the slot itself.
    """

    def __init__(self, codes: np.ndarray) -> None:
        n = len(codes)
        self._mask = np.uint64((1 << max(1, (n // 3).bit_length())) - 1)
        self._steps = np.zeros(int(self._mask) + 1, dtype=np.int64)
        self.codes = np.zeros(n, dtype=np.uint64)
        bucket = (codes & self._mask).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        groups = sorted(np.split(order, starts[1:]), key=len, reverse=True)
        free = np.ones(n, dtype=bool)
        singles = [g for g in groups if len(g) == 1]
        for group in groups[: len(groups) - len(singles)]:
            step = 0
            while True:
                step += 1
                slots = self._slots(codes[group], np.array([step], dtype=np.uint64))
                if free[slots].all() and len(np.unique(slots)) == len(slots):
                    break
            self._steps[bucket[group[0]]] = step
            free[slots] = False
            self.codes[slots] = codes[group]
        for group, slot in zip(singles, np.flatnonzero(free), strict=True):
            self._steps[bucket[group[0]]] = -slot - 1
            self.codes[slot] = codes[group[0]]

    def _slots(self, codes: np.ndarray, step: np.ndarray) -> np.ndarray:
        spread = (codes ^ (step * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xFF51AFD7ED558CCD)
        return ((spread >> np.uint64(32)) % np.uint64(len(self.codes))).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Slot of each code, -1 where the code is not in the table."""
        steps = self._steps[(codes & self._mask).astype(np.int64)]
        slots = np.where(steps < 0, -steps - 1, self._slots(codes, steps.astype(np.uint64)))
        return np.where(self.codes[slots] == codes, slots, -1)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the lowest-ranked adjacent pair merges first, leftmost on ties.

    Parts form a linked list over byte positions. A heap entry is a pair's
    rank above the position of its left part; it is out of date once that
    part forms a pair of another rank.
    """
    n = len(piece)
    rank_of = ranks.get
    bits = n.bit_length()
    mask = (1 << bits) - 1
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    pair = [rank_of(piece[i : i + 2]) for i in range(n - 1)]
    pair.append(None)
    heap = [(rank << bits) + i for i, rank in enumerate(pair) if rank is not None]
    heapify(heap)
    while heap:
        best = heappop(heap)
        left = best & mask
        if pair[left] != best >> bits:
            continue
        right = after[left]
        stop = after[left] = after[right]
        before[stop] = left
        pair[right] = pair[left] = None
        if stop < n and (rank := rank_of(piece[left : after[stop]])) is not None:
            pair[left] = rank
            heappush(heap, (rank << bits) + left)
        previous = before[left]
        if previous >= 0:
            rank = pair[previous] = rank_of(piece[previous:stop])
            if rank is not None:
                heappush(heap, (rank << bits) + previous)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Encoder:
    """Encodes blocks of texts; built once and sent to the executors."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in tokens])
        codes = wordscan.code_bytes(joined)(np.concatenate([[0], ends[:-1]]), ends)
        self._hash = PerfectHash(codes)
        self._ids = np.zeros(len(tokens), dtype=np.int32)
        self._ids[self._hash.find(codes)] = np.arange(len(tokens), dtype=np.int32)
        # Ranks of all strings of one and of two bytes, from which merging starts.
        self._bytes = np.full(1 << 8, _NO_PAIR)
        self._byte_pairs = np.full(1 << 16, _NO_PAIR)
        for rank, token in enumerate(tokens):
            if len(token) <= 2:
                (self._bytes if len(token) == 1 else self._byte_pairs)[int.from_bytes(token)] = rank
        self._classes = _character_classes()
        self._ranks: dict[bytes, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ranks": {}}

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which pre-tokens start; none crosses a text's end."""
        at = np.flatnonzero((data & 0xC0) != 0x80)
        lead = data[at]
        points = lead.astype(np.int32)
        long = np.flatnonzero(lead >= 0xC0)
        if len(long):
            tail = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.int32) & 0x3F
            first, place = points[long], at[long]
            two = (first & 0x1F) << 6 | tail[place + 1]
            three = (first & 0x0F) << 12 | tail[place + 1] << 6 | tail[place + 2]
            four = (first & 0x07) << 18 | tail[place + 1] << 12 | tail[place + 2] << 6 | tail[place + 3]
            points[long] = np.minimum(np.where(first < 0xE0, two, np.where(first < 0xF0, three, four)), 0x10FFFF)
        kind = self._classes[points]
        new_text = np.zeros(len(at) + 1, dtype=bool)
        new_text[np.searchsorted(at, offsets)] = True
        start = new_text.copy()
        start[1:-1] |= kind[1:] != kind[:-1]
        # The last space before a word is a pre-token of its own or, if it is U+0020, the word's first character.
        after_space = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~new_text[1:-1]) + 1
        start[after_space - 1] = True
        start[after_space[points[after_space - 1] == 0x20]] = False
        quote = np.flatnonzero((points == ord("'")) & start[:-1])
        if len(quote):
            padded = np.concatenate([points, [0, 0]])
            ends_text = np.concatenate([new_text, [True]])
            one, two = padded[quote + 1], padded[quote + 2]
            short = np.isin(one, [ord(c) for c in "stmd"]) & ~ends_text[quote + 1]
            pair = one << 8 | np.minimum(two, 255)
            longer = np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & ~ends_text[quote + 1] & ~ends_text[quote + 2]
            start[quote[short | longer] + 1] = False
            start[quote[short] + 2] = True
            start[quote[longer] + 3] = True
        return at[np.flatnonzero(start[:-1])]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): text i has the ids ``ids[first[i]:first[i + 1]]``."""
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        starts = self.split(data, offsets)
        ends = np.append(starts[1:], len(data))
        spans = wordscan.code_bytes(data)
        codes = spans(starts, ends)
        slots = self._hash.find(codes)
        ids = self._ids[slots]
        missed = np.flatnonzero(slots < 0)
        counts = np.ones(len(starts), dtype=np.int64)
        if len(missed):
            _, example, which = np.unique(codes[missed], return_index=True, return_inverse=True)
            pieces, sizes = self._merge(data, spans, starts[missed[example]], ends[missed[example]])
            counts[missed] = sizes[which]
            ids = np.repeat(ids, counts)
            first_out = np.cumsum(counts) - counts
            reps = counts[missed]
            within = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
            ids[np.repeat(first_out[missed], reps) + within] = pieces[np.repeat((np.cumsum(sizes) - sizes)[which], reps) + within]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, before[np.searchsorted(starts, offsets)]

    def _merge(self, data: np.ndarray, spans: wordscan.SpanHasher, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes): the ids of all given pre-tokens one after another, and how many each has."""
        short = ends - starts <= _SHORT_PIECE
        ids, sizes = self._merge_together(data, spans, starts[short], ends[short])
        if short.all():
            return ids, sizes
        if not self._ranks:
            self._ranks = {token: rank for rank, token in enumerate(self.tokens)}
        merged = [np.array(merge_pairs(data[a:b].tobytes(), self._ranks), dtype=np.int32) for a, b in zip(starts[~short], ends[~short], strict=True)]
        counts = np.zeros(len(starts), dtype=np.int64)
        counts[short] = sizes
        counts[~short] = [len(m) for m in merged]
        joined = np.zeros(counts.sum(), dtype=np.int32)
        from_short = np.repeat(short, counts)
        joined[from_short] = ids
        joined[~from_short] = np.concatenate(merged)
        return joined, counts

    def _merge_together(
        self, data: np.ndarray, spans: wordscan.SpanHasher, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """``merge_pairs`` for many pre-tokens at once: each round merges the best pair of every one.

        Parts are linked as there, over the bytes of all pre-tokens in a row.
        ``pair`` holds a pair's rank above the place of its left part.
        """
        if not len(starts):
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        lengths = ends - starts
        last = np.cumsum(lengths)
        first = last - lengths
        shift = starts - first
        place = np.arange(last[-1])
        after, before = place + 1, place - 1

        def rank(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            slots = self._hash.find(spans(start, end))
            return np.where(slots < 0, _NO_PAIR, self._ids[slots].astype(np.int64))

        values = data[place + np.repeat(shift, lengths)].astype(np.int64)
        token = self._bytes[values]
        pair = np.full(len(place), _NO_PAIR << 32)
        inner = np.ones(len(place), dtype=bool)
        inner[last - 1] = False
        inner = np.flatnonzero(inner)
        pair[inner] = self._byte_pairs[values[inner] << 8 | values[inner + 1]] << 32 | inner
        whole = np.ones(len(place), dtype=bool)
        while True:
            best = np.minimum.reduceat(pair, first)
            piece = np.flatnonzero(best >> 32 != _NO_PAIR)
            if not len(piece):
                return token[whole].astype(np.int32), np.add.reduceat(whole, first, dtype=np.int64)
            left = best[piece] & 0xFFFFFFFF
            right = after[left]
            stop = after[right]
            token[left] = best[piece] >> 32
            whole[right] = False
            pair[left] = pair[right] = _NO_PAIR << 32
            after[left] = stop
            more = np.flatnonzero(stop < last[piece])
            before[stop[more]] = left[more]
            has_before = np.flatnonzero(left > first[piece])
            previous = before[left[has_before]]
            changed = np.concatenate([left[more], previous])
            end = np.concatenate([after[stop[more]], stop[has_before]])
            move = shift[np.concatenate([piece[more], piece[has_before]])]
            pair[changed] = rank(changed + move, end + move) << 32 | changed


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text; a null text has none.

    An existing column ``ids`` is replaced; all other columns pass through.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(rank_file)))
    kept = [c for c in docs.columns if c != "ids"]
    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wordscan.blocks(batches):
            ids, first = encoder.value.encode(data, offsets)
            column = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*rows.columns, column], [*rows.schema.names, "ids"])

    return docs.select(*kept).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``ids`` stand for (null ids: null).

    An existing column ``decoded`` is replaced; all other columns pass through.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*kept, F.lit(None).cast("binary").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(tokens.value, pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*rows.columns, _join_tokens(rows.column("ids"), vocabulary)], [*rows.schema.names, "decoded"])

    return encoded.select(*kept).mapInArrow(run, schema)


def _join_tokens(ids: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    """The concatenated tokens of each list of ids."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    pieces = vocabulary.take(ids.flatten())
    ends = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[: len(pieces) + 1] if len(pieces) else np.zeros(1, dtype=np.int64)
    ends = ends[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
    joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.copy()), pieces.buffers()[2] or pa.py_buffer(b"")])
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.binary()), joined.cast(pa.binary()))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the decoded text.

    The rank file is read from ``tokenizer_dir`` or, if that is not given,
    from the folder that TOKENIZER_DIR names.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    encoded = encode_texts(docs, rank_file).drop("text")
    return decode_ids(encoded, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
