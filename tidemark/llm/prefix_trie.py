"""Trie of shared conversation beginnings, from the sorted conversations.

Every turn becomes a 128-bit code. Sorted by their codes, the conversations
that share a beginning stand side by side, and the longest common prefixes
(LCPs) of neighbours tell where each run ends. A sparse table holds the
smallest LCP of every stretch whose length is a power of two. With it each
candidate prefix finds both ends of its run by its own binary search, so all
prefixes of a block are searched at once and nothing depends on the one
before. Counts over a run are differences of running totals.

The sort spreads the conversations over all tasks, which work on blocks of
rows. Only prefixes that cross the border of a block need more: they are few
(those that two neighbouring rows share), and their partial counts are added
up by prefix. A beginning that most conversations share is thus counted in
every block and never brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import written
from tidemark.session import checkpoint_root, table_path

GROUP_SIZE = 100
MOST_SHARED = 5

_PART_BITS = 33
_NONE = hashlib.sha256(b"").hexdigest()
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PIECES = (
    "block long, slot long, parent_slot long, key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


class SparseTable:
    """Smallest value of any stretch of a sequence, from stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while 2 * (width := 1 << (len(self._levels) - 1)) <= len(values):
            last = self._levels[-1]
            self._levels.append(np.minimum(last[:-width], last[width:]))

    def smallest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Smallest value in ``first..last``, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), dtype=self._levels[0].dtype)
        for k, values in enumerate(self._levels):
            at = level == k
            found[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """Farthest place from ``start`` with no value under ``least`` between.

        The value at i stands between i - 1 and i. ``step`` is 1 to search to
        the right and -1 to the left.
        """
        place = start.copy()
        for k in range(len(self._levels) - 1, -1, -1):
            values = self._levels[k]
            first = place + 1 if step > 0 else place - (1 << k) + 1
            inside = (first >= 1) & (first < len(values))
            go = inside & (values[np.where(inside, first, 0)] >= least)
            place[go] += step << k
        return place


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading rows that are equal."""
    n = min(len(a), len(b))
    differ = np.flatnonzero((a[:n] != b[:n]).any(axis=1))
    return int(differ[0]) if len(differ) else n


class Block:
    """Some consecutive conversations: ids, codes (two numbers a turn) and text lengths of all turns."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.number = batch.column("row")[0].as_py()
        self.ids = batch.column("conv_id").to_numpy()
        sizes = batch.column("sizes")
        self.first = np.concatenate([[0], np.cumsum(sizes.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.sizes = sizes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.codes = batch.column("codes").flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)

    def turns(self, row: int) -> np.ndarray:
        """Codes of a row's turns; -1 is the last row."""
        row %= len(self.ids)
        return self.codes[self.first[row] : self.first[row + 1]]

    def _lcps(self) -> np.ndarray:
        """LCP of each row but the first with the row before it."""
        length = np.diff(self.first)
        both = np.minimum(length[1:], length[:-1])
        row = np.repeat(np.arange(len(both)), both)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
        equal = (self.codes[self.first[row] + turn] == self.codes[self.first[row + 1] + turn]).all(axis=1)
        found = both.copy()
        np.minimum.at(found, row[~equal], turn[~equal])
        return found

    def _keys(self, row: int, depth: int) -> list[bytes]:
        """Digests of the first 0, 1, ..., ``depth`` turns of a row."""
        state = hashlib.blake2b(digest_size=16)
        keys = [state.digest()]
        for turn in self.turns(row)[:depth]:
            state.update(turn.tobytes())
            keys.append(state.digest())
        return keys

    def pieces(self, before: int, after: int) -> pa.RecordBatch:
        """One row per prefix of the block; ``before`` and ``after`` are the LCPs with the rows next to it (-1: none)."""
        rows = len(self.ids)
        length = np.diff(self.first)
        lcp = np.concatenate([[before], self._lcps()])
        table = SparseTable(lcp)
        # A prefix belongs to the first row that has it; those of the row before the block are counted again here.
        top = np.where(np.arange(rows) > 0, lcp + 1, 0)
        base = np.concatenate([[0], np.cumsum(length - top + 1)])
        row = np.repeat(np.arange(rows), np.diff(base))
        depth = np.arange(len(row)) - base[row] + top[row]
        new = (row > 0) | (depth > before)
        last = table.reach(row, depth, 1)
        members = last - row + 1
        smallest = SparseTable(self.ids).smallest(row, last)

        # The parent is the same row's shorter prefix, unless an earlier row has that one.
        parent = np.arange(len(row)) - 1
        branch = np.flatnonzero((row > 0) & (depth == top[row]))
        owner = table.reach(row[branch], depth[branch] - 1, -1)
        parent[branch] = base[owner] + depth[branch] - 1 - top[owner]
        children = np.bincount(parent[new & (depth > 0)], minlength=len(row))

        leaf = np.append(lcp[1:], after) < length
        leaves = np.concatenate([[0], np.cumsum(leaf)])
        size = np.where(depth > 0, np.append(self.sizes, 0)[self.first[row] + depth - 1], 0)
        saved = np.concatenate([[0], np.cumsum((members - new) * size)])

        crosses = ((row == 0) & (depth <= before)) | ((last == rows - 1) & (depth <= after))
        keys: list[bytes | None] = [None] * len(row)
        for at, known, chosen in ((0, before, row == 0), (-1, after, last == rows - 1)):
            digests = self._keys(at, known)
            for i in np.flatnonzero(chosen & (depth <= known)).tolist():
                keys[i] = digests[depth[i]]

        # Rows equal to the one before them end where it ends; their ids ascend.
        again = np.append((lcp[1:] == length[1:]) & (length[1:] == length[:-1]), False)
        stop = np.flatnonzero(~again)
        ends: list[str] = [_NONE] * len(row)
        for i in np.flatnonzero(crosses).tolist():
            ends[i] = ""
        full = np.flatnonzero(depth == length[row])
        for i, a, b in zip(full.tolist(), row[full].tolist(), stop[np.searchsorted(stop, row[full])].tolist(), strict=True):
            text = ",".join(map(str, self.ids[a : b + 1].tolist()))
            ends[i] = text if crosses[i] else hashlib.sha256(text.encode()).hexdigest()

        slot = np.arange(len(row))
        root = depth == 0
        columns = {
            "block": pa.array(np.full(len(row), self.number)),
            "slot": pa.array(slot, mask=~crosses),
            "parent_slot": pa.array(parent, mask=root | ~crosses[parent]),
            "key": pa.array(keys, pa.binary()),
            "conv_id": pa.array(smallest),
            "depth": pa.array(depth),
            "parent_conv_id": pa.array(smallest[parent], mask=root | crosses[parent]),
            "n_convs": pa.array(members),
            "n_children": pa.array(children),
            "n_leaves": pa.array(leaves[last + 1] - leaves[row]),
            "saved_tokens": pa.array(saved[base[last + 1]] - saved[slot]),
            "ends": pa.array(ends, pa.string()),
        }
        return pa.RecordBatch.from_pydict(columns)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes of each batch of sorted rows; a block waits for the row after it."""
    held, before, after = None, -1, -1
    for batch in batches:
        if not batch.num_rows:
            continue
        block = Block(batch)
        if held is None:
            before, after = (batch.column(c)[0].as_py() for c in ("before", "after"))
        else:
            shared = _common(held.turns(-1), block.turns(0))
            yield held.pieces(before, shared)
            before = shared
        held = block
    if held is not None:
        yield held.pieces(before, after)


def _digests(rows: Iterator[Row]) -> Iterator[tuple[bytes, str]]:
    """Digest per key of its id lists, which come in order; one list is held at a time."""
    key, state = None, hashlib.sha256()
    for row in rows:
        if row["key"] == key:
            state.update(b",")
        else:
            if key is not None:
                yield bytes(key), state.hexdigest()
            key, state = row["key"], hashlib.sha256()
        state.update(row["ends"].encode())
    if key is not None:
        yield bytes(key), state.hexdigest()


def _with_borders(ordered: DataFrame) -> DataFrame:
    """Add the LCPs of each partition's first row with the row before it and of its last with the one after."""
    part = F.shiftright("row", _PART_BITS)
    edges = ordered.groupBy(part.alias("part")).agg(F.min_by("codes", "row").alias("first"), F.max_by("codes", "row").alias("last"))
    # One row per partition.
    line = Window.orderBy("part")
    edges = edges.withColumn("previous", F.lag("last").over(line))
    differ = F.array_position(F.zip_with("previous", "first", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.floor(F.when(differ > 0, differ - 1).otherwise(F.size("first")) / 2)
    borders = edges.select("part", F.when(F.col("previous").isNotNull(), shared).otherwise(-1).alias("before"))
    borders = borders.select("part", "before", F.lead("before", 1, -1).over(line).alias("after"))
    return ordered.join(F.broadcast(borders), part == borders["part"]).drop("part")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (conv_id, codes, sizes), one row per distinct prefix of turns.

    ``codes`` has two numbers per turn that tell turns apart, ``sizes`` the
    length of each turn's text; ids must be distinct. A node is named by its
    smallest member ``conv_id`` and its ``depth``. ``n_convs`` conversations
    begin with it, ``n_leaves`` of the nodes under it (itself included) have
    no child, and ``saved_tokens`` is the text length saved under it if every
    shared turn is processed once. ``ends_sha256`` digests the ids of the
    conversations that end there, in ascending order. No conversations give
    no rows, and one without turns belongs to the root alone.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    line = conversations.repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
    # A checkpoint keeps the partitions and their order, which files read back would not.
    ordered = line.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pieces = written(_with_borders(ordered).mapInArrow(_pieces, _PIECES), "trie-pieces")

    crossing = pieces.filter("slot IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    place = F.min(F.struct("block", "parent_slot")).alias("place")
    merged = crossing.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), place, *sums)
    # A digest reads its input in order: lists of ids of one node pass through one task, one at a time.
    lists = crossing.filter("ends <> ''").select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
    digests = spark.createDataFrame(lists.rdd.mapPartitions(_digests), "key binary, ends string")
    merged = written(merged.join(digests, "key", "left").withColumn("ends", F.coalesce("ends", F.lit(_NONE))), "trie-crossing")

    names = crossing.select("block", "slot", "key").join(merged.select("key", F.col("conv_id").alias("known")), "key").drop("key")
    columns = ["conv_id", "depth", *_COUNTS, "ends"]
    whole = pieces.filter("slot IS NULL").select("block", "parent_slot", "parent_conv_id", *columns)
    whole = whole.union(merged.select("place.block", "place.parent_slot", F.lit(None).cast("long"), *columns))
    named = whole.join(names.withColumnRenamed("slot", "parent_slot"), ["block", "parent_slot"], "left")
    return named.select("conv_id", "depth", F.coalesce("parent_conv_id", "known").alias("parent_conv_id"), *_COUNTS, F.col("ends").alias("ends_sha256"))


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, turns as (a, b, size).

    Turns follow their number, null first; equal numbers follow role and the
    way the text begins. A null role or text is empty. Rows without a conv_id
    belong to no conversation. Only codes are brought together, not texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn",
        role.alias("role"),
        F.left(text, F.lit(64)).alias("opening"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), role, text).alias("b"),
        F.length(text).alias("size"),
    )
    listed = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns"))


def share_openings(sequences: DataFrame) -> DataFrame:
    """Give conversations the opening turns of the first conversation of their hundred.

    Conversation c takes 0 to 5 turns, by the checksum of its id, from
    conversation ``c - c % 100`` (none if there isn't one) in place of its own.
    """
    heads = sequences.filter(F.col("conv_id") % GROUP_SIZE == 0).select(F.col("conv_id").alias("head"), F.slice("turns", 1, MOST_SHARED).alias("opening"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)).cast("int")
    joined = sequences.join(heads, F.col("conv_id") - F.col("conv_id") % GROUP_SIZE == F.col("head"), "left").withColumn("taken", taken)
    opening = F.coalesce(F.slice("opening", F.lit(1), F.col("taken")), F.slice("turns", 1, 0))
    return joined.select("conv_id", F.concat(opening, F.slice("turns", F.col("taken") + 1, F.size("turns"))).alias("turns"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of all conversations, with openings shared within each hundred."""
    turns = spark.read.parquet(table_path(tables_dir, "conversations"))
    rebuilt = share_openings(written(turn_sequences(turns), "turn-sequences"))
    codes = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"])))
    return prefix_trie(rebuilt.select("conv_id", codes.alias("codes"), F.transform("turns", lambda t: t["size"]).alias("sizes")))
