"""Exact similarity join of documents in the metric space of Jaccard distances.

The distance of two shingle sets is 1 - common / all, which obeys the triangle
inequality. Pivots, central documents, cut a region of the space into the
cells of the nearest pivot. If x and y are at most r apart and y lies in the
cell of pivot p, then x is at most 2r farther from p than from its own pivot;
a copy of x goes to that cell too. So every pair within r meets in a cell, and
cells are cut again until they are small enough to compare directly.

Texts are mostly as far from each other as can be, so pivots alone would leave
nearly all of a corpus in every cell. The join therefore starts in regions
that hold only documents with something in common: the shingles of each set
are dealt by hash to so many parts that two sets within r differ in fewer
parts than there are. They agree on some part, whose content is the key of a
region. This too is exact, and a passage that many documents share seldom
fills a part on its own.

Documents that links already join need no more comparing. What is left after
a round are regions with several groups, and only those are cut further.

Comparing all documents of a cell needs no texts at first. Each set has a
sketch: shingles are dealt by hash to bits, and a bit tells whether it got an
odd number of them. Sketches differ in at most as many bits as their sets in
shingles, so a pair whose sketches differ in more can't link. Only the few
pairs that are left are measured on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import wordscan
from tidemark.llm.components import components
from tidemark.llm.packing import pack_texts, unpacked
from tidemark.llm.scratch import written
from tidemark.llm.shingles import shingle_sets
from tidemark.session import table_path

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
PIVOTS = 8
SMALL_CELL = 1024
WIDTH = 1.6
SKETCH_BITS = 1024
_ROWS = 256
_PAIRS = 1 << 22
_SLICE = 1 << 15

_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary"
_SALT = np.uint64(0x5851F42D4C957F2D)


class Parts:
    """How sets of each size are dealt to parts, so that similar sets agree on one they both keep.

    Sizes fall into classes, each up to ``WIDTH`` times as large as the last. The smaller of two similar sets decides the
    class; the larger one is at most one class above. If sets of a class can
    differ in k shingles, they are dealt to k + 1 + s parts: s + 1 parts are
    then equal, so each set may leave out its s smallest parts.
    """

    def __init__(self, percent: int, largest: int) -> None:
        lows = [1]
        while lows[-1] <= largest:
            lows.append(max(lows[-1] * 100 // percent + 1, int(lows[-1] * WIDTH)))
        self.low = np.array(lows)
        small = self.low[1:] - 1
        most = small + small * 100 // percent
        self.differ = (100 - percent) * most // (100 + percent)
        self.spare = self.differ // 4
        self.percent = percent

    def classes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(set, class) of every dealing: a set's own class and, where a similar set may be in it, the one below."""
        own = np.searchsorted(self.low, sizes, side="right") - 1
        below = np.flatnonzero((own > 0) & (100 * (self.low[own] - 1) >= self.percent * sizes))
        return np.concatenate([np.arange(len(sizes)), below]), np.concatenate([own, own[below] - 1])


def part_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, number of keys per set) of non-empty sets; sets of that similarity share a key."""
    sizes = np.array([len(s) for s in sets])
    parts = Parts(percent, int(sizes.max()))
    which, level = parts.classes(sizes)
    order = np.argsort(which, kind="stable")
    which, level = which[order], level[order]
    count = parts.differ[level] + 1 + parts.spare[level]
    base = np.cumsum(count) - count

    joined, first = np.concatenate(sets), np.cumsum(sizes) - sizes
    dealing = np.repeat(np.arange(len(which)), sizes[which])
    place = np.arange(len(dealing)) - np.repeat(np.cumsum(sizes[which]) - sizes[which], sizes[which])
    shingles = wordscan.mix(joined[first[which[dealing]] + place] ^ (_SALT * (level[dealing] + 1).astype(np.uint64)))
    part = base[dealing] + (shingles % count[dealing].astype(np.uint64)).astype(np.int64)
    held = np.bincount(part, minlength=int(count.sum()))
    codes = np.zeros(len(held), dtype=np.uint64)
    np.add.at(codes, part, wordscan.mix(shingles))

    # Leave out the smallest parts of each dealing, by size and then by number.
    owner = np.repeat(np.arange(len(which)), count)
    number = np.arange(len(owner)) - base[owner]
    order = np.lexsort((number, held, owner))
    kept = order[number >= parts.spare[level[owner]]]
    kept.sort()
    label = (level[owner[kept]].astype(np.uint64) << np.uint64(40)) + number[kept].astype(np.uint64)
    return wordscan.mix(codes[kept] ^ wordscan.mix(label + np.uint64(1))), np.bincount(which[owner[kept]], minlength=len(sets))


def sketches(sets: list[np.ndarray]) -> list[bytes]:
    """Parities of the hashed shingles of each set, in ``SKETCH_BITS`` bits or, doubled until there is one for each shingle, more."""
    sizes = np.array([len(s) for s in sets])
    bits = SKETCH_BITS << np.ceil(np.log2(np.maximum(sizes / SKETCH_BITS, 1))).astype(np.int64)
    first = np.cumsum(bits) - bits
    places = wordscan.mix(np.concatenate(sets) + _SALT) & np.repeat(bits - 1, sizes).astype(np.uint64)
    held = np.bincount(places.astype(np.int64) + np.repeat(first, sizes), minlength=int(bits.sum()))
    packed = np.packbits((held & 1).astype(np.uint8))
    return [packed[a // 8 : (a + n) // 8].tobytes() for a, n in zip(first.tolist(), bits.tolist(), strict=True)]


def _sign(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wordscan.blocks(batches):
            sets = shingle_sets(data, offsets, words)
            full = [i for i, s in enumerate(sets) if len(s)]
            if not full:
                continue
            sets = [sets[i] for i in full]
            keys, counts = part_keys(sets, percent)
            whole = np.array([(np.bitwise_xor.reduce(wordscan.mix(s)), np.add.reduce(wordscan.mix(~s))) for s in sets], dtype=np.uint64).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            columns = [
                rows.column("doc_id").take(pa.array(full)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(whole[:, 0]),
                pa.array(whole[:, 1]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64))),
                pa.array(sketches(sets), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"])

    return run


def _sets(packed: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The shingle set of each packed text."""
    for _, data, offsets in wordscan.blocks(unpacked([pa.RecordBatch.from_arrays([packed], ["text"])])):
        yield from shingle_sets(data, offsets, words)


def _measure(words: int):
    """Add the number of common and of all shingles of two texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                # Rows come pivot by pivot, so few pivots have to be read.
                pivots = rows.column("pivot_text").dictionary_encode()
                known = list(_sets(pivots.dictionary, words))
                common, total = [], []
                for a, b in zip(_sets(rows.column("node_text"), words), pivots.indices.to_pylist(), strict=True):
                    both = np.sort(np.concatenate([a, known[b]]), kind="stable")
                    common.append(int(np.count_nonzero(both[1:] == both[:-1])))
                    total.append(len(both) - common[-1])
                columns = [rows.column("node"), rows.column("pivot"), pa.array(common, pa.int64()), pa.array(total, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["node", "pivot", "common", "total"])

    return run


def _distances(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Measured ``pairs`` (node, pivot)."""
    pairs = written(pairs.distinct(), "pairs")
    joined = pairs.join(texts.toDF("node", "node_text"), "node").join(texts.toDF("pivot", "pivot_text"), "pivot")
    return joined.mapInArrow(_measure(words), "node long, pivot long, common long, total long")


class _Members:
    """The documents of some blocks, one after the other; block i has ``first[i]:first[i + 1]``."""

    def __init__(self, blocks: pa.ListArray) -> None:
        self.first = np.concatenate([[0], np.cumsum(pc.list_value_length(blocks).to_numpy())])
        rows = blocks.flatten()
        self.node, self.group, self.size = (rows.field(c).to_numpy() for c in ("node", "group", "n"))
        sketch = rows.field("sketch")
        self.words = pc.binary_length(sketch).to_numpy() // 8
        self._sketch = sketch

    def sketches(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """(matrix, row in it of each document) of the sketches of that length and of longer ones, folded to it."""
        place = np.full(len(self.words), -1)
        found, rows = [np.zeros((0, words), dtype=np.uint64)], 0
        for length in np.unique(self.words[self.words >= words]).tolist():
            which = np.flatnonzero(self.words == length)
            place[which] = np.arange(rows, rows + len(which))
            rows += len(which)
            part = np.frombuffer(b"".join(self._sketch.take(pa.array(which)).to_pylist()), dtype=np.uint64)
            found.append(np.bitwise_xor.reduce(part.reshape(len(which), -1, words), axis=1))
        return np.concatenate(found), place


def _possible_pairs(a: _Members, b: _Members, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of a, row of b) within a block that are in different groups and may link; each once if ``a`` is ``b``."""
    block = np.repeat(np.arange(len(a.first) - 1), np.diff(a.first))
    start = np.arange(1, len(block) + 1) if a is b else b.first[block]
    ends = np.cumsum(b.first[block + 1] - start)
    known = {int(w): (a.sketches(int(w)), b.sketches(int(w))) for w in np.union1d(a.words, b.words)}
    lefts, rights = [], []
    for at in range(0, int(ends[-1]) if len(ends) else 0, _SLICE):
        pair = np.arange(at, min(at + _SLICE, int(ends[-1])))
        i = np.searchsorted(ends, pair, side="right")
        j = b.first[block[i] + 1] - (ends[i] - pair)
        fits = (a.group[i] != b.group[j]) & (100 * np.minimum(a.size[i], b.size[j]) >= percent * np.maximum(a.size[i], b.size[j]))
        i, j = i[fits], j[fits]
        length = np.minimum(a.words[i], b.words[j])
        for words in np.unique(length).tolist():
            (left, left_row), (right, right_row) = known[words]
            x, y = i[length == words], j[length == words]
            differ = np.bitwise_count(left[left_row[x]] ^ right[right_row[y]]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (a.size[x] + b.size[y])
            lefts.append(x[near])
            rights.append(y[near])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *lefts]), np.concatenate([none, *rights])


def _to_hubs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs of each document, the one with the document that has most pairs."""
    node, other = np.concatenate([left, right]), np.concatenate([right, left])
    _, which, count = np.unique(node, return_inverse=True, return_counts=True)
    pairs = count[which]
    of_other = np.concatenate([pairs[len(left) :], pairs[: len(left)]])
    order = np.lexsort((other, of_other, node))
    last = order[np.append(node[order[1:]] != node[order[:-1]], True)] if len(order) else order
    return node[last], other[last]


def _screen(percent: int, hubs: bool):
    """Pairs (node, pivot) that may link, within the blocks of one column or across those of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [pc.list_value_length(c).to_numpy().astype(np.int64) for c in batch.columns]
            work = np.cumsum(sizes[0] * sizes[-1]) // _PAIRS
            cuts = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                members = [_Members(c.slice(start, end - start)) for c in batch.columns]
                a, b = members[0], members[-1]
                i, j = _possible_pairs(a, b, percent)
                x, y = _to_hubs(a.node[i], b.node[j]) if hubs else (a.node[i], b.node[j])
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], ["node", "pivot"])

    return run


def _open_cells(cells: DataFrame, links: DataFrame) -> DataFrame:
    """``cells`` that still hold several groups, each set of documents once, with ``group`` and ``size``."""
    known = cells.join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    known = written(known, "grouped-cells")
    code = F.bit_xor(F.xxhash64("node")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("b")
    about = known.groupBy("cell").agg(F.count("*").alias("size"), F.min("group").alias("low"), F.max("group").alias("high"), *code)
    chosen = about.filter("low < high").groupBy("size", "a", "b").agg(F.min("cell").alias("cell")).select("cell", "size")
    return written(known.join(chosen, "cell"), "open-cells")


def _near(measured: DataFrame, percent: int) -> DataFrame:
    linked = measured.filter((100 * F.col("common") >= percent * F.col("total")) & (F.col("node") != F.col("pivot")))
    return linked.select(F.col("pivot").alias("low"), F.col("node").alias("high"))


def _possible_links(cells: DataFrame, sketched: DataFrame, percent: int, small: int, hubs: bool = False) -> DataFrame:
    """Pairs (node, pivot) across the groups of each cell that may link, found in blocks of about ``small`` documents.

    With ``hubs``, every document that may link comes with one partner only, which may link with many.
    """
    many = F.ceil(F.col("size") / small).alias("many")
    block = F.pmod(F.xxhash64("node"), many).alias("block")
    held = F.collect_list(F.struct("node", "group", "n", "sketch")).alias("held")
    blocks = written(cells.join(sketched, ["node", "n"]).groupBy("cell", many, block).agg(held), "cell-blocks")
    large = blocks.filter("many > 1").drop("many")
    across = large.toDF("cell", "i", "left").join(large.toDF("cell", "j", "right"), "cell").filter("i < j").select("left", "right")
    pairs = [df.mapInArrow(_screen(percent, hubs), "node long, pivot long") for df in (blocks.select("held"), across)]
    return written(pairs[0].union(pairs[1]).distinct(), "possible-links")


def _links_within(cells: DataFrame, links: DataFrame, sketched: DataFrame, texts: DataFrame, words: int, percent: int, small: int) -> DataFrame:
    """``links`` and all further links between the groups of each cell that join groups.

    Measuring every document against a hub joins most of a large family of
    copies, so that its other pairs need no measuring.
    """
    tried = _possible_links(cells, sketched, percent, small, hubs=True)
    links = written(links.union(_near(_distances(tried, texts, words), percent)), "links")
    may_link = tried.select("node").union(tried.select("pivot")).distinct()
    apart = _open_cells(cells.drop("group", "size").join(may_link, "node", "left_semi"), links)
    rest = _possible_links(apart, sketched, percent, small).join(tried, ["node", "pivot"], "left_anti")
    return written(links.union(_near(_distances(rest, texts, words), percent)), "links")


def _central(cells: DataFrame, pivots: int) -> DataFrame:
    """(cell, pivot): the most central document of each of the largest groups."""
    groups = cells.groupBy("cell", "group").agg(F.count("*").alias("n"), F.max(F.struct("weight", "node")).alias("central"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("n"), F.desc("central")))
    return groups.withColumn("rank", rank).filter(F.col("rank") <= pivots).select("cell", F.col("central.node").alias("pivot"))


def _cut(cells: DataFrame, chosen: DataFrame, texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(links to the pivots, new cells) of ``cells``, whose pivots are in ``chosen`` (cell, pivot).

    Within the cell of a pivot, documents are dealt once more by their
    distance from it, in rings 2r wide with a margin of r. A pivot has met
    its whole cell and needs no new one.
    """
    pairs = written(cells.join(chosen, "cell"), "pivot-pairs")
    measured = written(_distances(pairs.select("node", "pivot"), texts, words), "pivot-distances")
    # A little more than r, so that rounding loses no one.
    reach = (100 - percent) / 100 + 1e-9
    placed = pairs.join(measured.select("node", "pivot", (1 - F.col("common") / F.col("total")).alias("away")), ["node", "pivot"])
    home = placed.groupBy("cell", "node").agg(F.min("away").alias("home")).filter("home > 0")
    inside = placed.join(home, ["cell", "node"]).filter(F.col("away") <= F.col("home") + 2 * reach)
    ring = F.floor(F.col("away") / (2 * reach))
    rings = F.when(F.col("away") - ring * 2 * reach <= reach, F.array(ring, ring - 1)).otherwise(F.array(ring))
    dealt = inside.withColumn("ring", F.explode(rings)).filter("ring >= 0")
    new = dealt.select(F.xxhash64("cell", "pivot", "ring").alias("cell"), "node", "n", "weight", F.col("size").alias("was"))
    return _near(measured, percent), written(new, "cells")


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, pivots: int = PIVOTS, small: int = SMALL_CELL) -> DataFrame:
    """Groups of linked documents of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link if their sets of ``words``-word shingles have at least
    ``percent`` percent of all their shingles in common; no link is missed.
    ``component_id`` is the smallest id reachable over links. A text without
    words has no shingles and links with nothing. Rows that repeat an id are
    one document, linked by any of its texts; a row without an id links with
    nothing and has no component.

    Cells of up to ``small`` documents are compared directly, by their
    sketches. So are larger ones that pivots can't cut, because their documents
    are equally far from each other: that work grows with the square of the cell.
    """
    docs = docs.select("doc_id", "text")
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    signed = written(known.mapInArrow(_sign(words, percent), _SIGNED).withColumn("row", F.monotonically_increasing_id()), "part-keys")
    # Documents with equal sets are one node from here on: the smallest of them. Keys of the others needn't move.
    first = signed.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    rows = signed.select("set_a", "set_b", "doc_id", "row").join(first, ["set_a", "set_b"])
    copies = written(rows.filter("row <> first.row").select("row", "doc_id", F.col("first.doc_id").alias("node")), "equal-sets")
    nodes = signed.join(copies.select("row"), "row", "left_anti").select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "keys", "sketch")

    # Documents that agree on a part form a region. A set has many parts, so even a very common one is a small share of the rows.
    regions = nodes.select(F.explode("keys").alias("cell"), "node", "n").withColumn("size", F.count("*").over(Window.partitionBy("cell")))
    met = written(regions.filter("size > 1").distinct(), "shared-parts")
    weights = met.groupBy("node").agg(F.sum("size").alias("weight"))
    cells = written(met.join(weights, "node"), "regions")
    # Compressed texts are about a third of their shingle sets, so these are built where they are compared.
    texts = written(pack_texts(known).join(weights.select(F.col("node").alias("doc_id")), "doc_id").toDF("node", "text"), "packed-texts")
    sketched = written(nodes.select("node", "n", "sketch").join(weights.select("node"), "node"), "sketches")

    # The first pivot of a region is its most central document: copies link with the text they come from.
    centres = cells.groupBy("cell").agg(F.max(F.struct("weight", "node")).alias("c")).select("cell", F.col("c.node").alias("pivot"))
    found, cells = _cut(cells, centres, texts, words, percent)
    links = written(found, "links")
    while True:
        left = _open_cells(cells, links)
        few, even = F.col("size") <= small, 2 * F.col("size") > F.col("was")
        links = _links_within(left.filter(few | even), links, sketched, texts, words, percent, small)
        # Cutting goes on while it at least halves a cell.
        large = left.filter(~few & ~even).drop("was")
        if large.isEmpty():
            break
        found, cells = _cut(large, _central(large, pivots), texts, words, percent)
        links = written(links.union(found), "links")

    counts = signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    equal = copies.select(F.col("node").alias("low"), F.col("doc_id").alias("high"))
    group = written(components(links.union(equal)), "document-groups").withColumnRenamed("node", "doc_id")
    found = docs.select("doc_id").join(counts.join(group, "doc_id", "left"), "doc_id", "left")
    return found.select("doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and similarity group of every document."""
    return similar_documents(spark.read.parquet(table_path(tables_dir, "documents")))
