"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature has 32 MinHash
values of 16 bits; similar sets differ in few of them. The 32 places are
split into 8 chunks of 4. If two signatures differ in at most 15 places, some
chunk differs in at most one (pigeonhole), so the signatures agree on that
chunk with one place left out. Enumerating the left-out place gives 4 keys per
chunk, 32 per document, and documents that share a key become candidates.
All pairs within the distance are found; two sets of similarity 0.8 share no
key once in a million pairs.

Candidates are confirmed on the full sets. A key shared by many documents
isn't expanded into pairs: its members are first compared with a central one,
and after that only across groups that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import wordscan
from tidemark.llm.components import components
from tidemark.llm.scratch import written
from tidemark.llm.shingles import sets_of, shingle_sets
from tidemark.session import table_path

PLACES, CHUNK, BITS = 32, 4, 16
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BLOCK = 256
_SLICE = 1 << 14

_random = np.random.Generator(np.random.PCG64(32))
_SALTS = _random.integers(0, 1 << 64, PLACES, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"


def signature_keys(sets: list[np.ndarray]) -> np.ndarray:
    """32 keys per set (none may be empty): chunk, left-out place and the other three values."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((PLACES, len(sets)), dtype=np.uint64)
    for place in range(PLACES):
        hashes = (joined ^ _SALTS[place]) * _FACTORS[place]
        values[place] = wordscan.mix(np.minimum.reduceat(hashes, starts)) & np.uint64((1 << BITS) - 1)
    keys = np.empty((len(sets), PLACES), dtype=np.uint64)
    for place in range(PLACES):
        key = np.full(len(sets), place, dtype=np.uint64)
        for other in range(place // CHUNK * CHUNK, place // CHUNK * CHUNK + CHUNK):
            if other != place:
                key = key << np.uint64(BITS) | values[other]
        keys[:, place] = key
    return keys


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in wordscan.blocks(batches):
            sets = shingle_sets(data, offsets, words)
            full = [i for i, s in enumerate(sets) if len(s)]
            sets = [sets[i] for i in full]
            if not full:
                continue
            keys = signature_keys(sets)
            codes = [(np.bitwise_xor.reduce(wordscan.mix(s)), np.add.reduce(wordscan.mix(~s))) for s in sets]
            whole = np.array(codes, dtype=np.uint64).view(np.int64)
            columns = [
                rows.column("doc_id").take(pa.array(full)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(whole[:, 0]),
                pa.array(whole[:, 1]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * PLACES), pa.array(keys.ravel().view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return run


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _confirm(percent: int):
    """Pairs (low, high) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("low_set"), batch.column("high_set"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(bool(_similar(common, len(a), len(b), percent)))
            yield batch.select(["low", "high"]).filter(pa.array(linked, pa.bool_()))

    return run


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    sets = left + right
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _SLICE):
        a, b = np.searchsorted(column, [start, start + _SLICE])
        holds = np.zeros((len(sets), _SLICE), dtype=np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        common += holds[: len(left)] @ holds[len(left) :].T
    return common


def _compare_blocks(percent: int):
    """Links between the documents of two blocks that are in different groups."""

    def read(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        values = block.values
        return (*(values.field(c).to_numpy() for c in ("node", "group")), [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in values.field("shingles")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for apart, members in zip(batch.column("apart"), batch.column("members"), strict=True):
                (a, a_group, a_sets), (b, b_group, b_sets) = read(apart), read(members)
                sizes = [np.array([len(s) for s in sets]) for sets in (a_sets, b_sets)]
                linked = _similar(common_counts(a_sets, b_sets), sizes[0][:, None], sizes[1][None, :], percent)
                i, j = np.nonzero(linked & (a_group[:, None] != b_group[None, :]))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a[i], b[j])), pa.array(np.maximum(a[i], b[j]))], ["low", "high"])

    return run


def _links_across(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that comparing with the centre alone leaves out.

    ``grouped`` has node, group, centre and centre_group. Documents that are
    not in their centre's group are compared, in blocks of bounded size, with
    all documents around that centre; pairs within a group need no look.
    """
    apart = F.col("group") != F.col("centre_group")
    around = grouped.groupBy("centre").agg(F.count("*").alias("size"), F.count_if(apart).alias("apart")).filter("apart > 0 AND size > 2").drop("apart")
    rows = grouped.join(around, "centre").join(sets, "node").withColumn("outside", apart)
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)).alias("block")
    entry = F.collect_list(F.struct("node", "group", "shingles"))
    members = rows.groupBy("centre", block).agg(entry.alias("members")).drop("block")
    outside = rows.filter("outside").groupBy("centre", block).agg(entry.alias("apart")).drop("block")
    return written(outside.join(members, "centre").mapInArrow(_compare_blocks(percent), "low long, high long").distinct(), "links-across")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of ``words``-word shingles have a
    similarity (common by all) of at least ``percent``; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks that document. A text
    without words is linked with nothing. Rows that repeat an id are one
    document. A row without an id can't be linked; it has no component and
    is kept.
    """
    docs = docs.select("doc_id", "text")
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    signed = written(docs.mapInArrow(_sign(words), _SIGNED), "signatures")
    # Documents with equal sets are one node from here on: the smallest of them.
    alike = signed.filter("doc_id IS NOT NULL").groupBy("set_a", "set_b")
    nodes = written(alike.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")), "distinct-sets")
    members = nodes.select(F.explode("keys").alias("key"), "node", "n")
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    met = written(members.join(sizes, "key"), "shared-keys")
    # The centre of a key is the member that shares its keys with most others: the text that copies come from.
    known_by = met.groupBy("node").agg(F.sum("size").alias("known_by"))
    met = met.drop("size").join(known_by, "node")
    order = F.struct("known_by", -F.col("node"), "n")
    centres = met.groupBy("key").agg(F.max(order).alias("c")).select("key", (-F.col("c.col2")).alias("centre"), F.col("c.n").alias("centre_n"))
    met = written(met.drop("known_by").join(centres, "key"), "centred-keys")

    def fits(a: str, b: str):
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    # One more pass over the texts gives the full sets of all candidates.
    candidates = met.select(F.col("node").alias("doc_id")).distinct()
    sets = written(sets_of(known, candidates, words), "shingle-sets")
    pairs = met.filter("node <> centre").filter(fits("n", "centre_n")).select(F.col("centre").alias("low"), F.col("node").alias("high")).distinct()
    low, high = sets.toDF("low", "low_set"), sets.toDF("high", "high_set")
    near = written(pairs.join(high, "high").join(low, "low").mapInArrow(_confirm(percent), "low long, high long").distinct(), "confirmed-pairs")

    group = components(near)
    grouped = met.select("node", "centre").distinct().join(group, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    centre_group = group.select(F.col("node").alias("centre"), F.col("component").alias("centre_group"))
    grouped = written(grouped.join(centre_group, "centre", "left").withColumn("centre_group", F.coalesce("centre_group", "centre")), "grouped-keys")
    far = _links_across(grouped, sets, percent)
    copies = signed.join(nodes.select("set_a", "set_b", "node"), ["set_a", "set_b"]).select(F.col("node").alias("low"), F.col("doc_id").alias("high"))
    group = written(components(near.union(far).union(copies)), "document-groups")
    counts = signed.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    found = counts.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    result = docs.select("doc_id").join(found, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return result.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on two-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=2)
