"""Approximate nearest neighbours by cosine: NN-descent graph, greedy search.

Vectors are dealt to shards, and each shard gets a graph that gives every
vector its best known neighbours. It starts from blocks of vectors that lie on
the same side of random planes, then improves by NN-descent: neighbours of a
common vector are likely neighbours themselves, so each round brings every
vector's neighbourhood together with a join and compares its members. A pair is
compared once, when one of its links is new.

A search walks the graph of every shard: from vectors on the query's side of
the planes, it repeatedly looks at the neighbours of the best vectors found so
far, until nothing better turns up. A walk stays within one shard, so it runs
in one task, and only what it finds is moved. Shards grow with the square root
of the table, and so does their number. Vectors that occur several times are
one graph node.

How many nodes a walk must keep in view depends on the vectors. So walks for a
sample of the queries are held against a full scan, and widened until they find
nearly all of its neighbours; then all queries walk once.

Graph and walk score single-precision unit vectors in double precision, which
also tells the members of a group of near-equal vectors apart. Nodes that this
rounding could have put in the wrong order are then scored by the exact cosine
of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import written
from tidemark.session import table_path

DEGREE = 16
START_ORDERS = 4
START_BLOCK = 2048
BEAM = 96
# A table of n nodes has about sqrt(n) / SPREAD shards.
SPREAD = 32
# Nodes whose neighbours a walk looks at in one step, and queries that walk together.
STRIDE = 8
_TOGETHER = 32
# Walks widen until they find this share of the neighbours of SAMPLE queries.
RECALL = 0.95
SAMPLE = 256
# Bound on the error of a score of two single-precision unit vectors.
ROUNDING = 1e-6
# Rounds end when fewer than this share of the links is new.
SETTLED = 0.1

_LINKS = "node long, other long, score double"


def _directions(column: pa.Array) -> np.ndarray:
    """Unit vectors of the single-precision ones in ``column``, one per row."""
    stored = np.frombuffer(b"".join(column.to_pylist()), dtype=np.float32).reshape(len(column), -1).astype(np.float64)
    return stored / np.linalg.norm(stored, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) without null ids, and without null, empty, zero or non-finite vectors.

    Of rows that repeat an id, the smallest vector counts.
    """
    vector = F.col("embedding").cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    return embeddings.filter(F.col("vec_id").isNotNull() & ~broken & some).groupBy("vec_id").agg(F.min(vector).alias("vector"))


def distinct_nodes(vectors: DataFrame, copies: int) -> DataFrame:
    """One graph node per distinct vector: node (smallest id), vector, and its ``copies`` smallest ids."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = vectors.withColumn("rank", rank).filter(F.col("rank") <= copies)
    nodes = first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return nodes.select(F.col("ids")[0].alias("node"), "vector", "ids")


def _start_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = np.array(batch.column("vector").to_pylist(), dtype=np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        planes = np.random.default_rng(10).standard_normal((vectors.shape[1], 31 * START_ORDERS))
        sides = (vectors @ planes > 0).reshape(len(vectors), START_ORDERS, 31)
        keys = sides @ (1 << np.arange(31)[::-1])
        columns = [batch.column("node"), pa.array([u.tobytes() for u in units], pa.binary()), pa.array(keys.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["node", "unit", "keys"])


def _links(node: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    """The ``DEGREE`` highest-scored links of each node."""
    order = np.lexsort((other, -score, node))
    node, other, score = node[order], other[order], score[order]
    fresh = np.ones(len(node), dtype=bool)
    fresh[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1])
    node, other, score = node[fresh], other[fresh], score[fresh]
    best = np.arange(len(node)) - np.searchsorted(node, node) < DEGREE
    node, other, score = node[best], other[best], score[best]
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score)], ["node", "other", "score"])


def _start_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, START_BLOCK):
            block = batch.slice(at, START_BLOCK)
            ids, shards = block.column("node").to_numpy(), block.column("shard").to_numpy()
            vectors = _directions(block.column("unit"))
            scores = vectors @ vectors.T
            scores[(ids[:, None] == ids[None, :]) | (shards[:, None] != shards[None, :])] = -np.inf
            top = np.argsort(-scores, axis=1)[:, :DEGREE] if len(ids) <= DEGREE else np.argpartition(-scores, DEGREE, axis=1)[:, :DEGREE]
            row, place = np.nonzero(np.isfinite(np.take_along_axis(scores, top, axis=1)))
            yield _links(ids[row], ids[top[row, place]], scores[row, top[row, place]])


def _compare_neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for at in range(0, batch.num_rows, 256):
            lists = batch.column("near").slice(at, 256)
            sizes = np.array([len(x) for x in lists])
            flat = lists.flatten()
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            unit = _directions(flat.field("unit"))
            padded = np.zeros((len(sizes), sizes.max(), unit.shape[1]))
            padded[row, place] = unit
            ids = np.full(padded.shape[:2], -1, dtype=np.int64)
            ids[row, place] = flat.field("other").to_numpy()
            new = np.zeros(ids.shape, dtype=bool)
            new[row, place] = flat.field("fresh").to_numpy(zero_copy_only=False)
            bound = np.full(ids.shape, np.inf)
            bound[row, place] = flat.field("bound").to_numpy()
            used = np.zeros(ids.shape, dtype=bool)
            used[row, place] = True
            scores = padded @ padded.transpose(0, 2, 1)
            open_ = (new[:, :, None] | new[:, None, :]) & used[:, :, None] & used[:, None, :] & (ids[:, :, None] != ids[:, None, :]) & (scores > bound[:, :, None])
            group, a, b = np.nonzero(open_)
            found.append((ids[group, a], ids[group, b], scores[group, a, b]))
        if found:
            yield _links(*map(np.concatenate, zip(*found, strict=True)))


def _keep_best(links: DataFrame, count: int, by: str = "node") -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "other" if by == "node" else "node"))
    return links.withColumn("rank", rank).filter(F.col("rank") <= count).drop("rank")


def direction_codes(nodes: DataFrame) -> DataFrame:
    """(node, unit, keys, shard): unit vector of each node, its sides of ``START_ORDERS`` sets of planes, and its shard."""
    shards = max(1, math.ceil(math.sqrt(nodes.count()) / SPREAD))
    coded = nodes.select("node", "vector").mapInArrow(_start_keys, "node long, unit binary, keys array<long>")
    return written(coded.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards))), "directions")


def build_graph(directions: DataFrame) -> DataFrame:
    """Links (node, other, score): up to ``DEGREE`` best known neighbours of every node in its shard."""
    units = directions.select("node", "unit")
    orders = directions.select("node", "unit", "shard", F.posexplode("keys").alias("turn", "key"))
    order = ["shard", "turn", "key", "node"]
    start = orders.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_start_blocks, _LINKS)
    pairs = ["node", "other"]
    graph = written(_keep_best(start.groupBy(*pairs).agg(F.max("score").alias("score")), DEGREE).withColumn("fresh", F.lit(True)), "graph")
    while True:
        links, fresh = graph.agg(F.count("*"), F.count_if("fresh")).first()
        if fresh <= SETTLED * links:
            return graph.drop("fresh")
        # A vector may be in many lists; its closest ones are enough to pass news on.
        backward = _keep_best(graph, DEGREE, by="other").select(F.col("other").alias("node"), F.col("node").alias("other"), "fresh")
        around = graph.select("node", "other", "fresh").union(backward).groupBy(*pairs).agg(F.max("fresh").alias("fresh"))
        bound = F.when(F.count("*") >= DEGREE, F.min("score")).otherwise(F.lit(-2.0)).alias("bound")
        details = units.join(graph.groupBy("node").agg(bound), "node").select(F.col("node").alias("other"), "unit", "bound")
        near = around.join(details, "other").groupBy("node").agg(F.collect_list(F.struct("other", "unit", "bound", "fresh")).alias("near"))
        found = near.select("near").mapInArrow(_compare_neighbourhoods, _LINKS)
        merged = graph.select(*pairs, "score", F.lit(False).alias("fresh")).union(found.withColumn("fresh", F.lit(True)))
        merged = merged.groupBy(*pairs).agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
        graph = written(_keep_best(merged, DEGREE), "graph")


def _both_ways(node: np.ndarray, other: np.ndarray, score: np.ndarray, size: int, most: int) -> np.ndarray:
    """Row i: the closest nodes that node i links to or that link to it, filled up with ``size``."""
    pairs = np.unique(np.concatenate([node * size + other, other * size + node]), return_index=True)
    score = np.concatenate([score, score])[pairs[1]]
    node, other = np.divmod(pairs[0], size)
    order = np.lexsort((-score, node))
    node, other = node[order], other[order]
    place = np.arange(len(node)) - np.searchsorted(node, node)
    links = np.full((size, most), size)
    links[node[place < most], place[place < most]] = other[place < most]
    return links


def _entries(keys: np.ndarray, asked: np.ndarray, width: int) -> np.ndarray:
    """For each query, the ``width`` nodes around its place in every order of the nodes."""
    width, found = min(width, len(keys)), []
    for turn in range(keys.shape[1]):
        order = np.argsort(keys[:, turn], kind="stable")
        at = np.searchsorted(keys[order, turn], asked[:, turn]) - width // 2
        found.append(order[np.clip(at, 0, len(order) - width)[:, None] + np.arange(width)])
    return np.concatenate(found, axis=1)


def _walk(units: np.ndarray, links: np.ndarray, asked: np.ndarray, ahead: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, scores) of the ``beam`` best nodes found for each query, best first, starting from those ``ahead``."""
    size, rows = len(units), np.arange(len(asked))[:, None]
    best, scores = np.full((len(asked), beam), size), np.full((len(asked), beam), -np.inf)
    done, met = np.ones(best.shape, dtype=bool), np.zeros((len(asked), size + 1), dtype=bool)
    met[:, size] = True
    while True:
        ahead = np.sort(ahead, axis=1)
        new = ~met[rows, ahead]
        new[:, 1:] &= ahead[:, 1:] != ahead[:, :-1]
        query, place = np.nonzero(new)
        node = ahead[query, place]
        met[query, node] = True
        found = np.full(ahead.shape, -np.inf)
        found[query, place] = np.einsum("ij,ij->i", asked[query], units[node])

        best, scores = np.concatenate([best, ahead], axis=1), np.concatenate([scores, found], axis=1)
        done = np.concatenate([done, ~new], axis=1)
        top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        top = top[rows, np.argsort(-scores[rows, top], axis=1)]
        best, scores, done = best[rows, top], scores[rows, top], done[rows, top]
        if done.all():
            return best, scores
        following = np.argsort(done, axis=1, kind="stable")[:, :STRIDE]
        ahead = np.where(done[rows, following][:, :, None], size, links[np.minimum(best[rows, following], size - 1)]).reshape(len(asked), -1)
        done[rows, following] = True


def _walks(k: int, beam: int, degree: int):
    """The ``k`` + 1 best nodes of a shard for every query, and those that rounding can't tell from the last."""

    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        if shard.num_rows and queries.num_rows:
            shard = shard.sort_by("node").combine_chunks()
            ids, units, near = shard.column("node").to_numpy(), _directions(shard.column("unit")), shard.column("near").combine_chunks()
            node = np.repeat(np.arange(len(ids)), near.value_lengths().fill_null(0).to_numpy())
            flat = near.flatten()
            links = _both_ways(node, np.searchsorted(ids, flat.field("other").to_numpy()), flat.field("score").to_numpy(), len(ids), 2 * degree)
            asked, query_ids = _directions(queries.column("query")), queries.column("query_id").to_numpy()
            keys = [np.array(t.column("keys").to_pylist(), dtype=np.int64) for t in (shard, queries)]
            ahead = _entries(*keys, max(2, beam // 4))
            for at in range(0, len(asked), _TOGETHER):
                some = slice(at, at + _TOGETHER)
                best, scores = _walk(units, links, asked[some], ahead[some], beam)
                last = scores[:, min(k, beam - 1)]
                row, place = np.nonzero(np.isfinite(scores) & (scores >= last[:, None] - ROUNDING))
                found.append((query_ids[some][row], ids[best[row, place]], scores[row, place]))
        return pa.table(dict(zip(("query_id", "node", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return run


def _scan(ids: list[int], entries: list[int], units: list[bytes], k: int):
    """The ``k`` best nodes of each batch for every given query, without its entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = _directions(pa.array(units, pa.binary()))
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = batch.column("node").to_numpy()
            scores = asked @ _directions(batch.column("unit")).T
            scores[np.array(entries)[:, None] == nodes[None, :]] = -np.inf
            top = np.argpartition(-scores, k, axis=1)[:, :k] if len(nodes) > k else np.tile(np.arange(len(nodes)), (len(ids), 1))
            row, place = np.nonzero(np.isfinite(np.take_along_axis(scores, top, axis=1)))
            best = top[row, place]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(ids)[row]), pa.array(nodes[best]), pa.array(scores[row, best])], ["query_id", "node", "score"])

    return run


def sample_neighbours(directions: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The true ``k`` nearest nodes (query_id, node) of up to ``SAMPLE`` rows of ``queries``, by a full scan."""
    rows = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE).select("query_id", "entry", "query").collect()
    if not rows:
        return queries.select("query_id", F.col("entry").alias("node"))
    ids, entries, units = (list(column) for column in zip(*rows, strict=True))
    scanned = directions.select("node", "unit").mapInArrow(_scan(ids, entries, list(map(bytes, units)), k), "query_id long, node long, score double")
    return written(_keep_best(scanned, k, by="query_id").select("query_id", "node"), "sample")


def search(directions: DataFrame, graph: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """Best nodes found for each row of ``queries`` (query_id, query, keys, entry): query_id, node, score.

    ``query`` is a unit vector, ``keys`` are its sides of the planes, and
    ``entry`` is its own node. Links are followed both ways. Each step looks at
    the neighbours of the ``beam`` best nodes found in a shard, as far as they
    are new, and a walk ends when there are none. The beam is doubled until the
    walks of sampled queries find enough of their ``k`` nearest nodes. A wider
    beam also starts from more nodes, in the end from all, so this is reached.
    """
    near = graph.groupBy("node").agg(F.collect_list(F.struct("other", "score")).alias("near"))
    index = written(directions.join(near, "node", "left"), "index")
    shards = directions.select("shard").distinct()

    def walked(some: DataFrame, beam: int) -> DataFrame:
        dealt = some.select("query_id", "query", "keys").crossJoin(F.broadcast(shards))
        both = index.groupBy("shard").cogroup(dealt.groupBy("shard"))
        return both.applyInArrow(_walks(k, beam, DEGREE), "query_id long, node long, score double")

    wanted = sample_neighbours(directions, queries, k)
    total, sample = wanted.count(), queries.join(wanted.select("query_id").distinct(), "query_id", "left_semi")
    while walked(sample, beam).join(wanted, ["query_id", "node"]).count() < RECALL * total:
        beam *= 2
    return written(walked(queries, beam), "found")


def _cosine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.array(batch.column(c).to_pylist(), dtype=np.float64) for c in ("asked", "vector"))
            scores = np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("ids"), pa.array(scores)], ["query_id", "ids", "score"])


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows found for each queried row: query_id, rank, vec_id, score.

    ``queries`` holds vec_ids of ``embeddings`` (vec_id, embedding). A row is
    not its own neighbour, but other rows with an equal vector are. Ties go to
    the smaller vec_id; unusable vectors take no part.
    """
    vectors = written(usable_vectors(embeddings), "usable-vectors")
    nodes = written(distinct_nodes(vectors, k + 1), "nodes")
    directions = direction_codes(nodes)
    asked = vectors.join(queries.select("vec_id").distinct(), "vec_id").join(nodes.select("node", "vector"), "vector")
    asked = asked.join(directions.select("node", "unit", "keys"), "node")
    asked = written(asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), F.col("unit").alias("query"), "keys", F.col("node").alias("entry")), "queries")
    found = search(directions, build_graph(directions), asked, k, max(BEAM, 4 * k))
    # The query's own node is among the best, so the k-th neighbour is the next one after k.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    last = F.nth_value("score", k + 1).over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    best = found.withColumn("last", last).filter(F.col("last").isNull() | (F.col("score") >= F.col("last") - ROUNDING))
    exact = best.select("query_id", "node").join(nodes, "node").join(asked.select("query_id", "asked"), "query_id")
    exact = exact.mapInArrow(_cosine, "query_id long, ids array<long>, score double")
    rows = exact.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    return nearest(embeddings, embeddings.filter("vec_id % 50 = 0"))
