"""Centroid clustering of vectors by Lloyd's method, with the dimensions dealt to shards.

Vectors are quantised to integers, so all sums and distances are exact and
reruns agree. They are stored as blocks of rows, each cut into slices of
``SLICE_COLUMNS`` columns; a slice is the unit of work. In each round

1. every slice gives its share of the squared distances to the matching slice
   of all centroids, ``reduceByKey`` adds the shares of a block, and the
   smallest total is each vector's cluster;
2. the clusters go back to the block's slices, every shard adds up its own
   columns, and so updates its own slice of the centroids.

No task ever holds a whole vector, so the width of the vectors is no limit.
The slices are dealt out once and stay where they are: a round only moves
distances and cluster numbers. The driver sees the centroids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import written
from tidemark.session import table_path

SCALE = 1024
BLOCK_ROWS = 2048
SLICE_COLUMNS = 16

_ASSIGNED = "vec_id long, cluster int, distance long"


def _pack(dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of usable vectors: number, ids and one packed integer matrix per slice of columns."""
    # Beyond this, a squared distance could leave the range of a long.
    most = int((2**63 / dims) ** 0.5 / 2) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                vectors = batch.column("embedding")
                fits = pc.and_(batch.column("vec_id").is_valid(), pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False))
                batch = batch.filter(fits)
                flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                matrix = flat.reshape(-1, dims)
                good = np.isfinite(matrix).all(axis=1)
                matrix = np.floor(matrix[good] * SCALE)
                if not len(matrix):
                    continue
                if np.abs(matrix).max() > most:
                    raise ValueError(f"components beyond {most // SCALE} have no exact distance")
                matrix = matrix.astype(np.int64)
                slices = [np.ascontiguousarray(matrix[:, a : a + SLICE_COLUMNS]).tobytes() for a in range(0, dims, SLICE_COLUMNS)]
                ids = batch.column("vec_id").to_numpy(zero_copy_only=False)[good].astype(np.int64)
                columns = [batch.column("_row").slice(0, 1), pa.array([ids.tobytes()]), pa.array([slices], pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "slices"])

    return run


def _first_centroids(vectors: DataFrame, k: int, dims: int) -> np.ndarray:
    """The k usable vectors whose numbered ids have the smallest digests, in that order."""
    x = F.col("embedding")
    usable = (F.size(x) == dims) & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("start")
    rank = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256).alias("rank")
    rows = vectors.filter(usable & F.col("vec_id").isNotNull()).select(rank, whole).orderBy("rank", "start").limit(k).collect()
    return np.array([r["start"] for r in rows], dtype=np.int64).reshape(len(rows), dims)


def _matrix(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.int64).reshape(-1, columns)


def _shares(parts: list[np.ndarray]):
    """Squared distances of a slice's rows to each centroid, over the slice's own columns."""

    def share(item: tuple[tuple[int, int], bytes]) -> tuple[int, np.ndarray]:
        (shard, block), data = item
        centres = parts[shard]
        rows = _matrix(data, centres.shape[1])
        return block, np.stack([np.square(rows - c).sum(axis=1) for c in centres])

    return share


def _column_sums(columns: list[int], k: int):
    """Per shard: for each cluster the sum of its rows, with their number as a last column."""

    def sums(item: tuple[tuple[int, int], tuple[bytes, np.ndarray]]) -> tuple[int, np.ndarray]:
        (shard, _), (data, clusters) = item
        rows = _matrix(data, columns[shard])
        total = np.zeros((k, columns[shard] + 1), dtype=np.int64)
        np.add.at(total[:, :-1], clusters, rows)
        total[:, -1] = np.bincount(clusters, minlength=k)
        return shard, total

    return sums


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, clusters, distances in zip(*(batch.column(c) for c in ("ids", "clusters", "distances")), strict=True):
            columns = [np.frombuffer(x.as_buffer(), dtype=kind) for x, kind in ((ids, np.int64), (clusters, np.int32), (distances, np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, k: int = 8, dims: int = 64, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, embedding); returns (vec_id, cluster, distance) and the final centroids.

    Components are taken as ``floor(1024 * x)``. Rows without an id, and
    vectors that are null, have another length than ``dims`` or hold a null or
    non-finite component, take no part. Equal distances go to the smaller
    cluster number, and a cluster that loses all vectors keeps its centroid.
    With fewer than ``k`` vectors there are as many clusters as vectors; rows
    that repeat an id count one by one. ``distance`` is the squared distance.
    ``k * dims`` numbers must fit on the driver; components that are too large
    for exact distances raise an error.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    centres = _first_centroids(vectors, k, dims)
    if not len(centres):
        return spark.createDataFrame([], _ASSIGNED), centres
    numbered = vectors.withColumn("_row", F.monotonically_increasing_id())
    packed = written(numbered.mapInArrow(_pack(dims), "block long, ids binary, slices array<binary>"), "vector-blocks")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = packed.select("block", F.posexplode("slices")).rdd.map(lambda r: ((r[1], r[0]), bytes(r[2]))).partitionBy(partitions)
    cuts = range(0, dims, SLICE_COLUMNS)
    columns = [min(SLICE_COLUMNS, dims - a) for a in cuts]

    def distances(centres: np.ndarray):
        parts = [centres[:, a : a + SLICE_COLUMNS] for a in cuts]
        return slices.map(_shares(parts)).reduceByKey(np.add, partitions)

    for _ in range(rounds):
        nearest = distances(centres).mapValues(lambda d: d.argmin(axis=0))
        to_shards = nearest.flatMap(lambda item: [((shard, item[0]), item[1]) for shard in range(len(columns))])
        members = slices.join(to_shards.partitionBy(partitions), partitions)
        totals = members.map(_column_sums(columns, len(centres))).reduceByKey(np.add, len(columns)).collectAsMap()
        sums = np.concatenate([totals[shard][:, :-1] for shard in range(len(columns))], axis=1)
        counts = totals[0][:, -1:]
        moved = np.where(counts > 0, sums // np.maximum(counts, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    last = distances(centres).map(lambda item: (item[0], item[1].argmin(axis=0).astype(np.int32).tobytes(), item[1].min(axis=0).tobytes()))
    found = spark.createDataFrame(last, "block long, clusters binary, distances binary")
    return found.join(packed.select("block", "ids"), "block").mapInArrow(_expand, _ASSIGNED), centres


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, squared distance and cluster totals of every usable embedding."""
    found, centres = cluster_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    found = written(found, "vector-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centres.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(r["cluster_inertia"] for r in sums)
    of_cluster = {r["cluster"]: r["cluster_inertia"] for r in sums}
    about = spark.createDataFrame([(i, of_cluster.get(i), inertia, d) for i, d in digests], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
