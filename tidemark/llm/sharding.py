"""Balanced sharding on a consistent-hash ring with bounded loads.

Each shard owns many points (virtual nodes) of a hash ring. A text's hash
gives its place on the ring; its shard is the owner of the next point
clockwise, unless that shard is full, in which case it moves on to the next
shard that has room. Equal texts share a place, so they stay together until
a shard fills up.

The unit that moves is a *cell*: one ring slot, split by document id so that
one very common text cannot be a single unmovable block. There are
``SLOTS * GRAINS`` cells whatever the size of the corpus, so their totals fit
on the driver, where the ring is walked once; everything per document is a
column expression.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import written
from tidemark.session import table_path

SLOTS = 1024
GRAINS = 64
VIRTUAL_NODES = 64


def _ring(shards: int) -> list[tuple[float, int]]:
    def place(shard: int, node: int) -> float:
        digest = blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") / 2**64 * SLOTS

    return sorted((place(s, v), s) for s in range(shards) for v in range(VIRTUAL_NODES))


def _preferences(shards: int) -> list[list[int]]:
    """For every slot, the shards in the order in which the ring meets them clockwise."""
    ring = _ring(shards)
    orders = []
    for slot in range(SLOTS):
        at = bisect_left(ring, (slot, -1))
        orders.append(list(dict.fromkeys(s for _, s in ring[at:] + ring[:at])))
    return orders


def place_cells(sizes: dict[int, int], shards: int, slack: float) -> dict[int, int]:
    """Shard of each cell; no load passes the mean by more than ``slack`` unless a cell fits nowhere.

    Large cells are placed first, so that small ones fill the gaps; a cell
    that fits nowhere goes to the emptiest shard.
    """
    room = [sum(sizes.values()) / shards * (1 + slack)] * shards
    orders = _preferences(shards)
    placed = {}
    for cell, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        fitting = (s for s in orders[cell // GRAINS] if room[s] >= size)
        shard = next(fitting, None)
        if shard is None:
            shard = max(range(shards), key=lambda s: (room[s], -s))
        room[shard] -= size
        placed[cell] = shard
    return placed


def _lookup(values: dict[int, int], cell: Column) -> Column:
    """``values[cell]`` as an array literal of one entry per cell."""
    array = json.dumps([values.get(i, 0) for i in range(SLOTS * GRAINS)])
    return F.get(F.from_json(F.lit(array), "array<bigint>"), cell)


def shard_documents(docs: DataFrame, shards: int = 16, slack: float = 0.002) -> DataFrame:
    """Shard and gapless slot of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 1 (null text: 1). Null ids and
    repeated rows are placed like any other row and each takes a slot.
    """
    text = F.coalesce("text", F.lit(""))
    slot = F.pmod(F.xxhash64(text), F.lit(SLOTS))
    grain = F.pmod(F.xxhash64("doc_id", F.lit("grain")), F.lit(GRAINS))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            (slot * GRAINS + grain).cast("int").alias("cell"),
        ),
        "shard-rows",
    )
    cells = {r.cell: r for r in rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    placed = place_cells({c: r["size"] for c, r in cells.items()}, shards, slack)
    filled, first_slot = [0] * shards, {}
    for cell in sorted(placed):
        first_slot[cell] = filled[placed[cell]]
        filled[placed[cell]] += cells[cell]["rows"]
    in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size"))
    return rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        _lookup(placed, F.col("cell")).cast("int").alias("shard"),
        (_lookup(first_slot, F.col("cell")) + in_cell - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(table_path(tables_dir, "documents")))
