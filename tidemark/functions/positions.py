"""1-based positions in a total order, computed without a single-task window.

A window ordered over the whole table would run in one task. Here the rows
are range-sorted across partitions, each row takes an id that encodes its
partition and its index inside it, and the rows are written to the shared
checkpoint folder so both uses below see the same partitioning. A small
table of per-partition counts (one row per partition) gives each partition
its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

_INDEX_BITS = 33


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` (which must be total)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _INDEX_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    index = F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    joined = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.withColumn(name, (F.col("_before") + index + 1).cast("bigint")).drop(
        "_row_id", "_part", "_before"
    )


def totals_before(df: DataFrame, groups: list[str], order: str, values: list[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of each value over the rows of the same group with a smaller ``order``.

    ``order`` is unique within a group. A window over a whole group would run
    in one task; here each sorted partition adds up its own rows, and one row
    per group and partition tells what lies before it.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*groups, order).withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _INDEX_BITS)).checkpoint(eager=True)
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ordered.groupBy(*groups, "_part").agg(*[F.sum(v).alias(v) for v in values])
    offsets = sums.select(*groups, "_part", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_offset") for v in values])
    within = Window.partitionBy(*groups, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = ordered.join(F.broadcast(offsets), [*groups, "_part"])
    before = {f"{v}_before": F.col(f"_{v}_offset") + F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values}
    return joined.withColumns(before).drop("_part", *[f"_{v}_offset" for v in values])
