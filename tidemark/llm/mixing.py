"""Mix sources to target weights by repeating or dropping whole documents.

A source whose target is ``c`` times its size needs ``c`` copies of each
document on average. Every document gets the whole part of ``c``; the
fraction is settled by pivotal dependent rounding: two documents exchange
words of probability, in a random direction, until one of them is surely in
or surely out, and the undecided one meets the next. An exchange keeps the
expected words, so a source ends within one document of its target; flipping
the decided document that fits best then makes up for most of that rest.

Documents are settled in blocks of bounded size; each block leaves at most
one undecided document, and these meet in the next level of a reduction
tree. Random choices come from the source, level and block, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.positions import with_positions
from tidemark.llm import wordscan
from tidemark.llm.scratch import written
from tidemark.session import table_path

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
BLOCK_ROWS = 20_000

_SIZED = "doc_id long, source string, size long"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in wordscan.blocks(batches):
        first = wordscan.word_spans(data, offsets)[2]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("source").cast(pa.string()), pa.array(np.diff(first))], ["doc_id", "source", "size"])


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Per source of ``sizes`` (source, size): rows, source_size and target words.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words. A target stops at ``most`` times its
    source's size and the excess goes to the others by weight, until none is
    above; only sums over all sources reach the driver.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    placed = with_positions(totals, [F.col("source").asc_nulls_last()], "place")
    turns = F.array(*map(F.lit, weights))
    table = written(placed.withColumn("weight", F.get(turns, ((F.col("place") - 1) % len(weights)).cast("int"))).drop("place"), "source-weights")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * most
    level, before = 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        row = table.agg(F.count_if(full).alias("n"), F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["n"] == before or not row["open"]:
            break
        before, level = row["n"], (share * total - (row["taken"] or 0.0)) / row["open"]
    return table.withColumn("target", F.least(limit, F.col("weight") * level))


def settle(sizes: np.ndarray, chance: np.ndarray, random: np.random.Generator, last: bool) -> np.ndarray:
    """Chances after pivotal exchanges: all 0 or 1 but for at most one; none if ``last``."""
    chance = chance.copy()
    undecided = (chance > 0) & (chance < 1)
    sizes = sizes.tolist()
    held = -1
    draws = random.random(len(chance) + 1)
    for i in np.flatnonzero(undecided).tolist():
        if held < 0:
            held = i
            continue
        a, b, p, q = sizes[held], sizes[i], chance[held], chance[i]
        gain, loss = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draws[i] * (gain + loss) < loss:
            full = (1 - p) * a <= q * b
            chance[held], chance[i] = (1.0, q - gain / b) if full else (p + gain / a, 0.0)
        else:
            full = p * a <= (1 - q) * b
            chance[held], chance[i] = (0.0, q + loss / b) if full else (p - loss / a, 1.0)
        held = next((k for k in (held, i) if 0 < chance[k] < 1), -1)
    if last and held >= 0:
        open_words = chance[held] * sizes[held]
        chance[held] = float(draws[-1] < chance[held])
        _repay(chance, np.asarray(sizes), chance[held] * sizes[held] - open_words, np.flatnonzero(undecided))
    return chance


def _repay(chance: np.ndarray, sizes: np.ndarray, excess: float, among: np.ndarray) -> None:
    """Flip the one decided document that best makes up for ``excess`` words, if any does."""
    after = np.abs(excess + np.where(chance[among] == 1, -1.0, 1.0) * sizes[among])
    best = int(np.argmin(after))
    if after[best] < abs(excess):
        chance[among[best]] = 1 - chance[among[best]]


def _settle_block(level: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tie", "doc_id", "size"], kind="stable", ignore_index=True)
        seed = [level, int(key[1]), int(rows["source_code"].iloc[0]) & 0xFFFFFFFFFFFFFFFF]
        random = np.random.default_rng(seed)
        rows["chance"] = settle(rows["size"].to_numpy(np.float64), rows["chance"].to_numpy(), random, bool(rows["blocks"].iloc[0] == 1))
        return rows

    return run


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Copies of every row of ``docs`` (doc_id, source, text) that the mix takes.

    Returns doc_id, source, size (words), source_size, target (of the
    source) and copies. A text without words has size 0 and weighs nothing;
    it is drawn on its own. Null ids and repeated rows are drawn like others.
    """
    sizes = written(docs.select("doc_id", "source", "text").mapInArrow(_count_words, _SIZED), "document-sizes")
    targets = written(source_targets(sizes, weights, share, most), "source-targets")
    goal = targets.select(F.col("source").alias("of"), "rows", "source_size", "target")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(goal, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(copies))
        .withColumn("tie", F.xxhash64("doc_id", "size", F.lit("mix")))
        .withColumn("chance", (copies - F.col("whole")).cast("double"))
        .withColumn("source_code", F.xxhash64("source"))
        .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks")))
    )
    luck = F.pmod(F.col("tie"), F.lit(1 << 30)) / float(1 << 30)
    rows = rows.withColumn("chance", F.when(F.col("size") == 0, (luck < F.col("chance")).cast("double")).otherwise(F.col("chance"))).drop("of", "rows")
    most_blocks = -(-(targets.agg(F.max("rows")).first()[0] or 0) // BLOCK_ROWS)
    settled, level = [], 0
    while True:
        rows = written(rows.groupBy("source", "block").applyInPandas(_settle_block(level), rows.schema), f"mix-level-{level}")
        if most_blocks <= 1:
            break
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(rows.filter(~open_))
        most_blocks = -(-most_blocks // BLOCK_ROWS)
        rows = rows.filter(open_).withColumn("blocks", F.ceil(F.col("blocks") / BLOCK_ROWS)).withColumn("block", F.pmod("block", "blocks"))
        level += 1
    for part in settled:
        rows = rows.unionByName(part)
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mix = mix_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
