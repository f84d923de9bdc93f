"""Alerts on the price topic: stocks whose trend-and-volume rule turns to buy.

Alerts are written while the stream runs. A micro-batch changes only the
series that it brings bars for. For these, the stored bars and everything that
arrived so far are put together and all their alerts written anew; they
replace those that earlier batches gave for the same stocks. So a late bar can
withdraw an alert or raise one, and the result doesn't depend on how the feed
was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import BENCHMARK_SYMBOL
from tidemark.functions.columns import cluster_series, series_window
from tidemark.operators import indicators as ind
from tidemark.operators import ingest as ing
from tidemark.sources.bar_table import stored_bars
from tidemark.streaming.ingest import STAGED_SCHEMA, BarTableLocation, ensure_partitioned, ingest_bar_stream

ALERTS_SCHEMA = "symbol STRING, date DATE, close_price DOUBLE, volume BIGINT, batch_id BIGINT"


def turns_to_buy(bars: DataFrame) -> DataFrame:
    """The ``bars`` (symbol, date, close_price, volume, ...) whose rule says buy and didn't at the symbol's bar before."""
    ruled = ind.rule_columns(ind.volume_confirm(ind.sma(cluster_series(bars), (10, 20))))
    before = F.lag("buy_signal", 1, False).over(series_window())
    return ruled.withColumn("turned", F.col("buy_signal") & ~before).where("turned").select(*bars.columns)


def alert_batch(spark: SparkSession, table: BarTableLocation, run: str, run_path: str, batch_id: int) -> None:
    """Write the alerts of all stocks in a staged batch, from what arrived up to then (idempotent per ``batch_id``)."""
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{run_path}/staged").where("accepted")
    staged = staged.where((F.col("symbol") != BENCHMARK_SYMBOL) & (F.col("batch_id") <= batch_id))
    watched = f"{run_path}/watched/batch_id={batch_id}"
    staged.where(F.col("batch_id") == batch_id).select("symbol").distinct().write.mode("overwrite").parquet(watched)
    symbols = spark.read.schema("symbol STRING").parquet(watched)

    stored = table.read(spark, without_run=run).join(symbols, "symbol", "left_semi")
    arrived = ing.merge_arrivals(staged.join(symbols, "symbol", "left_semi")).select("symbol", "date", "first.close_price", "first.volume")
    new = ing.new_bars(arrived, stored).withColumn("is_new", F.lit(True))
    series = stored_bars(stored, ("close_price", "volume")).withColumn("is_new", F.lit(False)).unionByName(new)
    turns_to_buy(series).where("is_new").drop("is_new").write.mode("overwrite").parquet(f"{run_path}/alerts/batch_id={batch_id}")


def read_alerts(spark: SparkSession, run_path: str) -> DataFrame:
    """The alerts that stand: per stock, those of the last batch that brought bars for it."""
    watched = spark.read.schema("symbol STRING, batch_id BIGINT").parquet(f"{run_path}/watched")
    latest = watched.groupBy("symbol").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{run_path}/alerts").join(latest, ["symbol", "batch_id"]).drop("batch_id")


def watch_bar_stream(
    spark: SparkSession, feed: DataFrame, table: BarTableLocation, run: str, run_path: str, after_step: Callable[[str], None] = lambda step: None
) -> DataFrame:
    """Ingest ``feed`` and raise alerts on the way; returns those that stand once the feed is caught up.

    Only bars that this run appends raise alerts. After a stop, call again
    with the same arguments.
    """
    ensure_partitioned(spark, f"{run_path}/watched", "symbol STRING, batch_id BIGINT", "batch_id")
    ensure_partitioned(spark, f"{run_path}/alerts", ALERTS_SCHEMA, "batch_id")

    def step_done(step: str) -> None:
        kind, _, number = step.partition(" ")
        if kind == "batch":
            alert_batch(spark, table, run, run_path, int(number))
        after_step(step)

    ingest_bar_stream(spark, feed, table, run, run_path, f"{run_path}/checkpoint", step_done)
    return read_alerts(spark, run_path)
