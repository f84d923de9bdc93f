"""The stored bar table and its one-bar-per-day view.

``stock_data`` holds one row per symbol and trading day, but the key is not
enforced: a key can repeat under several ids. ``stored_bars`` collapses each
key to the row with the smallest id. It aggregates on ``(symbol, day)``, so
repeated copies of a key are combined map-side before the shuffle, however
many of them there are. Each column is picked with its own ``min_by`` on the
unique id (all from the same row), which keeps the aggregation buffers fixed
width and the aggregate hash-based.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import BENCHMARK_SYMBOL
from tidemark.functions.columns import cluster_series

STOCK_DATA_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("buy_prob_ml_short", T.DoubleType()),
        T.StructField("buy_prob_ml_medium", T.DoubleType()),
        T.StructField("buy_prob_ml_long", T.DoubleType()),
        T.StructField("buy_ml_short", T.BooleanType()),
        T.StructField("buy_ml_medium", T.BooleanType()),
        T.StructField("buy_ml_long", T.BooleanType()),
        T.StructField("ml_processed", T.BooleanType()),
    ]
)

PRICE_COLUMNS = ("open_price", "close_price", "high_price", "low_price", "volume")
PROB_COLUMNS = ("buy_prob_ml_short", "buy_prob_ml_medium", "buy_prob_ml_long")
FLAG_COLUMNS = ("buy_ml_short", "buy_ml_medium", "buy_ml_long")
SCORE_COLUMNS = PROB_COLUMNS + FLAG_COLUMNS + ("ml_processed",)


def read_stock_data(spark: SparkSession, path: str) -> DataFrame:
    """The stored bar table, with its declared schema."""
    return spark.read.schema(STOCK_DATA_SCHEMA).parquet(path)


def stored_bars(
    stock: DataFrame,
    columns: Iterable[str] = PRICE_COLUMNS,
    symbols: Iterable[str] | None = None,
    universe_only: bool = False,
    benchmark: str = BENCHMARK_SYMBOL,
) -> DataFrame:
    """One row per distinct ``(symbol, day)`` with ``columns`` of its smallest-id row.

    ``date`` becomes a DATE. ``symbols`` restricts the read to exact tickers;
    ``universe_only`` drops the benchmark. Only the requested columns are
    read from storage.
    """
    cols = [c for c in columns if c not in ("symbol", "date")]
    if symbols is not None:
        stock = stock.where(F.col("symbol").isin(list(symbols)))
    if universe_only:
        stock = stock.where(F.col("symbol") != benchmark)
    picks = [F.min_by(F.col(c), F.col("id")).alias(c) for c in cols] or [F.min("id").alias("_id")]
    grouped = stock.groupBy("symbol", F.to_date("date").alias("date")).agg(*picks)
    return grouped.select("symbol", "date", *cols)


def scan_bars(stock: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """The bars: one per symbol and trading day, benchmark included."""
    return stored_bars(stock, PRICE_COLUMNS, symbols=symbols).select(
        "symbol", "date", *PRICE_COLUMNS[:4], "volume"
    )


def universe_bars(
    stock: DataFrame, columns: Iterable[str] = PRICE_COLUMNS, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """The bars of every symbol except the benchmark, clustered by symbol.

    Rows are brought together by symbol before repeated keys are removed, so
    that step and all windows over a symbol's series share one shuffle.
    """
    universe = cluster_series(stock.where(F.col("symbol") != benchmark))
    return stored_bars(universe, columns)


def benchmark_bars(
    stock: DataFrame, columns: Iterable[str] = ("close_price",), benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """The benchmark's bars."""
    return stored_bars(stock, columns, symbols=[benchmark])
