"""The scoring job: bars → indicators → benchmark labels → forests → write-once scores.

The labelled panel is written once to the run folder (cutting its lineage)
and read back for the three fits and the scoring pass. Stored scores are
never changed: a row is updated only when ``ml_processed`` is false and all
three new probabilities exist.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import BENCHMARK_SYMBOL, HORIZON_NAMES, LABEL_DAYS, STORED_FLAG_THRESHOLD, TRAIN_END, TRAIN_START
from tidemark.functions.columns import series_window
from tidemark.operators import backtest as bt
from tidemark.operators import model as ml
from tidemark.operators.buckets import buy_flag
from tidemark.operators.indicators import compute_indicators
from tidemark.operators.returns import attach_benchmark, benchmark_forward_return, forward_return
from tidemark.sources.bar_table import PROB_COLUMNS, STOCK_DATA_SCHEMA, benchmark_bars, universe_bars
from tidemark.sources.exports import export_benchmark_csv, export_signals_csv


def labelled_panel(stock: DataFrame, benchmark: str = BENCHMARK_SYMBOL) -> DataFrame:
    """Indicators, benchmark close, forward and benchmark returns and labels per universe bar.

    ``label_date_h`` is the date of the bar h positions later, from which on the label is known.

    The benchmark close is joined first (a broadcast of one series) so that
    the return windows and the indicator windows run on one shuffle and sort
    by symbol; after the grouped EMA pass nothing needs the series order again.
    """
    universe = universe_bars(stock, ("close_price", "volume"), benchmark=benchmark)
    staged = attach_benchmark(universe, benchmark_bars(stock, ("close_price",), benchmark=benchmark))
    days = tuple(LABEL_DAYS.values())
    staged = benchmark_forward_return(forward_return(staged, days), days)
    staged = staged.withColumns({f"label_date_{h}": F.lead("date", h).over(series_window()) for h in days})
    returns = ["spy_close", *[f"{c}_{h}" for c in ("forward_return", "spy_return", "label_date") for h in days]]
    return ml.add_labels(compute_indicators(staged, carry=returns))


def merge_scores(stock: DataFrame, scores: DataFrame, threshold: float = STORED_FLAG_THRESHOLD) -> DataFrame:
    """The bar table with ``scores`` written into unprocessed rows, once.

    ``scores`` has one row per (symbol, day) with the three probabilities. A
    row is updated when ``ml_processed`` is false (not null, not true) and all
    three probabilities exist; each row of a repeated key qualifies on its
    own. Every other row keeps all its values.
    """
    s = scores.select(
        F.col("symbol").alias("_s_symbol"),
        F.col("date").alias("_s_date"),
        *[F.col(c).alias(f"_new_{c}") for c in PROB_COLUMNS],
    )
    joined = stock.join(
        s, (stock["symbol"] == s["_s_symbol"]) & (F.to_date(stock["date"]) == s["_s_date"]), "left"
    )
    update = (F.col("ml_processed") == F.lit(False)) & F.lit(True)
    for c in PROB_COLUMNS:
        update = update & F.col(f"_new_{c}").isNotNull()
    update = F.coalesce(update, F.lit(False))
    out = []
    for f in STOCK_DATA_SCHEMA.fields:
        c = f.name
        if c in PROB_COLUMNS:
            out.append(F.when(update, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c.startswith("buy_ml_"):
            h = c.removeprefix("buy_ml_")
            out.append(F.when(update, buy_flag(F.col(f"_new_buy_prob_ml_{h}"), threshold)).otherwise(F.col(c)).alias(c))
        elif c == "ml_processed":
            out.append(F.when(update, F.lit(True)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


@dataclass
class ScoringRun:
    table: DataFrame
    evaluation: DataFrame
    training: list[tuple[str, int, int, bool]]
    run_path: str


def score_horizons(
    spark: SparkSession,
    stock: DataFrame,
    run_path: str,
    train_start: str = TRAIN_START,
    train_end: str = TRAIN_END,
    benchmark: str = BENCHMARK_SYMBOL,
):
    """Fit and apply the three forests; returns (scores, evaluation, training summary).

    ``scores`` has one row per universe bar with ``buy_prob_ml_<horizon>``.
    The panel and the scores are written to ``run_path``; the fitted models
    are saved under ``run_path/models``.
    """
    panel_path = f"{run_path}/panel"
    labelled_panel(stock, benchmark).write.mode("overwrite").parquet(panel_path)
    panel = spark.read.parquet(panel_path)
    evaluation = bt.evaluate_signals(panel)
    evaluation.write.mode("overwrite").parquet(f"{run_path}/evaluation")
    fits = ml.train_horizons(panel, HORIZON_NAMES, train_start, train_end, save_to=f"{run_path}/models")
    scored = panel
    for fitted in fits:
        scored = ml.score_column(scored, fitted)
    scores_path = f"{run_path}/scores"
    scored.select("symbol", "date", *PROB_COLUMNS).write.mode("overwrite").parquet(scores_path)
    return (
        spark.read.parquet(scores_path),
        spark.read.parquet(f"{run_path}/evaluation"),
        ml.training_summary(fits),
    )


def score_all_horizons(
    spark: SparkSession,
    stock: DataFrame,
    run_path: str,
    train_start: str = TRAIN_START,
    train_end: str = TRAIN_END,
    benchmark: str = BENCHMARK_SYMBOL,
) -> ScoringRun:
    """The whole job; the updated table and both CSV exports land in ``run_path``."""
    scores, evaluation, training = score_horizons(spark, stock, run_path, train_start, train_end, benchmark)
    table_path = f"{run_path}/stock_data"
    merge_scores(stock, scores).write.mode("overwrite").parquet(table_path)
    table = spark.read.schema(STOCK_DATA_SCHEMA).parquet(table_path)
    export_signals_csv(table, f"{run_path}/exports/signals", benchmark)
    export_benchmark_csv(table, f"{run_path}/exports/benchmark", benchmark)
    return ScoringRun(table, evaluation, training, run_path)
