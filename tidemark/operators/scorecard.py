"""How well stored scores ordered the stocks, and what following them daily would have earned."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import EVAL_START, HORIZON_NAMES, LABEL_DAYS, LOOKUP_FLAG_THRESHOLD, STORED_FLAG_THRESHOLD
from tidemark.functions.columns import nan_to_null
from tidemark.functions.positions import totals_before
from tidemark.functions.quantiles import exact_quantiles_by_group
from tidemark.operators.returns import forward_return, outperformance_label


def _per_horizon(bars: DataFrame, horizons: Iterable[str], *columns) -> DataFrame:
    """One row per horizon and bar with a score: horizon, p and what each of ``columns`` gives for the horizon."""
    rows = [F.struct(F.lit(h).alias("horizon"), nan_to_null(F.col(f"buy_prob_ml_{h}")).alias("p"), *[c(h) for c in columns]) for h in horizons]
    return bars.select("date", F.inline(F.array(*rows))).where("p IS NOT NULL")


def model_scorecard(panel: DataFrame, start: str = EVAL_START, horizons: Iterable[str] = HORIZON_NAMES) -> DataFrame:
    """Per horizon and period (each year, and all): hit rates and AUC of the stored scores.

    ``panel`` has bars with ``buy_prob_ml_<horizon>``, ``forward_return_h`` and
    ``spy_return_h``; bars from ``start`` on count for which all three exist.
    The AUC is the chance that a bar that beat the benchmark had the higher
    score, equal scores counting half. Bars are first counted per distinct
    score, and all measures come from these counts: a winner is ahead of the
    losers with a smaller score, whose number is a running total.
    """
    days = {h: LABEL_DAYS[h] for h in horizons}
    known = lambda h: (F.col(f"forward_return_{days[h]}").isNotNull() & F.col(f"spy_return_{days[h]}").isNotNull()).alias("known")
    won = lambda h: outperformance_label(f"forward_return_{days[h]}", f"spy_return_{days[h]}").alias("won")
    rows = _per_horizon(panel.where(F.col("date") >= F.lit(start).cast("date")), days, known, won).where("known")
    by_year = rows.groupBy("horizon", F.year("date").cast("string").alias("year"), "p").agg(F.sum("won").alias("won"), F.count("*").alias("n"))
    periods = by_year.select("horizon", F.explode(F.array("year", F.lit("all"))).alias("period"), "p", "won", "n")
    counts = periods.groupBy("horizon", "period", "p").agg(F.sum("won").alias("won"), F.sum(F.col("n") - F.col("won")).alias("lost"))
    counts = totals_before(counts, ["horizon", "period"], "p", ["lost"])
    p, won, lost = F.col("p"), F.col("won"), F.col("lost")
    n, ahead = F.sum(won + lost), F.sum(won * (F.col("lost_before") + lost / 2))
    sure = p >= STORED_FLAG_THRESHOLD
    return counts.groupBy("horizon", "period").agg(
        n.alias("n_bars"),
        (F.sum(won) / n).alias("outperform_rate"),
        (F.sum(F.when(p >= LOOKUP_FLAG_THRESHOLD, won).otherwise(lost)) / n).alias("accuracy"),
        F.try_divide(F.sum(F.when(sure, won)), F.sum(F.when(sure, won + lost))).alias("buy_precision"),
        F.try_divide(ahead, F.sum(won).cast("double") * F.sum(lost)).alias("auc"),
    )


def _compounded(rows: pd.DataFrame) -> pd.DataFrame:
    """Running products of one horizon's daily returns."""
    rows = rows.sort_values("date", ignore_index=True)
    for name in ("portfolio", "benchmark"):
        rows[f"{name}_value"] = (1 + rows[f"{name}_return"]).cumprod()
    return rows


def portfolio_backtest(
    bars: DataFrame, benchmark: DataFrame, start: str = EVAL_START, horizons: Iterable[str] = HORIZON_NAMES, buy_pct: float = 0.2
) -> DataFrame:
    """Daily value of holding each day's top-scored stocks in equal parts, beside the benchmark.

    ``bars`` has ``close_price`` and ``buy_prob_ml_<horizon>``, ``benchmark``
    the benchmark's closes. A day's holdings are the bars at or above the
    ``1 - buy_pct`` quantile of that day's scores, kept until each stock's next
    bar; so nothing later than the day decides what is held. Unknown returns
    count as 0 for the benchmark and don't count for the portfolio.

    Quantiles come from one distributed sort for all days. What is left after
    that is one row per horizon and trading day, which the calendar bounds.
    """
    returns = forward_return(bars, (1,)).where(F.col("date") >= F.lit(start).cast("date"))
    scored = _per_horizon(returns, horizons, lambda h: F.col("forward_return_1").alias("r"))
    day = F.concat_ws(" ", "horizon", "date")
    bounds = exact_quantiles_by_group(scored.select(day.alias("day"), "p"), "day", "p", [1 - buy_pct])
    spark = bars.sparkSession
    least = spark.createDataFrame([(d, q[0]) for d, q in bounds.items()], "day STRING, least DOUBLE")
    held = scored.join(F.broadcast(least), day == F.col("day")).withColumn("held", F.col("p") >= F.col("least"))
    daily = held.groupBy("horizon", "date").agg(
        F.count_if("held").alias("n_held"), F.coalesce(F.avg(F.when(F.col("held"), F.col("r"))), F.lit(0.0)).alias("portfolio_return")
    )
    market = forward_return(benchmark, (1,)).select("date", F.col("forward_return_1").alias("market"))
    daily = daily.join(F.broadcast(market), "date", "left").withColumn("benchmark_return", F.coalesce("market", F.lit(0.0)))
    columns = "horizon STRING, date DATE, n_held BIGINT, portfolio_return DOUBLE, benchmark_return DOUBLE"
    daily = daily.select("horizon", "date", "n_held", "portfolio_return", "benchmark_return")
    return daily.groupBy("horizon").applyInPandas(_compounded, f"{columns}, portfolio_value DOUBLE, benchmark_value DOUBLE")
