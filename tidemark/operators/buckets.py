"""Turning probabilities into buy / hold / sell buckets and buy flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import STORED_FLAG_THRESHOLD
from tidemark.functions.quantiles import approx_quantile_row, exact_quantiles


def bucket_by_bounds(p: Column, lo: Column, hi: Column) -> Column:
    """``buy`` if p >= hi, else ``sell`` if p <= lo, else ``hold``; null p is ``hold``.

    Buy is tested first, so when the bounds meet (a constant column) every
    value is ``buy``.
    """
    return F.when(p >= hi, "buy").when(p <= lo, "sell").otherwise("hold")


def quantile_bounds(df: DataFrame, prob_col: str, buy_pct: float = 0.2, sell_pct: float = 0.2):
    """Exact (sell, buy) thresholds over all non-null probabilities of ``df``."""
    lo, hi = exact_quantiles(df, prob_col, [sell_pct, 1 - buy_pct])
    return lo, hi


def _lit(x: float | None) -> Column:
    return F.lit(x).cast("double")


def bucket_quantile(
    df: DataFrame, prob_col: str, bucket_col: str = "bucket", buy_pct: float = 0.2, sell_pct: float = 0.2
) -> DataFrame:
    """Bucket rows by exact quantiles of ``prob_col`` over the whole input.

    ``buy`` at or above the (1 - buy_pct) quantile, ``sell`` at or below the
    sell_pct quantile. Ties always share a bucket. The two thresholds are
    found first (see ``exact_quantiles``) and enter the plan as literals.
    """
    lo, hi = quantile_bounds(df, prob_col, buy_pct, sell_pct)
    return df.withColumn(bucket_col, bucket_by_bounds(F.col(prob_col), _lit(lo), _lit(hi)))


def bucket_quantile_approx(
    df: DataFrame,
    prob_col: str,
    bucket_col: str = "bucket",
    buy_pct: float = 0.2,
    sell_pct: float = 0.2,
    accuracy: int = 10_000,
) -> DataFrame:
    """As ``bucket_quantile`` with approximate thresholds (rank error m/accuracy).

    The one-row threshold table is joined to every row by broadcast, so the
    whole plan stays lazy and the sketch merge is the only final step.
    """
    bounds = approx_quantile_row(df, prob_col, [sell_pct, 1 - buy_pct], accuracy)
    joined = df.crossJoin(F.broadcast(bounds.select(F.col("q0").alias("_lo"), F.col("q1").alias("_hi"))))
    return joined.withColumn(bucket_col, bucket_by_bounds(F.col(prob_col), F.col("_lo"), F.col("_hi"))).drop(
        "_lo", "_hi"
    )


def bucket_quantile_within(
    df: DataFrame,
    prob_col: str,
    group: str = "symbol",
    bucket_col: str = "bucket",
    buy_pct: float = 0.2,
    sell_pct: float = 0.2,
) -> DataFrame:
    """Quantile buckets with thresholds recomputed within each ``group``.

    Each group is one symbol's series, which the calendar bounds, so the
    exact ``percentile`` aggregate runs per group inside its window.
    """
    w = Window.partitionBy(group)
    bounds = F.percentile(F.col(prob_col), F.array(F.lit(sell_pct), F.lit(1 - buy_pct))).over(w)
    staged = df.withColumn("_bounds", bounds)
    return staged.withColumn(
        bucket_col, bucket_by_bounds(F.col(prob_col), F.col("_bounds")[0], F.col("_bounds")[1])
    ).drop("_bounds")


def bucket_fixed(
    df: DataFrame, prob_col: str, bucket_col: str = "bucket", sell: float = 0.2, hold: float = 0.75
) -> DataFrame:
    """``buy`` if p >= hold, else ``sell`` if p < sell, else ``hold`` (null p too)."""
    p = F.col(prob_col)
    return df.withColumn(bucket_col, F.when(p >= hold, "buy").when(p < sell, "sell").otherwise("hold"))


def buy_flag(p: Column, threshold: float = STORED_FLAG_THRESHOLD) -> Column:
    """``p >= threshold``, inclusive; a null probability is no buy."""
    return F.coalesce(p >= threshold, F.lit(False))


def threshold_signals(
    stock: DataFrame, threshold: float = STORED_FLAG_THRESHOLD, horizons=("short", "medium", "long")
) -> DataFrame:
    """One row per stored row: ``buy_<horizon>`` flags at ``threshold``."""
    return stock.select(
        "id", *[buy_flag(F.col(f"buy_prob_ml_{h}"), threshold).alias(f"buy_{h}") for h in horizons]
    )
