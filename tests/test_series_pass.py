"""The indicator panel takes one pass over each series and gives what each indicator gives on its own; the bars are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.config import FEATURES, IndicatorSpec
from tidemark.operators import indicators as ind
from tidemark.operators.research import rank_indicators

SERIES = "symbol STRING, date DATE, close_price DOUBLE, volume BIGINT"


def _bars(spark):
    rng = random.Random(7)
    closes = {
        "PLAIN": [round(50 + 10 * rng.random(), 2) for _ in range(130)],
        "FLAT": [123.45] * 60,
        "GAPS": [None if i % 23 == 4 else 10 + rng.random() for i in range(120)],
        "LARGE": [1e17 if i == 9 else -0.07 * i for i in range(60)],
        "SHORT": [1.0, 2.0],
    }
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=i), c, rng.choice([None, 0, 7, 900, 2**62])) for s, listed in closes.items() for i, c in enumerate(listed)]
    return spark.createDataFrame(rows, SERIES)


def test_panel_equals_single_indicators(spark):
    bars, spec = _bars(spark), IndicatorSpec()
    alone = ind.rsi(ind.volatility(ind.momentum(ind.sma(bars, spec.sma_spans), spec.momentum_lags), spec.volatility_windows), spec.rsi_windows)
    alone = ind.ema_macd(ind.rule_columns(ind.volume_confirm(alone)), spec.ema_spans, spec.macd)
    panel = ind.compute_indicators(bars)
    assert_same_rows(panel.toPandas(), alone.select(*panel.columns).drop("_i").toPandas(), rel=1e-9, abs_tol=1e-9)
    assert panel.where("symbol = 'FLAT' AND (uptrend OR volatility_10 <> 0)").isEmpty()


def test_panel_visits_a_series_once(spark):
    plan = ind.compute_indicators(_bars(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("FlatMapGroups") == 1


def test_ranking_moves_each_bar_once(spark):
    names = sorted({f for listed in FEATURES.values() for f in listed})
    values = [F.hash("id", F.lit(f)).cast("double").alias(f) for f in names]
    returns = [F.col("id").cast("double").alias(f"forward_return_{h}") for h in (5, 20, 60)]
    panel = spark.range(40).select(F.expr("date_add(DATE'2024-01-01', CAST(id % 4 AS INT))").alias("date"), *values, *returns)
    ranked = rank_indicators(panel.withColumn("close_price", F.col("forward_return_5") * 2))
    assert "Generate" not in ranked._jdf.queryExecution().executedPlan().toString()
    assert {r["mean_ic"] for r in ranked.where("feature = 'close_price'").collect()} == {1.0}
