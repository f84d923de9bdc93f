"""Input that looks right at first sight: all rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import indicators
from tidemark.operators.ingest import FEED_SCHEMA, parse_bar_messages

DAY = dt.datetime(2024, 1, 1)


def _bars(spark, closes, symbol="AAAA1"):
    rows = [(symbol, (DAY + dt.timedelta(days=i)).date(), c, 100) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol STRING, date DATE, close_price DOUBLE, volume BIGINT")


def _last(df, column):
    return df.orderBy(F.desc("date")).first()[column]


def test_one_huge_close_does_not_spoil_later_means(spark):
    bars = _bars(spark, [10.0, 1e16, 1e300, 10.1, 10.2, 10.3])
    assert _last(indicators.sma(bars, [3]), "sma_3") == pytest.approx(10.2, abs=1e-12)
    bars = _bars(spark, [10.0, 1e16, 10.0, 11.0, 10.0, 12.0])
    assert _last(indicators.rsi(bars, [3]), "rsi_3") == pytest.approx(75.0, abs=1e-9)


def test_flat_prices_are_no_uptrend(spark):
    flat = [1.04, 3.07, 14.050000190734863, 99.99, 123.45, 0.07, 777.77]
    bars = None
    for i, price in enumerate(flat):
        one = _bars(spark, [price * 3 + i, *[price] * 25], f"FLAT{i}")
        bars = one if bars is None else bars.union(one)
    panel = indicators.rule_columns(indicators.volume_confirm(indicators.sma(bars, [10, 20])))
    late = panel.where(F.col("date") > F.lit(DAY.date() + dt.timedelta(days=20)))
    assert late.where("uptrend OR buy_signal").count() == 0


def _message(**changes):
    bar = {"symbol": "AAAA1", "date": "2024-01-05", "open_price": 1.0, "close_price": 1.0, "high_price": 1.0, "low_price": 1.0, "volume": 5}
    return json.dumps(bar | changes)


def test_messages_are_exactly_one_object_with_a_volume_that_fits(spark):
    good = _message()
    values = [good, good + " trailing", good + good, good + "," + good, good + ",0", _message(volume=99999999999999999999), _message(volume=None)]
    rows = [(i, 0, i, DAY, v) for i, v in enumerate(values)]
    parsed = parse_bar_messages(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("msg_id").collect()
    assert [r["accepted"] for r in parsed] == [True, False, False, False, False, False, True]
    assert parsed[5]["reason"] == "volume is out of range"


def test_series_queries_shuffle_once(spark):
    stock = spark.createDataFrame(
        [(1, "AAAA1", 1.0, 5, DAY)], "id BIGINT, symbol STRING, close_price DOUBLE, volume BIGINT, date TIMESTAMP_NTZ"
    )
    from tidemark.sources.bar_table import universe_bars

    panel = indicators.compute_indicators(universe_bars(stock, ("close_price", "volume")))
    plan = panel._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1
