"""Hand-worked cases for the null, tie and ordering rules, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.operators import buckets as bk
from tidemark.operators import indicators as ind
from tidemark.operators import returns as rt

CLOSES = [10.0, 11.0, 13.0, 12.0, 12.0, 12.0, 12.0, 15.0]
VOLUMES = [100, 100, 100, 100, 200, 100, 50, 300]
SPY = [100.0, 101.0, 102.0, 103.0, 104.0, 103.0, 102.0, 110.0]
DAY0 = dt.date(2024, 1, 1)


def _bars(spark, symbol="AAA", closes=CLOSES, volumes=VOLUMES, spy=SPY, first=DAY0):
    rows = [(symbol, first + dt.timedelta(days=i), c, v, s) for i, (c, v, s) in enumerate(zip(closes, volumes, spy))]
    return spark.createDataFrame(rows, "symbol STRING, date DATE, close_price DOUBLE, volume BIGINT, spy_close DOUBLE")


def _panel(df):
    out = ind.sma(df, (3,))
    out = ind.momentum(out, (1,))
    out = ind.volatility(out, (3,))
    out = ind.rsi(out, (3,))
    out = ind.volume_confirm(out)
    out = ind.ema_macd(out, (3,), {})
    out = rt.forward_return(out, (2,))
    out = rt.benchmark_forward_return(out, (2,))
    out = out.withColumn("label_2", rt.outperformance_label("forward_return_2", "spy_return_2"))
    return out


EXPECTED = [
    # sma_3, ema_3, momentum_1, volatility_3, rsi_3, volume_confirm, forward_2, label_2
    (None, 10.0, None, None, None, False, 0.3, 1),
    (None, 10.5, 1.0, None, None, False, 0.090909, 1),
    (11.333333, 11.75, 2.0, 1.527525, 100.0, False, -0.076923, 0),
    (12.0, 11.875, -1.0, 1.0, 75.0, False, 0.0, 0),
    (12.333333, 11.9375, 0.0, 0.577350, 66.666667, True, 0.0, 1),
    (12.0, 11.96875, 0.0, 0.0, 0.0, False, 0.25, 1),
    (12.0, 11.984375, 0.0, 0.0, None, False, None, 0),
    (13.0, 13.4921875, 3.0, 1.732051, 100.0, True, None, 0),
]
COLS = ["sma_3", "ema_3", "momentum_1", "volatility_3", "rsi_3", "volume_confirm", "forward_return_2", "label_2"]


def _check(rows, expected=EXPECTED):
    assert len(rows) == len(expected)
    for got, want in zip(rows, expected):
        for g, w in zip(got, want):
            if w is None:
                assert g is None
            elif isinstance(w, bool):
                assert g is w
            else:
                assert g == pytest.approx(w, abs=1e-6)


def test_indicators_and_labels_of_one_symbol(spark):
    rows = _panel(_bars(spark)).orderBy("date").select(*COLS).collect()
    _check([tuple(r) for r in rows])


def test_another_symbol_changes_nothing(spark):
    both = _bars(spark).unionByName(_bars(spark, "BBB", [x * 3 for x in CLOSES], first=DAY0 + dt.timedelta(days=3)))
    rows = _panel(both.repartition(3)).where("symbol = 'AAA'").orderBy("date").select(*COLS).collect()
    _check([tuple(r) for r in rows])


def test_appending_bars_keeps_earlier_indicators(spark):
    short = _bars(spark, closes=CLOSES[:5], volumes=VOLUMES[:5], spy=SPY[:5])
    a = ind.compute_indicators(short).orderBy("date").collect()
    b = ind.compute_indicators(_bars(spark)).orderBy("date").limit(5).collect()
    for x, y in zip(a, b):
        for k in x.asDict():
            assert x[k] == pytest.approx(y[k], abs=1e-12) if isinstance(x[k], float) else x[k] == y[k]


def test_ema_after_null_closes_weights_the_gap(spark):
    closes = [10.0, None, None, 16.0, None]
    df = _bars(spark, closes=closes, volumes=[1] * 5, spy=[1.0] * 5)
    got = [r["ema_3"] for r in ind.ema_macd(df, (3,), {}).orderBy("date").collect()]
    a = 0.5
    w = (1 - a) ** 3
    after = (w * 10.0 + a * 16.0) / (w + a)
    assert got == pytest.approx([10.0, 10.0, 10.0, after, after])


def test_leading_null_close_keeps_ema_and_macd_null(spark):
    df = _bars(spark, closes=[None, 10.0, 11.0], volumes=[1] * 3, spy=[1.0] * 3)
    rows = ind.ema_macd(df).orderBy("date").collect()
    assert rows[0]["ema_3"] is None and rows[0]["macd_short"] is None and rows[0]["macd_signal_short"] is None
    assert rows[1]["ema_3"] == 10.0 and rows[1]["macd_short"] == 0.0


def test_sma_needs_every_close_in_the_window(spark):
    df = _bars(spark, closes=[1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0], volumes=[1] * 7, spy=[1.0] * 7)
    got = [r["sma_3"] for r in ind.sma(df, (3,)).orderBy("date").collect()]
    assert got[:5] == [None, None, None, None, None]
    assert got[5:] == pytest.approx([5.0, 6.0])


def test_zero_close_gives_null_return(spark):
    df = _bars(spark, closes=[0.0, 1.0, 2.0], volumes=[1] * 3, spy=[1.0] * 3)
    got = [r["forward_return_1"] for r in rt.forward_return(df, (1,)).orderBy("date").collect()]
    assert got == [None, 1.0, None]


PROBS = [0.1, 0.2, 0.3, 0.5, 0.75, 0.9, None]


def _probs(spark, values):
    return spark.createDataFrame([(f"S{i}", v) for i, v in enumerate(values)], "symbol STRING, p DOUBLE")


def test_quantile_fixed_and_flag_buckets(spark):
    df = _probs(spark, PROBS)
    q = {r["symbol"]: r["bucket"] for r in bk.bucket_quantile(df, "p").collect()}
    f = {r["symbol"]: r["bucket"] for r in bk.bucket_fixed(df, "p").collect()}
    flags = {r["symbol"]: r["f"] for r in df.select("symbol", bk.buy_flag(F.col("p")).alias("f")).collect()}
    assert [q[f"S{i}"] for i in range(7)] == ["sell", "sell", "hold", "hold", "buy", "buy", "hold"]
    assert [f[f"S{i}"] for i in range(7)] == ["sell", "hold", "hold", "hold", "buy", "buy", "hold"]
    assert [flags[f"S{i}"] for i in range(7)] == [False, False, False, False, True, True, False]


def test_constant_and_all_null_columns(spark):
    const = bk.bucket_quantile(_probs(spark, [0.4] * 5), "p").select("bucket").distinct().collect()
    empty = bk.bucket_quantile(_probs(spark, [None, None]), "p").select("bucket").distinct().collect()
    assert [r[0] for r in const] == ["buy"]
    assert [r[0] for r in empty] == ["hold"]


def test_approximate_buckets_agree_away_from_thresholds(spark):
    values = [i / 1000 for i in range(1000)]
    df = _probs(spark, values)
    exact = {r["symbol"]: r["bucket"] for r in bk.bucket_quantile(df, "p").collect()}
    approx = {r["symbol"]: r["bucket"] for r in bk.bucket_quantile_approx(df, "p").collect()}
    differ = [int(s[1:]) for s in exact if exact[s] != approx[s]]
    assert all(abs(i - 200) <= 10 or abs(i - 800) <= 10 for i in differ)
