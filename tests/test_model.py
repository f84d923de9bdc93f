"""Forest training and scoring, and write-once score merging, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.config import FEATURES
from tidemark.plans.scoring import merge_scores
from tidemark.sources import bar_table

DAY0 = dt.date(2022, 1, 3)


def _panel(spark, n=240, one_class=False):
    feats = FEATURES["short"]
    rows = []
    for i in range(n):
        signal = float(i % 10)
        values = {f: float((i * 13 + j * 7) % 17) for j, f in enumerate(feats)}
        values["close_price"] = signal
        label = 1 if (signal >= 5 and not one_class) else 0
        gap = i % 31 == 0
        if gap:
            values["rsi_7"] = None
        rows.append((f"S{i % 4}", DAY0 + dt.timedelta(days=i // 4), *[values[f] for f in feats], label))
    schema = "symbol STRING, date DATE, " + ", ".join(f"{f} DOUBLE" for f in feats) + ", label_short INT"
    return spark.createDataFrame(rows, schema)


def test_scores_are_written_once(spark):
    def stock_row(i, day, probs, processed):
        flags = [None if p is None else p >= 0.75 for p in probs]
        return (i, "AAA", 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, day), *probs, *flags, processed)

    stock = spark.createDataFrame(
        [
            stock_row(1, 2, [None, None, None], False),
            stock_row(2, 3, [None, None, None], False),
            stock_row(3, 4, [0.1, 0.1, 0.1], True),
            stock_row(4, 5, [None, None, None], None),
            stock_row(5, 2, [None, None, None], False),
        ],
        bar_table.STOCK_DATA_SCHEMA,
    )
    scores = spark.createDataFrame(
        [
            ("AAA", dt.date(2024, 1, 2), 0.8, 0.5, 0.75),
            ("AAA", dt.date(2024, 1, 3), 0.8, 0.5, None),
            ("AAA", dt.date(2024, 1, 4), 0.9, 0.9, 0.9),
            ("AAA", dt.date(2024, 1, 5), 0.9, 0.9, 0.9),
        ],
        "symbol STRING, date DATE, buy_prob_ml_short DOUBLE, buy_prob_ml_medium DOUBLE, buy_prob_ml_long DOUBLE",
    )
    out = {r["id"]: r for r in merge_scores(stock, scores).collect()}
    for i in (1, 5):
        assert (out[i]["buy_prob_ml_short"], out[i]["buy_prob_ml_medium"], out[i]["buy_prob_ml_long"]) == (0.8, 0.5, 0.75)
        assert (out[i]["buy_ml_short"], out[i]["buy_ml_medium"], out[i]["buy_ml_long"], out[i]["ml_processed"]) == (True, False, True, True)
    assert out[2]["ml_processed"] is False and out[2]["buy_prob_ml_short"] is None
    assert out[3]["buy_prob_ml_short"] == 0.1 and out[3]["ml_processed"] is True
    assert out[4]["ml_processed"] is None and out[4]["buy_prob_ml_long"] is None
    again = {r["id"]: tuple(r) for r in merge_scores(merge_scores(stock, scores), scores.withColumn("buy_prob_ml_short", F.lit(0.01))).collect()}
    assert again == {i: tuple(r) for i, r in out.items()}
