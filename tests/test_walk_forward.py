"""Yearly refits must not see labels from the year they are judged on."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from tidemark.config import FEATURES, LABEL_DAYS
from tidemark.operators import indicators
from tidemark.plans import tables
from tidemark.sources import bar_table
from tests.conftest import tables_dir


def _panel(spark, known_after):
    """Rows of 2023 whose label is 1 only where it became known in 2024, and then follows the close."""
    features = FEATURES["short"]
    rows = []
    for i in range(400):
        day = dt.date(2023, 1, 2) + dt.timedelta(days=i % 360)
        known = dt.date(2024, 1, 3) if i % 2 else day
        label = int(known >= known_after and i % 4 == 1)
        rows.append((f"S{i}", day, *[float(label if f == "close_price" else i % 7) for f in features], label, known))
    schema = "symbol STRING, date DATE, " + ", ".join(f"{f} DOUBLE" for f in features) + ", label_short INT, label_date_5 DATE"
    return spark.createDataFrame(rows, schema)


def test_counts_follow_the_feature_rows(spark):
    where = tables_dir("sf0.001")
    series = defaultdict(list)
    for r in tables.list_symbols(spark, where).collect():
        series[r["symbol"]] = []
    for r in bar_table.universe_bars(bar_table.read_stock_data(spark, f"{where}/stock_data.parquet"), ()).collect():
        series[r["symbol"]].append(r["date"])
    place = {s: {d: i for i, d in enumerate(sorted(days))} for s, days in series.items()}
    train, positive, test, won = Counter(), Counter(), Counter(), Counter()
    for r in tables.feature_matrix(spark, where).select("horizon", "symbol", "date", "label").collect():
        later = place[r["symbol"]][r["date"]] + LABEL_DAYS[r["horizon"]]
        days = sorted(series[r["symbol"]])
        if later >= len(days):
            continue
        test[r["horizon"], r["date"].year] += 1
        won[r["horizon"], r["date"].year] += r["label"]
        for year in range(2024, 2027):
            if r["date"] >= dt.date(2021, 1, 1) and days[later] < dt.date(year, 1, 1):
                train[r["horizon"], year] += 1
                positive[r["horizon"], year] += r["label"]
    found = tables.walk_forward_backtest(spark, where).collect()
    assert {(r["horizon"], r["year"]) for r in found} == {(h, y) for h in LABEL_DAYS for y in (2024, 2025, 2026)}
    for r in found:
        key = r["horizon"], r["year"]
        assert (r["train_rows"], r["positive_rows"], r["test_rows"]) == (train[key], positive[key], test[key])
        assert r["fitted"] == (0 < positive[key] < train[key])
        assert abs(r["outperform_rate"] - won[key] / test[key]) < 1e-12
        assert (r["buy_outperform_rate"] is not None) == r["fitted"] and 0 <= (r["buy_outperform_rate"] or 0) <= 1


def test_very_large_volumes_keep_their_rows(spark):
    volumes = [1, 9 * 10**18, 9 * 10**18, 2, 3, 9 * 10**18, None, 4]
    rows = [("AAA", dt.date(2026, 1, 1 + i), 10.0 + i, v) for i, v in enumerate(volumes)]
    bars = spark.createDataFrame(rows, "symbol STRING, date DATE, close_price DOUBLE, volume BIGINT")
    flags = [r["volume_confirm"] for r in indicators.volume_confirm(bars).orderBy("date").collect()]
    assert flags == [False, False, False, False, False, True, False, False]
    assert indicators.compute_indicators(bars).count() == len(rows)
