"""Feed validation, first-arrival de-duplication and the resumable ingest stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ingest as ing
from tidemark.sources import bar_table

T0 = dt.datetime(2024, 1, 10, 18, 0, 0)


def _msg(symbol, date, close=10.0, volume=True, **extra):
    fields = [f'"symbol": "{symbol}"', f'"date": "{date}"', '"open_price": 9.5', f'"close_price": {"null" if close is None else close}',
              '"high_price": 10.5', '"low_price": 9.0']
    if volume:
        fields.append('"volume": 1000')
    fields += [f'"{k}": {v}' for k, v in extra.items()]
    return "{" + ", ".join(fields) + "}"


# Made-up feed messages for the test, in arrival order.
MESSAGES = [
    _msg("AAA", "2024-01-02"),
    _msg("AAA", "2024-01-03", volume=False),
    _msg("AAA", "2024-01-03", close=11.0),
    _msg("AAA", "2024-01-03", close=99.0),
    _msg("AAA", "2024-02-30"),
    '{"end_of_data": true}',
    "{not json",
    _msg("BBB", "2021-01-04", close=None),
]


def _feed(spark, messages=MESSAGES):
    rows = [(i + 1, 0, i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(messages)]
    return spark.createDataFrame(rows, ing.FEED_SCHEMA)


def _stock(spark):
    row = (1, "AAA", 1.0, 1.0, 1.0, 1.0, 5, dt.datetime(2024, 1, 2), None, None, None, None, None, None, False)
    return spark.createDataFrame([row], bar_table.STOCK_DATA_SCHEMA)


def test_parse_accepts_and_rejects(spark):
    extra = [
        _msg("aaa1 ", "2026-10-5", source='"x"'),
        _msg("CCC", "2026/10/05"),
        _msg("CCC", "20261005"),
        _msg("CCC", ""),
        _msg("CCC", "2026-10-05x"),
        '{"symbol": 5, "date": "2026-10-05", "open_price": 1, "close_price": 1, "high_price": 1, "low_price": 1, "volume": 1}',
        '{"symbol": "DDD", "date": "2026-10-05", "open_price": "1", "close_price": 1, "high_price": 1, "low_price": 1, "volume": 1}',
        '{"symbol": "DDD", "date": "2026-10-05", "open_price": 1, "close_price": 1, "high_price": 1, "low_price": 1, "volume": 1.5}',
        None,
    ]
    rows = ing.parse_bar_messages(_feed(spark, MESSAGES + extra)).orderBy("msg_id").collect()
    accepted = [r["accepted"] for r in rows]
    assert accepted == [True, False, True, True, False, False, False, True, True] + [False] * 8
    padded = rows[8]
    assert padded["symbol"] == "aaa1 " and padded["date"] == dt.date(2026, 10, 5)
    assert rows[7]["close_price"] is None and rows[7]["volume"] == 1000
    assert all(r["reason"] for r in rows if not r["accepted"])
    assert all(r["symbol"] is None for r in rows if not r["accepted"])


def test_first_arrival_wins_and_stored_keys_are_skipped(spark):
    parsed = ing.parse_bar_messages(_feed(spark))
    winners = ing.dedup_first_wins(parsed)
    new = {(r["symbol"], r["date"]): r for r in ing.new_bars(winners, _stock(spark)).collect()}
    assert set(new) == {("AAA", dt.date(2024, 1, 3)), ("BBB", dt.date(2021, 1, 4))}
    assert new[("AAA", dt.date(2024, 1, 3))]["close_price"] == 11.0
    assert new[("BBB", dt.date(2021, 1, 4))]["close_price"] is None
    counts = ing.ingest_counts(parsed, _stock(spark)).first().asDict()
    assert counts == {"consumed": 8, "accepted": 4, "rejected": 4, "skipped_stored": 1, "skipped_repeat": 1, "inserted": 2}


def test_arrival_order_not_landing_order_decides(spark):
    rows = [
        (1, 1, 0, T0 + dt.timedelta(seconds=5), _msg("AAA", "2024-03-01", close=1.0)),
        (2, 0, 0, T0, _msg("AAA", "2024-03-01", close=2.0)),
    ]
    winners = ing.dedup_first_wins(ing.parse_bar_messages(spark.createDataFrame(rows, ing.FEED_SCHEMA))).collect()
    assert [r["close_price"] for r in winners] == [2.0]


def _landed_feed(spark, folder, segments):
    df = _feed(spark)
    per = -(-len(MESSAGES) // segments)
    for i in range(segments):
        part = df.where(F.col("msg_id").between(i * per + 1, (i + 1) * per))
        path = f"{folder}/seg={i:03d}"
        part.coalesce(1).write.parquet(path)
        local = path.removeprefix("file:")
        for name in os.listdir(local):
            os.utime(os.path.join(local, name), (1_700_000_000 + i, 1_700_000_000 + i))


def _base(spark, run):
    path = f"{run}/base"
    _stock(spark).write.parquet(path)
    return path


def _rows(df):
    return sorted((r["symbol"], r["date"], r["close_price"]) for r in df.collect())


EXPECTED_NEW = [("AAA", dt.date(2024, 1, 3), 11.0), ("BBB", dt.date(2021, 1, 4), None)]


def test_rejects_are_counted_by_reason(spark):
    counts = {r["reason"]: r["n_messages"] for r in ing.rejects_by_reason(ing.parse_bar_messages(_feed(spark))).collect()}
    assert counts == {"missing key volume": 1, "bad date": 1, "missing key symbol": 1, "not valid JSON": 1}
