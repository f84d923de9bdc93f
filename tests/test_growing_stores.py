"""Stores that grow with the bars hold what a full run over all bars gives; the bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tidemark.operators.indicators import compute_indicators
from tidemark.plans import tables
from tidemark.sources import bar_table

SERIES = "symbol STRING, date DATE, close_price DOUBLE, volume BIGINT"


def _made_up_bars(symbol: str, n: int, unknown: range = range(0), seed: int = 5) -> list[tuple]:
    rng = random.Random(f"{symbol}{seed}")
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    return [(symbol, d, None if i in unknown else round(50 + 10 * rng.random(), 2), rng.choice([None, 5, 900, 10**18])) for i, d in enumerate(days)]


@pytest.fixture(scope="module")
def bars():
    """Long and short series, one without any close, one whose closes stop for longer than any window."""
    rows = _made_up_bars("LONG", 260) + _made_up_bars("long ", 140, range(3)) + _made_up_bars("", 12) + _made_up_bars("GAP", 250, range(60, 230))
    return rows + _made_up_bars("NONE", 130, range(130))


def _check(spark, store, rows):
    assert_same_rows(store.read(spark).toPandas(), compute_indicators(spark.createDataFrame(rows, SERIES)).toPandas(), rel=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_extends_the_panel(spark, folder):
    where = tables_dir(folder)
    found = tables.extend_indicators(spark, where).toPandas()
    appended = tables.ingest_bar_stream(spark, where).where("symbol <> 'MKT0'")
    stored = bar_table.universe_bars(bar_table.read_stock_data(spark, f"{where}/stock_data.parquet"), ("close_price", "volume"))
    grown = stored.withColumn("is_new", F.lit(False)).unionByName(appended.select(*stored.columns, F.lit(True).alias("is_new")))
    first = appended.groupBy("symbol").agg(F.min("date").alias("first"))
    expected = compute_indicators(grown, carry=["is_new"]).join(first, "symbol").where("date >= first").drop("first")
    assert_same_rows(found, expected.toPandas())
    assert found["is_new"].any()
