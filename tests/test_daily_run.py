"""The day's jobs in a row: bars that arrive in the run must reach the board."""

from __future__ import annotations

import datetime as dt

from tests.conftest import tables_dir
from tidemark.plans import tables
from tidemark.sources import bar_table


def test_board_shows_bars_ingested_in_the_same_run(spark):
    where = tables_dir("sf0.001")
    board = tables.daily_run(spark, where).collect()
    stored = bar_table.read_stock_data(spark, f"{where}/stock_data.parquet").where("symbol != 'MKT0'")
    last_stored = stored.selectExpr("max(to_date(date)) AS day").first()["day"]
    days = {dt.datetime.strptime(r["date_text"], "%m/%d/%Y").date() for r in board}
    assert len(days) == 1 and days.pop() > last_stored
    assert len({r["symbol"] for r in board}) == len(board) > 0
