"""The scoring job on stored bars: which rows it fills, and that a rerun changes none."""

from __future__ import annotations

from tests.conftest import tables_dir
from tidemark.plans import scoring
from tidemark.session import run_folder, table_path
from tidemark.sources import bar_table


def test_scores_fill_open_rows_only_and_a_rerun_changes_nothing(spark):
    stock = bar_table.read_stock_data(spark, table_path(tables_dir("sf0.001"), "stock_data"))
    first = scoring.score_all_horizons(spark, stock, run_folder(spark, "test-scoring")).table
    before = {r["id"]: r for r in stock.collect()}
    after = {r["id"]: r for r in first.collect()}
    assert before.keys() == after.keys()
    filled = {i for i, row in after.items() if row != before[i]}
    assert filled
    for i in filled:
        row = after[i]
        assert before[i]["ml_processed"] is False and row["ml_processed"] is True and row["symbol"] != "MKT0"
        for horizon in ("short", "medium", "long"):
            assert 0 <= row[f"buy_prob_ml_{horizon}"] <= 1
            assert row[f"buy_ml_{horizon}"] == (row[f"buy_prob_ml_{horizon}"] >= 0.75)
    second = scoring.score_all_horizons(spark, first, run_folder(spark, "test-rescoring")).table
    assert {r["id"]: r for r in second.collect()} == after
