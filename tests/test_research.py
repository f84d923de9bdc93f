"""Indicator ranking and score calibration against plain versions; small bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tidemark.config import FEATURES, LABEL_DAYS
from tidemark.operators import research
from tidemark.plans import scoring, tables
from tidemark.sources import bar_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_indicator_ranks_match_pandas(spark, folder):
    where = tables_dir(folder)
    panel = scoring.labelled_panel(bar_table.read_stock_data(spark, f"{where}/stock_data.parquet")).toPandas()
    expected = []
    for horizon, features in FEATURES.items():
        r = f"forward_return_{LABEL_DAYS[horizon]}"
        rows = panel.dropna(subset=[*features, r])
        ranks = rows.groupby("date")[[*features, r]].rank()
        for feature in features:
            pairs = ranks[[feature, r]].groupby(rows["date"])
            ic = pd.Series([np.corrcoef(g[feature], g[r])[0, 1] for _, g in pairs if g[feature].nunique() > 1 and g[r].nunique() > 1], dtype=float)
            expected.append((horizon, feature, len(ic), ic.mean(), ic.std()))
    columns = ["horizon", "feature", "n_days", "mean_ic", "ic_deviation"]
    assert_same_rows(tables.rank_indicators(spark, where).toPandas(), pd.DataFrame(expected, columns=columns))


def _never_decreasing(points: list[tuple[float, int]]) -> dict[float, float]:
    """The best never-decreasing function at each score: the greatest, over starts, of the least mean over ends."""
    scores = sorted({p for p, _ in points})
    mean = lambda a, b: np.mean([label for p, label in points if scores[a] <= p <= scores[b]])
    return {p: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, p in enumerate(scores)}


def test_calibrated_scores_match_the_min_max_formula(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for symbol in "ABCD":
        for i in range(60):
            day = dt.date(2024, 11, 20) + dt.timedelta(days=i)
            p = rng.choice([None, 0.1, 0.2, 0.3, 0.5, 0.7, 0.8]) if day.year == 2024 else rng.choice([0.0, 0.1, 0.25, 0.5, 0.75, 0.9])
            rows.append((symbol, day, p, rng.choice([None, -0.1, 0.1, 0.2]), rng.choice([-0.1, 0.1, None]), None))
    columns = "symbol STRING, date DATE, buy_prob_ml_short DOUBLE, forward_return_5 DOUBLE, spy_return_5 DOUBLE, buy_prob_ml_long DOUBLE"
    panel = spark.createDataFrame(rows, columns).selectExpr("*", "forward_return_5 AS forward_return_60", "spy_return_5 AS spy_return_60")
    found = research.calibrate_scores(panel, str(tmp_path / "functions"), horizons=["short", "long"]).collect()
    fit = [(p, int(r > m)) for _, d, p, r, m, _ in rows if d + dt.timedelta(days=5) < dt.date(2025, 1, 1) and None not in (p, r, m)]
    exact = _never_decreasing(fit)
    assert len(found) == sum(r[1].year == 2025 for r in rows) and {r["horizon"] for r in found} == {"short"}
    for r in found:
        assert r["calibrated_prob"] == pytest.approx(np.interp(r["buy_prob"], list(exact), list(exact.values())), abs=1e-12)


def test_scores_without_a_past_stay_unknown(spark, tmp_path):
    rows = [("A", dt.date(2025, 3, 3), 0.4, 0.1, 0.0)]
    panel = spark.createDataFrame(rows, "symbol STRING, date DATE, buy_prob_ml_short DOUBLE, forward_return_5 DOUBLE, spy_return_5 DOUBLE")
    found = research.calibrate_scores(panel, str(tmp_path / "functions"), horizons=["short"]).collect()
    assert [tuple(r) for r in found] == [("short", "A", dt.date(2025, 3, 3), 0.4, None)]
