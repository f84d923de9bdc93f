"""Curves that grow by the day equal those computed at once; all bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import curve_history

SPECS = [("short", "bucket_short", 2), ("long", "bucket_long", 4)]


def test_added_days_give_the_same_curves(spark, tmp_path):
    rng = random.Random(3)
    days = [dt.date(2024, 1, 25) + dt.timedelta(days=3 * i) for i in range(12)]
    rows = [(s, d, rng.choice([None, 0.0, 1.0, 2.0, 3.0]), rng.choice(["buy", "sell"]), "hold") for s in ("A", "B", "C") for d in days if rng.random() < 0.8]
    bars = spark.createDataFrame(rows, "symbol STRING, date DATE, close_price DOUBLE, bucket_short STRING, bucket_long STRING").cache()
    months = bars.select(F.trunc("date", "month").alias("month"))
    curve_history.add_to_history(spark, str(tmp_path / "once"), bars, SPECS, "all")
    before = None
    for day in [days[2], days[3], days[7], days[-1]]:
        # A repeated run replaces its own rows.
        for _ in range(2):
            curve_history.add_to_history(spark, str(tmp_path / "daily"), bars.where(F.col("date") <= F.lit(day)), SPECS, str(day), before)
        before = day

    def curves(name):
        found = curve_history.curves_by_month(spark, str(tmp_path / name), months).collect()
        return sorted((*r[:4], round(r["avg_return"], 9), round(r["win_rate"], 9), r["count"]) for r in found)

    assert curves("daily") == curves("once") != []
