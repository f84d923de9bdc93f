"""What the stored bars say about the signals themselves: indicators, holding periods and scores."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import BACKTEST_MAX_DAYS, FEATURES, LABEL_DAYS
from tidemark.functions.columns import nan_to_null, series_window
from tidemark.functions.quantiles import exact_quantiles_by_group
from tidemark.operators.backtest import bucket_curves
from tidemark.operators.buckets import bucket_by_bounds
from tidemark.operators.model import complete
from tidemark.operators.returns import outperformance_label

# Excesses closer than this count as equal, so that rounding doesn't choose the holding period.
SAME_EXCESS = 1e-12


def _day(text: str) -> Column:
    return F.lit(text).cast("date")


def _mean_ranks(values: np.ndarray) -> np.ndarray:
    """Rank of each value; equal values share the mean of their ranks."""
    _, place, count = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(count) - (count - 1) / 2)[place]


def _correlation(a: np.ndarray, b: np.ndarray) -> float | None:
    """Pearson correlation; None where all values of either are equal."""
    a, b = a - a.mean(), b - b.mean()
    spread = np.sqrt((a @ a) * (b @ b))
    return float(a @ b / spread) if spread > 0 else None


def _day_correlations(features: dict[str, tuple[str, ...]]):
    """An Arrow function giving each (horizon, feature)'s correlation of rankings in one day's bars."""

    def kernel(bars: pa.Table) -> pa.Table:
        found = []
        for h, names in features.items():
            rows = bars.filter(bars[f"known_{h}"])
            if rows.num_rows:
                by_return = _mean_ranks(rows[f"return_{h}"].to_numpy())
                found += [(h, i, _correlation(_mean_ranks(rows[f].to_numpy()), by_return)) for i, f in enumerate(names)]
        horizon, place, ic = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"horizon": pa.array(horizon, pa.string()), "place": pa.array(place, pa.int32()), "ic": pa.array(ic, pa.float64())})

    return kernel


def rank_indicators(panel: DataFrame, features: dict[str, tuple[str, ...]] = FEATURES) -> DataFrame:
    """How well each feature orders a day's stocks by their return over the horizon.

    ``panel`` has the features and ``forward_return_h`` per bar. The measure of
    a day, ``ic``, is the correlation of two rankings of that day's complete
    bars: by the feature and by the return. Returned are its mean, deviation
    and number of days per (horizon, feature), also for features without any.
    A day's bars are ranked together, feature by feature, so each bar moves
    once for all of them. A group holds one day's stocks and never grows with
    the history.
    """
    returns = {h: F.col(f"forward_return_{LABEL_DAYS[h]}") for h in features}
    used = [F.col(f).cast("double").alias(f) for f in sorted({f for names in features.values() for f in names})]
    known = [(complete(names) & returns[h].isNotNull()).alias(f"known_{h}") for h, names in features.items()]
    days = panel.select("date", *used, *known, *[r.alias(f"return_{h}") for h, r in returns.items()])
    daily = days.groupBy("date").applyInArrow(_day_correlations(features), "horizon string, place int, ic double")
    found = daily.groupBy("horizon", "place").agg(F.count("ic").alias("n"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("ic_deviation"))
    names = [(h, i, f) for h, listed in features.items() for i, f in enumerate(listed)]
    listed = panel.sparkSession.createDataFrame(names, "horizon STRING, place INT, feature STRING")
    return listed.join(found, ["horizon", "place"], "left").select("horizon", "feature", F.coalesce("n", F.lit(0)).alias("n_days"), "mean_ic", "ic_deviation")


def best_holding_periods(
    bars: DataFrame, start: str = "2024-01-01", later: str = "2025-01-01", max_days: dict[str, int] = BACKTEST_MAX_DAYS, buy_pct: float = 0.2, sell_pct: float = 0.2
) -> DataFrame:
    """The holding period that paid best per horizon and bucket, and what it paid afterwards.

    ``bars`` has ``close_price`` and ``buy_prob_ml_<horizon>``. Those from
    ``start`` to before ``later`` choose the period: the shortest with the
    greatest excess of the bucket's mean return over that of all bars. Bars
    from ``later`` on judge it. Buckets and returns of each part use that part
    alone, so nothing that came later affects the choice.
    """
    part = F.when(F.col("date") < _day(later), "first").otherwise("later")
    bars = bars.where(F.col("date") >= _day(start)).withColumn("part", part)
    scores = F.array(*[F.struct(F.concat_ws(" ", "part", F.lit(h)).alias("of"), nan_to_null(F.col(f"buy_prob_ml_{h}")).alias("p")) for h in max_days])
    bounds = exact_quantiles_by_group(bars.select(F.inline(scores)).where("p IS NOT NULL"), "of", "p", [sell_pct, 1 - buy_pct])

    def bucket(horizon: str) -> Column:
        by_part = [bounds.get(f"{name} {horizon}", (None, None)) for name in ("first", "later")]
        low, high = (F.when(F.col("part") == "first", F.lit(a).cast("double")).otherwise(F.lit(b).cast("double")) for a, b in zip(*by_part, strict=True))
        return bucket_by_bounds(F.col(f"buy_prob_ml_{horizon}"), low, high)

    bucketed = bars.withColumns({f"bucket_{h}": bucket(h) for h in max_days})
    curves = bucket_curves(bucketed, [(h, f"bucket_{h}", n) for h, n in max_days.items()], ("symbol", "part"), ("part",), trim=False)
    # From here on there is one row per part, horizon, bucket and number of days.
    alike = Window.partitionBy("part", "horizon", "days")
    mean = F.sum(F.col("avg_return") * F.col("count")).over(alike) / F.sum("count").over(alike)
    curves = curves.withColumn("excess", F.col("avg_return") - mean)
    first = curves.where("part = 'first'").withColumn("greatest", F.max("excess").over(Window.partitionBy("horizon", "bucket")))
    best = first.where(F.col("excess") >= F.col("greatest") - SAME_EXCESS).groupBy("horizon", "bucket")
    best = best.agg(F.min("days").alias("days"), F.min_by("avg_return", "days").alias("avg_return"), F.min_by("excess", "days").alias("excess"))
    after = curves.where("part = 'later'").select("horizon", "bucket", "days", F.col("avg_return").alias("later_avg_return"), F.col("excess").alias("later_excess"))
    joined = best.join(after, ["horizon", "bucket", "days"], "left")
    return joined.select("horizon", "bucket", F.col("days").alias("best_days"), "avg_return", "excess", "later_avg_return", "later_excess")


def calibrate_scores(panel: DataFrame, path: str, start: str = "2024-01-01", later: str = "2025-01-01", horizons: Iterable[str] = tuple(LABEL_DAYS)) -> DataFrame:
    """Scores from ``later`` on, with the chance of beating the benchmark that such scores had before.

    ``panel`` has ``buy_prob_ml_<horizon>``, ``forward_return_h`` and
    ``spy_return_h`` per bar. Per horizon, the never-decreasing function of
    the score nearest to the labels is fitted and saved at ``path``. It learns
    from bars from ``start`` on whose label was known before ``later``. A
    horizon without such bars gives null. Bars with equal scores are counted
    first, so the fit gets one row per distinct score.
    """
    parts = []
    for h in horizons:
        days = LABEL_DAYS[h]
        p, own, market = nan_to_null(F.col(f"buy_prob_ml_{h}")), f"forward_return_{days}", f"spy_return_{days}"
        known = F.lead("date", days).over(series_window())
        bars = panel.select("symbol", "date", p.alias("buy_prob"), own, market, known.alias("known"))
        fit = bars.where((F.col("date") >= _day(start)) & (F.col("known") < _day(later))).dropna(subset=["buy_prob", own, market])
        counts = fit.groupBy("buy_prob").agg(F.avg(outperformance_label(own, market)).alias("label"), F.count("*").cast("double").alias("n"))
        counts.write.parquet(f"{path}/{h}/counts")
        counts = panel.sparkSession.read.parquet(f"{path}/{h}/counts")
        scored = bars.where(F.col("date") >= _day(later)).where("buy_prob IS NOT NULL").select(F.lit(h).alias("horizon"), "symbol", "date", "buy_prob")
        if counts.isEmpty():
            parts.append(scored.withColumn("calibrated_prob", F.lit(None).cast("double")))
            continue
        model = IsotonicRegression(featuresCol="buy_prob", weightCol="n", predictionCol="calibrated_prob").fit(counts)
        model.save(f"{path}/{h}/function")
        parts.append(model.transform(scored))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out
