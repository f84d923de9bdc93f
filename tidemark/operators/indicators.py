"""Per-symbol technical indicators.

All indicators follow one symbol's bars in date order, where "n bars back"
is a row offset whatever the calendar gap. On its own, an indicator outside
the EMA family is a built-in window function over one
``partitionBy(symbol).orderBy(date)`` spec. The EMA and MACD columns are
recursive, which no window frame can express; they take a grouped pass.

The whole panel has some 40 such columns. Window frames visit every row for
each of them, so the panel takes one grouped pass over whole series as arrays
instead. A group is one symbol's series, bounded by the calendar (about 252
bars a year).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import MA_SPANS, MACD_PARAMS, IndicatorSpec
from tidemark.functions import rolling
from tidemark.functions.columns import series_window


def _close():
    return F.col("close_price")


def _exact(price: Column) -> Column:
    """A price as an exact decimal; null beyond 18 whole digits.

    Sums of doubles lose digits for good after one very large value, and flat
    prices give unequal means. Sums of decimals stay exact.
    """
    return price.try_cast("decimal(34,16)")


def _running_frame():
    return series_window().rowsBetween(Window.unboundedPreceding, 0)


def _window_from_running(total: str, count: str, n: int) -> Column:
    """Sum over the last ``n`` bars from running totals; null unless all ``n`` values exist.

    ``total`` and ``count`` are running sums of the values and of the
    non-null values. A running frame costs O(1) per row, where a sliding
    frame re-aggregates all ``n`` rows for every row.
    """
    w = series_window()
    in_window = F.col(count) - F.lag(F.col(count), n, 0).over(w)
    full = (F.col("_i") >= n) & (in_window == n)
    before = F.coalesce(F.lag(F.col(total), n).over(w), F.lit(0))
    return F.when(full, (F.col(total) - before).cast("double"))


def _with_running(bars: DataFrame, value: str | Column, prefix: str) -> DataFrame:
    value = F.col(value) if isinstance(value, str) else value
    frame = _running_frame()
    return bars.withColumns(
        {
            f"{prefix}_sum": F.coalesce(F.sum(value).over(frame), F.lit(0)),
            f"{prefix}_cnt": F.count(value).over(frame),
        }
    )


def _with_index(bars: DataFrame) -> DataFrame:
    return bars if "_i" in bars.columns else bars.withColumn("_i", F.row_number().over(series_window()))


def sma(bars: DataFrame, spans: Iterable[int] = MA_SPANS) -> DataFrame:
    """``sma_n``: mean close of the last n bars; null unless all n closes exist.

    Computed as the difference of exact running sums divided by n (one
    running frame and two lags per span).
    """
    spans = tuple(spans)
    staged = _with_running(_with_index(bars), _exact(_close()), "_c")
    out = staged.withColumns({f"sma_{n}": _window_from_running("_c_sum", "_c_cnt", n) / n for n in spans})
    return out.drop("_c_sum", "_c_cnt")


def momentum(bars: DataFrame, lags: Iterable[int]) -> DataFrame:
    """``momentum_p``: close minus the close p bars earlier (a price difference)."""
    w = series_window()
    return bars.withColumns({f"momentum_{p}": _close() - F.lag(_close(), p).over(w) for p in lags})


def volatility(bars: DataFrame, windows: Iterable[int]) -> DataFrame:
    """``volatility_p``: sample standard deviation of the last p closes (prices, not returns).

    The deviation uses a sliding frame (running sums of squares would lose
    precision); whether the frame is full comes from running counts.
    """
    w = series_window()
    staged = _with_running(_with_index(bars), "close_price", "_s")
    cols = {}
    for p in windows:
        full = _window_from_running("_s_cnt", "_s_cnt", p).isNotNull()
        cols[f"volatility_{p}"] = F.when(full, F.stddev_samp(_close()).over(w.rowsBetween(1 - p, 0)))
    return staged.withColumns(cols).drop("_s_sum", "_s_cnt")


def rsi(bars: DataFrame, windows: Iterable[int]) -> DataFrame:
    """``rsi_p`` from plain p-bar means of gains and losses, without smoothing.

    An unknown change (first bar, or a null close) counts as no gain and no
    loss. No losses gives 100; a window with neither gives null. The p-bar
    sums come from exact running sums; a window without losses sums to exactly 0.
    """
    w = series_window()
    close = _exact(_close())
    change = close - F.lag(close, 1).over(w)
    staged = _with_index(bars).withColumns(
        {
            "_gain": _exact(F.when(change > 0, change).otherwise(F.lit(0))),
            "_loss": _exact(F.when(change < 0, -change).otherwise(F.lit(0))),
        }
    )
    staged = _with_running(_with_running(staged, "_gain", "_g"), "_loss", "_l")
    cols = {}
    for p in windows:
        g = _window_from_running("_g_sum", "_g_cnt", p) / p
        loss = _window_from_running("_l_sum", "_l_cnt", p) / p
        cols[f"rsi_{p}"] = F.when(loss > 0, 100 - 100 / (1 + g / loss)).when(g > 0, F.lit(100.0))
    return staged.withColumns(cols).drop("_gain", "_loss", "_g_sum", "_g_cnt", "_l_sum", "_l_cnt")


def volume_confirm(bars: DataFrame, n: int = 5) -> DataFrame:
    """True when volume is above the mean of the last ``n`` volumes (current included).

    The n-bar volume sum is exact: running sums of whole numbers, as decimals,
    since a few very large volumes would leave the range of a long.
    """
    staged = _with_running(_with_index(bars), F.col("volume").cast("decimal(20,0)"), "_v")
    mean = _window_from_running("_v_sum", "_v_cnt", n) / n
    out = staged.withColumn("volume_confirm", F.coalesce(F.col("volume") > mean, F.lit(False)))
    return out.drop("_v_sum", "_v_cnt")


def uptrend_from(sma_fast: str = "sma_10", sma_slow: str = "sma_20"):
    """``sma_10 > sma_20``, strictly; false during warm-up."""
    return F.coalesce(F.col(sma_fast) > F.col(sma_slow), F.lit(False))


def rule_columns(df: DataFrame) -> DataFrame:
    """Add ``uptrend``, ``score`` and ``buy_signal`` from SMA and volume columns."""
    staged = df.withColumn("uptrend", uptrend_from())
    score = F.col("uptrend").cast("int") + F.col("volume_confirm").cast("int")
    return staged.withColumns({"score": score}).withColumn("buy_signal", F.col("score") >= 2)


def _averages(close: pd.Series, ema_spans: Iterable[int], macd: dict[str, tuple[int, int, int]]) -> dict[str, pd.Series]:
    """The EMA and MACD columns of one series of closes."""
    spans = sorted(set(ema_spans) | {s for fast, slow, _ in macd.values() for s in (fast, slow)})
    emas = {n: close.ewm(span=n, adjust=False).mean() for n in spans}
    out = {f"ema_{n}": emas[n] for n in ema_spans}
    for name, (fast, slow, signal) in macd.items():
        line = emas[fast] - emas[slow]
        out[f"macd_{name}"] = line
        out[f"macd_signal_{name}"] = line.ewm(span=signal, adjust=False).mean()
    return out


def _ema_kernel(ema_spans: tuple[int, ...], macd: dict[str, tuple[int, int, int]]):
    """A pandas function adding EMA and MACD columns to one symbol."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
        return pd.concat([pdf, pd.DataFrame(_averages(pdf["close_price"].astype("float64"), ema_spans, macd))], axis=1)

    return kernel


def ema_columns(ema_spans: Iterable[int], macd: dict[str, tuple[int, int, int]]) -> list[str]:
    cols = [f"ema_{n}" for n in ema_spans]
    for name in macd:
        cols += [f"macd_{name}", f"macd_signal_{name}"]
    return cols


def ema_macd(
    bars: DataFrame,
    ema_spans: Iterable[int] = MA_SPANS,
    macd: dict[str, tuple[int, int, int]] | None = None,
) -> DataFrame:
    """Add ``ema_n`` and, per MACD set, ``macd_<name>`` and ``macd_signal_<name>``.

    ``e1 = x1`` at the first non-null close, then ``e = (1-a)*e + a*x`` with
    ``a = 2/(n+1)``; a null close repeats the previous value, and the first
    close after k nulls weighs the old value by ``(1-a)^(k+1)``. The MACD line
    is EMA(fast) - EMA(slow) and its signal the EMA of that line.
    """
    spans = tuple(ema_spans)
    macd = dict(MACD_PARAMS if macd is None else macd)
    fields = list(bars.schema.fields) + [T.StructField(c, T.DoubleType()) for c in ema_columns(spans, macd)]
    return bars.groupBy("symbol").applyInPandas(_ema_kernel(spans, macd), T.StructType(fields))


def _window_values(bars: pa.Table, close: np.ndarray, spec: IndicatorSpec) -> dict[str, np.ndarray]:
    """The columns of ``window_columns`` for one symbol's ``bars`` in date order."""
    known = bars["_whole"].is_valid().to_numpy()
    exact = [bars[c].fill_null(0).to_numpy() for c in ("_whole", "_fraction")]
    sums = rolling.ExactSums(*exact, known)
    out = {f"sma_{n}": sums.last(n) / n for n in spec.sma_spans}
    out |= {f"momentum_{p}": rolling.change(close, p) for p in spec.momentum_lags}
    out |= {f"volatility_{p}": rolling.deviation(close, p) for p in spec.volatility_windows}
    gains, losses = rolling.gains_and_losses(*exact, known)
    for p in spec.rsi_windows:
        gain, loss = gains.last(p) / p, losses.last(p) / p
        out[f"rsi_{p}"] = np.where(loss > 0, 100 - 100 / (1 + gain / loss), np.where(gain > 0, 100.0, np.nan))
    volume = bars["volume"].fill_null(0).to_numpy()
    mean = rolling.ExactSums(volume, np.zeros_like(volume), bars["volume"].is_valid().to_numpy()).last(5) / 5
    return out | {"volume_confirm": volume > mean}


def _series_kernel(spec: IndicatorSpec, averages: bool):
    """An Arrow function adding the window columns, and the EMA family if asked for, to one symbol."""

    def kernel(bars: pa.Table) -> pa.Table:
        bars = bars.take(pc.sort_indices(bars, sort_keys=[("date", "ascending")], null_placement="at_start"))
        close = bars["close_price"].to_numpy()
        with np.errstate(all="ignore"):
            found = _window_values(bars, close, spec)
        if averages:
            # Averages go on from bar to bar, so one without a date comes after all others.
            undated = bars["date"].null_count
            later = _averages(pd.Series(np.roll(close, -undated)), spec.ema_spans, spec.macd)
            found |= {name: np.roll(values.to_numpy(), undated) for name, values in later.items()}
        kept = {c: bars[c] for c in bars.column_names if c not in ("_whole", "_fraction")}
        kept = {c: pa.array(v.to_numpy(), from_pandas=True) if v.type == pa.float64() else v for c, v in kept.items()}
        return pa.table(kept | {name: pa.array(values, from_pandas=True) for name, values in found.items()})

    return kernel


def _series_pass(bars: DataFrame, spec: IndicatorSpec, averages: bool) -> DataFrame:
    close = _exact(_close())
    whole = F.floor(close)
    fraction = (close - whole).cast("decimal(17,16)") * F.lit(rolling.FRACTIONS).cast("decimal(17,0)")
    windows = [f"sma_{n}" for n in spec.sma_spans] + [f"momentum_{p}" for p in spec.momentum_lags]
    windows += [f"volatility_{p}" for p in spec.volatility_windows] + [f"rsi_{p}" for p in spec.rsi_windows]
    fields = [*bars.schema.fields, *[T.StructField(c, T.DoubleType()) for c in windows], T.StructField("volume_confirm", T.BooleanType())]
    if averages:
        fields += [T.StructField(c, T.DoubleType()) for c in ema_columns(spec.ema_spans, spec.macd)]
    staged = bars.withColumns({"_whole": whole.cast("bigint"), "_fraction": fraction.cast("bigint")})
    return staged.groupBy("symbol").applyInArrow(_series_kernel(spec, averages), T.StructType(fields))


def window_columns(bars: DataFrame, spec: IndicatorSpec) -> DataFrame:
    """``bars`` with all indicators that look back over a fixed number of bars, in one grouped pass."""
    return _series_pass(bars, spec, averages=False)


def compute_indicators(
    bars: DataFrame, spec: IndicatorSpec | None = None, carry: Iterable[str] = ()
) -> DataFrame:
    """The 40-column indicator panel for bars with ``close_price`` and ``volume``.

    One grouped pass for everything that looks back, then the row-wise rule
    columns; one shuffle by symbol in total. ``carry`` names
    further columns of ``bars`` kept after the panel columns; per-symbol
    window columns computed on ``bars`` before this call (forward returns,
    for example) share the same shuffle and sort.
    """
    spec = spec or IndicatorSpec()
    carry = [c for c in carry if c not in ("symbol", "date", "close_price", "volume")]
    staged = rule_columns(_series_pass(bars.select("symbol", "date", "close_price", "volume", *carry), spec, averages=True))
    return staged.select(*indicator_panel_columns(spec), *carry)


def indicator_panel_columns(spec: IndicatorSpec | None = None) -> list[str]:
    """Column order of the indicator panel."""
    spec = spec or IndicatorSpec()
    return (
        ["symbol", "date", "close_price", "volume"]
        + [f"sma_{n}" for n in spec.sma_spans]
        + ema_columns(spec.ema_spans, spec.macd)
        + [f"momentum_{p}" for p in spec.momentum_lags]
        + [f"volatility_{p}" for p in spec.volatility_windows]
        + [f"rsi_{p}" for p in spec.rsi_windows]
        + ["uptrend", "volume_confirm", "score", "buy_signal"]
    )
