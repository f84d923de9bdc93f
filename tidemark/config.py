"""Default parameters of the signal engine.

Every window length, horizon, threshold and date used by the operators is
defined here once, so that callers can override any of them by passing
their own values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Ticker of the benchmark series that lives in the same bar table.
BENCHMARK_SYMBOL = "MKT0"

# Horizon names, in report order.
HORIZON_NAMES = ("short", "medium", "long")

# Label look-ahead in bars for each horizon.
LABEL_DAYS = {"short": 5, "medium": 20, "long": 60}

# Moving-average spans shared by the SMA and EMA columns.
MA_SPANS = (3, 5, 10, 20, 26, 50, 100)

# MACD (fast, slow, signal) spans per horizon.
MACD_PARAMS = {"short": (3, 8, 3), "medium": (12, 26, 9), "long": (26, 100, 18)}

# Momentum lags, volatility windows and RSI windows per horizon.
MOMENTUM_LAGS = {"short": (1, 3), "medium": (5, 10), "long": (20, 50)}
VOLATILITY_WINDOWS = {"short": (3, 5), "medium": (10, 20), "long": (50, 100)}
RSI_WINDOWS = {"short": (3, 7), "medium": (14,), "long": (28,)}

# Model features per horizon, in model input order.
FEATURES = {
    "short": (
        "close_price", "volume", "sma_3", "sma_5", "sma_10", "ema_3", "ema_5",
        "ema_10", "macd_short", "macd_signal_short", "momentum_1", "momentum_3",
        "volatility_3", "volatility_5", "rsi_3", "rsi_7",
    ),
    "medium": (
        "close_price", "volume", "sma_10", "sma_20", "sma_50", "ema_10", "ema_26",
        "macd_medium", "macd_signal_medium", "momentum_5", "momentum_10",
        "volatility_10", "volatility_20", "rsi_14",
    ),
    "long": (
        "close_price", "volume", "sma_20", "sma_50", "sma_100", "ema_26", "ema_50",
        "macd_long", "macd_signal_long", "momentum_20", "momentum_50",
        "volatility_50", "volatility_100", "rsi_28",
    ),
}

# Probability threshold for the stored buy flags and for the lookup flag.
STORED_FLAG_THRESHOLD = 0.75
LOOKUP_FLAG_THRESHOLD = 0.5

# Training and evaluation windows of the scoring job (inclusive bounds).
TRAIN_START = "2021-01-01"
TRAIN_END = "2023-12-31"
EVAL_START = "2024-01-01"

# Holding periods reported by the dashboard curves and the batch backtest.
REPORT_MAX_DAYS = {"short": 10, "long": 150}
BACKTEST_MAX_DAYS = {"short": 10, "medium": 100, "long": 150}

# Random forest settings.
FOREST_TREES = 100
FOREST_DEPTH = 5
FOREST_SEED = 42


@dataclass(frozen=True)
class IndicatorSpec:
    """Which indicator columns to build; defaults give the 40-column panel."""

    sma_spans: tuple[int, ...] = MA_SPANS
    ema_spans: tuple[int, ...] = MA_SPANS
    macd: dict[str, tuple[int, int, int]] = field(default_factory=lambda: dict(MACD_PARAMS))
    momentum_lags: tuple[int, ...] = tuple(p for h in HORIZON_NAMES for p in MOMENTUM_LAGS[h])
    volatility_windows: tuple[int, ...] = tuple(
        p for h in HORIZON_NAMES for p in VOLATILITY_WINDOWS[h]
    )
    rsi_windows: tuple[int, ...] = tuple(p for h in HORIZON_NAMES for p in RSI_WINDOWS[h])
