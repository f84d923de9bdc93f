"""Forward returns, benchmark returns and outperformance labels.

Every offset is taken within one symbol's series, so nothing crosses into
another symbol's rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import LABEL_DAYS
from tidemark.functions.columns import ratio_minus_one, series_window


def _close():
    return F.col("close_price")


def attach_benchmark(universe: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``spy_close``: the benchmark's close on the same date, or null.

    ``benchmark`` has one row per trading day, about 25,000 in a century, so
    it is always small enough to broadcast.
    """
    b = benchmark.select("date", F.col("close_price").alias("spy_close"))
    return universe.join(F.broadcast(b), "date", "left")


def forward_return(bars: DataFrame, days: Iterable[int] = tuple(LABEL_DAYS.values())) -> DataFrame:
    """``forward_return_h``: close h bars later over this close, minus 1."""
    w = series_window()
    return bars.withColumns(
        {f"forward_return_{h}": ratio_minus_one(F.lead(_close(), h).over(w), _close()) for h in days}
    )


def benchmark_forward_return(panel: DataFrame, days: Iterable[int] = tuple(LABEL_DAYS.values())) -> DataFrame:
    """``spy_return_h``: the benchmark's return to the date h bars later in this symbol's series."""
    w = series_window()
    spy = F.col("spy_close")
    return panel.withColumns({f"spy_return_{h}": ratio_minus_one(F.lead(spy, h).over(w), spy) for h in days})


def outperformance_label(stock_return: str, spy_return: str):
    """1 when the stock return is strictly above the benchmark's, else 0 (never null)."""
    return F.coalesce(F.col(stock_return) > F.col(spy_return), F.lit(False)).cast("int")


def forward_returns_long(bars: DataFrame, max_days: int, value: str = "close_price") -> DataFrame:
    """Bars exploded to ``(days, forward_return)`` for every later bar up to ``max_days``.

    The next ``max_days`` closes are gathered by one forward window frame and
    exploded; the close is wrapped in a struct so that null closes keep
    their position in the list.
    """
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    w = series_window().rowsBetween(1, max_days)
    nxt = F.collect_list(F.struct(F.col(value).alias("c"))).over(w)
    staged = bars.withColumn("_next", nxt)
    exploded = staged.select(
        "*", F.posexplode("_next").alias("_i", "_later")
    ).drop("_next")
    return exploded.withColumns(
        {
            "days": (F.col("_i") + 1).cast("int"),
            "forward_return": ratio_minus_one(F.col("_later.c"), F.col(value)),
        }
    ).drop("_i", "_later")


def has_full_tail(max_days: int):
    """True where the bar has at least ``max_days`` later bars in its series."""
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    return F.lead(F.col("date"), max_days).over(series_window()).isNotNull()


def trim_tail(bars: DataFrame, max_days: int) -> DataFrame:
    """Drop each symbol's last ``max_days`` bars."""
    return bars.withColumn("_keep", has_full_tail(max_days)).where("_keep").drop("_keep")
