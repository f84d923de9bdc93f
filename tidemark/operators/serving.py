"""Signal lookups: one request at a time, or a whole request log in one batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import HORIZON_NAMES, LOOKUP_FLAG_THRESHOLD
from tidemark.functions.columns import strict_date

LOOKUP_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _check_horizon(horizon: str) -> None:
    if horizon not in HORIZON_NAMES:
        raise ValueError(f"unknown horizon {horizon!r}; use one of {', '.join(HORIZON_NAMES)}")


def signal_lookup(
    stock: DataFrame,
    date: str,
    horizon: str,
    symbol: str | None = None,
    threshold: float = LOOKUP_FLAG_THRESHOLD,
) -> DataFrame:
    """One day's stored scores for ``horizon``, for one symbol or all.

    Every stored row of the day with a score is returned (repeated keys
    too). A non-empty ``symbol`` is upper-cased, not trimmed, and matched
    exactly. An unknown horizon raises ``ValueError``.
    """
    _check_horizon(horizon)
    prob = F.col(f"buy_prob_ml_{horizon}")
    day = F.lit(date).cast("date")
    rows = stock.where(
        (F.col("date") >= day.cast("timestamp_ntz"))
        & (F.col("date") < F.date_add(day, 1).cast("timestamp_ntz"))
        & prob.isNotNull()
    )
    if symbol:
        rows = rows.where(F.col("symbol") == symbol.upper())
    return rows.select(
        F.date_format("date", LOOKUP_DATE_FORMAT).alias("date"),
        "symbol",
        F.lit(horizon).alias("horizon"),
        prob.alias("buy_prob"),
        (prob >= threshold).alias("buy_signal"),
    )


def request_checks(requests: DataFrame) -> DataFrame:
    """Requests with ``valid``, ``reason``, the parsed ``day`` and the wanted symbol."""
    day = strict_date(F.col("date_param"))
    reason: Column = (
        F.when(~F.col("horizon").isin(*HORIZON_NAMES) | F.col("horizon").isNull(), F.lit("unknown horizon"))
        .when(day.isNull(), F.lit("bad date"))
    )
    wanted = F.when(F.col("symbol_param").isNull() | (F.col("symbol_param") == ""), F.lit(None)).otherwise(
        F.upper("symbol_param")
    )
    return requests.select(
        "*", day.alias("_day"), wanted.alias("_symbol"), reason.alias("reason")
    ).withColumn("valid", F.col("reason").isNull())


def scored_rows_long(stock: DataFrame) -> DataFrame:
    """Stored rows unpivoted to (day, horizon, symbol, buy_prob) where a score exists."""
    entries = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.col(f"buy_prob_ml_{h}").alias("buy_prob")) for h in HORIZON_NAMES]
    )
    return (
        stock.select(F.to_date("date").alias("_day"), "date", "symbol", F.explode(entries).alias("_e"))
        .select("_day", "date", "symbol", "_e.horizon", "_e.buy_prob")
        .where(F.col("buy_prob").isNotNull())
    )


def serve_signal_requests(
    requests: DataFrame, stock: DataFrame, threshold: float = LOOKUP_FLAG_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Answers for every valid request, and the invalid requests with a reason.

    Requests naming a symbol join on (day, horizon, symbol); the others on
    (day, horizon) and receive every symbol of the day. Repeated requests
    are answered separately. Only the requested days of the stored rows are
    read: the rows are semi-joined with the distinct requested days first.
    """
    checked = request_checks(requests)
    valid = checked.where("valid").select("request_id", "_day", "horizon", "_symbol")
    rejects = checked.where(~F.col("valid")).select(
        "request_id", "requested_at", "date_param", "horizon", "symbol_param", "reason"
    )
    days = valid.select("_day").distinct()
    rows = scored_rows_long(stock).join(days, "_day", "left_semi")
    one = valid.where(F.col("_symbol").isNotNull()).join(
        rows, (valid["_day"] == rows["_day"]) & (valid["horizon"] == rows["horizon"]) & (valid["_symbol"] == rows["symbol"])
    )
    every = valid.where(F.col("_symbol").isNull()).join(
        rows, (valid["_day"] == rows["_day"]) & (valid["horizon"] == rows["horizon"])
    )

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            "request_id",
            F.date_format(rows["date"], LOOKUP_DATE_FORMAT).alias("date"),
            rows["symbol"],
            rows["horizon"],
            rows["buy_prob"],
            (rows["buy_prob"] >= threshold).alias("buy_signal"),
        )

    return shape(one).unionByName(shape(every)), rejects
