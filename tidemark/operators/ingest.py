"""Decoding, validating and de-duplicating price-feed messages.

A feed message is UTF-8 JSON text. It is accepted when it is an object with
the seven bar keys and well-typed values; everything else (control
messages, tombstones, truncated text, bad dates) is rejected with a reason
and claims no key. Among accepted messages the first arrival wins each
(symbol, day), with arrival order ``(received_at, topic_partition,
msg_offset)``. Stored keys are skipped with an anti-join, so replaying the
feed adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import json_value, strict_date

BAR_KEYS = ("symbol", "date", "open_price", "close_price", "high_price", "low_price", "volume")
PRICE_KEYS = ("open_price", "close_price", "high_price", "low_price")
TYPED_COLUMNS = ("symbol", "date", "open_price", "close_price", "high_price", "low_price", "volume")

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number_or_null(t: Column) -> Column:
    return t.isin("VOID", *_NUMBER_TYPES) | t.startswith("DECIMAL(")


def _is_whole_or_null(t: Column, as_double: Column) -> Column:
    whole_decimal = t.startswith("DECIMAL(") & t.endswith(",0)")
    whole_double = t.isin("FLOAT", "DOUBLE") & (as_double == F.floor(as_double))
    return t.isin("VOID", *_INTEGER_TYPES) | whole_decimal | whole_double


def _computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` through a one-row generator.

    A filter on columns derived from these (such as ``accepted``) cannot be
    pushed below a generator, so the JSON is parsed once per message instead
    of once per reference inside the pushed-down filter.
    """
    one = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(one))


def parse_bar_messages(feed: DataFrame) -> DataFrame:
    """Every message with ``accepted``, ``reason`` and its typed bar fields.

    Typed fields are null on rejected messages. ``reason`` is null on
    accepted ones and otherwise names the first failed check. The symbol is
    kept exactly as sent. The text is parsed once; each key is extracted
    once and typed from that extraction.
    """
    parsed = _computed_once(feed, {"_v": json_value(F.col("value"))})
    fields = {"_t": _type_of(F.col("_v"))}
    fields.update({f"_f_{k}": _field(F.col("_v"), k) for k in BAR_KEYS})
    parsed = _computed_once(parsed, fields)
    kinds = {f"_t_{k}": _type_of(F.col(f"_f_{k}")) for k in BAR_KEYS}
    kinds["_date_text"] = F.try_variant_get(F.col("_f_date"), "$", "string")
    kinds["_volume"] = F.try_variant_get(F.col("_f_volume"), "$", "bigint")
    kinds["_vol_double"] = F.try_variant_get(F.col("_f_volume"), "$", "double")
    parsed = _computed_once(parsed, kinds)
    parsed = parsed.withColumn("_day", strict_date(F.col("_date_text")))
    types = {k: F.col(f"_t_{k}") for k in BAR_KEYS}
    checks: list[tuple[Column, str]] = [
        (F.col("value").isNull(), "tombstone"),
        (F.col("_v").isNull(), "not valid JSON"),
        (~F.col("_t").startswith("OBJECT<"), "not a JSON object"),
    ]
    for k in BAR_KEYS:
        checks.append((F.col(f"_f_{k}").isNull(), f"missing key {k}"))
    checks.append((types["symbol"] != "STRING", "symbol is not a string"))
    checks.append(((types["date"] != "STRING") | F.col("_day").isNull(), "bad date"))
    for k in PRICE_KEYS:
        checks.append((~_is_number_or_null(types[k]), f"{k} is not a number"))
    checks.append((~_is_whole_or_null(types["volume"], F.col("_vol_double")), "volume is not a whole number"))
    checks.append(((types["volume"] != "VOID") & F.col("_volume").isNull(), "volume is out of range"))

    reason: Column = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(text)).otherwise(reason)
    parsed = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def typed(expr: Column) -> Column:
        return F.when(ok, expr)

    return parsed.select(
        *[c for c in feed.columns],
        ok.alias("accepted"),
        "reason",
        typed(F.try_variant_get(F.col("_f_symbol"), "$", "string")).alias("symbol"),
        typed(F.col("_day")).alias("date"),
        *[typed(F.try_variant_get(F.col(f"_f_{k}"), "$", "double")).alias(k) for k in PRICE_KEYS],
        typed(F.col("_volume")).alias("volume"),
    )


def rejects_by_reason(parsed: DataFrame) -> DataFrame:
    """Rejected messages counted per reason, with the first and last msg_id of each."""
    rejected = parsed.where(~F.col("accepted"))
    return rejected.groupBy("reason").agg(
        F.count("*").alias("n_messages"), F.min("msg_id").alias("first_msg_id"), F.max("msg_id").alias("last_msg_id")
    )


def arrival_order() -> Column:
    """Arrival order of feed messages: broker time, then partition, then offset."""
    return F.struct("received_at", "topic_partition", "msg_offset")


def dedup_first_wins(parsed: DataFrame) -> DataFrame:
    """The first-arriving accepted message per (symbol, day), whatever its values.

    Aggregates on the key, so repeated copies of a key (the benchmark is sent
    by every producer run) are combined map-side before the shuffle.
    """
    accepted = parsed.where(F.col("accepted"))
    winner = F.min_by(F.struct("msg_id", *[c for c in TYPED_COLUMNS if c not in ("symbol", "date")]), arrival_order())
    grouped = accepted.groupBy("symbol", "date").agg(winner.alias("_w"))
    return grouped.select(
        "_w.msg_id", "symbol", "date", *[f"_w.{c}" for c in TYPED_COLUMNS if c not in ("symbol", "date")]
    )


def stored_keys(stock: DataFrame) -> DataFrame:
    """The (symbol, day) keys of the bar table."""
    return stock.select("symbol", F.to_date("date").alias("date"))


def new_bars(winners: DataFrame, stock: DataFrame) -> DataFrame:
    """First arrivals whose key is not in the bar table yet (repeats there count once)."""
    return winners.join(stored_keys(stock), ["symbol", "date"], "left_anti").select(*winners.columns)


def key_arrivals(parsed: DataFrame) -> DataFrame:
    """One row per key of decoded messages: how many arrived, and the first of them.

    Rejected messages have no key and share one row. ``merge_arrivals`` adds
    up the rows of several parts of a feed.
    """
    bar = F.struct("msg_id", *[c for c in TYPED_COLUMNS if c not in ("symbol", "date")])
    return parsed.groupBy("accepted", "symbol", "date").agg(
        F.count("*").alias("n_messages"),
        F.min(arrival_order()).alias("arrival"),
        F.min_by(bar, arrival_order()).alias("first"),
    )


def merge_arrivals(parts: DataFrame) -> DataFrame:
    """``key_arrivals`` of a whole feed from those of its parts, however it was cut."""
    return parts.groupBy("accepted", "symbol", "date").agg(
        F.sum("n_messages").alias("n_messages"), F.min("arrival").alias("arrival"), F.min_by("first", "arrival").alias("first")
    )


def flag_stored(keys: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``stored``: whether the bar table holds the row's key."""
    held = stored_keys(stock).distinct().withColumn("_stored", F.lit(True))
    flagged = keys.join(held, ["symbol", "date"], "left")
    return flagged.withColumn("stored", F.coalesce("_stored", F.lit(False))).drop("_stored")


def count_messages(keys: DataFrame) -> DataFrame:
    """Ingest counts from one row per key with ``accepted``, ``n_messages`` and ``stored``."""
    taken, stored = F.col("accepted"), F.col("stored")

    def total(rows: Column, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, rows)), F.lit(0)).cast("bigint")

    return keys.agg(
        total(F.col("n_messages"), F.lit(True)).alias("consumed"),
        total(F.col("n_messages"), taken).alias("accepted"),
        total(F.col("n_messages"), ~taken).alias("rejected"),
        total(F.col("n_messages"), taken & stored).alias("skipped_stored"),
        total(F.col("n_messages") - 1, taken & ~stored).alias("skipped_repeat"),
        F.count_if(taken & ~stored).alias("inserted"),
    )


def ingest_counts(parsed: DataFrame, stock: DataFrame) -> DataFrame:
    """Counts of one ingest run over the feed against the table before it.

    consumed = accepted + rejected; accepted = inserted + skipped_stored +
    skipped_repeat. Messages are first counted per key (rejected ones have
    none), so they are decoded once and one row per key meets the stored keys.
    """
    per_key = parsed.groupBy("accepted", "symbol", "date").agg(F.count("*").alias("n_messages"))
    return count_messages(flag_stored(per_key, stock))


def bar_rows_for_table(new: DataFrame, new_id: Column) -> DataFrame:
    """New bars in the bar table's layout, with ``new_id`` as their id and no scores."""
    return new.select(
        new_id.cast("bigint").alias("id"),
        "symbol",
        "open_price",
        "close_price",
        "high_price",
        "low_price",
        "volume",
        F.col("date").cast("timestamp_ntz").alias("date"),
        *[F.lit(None).cast("double").alias(f"buy_prob_ml_{h}") for h in ("short", "medium", "long")],
        *[F.lit(None).cast("boolean").alias(f"buy_ml_{h}") for h in ("short", "medium", "long")],
        F.lit(False).alias("ml_processed"),
    )
