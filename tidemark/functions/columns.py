"""Column expressions shared by the operators.

All of these are built-in Spark expressions except ``money_text``, a small
vectorised formatter: Spark's number formatting rounds from the shortest
decimal form of a double, while money text must round from its exact binary
value.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A date written as a 4-digit year, a 1-2 digit month and a 1-2 digit day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def series_window(*keys: str, order: str = "date") -> WindowSpec:
    """One series' bars in date order; a series is one symbol unless ``keys`` say otherwise."""
    return Window.partitionBy(*(keys or ("symbol",))).orderBy(order)


def cluster_series(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by series into the session's shuffle partition count.

    A window stage that derives many columns from a few (the indicator panel
    makes about 45 from 4) does far more work than its shuffle bytes suggest,
    so the adaptive planner would merge its input into too few tasks. A fixed
    count keeps it spread; the windows and grouped passes that follow reuse
    this partitioning, so it replaces their shuffle rather than adding one.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *(keys or ("symbol",)))


def last_n(window: WindowSpec, n: int) -> WindowSpec:
    """The current bar and the ``n - 1`` bars before it."""
    return window.rowsBetween(1 - n, 0)


def full_window(value: Column, agg, window: WindowSpec, n: int) -> Column:
    """``agg(value)`` over the last ``n`` bars, null unless all ``n`` values exist.

    Spark returns a partial-window result during warm-up and skips nulls; a
    rolling value here needs ``n`` present, non-null inputs.
    """
    frame = last_n(window, n)
    return F.when(F.count(value).over(frame) == n, agg(value).over(frame))


def ratio_minus_one(later: Column, base: Column) -> Column:
    """``later / base - 1``; null when either side is null or ``base`` is 0."""
    return F.when(base != 0, later / base - 1)


def nan_to_null(value: Column) -> Column:
    """Turn NaN into null; Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` text to a date; anything else gives null.

    The pattern check rejects trailing text and other separators; the parse
    rejects impossible days such as February 30.
    """
    parsed = F.try_to_timestamp(text, F.lit("yyyy-M-d"))
    return F.when(text.rlike(STRICT_DATE_PATTERN), F.to_date(parsed))


def json_value(text: Column) -> Column:
    """``text`` as a variant if it is exactly one JSON value, else null.

    The parser itself stops after the first value. Inside an array that ends
    in a zero of our own, anything after the value breaks the array's shape.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNotNull() & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def number_or_null(text: Column, kind: str) -> Column:
    """Decimal text, optionally with an exponent, as ``kind``; any other text gives null."""
    text = F.trim(text)
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast(kind))


def money_text(value: Column) -> Column:
    """``$1,234.57`` rounded half-even from the exact binary value; null is ``NA``."""

    @F.pandas_udf(T.StringType())
    def _format(values: pd.Series) -> pd.Series:
        return values.map(lambda x: "NA" if pd.isna(x) else f"${x:,.2f}")

    return _format(value)
