"""Performance curves as they stood at each month's end, kept as sums that only grow.

A return is known once its later bar exists, and never changes after that. So
the curves of a month are sums over all returns known by then, and a new day
adds the returns that became known on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import cluster_series, ratio_minus_one, series_window

SUMS_SCHEMA = "horizon STRING, bucket STRING, days INT, month DATE, total DOUBLE, wins BIGINT, count BIGINT"
_KEY = ("horizon", "bucket", "days", "month")


def _added(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("wins").alias("wins"), F.sum("count").alias("count"))


def known_return_sums(bars: DataFrame, specs: Sequence[tuple[str, str, int]], after: date | None = None) -> DataFrame:
    """Sums of forward returns per horizon, bucket, holding period and the month they became known in.

    ``specs`` lists (horizon, bucket column, longest holding period). With
    ``after``, only returns whose later bar is dated after that day count, and
    bars whose returns were all known by then are skipped.
    """
    longest = max(days for _, _, days in specs)
    buckets = [bucket for _, bucket, _ in specs]
    w = series_window()
    staged = cluster_series(bars.select("symbol", "date", "close_price", *buckets))
    new = F.lit(True)
    if after is not None:
        end = F.lead("date", longest).over(w)
        staged = staged.withColumn("open", end.isNull() | (end > F.lit(after))).where("open")
        new = F.col("later.date") > F.lit(after)
    following = F.collect_list(F.struct(F.col("close_price").alias("close"), "date")).over(w.rowsBetween(1, longest))
    rows = staged.withColumn("following", following).select("close_price", *buckets, F.posexplode("following").alias("place", "later"))
    r = ratio_minus_one(F.col("later.close"), F.col("close_price"))
    known = rows.where(new).select(*buckets, (F.col("place") + 1).cast("int").alias("days"), F.trunc("later.date", "month").alias("month"), r.alias("r"))
    sums = known.where("r IS NOT NULL").groupBy("days", "month", *buckets).agg(F.sum("r").alias("total"), F.count_if(F.col("r") > 0).alias("wins"), F.count("*").alias("count"))
    # Every horizon has its own bucket for the same return.
    each = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(b).alias("bucket"), F.lit(most).alias("most")) for h, b, most in specs])
    split = sums.select("days", "month", "total", "wins", "count", F.inline(each)).where(F.col("days") <= F.col("most"))
    return _added(split, *_KEY)


def add_to_history(spark: SparkSession, path: str, bars: DataFrame, specs: Sequence[tuple[str, str, int]], run: str, after: date | None = None) -> None:
    """Add the returns that became known after ``after`` to the sums stored at ``path``.

    The rows of ``run`` replace what a stopped attempt under that name left.
    """
    known_return_sums(bars, specs, after).write.mode("overwrite").parquet(f"{path}/run={run}")


def curves_by_month(spark: SparkSession, path: str, months: DataFrame) -> DataFrame:
    """The curves at the end of each of ``months`` (month), from the stored sums.

    The sums have a row per horizon, bucket, period and month, so the months
    that follow each of them are few, whatever the number of stocks.
    """
    sums = _added(spark.read.schema(SUMS_SCHEMA).parquet(path), *_KEY)
    line = months.distinct().agg(F.collect_list("month").alias("months"))
    later = sums.crossJoin(F.broadcast(line)).withColumn("month", F.explode(F.filter("months", lambda m: m >= F.col("month"))))
    curves = _added(later, *_KEY)
    return curves.select("horizon", "month", "bucket", "days", (F.col("total") / F.col("count")).alias("avg_return"), (F.col("wins") / F.col("count")).alias("win_rate"), "count")
