"""What producer runs put on the topic and into the archive, and how vendor panels stack."""

from __future__ import annotations

from collections import Counter

from tests.conftest import tables_dir
from tidemark.operators.ingest import FEED_SCHEMA, parse_bar_messages
from tidemark.plans import tables

BAR = ["symbol", "date", "open_price", "high_price", "low_price", "close_price", "volume"]


def _counted(df):
    return Counter(tuple(r) for r in df.collect())


def _parsed(spark, topic):
    landed = spark.read.parquet(topic).selectExpr("1L AS msg_id", "0 AS topic_partition", "1L AS msg_offset", "TIMESTAMP '2024-01-01' AS received_at", "value")
    assert landed.columns == FEED_SCHEMA.names
    return parse_bar_messages(landed)


def test_union_keeps_all_rows_of_both_vendors(spark):
    where = tables_dir("odd")
    panel = tables.union_panels(spark, where)
    assert _counted(panel.where("source = 'history'").select(BAR)) == _counted(tables.normalize_history(spark, where).select(BAR))
    assert _counted(panel.where("source = 'payload'").select("fetch_id", *BAR)) == _counted(
        tables.flatten_daily_series(spark, where).select("fetch_id", *BAR)
    )
