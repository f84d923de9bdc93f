"""tidemark: daily market-signal analytics on Spark.

Ingests daily price bars from files or streams without duplicates, derives
per-symbol indicators, labels forward returns against a benchmark, trains
and applies random forests per horizon, buckets their probabilities and
backtests the buckets by holding period, all as DataFrame and Structured
Streaming jobs.
"""
