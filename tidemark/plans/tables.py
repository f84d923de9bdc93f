"""Ready-made jobs over a folder of Parquet tables, one per report or step.

Each function takes a session and the folder holding the tables
(``stock_data``, ``bar_feed``, ``vendor_history``, ``vendor_payloads``,
``symbol_domains``, ``signal_requests``), runs one step with its default
parameters over the whole tables and returns the result as a DataFrame.
Steps that write (exports, the topic, the stream sink, saved models) write
into a fresh run folder under the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import BENCHMARK_SYMBOL, EVAL_START, FEATURES, HORIZON_NAMES, LABEL_DAYS, MA_SPANS, MACD_PARAMS
from tidemark.config import MOMENTUM_LAGS, REPORT_MAX_DAYS, RSI_WINDOWS, VOLATILITY_WINDOWS
from tidemark.operators import backtest as bt
from tidemark.operators import bars as ops
from tidemark.operators import buckets as bk
from tidemark.operators import curve_history as history
from tidemark.operators import indicators as ind
from tidemark.operators import ingest as ing
from tidemark.operators import model as ml
from tidemark.operators import reconcile, research
from tidemark.operators import returns as rt
from tidemark.operators import scorecard
from tidemark.operators import serving as srv
from tidemark.plans import daily, indicator_store, producers, reports, score_store, scoring, walk_forward
from tidemark.session import run_folder, table_path
from tidemark.sources import bar_table as bt_src
from tidemark.sources import exports, feed, vendor
from tidemark.sources.symbol_store import SymbolStore
from tidemark.streaming import alerts
from tidemark.streaming import ingest as stream

ALL_MOMENTUM = tuple(p for h in HORIZON_NAMES for p in MOMENTUM_LAGS[h])
ALL_VOLATILITY = tuple(p for h in HORIZON_NAMES for p in VOLATILITY_WINDOWS[h])
ALL_RSI = tuple(p for h in HORIZON_NAMES for p in RSI_WINDOWS[h])
FORWARD_DAYS = 150


def _stock(spark: SparkSession, tables: str) -> DataFrame:
    return bt_src.read_stock_data(spark, table_path(tables, "stock_data"))


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(ing.FEED_SCHEMA).parquet(table_path(tables, "bar_feed"))


def _universe(spark: SparkSession, tables: str, columns=("close_price",)) -> DataFrame:
    return bt_src.universe_bars(_stock(spark, tables), columns)


def _domains(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema("symbol STRING, domain STRING").parquet(table_path(tables, "symbol_domains"))


# Bars and lookups ---------------------------------------------------------


def scan_bars(spark: SparkSession, tables: str) -> DataFrame:
    return bt_src.scan_bars(_stock(spark, tables))


def split_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    return ops.split_benchmark(bt_src.stored_bars(_stock(spark, tables), ("close_price",)))


def list_symbols(spark: SparkSession, tables: str) -> DataFrame:
    return ops.list_symbols(_stock(spark, tables))


def rows_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    return ops.rows_per_symbol(_stock(spark, tables))


def repeated_keys(spark: SparkSession, tables: str) -> DataFrame:
    return ops.repeated_keys(_stock(spark, tables))


def date_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return ops.date_bounds(_stock(spark, tables))


def sort_bars(spark: SparkSession, tables: str) -> DataFrame:
    return ops.sort_bars(bt_src.stored_bars(_stock(spark, tables), ("close_price", "volume")))


def filter_years(spark: SparkSession, tables: str) -> DataFrame:
    bars = _universe(spark, tables)
    from_year = ops.filter_years(bars, "from", 2024).withColumn("mode", F.lit("from"))
    only_year = ops.filter_years(bars, "only", 2023).withColumn("mode", F.lit("only"))
    return from_year.unionByName(only_year).select("mode", "symbol", "date", "close_price")


def time_split(spark: SparkSession, tables: str) -> DataFrame:
    return ops.time_split(_universe(spark, tables, ()))


def latest_close(spark: SparkSession, tables: str) -> DataFrame:
    return ops.latest_close(_universe(spark, tables)).select("symbol", "latest_date", "latest_close")


def attach_symbol_domain(spark: SparkSession, tables: str) -> DataFrame:
    symbols = _stock(spark, tables).where(F.col("symbol") != BENCHMARK_SYMBOL).select("symbol").distinct()
    return ops.attach_symbol_domain(symbols, _domains(spark, tables))


def day_slice(spark: SparkSession, tables: str) -> DataFrame:
    return ops.day_slice(_stock(spark, tables))


def attach_latest_close(spark: SparkSession, tables: str) -> DataFrame:
    stock = _stock(spark, tables)
    day_rows = ops.day_slice(stock).select("symbol", "date", "close_price")
    latest = ops.latest_close(bt_src.universe_bars(stock, ("close_price",)))
    return ops.attach_latest_close(day_rows, latest).select("symbol", "date", "close_price", "latest_close")


# Indicators ---------------------------------------------------------------


def _series(spark: SparkSession, tables: str) -> DataFrame:
    return _universe(spark, tables, ("close_price", "volume"))


def sma(spark: SparkSession, tables: str) -> DataFrame:
    out = ind.sma(_series(spark, tables), MA_SPANS)
    return out.select("symbol", "date", *[f"sma_{n}" for n in MA_SPANS])


def ema(spark: SparkSession, tables: str) -> DataFrame:
    out = ind.ema_macd(_universe(spark, tables), MA_SPANS, {})
    return out.select("symbol", "date", *[f"ema_{n}" for n in MA_SPANS])


def macd(spark: SparkSession, tables: str) -> DataFrame:
    out = ind.ema_macd(_universe(spark, tables), (), MACD_PARAMS)
    return out.select("symbol", "date", *ind.ema_columns((), MACD_PARAMS))


def momentum(spark: SparkSession, tables: str) -> DataFrame:
    out = ind.momentum(_universe(spark, tables), ALL_MOMENTUM)
    return out.select("symbol", "date", *[f"momentum_{p}" for p in ALL_MOMENTUM])


def volatility(spark: SparkSession, tables: str) -> DataFrame:
    out = ind.volatility(_universe(spark, tables), ALL_VOLATILITY)
    return out.select("symbol", "date", *[f"volatility_{p}" for p in ALL_VOLATILITY])


def rsi(spark: SparkSession, tables: str) -> DataFrame:
    out = ind.rsi(_universe(spark, tables), ALL_RSI)
    return out.select("symbol", "date", *[f"rsi_{p}" for p in ALL_RSI])


def uptrend(spark: SparkSession, tables: str) -> DataFrame:
    out = ind.sma(_universe(spark, tables), (10, 20)).withColumn("uptrend", ind.uptrend_from())
    return out.select("symbol", "date", "uptrend")


def volume_confirm(spark: SparkSession, tables: str) -> DataFrame:
    return ind.volume_confirm(_series(spark, tables)).select("symbol", "date", "volume_confirm")


def _rule(bars: DataFrame) -> DataFrame:
    return ind.rule_columns(ind.volume_confirm(ind.sma(bars, (10, 20))))


def rule_signal(spark: SparkSession, tables: str) -> DataFrame:
    return _rule(_series(spark, tables)).select("symbol", "date", "score", "buy_signal")


def compute_indicators(spark: SparkSession, tables: str) -> DataFrame:
    return ind.compute_indicators(_series(spark, tables))


# Returns and labels -------------------------------------------------------


def _with_benchmark(spark: SparkSession, tables: str, columns=("close_price",)) -> DataFrame:
    stock = _stock(spark, tables)
    universe = bt_src.universe_bars(stock, columns)
    return rt.attach_benchmark(universe, bt_src.benchmark_bars(stock))


def attach_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    return _with_benchmark(spark, tables).select("symbol", "date", "close_price", "spy_close")


def forward_return(spark: SparkSession, tables: str) -> DataFrame:
    out = rt.forward_return(_universe(spark, tables))
    return out.select("symbol", "date", *[f"forward_return_{h}" for h in LABEL_DAYS.values()])


def forward_returns(spark: SparkSession, tables: str) -> DataFrame:
    out = rt.forward_returns_long(_universe(spark, tables), FORWARD_DAYS)
    return out.select("symbol", "date", "days", "forward_return")


def benchmark_forward_return(spark: SparkSession, tables: str) -> DataFrame:
    out = rt.benchmark_forward_return(_with_benchmark(spark, tables))
    return out.select("symbol", "date", *[f"spy_return_{h}" for h in LABEL_DAYS.values()])


def outperformance_label(spark: SparkSession, tables: str) -> DataFrame:
    days = tuple(LABEL_DAYS.values())
    panel = rt.benchmark_forward_return(rt.forward_return(_with_benchmark(spark, tables), days), days)
    return ml.add_labels(panel).select("symbol", "date", *[f"label_{h}" for h in HORIZON_NAMES])


def trim_tail(spark: SparkSession, tables: str) -> DataFrame:
    return rt.trim_tail(_universe(spark, tables), FORWARD_DAYS).select("symbol", "date", "close_price")


def unpivot_returns(spark: SparkSession, tables: str) -> DataFrame:
    return forward_returns(spark, tables).where(F.col("forward_return").isNotNull())


def evaluate_signals(spark: SparkSession, tables: str) -> DataFrame:
    days = tuple(LABEL_DAYS.values())
    panel = _rule(_with_benchmark(spark, tables, ("close_price", "volume")))
    panel = rt.benchmark_forward_return(rt.forward_return(panel, days), days)
    return bt.evaluate_signals(panel)


# Model --------------------------------------------------------------------


def _panel(spark: SparkSession, tables: str, run: str) -> DataFrame:
    path = f"{run}/panel"
    scoring.labelled_panel(_stock(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return ml.feature_matrix(scoring.labelled_panel(_stock(spark, tables)))


def _fits(spark: SparkSession, panel: DataFrame, run: str) -> list[ml.FittedHorizon]:
    return ml.train_horizons(panel, HORIZON_NAMES, save_to=f"{run}/models")


def train_model(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "train_model")
    fits = _fits(spark, _panel(spark, tables, run), run)
    return spark.createDataFrame(
        ml.training_summary(fits), "horizon STRING, train_rows BIGINT, positive_rows BIGINT, fitted BOOLEAN"
    )


def score_model(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "score_model")
    panel = _panel(spark, tables, run)
    parts = []
    for fitted in _fits(spark, panel, run):
        scored = ml.score_column(panel.select("symbol", "date", *FEATURES[fitted.horizon]), fitted, "buy_prob")
        parts.append(scored.select(F.lit(fitted.horizon).alias("horizon"), "symbol", "date", "buy_prob"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_horizons(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "score_horizons")
    scores, _, _ = scoring.score_horizons(spark, _stock(spark, tables), run)
    return scores


SCORE_RESULT_COLUMNS = ("id", "symbol", "date") + bt_src.SCORE_COLUMNS


def score_all_horizons(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "score_all_horizons")
    job = scoring.score_all_horizons(spark, _stock(spark, tables), run)
    return job.table.select(*SCORE_RESULT_COLUMNS)


def score_new_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Save models, ingest the feed, then score only the bars without a score, with the saved models."""
    run = run_folder(spark, "score_new_bars")
    stock = _stock(spark, tables)
    score_store.save_models(spark, _panel(spark, tables, run), f"{run}/models")
    store = score_store.ScoreStore(f"{run}/scores")
    store.create(stock)
    table = _new_table(spark, tables)
    _ingest_run(spark, tables, table, "ingest_before_scoring")
    return score_store.score_new_bars(spark, table.read(spark), score_store.load_models(spark, f"{run}/models"), store, "daily")


def scoring_rerun_idempotent(spark: SparkSession, tables: str) -> DataFrame:
    first = scoring.score_all_horizons(spark, _stock(spark, tables), run_folder(spark, "scoring_first"))
    second = scoring.score_all_horizons(spark, first.table, run_folder(spark, "scoring_second"))
    a = first.table.select("id", *[F.col(c).alias(f"a_{c}") for c in bt_src.SCORE_COLUMNS])
    b = second.table.select("id", *[F.col(c).alias(f"b_{c}") for c in bt_src.SCORE_COLUMNS])
    same = F.lit(True)
    for c in bt_src.SCORE_COLUMNS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    return a.join(b, "id", "full").where(~same).select("id", F.col("b_ml_processed").alias("ml_processed"))


def threshold_signals(spark: SparkSession, tables: str) -> DataFrame:
    return bk.threshold_signals(_stock(spark, tables))


def score_drift(spark: SparkSession, tables: str) -> DataFrame:
    return reports.score_drift(_stock(spark, tables)).select("horizon", "month", "n_scored", "avg_prob", "buy_share")


def model_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Hit rates and AUC of the stored scores per horizon and year."""
    days = tuple(LABEL_DAYS.values())
    panel = rt.forward_return(_with_benchmark(spark, tables, ("close_price", *bt_src.PROB_COLUMNS)), days)
    return scorecard.model_scorecard(rt.benchmark_forward_return(panel, days))


def walk_forward_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly refits on what was known before, judged by the year that followed."""
    return walk_forward.walk_forward_backtest(spark, _stock(spark, tables), run_folder(spark, "walk_forward"))


# Serving ------------------------------------------------------------------


def signal_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return srv.signal_lookup(_stock(spark, tables), "2026-09-15", "long")


def serve_signal_requests(spark: SparkSession, tables: str) -> DataFrame:
    requests = spark.read.parquet(table_path(tables, "signal_requests"))
    answers, rejects = srv.serve_signal_requests(requests, _stock(spark, tables))
    rejects.write.mode("overwrite").parquet(f"{run_folder(spark, 'signal_requests')}/rejects")
    return answers


def daily_board(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_board(_stock(spark, tables), _domains(spark, tables))


def recent_report(spark: SparkSession, tables: str) -> DataFrame:
    top = exports.recent_report(_stock(spark, tables))
    path = f"{run_folder(spark, 'recent_report')}/report"
    # Only the report's own rows move to the task that writes the file.
    exports.write_csv(top.repartition(1).sortWithinPartitions("position"), path)
    return spark.read.schema(top.schema).options(**exports.CSV_OPTIONS).csv(path)


def export_signals_csv(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{run_folder(spark, 'export_signals')}/signals"
    exports.export_signals_csv(_stock(spark, tables), path)
    return exports.read_signal_export(spark, path)


def export_benchmark_csv(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{run_folder(spark, 'export_benchmark')}/benchmark"
    exports.export_benchmark_csv(_stock(spark, tables), path)
    return exports.read_benchmark_export(spark, path)


# Buckets and curves -------------------------------------------------------


def _long_probs(spark: SparkSession, tables: str) -> DataFrame:
    return _universe(spark, tables, ("close_price", "buy_prob_ml_long"))


def bucket_quantile(spark: SparkSession, tables: str) -> DataFrame:
    return bk.bucket_quantile(_long_probs(spark, tables), "buy_prob_ml_long").select("symbol", "date", "bucket")


def bucket_quantile_approx(spark: SparkSession, tables: str) -> DataFrame:
    out = bk.bucket_quantile_approx(_long_probs(spark, tables), "buy_prob_ml_long")
    return out.select("symbol", "date", "bucket")


def bucket_fixed(spark: SparkSession, tables: str) -> DataFrame:
    return bk.bucket_fixed(_long_probs(spark, tables), "buy_prob_ml_long").select("symbol", "date", "bucket")


def summarize_buckets(spark: SparkSession, tables: str) -> DataFrame:
    bucketed = bk.bucket_quantile(_long_probs(spark, tables), "buy_prob_ml_long")
    curves = bt.bucket_curves(bucketed, [("long", "bucket", FORWARD_DAYS)], trim=False)
    return curves.select("bucket", "days", "avg_return", "win_rate", "count")


def benchmark_curve(spark: SparkSession, tables: str) -> DataFrame:
    bench = bt_src.benchmark_bars(_stock(spark, tables))
    return bt.benchmark_curve(bench, FORWARD_DAYS, tail_as_loss=False)


def universe_baseline(spark: SparkSession, tables: str) -> DataFrame:
    return reports.universe_baseline(_stock(spark, tables))


def bucket_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.bucket_report(_stock(spark, tables))


def symbol_bucket_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.symbol_bucket_report(_stock(spark, tables))


def period_backtest(spark: SparkSession, tables: str) -> DataFrame:
    return reports.period_backtest(_stock(spark, tables))


def curve_comparison(spark: SparkSession, tables: str) -> DataFrame:
    stock = _stock(spark, tables)
    return reports.curve_comparison(
        reports.bucket_report(stock, REPORT_MAX_DAYS), reports.universe_baseline(stock, REPORT_MAX_DAYS)
    )


def curve_history(spark: SparkSession, tables: str) -> DataFrame:
    """Bucket curves as they stood at the end of each month, from stored sums."""
    bars = _universe(spark, tables, ("close_price", *bt_src.PROB_COLUMNS)).where(F.col("date") >= F.lit(EVAL_START).cast("date"))
    for h in REPORT_MAX_DAYS:
        bars = bk.bucket_fixed(bars, f"buy_prob_ml_{h}", f"bucket_{h}")
    path = f"{run_folder(spark, 'curve_history')}/sums"
    history.add_to_history(spark, path, bars, [(h, f"bucket_{h}", days) for h, days in REPORT_MAX_DAYS.items()], "first")
    return history.curves_by_month(spark, path, bars.select(F.trunc("date", "month").alias("month")))


def portfolio_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Daily value of each day's top-scored stocks, beside the benchmark."""
    stock = _stock(spark, tables)
    return scorecard.portfolio_backtest(bt_src.universe_bars(stock, ("close_price", *bt_src.PROB_COLUMNS)), bt_src.benchmark_bars(stock))


# Research -----------------------------------------------------------------


def rank_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """How well each model feature orders a day's stocks by what they earn next."""
    return research.rank_indicators(scoring.labelled_panel(_stock(spark, tables)))


def best_holding_periods(spark: SparkSession, tables: str) -> DataFrame:
    """The holding period that beat the average stock most in 2024 per bucket, and its return since."""
    return research.best_holding_periods(_universe(spark, tables, ("close_price", *bt_src.PROB_COLUMNS)))


def calibrate_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Stored scores since 2025 as chances of beating the benchmark, learned from 2024."""
    days = tuple(LABEL_DAYS.values())
    panel = rt.forward_return(_with_benchmark(spark, tables, ("close_price", *bt_src.PROB_COLUMNS)), days)
    return research.calibrate_scores(rt.benchmark_forward_return(panel, days), run_folder(spark, "calibration"))


# Vendor sources and producers ---------------------------------------------


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return vendor.read_vendor_history(spark, table_path(tables, "vendor_history"))


def _payloads(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "vendor_payloads"))


def flatten_daily_series(spark: SparkSession, tables: str) -> DataFrame:
    return vendor.flatten_daily_series(_payloads(spark, tables))


def normalize_history(spark: SparkSession, tables: str) -> DataFrame:
    return vendor.normalize_history(_history(spark, tables))


def union_panels(spark: SparkSession, tables: str) -> DataFrame:
    return vendor.union_panels(
        vendor.normalize_history(_history(spark, tables)), vendor.flatten_daily_series(_payloads(spark, tables))
    )


def publish_bars(spark: SparkSession, tables: str) -> DataFrame:
    topic = f"{run_folder(spark, 'publish_bars')}/topic"
    feed.write_messages(feed.publish_bars(vendor.normalize_history(_history(spark, tables))), topic)
    return spark.read.parquet(topic)


def archive_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    archive = f"{run_folder(spark, 'archive_jsonl')}/archive"
    feed.archive_jsonl(feed.publish_bars(vendor.normalize_history(_history(spark, tables))), archive)
    return spark.read.text(archive)


def produce_from_history(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "produce_from_history")
    producers.produce_from_history(spark, _history(spark, tables), f"{run}/topic", f"{run}/archive")
    return spark.read.parquet(f"{run}/topic")


def produce_from_payloads(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "produce_from_payloads")
    producers.produce_from_payloads(_payloads(spark, tables), f"{run}/topic", f"{run}/archive")
    return spark.read.parquet(f"{run}/topic")


# Feed ingest --------------------------------------------------------------


def parse_bar_messages(spark: SparkSession, tables: str) -> DataFrame:
    parsed = ing.parse_bar_messages(_feed(spark, tables))
    run = run_folder(spark, "parse_bar_messages")
    # Decode once; the quarantine and the result both read the decoded rows.
    parsed.write.parquet(f"{run}/decoded")
    parsed = spark.read.schema(parsed.schema).parquet(f"{run}/decoded")
    parsed.where(~F.col("accepted")).select("msg_id", "value", "reason").write.parquet(f"{run}/quarantine")
    return parsed.select("msg_id", "accepted", *ing.TYPED_COLUMNS)


def feed_rejects_by_reason(spark: SparkSession, tables: str) -> DataFrame:
    return ing.rejects_by_reason(ing.parse_bar_messages(_feed(spark, tables)))


def dedup_first_wins(spark: SparkSession, tables: str) -> DataFrame:
    return ing.dedup_first_wins(ing.parse_bar_messages(_feed(spark, tables)))


def new_bars(spark: SparkSession, tables: str) -> DataFrame:
    winners = ing.dedup_first_wins(ing.parse_bar_messages(_feed(spark, tables)))
    return ing.new_bars(winners, _stock(spark, tables))


def ingest_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ing.ingest_counts(ing.parse_bar_messages(_feed(spark, tables)), _stock(spark, tables))


def append_bars(spark: SparkSession, tables: str) -> DataFrame:
    stock = _stock(spark, tables)
    new = ing.new_bars(ing.dedup_first_wins(ing.parse_bar_messages(_feed(spark, tables))), stock)
    id_base = stock.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    # Landing numbers above the largest stored id are unique without ranking the new rows.
    rows = ing.bar_rows_for_table(new.crossJoin(F.broadcast(id_base)), F.col("_base") + F.col("msg_id"))
    table = _new_table(spark, tables)
    table.ensure(spark)
    rows.write.parquet(table.run_path("append_bars"))
    return table.read(spark)


def read_bar_stream(spark: SparkSession, tables: str) -> DataFrame:
    run = run_folder(spark, "read_bar_stream")
    src = stream.read_bar_stream(spark, tables, options={"pathGlobFilter": "bar_feed.parquet"})
    stream.copy_stream(src, f"{run}/messages", f"{run}/checkpoint")
    return spark.read.schema(ing.FEED_SCHEMA).parquet(f"{run}/messages")


def _ingest_run(spark: SparkSession, tables: str, table: stream.BarTableLocation, name: str) -> str:
    run_path = run_folder(spark, name)
    run = run_path.rsplit("/", 1)[-1]
    src = stream.read_bar_stream(spark, tables, options={"pathGlobFilter": "bar_feed.parquet"})
    stream.ingest_bar_stream(spark, src, table, run, run_path, f"{run_path}/checkpoint")
    return run


def _new_table(spark: SparkSession, tables: str) -> stream.BarTableLocation:
    return stream.BarTableLocation(table_path(tables, "stock_data"), f"{run_folder(spark, 'bar_table')}/appended")


def ingest_bar_stream(spark: SparkSession, tables: str) -> DataFrame:
    table = _new_table(spark, tables)
    run = _ingest_run(spark, tables, table, "ingest_bar_stream")
    return stream.appended_bars(spark, table, run)


def buy_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the feed and list the appended bars at which a stock's rule turned to buy."""
    run_path = run_folder(spark, "buy_alerts")
    src = stream.read_bar_stream(spark, tables, options={"pathGlobFilter": "bar_feed.parquet"})
    found = alerts.watch_bar_stream(spark, src, _new_table(spark, tables), run_path.rsplit("/", 1)[-1], run_path)
    return found.select("symbol", "date", "close_price", "volume")


def stream_ingest_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The stream's own counts of one ingest run over all its micro-batches."""
    table = _new_table(spark, tables)
    run_path = run_folder(spark, "stream_ingest_counts")
    run = run_path.rsplit("/", 1)[-1]
    src = stream.read_bar_stream(spark, tables, options={"pathGlobFilter": "bar_feed.parquet"})
    stream.ingest_bar_stream(spark, src, table, run, run_path, f"{run_path}/checkpoint")
    return stream.run_counts(spark, run_path)


def ingest_replay_idempotent(spark: SparkSession, tables: str) -> DataFrame:
    table = _new_table(spark, tables)
    _ingest_run(spark, tables, table, "ingest_first")
    replay = _ingest_run(spark, tables, table, "ingest_replay")
    return stream.appended_bars(spark, table, replay)


def store_bars_by_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Store the bars symbol by symbol, add those of an ingest and read the store."""
    run = run_folder(spark, "bars_by_symbol")
    name = run.rsplit("/", 1)[-1].replace("-", "_")
    store = SymbolStore(name, f"{run}/bars", int(spark.conf.get("spark.sql.shuffle.partitions")))
    store.add(spark, bt_src.scan_bars(_stock(spark, tables)))
    table = _new_table(spark, tables)
    _ingest_run(spark, tables, table, "ingest_into_symbol_store")
    store.add(spark, stream.appended_bars(spark, table))
    return store.read(spark)


def extend_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Store the indicator panel, ingest the feed and write only the panel rows that this adds or changes."""
    store = indicator_store.IndicatorStore(f"{run_folder(spark, 'extend_indicators')}/panel")
    store.create(spark, _series(spark, tables))
    table = _new_table(spark, tables)
    _ingest_run(spark, tables, table, "ingest_before_extending")
    return store.extend(spark, stream.appended_bars(spark, table).where(F.col("symbol") != BENCHMARK_SYMBOL))


# Across sources -----------------------------------------------------------


def compare_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which the bar table, the feed and both vendors can be compared, with the spread of closes."""
    messages = ing.parse_bar_messages(_feed(spark, tables)).where("accepted")
    history = vendor.normalize_history(_history(spark, tables))
    return reconcile.compare_closes(_stock(spark, tables), messages, history, vendor.flatten_daily_series(_payloads(spark, tables)))


def restate_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the feed, write the rows that each day's last message corrects, and list them."""
    table = _new_table(spark, tables)
    _ingest_run(spark, tables, table, "ingest_before_restating")
    restated = reconcile.restate_bars(table.read(spark), ing.parse_bar_messages(_feed(spark, tables)))
    path = f"{run_folder(spark, 'restate_bars')}/corrections"
    restated.where("changed").write.parquet(path)
    changed = spark.read.schema(restated.schema).parquet(path)
    return changed.select("symbol", F.to_date("date").alias("date"), *reconcile.RESTATED_COLUMNS, "old_close")


def daily_run(spark: SparkSession, tables: str) -> DataFrame:
    """Publish vendor bars, ingest the topic, score the grown table and return its board."""
    run = run_folder(spark, "daily_run")
    return daily.daily_run(spark, _history(spark, tables), tables, "bar_feed.parquet", _new_table(spark, tables), _domains(spark, tables), run)
