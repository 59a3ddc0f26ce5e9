"""Named queries: one function per query, taking (spark, data_dir).

``data_dir`` is a folder holding the Parquet tables ``trade_records`` (the
typed store), ``trade_log`` and ``trade_log_legacy`` (raw lines of the two
logger formats) and ``option_quotes`` (quotes in order of arrival).  Each function reads what it needs and returns a lazy
DataFrame; nothing runs until the caller acts on it.  Parameters take the
defaults of the underlying operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spreadlog.operators import approx, asof, cleaning, quality, quotes, rankings, reports, risk, signals, timeline
from spreadlog.plans import loading, runs
from spreadlog.schema import ALIGNED_SCHEMA, STORE_COLUMNS, STORE_SCHEMA
from spreadlog.session import fresh_folder, materialize
from spreadlog.sources import export, store
from spreadlog.sources.raw import RAW_TABLES, raw_lines, read_raw_tables
from spreadlog.sources.store import TradeStore, layout_for_lookups
from spreadlog.streaming import jobs
from spreadlog.streaming.quotes import quote_stream, store_quotes, stored_quotes


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trade records table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/trade_records.parquet")


# Cleaning

def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of both logger formats cleaned into typed trade records."""
    return cleaning.clean_records(read_raw_tables(spark, data_dir))


# Grouped reports

def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trades, total paper profit and average profit per share."""
    return reports.symbol_summary(records(spark, data_dir))


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day and symbol, all dates pooled: total paper profit and trades."""
    return reports.hourly_summary(records(spark, data_dir))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per return tier and symbol: occurrences and average profit per share."""
    return reports.tier_summary(records(spark, data_dir))


def tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per return tier and symbol: occurrences, average profit per share, total profit."""
    return reports.tier_totals(records(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning versus afternoon profit and trade counts per symbol."""
    return reports.session_summary(records(spark, data_dir))


def profit_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paper profit per symbol with its rupee caption (symbol chart)."""
    return reports.profit_by_symbol(records(spark, data_dir))


def daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paper profit per symbol (daily-trend chart)."""
    return reports.daily_profit(records(spark, data_dir))


def profit_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paper profit per hour of day and symbol (hourly chart)."""
    return reports.profit_by_hour(records(spark, data_dir))


def profit_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average profit per share per tier and symbol (tier chart)."""
    return reports.profit_by_tier(records(spark, data_dir))


def expiry_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and expiry: trades, total profit, average profit per share."""
    return reports.expiry_profit_summary(records(spark, data_dir))


def tier_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, session and symbol: occurrences, average pps, total profit."""
    return reports.tier_session_summary(records(spark, data_dir))


def best_hour_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most profitable hour of day, ties kept."""
    return reports.best_hour_per_symbol(records(spark, data_dir))


def arbitrage_opportunity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where profitable spreads occurred: per symbol, strike pair, expiry and hour."""
    return reports.arbitrage_opportunity_map(records(spark, data_dir))


# Rankings and running totals

def strike_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's strike pairs ranked by average paper profit."""
    return rankings.strike_rank(records(spark, data_dir))


def strike_rank_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the strike ranking across all symbols."""
    return rankings.strike_rank_head(records(spark, data_dir))


def top_strikes_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's best three strike pairs by rounded average profit, ties kept."""
    return rankings.top_strikes_per_symbol(records(spark, data_dir))


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most profitable (hour, symbol) pairs."""
    return rankings.top_hours(records(spark, data_dir))


def top_strikes_for_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most traded symbol's ten best strike pairs, labelled (strike chart)."""
    return rankings.top_strikes_for_symbol(records(spark, data_dir))


def profit_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of every trade's paper profit within its symbol."""
    return rankings.profit_percentile(records(spark, data_dir))


def trade_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trades with strikes, profits and tier, in symbol and trade order."""
    return rankings.trade_series(records(spark, data_dir))


def cumulative_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paper profit per symbol with its running total."""
    return timeline.cumulative_profit(records(spark, data_dir))


def max_drawdown_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fall of each symbol's running profit below its peak, and when."""
    return timeline.max_drawdown_by_symbol(records(spark, data_dir))


# Trade sequences and signals

def profit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade's profit per share against the symbol's previous trade."""
    return signals.profit_change(records(spark, data_dir))


def profit_change_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit change of the first ten trades in symbol and trade order."""
    return signals.profit_change_head(records(spark, data_dir))


def rolling_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with the ten-trade rolling deviation of profit per share."""
    return signals.rolling_sd(records(spark, data_dir))


def sd_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with its rolling deviation and that deviation's change."""
    return signals.sd_direction(records(spark, data_dir))


def trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade labelled BUY, SELL or HOLD from its rolling volatility."""
    return signals.trade_signals(records(spark, data_dir))


def signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each signal occurs per symbol."""
    return signals.signal_counts(signals.trade_signals(records(spark, data_dir)))


def buy_profit_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average profit per share of BUY trades per symbol and tier."""
    return signals.buy_profit_by_tier(signals.trade_signals(records(spark, data_dir)))


def mean_rolling_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rolling deviation per symbol (the chart baseline)."""
    return signals.mean_rolling_sd(signals.rolling_sd(records(spark, data_dir)))


def signal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol trade-indexed profit, deviation and BUY / SELL markers (chart)."""
    return signals.signal_series(signals.indexed_signals(records(spark, data_dir)))


def signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display row per trade: rounded profit, deviation and signal."""
    return signals.signal_table(signals.trade_signals(records(spark, data_dir)))


def signal_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows of the signal table."""
    return signals.signal_head(records(spark, data_dir))


def signal_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten BUY rows of the signal table."""
    return signals.signal_sample(signals.trade_signals(records(spark, data_dir)), "BUY")


def signal_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation and signal of every trade for windows of 5, 10 and 20 trades."""
    return signals.signal_window_sweep(records(spark, data_dir))


def signal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive trades with the same signal, per symbol."""
    return signals.signal_streaks(signals.indexed_signals(records(spark, data_dir)))


def signal_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each signal follows each signal on consecutive trades."""
    return signals.signal_transition_counts(signals.indexed_signals(records(spark, data_dir)))


def session_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal counts per trading session and symbol."""
    return signals.session_signal_counts(signals.trade_signals(records(spark, data_dir)))


def end_of_day_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last trade of every day with its deviation and signal."""
    return signals.end_of_day_signal(signals.indexed_signals(records(spark, data_dir)))


def daily_symbol_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: trades, daily and running profit, trades per signal."""
    return signals.daily_symbol_scorecard(signals.trade_signals(records(spark, data_dir)))


def strike_pair_signal_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strike pair: BUY-trade profitability against all trades."""
    return signals.strike_pair_signal_profit(signals.trade_signals(records(spark, data_dir)))


# Raw lines and data quality

def align_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of both logger formats in one all-text layout, aligned by name."""
    return raw_lines(spark, data_dir)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per file, with the load's file and line totals."""
    return quality.load_audit(raw_lines(spark, data_dir))


def validate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines dropped or failing typing or store limits."""
    return quality.validate_raw_rows(raw_lines(spark, data_dir))


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that occur more than once in the same file, with counts."""
    return quality.repeated_row_report(raw_lines(spark, data_dir))


def oversize_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records with a text longer than its store column allows."""
    return quality.oversize_value_check(cleaning.clean_records(raw_lines(spark, data_dir)))


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols stored under several spellings (case, outer spaces or tabs)."""
    return quality.symbol_spelling_variants(records(spark, data_dir))


# Loading, storage and exports.  These write to fresh folders under the
# session's checkpoint directory and return what was written, read back.

# Load time stamped on new rows, fixed so that repeated runs give equal rows.
LOAD_TIME = dt.datetime(2024, 7, 1, 18, 0, 0)


def _store(spark: SparkSession, data_dir: str) -> TradeStore:
    base = f"{data_dir.rstrip('/')}/trade_records.parquet"
    return TradeStore(spark, fresh_folder(spark, "store"), base=[base])


def load_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after loading every raw line (new segment in a fresh folder)."""
    return loading.load_trade_files(_store(spark, data_dir), read_raw_tables(spark, data_dir),
                                    LOAD_TIME)


def resume_trade_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after loading only the raw files not stored yet."""
    return loading.resume_trade_load(_store(spark, data_dir), read_raw_tables(spark, data_dir),
                                     LOAD_TIME)


def symbol_summary_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol summary of the store after a full load."""
    return reports.symbol_summary(load_trade_files(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that would be dropped or lose a value, with reasons (written apart)."""
    path = fresh_folder(spark, "quarantine")
    quality.quarantine_bad_rows(raw_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades read back through the date-partitioned lookup layout."""
    path = layout_for_lookups(records(spark, data_dir), fresh_folder(spark, "lookup"))
    return store.lookup_records(spark.read.schema(STORE_SCHEMA).parquet(path)).select(*STORE_COLUMNS)


def rebuild_trade_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after replacing all its records by those of the raw log files."""
    return loading.rebuild_store(_store(spark, data_dir), read_raw_tables(spark, data_dir), LOAD_TIME)


def export_signal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal table written one folder per symbol and signal, read back."""
    path = fresh_folder(spark, "signals")
    export.export_signal_files(signals.trade_signals(records(spark, data_dir)), path)
    return export.read_signal_files(spark, path)


# Multi-output runs

def signal_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal table of a full signal analysis run with its side outputs written."""
    return runs.signal_analysis_run(records(spark, data_dir), fresh_folder(spark, "signal-run"))


def chart_data_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data of the five report charts, written in one run."""
    return runs.chart_data_run(records(spark, data_dir), fresh_folder(spark, "charts"))


def report_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the thirteen stored reports written in one run."""
    return runs.report_batch_run(records(spark, data_dir), fresh_folder(spark, "reports"))


def nightly_trade_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data of the store after loading new log files and refreshing all reports and signals."""
    return runs.nightly_trade_run(
        _store(spark, data_dir), read_raw_tables(spark, data_dir), fresh_folder(spark, "nightly"), LOAD_TIME
    )


# Approximate percentiles

def profit_percentile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentile rank of every trade's profit (error at most 0.01)."""
    return approx.profit_percentile_approx(records(spark, data_dir))


def profit_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of paper profit per symbol."""
    return approx.profit_quantiles_approx(records(spark, data_dir))


# Streaming.  The raw tables of ``data_dir`` are read as a stream of arriving
# files, in two micro-batches; each job runs until every file present
# has been processed, then its result is read back.

RAW_GLOB = "trade_log*.parquet"
#: Micro-batches that the files present are dealt over, however many they are.
MICRO_BATCHES = 2


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    files = spark.read.schema(ALIGNED_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{RAW_GLOB}").inputFiles()
    return jobs.raw_line_stream(spark, data_dir, glob=RAW_GLOB, files_per_batch=-(-len(files) // MICRO_BATCHES))


def stream_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after streaming every raw file in, in two micro-batches."""
    target = _store(spark, data_dir)
    jobs.stream_load_records(
        _raw_stream(spark, data_dir), target, fresh_folder(spark, "stream-load-checkpoint")
    ).awaitTermination()
    return target.read()


def stream_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol summary kept up to date by a streaming job, after all files."""
    out = fresh_folder(spark, "stream-summary")
    jobs.stream_symbol_summary(
        _raw_stream(spark, data_dir), out, fresh_folder(spark, "stream-summary-checkpoint")
    ).awaitTermination()
    return jobs.read_snapshot(spark, out)


def stream_cumulative_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and running profit kept by a streaming job, late lines included."""
    out = fresh_folder(spark, "stream-cumulative")
    jobs.stream_cumulative_profit(
        _raw_stream(spark, data_dir), out, fresh_folder(spark, "stream-cumulative-checkpoint")
    ).awaitTermination()
    return jobs.read_snapshot(spark, out)


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of trading per symbol kept by a streaming job, late lines included."""
    out = fresh_folder(spark, "stream-bursts")
    jobs.stream_trade_bursts(
        _raw_stream(spark, data_dir), out, fresh_folder(spark, "stream-bursts-checkpoint")
    ).awaitTermination()
    return jobs.read_snapshot(spark, out)


def stream_trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals kept up to date by a streaming job, settled after all files."""
    out = fresh_folder(spark, "stream-signals")
    jobs.stream_trade_signals(
        _raw_stream(spark, data_dir), out, fresh_folder(spark, "stream-signals-checkpoint")
    ).awaitTermination()
    return jobs.read_stream_signals(spark, out)


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per hour of trade time and symbol from a streaming job; open windows are marked."""
    out = fresh_folder(spark, "stream-hourly")
    jobs.stream_hourly_windows(
        _raw_stream(spark, data_dir), out, fresh_folder(spark, "stream-hourly-checkpoint")
    ).awaitTermination()
    return jobs.hourly_windows(spark, out)


def box_edge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and expiry: trades, trades bought below their payoff, average and best edge."""
    return reports.box_edge_summary(records(spark, data_dir))


# Option quotes

def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.current_quotes(spark.read.parquet(f"{data_dir.rstrip('/')}/option_quotes.parquet"))


def quote_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid option quotes after streaming the recorded feed into a quote store."""
    path = fresh_folder(spark, "quotes")
    feed = quote_stream(spark, data_dir, "option_quotes*.parquet")
    store_quotes(feed, path, fresh_folder(spark, "quotes-checkpoint")).awaitTermination()
    return stored_quotes(spark, path)


def box_spread_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box spread that the quotes offered below its payoff, with legs, cost and profit."""
    return quotes.box_spreads(_quotes(spark, data_dir))


def box_spread_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each profitable box spread stayed on offer, and its best profit."""
    return quotes.box_spread_lifetimes(_quotes(spark, data_dir))


def volatility_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's closing option chain with the implied volatility of every strike."""
    return quotes.volatility_surface(_quotes(spark, data_dir))


def implied_volatility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied volatility at the money per symbol and expiry, day by day."""
    return quotes.implied_volatility_trend(volatility_surface(spark, data_dir))


def quote_to_signal_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of the box spreads found in the quote feed, with quotes, spreads and counts stored."""
    return runs.quote_to_signal_run(quote_api_ingest(spark, data_dir), fresh_folder(spark, "quote-run"))


def profit_after_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each trade earns when its payoff is valued with the interest rate last quoted before it."""
    return asof.profit_after_interest(records(spark, data_dir), _quotes(spark, data_dir))


# Risk

def unusual_profit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each trade's profit lies from its symbol's recent profits, newer trades weighing more."""
    return risk.unusual_profit_scores(records(spark, data_dir))


def profit_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5% point of each symbol's paper profits over the last 30 days, for every day, from daily summaries."""
    return risk.profit_at_risk(materialize(risk.daily_profit_sketches(records(spark, data_dir))))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over which each symbol's profit per share varied steadily."""
    return risk.volatility_regimes(records(spark, data_dir))


# Checks of symbols and files

def mistyped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that a single typing slip separates from another one."""
    return quality.mistyped_symbols(records(spark, data_dir))


def log_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every column of every raw log file holds, known to the store or not."""
    return quality.log_column_report([spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet") for t in RAW_TABLES])


def reloaded_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log files whose records are stored, or waiting to be loaded, under another file name."""
    return quality.reloaded_file_check(clean_records(spark, data_dir), records(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day, the profit of following the signals beside that of taking every trade."""
    return signals.signal_backtest(records(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily first, highest, lowest and last price of every underlying, from the quotes."""
    return quotes.price_trend(_quotes(spark, data_dir))
