"""Multi-output runs: the signal analysis, the chart data and the report batch.

Each run writes its outputs as Parquet folders under one output folder and
returns a DataFrame read back from what it wrote.  The signal analysis
writes the signals once and derives every side output from that written
table, so all outputs agree with each other and a lost executor never
forces the sequence windows to run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlog.operators import quotes as quote_jobs
from spreadlog.operators import quality, rankings, reports, signals, timeline
from spreadlog.plans.loading import resume_trade_load, unseen_files
from spreadlog.schema import ALIGNED_COLUMNS
from spreadlog.sources.export import export_signal_files
from spreadlog.sources.store import TradeStore

Report = Callable[[DataFrame], DataFrame]


def signal_analysis_run(
    records: DataFrame,
    out_dir: str,
    symbols: Sequence[str] | None = None,
    window: int = 10,
) -> DataFrame:
    """Signals of the chosen symbols with their summaries and per-symbol exports.

    Writes ``signals`` (the trade signals), ``signal_counts``,
    ``buy_profit_by_tier``, ``mean_rolling_sd`` and ``export`` (one folder per
    symbol, split by signal) under ``out_dir``; returns the signal table.
    """
    out = out_dir.rstrip("/")
    spark = records.sparkSession
    signals.trade_signals(records, window, symbols).write.mode("overwrite").parquet(
        f"{out}/signals"
    )
    sig = spark.read.parquet(f"{out}/signals")
    side = {
        "signal_counts": signals.signal_counts(sig),
        "buy_profit_by_tier": signals.buy_profit_by_tier(sig),
        "mean_rolling_sd": signals.mean_rolling_sd(sig),
    }
    _concurrently(
        [(lambda df=df, name=name: df.write.mode("overwrite").parquet(f"{out}/{name}"))
         for name, df in side.items()]
        + [lambda: export_signal_files(sig, f"{out}/export")],
        workers=4,
    )
    return signals.signal_table(sig)


def _concurrently(writes: list[Callable[[], object]], workers: int) -> None:
    """Runs independent Spark writes as concurrent jobs; re-raises the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()


def _write_all(outputs: dict[str, DataFrame], out_dir: str, workers: int) -> DataFrame:
    """Writes each output to ``out_dir/<name>``; returns (output, path, rows) read back.

    The outputs are independent jobs, so they are submitted concurrently and
    share the cluster instead of queueing behind each other.
    """
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in outputs}
    _concurrently(
        [
            (lambda df=df, path=path: df.write.mode("overwrite").parquet(path))
            for df, path in ((outputs[n], paths[n]) for n in outputs)
        ],
        workers,
    )
    manifest = []
    for name, path in paths.items():
        spark = outputs[name].sparkSession
        manifest.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("output"), F.lit(path).alias("path"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, manifest)


CHARTS: dict[str, Report] = {
    "profit_by_symbol": reports.profit_by_symbol,
    "daily_profit": reports.daily_profit,
    "profit_by_hour": reports.profit_by_hour,
    "profit_by_tier": reports.profit_by_tier,
    "top_strikes_for_symbol": rankings.top_strikes_for_symbol,
}


# What each chart shows along its axis, and how high.
AXES = {
    "profit_by_symbol": ("symbol", "total_profit"),
    "daily_profit": ("date", "daily_profit"),
    "profit_by_hour": ("hour", "total_profit"),
    "profit_by_tier": ("irr_tier", "avg_profit"),
    "top_strikes_for_symbol": ("strikes", "avg_profit"),
}


def chart_data_run(records: DataFrame, out_dir: str, workers: int = 4) -> DataFrame:
    """Data of the five report charts, one folder each.

    Returns all of it as rows of chart, place on the axis (``x``), symbol, value and label.
    """
    charts = {name: fn(records) for name, fn in CHARTS.items()}
    strikes = charts["top_strikes_for_symbol"]
    charts["top_strikes_for_symbol"] = strikes.withColumn("symbol", rankings.most_traded_symbol(records))
    _write_all(charts, out_dir, workers)
    rows = []
    for name, (x, value) in AXES.items():
        chart = records.sparkSession.read.parquet(f"{out_dir.rstrip('/')}/{name}")
        label = F.col("label") if "label" in chart.columns else F.lit(None).cast("string")
        rows.append(chart.select(
            F.lit(name).alias("chart"), F.col(x).cast("string").alias("x"), "symbol",
            F.col(value).alias("value"), label.alias("label"),
        ))
    return reduce(DataFrame.unionByName, rows)


REPORTS: dict[str, Report] = {
    "symbol_summary": reports.symbol_summary,
    "strike_rank": rankings.strike_rank,
    "top_hours": rankings.top_hours,
    "cumulative_profit": timeline.cumulative_profit,
    "tier_summary": reports.tier_summary,
    "profit_change": signals.profit_change,
    "profit_percentile": rankings.profit_percentile,
    "hourly_summary": reports.hourly_summary,
    "top_strikes_per_symbol": rankings.top_strikes_per_symbol,
    "tier_totals": reports.tier_totals,
    "session_summary": reports.session_summary,
    "strike_rank_head": rankings.strike_rank_head,
    "profit_change_head": signals.profit_change_head,
}


def report_batch_run(records: DataFrame, out_dir: str, workers: int = 4) -> DataFrame:
    """Every stored SQL report over the store, one folder each; returns the manifest."""
    return _write_all({name: fn(records) for name, fn in REPORTS.items()}, out_dir, workers)


def quote_to_signal_run(quotes: DataFrame, out_dir: str) -> DataFrame:
    """From valid option quotes to the signals of the box spreads found in them.

    Writes ``spreads`` (the trade log), ``signals`` and ``signal_counts`` under
    ``out_dir``, each from the one before; returns the signals.
    """
    out, spark = out_dir.rstrip("/"), quotes.sparkSession
    quote_jobs.box_spreads(quotes).write.parquet(f"{out}/spreads")
    quote_jobs.spread_signals(spark.read.parquet(f"{out}/spreads")).write.parquet(f"{out}/signals")
    found = spark.read.parquet(f"{out}/signals")
    signals.signal_counts(found).write.parquet(f"{out}/signal_counts")
    return found


def nightly_trade_run(
    store: TradeStore, raw: DataFrame, out_dir: str, load_time: dt.datetime | None = None
) -> DataFrame:
    """Loads the log files that are not stored yet, then refreshes everything drawn from the store.

    Writes the new files' line counts (``audit``) and bad lines
    (``quarantine``), and the whole store's ``reports``, ``charts`` and
    ``signals`` under ``out_dir``; returns the chart data.
    """
    out = out_dir.rstrip("/")
    new = unseen_files(store, raw).select(*ALIGNED_COLUMNS)
    quality.load_audit(new).write.parquet(f"{out}/audit")
    quality.quarantine_bad_rows(new).write.parquet(f"{out}/quarantine")
    records = resume_trade_load(store, raw, load_time)
    report_batch_run(records, f"{out}/reports")
    export_signal_files(signals.trade_signals(records), f"{out}/signals")
    return chart_data_run(records, f"{out}/charts")
