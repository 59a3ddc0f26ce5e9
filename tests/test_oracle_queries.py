"""Every query with a reference SQL statement gives the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from spreadlog.operators import cleaning, reports, signals
from spreadlog.plans import catalog
from tests.helpers import duck_rows, rows_of, same_rows

ORACLES = {
    "clean_records": cleaning.CLEAN_RECORDS_SQL,
    "align_log_files": cleaning.ALIGN_LOG_FILES_SQL,
    "symbol_summary": reports.SYMBOL_SUMMARY_SQL,
    "hourly_summary": reports.HOURLY_SUMMARY_SQL,
    "tier_summary": reports.TIER_SUMMARY_SQL,
    "tier_totals": reports.TIER_TOTALS_SQL,
    "session_summary": reports.SESSION_SUMMARY_SQL,
    "daily_profit": reports.DAILY_PROFIT_SQL,
    "profit_by_symbol": reports.PROFIT_BY_SYMBOL_SQL,
    "profit_by_hour": reports.PROFIT_BY_HOUR_SQL,
    "profit_by_tier": reports.PROFIT_BY_TIER_SQL,
    "expiry_profit_summary": reports.EXPIRY_PROFIT_SUMMARY_SQL,
    "tier_session_summary": reports.TIER_SESSION_SUMMARY_SQL,
    "best_hour_per_symbol": reports.BEST_HOUR_PER_SYMBOL_SQL,
    "arbitrage_opportunity_map": reports.ARBITRAGE_OPPORTUNITY_MAP_SQL,
    "box_edge_summary": reports.BOX_EDGE_SUMMARY_SQL,
    "profit_change": signals.PROFIT_CHANGE_SQL,
    "profit_change_head": signals.PROFIT_CHANGE_HEAD_SQL,
    "rolling_sd": signals.ROLLING_SD_SQL,
    "sd_direction": signals.SD_DIRECTION_SQL,
    "trade_signals": signals.TRADE_SIGNALS_SQL,
    "signal_counts": signals.SIGNAL_COUNTS_SQL,
    "buy_profit_by_tier": signals.BUY_PROFIT_BY_TIER_SQL,
    "mean_rolling_sd": signals.MEAN_ROLLING_SD_SQL,
    "signal_series": signals.SIGNAL_SERIES_SQL,
    "signal_table": signals.SIGNAL_TABLE_SQL,
    "signal_head": signals.SIGNAL_HEAD_SQL,
    "signal_sample": signals.SIGNAL_SAMPLE_SQL,
    "signal_window_sweep": signals.SIGNAL_WINDOW_SWEEP_SQL,
    "signal_streaks": signals.SIGNAL_STREAKS_SQL,
    "signal_transition_counts": signals.SIGNAL_TRANSITION_COUNTS_SQL,
    "session_signal_counts": signals.SESSION_SIGNAL_COUNTS_SQL,
    "end_of_day_signal": signals.END_OF_DAY_SIGNAL_SQL,
    "daily_symbol_scorecard": signals.DAILY_SYMBOL_SCORECARD_SQL,
    "strike_pair_signal_profit": signals.STRIKE_PAIR_SIGNAL_PROFIT_SQL,
    "lookup_records": "SELECT * FROM trade_records",
    "export_signal_files": signals.SIGNAL_TABLE_SQL,
    "signal_analysis_run": signals.SIGNAL_TABLE_SQL,
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    got = rows_of(getattr(catalog, name)(spark, data_dir))
    want = duck_rows(data_dir, ORACLES[name])
    assert len(got) == len(want)
    assert same_rows(got, want)
