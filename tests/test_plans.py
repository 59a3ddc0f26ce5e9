"""Physical plans: no Python in the hot path, filters reach the scan, windows are blocked."""

from __future__ import annotations

import re

from spreadlog.operators import signals
from spreadlog.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_queries(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name in ("symbol_summary", "trade_signals", "profit_percentile", "clean_records",
                 "validate_raw_rows", "profit_percentile_approx", "signal_streaks"):
        plan = _plan(getattr(catalog, name)(spark, d))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_signal_windows_partition_by_symbol_and_block(spark, data_root):
    rec = catalog.records(spark, f"{data_root}/sf0.001")
    plan = _plan(signals.trade_signals(rec))
    assert "_blk" in plan and "Window" in plan


def test_report_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(catalog.symbol_summary(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<symbol:string,profit_per_share:decimal(18,6),total_paper_profit" in plan
