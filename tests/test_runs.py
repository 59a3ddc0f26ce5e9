"""Multi-output runs and hourly windows: round trips and brute force."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from spreadlog.plans import runs
from tests.helpers import make_records


def test_report_manifest_counts_what_was_written(spark, data_root, scratch):
    rec = spark.read.parquet(f"{data_root}/sf0.001/trade_records.parquet")
    manifest = {r.output: r.rows for r in runs.report_batch_run(rec, scratch).collect()}
    assert set(manifest) == set(runs.REPORTS)
    for name, fn in runs.REPORTS.items():
        assert manifest[name] == fn(rec).count()
        assert spark.read.parquet(os.path.join(scratch, name)).count() == manifest[name]


def test_chart_rows_hold_every_chart(spark, scratch):
    rec = make_records(spark, [
        {"total_paper_profit": 1200, "profit_per_share": 2, "irr_tier": "T1", "strike_low": 100, "strike_high": 105},
    ])
    day = ("2024-01-02", "AAA", 1200.0, None)
    assert {r.chart: tuple(r)[1:] for r in runs.chart_data_run(rec, scratch).collect()} == {
        "profit_by_symbol": ("AAA", "AAA", 1200.0, "₹1,200"), "daily_profit": day, "profit_by_hour": ("10", *day[1:]),
        "profit_by_tier": ("T1", "AAA", 2.0, None), "top_strikes_for_symbol": ("100/105", *day[1:]),
    }


def test_signal_analysis_outputs_agree(spark, data_root, scratch):
    rec = spark.read.parquet(f"{data_root}/sf0.001/trade_records.parquet")
    some = [r.symbol for r in rec.groupBy("symbol").count().orderBy(F.desc("count")).limit(3).collect()]
    table = runs.signal_analysis_run(rec, scratch, symbols=some)
    assert {r.symbol for r in table.select("symbol").distinct().collect()} == set(some)
    counts = {(r.symbol, r.signal): r["count"] for r in spark.read.parquet(f"{scratch}/signal_counts").collect()}
    from_table = {(r.symbol, r.signal): r["count"] for r in table.groupBy("symbol", "signal").count().collect()}
    assert counts == from_table
    exported = spark.read.parquet(f"{scratch}/export").drop("symbol_set", "signal_set")
    assert exported.count() == table.count()
    assert exported.exceptAll(table).count() == 0


# Made-up raw lines for the test: three hours of one symbol plus a line
# without a parseable time.
LINES = {
    "date": ["02-01-2024"] * 6 + ["03-01-2024"],
    "timestamp": ["09:15:00", "09:45:10.5", "10:05:00", "9:59:00", "11:30:00", None, "15:00:00"],
    "symbol": ["AAA"] * 7,
    "total_paper_profit": ["1", "2", "3", "4", "5", "6", "7"],
    "file_name": ["h.csv"] * 7,
}
