"""The streaming queries read tables that are folders of part files, as Spark writes them."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spreadlog.operators import reports
from spreadlog.plans import catalog
from tests import brute
from tests.helpers import rows_of, same_rows


@pytest.fixture()
def tables(tmp_path) -> str:
    """Made-up raw lines: both tables in several part files, one log file spread over two of them."""
    def write(table: str, part: int, minutes: range, symbol: str) -> None:
        (tmp_path / table).mkdir(exist_ok=True)
        pq.write_table(pa.table({
            "date": ["02-01-2024"] * len(minutes),
            "timestamp": [f"09:{m:02d}:00" for m in minutes],
            "symbol": [symbol] * len(minutes),
            "profit_per_share": [str(m * m % 7) for m in minutes],
            "total_paper_profit": [str(100 * m) for m in minutes],
            "file_name": [f"{table}.csv"] * len(minutes),
        }), tmp_path / table / f"part-{part}.parquet")

    for part in range(5):
        write("trade_log.parquet", part, range(6 * part, 6 * part + 6), "AAA")
    write("trade_log_legacy.parquet", 0, range(0, 30, 10), "BBB")
    return str(tmp_path)


def test_quotes_of_a_table_in_part_files(spark, tmp_path, data_root):
    quotes = spark.read.parquet(f"{data_root}/sf0.001/option_quotes.parquet")
    quotes.repartition(3).write.parquet(str(tmp_path / "option_quotes.parquet"))
    found = catalog.quote_api_ingest(spark, str(tmp_path))
    assert found.count() == catalog.quote_api_ingest(spark, f"{data_root}/sf0.001").count() > 0


def test_hourly_profit_of_tables_in_part_files(spark, tables):
    found = catalog.stream_hourly_windows(spark, tables).select("symbol", "trades", "total_profit")
    assert same_rows(rows_of(found), [("AAA", 30, 43500.0), ("BBB", 3, 3000.0)])


def test_symbol_summary_of_tables_in_part_files(spark, tables):
    want = reports.symbol_summary(catalog.clean_records(spark, tables))
    assert same_rows(rows_of(catalog.stream_symbol_summary(spark, tables)), rows_of(want))


def test_bursts_of_tables_in_part_files(spark, tables):
    found = catalog.stream_trade_bursts(spark, tables).select("symbol", "trades", "total_profit")
    assert same_rows(rows_of(found), [("AAA", 30, 43500.0), *[("BBB", 1, 1000.0 * k) for k in range(3)]])


def test_signals_of_tables_in_part_files(spark, tables):
    lines = catalog.clean_records(spark, tables).collect()
    want = brute.signals([{**r.asDict(), "id": i} for i, r in enumerate(lines)], 10)
    want = [(r.symbol, r.timestamp, want[i,][2]) for i, r in enumerate(lines)]
    found = catalog.stream_trade_signals(spark, tables).select("symbol", "timestamp", "signal")
    assert same_rows(rows_of(found), want)


def test_trades_of_one_moment_follow_their_part_files(spark, tmp_path):
    """Made-up lines of one log file in two part files, all at the same time: line numbers start anew in the second."""
    (tmp_path / "trade_log.parquet").mkdir()
    profits = [k * k % 11 for k in range(24)]
    for part in range(2):
        pq.write_table(pa.table({
            "date": ["02-01-2024"] * 12, "timestamp": ["09:15:00"] * 12, "symbol": ["AAA"] * 12, "file_name": ["a.csv"] * 12,
            "profit_per_share": [str(p) for p in profits[12 * part :][:12]],
        }), tmp_path / "trade_log.parquet" / f"part-{part}.parquet")
    rows = [{"id": i, "symbol": "AAA", "date": "2024-01-02", "timestamp": "09:15:00", "profit_per_share": p} for i, p in enumerate(profits)]
    want = sorted((float(rows[i]["profit_per_share"]), s[2]) for (i,), s in brute.signals(rows, 10).items())
    found = catalog.stream_trade_signals(spark, str(tmp_path)).select(F.col("profit_per_share").cast("double"), "signal")
    assert sorted(map(tuple, found.collect())) == want
