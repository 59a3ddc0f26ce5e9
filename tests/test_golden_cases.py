"""Hand-checked cases: cleaning, rounding, ranking, NULL handling and signals."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from spreadlog.functions.columns import session_of
from spreadlog.operators import cleaning, reports, signals
from spreadlog.sources.raw import scan_csv_folder
from tests.helpers import make_records

# Made-up log lines for the test: padded and missing symbols, Indian digit
# grouping, an impossible date, a one-part and a three-part strike pair,
# an unpadded hour, a missing tier and a junk amount.
DIRTY_CSV = """Date,Timestamp,Symbol,Expiry,Strikes (Low/High),Buy Low CE (Ask),Sell High CE (Bid),Buy High PE (Ask),Sell Low PE (Bid),Net Exec Cost,Theoretical Value,IRR Tier Achieved,Target Mismatch (For Tier),Profit Per Share,Total Paper Profit
02-01-2024,09:15:00, AAA ,25-01-2024,100/105,6.10,3.00,3.40,1.65,4.85,5.00,T1,0.10,0.15,"1,200.00"
02-01-2024,11:00:00,AAA,25-01-2024,102.5/107.5,6.00,3.00,3.40,1.65,4.75,5.00,T2,0.20,0.25,"1,20,000.50"
31-02-2024,10:59:59,BBB,2024-01-25,7,0.90,0.40,0.70,0.25,0.95,1.00,T1,0.05,0.05,abc
03-01-2024,9:30:00,BBB,25-01-2024,7/8/9,1.00,0.40,0.70,0.25,1.05,1.00,,0.05,-0.05,-40
03-01-2024,14:00:00,,25-01-2024,7/8,0.90,0.40,0.70,0.25,0.95,1.00,T1,0.05,0.05,40
03-01-2024,14:00:01,NA,25-01-2024,7/8,0.90,0.40,0.70,0.25,0.95,1.00,T1,0.05,0.05,40
"""


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_dirty_csv_cleans_as_expected(spark, scratch):
    _write(scratch, "day1.csv", DIRTY_CSV)
    rec = cleaning.clean_records(scan_csv_folder(spark, scratch))
    got = [
        (r.date, r.symbol, r.expiry, r.strike_low, r.strike_high, r.total_paper_profit, r.session)
        for r in rec.withColumn("session", session_of("timestamp"))
        .orderBy("_line" if "_line" in rec.columns else "timestamp")
        .collect()
    ]
    d = dt.date
    want = [
        (d(2024, 1, 2), "AAA", d(2024, 1, 25), Decimal("100"), Decimal("105"), Decimal("1200"),
         "Morning Session"),
        (d(2024, 1, 2), "AAA", d(2024, 1, 25), Decimal("102.5"), Decimal("107.5"),
         Decimal("120000.5"), "Afternoon Session"),
        (None, "BBB", None, Decimal("7"), None, None, "Morning Session"),
        (d(2024, 1, 3), "BBB", d(2024, 1, 25), Decimal("7"), Decimal("8"), Decimal("-40"),
         "Afternoon Session"),
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_header_drift_aligns_by_name(spark, scratch):
    _write(scratch, "new.csv", "Symbol,Date,Total Paper Profit,Extra\nAAA,02-01-2024,5,x\n")
    _write(scratch, "old.csv", "Date,Symbol,Profit Per Share\n03-01-2024,BBB,0.5\n")
    raw = scan_csv_folder(spark, scratch)
    rows = {r.symbol: r for r in raw.collect()}
    assert rows["AAA"].date == "02-01-2024" and rows["AAA"].total_paper_profit == "5"
    assert rows["AAA"].profit_per_share is None
    assert rows["BBB"].date == "03-01-2024" and rows["BBB"].profit_per_share == "0.5"
    assert rows["BBB"].total_paper_profit is None
    assert "Extra" not in raw.columns


def test_file_name_keeps_spaces_and_plus(spark, scratch):
    _write(scratch, "a b+c.csv", "Symbol,Date\nAAA,02-01-2024\n")
    assert [r.file_name for r in scan_csv_folder(spark, scratch).collect()] == ["a b+c.csv"]


def test_empty_folder_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        scan_csv_folder(spark, scratch)


def _series(spark, values, symbol="AAA"):
    return make_records(spark, [{"profit_per_share": v, "symbol": symbol} for v in values])


def test_golden_signal_series(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 1, 20, 5, None, 7]
    out = signals.sd_direction(_series(spark, values), block_rows=4)
    sig = {r.id: r for r in signals.trade_signals(_series(spark, values), block_rows=4).collect()}
    rows = {r.id: r for r in out.collect()}
    sd = [None if rows[i].rolling_sd is None else round(rows[i].rolling_sd, 6) for i in range(1, 16)]
    assert sd[:9] == [None] * 9
    assert sd[9:] == [3.02765, 3.02765, 5.250397, 5.104464, None, None]
    assert [sig[i].signal for i in range(1, 16)] == ["HOLD"] * 11 + ["SELL", "BUY", "HOLD", "HOLD"]
    assert rows[11].sd_direction == 0.0


def test_shifted_window_is_all_hold(spark):
    out = signals.trade_signals(_series(spark, list(range(1, 12))), block_rows=3)
    assert {r.signal for r in out.collect()} == {"HOLD"}


def test_null_tier_is_a_group_but_not_a_buy_tier(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 20, 5]
    rec = make_records(spark, [
        {"profit_per_share": v, "irr_tier": None if i == 11 else "T1"} for i, v in enumerate(values)
    ])
    sig = signals.trade_signals(rec)
    assert [r.signal for r in sig.orderBy("id").collect()][-1] == "BUY"
    tiers = {r.irr_tier for r in reports.tier_summary(rec).collect()}
    assert tiers == {"T1", None}
    assert {r.irr_tier for r in signals.buy_profit_by_tier(sig).collect()} <= {"T1"}


def test_previous_profit_crosses_days_not_symbols(spark):
    rec = make_records(spark, [
        {"symbol": "AAA", "date": dt.date(2024, 1, 2), "timestamp": "15:29:00", "profit_per_share": 1},
        {"symbol": "AAA", "date": dt.date(2024, 1, 3), "timestamp": "09:15:00", "profit_per_share": 3},
        {"symbol": "BBB", "date": dt.date(2024, 1, 1), "timestamp": "09:15:00", "profit_per_share": 5},
    ])
    out = {(r.symbol, r.date.day): r for r in signals.profit_change(rec, block_rows=2).collect()}
    assert out[("AAA", 3)].prev_profit == Decimal("1") and out[("AAA", 3)].profit_change == 2.0
    assert out[("AAA", 2)].prev_profit is None
    assert out[("BBB", 1)].prev_profit is None


def test_rupee_labels(spark):
    rec = make_records(spark, [
        {"symbol": "AAA", "total_paper_profit": "1234567.5"},
        {"symbol": "BBB", "total_paper_profit": "-1234.5"},
        {"symbol": "CCC", "total_paper_profit": None},
    ])
    got = {r.symbol: r.label for r in reports.profit_by_symbol(rec).collect()}
    assert got == {"AAA": "₹1,234,568", "BBB": "₹-1,234", "CCC": None}


def test_session_boundaries(spark):
    rec = make_records(spark, [
        {"timestamp": t} for t in ("09:00:00", "10:59:59", "11:00:00", "9:30:00", None, "08:59:59")
    ])
    got = {(r.session, r.total_trades) for r in reports.session_summary(rec).collect()}
    assert got == {("Morning Session", 2), ("Afternoon Session", 4)}
