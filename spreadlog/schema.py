"""Column names, types and limits of raw log lines and typed trade records."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 6)
AMOUNT_SQL = "decimal(18,6)"

# CSV headers written by the trade logger and the column each becomes.
HEADER_TO_COLUMN = {
    "Date": "date",
    "Timestamp": "timestamp",
    "Symbol": "symbol",
    "Expiry": "expiry",
    "Strikes (Low/High)": "strikes",
    "Buy Low CE (Ask)": "buy_low_ce",
    "Sell High CE (Bid)": "sell_high_ce",
    "Buy High PE (Ask)": "buy_high_pe",
    "Sell Low PE (Bid)": "sell_low_pe",
    "Net Exec Cost": "net_exec_cost",
    "Theoretical Value": "theoretical_value",
    "IRR Tier Achieved": "irr_tier",
    "Target Mismatch (For Tier)": "target_mismatch",
    "Profit Per Share": "profit_per_share",
    "Total Paper Profit": "total_paper_profit",
}

# Raw columns of the current logger, in its column order.
RAW_COLUMNS = list(HEADER_TO_COLUMN.values())

# Aligned raw layout: current columns, then the older logger's extra column,
# then the source file name.
ALIGNED_COLUMNS = RAW_COLUMNS + ["lot_size", "file_name"]

ALIGNED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ALIGNED_COLUMNS])

# Cells equal to one of these texts are missing values (the default missing
# markers of the CSV reader the logs were first read with).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

LEG_COLUMNS = ["buy_low_ce", "sell_high_ce", "buy_high_pe", "sell_low_pe", "net_exec_cost"]
TEXT_COLUMNS = ["theoretical_value", "irr_tier", "target_mismatch"]

# Typed record produced by cleaning, in order.
RECORD_COLUMNS = [
    "date", "timestamp", "symbol", "expiry", "strike_low", "strike_high",
    *LEG_COLUMNS, *TEXT_COLUMNS, "profit_per_share", "total_paper_profit", "file_name",
]

# Stored record: a load-order id first and the load time last.
STORE_COLUMNS = ["id", *RECORD_COLUMNS, "created_at"]

STORE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("date", T.DateType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("expiry", T.DateType()),
    *[T.StructField(c, AMOUNT) for c in ["strike_low", "strike_high", *LEG_COLUMNS]],
    *[T.StructField(c, T.StringType()) for c in TEXT_COLUMNS],
    T.StructField("profit_per_share", AMOUNT),
    T.StructField("total_paper_profit", AMOUNT),
    T.StructField("file_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Longest text, in characters, that each store column accepts.
STORE_LIMITS = {
    "symbol": 20,
    "irr_tier": 20,
    "theoretical_value": 10,
    "target_mismatch": 10,
    "file_name": 100,
}

SIGNALS = ("BUY", "SELL", "HOLD")
