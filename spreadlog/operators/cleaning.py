"""Cleaning: aligned raw text lines to typed trade records.

Order of the rules:

1. every cell equal to a missing-value marker becomes NULL;
2. ``symbol`` loses leading and trailing spaces (tabs and case are kept;
   a symbol of only spaces becomes the empty text and is kept);
3. ``date`` and ``expiry`` parse as strict ``dd-MM-yyyy``, else NULL;
4. ``strikes`` splits on '/' into ``strike_low`` and ``strike_high``;
5. ``total_paper_profit`` loses every comma, then all amounts parse as
   DECIMAL(18,6) (half away from zero), NULL when not a number;
6. lines without a symbol are dropped.  Repeated lines are kept.

All steps are narrow projections and one filter, so cleaning adds no shuffle
and fuses into the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlog.functions.columns import (
    missing_to_null,
    strict_date,
    to_amount,
    to_grouped_amount,
)
from spreadlog.schema import (
    ALIGNED_COLUMNS,
    HEADER_TO_COLUMN,
    LEG_COLUMNS,
    NULL_TOKENS,
    RECORD_COLUMNS,
)


def nulled(raw: DataFrame) -> DataFrame:
    """Raw lines with missing-value markers turned into NULL (step 1)."""
    return raw.withColumns({c: missing_to_null(c) for c in ALIGNED_COLUMNS if c in raw.columns})


def typed_columns() -> dict[str, Column]:
    """Record columns as expressions over missing-marker-free raw text (steps 2-5)."""
    parts = F.split(F.col("strikes"), "/")
    return {
        "date": strict_date("date"),
        "timestamp": F.col("timestamp"),
        "symbol": F.trim(F.col("symbol")),
        "expiry": strict_date("expiry"),
        "strike_low": to_amount(F.get(parts, 0)),
        "strike_high": to_amount(F.get(parts, 1)),
        **{c: to_amount(c) for c in LEG_COLUMNS},
        "theoretical_value": F.col("theoretical_value"),
        "irr_tier": F.col("irr_tier"),
        "target_mismatch": F.col("target_mismatch"),
        "profit_per_share": to_amount("profit_per_share"),
        "total_paper_profit": to_grouped_amount("total_paper_profit"),
        "file_name": F.col("file_name"),
    }


def typed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Steps 1-5 without the symbol filter: one typed row per raw line."""
    cols = typed_columns()
    return nulled(raw).select(*[cols[c].alias(c) for c in RECORD_COLUMNS], *keep)


def rename_headers(df: DataFrame) -> DataFrame:
    """Logger CSV headers to record column names; unknown headers pass through."""
    return df.withColumnsRenamed({h: c for h, c in HEADER_TO_COLUMN.items() if h in df.columns})


def split_strikes(df: DataFrame) -> DataFrame:
    """``strikes`` 'low/high' to ``strike_low`` and ``strike_high`` (a bad part is NULL)."""
    parts = F.split(F.col("strikes"), "/")
    return df.withColumns(
        {"strike_low": to_amount(F.get(parts, 0)), "strike_high": to_amount(F.get(parts, 1))}
    ).drop("strikes")


def trim_symbol(df: DataFrame) -> DataFrame:
    """Removes leading and trailing spaces from ``symbol``; tabs and case stay."""
    return df.withColumn("symbol", F.trim(F.col("symbol")))


def parse_dates(df: DataFrame, pattern: str = "dd-MM-yyyy") -> DataFrame:
    """``date`` and ``expiry`` as strict day-first dates, NULL when invalid."""
    return df.withColumns({c: strict_date(c, pattern) for c in ("date", "expiry")})


def parse_amount(df: DataFrame, column: str = "total_paper_profit") -> DataFrame:
    """An amount column without digit-grouping commas, as DECIMAL(18,6)."""
    return df.withColumn(column, to_grouped_amount(column))


def drop_missing_symbol(df: DataFrame) -> DataFrame:
    """Drops rows whose ``symbol`` is NULL; an empty symbol stays."""
    return df.where(F.col("symbol").isNotNull())


def clean_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed trade records: one row per raw line that has a symbol.

    The same rules as ``nulled`` followed by ``split_strikes``,
    ``trim_symbol``, ``parse_dates``, ``parse_amount`` (and the other
    amounts) and ``drop_missing_symbol``, fused into one projection and one
    filter.  ``keep`` names extra input columns to carry through unchanged
    (for example the load-order columns of ``sources.raw``).
    """
    return typed(raw, keep).where(F.col("symbol").isNotNull())


_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _n(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


def _date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({_n(c)}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({_n(c)}, '%d-%m-%Y') AS DATE) END"
    )


# Reference SQL (DuckDB) for clean_records over the raw tables as views.
CLEAN_RECORDS_SQL = f"""
WITH raw AS (
  SELECT date, timestamp, symbol, expiry, strikes, buy_low_ce, sell_high_ce, buy_high_pe,
         sell_low_pe, net_exec_cost, theoretical_value, irr_tier, target_mismatch,
         profit_per_share, total_paper_profit, file_name
  FROM trade_log
  UNION ALL BY NAME
  SELECT date, timestamp, symbol, expiry, strikes, buy_low_ce, sell_high_ce, buy_high_pe,
         sell_low_pe, net_exec_cost, NULL AS theoretical_value, irr_tier, NULL AS target_mismatch,
         profit_per_share, total_paper_profit, file_name
  FROM trade_log_legacy
)
SELECT
  {_date_sql('date')} AS date,
  {_n('timestamp')} AS timestamp,
  trim({_n('symbol')}, ' ') AS symbol,
  {_date_sql('expiry')} AS expiry,
  TRY_CAST(split_part({_n('strikes')}, '/', 1) AS DECIMAL(18,6)) AS strike_low,
  CASE WHEN len(string_split({_n('strikes')}, '/')) >= 2
       THEN TRY_CAST(split_part({_n('strikes')}, '/', 2) AS DECIMAL(18,6)) END AS strike_high,
  TRY_CAST({_n('buy_low_ce')} AS DECIMAL(18,6)) AS buy_low_ce,
  TRY_CAST({_n('sell_high_ce')} AS DECIMAL(18,6)) AS sell_high_ce,
  TRY_CAST({_n('buy_high_pe')} AS DECIMAL(18,6)) AS buy_high_pe,
  TRY_CAST({_n('sell_low_pe')} AS DECIMAL(18,6)) AS sell_low_pe,
  TRY_CAST({_n('net_exec_cost')} AS DECIMAL(18,6)) AS net_exec_cost,
  {_n('theoretical_value')} AS theoretical_value,
  {_n('irr_tier')} AS irr_tier,
  {_n('target_mismatch')} AS target_mismatch,
  TRY_CAST({_n('profit_per_share')} AS DECIMAL(18,6)) AS profit_per_share,
  TRY_CAST(replace({_n('total_paper_profit')}, ',', '') AS DECIMAL(18,6)) AS total_paper_profit,
  {_n('file_name')} AS file_name
FROM raw
WHERE {_n('symbol')} IS NOT NULL
"""


_ALIGNED_SQL = """
  SELECT date, timestamp, symbol, expiry, strikes, buy_low_ce, sell_high_ce, buy_high_pe,
         sell_low_pe, net_exec_cost, theoretical_value, irr_tier, target_mismatch,
         profit_per_share, total_paper_profit, CAST(NULL AS VARCHAR) AS lot_size, file_name
  FROM trade_log
  UNION ALL
  SELECT date, timestamp, symbol, expiry, strikes, buy_low_ce, sell_high_ce, buy_high_pe,
         sell_low_pe, net_exec_cost, CAST(NULL AS VARCHAR) AS theoretical_value, irr_tier,
         CAST(NULL AS VARCHAR) AS target_mismatch, profit_per_share, total_paper_profit,
         lot_size, file_name
  FROM trade_log_legacy
"""

# Reference SQL (DuckDB): raw lines of both tables aligned by column name.
ALIGN_LOG_FILES_SQL = _ALIGNED_SQL

_ALL = [
    "date", "timestamp", "symbol", "expiry", "strikes", "buy_low_ce", "sell_high_ce",
    "buy_high_pe", "sell_low_pe", "net_exec_cost", "theoretical_value", "irr_tier",
    "target_mismatch", "profit_per_share", "total_paper_profit", "lot_size", "file_name",
]

# Reference SQL (DuckDB): every aligned line with its text (raw), its text
# after missing markers (n_*) and its typed value (t_*).
TYPED_LINES_SQL = f"""
SELECT {", ".join(_ALL)},
  {", ".join(f"{_n(c)} AS n_{c}" for c in _ALL)},
  {_date_sql('date')} AS t_date,
  {_date_sql('expiry')} AS t_expiry,
  trim({_n('symbol')}, ' ') AS t_symbol,
  TRY_CAST(split_part({_n('strikes')}, '/', 1) AS DECIMAL(18,6)) AS t_strike_low,
  TRY_CAST(split_part({_n('strikes')}, '/', 2) AS DECIMAL(18,6)) AS t_strike_high,
  TRY_CAST({_n('buy_low_ce')} AS DECIMAL(18,6)) AS t_buy_low_ce,
  TRY_CAST({_n('sell_high_ce')} AS DECIMAL(18,6)) AS t_sell_high_ce,
  TRY_CAST({_n('buy_high_pe')} AS DECIMAL(18,6)) AS t_buy_high_pe,
  TRY_CAST({_n('sell_low_pe')} AS DECIMAL(18,6)) AS t_sell_low_pe,
  TRY_CAST({_n('net_exec_cost')} AS DECIMAL(18,6)) AS t_net_exec_cost,
  TRY_CAST({_n('profit_per_share')} AS DECIMAL(18,6)) AS t_profit_per_share,
  TRY_CAST(replace({_n('total_paper_profit')}, ',', '') AS DECIMAL(18,6)) AS t_total_paper_profit
FROM ({_ALIGNED_SQL}) a
"""
