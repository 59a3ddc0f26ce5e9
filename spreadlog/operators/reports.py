"""Grouped profit reports over trade records.

Every report is one ``groupBy().agg()``: Spark aggregates partially before
the shuffle, so a symbol holding a large share of all trades costs one small
partial row per input task, never one oversized task.  Group keys are the
stored texts (case and white space matter) and NULL keys form their own
group.  Sums and averages run on DECIMAL values, exactly, and are rounded
half away from zero only at the end (``r2`` / ``r4``).

Each report has a reference statement in DuckDB SQL next to it, over a view
named ``trade_records``, used by the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlog.functions.columns import (
    MORNING_HOURS,
    exact_avg,
    hour_of,
    r2,
    r4,
    rupee_label,
    session_of,
)

_TPP = "total_paper_profit"
_PPS = "profit_per_share"


def avg_sql(column: str, places: int) -> str:
    """DuckDB SQL: exact average of a DECIMAL(18,6) column rounded half away from zero.

    Computed in integers from the exact sum, so it never depends on
    floating-point averaging.
    """
    total = f"CAST(sum({column}) * 1000000 AS HUGEINT)"
    n = f"count({column})"
    unit = 10 ** (6 - places)
    return (
        f"(CASE WHEN {n} > 0 THEN CAST(sign({total}) * ((2 * abs({total}) + {n} * {unit}) "
        f"// (2 * {n} * {unit})) AS DOUBLE) / {10 ** places} END)"
    )


def _nl(*cols: str) -> list:
    return [F.col(c).asc_nulls_last() for c in cols]


def symbol_summary(records: DataFrame) -> DataFrame:
    """Per symbol: trades, total paper profit, average profit per share."""
    return (
        records.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("total_trades"),
            r2(F.sum(_TPP)).alias("total_profit"),
            r4(exact_avg(_PPS)).alias("avg_profit_per_share"),
        )
        .orderBy(F.col("total_profit").desc_nulls_first(), *_nl("symbol"))
    )


SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, count(*) AS total_trades,
       CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS total_profit,
       {avg_sql("profit_per_share", 4)} AS avg_profit_per_share
FROM trade_records GROUP BY symbol
ORDER BY total_profit DESC NULLS FIRST
"""


def hourly_summary(records: DataFrame) -> DataFrame:
    """Per hour of day (first two characters of the time) and symbol, all dates pooled."""
    return (
        records.groupBy(hour_of("timestamp").alias("hour"), "symbol")
        .agg(r2(F.sum(_TPP)).alias("total_profit"), F.count(F.lit(1)).alias("total_trades"))
        .orderBy(F.col("total_profit").desc_nulls_first(), *_nl("hour", "symbol"))
    )


HOURLY_SUMMARY_SQL = """
SELECT substring(timestamp, 1, 2) AS hour, symbol,
       CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS total_profit, count(*) AS total_trades
FROM trade_records GROUP BY 1, 2
ORDER BY total_profit DESC NULLS FIRST
"""


def profit_by_hour(records: DataFrame) -> DataFrame:
    """Hourly chart data: total paper profit per hour and symbol."""
    return hourly_summary(records).drop("total_trades")


PROFIT_BY_HOUR_SQL = """
SELECT substring(timestamp, 1, 2) AS hour, symbol,
       CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS total_profit
FROM trade_records GROUP BY 1, 2
ORDER BY total_profit DESC NULLS FIRST
"""


def tier_summary(records: DataFrame) -> DataFrame:
    """Per return tier and symbol: occurrences and average profit per share."""
    return (
        records.groupBy("irr_tier", "symbol")
        .agg(F.count(F.lit(1)).alias("occurrences"), r4(exact_avg(_PPS)).alias("avg_profit"))
        .orderBy(F.col("symbol").asc_nulls_last(), F.col("avg_profit").desc_nulls_first(),
                 *_nl("irr_tier"))
    )


TIER_SUMMARY_SQL = f"""
SELECT irr_tier, symbol, count(*) AS occurrences, {avg_sql("profit_per_share", 4)} AS avg_profit
FROM trade_records GROUP BY 1, 2
ORDER BY symbol NULLS LAST, avg_profit DESC NULLS FIRST
"""


def profit_by_tier(records: DataFrame) -> DataFrame:
    """Tier chart data: average profit per share per tier and symbol."""
    return tier_summary(records).drop("occurrences")


PROFIT_BY_TIER_SQL = f"""
SELECT irr_tier, symbol, {avg_sql("profit_per_share", 4)} AS avg_profit
FROM trade_records GROUP BY 1, 2
ORDER BY symbol NULLS LAST, avg_profit DESC NULLS FIRST
"""


def tier_totals(records: DataFrame) -> DataFrame:
    """Per return tier and symbol: occurrences, average profit per share, total profit."""
    return (
        records.groupBy("irr_tier", "symbol")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            r4(exact_avg(_PPS)).alias("avg_profit"),
            r2(F.sum(_TPP)).alias("total_profit"),
        )
        .orderBy(F.col("symbol").asc_nulls_last(), F.col("avg_profit").desc_nulls_first(),
                 *_nl("irr_tier"))
    )


TIER_TOTALS_SQL = f"""
SELECT irr_tier, symbol, count(*) AS occurrences, {avg_sql("profit_per_share", 4)} AS avg_profit,
       CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS total_profit
FROM trade_records GROUP BY 1, 2
ORDER BY symbol NULLS LAST, avg_profit DESC NULLS FIRST
"""


def session_summary(records: DataFrame, morning: Sequence[str] = MORNING_HOURS) -> DataFrame:
    """Morning versus afternoon profit and trade counts per symbol."""
    return (
        records.groupBy(session_of("timestamp", morning).alias("session"), "symbol")
        .agg(
            r2(F.sum(_TPP)).alias("total_profit"),
            F.count(F.lit(1)).alias("total_trades"),
            r4(exact_avg(_PPS)).alias("avg_profit"),
        )
        .orderBy(F.col("symbol").asc_nulls_last(), F.col("total_profit").desc_nulls_first(),
                 *_nl("session"))
    )


SESSION_SUMMARY_SQL = f"""
SELECT CASE WHEN substring(timestamp, 1, 2) IN ('09', '10') THEN 'Morning Session'
            ELSE 'Afternoon Session' END AS session,
       symbol,
       CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS total_profit,
       count(*) AS total_trades,
       {avg_sql("profit_per_share", 4)} AS avg_profit
FROM trade_records GROUP BY 1, 2
ORDER BY symbol NULLS LAST, total_profit DESC NULLS FIRST
"""


def profit_by_symbol(records: DataFrame) -> DataFrame:
    """Symbol chart data: total paper profit with its rupee caption."""
    return (
        records.groupBy("symbol")
        .agg(r2(F.sum(_TPP)).alias("total_profit"))
        .withColumn("label", rupee_label("total_profit"))
        .orderBy(F.col("total_profit").desc_nulls_first(), *_nl("symbol"))
    )


PROFIT_BY_SYMBOL_SQL = """
SELECT symbol, CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS total_profit,
       '₹' || format('{:,.0f}', CAST(round(sum(total_paper_profit), 2) AS DOUBLE)) AS label
FROM trade_records GROUP BY symbol
ORDER BY total_profit DESC NULLS FIRST
"""


def daily_profit(records: DataFrame) -> DataFrame:
    """Daily-trend chart data: paper profit per day and symbol; no rows for idle days."""
    return (
        records.groupBy("date", "symbol")
        .agg(r2(F.sum(_TPP)).alias("daily_profit"))
        .orderBy(*_nl("date", "symbol"))
    )


DAILY_PROFIT_SQL = """
SELECT date, symbol, CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS daily_profit
FROM trade_records GROUP BY 1, 2 ORDER BY date NULLS LAST
"""


def expiry_profit_summary(records: DataFrame) -> DataFrame:
    """Per symbol and expiry: trades, total paper profit, average profit per share."""
    return (
        records.groupBy("symbol", "expiry")
        .agg(
            F.count(F.lit(1)).alias("total_trades"),
            r2(F.sum(_TPP)).alias("total_profit"),
            r4(exact_avg(_PPS)).alias("avg_profit_per_share"),
        )
        .orderBy(*_nl("symbol", "expiry"))
    )


EXPIRY_PROFIT_SUMMARY_SQL = f"""
SELECT symbol, expiry, count(*) AS total_trades,
       CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS total_profit,
       {avg_sql("profit_per_share", 4)} AS avg_profit_per_share
FROM trade_records GROUP BY 1, 2
"""


def tier_session_summary(records: DataFrame, morning: Sequence[str] = MORNING_HOURS) -> DataFrame:
    """Per return tier, session and symbol: occurrences, average pps, total profit."""
    return (
        records.groupBy("irr_tier", session_of("timestamp", morning).alias("session"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            r4(exact_avg(_PPS)).alias("avg_profit"),
            r2(F.sum(_TPP)).alias("total_profit"),
        )
        .orderBy(*_nl("symbol", "irr_tier", "session"))
    )


TIER_SESSION_SUMMARY_SQL = f"""
SELECT irr_tier,
       CASE WHEN substring(timestamp, 1, 2) IN ('09', '10') THEN 'Morning Session'
            ELSE 'Afternoon Session' END AS session,
       symbol, count(*) AS occurrences,
       {avg_sql("profit_per_share", 4)} AS avg_profit,
       CAST(round(sum(total_paper_profit), 2) AS DOUBLE) AS total_profit
FROM trade_records GROUP BY 1, 2, 3
"""


def best_hour_per_symbol(records: DataFrame) -> DataFrame:
    """Each symbol's most profitable hour(s) by exact total; a NULL total counts as highest.

    The rank runs over the per-(symbol, hour) aggregate, at most 24-odd rows
    per symbol, so partitioning that small table by symbol is cheap.
    """
    hourly = records.groupBy("symbol", hour_of("timestamp").alias("hour")).agg(
        F.sum(_TPP).alias("_sum"), F.count(F.lit(1)).alias("total_trades")
    )
    best = F.rank().over(Window.partitionBy("symbol").orderBy(F.col("_sum").desc_nulls_first()))
    return (
        hourly.withColumn("_rank", best)
        .where(F.col("_rank") == 1)
        .select("symbol", "hour", r2("_sum").alias("total_profit"), "total_trades")
        .orderBy(*_nl("symbol", "hour"))
    )


BEST_HOUR_PER_SYMBOL_SQL = """
WITH h AS (
  SELECT symbol, substring(timestamp, 1, 2) AS hour, sum(total_paper_profit) AS s,
         count(*) AS total_trades
  FROM trade_records GROUP BY 1, 2
), r AS (
  SELECT *, rank() OVER (PARTITION BY symbol ORDER BY s DESC NULLS FIRST) AS rk FROM h
)
SELECT symbol, hour, CAST(round(s, 2) AS DOUBLE) AS total_profit, total_trades
FROM r WHERE rk = 1
"""


def arbitrage_opportunity_map(records: DataFrame) -> DataFrame:
    """Where profitable box spreads were found: per symbol, strike pair, expiry and hour.

    ``opportunities`` counts trades with a positive paper profit, next to all
    trades of the cell, the share that was profitable and the profit they
    made.  A heat-map over (strike pair, hour) per symbol is drawn from it.
    """
    profitable = F.col(_TPP) > 0
    return (
        records.groupBy(
            "symbol", "strike_low", "strike_high", "expiry", hour_of("timestamp").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(profitable, 1)).alias("opportunities"),
            r2(F.sum(F.when(profitable, F.col(_TPP)))).alias("opportunity_profit"),
            r4(F.max(_PPS)).alias("best_profit_per_share"),
        )
        .withColumn("opportunity_share", F.round(F.col("opportunities") / F.col("trades"), 4))
        .orderBy(*_nl("symbol", "strike_low", "strike_high", "expiry", "hour"))
    )


ARBITRAGE_OPPORTUNITY_MAP_SQL = """
SELECT symbol, strike_low, strike_high, expiry, substring(timestamp, 1, 2) AS hour,
       count(*) AS trades,
       count(CASE WHEN total_paper_profit > 0 THEN 1 END) AS opportunities,
       CAST(round(sum(CASE WHEN total_paper_profit > 0 THEN total_paper_profit END), 2) AS DOUBLE)
         AS opportunity_profit,
       CAST(round(max(profit_per_share), 4) AS DOUBLE) AS best_profit_per_share,
       round(count(CASE WHEN total_paper_profit > 0 THEN 1 END) / count(*), 4) AS opportunity_share
FROM trade_records GROUP BY 1, 2, 3, 4, 5
"""


def box_edge_summary(records: DataFrame) -> DataFrame:
    """Per symbol and expiry: how far below its payoff each box spread was bought.

    A long box pays the strike width at expiry, so ``width - net_exec_cost``
    is the edge per share locked in when the trade was logged.  Reports
    trades, trades with a positive edge, and the average and best edge
    (rounded to 4 places; NULL when no trade has strikes and a cost).
    """
    edge = F.col("strike_high") - F.col("strike_low") - F.col("net_exec_cost")
    return (
        records.groupBy("symbol", "expiry")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(edge > 0, 1)).alias("edge_trades"),
            r4(exact_avg(edge)).alias("avg_edge"),
            r4(F.max(edge)).alias("best_edge"),
        )
        .orderBy(*_nl("symbol", "expiry"))
    )


BOX_EDGE_SUMMARY_SQL = f"""
SELECT symbol, expiry, count(*) AS trades,
       count(CASE WHEN strike_high - strike_low - net_exec_cost > 0 THEN 1 END) AS edge_trades,
       {avg_sql("(strike_high - strike_low - net_exec_cost)", 4)} AS avg_edge,
       CAST(round(max(strike_high - strike_low - net_exec_cost), 4) AS DOUBLE) AS best_edge
FROM trade_records GROUP BY 1, 2
"""
