"""Trades beside the market as it was: each trade with the last quote before it.

There is no range join.  Trades and quotes of a symbol are cut into hours.
Within an hour, a window carries the last quote forward; an hour's first
trades take theirs from the last earlier hour that has one, found in a small
table with one row per symbol and hour.  So a busy symbol is spread over as
many tasks as it has hours, and both tables are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlog.functions.columns import trade_time
from spreadlog.operators.quotes import CURRENT_QUOTES_SQL


def with_last_before(
    rows: DataFrame, events: DataFrame, key: str, time: str, order: str, values: Sequence[str], block: str = "hour"
) -> DataFrame:
    """``rows`` with ``order`` and ``values`` of the last of ``events`` at or before each row's ``time``.

    Both tables have ``key`` and ``time``, which must be equal and comparable;
    events at one moment are ordered by the column ``order``.  Rows without
    key, time or earlier event get NULLs.  ``block`` is the span of time that
    one task works on at least.
    """
    found = F.struct(*[F.col(c) for c in (time, order, *values)])
    events = events.dropna(subset=[key, time, order]).select(key, time, found.alias("_event"), F.lit(None).alias("_row"))
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.where(placed).select(key, time, F.lit(None).alias("_event"), F.struct(*rows.columns).alias("_row"))
    both = asked.union(events).withColumn("_block", F.date_trunc(block, time))

    within = Window.partitionBy(key, "_block").orderBy(
        time, F.col("_row").isNotNull(), F.col(f"_event.{order}")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(key, "_block").agg(F.max("_event").alias("_last"))
    blocks = blocks.select(key, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    carried = both.withColumn("_seen", F.last("_event", ignorenulls=True).over(within)).where("_row IS NOT NULL")
    joined = carried.join(blocks, [key, "_block"]).withColumn("_event", F.coalesce("_seen", "_before"))
    out = joined.select("_row.*", *[F.col(f"_event.{c}").alias(c) for c in (order, *values)])
    return out.unionByName(rows.where(~placed), allowMissingColumns=True)


def discounted(width: Column, rate: Column, days: Column) -> Column:
    """Value today of ``width`` paid in ``days``, at a continuously compounded yearly ``rate``; NULL for past days."""
    return F.when(days >= 0, width.cast("double") * F.exp(-rate.cast("double") * days / 365))


def profit_after_interest(records: DataFrame, quotes: DataFrame) -> DataFrame:
    """What each trade earns if its payoff is valued with the interest rate last quoted for its symbol.

    A box spread pays the distance of its strikes at expiry.  Its fair value
    is that payoff discounted from the trade's day; the profit is what it
    exceeds the cost by.  One row per record; ``quotes`` are current quotes.
    """
    trades = records.select(
        "id", "symbol", trade_time().alias("quote_time"), "date", "expiry", "strike_low", "strike_high", "net_exec_cost"
    )
    rates = quotes.where("risk_free_rate IS NOT NULL")
    priced = with_last_before(trades, rates, "symbol", "quote_time", "quote_id", ["spot_price", "risk_free_rate"])
    fair = discounted(F.col("strike_high") - F.col("strike_low"), F.col("risk_free_rate"), F.datediff("expiry", "date"))
    return priced.select(
        "id", "symbol", "quote_id", "spot_price", "risk_free_rate", fair.alias("fair_value"),
        (fair - F.col("net_exec_cost").cast("double")).alias("profit_after_interest"),
    )


# Reference SQL (DuckDB).
PROFIT_AFTER_INTEREST_SQL = f"""
WITH q AS (
  SELECT * FROM ({CURRENT_QUOTES_SQL}) WHERE risk_free_rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, quote_time ORDER BY quote_id DESC) = 1
), t AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?')
    THEN TRY_CAST(date || ' ' || CASE WHEN strpos(timestamp, ':') = 2 THEN '0' ELSE '' END || timestamp AS TIMESTAMP) END AS at
  FROM trade_records
), j AS (
  SELECT t.*, q.quote_id, q.spot_price, q.risk_free_rate,
    CASE WHEN t.expiry >= t.date THEN CAST(t.strike_high - t.strike_low AS DOUBLE)
      * exp(-CAST(q.risk_free_rate AS DOUBLE) * (t.expiry - t.date) / 365) END AS fair_value
  FROM t ASOF LEFT JOIN q ON t.symbol = q.symbol AND t.at >= q.quote_time
)
SELECT id, symbol, quote_id, spot_price, risk_free_rate, fair_value,
       fair_value - CAST(net_exec_cost AS DOUBLE) AS profit_after_interest
FROM j
"""
