"""Option quotes: box spreads on offer, how long they last, and implied volatility.

A snapshot is one option chain (symbol and expiry) quoted at one moment.  Every
function but ``current_quotes`` takes that function's rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadlog.operators.signals import sequence_signals
from spreadlog.schema import AMOUNT

SNAPSHOT = ["symbol", "expiry", "quote_time"]
OPTION = [*SNAPSHOT, "strike"]
VALUES = ["spot_price", "risk_free_rate", "lot_size", "call_bid", "call_ask", "put_bid", "put_ask"]


def current_quotes(quotes: DataFrame) -> DataFrame:
    """One row per symbol, expiry, strike and quote time: the quote that arrived last.

    Quotes sent again, with or without corrected prices, replace the earlier
    ones.  A quote that lacks one of the four names no option and is left out.
    """
    # Dealt by snapshot, so that later steps on snapshots need no further shuffle.
    dealt = quotes.dropna(subset=OPTION).repartition(*SNAPSHOT)
    last = F.max(F.struct("quote_id", *VALUES)).alias("_last")
    return dealt.groupBy(*OPTION).agg(last).select(*OPTION, "_last.*")


def box_spreads(quotes: DataFrame) -> DataFrame:
    """Every pair of strikes of a snapshot whose four legs cost less than their payoff.

    The profit is what the high strike's legs bring (``_gain``) less what the
    low strike's cost (``_cost``), each with its strike.  Only quotes that beat
    the best one on the other side are paired, so a chain without an
    opportunity makes no pairs.
    """
    strike = F.col("strike")
    gain = F.when((F.col("call_bid") > 0) & (F.col("put_ask") > 0), strike + F.col("call_bid") - F.col("put_ask"))
    cost = F.when((F.col("call_ask") > 0) & (F.col("put_bid") > 0), strike + F.col("call_ask") - F.col("put_bid"))
    passed = (Window.unboundedPreceding, -1)
    upwards = Window.partitionBy(*SNAPSHOT).orderBy(strike).rowsBetween(*passed)
    downwards = Window.partitionBy(*SNAPSHOT).orderBy(strike.desc()).rowsBetween(*passed)
    priced = quotes.withColumns({"_gain": gain, "_cost": cost}).withColumns(
        {"_least_cost": F.min("_cost").over(upwards), "_most_gain": F.max("_gain").over(downwards)}
    )
    low = priced.where("_cost < _most_gain").select(
        *SNAPSHOT, strike.alias("strike_low"), F.col("call_ask").alias("buy_low_ce"),
        F.col("put_bid").alias("sell_low_pe"), "lot_size", "_cost",
    )
    high = priced.where("_gain > _least_cost").select(
        *SNAPSHOT, strike.alias("strike_high"), F.col("call_bid").alias("sell_high_ce"),
        F.col("put_ask").alias("buy_high_pe"), "_gain",
    )
    profit = F.col("_gain") - F.col("_cost")
    net_cost = F.col("buy_low_ce") - F.col("sell_high_ce") + F.col("buy_high_pe") - F.col("sell_low_pe")
    return low.join(high, SNAPSHOT).where("strike_low < strike_high AND _gain > _cost").select(
        "quote_time", "symbol", "expiry", "strike_low", "strike_high",
        "buy_low_ce", "sell_high_ce", "buy_high_pe", "sell_low_pe",
        net_cost.cast(AMOUNT).alias("net_exec_cost"),
        profit.cast(AMOUNT).alias("profit_per_share"),
        (profit.cast(AMOUNT) * F.col("lot_size")).try_cast(AMOUNT).alias("total_paper_profit"),
    )


# Reference SQL (DuckDB): every pair of strikes of a snapshot, then the profitable ones.
CURRENT_QUOTES_SQL = """
SELECT * FROM option_quotes
WHERE symbol IS NOT NULL AND expiry IS NOT NULL AND strike IS NOT NULL AND quote_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, expiry, quote_time, strike ORDER BY quote_id DESC) = 1
"""

BOX_SPREADS_SQL = f"""
WITH q AS ({CURRENT_QUOTES_SQL}), pairs AS (
  SELECT l.quote_time, l.symbol, l.expiry, l.strike AS strike_low, h.strike AS strike_high,
         l.call_ask AS buy_low_ce, h.call_bid AS sell_high_ce, h.put_ask AS buy_high_pe,
         l.put_bid AS sell_low_pe, l.call_ask - h.call_bid + h.put_ask - l.put_bid AS net_exec_cost, l.lot_size
  FROM q l JOIN q h USING (symbol, expiry, quote_time)
  WHERE l.strike < h.strike AND l.call_ask > 0 AND h.call_bid > 0 AND h.put_ask > 0 AND l.put_bid > 0
)
SELECT * EXCLUDE (lot_size), strike_high - strike_low - net_exec_cost AS profit_per_share,
       (strike_high - strike_low - net_exec_cost) * lot_size AS total_paper_profit
FROM pairs WHERE strike_high - strike_low - net_exec_cost > 0
"""


def price_trend(quotes: DataFrame) -> DataFrame:
    """Each underlying's first, highest, lowest and last price of every day, and the change from its day before.

    Of several quotes at one moment, the one with the earliest expiry and then the lowest strike counts.
    """
    priced = quotes.where("spot_price IS NOT NULL")
    first = F.struct("quote_time", "expiry", "strike")
    last = F.struct("quote_time", (-F.unix_date("expiry")).alias("e"), (-F.col("strike")).alias("s"))
    daily = priced.groupBy("symbol", F.to_date("quote_time").alias("date")).agg(
        F.min_by("spot_price", first).alias("open"), F.max("spot_price").alias("high"),
        F.min("spot_price").alias("low"), F.max_by("spot_price", last).alias("close"),
    )
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    return daily.withColumn("change", (F.col("close") - before).cast(AMOUNT))


PRICE_TREND_SQL = f"""
WITH q AS (
  SELECT *, CAST(quote_time AS DATE) AS day FROM ({CURRENT_QUOTES_SQL}) WHERE spot_price IS NOT NULL
), d AS (
  SELECT symbol, day AS date, first(spot_price ORDER BY quote_time, expiry, strike) AS open, max(spot_price) AS high,
         min(spot_price) AS low, first(spot_price ORDER BY quote_time DESC, expiry, strike) AS close
  FROM q GROUP BY 1, 2
)
SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change FROM d
"""


def box_spread_lifetimes(quotes: DataFrame) -> DataFrame:
    """Unbroken runs of a day's snapshots in which a pair of strikes was on offer at a profit."""
    day = ["symbol", "expiry", "date"]
    pair = [*day, "strike_low", "strike_high"]
    snapshots = (
        quotes.select(*SNAPSHOT).distinct().withColumn("date", F.to_date("quote_time"))
        .withColumn("_place", F.row_number().over(Window.partitionBy(*day).orderBy("quote_time")))
    )
    found = F.row_number().over(Window.partitionBy(*pair).orderBy("quote_time"))
    return (
        box_spreads(quotes).join(snapshots, SNAPSHOT)
        .withColumn("_run", F.col("_place") - found)  # the same as long as no snapshot is missing
        .groupBy(*pair, "_run")
        .agg(
            F.min("quote_time").alias("first_seen"), F.max("quote_time").alias("last_seen"),
            F.count(F.lit(1)).alias("snapshots"), F.max("profit_per_share").alias("best_profit_per_share"),
        )
        .drop("date", "_run")
    )


BOX_SPREAD_LIFETIMES_SQL = f"""
WITH s AS (
  SELECT DISTINCT symbol, expiry, quote_time,
         dense_rank() OVER (PARTITION BY symbol, expiry, quote_time::DATE ORDER BY quote_time) AS place
  FROM ({CURRENT_QUOTES_SQL})
), f AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY symbol, expiry, quote_time::DATE, strike_low, strike_high ORDER BY quote_time) AS run
  FROM ({BOX_SPREADS_SQL}) JOIN s USING (symbol, expiry, quote_time)
)
SELECT symbol, expiry, strike_low, strike_high, min(quote_time) AS first_seen, max(quote_time) AS last_seen,
       count(*) AS snapshots, max(profit_per_share) AS best_profit_per_share
FROM f GROUP BY symbol, expiry, quote_time::DATE, strike_low, strike_high, run
"""


def spread_signals(spreads: DataFrame, window: int = 10) -> DataFrame:
    """BUY, SELL or HOLD for every box spread, each symbol's spreads being one series in time."""
    trades = spreads.withColumns({
        "date": F.to_date("quote_time"), "timestamp": F.date_format("quote_time", "HH:mm:ss.SSSSSS"),
    })
    found = sequence_signals(trades, [window], tiebreak=["expiry", "strike_low", "strike_high"])
    return found.select(
        "quote_time", "symbol", "expiry", "strike_low", "strike_high", "profit_per_share",
        F.col(f"_sd{window}").alias("rolling_sd"), F.col(f"_sig{window}").alias("signal"),
    )


#: Volatilities that are looked for, and how often their range is halved.
LOWEST, HIGHEST, HALVINGS = 0.01, 5.0, 50
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _option_value(side, spot, strike, rate, years, volatility):
    """Black-Scholes value of a European call (``side`` 1) or put (-1) without dividends."""
    spread = volatility * np.sqrt(years)
    upper = (np.log(spot / strike) + rate * years) / spread + spread / 2

    def normal(x):
        return _erfc(-x / math.sqrt(2)).astype(float) / 2

    return side * (spot * normal(side * upper) - strike * np.exp(-rate * years) * normal(side * (upper - spread)))


@F.pandas_udf(T.DoubleType())
def implied_volatility(
    side: pd.Series, price: pd.Series, spot: pd.Series, strike: pd.Series, rate: pd.Series, years: pd.Series
) -> pd.Series:
    """The volatility at which an option is worth ``price``; NULL if there is none or an input is NULL."""
    given = pd.concat([side, price, spot, strike, rate, years], axis=1).astype(float)
    out = pd.Series(np.nan, index=given.index)
    side, price, *terms = given.dropna().to_numpy().T
    low, high = np.full(len(price), LOWEST), np.full(len(price), HIGHEST)
    exists = (_option_value(side, *terms, low) <= price) & (price <= _option_value(side, *terms, high))
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        below = _option_value(side, *terms, middle) < price
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    out[given.notna().all(axis=1)] = np.where(exists, (low + high) / 2, np.nan)
    return out


def volatility_surface(quotes: DataFrame) -> DataFrame:
    """Each day's last quote of every option, with the volatility that its price implies.

    The option out of the money is taken: the call from the spot price up, else the put.
    """
    values = ["spot_price", "call_bid", "call_ask", "put_bid", "put_ask"]
    closing = quotes.groupBy("symbol", "expiry", F.to_date("quote_time").alias("date"), "strike").agg(
        F.max(F.struct("quote_time", *values, "risk_free_rate")).alias("_last")
    ).select("symbol", "expiry", "date", "strike", "_last.*")
    call = F.col("strike") >= F.col("spot_price")
    bid, ask = (F.when(call, F.col(f"call_{s}")).otherwise(F.col(f"put_{s}")).cast("double") for s in ("bid", "ask"))
    days = F.date_diff("expiry", "date")
    usable = (F.col("spot_price") > 0) & (F.col("strike") > 0) & (bid > 0) & (ask > 0) & (days > 0)
    volatility = implied_volatility(
        F.when(call, 1.0).otherwise(-1.0), F.when(usable, (bid + ask) / 2), F.col("spot_price").cast("double"),
        F.col("strike").cast("double"), F.col("risk_free_rate").cast("double"), days / F.lit(365.0),
    )
    return closing.select("symbol", "expiry", "date", "strike", "quote_time", *values, volatility.alias("volatility"))


def implied_volatility_trend(surface: DataFrame) -> DataFrame:
    """Per symbol, expiry and day: volatility at the money, its change from the day before, and the mean.

    At the money is the strike nearest to the spot price among those with a volatility.
    """
    distance = F.struct(F.abs(F.col("strike") - F.col("spot_price")), "strike")
    daily = surface.where("volatility IS NOT NULL").groupBy("symbol", "expiry", "date").agg(
        F.count(F.lit(1)).alias("strikes"), F.avg("volatility").alias("mean_volatility"),
        F.min_by("volatility", distance).alias("volatility"),
    )
    before = F.lag("volatility").over(Window.partitionBy("symbol", "expiry").orderBy("date"))
    return daily.withColumn("change", F.col("volatility") - before)
