"""How profits vary over time: unusual trades, bad days and changes of volatility."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlog.operators.sequence import with_trade_index
from spreadlog.session import materialize

PPS = "profit_per_share"
#: Items that a sketch of one symbol and day keeps on its lowest level; ranks are then off by about 0.4%.
SKETCH_SIZE = 800


# Unusual profits: an exponentially weighted mean and variance of all earlier trades.

def block_step(values: np.ndarray, keep: float) -> tuple[float, ...]:
    """What a block of trades does to the mean and variance that it starts from.

    With m the starting mean less the block's first value, the new mean is
    p m + a plus that value, and the new variance p v + c - 2 b m + e m^2.
    """
    p, a, b, c, e, add = 1.0, 0.0, 0.0, 0.0, 0.0, 1 - keep
    for y in (values - values[0]).tolist():
        u = y - a
        c, b, e = keep * (c + add * u * u), keep * (b + add * u * p), keep * (e + add * p * p)
        p, a = keep * p, a + add * u
    return float(values[0]), p, a, b, c, e


def unusual_profit_scores(records: DataFrame, keep: float = 0.94, block_rows: int = 1 << 16) -> DataFrame:
    """Each trade's distance from its symbol's recent profits, in their deviations.

    Every trade moves the symbol's mean and variance, so each value depends on
    all trades before it.  A symbol is therefore cut into blocks.  Each block
    sums up what it does to any mean and variance; these steps, one per
    block, are joined in order; then all blocks run from their true start.
    ``keep`` is the weight that older trades keep; the result doesn't depend
    on ``block_rows``.  Trades without a profit per share are left out.
    """
    trades = with_trade_index(records.where(F.col(PPS).isNotNull()).select("id", "symbol", "date", "timestamp", PPS))
    trades = materialize(trades.withColumn("_block", F.floor(F.col("trade_index") / block_rows)))
    # Symbols that are NULL form a series too; the text key keeps them in joins.
    series = F.coalesce(F.concat(F.lit("="), "symbol"), F.lit("-"))
    trades = trades.withColumn("_series", series)

    def steps(keys: tuple, block: pd.DataFrame) -> pd.DataFrame:
        values = block.sort_values("trade_index")["x"].to_numpy()
        return pd.DataFrame([(*keys, *block_step(values, keep))], columns=["_series", "_block", *"fpabce"])

    def starts(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks, found = blocks.sort_values("_block"), []
        mean, variance = float(blocks["f"].iloc[0]), 0.0
        for f, p, a, b, c, e in blocks[list("fpabce")].itertuples(index=False):
            found.append((mean, variance))
            m = mean - f
            mean, variance = p * m + a + f, max(0.0, p * variance + c - 2 * b * m + e * m * m)
        return blocks[["_series", "_block"]].assign(mean=[m for m, _ in found], variance=[v for _, v in found])

    def scores(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("trade_index")
        mean, variance, before = block["mean"].iloc[0], block["variance"].iloc[0], []
        for x in block["x"].tolist():
            before.append((mean, math.sqrt(variance)))
            d = x - mean
            mean, variance = mean + (1 - keep) * d, keep * (variance + (1 - keep) * d * d)
        return pd.DataFrame({"_series": block["_series"], "trade_index": block["trade_index"], "expected": [m for m, _ in before], "spread": [s for _, s in before]})

    numbers = trades.select("_series", "_block", "trade_index", F.col(PPS).cast("double").alias("x"))
    fields = ", ".join(f"{c} double" for c in "fpabce")
    summed = numbers.groupBy("_series", "_block").applyInPandas(steps, f"_series string, _block long, {fields}")
    begun = summed.groupBy("_series").applyInPandas(starts, "_series string, _block long, mean double, variance double")
    found = numbers.join(begun, ["_series", "_block"]).groupBy("_series", "_block").applyInPandas(
        scores, "_series string, trade_index long, expected double, spread double"
    )
    later = F.col("trade_index") > 0
    return trades.join(found, ["_series", "trade_index"]).select(
        "id", "symbol", PPS, F.when(later, F.col("expected")).alias("expected_profit"),
        F.when(later, F.col("spread")).alias("deviation"),
        F.when(later & (F.col("spread") > 0), (F.col(PPS).cast("double") - F.col("expected")) / F.col("spread")).alias("score"),
    )


# Profit at risk: mergeable summaries of every symbol and day.

def daily_profit_sketches(records: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per symbol and date: n_values and a KLL sketch of the day's paper profits (NULL without any)."""
    profit = F.col("total_paper_profit")
    # Sketches hold whole millionths, so what they return is one of the values.
    millionths = (profit * 1_000_000).cast("long")
    return records.where(F.col("date").isNotNull()).groupBy("symbol", "date").agg(
        F.count(profit).alias("n_values"), F.when(F.count(profit) > 0, F.kll_sketch_agg_bigint(millionths, size)).alias("sketch")
    )


def profit_at_risk(sketches: DataFrame, days: int = 30, share: float = 0.05, size: int = SKETCH_SIZE) -> DataFrame:
    """Per symbol and date of ``sketches``: the profit that ``share`` of the last ``days`` days' trades don't exceed.

    Only the daily summaries are read.  The answer is a profit that occurred.
    """
    asked = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    # A day counts for itself and the following ones, as far as the symbol has rows on them.
    spread = sketches.select("symbol", "n_values", "sketch", F.col("date").alias("_day"), asked.alias("_later")).select(
        "symbol", F.date_add("_day", F.col("_later")).alias("date"), "n_values", "sketch", (F.col("_later") == 0).alias("_own")
    )
    merged = spread.groupBy("symbol", "date").agg(
        F.max("_own").alias("_own"), F.sum("n_values").alias("n_values"), F.kll_merge_agg_bigint("sketch", size).alias("_all")
    ).where("_own")
    value = F.kll_sketch_get_quantile_bigint("_all", F.lit(share)) / F.lit(1_000_000).cast("decimal(7,0)")
    return merged.select("symbol", "date", "n_values", F.when(F.col("n_values") > 0, value).cast("decimal(18,6)").alias("profit_at_risk"))


# Volatility regimes: the cheapest way to cut a symbol's days into steady stretches.

def cheapest_cuts(
    trades: list[int], sums: list[int], squares: list[int], scale: int, least_trades: int = 10, least_variance: float = 1e-4
) -> list[int]:
    """First day of each regime, given each day's trades and the sums of their values and squares, as whole numbers.

    Values are in parts of 1 / ``scale``.  A regime of k trades with variance
    v costs k ln(v), and each regime three times the logarithm of all trades.
    """
    n, s, q = ([0, *np.cumsum(np.array(x, object)).tolist()] for x in (trades, sums, squares))
    price, days = 3 * math.log(max(1, n[-1])), len(trades)
    if n[-1] < 2 * least_trades:
        return [0]
    counts = np.array(n, float)
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, days + 1):
        choices = []
        for start in range(end):
            k = n[end] - n[start]
            if k < least_trades:
                break
            if best[start] is None:
                continue
            spread = k * (q[end] - q[start]) - (s[end] - s[start]) ** 2
            variance = max(least_variance, spread / (k * scale) ** 2)
            cost, regimes, cuts = best[start]
            choices.append((cost + k * math.log(variance) + price, regimes + 1, cuts, start))
        if not choices:
            best.append(None)
            continue
        least = min(c[0] for c in choices)
        near = [c for c in choices if c[0] <= least + 1e-9 * max(1.0, counts[end])]
        cost, regimes, cuts, start = min(near, key=lambda c: (c[1], [*c[2], c[3]]))
        best.append((cost, regimes, [*cuts, start]))
    return best[days][2]


def volatility_regimes(records: DataFrame) -> DataFrame:
    """Stretches of days over which a symbol's profit per share varied steadily.

    Trades are summed up per symbol and day first, so a task gets one row per
    day of a symbol, however many trades it has.
    """
    scale, value = 1_000_000, F.col(PPS)
    whole = (value * scale).cast("decimal(18,0)")
    daily = records.where(value.isNotNull() & F.col("date").isNotNull()).groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(whole).cast("string").alias("total"),
        F.sum((whole * whole).cast("decimal(38,0)")).cast("string").alias("squares"),
    )

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        trades, sums, squares = days["trades"].tolist(), [int(x) for x in days["total"]], [int(x) for x in days["squares"]]
        cuts, rows = cheapest_cuts(trades, sums, squares, scale), []
        for a, b in zip(cuts, [*cuts[1:], len(days)]):
            k = sum(trades[a:b])
            spread = k * sum(squares[a:b]) - sum(sums[a:b]) ** 2
            rows.append((days["symbol"][0], days["date"][a], days["date"][b - 1], k, math.sqrt(spread) / (k * scale)))
        return pd.DataFrame(rows, columns=["symbol", "first_date", "last_date", "trades", "deviation"])

    return daily.groupBy("symbol").applyInPandas(
        split, "symbol string, first_date date, last_date date, trades long, deviation double"
    )
