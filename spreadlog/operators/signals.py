"""Rolling-volatility signals over each symbol's trade sequence.

For a window of ``w`` trades:

* ``rolling_sd`` - sample standard deviation (divisor w - 1) of
  ``profit_per_share`` over this trade and the w - 1 before it; NULL unless
  all w values exist and are non-NULL.
* ``signal`` - BUY when the variance of the window ending here is lower
  than that of the window ending at the previous trade, SELL when higher,
  HOLD when equal or when either window is incomplete.

The comparison is exact.  With ``a`` the value entering, ``b`` the value
leaving and ``M`` the sum of the w - 1 values both windows share,

    w (w - 1) (var_now - var_before) = (a - b) ((w - 1)(a + b) - 2 M)

so the sign of the change is the product of two signs computed in DECIMAL
arithmetic.  Differencing two floating-point deviations instead turns
unchanged windows into spurious BUY / SELL signals.

Windows run inside (symbol, block) partitions from ``operators.sequence``,
so no task holds more than one block of one symbol's trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlog.functions.columns import exact_avg, r2, r4, session_of, sign_of
from spreadlog.operators.sequence import (
    DEFAULT_BLOCK_ROWS,
    block_window,
    own_rows,
    running_max_by_series,
    with_halo,
    with_trade_index,
)
from spreadlog.operators.reports import avg_sql
from spreadlog.operators.timeline import with_running_total
from spreadlog.session import materialize

PPS = "profit_per_share"


def _window_columns(w: int) -> dict[str, Column]:
    if w < 2:
        raise ValueError("a rolling window needs at least two trades")
    spec = block_window()
    pps = F.col(PPS)
    frame = spec.rowsBetween(-(w - 1), 0)
    shared = spec.rowsBetween(-(w - 1), -1)
    both = spec.rowsBetween(-w, 0)
    a, b, m = pps, F.lag(pps, w).over(spec), F.sum(pps).over(shared)
    change = sign_of(a - b) * sign_of(F.lit(w - 1) * (a + b) - F.lit(2) * m)
    full = F.count(pps).over(both) == F.lit(w + 1)
    return {
        f"_sd{w}": F.when(F.count(pps).over(frame) == F.lit(w), F.stddev_samp(pps).over(frame)),
        f"_chg{w}": F.when(full, change),
    }


def _signal(change: Column) -> Column:
    return (
        F.when(change < 0, F.lit("BUY")).when(change > 0, F.lit("SELL")).otherwise(F.lit("HOLD"))
    )


def sequence_signals(
    records: DataFrame,
    windows: Sequence[int] = (10,),
    block_rows: int = DEFAULT_BLOCK_ROWS,
    previous_signal: bool = False,
    direction: bool = False,
    tiebreak: Sequence[str] = ("id",),
) -> DataFrame:
    """Adds ``trade_index`` and, per window w, ``_sd{w}``, ``_sig{w}`` (and on request
    ``_dir{w}``, the change of the deviation, and ``_prev{w}``, the previous trade's
    signal).  ``tiebreak`` names
    the columns ordering trades with equal date and time (the record id by default).
    """
    windows = list(windows)
    halo = max(windows) + (1 if (previous_signal or direction) else 0)
    framed = with_halo(with_trade_index(records, tiebreak=tiebreak), halo, block_rows)
    cols: dict[str, Column] = {}
    for w in windows:
        cols.update(_window_columns(w))
    framed = framed.withColumns(cols)
    framed = framed.withColumns({f"_sig{w}": _signal(F.col(f"_chg{w}")) for w in windows})
    later: dict[str, Column] = {}
    for w in windows:
        if direction:
            diff = F.col(f"_sd{w}") - F.lag(f"_sd{w}", 1).over(block_window())
            later[f"_dir{w}"] = F.when(
                F.col(f"_chg{w}").isNotNull(),
                F.when(F.col(f"_chg{w}") == 0, F.lit(0.0)).otherwise(diff),
            )
        if previous_signal:
            later[f"_prev{w}"] = F.lag(f"_sig{w}", 1).over(block_window())
    if later:
        framed = framed.withColumns(later)
    return own_rows(framed).drop(*[f"_chg{w}" for w in windows])


def _chosen(records: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    return records if symbols is None else records.where(F.col("symbol").isin(list(symbols)))


def rolling_sd(records: DataFrame, window: int = 10, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All record columns plus ``rolling_sd`` over the last ``window`` trades."""
    seq = sequence_signals(records, [window], block_rows)
    return seq.select(*records.columns, F.col(f"_sd{window}").alias("rolling_sd"))


def sd_direction(records: DataFrame, window: int = 10, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All record columns plus ``rolling_sd`` and its change from the previous trade.

    The change is exactly 0 whenever the variance did not change.
    """
    seq = sequence_signals(records, [window], block_rows, direction=True)
    return seq.select(
        *records.columns,
        F.col(f"_sd{window}").alias("rolling_sd"),
        F.col(f"_dir{window}").alias("sd_direction"),
    )


def trade_signals(
    records: DataFrame,
    window: int = 10,
    symbols: Sequence[str] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """All record columns of the chosen symbols plus ``rolling_sd`` and ``signal``."""
    seq = sequence_signals(_chosen(records, symbols), [window], block_rows)
    return seq.select(
        *records.columns,
        F.col(f"_sd{window}").alias("rolling_sd"),
        F.col(f"_sig{window}").alias("signal"),
    )


def indexed_signals(
    records: DataFrame,
    window: int = 10,
    symbols: Sequence[str] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Like ``trade_signals`` plus ``trade_index`` and ``prev_signal``."""
    seq = sequence_signals(_chosen(records, symbols), [window], block_rows, previous_signal=True)
    return seq.select(
        *records.columns,
        "trade_index",
        F.col(f"_sd{window}").alias("rolling_sd"),
        F.col(f"_sig{window}").alias("signal"),
        F.col(f"_prev{window}").alias("prev_signal"),
    )


def signal_backtest(records: DataFrame, window: int = 10, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Whether the signals pay: each day's and all earlier profit of the trades they say to take, beside all trades.

    A trade is taken if the latest signal before it, HOLD aside, is BUY.  One
    row per symbol and date; a NULL date comes after all others.
    """
    seq = sequence_signals(records, [window], block_rows, previous_signal=True)
    before, place = F.col(f"_prev{window}"), F.col("trade_index") * 2
    # The latest of the marks is the largest one; it is odd after a BUY.
    mark = F.when(before == "BUY", place + 1).when(before == "SELL", place)
    marked = running_max_by_series(seq.withColumn("_mark", mark), "_mark", "_latest", block_rows)
    taken, profit = F.coalesce(F.col("_latest") % 2 == 1, F.lit(False)), F.coalesce("total_paper_profit", F.lit(0))
    daily = marked.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(taken).alias("taken_trades"),
        F.sum(F.when(taken, profit).otherwise(0)).alias("_taken"), F.sum(profit).alias("_all"),
    )
    so_far = Window.partitionBy("symbol").orderBy(F.col("date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "symbol", "date", "trades", "taken_trades", r2("_taken").alias("taken_profit"),
        r2(F.sum("_taken").over(so_far)).alias("cumulative_taken"), r2(F.sum("_all").over(so_far)).alias("cumulative_all"),
    )


def signal_counts(signals: DataFrame) -> DataFrame:
    """How often each signal occurs per symbol."""
    return (
        signals.groupBy("symbol", "signal")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("symbol").asc_nulls_last(), F.col("count").desc(), "signal")
    )


def buy_profit_by_tier(signals: DataFrame) -> DataFrame:
    """Unrounded average profit per share of BUY trades per symbol and (non-NULL) tier."""
    return (
        signals.where((F.col("signal") == "BUY") & F.col("irr_tier").isNotNull())
        .groupBy("symbol", "irr_tier")
        .agg((F.sum(PPS).cast("double") / F.nullif(F.count(PPS), F.lit(0))).alias("avg_profit_per_share"))
        .orderBy(F.col("symbol").asc_nulls_last(), F.col("avg_profit_per_share").desc_nulls_last(),
                 "irr_tier")
    )


def mean_rolling_sd(signals: DataFrame) -> DataFrame:
    """Average of each symbol's non-NULL rolling deviations (the chart baseline)."""
    return (
        signals.groupBy("symbol")
        .agg(F.avg("rolling_sd").alias("mean_sd"))
        .orderBy(F.col("symbol").asc_nulls_last())
    )


def signal_series(indexed: DataFrame) -> DataFrame:
    """Chart series: trade position, profit, deviation and BUY / SELL markers."""
    pps = F.col(PPS)
    return indexed.select(
        "symbol",
        "trade_index",
        PPS,
        "rolling_sd",
        F.when(F.col("signal") == "BUY", pps).alias("buy_marker"),
        F.when(F.col("signal") == "SELL", pps).alias("sell_marker"),
    )


SIGNAL_TABLE_COLUMNS = [
    "date", "timestamp", "symbol", "strike_low", "strike_high", PPS, "rolling_sd", "signal",
]


def display_columns(signals: DataFrame) -> DataFrame:
    """Signal-table projection: profit to 4 and deviation to 6 places, half to even."""
    return signals.withColumns({
        PPS: F.bround(PPS, 4).cast("decimal(18,4)"),
        "rolling_sd": F.bround("rolling_sd", 6),
    })


def _display_order() -> list[Column]:
    return [
        F.col("symbol").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
        F.col("timestamp").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]


def signal_table(signals: DataFrame) -> DataFrame:
    """One display row per trade, all symbols together, in symbol and trade order."""
    return (
        display_columns(signals).orderBy(*_display_order()).select(*SIGNAL_TABLE_COLUMNS)
    )


def signal_head(
    records: DataFrame, n: int = 20, window: int = 10, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """First ``n`` rows of the signal table.

    Rows are ordered by symbol first, so every trade a head row's window
    looks back at is itself a head row: the head is taken with a top-n
    before any window runs, and signals are computed over those ``n`` trades.
    """
    head = records.orderBy(*_display_order()).limit(n)
    return signal_table(trade_signals(head, window, block_rows=block_rows))


def signal_sample(signals: DataFrame, signal: str = "BUY", n: int = 10) -> DataFrame:
    """First ``n`` rows of the signal table carrying ``signal``; signals set on full series."""
    return (
        display_columns(signals.where(F.col("signal") == signal))
        .orderBy(*_display_order())
        .limit(n)
        .select(*SIGNAL_TABLE_COLUMNS)
    )


def signal_window_sweep(
    records: DataFrame, windows: Sequence[int] = (5, 10, 20), block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Deviation and signal of every trade for several windows, computed in one pass."""
    seq = sequence_signals(records, windows, block_rows)
    per_window = F.array(*[
        F.struct(
            F.lit(w).alias("window"),
            F.col(f"_sd{w}").alias("rolling_sd"),
            F.col(f"_sig{w}").alias("signal"),
        )
        for w in windows
    ])
    return seq.select("id", "symbol", F.inline(per_window)).select(
        "id", "window", "symbol", "rolling_sd", "signal"
    )


def signal_transition_counts(indexed: DataFrame) -> DataFrame:
    """How often each signal follows each signal on consecutive trades of a symbol."""
    return (
        indexed.where(F.col("prev_signal").isNotNull())
        .groupBy("symbol", F.col("prev_signal").alias("from_signal"), F.col("signal").alias("to_signal"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("symbol").asc_nulls_last(), "from_signal", "to_signal")
    )


def signal_streaks(indexed: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Maximal runs of consecutive trades with one signal: start position and length.

    A run's start is carried across blocks from a per-block table, which
    reads the run starts a second time; the run starts are therefore
    checkpointed once instead of recomputing the signal sequence.
    """
    starts = indexed.select(
        "symbol",
        "trade_index",
        "signal",
        F.when(
            F.col("prev_signal").isNull() | (F.col("prev_signal") != F.col("signal")),
            F.col("trade_index"),
        ).alias("_start"),
    )
    runs = running_max_by_series(materialize(starts), "_start", "start_index", block_rows)
    return (
        runs.groupBy("symbol", "start_index")
        .agg(F.min("signal").alias("signal"), F.count(F.lit(1)).alias("length"))
        .select("symbol", "start_index", "signal", "length")
        .orderBy(F.col("symbol").asc_nulls_last(), "start_index")
    )


def session_signal_counts(signals: DataFrame) -> DataFrame:
    """Signal counts per trading session and symbol."""
    return (
        signals.groupBy(session_of("timestamp").alias("session"), "symbol", "signal")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("symbol").asc_nulls_last(), "session", "signal")
    )


def end_of_day_signal(indexed: DataFrame) -> DataFrame:
    """Each symbol's last trade of every (non-NULL) day with its deviation and signal."""
    last = F.max_by(
        F.struct("id", "timestamp", PPS, "rolling_sd", "signal"), F.col("trade_index")
    )
    return (
        indexed.where(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(last.alias("_last"))
        .select("symbol", "date", "_last.id", "_last.timestamp", f"_last.{PPS}",
                "_last.rolling_sd", "_last.signal")
        .orderBy(F.col("symbol").asc_nulls_last(), "date")
    )


def daily_symbol_scorecard(signals: DataFrame) -> DataFrame:
    """Per symbol and day: trades, daily and running profit, and trades per signal."""
    def n_with(s: str) -> Column:
        return F.count(F.when(F.col("signal") == s, 1))

    daily = signals.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("total_paper_profit").alias("_day"),
        n_with("BUY").alias("buy_trades"),
        n_with("SELL").alias("sell_trades"),
        n_with("HOLD").alias("hold_trades"),
    )
    return (
        with_running_total(daily)
        .select("symbol", "date", "trades", r2("_day").alias("daily_profit"),
                r2("_cum").alias("cumulative_profit"), "buy_trades", "sell_trades", "hold_trades")
        .orderBy(F.col("symbol").asc_nulls_last(), F.col("date").asc_nulls_last())
    )


def strike_pair_signal_profit(signals: DataFrame) -> DataFrame:
    """Per strike pair: trades, BUY trades, and average profit per share of each."""
    buy = F.col("signal") == "BUY"
    return (
        signals.groupBy("symbol", "strike_low", "strike_high")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(buy, 1)).alias("buy_trades"),
            r4(exact_avg(PPS)).alias("avg_pps_all"),
            r4(exact_avg(F.when(buy, F.col(PPS)))).alias("avg_pps_buy"),
        )
        .orderBy(*[F.col(c).asc_nulls_last() for c in ("symbol", "strike_low", "strike_high")])
    )


def _profit_change_with_id(records: DataFrame, block_rows: int) -> DataFrame:
    seq = with_halo(with_trade_index(records), 1, block_rows)
    seq = own_rows(seq.withColumn("prev_profit", F.lag(PPS, 1).over(block_window())))
    return seq.select(
        "date", "timestamp", "symbol", PPS, "prev_profit",
        r4(F.col(PPS) - F.col("prev_profit")).alias("profit_change"),
        "id",
    )


def profit_change(records: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each trade's profit per share against the symbol's previous trade (across days)."""
    return _profit_change_with_id(records, block_rows).drop("id")


def profit_change_head(records: DataFrame, n: int = 10) -> DataFrame:
    """Profit change of the first ``n`` trades in symbol and trade order.

    The previous trade of a head trade is itself in the head, so the top-n
    runs first and the lag runs over ``n`` rows only.
    """
    head = records.orderBy(*_display_order()).limit(n)
    return (
        _profit_change_with_id(head, DEFAULT_BLOCK_ROWS)
        .orderBy(*_display_order())
        .drop("id")
    )


# Reference SQL (DuckDB) over a view named trade_records.  These use plain
# per-symbol windows, an independent statement of the same rules.

_ORDER = "PARTITION BY symbol ORDER BY date ASC NULLS LAST, timestamp ASC NULLS LAST, id"
_RECORD_COLS = (
    "id, date, timestamp, symbol, expiry, strike_low, strike_high, buy_low_ce, sell_high_ce, "
    "buy_high_pe, sell_low_pe, net_exec_cost, theoretical_value, irr_tier, target_mismatch, "
    "profit_per_share, total_paper_profit, file_name, created_at"
)


def _signals_sql(w: int = 10, source: str = "trade_records") -> str:
    """SELECT of every record column plus trade_index, rolling_sd, sd_direction, signal."""
    frame = f"({_ORDER} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
    return f"""
SELECT {_RECORD_COLS}, trade_index, rolling_sd,
       CASE WHEN c_both = {w + 1} THEN
         CASE WHEN chg = 0 THEN 0.0 ELSE rolling_sd - lag(rolling_sd) OVER ({_ORDER}) END
       END AS sd_direction,
       CASE WHEN c_both = {w + 1} AND chg < 0 THEN 'BUY'
            WHEN c_both = {w + 1} AND chg > 0 THEN 'SELL' ELSE 'HOLD' END AS signal
FROM (
  SELECT *, sign(profit_per_share - b) * sign({w - 1} * (profit_per_share + b) - 2 * m) AS chg
  FROM (
    SELECT t.*,
      row_number() OVER ({_ORDER}) - 1 AS trade_index,
      CASE WHEN count(profit_per_share) OVER {frame} = {w}
           THEN stddev_samp(profit_per_share) OVER {frame} END AS rolling_sd,
      count(profit_per_share) OVER ({_ORDER} ROWS BETWEEN {w} PRECEDING AND CURRENT ROW) AS c_both,
      lag(profit_per_share, {w}) OVER ({_ORDER}) AS b,
      sum(profit_per_share) OVER ({_ORDER} ROWS BETWEEN {w - 1} PRECEDING AND 1 PRECEDING) AS m
    FROM {source} t
  ) x
) y
"""


ROLLING_SD_SQL = f"SELECT {_RECORD_COLS}, rolling_sd FROM ({_signals_sql()}) s"

SD_DIRECTION_SQL = f"SELECT {_RECORD_COLS}, rolling_sd, sd_direction FROM ({_signals_sql()}) s"

TRADE_SIGNALS_SQL = f"SELECT {_RECORD_COLS}, rolling_sd, signal FROM ({_signals_sql()}) s"

SIGNAL_COUNTS_SQL = f"""
SELECT symbol, signal, count(*) AS count FROM ({_signals_sql()}) s
GROUP BY 1, 2 ORDER BY symbol NULLS LAST, count DESC
"""

BUY_PROFIT_BY_TIER_SQL = f"""
SELECT symbol, irr_tier, CAST(avg(profit_per_share) AS DOUBLE) AS avg_profit_per_share
FROM ({_signals_sql()}) s WHERE signal = 'BUY' AND irr_tier IS NOT NULL
GROUP BY 1, 2 ORDER BY symbol NULLS LAST, avg_profit_per_share DESC
"""

MEAN_ROLLING_SD_SQL = f"""
SELECT symbol, avg(rolling_sd) AS mean_sd FROM ({_signals_sql()}) s GROUP BY symbol
"""

SIGNAL_SERIES_SQL = f"""
SELECT symbol, trade_index, profit_per_share, rolling_sd,
       CASE WHEN signal = 'BUY' THEN profit_per_share END AS buy_marker,
       CASE WHEN signal = 'SELL' THEN profit_per_share END AS sell_marker
FROM ({_signals_sql()}) s
"""

_DISPLAY = (
    "date, timestamp, symbol, strike_low, strike_high, "
    "CAST(round_even(profit_per_share, 4) AS DECIMAL(18,4)) AS profit_per_share, "
    "round_even(rolling_sd, 6) AS rolling_sd, signal"
)
_DISPLAY_ORDER = "symbol NULLS LAST, date NULLS LAST, timestamp NULLS LAST, id"

SIGNAL_TABLE_SQL = f"SELECT {_DISPLAY} FROM ({_signals_sql()}) s ORDER BY {_DISPLAY_ORDER}"

SIGNAL_HEAD_SQL = f"SELECT {_DISPLAY} FROM ({_signals_sql()}) s ORDER BY {_DISPLAY_ORDER} LIMIT 20"

SIGNAL_SAMPLE_SQL = f"""
SELECT {_DISPLAY} FROM ({_signals_sql()}) s WHERE signal = 'BUY' ORDER BY {_DISPLAY_ORDER} LIMIT 10
"""

SIGNAL_WINDOW_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT id, {w} AS window, symbol, rolling_sd, signal FROM ({_signals_sql(w)}) s{w}"
    for w in (5, 10, 20)
)

SIGNAL_TRANSITION_COUNTS_SQL = f"""
SELECT symbol, from_signal, signal AS to_signal, count(*) AS count
FROM (SELECT *, lag(signal) OVER ({_ORDER}) AS from_signal FROM ({_signals_sql()}) s) x
WHERE from_signal IS NOT NULL GROUP BY 1, 2, 3
"""

SIGNAL_STREAKS_SQL = f"""
WITH s AS (
  SELECT symbol, trade_index, signal,
         CASE WHEN lag(signal) OVER ({_ORDER}) IS DISTINCT FROM signal THEN 1 ELSE 0 END AS start
  FROM ({_signals_sql()}) s
), r AS (
  SELECT *, sum(start) OVER (PARTITION BY symbol ORDER BY trade_index
                             ROWS UNBOUNDED PRECEDING) AS run FROM s
)
SELECT symbol, min(trade_index) AS start_index, min(signal) AS signal, count(*) AS length
FROM r GROUP BY symbol, run
"""

SESSION_SIGNAL_COUNTS_SQL = f"""
SELECT CASE WHEN substring(timestamp, 1, 2) IN ('09', '10') THEN 'Morning Session'
            ELSE 'Afternoon Session' END AS session, symbol, signal, count(*) AS count
FROM ({_signals_sql()}) s GROUP BY 1, 2, 3
"""

END_OF_DAY_SIGNAL_SQL = f"""
SELECT symbol, date, id, timestamp, profit_per_share, rolling_sd, signal
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY trade_index DESC) AS rn
      FROM ({_signals_sql()}) s WHERE date IS NOT NULL) x
WHERE rn = 1
"""

DAILY_SYMBOL_SCORECARD_SQL = f"""
WITH d AS (
  SELECT symbol, date, count(*) AS trades, sum(total_paper_profit) AS s,
         count(CASE WHEN signal = 'BUY' THEN 1 END) AS buy_trades,
         count(CASE WHEN signal = 'SELL' THEN 1 END) AS sell_trades,
         count(CASE WHEN signal = 'HOLD' THEN 1 END) AS hold_trades
  FROM ({_signals_sql()}) x GROUP BY 1, 2
)
SELECT symbol, date, trades, CAST(round(s, 2) AS DOUBLE) AS daily_profit,
       CAST(round(sum(s) OVER (PARTITION BY symbol ORDER BY date ASC NULLS LAST
                               ROWS UNBOUNDED PRECEDING), 2) AS DOUBLE) AS cumulative_profit,
       buy_trades, sell_trades, hold_trades
FROM d
"""

STRIKE_PAIR_SIGNAL_PROFIT_SQL = f"""
SELECT symbol, strike_low, strike_high, count(*) AS trades,
       count(CASE WHEN signal = 'BUY' THEN 1 END) AS buy_trades,
       {avg_sql("profit_per_share", 4)} AS avg_pps_all,
       {avg_sql("CASE WHEN signal = 'BUY' THEN profit_per_share END", 4)} AS avg_pps_buy
FROM ({_signals_sql()}) s GROUP BY 1, 2, 3
"""

_PROFIT_CHANGE_BODY = f"""
SELECT date, timestamp, symbol, profit_per_share, prev_profit,
       CAST(round(profit_per_share - prev_profit, 4) AS DOUBLE) AS profit_change, id
FROM (SELECT *, lag(profit_per_share) OVER ({_ORDER}) AS prev_profit FROM trade_records) x
"""

PROFIT_CHANGE_SQL = f"""
SELECT date, timestamp, symbol, profit_per_share, prev_profit, profit_change
FROM ({_PROFIT_CHANGE_BODY}) p
"""

PROFIT_CHANGE_HEAD_SQL = f"""
SELECT date, timestamp, symbol, profit_per_share, prev_profit, profit_change
FROM ({_PROFIT_CHANGE_BODY}) p ORDER BY {_DISPLAY_ORDER} LIMIT 10
"""
