"""Box spreads, their lifetimes and implied volatility from option quotes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spreadlog.operators import quotes
from spreadlog.plans import catalog
from spreadlog.streaming.quotes import QUOTE_SCHEMA
from tests.helpers import duck_rows, rows_of, same_rows

# Quotes made up for the tests: (minute, strike, call bid and ask, put bid and ask).
LOW, HIGH = (100, "7.5", "8", "3.5", "4"), (110, "2", "2.5", "6.5", "7")
FAIR = (110, "1", "2.5", "6.5", "8")


def chain(spark, *quoted):
    rows = []
    for i, (minute, (strike, *prices)) in enumerate(quoted):
        at = dt.datetime(2024, 1, 2, 10, minute)
        rows.append((i, at, "AAA", dt.date(2024, 1, 25), Decimal(strike), Decimal(105), Decimal(0), 10,
                     *[p and Decimal(p) for p in prices]))
    return quotes.current_quotes(spark.createDataFrame(rows, QUOTE_SCHEMA))


def test_cost_and_profit_of_a_spread(spark):
    (spread,) = quotes.box_spreads(chain(spark, (0, LOW), (0, HIGH))).collect()
    assert (spread.net_exec_cost, spread.profit_per_share, spread.total_paper_profit) == (
        Decimal("9.5"), Decimal("0.5"), Decimal(5))


def test_a_correction_replaces_the_quote_and_a_missing_leg_cannot_be_traded(spark):
    assert quotes.box_spreads(chain(spark, (0, LOW), (0, HIGH), (0, FAIR))).isEmpty()
    assert quotes.box_spreads(chain(spark, (0, LOW), (0, (110, None, "2.5", "6.5", "7")))).isEmpty()


def test_a_snapshot_without_the_spread_ends_its_run(spark):
    found = chain(spark, *[(m, q) for m in (0, 1, 3) for q in (LOW, HIGH)], (2, LOW))
    runs = quotes.box_spread_lifetimes(found).orderBy("first_seen").collect()
    assert [(r.first_seen.minute, r.last_seen.minute, r.snapshots) for r in runs] == [(0, 1, 2), (3, 3, 1)]


def volatility(spark, price, strike=100, rate=0, days=365, side=1):
    row = spark.createDataFrame([(float(side), price, 100.0, float(strike), float(rate), days / 365)],
                                "side double, p double, s double, k double, r double, t double")
    return row.select(quotes.implied_volatility("side", "p", "s", "k", "r", "t")).first()[0]


def test_implied_volatility(spark):
    assert volatility(spark, 7.965567) == pytest.approx(0.2, abs=1e-6)
    assert volatility(spark, 7.965567, side=-1) == pytest.approx(0.2, abs=1e-6)
    assert volatility(spark, 101.0) is None  # no call is worth more than the share
    assert volatility(spark, None) is None


def test_surface_and_trend_keep_each_days_last_quote(spark):
    surface = quotes.volatility_surface(chain(spark, (0, LOW), (5, LOW), (5, HIGH)))
    rows = {int(r.strike): r for r in surface.collect()}
    assert rows[100].quote_time.minute == 5 and rows.keys() == {100, 110}
    (day,) = quotes.implied_volatility_trend(surface).collect()
    assert (day.strikes, day.volatility, day.change) == (2, rows[100].volatility, None)


@pytest.mark.parametrize("query, sql", [
    (catalog.quote_api_ingest, f"SELECT {', '.join([*quotes.OPTION, 'quote_id', *quotes.VALUES])} "
                               f"FROM ({quotes.CURRENT_QUOTES_SQL})"),
    (catalog.box_spread_scan, quotes.BOX_SPREADS_SQL),
    (catalog.box_spread_lifetimes, quotes.BOX_SPREAD_LIFETIMES_SQL),
])
def test_whole_feed_against_sql(spark, data_root, query, sql):
    data = f"{data_root}/sf0.01"
    got = rows_of(query(spark, data))
    assert got and same_rows(got, duck_rows(data, sql))


def test_signals_of_spreads_follow_each_symbols_series(spark, data_root):
    data = f"{data_root}/sf0.01"
    rows = catalog.quote_to_signal_run(spark, data).toPandas().sort_values(
        ["symbol", "quote_time", "expiry", "strike_low", "strike_high"])
    assert len(rows) == catalog.box_spread_scan(spark, data).count()
    for _, series in rows.groupby("symbol"):
        deviation = series.profit_per_share.astype(float).rolling(10).std()
        assert ((deviation - series.rolling_sd).abs().fillna(0) < 1e-6).all()
        assert series.rolling_sd.isna().sum() == min(9, len(series))
        change = deviation.diff()
        assert (series.signal[change < -1e-6] == "BUY").all() and (series.signal[change > 1e-6] == "SELL").all()
        assert (series.signal[:10] == "HOLD").all()
