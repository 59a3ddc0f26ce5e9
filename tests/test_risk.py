"""Unusual profits, profit at risk, volatility regimes, last quotes and mistyped symbols, each against a plain version."""

import datetime as dt
import itertools
import math
import random

import pytest

from spreadlog.operators import asof, quotes, risk, signals
from spreadlog.plans import catalog
from tests import brute
from tests.helpers import duck_rows, make_records, rows_of, same_rows

START = dt.date(2024, 1, 1)


def trades(spark, seed=1, rows=400):
    rng, out = random.Random(seed), []
    for _ in range(rows):
        symbol = rng.choice(["A", "A", "B", None, "flat"])
        profit = 2 if symbol == "flat" else rng.choice([None, 0, 1, 1, rng.randint(-900, 900) / 100])
        out.append({
            "symbol": symbol, "profit_per_share": profit, "total_paper_profit": None if profit is None else profit * 50,
            "date": rng.choice([None, *(START + dt.timedelta(i * i % 70) for i in range(12))]),
        })
    return make_records(spark, out)


def in_order(records):
    last = lambda v: (v is None, v or "")
    rows = sorted(records.collect(), key=lambda r: ((r.date is None, r.date or START), last(r.timestamp), r.id))
    groups = {}
    for r in rows:
        groups.setdefault(r.symbol, []).append(r)
    return groups


@pytest.mark.parametrize("block", [1, 7, 1 << 16])
def test_scores_equal_a_sequential_loop(spark, block):
    records, expected = trades(spark), {}
    for rows in in_order(records).values():
        mean = variance = None
        for r in (r for r in rows if r.profit_per_share is not None):
            x = float(r.profit_per_share)
            expected[r.id] = (None, None, None) if mean is None else (mean, variance**0.5, (x - mean) / variance**0.5 if variance else None)
            d = 0.0 if mean is None else x - mean
            mean, variance = (x, 0.0) if mean is None else (mean + 0.06 * d, 0.94 * (variance + 0.06 * d * d))
    found = risk.unusual_profit_scores(records, block_rows=block).collect()
    assert sorted(r.id for r in found) == sorted(expected)
    for r in found:
        got = r.expected_profit, r.deviation, r.score
        assert [v is None for v in got] == [v is None for v in expected[r.id]]
        assert all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) for a, b in zip(got, expected[r.id]) if a is not None)


def test_profit_at_risk_is_exact_for_few_trades(spark):
    records = trades(spark, 2, 300)
    rows, expected = records.where("date is not null").collect(), {}
    for key in {(r.symbol, r.date) for r in rows}:
        near = sorted(
            r.total_paper_profit for r in rows
            if r.symbol == key[0] and 0 <= (key[1] - r.date).days < 30 and r.total_paper_profit is not None
        )
        expected[key] = len(near), near[math.ceil(0.05 * len(near)) - 1] if near else None
    found = risk.profit_at_risk(risk.daily_profit_sketches(records)).collect()
    assert {(r.symbol, r.date): (r.n_values, r.profit_at_risk) for r in found} == expected and len(found) == len(expected)


def test_profit_at_risk_of_many_trades_is_near(spark):
    records = spark.range(60_000).selectExpr(
        "'A' symbol", "date_add(date'2024-01-01', cast(id % 20 as int)) date", "cast((id * 7919) % 60000 as decimal(18,6)) total_paper_profit"
    )
    last = risk.profit_at_risk(risk.daily_profit_sketches(records)).orderBy("date").collect()[-1]
    assert last.n_values == 60_000 and abs(float(last.profit_at_risk) - 3000) < 600


def all_cuts(days):
    for n in range(days):
        yield from ([0, *cuts] for cuts in itertools.combinations(range(1, days), n))


def test_regimes_are_the_cheapest_of_all_cuts():
    rng = random.Random(4)
    for case in range(12):
        days = [[rng.choice([0, 1, 5 ** (case % 3) * (-1) ** i]) * (9 if d > 3 else 1) for i in range(rng.randint(1, 25))] for d in range(8)]
        n = sum(map(len, days))

        def cost(cuts):
            total = 0.0
            for a, b in zip(cuts, [*cuts[1:], len(days)]):
                x = [v for day in days[a:b] for v in day]
                if len(x) < 10 and len(cuts) > 1:
                    return math.inf
                total += len(x) * math.log(max(1e-4, sum(v * v for v in x) / len(x) - (sum(x) / len(x)) ** 2)) + 3 * math.log(n)
            return total

        best = min(all_cuts(len(days)), key=lambda c: (round(cost(c), 7), len(c), c))
        assert risk.cheapest_cuts([len(d) for d in days], [sum(d) for d in days], [sum(v * v for v in d) for d in days], 1) == best


def test_planted_change_is_found(spark):
    rows = [
        {"symbol": s, "date": START + dt.timedelta(d), "profit_per_share": 2 if s == "flat" else (-1) ** i * (1 if d < 6 else 20)}
        for s in ("flat", "changed", None) for d in range(12) for i in range(8)
    ]
    found = risk.volatility_regimes(make_records(spark, rows)).collect()
    spans = {(r.symbol, r.first_date.day, r.last_date.day, r.trades, round(r.deviation, 9)) for r in found}
    assert spans == {("flat", 1, 12, 96, 0.0), *((s, *rest) for s in ("changed", None) for rest in ((1, 6, 48, 1.0), (7, 12, 48, 20.0)))}


def test_every_trade_has_its_last_quote(spark):
    rng = random.Random(5)
    moment = lambda: dt.datetime(2024, 1, 2, 9) + dt.timedelta(minutes=rng.randrange(600))
    rows = [(i, rng.choice(["A", "B", None]), rng.choice([None, moment()])) for i in range(200)]
    quotes = [(i, rng.choice(["A", "A", "C", None]), moment(), rng.choice([None, i])) for i in range(60)]
    left = spark.createDataFrame(rows, "id long, symbol string, at timestamp_ntz")
    right = spark.createDataFrame(quotes, "quote long, symbol string, at timestamp_ntz, v long")
    found = asof.with_last_before(left, right, "symbol", "at", "quote", ["v"]).collect()
    expected = []
    for i, symbol, at in rows:
        before = [q for q in quotes if symbol and at and q[1] == symbol and q[2] <= at]
        last = max(before, key=lambda q: (q[2], q[0]), default=(None, None, None, None))
        expected.append((i, symbol, at, last[0], last[3]))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("block", [5, 1 << 16])
def test_backtest_follows_the_last_signal(spark, block):
    records, expected = trades(spark, 7, 300), {}
    said = {k[0]: v[2] for k, v in brute.signals([r.asDict() for r in records.collect()], 10).items()}
    for symbol, rows in in_order(records).items():
        latest, taken_so_far, all_so_far = None, 0, 0
        for r in rows:
            taken, profit = latest == "BUY", r.total_paper_profit or 0
            day = expected.setdefault((symbol, r.date), [0, 0, 0, 0, 0])
            taken_so_far, all_so_far = taken_so_far + taken * profit, all_so_far + profit
            day[:] = day[0] + 1, day[1] + taken, day[2] + taken * profit, taken_so_far, all_so_far
            latest = said[r.id] if said[r.id] != "HOLD" else latest
    found = {(r.symbol, r.date): list(r)[2:] for r in signals.signal_backtest(records, block_rows=block).collect()}
    assert sum(v[1] for v in found.values()) > 20
    assert found == {k: [v[0], v[1], *(float(x) for x in v[2:])] for k, v in expected.items()}


@pytest.mark.parametrize("name, sql", [("profit_after_interest", asof.PROFIT_AFTER_INTEREST_SQL),
    ("price_trend", quotes.PRICE_TREND_SQL)])
def test_reference_sql(spark, data_root, name, sql):
    data = f"{data_root}/sf0.01"
    assert same_rows(rows_of(getattr(catalog, name)(spark, data)), duck_rows(data, sql))
