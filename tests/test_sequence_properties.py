"""Signals and trade positions agree with exact brute force for any block size."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spreadlog.operators import signals
from spreadlog.operators.sequence import with_trade_index
from tests import brute
from tests.helpers import make_records

TICKS = [None, "0.05", "0.10", "0.15", "-0.05", "1.00"]

row = st.fixed_dictionaries({
    "symbol": st.sampled_from(["AAA", "BBB", "aaa", "", None]),
    "date": st.sampled_from([dt.date(2024, 1, 2), dt.date(2024, 1, 3), None]),
    "timestamp": st.sampled_from(["09:15:00", "09:15:00", "9:31:05", "10:00:00.5", None]),
    "profit_per_share": st.sampled_from(TICKS),
})


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=60), block=st.sampled_from([1, 3, 7, 64]),
       window=st.sampled_from([2, 3, 10]))
def test_signals_match_exact_arithmetic(spark, rows, block, window):
    for i, r in enumerate(rows):
        r["id"] = 1000 - i
    rec = make_records(spark, rows)
    got = {
        r.id: (r.trade_index, r.rolling_sd, r.signal)
        for r in signals.indexed_signals(rec, window, block_rows=block).collect()
    }
    want = brute.signals(rows, window)
    assert set(got) == {k[0] for k in want}
    for (key,), (idx, sd, sig) in want.items():
        g_idx, g_sd, g_sig = got[key]
        assert g_idx == idx and g_sig == sig
        assert (g_sd is None) == (sd is None)
        if sd is not None:
            assert abs(g_sd - sd) < 1e-9


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=80))
def test_trade_index_is_the_position_in_trade_order(spark, rows):
    for i, r in enumerate(rows):
        r["id"] = i + 1
    rec = make_records(spark, rows)
    got = {r.id: r.trade_index for r in with_trade_index(rec, chunk_chars=2).collect()}
    want = {}
    for rs in brute.series(rows).values():
        for pos, r in enumerate(rs):
            want[r["id"]] = pos
    assert got == want


def test_streaks_and_transitions_obey_their_laws(spark, data_root):
    rec = spark.read.parquet(f"{data_root}/sf0.001/trade_records.parquet")
    indexed = signals.indexed_signals(rec, block_rows=16).cache()
    counts = {r.symbol: r["count"] for r in rec.groupBy("symbol").count().collect()}
    streaks = signals.signal_streaks(indexed, block_rows=16).collect()
    total: dict = {}
    by_symbol: dict = {}
    for s in streaks:
        total[s.symbol] = total.get(s.symbol, 0) + s.length
        by_symbol.setdefault(s.symbol, []).append(s)
    assert total == counts
    for runs in by_symbol.values():
        runs.sort(key=lambda r: r.start_index)
        for a, b in zip(runs, runs[1:]):
            assert a.start_index + a.length == b.start_index and a.signal != b.signal
    moves: dict = {}
    for t in signals.signal_transition_counts(indexed).collect():
        moves[t.symbol] = moves.get(t.symbol, 0) + t["count"]
    assert all(moves.get(s, 0) == n - 1 for s, n in counts.items())
    indexed.unpersist()
