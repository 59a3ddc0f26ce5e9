"""Brute-force reference implementations over plain Python rows."""

from __future__ import annotations

import math
from fractions import Fraction


def order_key(r: dict, tiebreak=("id",)):
    return (
        r["date"] is None, r["date"] or 0,
        r["timestamp"] is None, r["timestamp"] or "",
        *[(r[c] is None, r[c] if r[c] is not None else 0) for c in tiebreak],
    )


def series(rows: list[dict], tiebreak=("id",)) -> dict:
    by_symbol: dict = {}
    for r in rows:
        by_symbol.setdefault(r["symbol"], []).append(r)
    return {s: sorted(rs, key=lambda r: order_key(r, tiebreak)) for s, rs in by_symbol.items()}


def _var(values: list[Fraction]) -> Fraction:
    n = len(values)
    mean = sum(values) / n
    return sum((v - mean) ** 2 for v in values) / (n - 1)


def signals(rows: list[dict], w: int = 10, tiebreak=("id",)) -> dict:
    """key -> (trade_index, rolling_sd, signal); key is the tiebreak tuple."""
    out = {}
    for _, rs in series(rows, tiebreak).items():
        vals = [None if r["profit_per_share"] is None else Fraction(str(r["profit_per_share"]))
                for r in rs]
        variances = []
        for i in range(len(rs)):
            win = vals[i - w + 1: i + 1] if i >= w - 1 else None
            variances.append(_var(win) if win and None not in win else None)
        for i, r in enumerate(rs):
            now, before = variances[i], variances[i - 1] if i > 0 else None
            sig = "HOLD"
            if now is not None and before is not None:
                sig = "BUY" if now < before else "SELL" if now > before else "HOLD"
            sd = None if now is None else math.sqrt(float(now))
            out[tuple(r[c] for c in tiebreak)] = (i, sd, sig)
    return out
