"""Row comparison helpers for the tests."""

from __future__ import annotations

import decimal
import math

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("trade_records", "trade_log", "trade_log_legacy", "option_quotes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in duck(data_dir).execute(sql).fetchall()]


def make_records(spark, rows: list[dict]):
    """A trade_records frame from partial rows; missing columns are filled in.

    Defaults: ids 1, 2, ... in list order, date 2024-01-02, time of day
    increasing by one second per row, symbol 'AAA'.
    """
    import datetime as dt

    from spreadlog.schema import STORE_COLUMNS, STORE_SCHEMA

    out = []
    for i, r in enumerate(rows):
        full = {c: None for c in STORE_COLUMNS}
        full.update({
            "id": i + 1,
            "date": dt.date(2024, 1, 2),
            "timestamp": f"10:{i // 60:02d}:{i % 60:02d}",
            "symbol": "AAA",
            "file_name": "f.csv",
        })
        full.update(r)
        for c in ("strike_low", "strike_high", "profit_per_share", "total_paper_profit"):
            if full[c] is not None and not isinstance(full[c], decimal.Decimal):
                full[c] = decimal.Decimal(str(full[c]))
        out.append(tuple(full[c] for c in STORE_COLUMNS))
    return spark.createDataFrame(out, STORE_SCHEMA)
