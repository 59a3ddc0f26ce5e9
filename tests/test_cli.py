"""The command line runs a named query."""

from __future__ import annotations

from spreadlog.__main__ import available, main


def test_every_catalog_query_is_available():
    names = available()
    assert "symbol_summary" in names and "stream_trade_signals" in names
    assert "records" not in names


def test_writes_a_query_result(spark, data_root, scratch):
    main(["top_hours", f"{data_root}/sf0.001", "--output", f"{scratch}/top", "--format", "csv"])
    assert spark.read.option("header", True).csv(f"{scratch}/top").count() == 10
