"""The single cleaning steps agree with the fused cleaning."""

from __future__ import annotations

from spreadlog.operators import cleaning
from spreadlog.sources.raw import raw_lines
from tests.helpers import rows_of, same_rows


def test_steps_compose_to_clean_records(spark, data_root):
    raw = raw_lines(spark, f"{data_root}/sf0.001")
    steps = (
        cleaning.nulled(raw)
        .transform(cleaning.split_strikes)
        .transform(cleaning.trim_symbol)
        .transform(cleaning.parse_dates)
        .transform(cleaning.parse_amount)
        .transform(cleaning.drop_missing_symbol)
    )
    typed_rest = {c: cleaning.to_amount(c) for c in ("buy_low_ce", "sell_high_ce", "buy_high_pe",
                                                      "sell_low_pe", "net_exec_cost",
                                                      "profit_per_share")}
    steps = steps.withColumns(typed_rest).select(*cleaning.RECORD_COLUMNS)
    assert same_rows(rows_of(steps), rows_of(cleaning.clean_records(raw)))


def test_rename_headers_keeps_unknown_columns(spark):
    df = spark.createDataFrame([("a", "b")], ["Symbol", "Note"])
    assert cleaning.rename_headers(df).columns == ["symbol", "Note"]
