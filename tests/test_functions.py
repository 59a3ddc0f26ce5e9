"""Column functions on hand-picked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spreadlog.functions import columns as C


def _eval(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r.x for r in df.select(fn(F.col("v")).alias("x")).collect()]


def test_strict_dates(spark):
    got = _eval(spark, ["02-01-2024", "1-3-2024", "2024-01-25", "31-02-2024", "29-02-2024",
                        "##-##-####", " 02-01-2024", None], C.strict_date)
    assert got == [dt.date(2024, 1, 2), None, None, None, dt.date(2024, 2, 29), None, None, None]


def test_amounts(spark):
    got = _eval(spark, ["1,20,000.50", "1,234.50", "-40", "abc", "#VALUE!", "--", "", None,
                        "1.2345675"], C.to_grouped_amount)
    assert got == [Decimal("120000.5"), Decimal("1234.5"), Decimal("-40"), None, None, None, None,
                   None, Decimal("1.234568")]


def test_missing_markers(spark):
    got = _eval(spark, ["NA", "N/A", "null", "None", "", "nan", "NONE", " NA", "T1"],
                C.missing_to_null)
    assert got == [None, None, None, None, None, None, "NONE", " NA", "T1"]


def test_hours_and_sessions(spark):
    times = ["09:15:00", "9:31:05", "10:59:59.123", "11:00:00", None]
    assert _eval(spark, times, C.hour_of) == ["09", "9:", "10", "11", None]
    assert _eval(spark, times, C.session_of) == [
        "Morning Session", "Afternoon Session", "Morning Session", "Afternoon Session",
        "Afternoon Session",
    ]


def test_rounding_is_half_away_from_zero(spark):
    values = [Decimal("0.125"), Decimal("-0.125"), Decimal("2.5"), None]
    assert _eval(spark, values, C.r2, "decimal(18,6)") == [0.13, -0.13, 2.5, None]
    assert _eval(spark, [Decimal("0.00005"), Decimal("-0.00005")], C.r4, "decimal(18,6)") == [
        0.0001, -0.0001,
    ]


def test_signs(spark):
    assert _eval(spark, [Decimal("-2"), Decimal("0"), Decimal("3"), None], C.sign_of,
                 "decimal(18,6)") == [-1, 0, 1, None]
