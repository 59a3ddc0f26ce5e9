"""Small cases worked by hand, compared without rounding or sorting."""

from decimal import Decimal

from pyspark.sql import functions as F

from spreadlog.functions.columns import exact_avg, strict_date


def test_averages_keep_enough_places(spark):
    rows = [(Decimal("0.000001"),), (Decimal("0"),), (Decimal("0"),), (None,)]
    table = spark.createDataFrame(rows, "x decimal(18,6)")
    assert table.select(exact_avg("x")).first()[0] == Decimal("0.0000003333333333")
    assert table.filter("x is null").select(exact_avg("x")).first()[0] is None


def test_dates_follow_the_pattern(spark):
    row = spark.range(1).select(
        strict_date(F.lit("2024-03-01"), "yyyy-MM-dd").cast("string"), strict_date(F.lit("1-3-2024")), strict_date(F.lit("01-03-2024")).cast("string")
    ).first()
    assert tuple(row) == ("2024-03-01", None, "2024-03-01")
