"""Column expressions: parsing raw text, rounding, labels and trade order.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadlog.schema import AMOUNT, NULL_TOKENS

MORNING_HOURS = ("09", "10")
MORNING = "Morning Session"
AFTERNOON = "Afternoon Session"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """NULL when the cell is exactly one of the missing-value markers."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def to_amount(c: str | Column) -> Column:
    """Text to DECIMAL(18,6), rounding half away from zero; NULL if not a number."""
    return _col(c).try_cast(AMOUNT)


def to_grouped_amount(c: str | Column) -> Column:
    """Like ``to_amount`` after removing every comma, so any digit grouping parses."""
    return to_amount(F.regexp_replace(_col(c), ",", ""))


def strict_date(c: str | Column, pattern: str = "dd-MM-yyyy") -> Column:
    """A valid date with exactly as many digits for each field as ``pattern`` has letters, else NULL."""
    c = _col(c)
    digits = re.sub("[A-Za-z]+", lambda field: f"[0-9]{{{len(field[0])}}}", pattern.replace(".", "[.]"))
    return F.when(c.rlike(f"^{digits}$"), F.try_to_date(c, pattern))


def hour_of(ts: str | Column = "timestamp") -> Column:
    """First two characters of the logged time of day ('9:31:05' gives '9:')."""
    return F.substring(_col(ts), 1, 2)


def session_of(ts: str | Column = "timestamp", morning: Sequence[str] = MORNING_HOURS) -> Column:
    """'Morning Session' for the morning hours, otherwise 'Afternoon Session'."""
    return F.when(hour_of(ts).isin(list(morning)), F.lit(MORNING)).otherwise(F.lit(AFTERNOON))


def trade_time(date: str | Column = "date", ts: str | Column = "timestamp") -> Column:
    """Date and logged time of day (H:mm:ss, a fraction allowed) as one moment without time zone; NULL if not valid."""
    text = F.concat_ws(" ", F.date_format(_col(date), "yyyy-MM-dd"), _col(ts))
    return F.when(
        _col(date).isNotNull() & _col(ts).rlike(r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"), text.try_cast("timestamp_ntz")
    )


def exact_avg(c: str | Column) -> Column:
    """Average of a DECIMAL(18,6) column with sixteen places, so that rounding it later is exact."""
    c = _col(c)
    return F.sum(c) / F.nullif(F.count(c), F.lit(0)).cast("decimal(12,0)")


def r2(x: str | Column) -> Column:
    """Round half away from zero to 2 places, as a DOUBLE."""
    return F.round(_col(x), 2).cast("double")


def r4(x: str | Column) -> Column:
    """Round half away from zero to 4 places, as a DOUBLE."""
    return F.round(_col(x), 4).cast("double")


def rupee_label(x: str | Column) -> Column:
    """Chart caption: rupee sign, whole amount (half to even), thousands commas."""
    x = _col(x)
    return F.when(x.isNotNull(), F.concat(F.lit("₹"), F.format_number(x, 0)))


def strike_label(low: str | Column = "strike_low", high: str | Column = "strike_high") -> Column:
    """'low/high' with each strike rounded to a whole number; a NULL side is empty."""
    def whole(c: Column) -> Column:
        return F.coalesce(F.round(c, 0).cast("decimal(18,0)").cast("string"), F.lit(""))

    return F.concat(whole(_col(low)), F.lit("/"), whole(_col(high)))


def sign_of(x: str | Column) -> Column:
    """-1, 0 or 1 as an integer; NULL for NULL."""
    x = _col(x)
    return F.when(x > 0, F.lit(1)).when(x < 0, F.lit(-1)).when(x == 0, F.lit(0))


def trade_order() -> list[Column]:
    """Order of trades within a symbol: date, time of day as text, id; NULLs last."""
    return [
        F.col("date").asc_nulls_last(),
        F.col("timestamp").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]
