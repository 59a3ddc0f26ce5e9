"""Column expressions shared by the operators."""

from spreadlog.functions.columns import (
    hour_of,
    missing_to_null,
    r2,
    r4,
    rupee_label,
    session_of,
    sign_of,
    strict_date,
    strike_label,
    to_amount,
    to_grouped_amount,
    trade_order,
)
