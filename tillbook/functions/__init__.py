"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tillbook.functions.columns import (
    customer_label,
    first_by_position,
    is_cancellation,
    line_revenue,
    money,
    month_label,
    nan_to_null,
    parse_timestamp_strict,
    sales_measures,
)

__all__ = [
    "customer_label",
    "first_by_position",
    "is_cancellation",
    "line_revenue",
    "money",
    "month_label",
    "nan_to_null",
    "parse_timestamp_strict",
    "sales_measures",
]
