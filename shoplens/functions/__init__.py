"""Column expressions shared by the jobs."""

from shoplens.functions.columns import (
    blank_to_null,
    count_where,
    money,
    parse_event_time,
    parse_long,
    parse_price,
    ratio,
    ratio_decimal,
    sum_where,
)

__all__ = [
    "blank_to_null",
    "count_where",
    "money",
    "parse_event_time",
    "parse_long",
    "parse_price",
    "ratio",
    "ratio_decimal",
    "sum_where",
]
