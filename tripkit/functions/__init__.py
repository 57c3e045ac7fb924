"""Column-level functions: each takes Columns and returns a Column, runs JVM-side."""

from tripkit.functions.columns import (
    base_id,
    duration_hours,
    hour_start,
    integral,
    money,
    month_start,
    parse_timestamp,
    payment_description,
    surrogate_key,
    text_or_null,
)

__all__ = [
    "base_id",
    "duration_hours",
    "hour_start",
    "integral",
    "money",
    "month_start",
    "parse_timestamp",
    "payment_description",
    "surrogate_key",
    "text_or_null",
]
