"""Column expressions shared by the operators (all built-in Spark functions)."""

from railtally.functions.columns import (
    blank_to_null,
    checked_broadcast,
    hour_start,
    iso_weekday,
    lateness,
    line_group,
    minute_diff,
    month_label,
    month_start,
    normalize_eva,
    pct,
    round_half_up,
    source_month,
    source_month_label,
    time_slot,
    week_start,
)

__all__ = [
    "blank_to_null", "checked_broadcast", "hour_start", "iso_weekday", "lateness", "line_group",
    "minute_diff", "month_label", "month_start", "normalize_eva", "pct", "round_half_up",
    "source_month", "source_month_label", "time_slot", "week_start",
]
