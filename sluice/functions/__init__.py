"""Column expressions shared by the operators, all built from Spark built-ins."""

from sluice.functions.columns import (
    any_null,
    band,
    cyclic_label,
    is_weekend_utc,
    null_cell_count,
    round_half_up,
    utc_date,
    utc_day_number,
    utc_hour,
    utc_week_start,
)

__all__ = [
    "any_null",
    "band",
    "cyclic_label",
    "is_weekend_utc",
    "null_cell_count",
    "round_half_up",
    "utc_date",
    "utc_day_number",
    "utc_hour",
    "utc_week_start",
]
