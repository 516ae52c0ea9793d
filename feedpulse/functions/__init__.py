"""Column expressions shared by every operator."""

from feedpulse.functions.columns import (
    bucket_start,
    ceil_to_grid,
    day_start,
    hm_label,
    is_exact_action,
    ntz,
    percent_label,
    ratio,
    round_even,
)

__all__ = [
    "bucket_start",
    "ceil_to_grid",
    "day_start",
    "hm_label",
    "is_exact_action",
    "ntz",
    "percent_label",
    "ratio",
    "round_even",
]
