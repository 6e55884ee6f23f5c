"""Column expressions shared by the jobs."""

from altcredit.functions.columns import (
    clean_key,
    clean_label,
    confidence_level,
    mean_half_up,
    parse_local_time,
    parse_day,
    ratio_half_up,
    round_half_up,
    score_band,
    stability,
)

__all__ = [
    "clean_key",
    "clean_label",
    "confidence_level",
    "mean_half_up",
    "parse_local_time",
    "parse_day",
    "ratio_half_up",
    "round_half_up",
    "score_band",
    "stability",
]
