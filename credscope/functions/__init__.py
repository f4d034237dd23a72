"""Scalar column functions: text parsing, rounding, banding and seeded draws."""

from credscope.functions.hashing import seeded_uniform
from credscope.functions.scoring import (
    BAND_HIGH, BAND_LOW, BAND_MEDIUM, BANDS, course_count_probability, days_probability,
    priority_band, priority_score, probability_pct, report_stamp, round_half_even,
)
from credscope.functions.text import (
    NULL_TOKENS, clean_category, day_first_timestamp, iso_instant, null_token,
    strip_country_tag, to_number, utc_date, whole_days_between,
)

__all__ = [
    "BAND_HIGH", "BAND_LOW", "BAND_MEDIUM", "BANDS", "NULL_TOKENS", "clean_category",
    "course_count_probability", "day_first_timestamp", "days_probability", "iso_instant",
    "null_token", "priority_band", "priority_score", "probability_pct", "report_stamp",
    "round_half_even", "seeded_uniform", "strip_country_tag", "to_number", "utc_date",
    "whole_days_between",
]
