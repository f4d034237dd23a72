"""Column expressions for turning a credential probability into outreach priority."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Priority bands, closed on the right: [0, 33] Low, (33, 66] Medium, (66, 100] High.
BAND_LOW = "Low Priority"
BAND_MEDIUM = "Medium Priority"
BAND_HIGH = "High Priority"
BANDS = (BAND_HIGH, BAND_MEDIUM, BAND_LOW)
BAND_EDGES = (0.0, 33.0, 66.0, 100.0)


def round_half_even(x: Column, decimals: int = 1) -> Column:
    """Rounds half to even at ``decimals`` places, as binary floating point does."""
    scale = 10.0 ** decimals
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def probability_pct(p: Column) -> Column:
    """100 p, rounded half to even to one decimal."""
    return round_half_even(p.cast("double") * F.lit(100.0))


def priority_score(pct: Column) -> Column:
    """100 minus the already rounded percentage, rounded again."""
    return round_half_even(F.lit(100.0) - pct)


def priority_band(score: Column) -> Column:
    """Band label of a score; anything outside [0, 100] is null."""
    lo, mid, hi, top = BAND_EDGES
    return (
        F.when((score >= lo) & (score <= mid), F.lit(BAND_LOW))
        .when((score > mid) & (score <= hi), F.lit(BAND_MEDIUM))
        .when((score > hi) & (score <= top), F.lit(BAND_HIGH))
    )


def course_count_probability(n: Column) -> Column:
    """Stand-in scorer that needs no model: n^2 / (n^2 + 1600)."""
    n = n.cast("double")
    return (n * n) / (n * n + F.lit(1600.0))


def days_probability(d: Column) -> Column:
    """Weak stand-in scorer: d / (d + 2000)."""
    d = d.cast("double")
    return d / (d + F.lit(2000.0))


def report_stamp(run_date: dt.date | str, layout: str = "batch") -> Column:
    """Run date as ``yyyy_MM_dd`` (batch report) or ``yyyy-MM-dd`` (upload report)."""
    fmt = "yyyy_MM_dd" if layout == "batch" else "yyyy-MM-dd"
    return F.date_format(F.lit(str(run_date)).cast("date"), fmt)
