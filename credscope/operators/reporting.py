"""Scoring, banding, ranking and filtering of learners for outreach."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.functions.scoring import (
    BAND_HIGH, BAND_LOW, BAND_MEDIUM, priority_band, priority_score, probability_pct,
    report_stamp,
)
from credscope.operators.ranking import global_rank

BATCH_LAYOUT = (
    "rank", "learner_id", "outreach_priority_score", "credential_probability_pct", "priority",
    "total_courses", "days_on_platform", "learner_type", "learning_source", "delivery_type",
    "state",
)
UPLOAD_LAYOUT = (
    "rank", "learner_id", "learner_name", "registration_date", "outreach_priority_score",
    "credential_probability_pct", "priority", "total_courses", "days_on_platform",
    "learner_type", "learning_source", "delivery_type", "state",
)


def add_priority(df: DataFrame, probability: Column) -> DataFrame:
    """Adds the credential percentage, the outreach score and the band."""
    pct = probability_pct(probability)
    score = priority_score(pct)
    return df.withColumns({
        "credential_probability_pct": pct,
        "outreach_priority_score": score,
        "priority": priority_band(score),
    })


def rank_for_outreach(scored: DataFrame) -> DataFrame:
    """Ranks 1..N by rounded score descending, ties by learner id; no shared ranks."""
    return global_rank(
        scored, [F.col("outreach_priority_score").desc_nulls_last(), F.col("learner_id").asc()])


def report_layout(ranked: DataFrame, layout: Sequence[str] = BATCH_LAYOUT) -> DataFrame:
    cols = []
    for c in layout:
        if c == "days_on_platform" and c not in ranked.columns:
            cols.append(F.col("time_on_platform").alias(c))
        elif c == "rank":
            cols.append(F.col("rank").cast("long").alias("rank"))
        else:
            cols.append(F.col(c))
    return ranked.select(*cols)


def filter_bands(ranked: DataFrame, bands: Sequence[str] = (BAND_HIGH,)) -> DataFrame:
    """Keeps rows whose band is listed; an empty list keeps every row. Ranks are kept."""
    if not bands:
        return ranked
    return ranked.where(F.col("priority").isin(*bands))


def filter_registered(ranked: DataFrame, lo: dt.date | str | None,
                      hi: dt.date | str | None) -> DataFrame:
    """Keeps rows registered within [lo, hi]; applies only when both ends are given."""
    if lo is None or hi is None:
        return ranked
    d = F.col("registration_date")
    return ranked.where(d.isNotNull() & d.between(F.lit(str(lo)).cast("date"),
                                                  F.lit(str(hi)).cast("date")))


def priority_summary(ranked: DataFrame, run_date: dt.date | str,
                     layout: str = "batch") -> DataFrame:
    """Report date, total and per-band counts as (metric, value) text pairs."""
    date_label, total_label = (("Report Date", "Total Learners Scored") if layout == "batch"
                               else ("Report Generated", "Total Learners"))
    counts = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("priority") == F.lit(b)).alias(f"b{i}")
          for i, b in enumerate((BAND_HIGH, BAND_MEDIUM, BAND_LOW))])
    pairs = [
        (date_label, report_stamp(run_date, layout)),
        (total_label, F.col("n").cast("string")),
        (BAND_HIGH, F.col("b0").cast("string")),
        (BAND_MEDIUM, F.col("b1").cast("string")),
        (BAND_LOW, F.col("b2").cast("string")),
    ]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in pairs])
    return counts.select(F.inline(rows))


def registration_bounds(learners: DataFrame) -> DataFrame:
    """Earliest and latest registration dates, and learners without one."""
    d = F.col("registration_date")
    return learners.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"),
                        F.count_if(d.isNull()).alias("learners_without_date"))
