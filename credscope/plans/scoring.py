"""Outreach ranking jobs: band and rank learners, least likely to earn a credential first.

The ``*_by_courses`` jobs score with a stand-in that needs no trained model
(n^2 / (n^2 + 1600) for n distinct activities), so the ranking, banding,
filtering and summary steps can be run and checked on their own. The
model-based scoring jobs live in ``credscope.plans.modelling``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.functions.scoring import BAND_HIGH, BAND_LOW, BAND_MEDIUM, course_count_probability
from credscope.functions.text import (
    day_first_timestamp, iso_instant, null_token, to_number, utc_date, whole_days_between,
)
from credscope.operators.imputation import exact_median, impute
from credscope.operators.reporting import (
    BATCH_LAYOUT, UPLOAD_LAYOUT, add_priority, filter_bands, filter_registered,
    priority_summary as summarise, rank_for_outreach, registration_bounds as bounds,
    report_layout,
)
from credscope.operators.rollup import CATEGORY_COLUMNS, clean_categories, upload_rollup
from credscope.plans.preparation import prepare_learner_table
from credscope.session import materialize
from credscope.sources.tables import ORDER_COLUMNS, read_uploads, require_columns

BATCH_RUN_DATE = dt.date(2026, 7, 1)
UPLOAD_RUN_DATE = dt.date(2026, 7, 31)
UPLOAD_FILTER_RANGE = (dt.date(2026, 6, 1), dt.date(2026, 7, 31))

UPLOAD_TEXT_COLUMNS = (
    "learner_id", "learner_name", "activity_id", *CATEGORY_COLUMNS, "registration_date",
    "completion_date", "last_accessed_date",
)
UPLOAD_TABLE_COLUMNS = (
    "learner_id", "learner_name", "registration_date", "total_courses", "time_on_platform",
    *CATEGORY_COLUMNS,
)


def upload_lines(uploads: DataFrame) -> DataFrame:
    """Uploaded lines with null tokens removed, registration parsed and days resolved.

    An upload set that carries ``time_on_platform_days`` is trusted for every
    line (negatives kept); otherwise days are derived from the dates, with
    negatives nulled, as in transcript cleaning.
    """
    require_columns(uploads, ["learner_id", *ORDER_COLUMNS])
    present = [c for c in UPLOAD_TEXT_COLUMNS if c in uploads.columns]
    cols = [null_token(c).alias(c) for c in present]
    cols += [F.lit(None).cast("string").alias(c) for c in UPLOAD_TEXT_COLUMNS if c not in present]
    reg = day_first_timestamp("registration_date")
    if "time_on_platform_days" in uploads.columns:
        days = to_number("time_on_platform_days")
    else:
        last = F.coalesce(iso_instant("last_accessed_date"), iso_instant("completion_date"))
        diff = whole_days_between(reg, last)
        days = F.when(diff >= 0, diff)
    return uploads.select(*ORDER_COLUMNS, *cols, reg.alias("registration_ts"),
                          days.alias("days_on_platform"))


def upload_table_from_rows(uploads: DataFrame) -> DataFrame:
    """One cleaned, imputed scoring row per uploaded learner."""
    rolled = materialize(clean_categories(upload_rollup(upload_lines(uploads))))
    median = exact_median(rolled, "max_days")
    return impute(rolled, "max_days", "time_on_platform", median).select(
        "learner_id", "learner_name", utc_date(F.col("registration_ts")).alias("registration_date"),
        "total_courses", "time_on_platform", *CATEGORY_COLUMNS)


def upload_learner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines rolled up to one scoring row per learner."""
    return upload_table_from_rows(read_uploads(spark, data_dir))


def priority_bands_by_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential percentage, outreach score and band from the course-count scorer."""
    learners = prepare_learner_table(spark, data_dir)
    return add_priority(learners, course_count_probability(F.col("total_courses"))).select(
        "learner_id", "credential_probability_pct", "outreach_priority_score", "priority")


def ranked_by_courses(learners: DataFrame) -> DataFrame:
    return rank_for_outreach(add_priority(learners, course_count_probability(F.col("total_courses"))))


def outreach_ranking_by_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All learners ranked for outreach by the course-count scorer, batch layout."""
    return report_layout(ranked_by_courses(prepare_learner_table(spark, data_dir)), BATCH_LAYOUT)


def high_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-priority learners of the outreach ranking, with their global ranks."""
    ranked = outreach_ranking_by_courses(spark, data_dir)
    return filter_bands(ranked, [BAND_HIGH]).select(
        "rank", "learner_id", "outreach_priority_score", "priority")


def filter_priority_bands(spark: SparkSession, data_dir: str,
                          bands=(BAND_MEDIUM, BAND_LOW)) -> DataFrame:
    """Ranked learners whose band is listed; an empty list keeps everyone."""
    ranked = outreach_ranking_by_courses(spark, data_dir)
    return filter_bands(ranked, list(bands)).select("rank", "learner_id", "priority")


def priority_summary(spark: SparkSession, data_dir: str,
                     run_date: dt.date = BATCH_RUN_DATE) -> DataFrame:
    """Report date, total learners and per-band counts of the outreach ranking."""
    return summarise(outreach_ranking_by_courses(spark, data_dir), run_date, "batch")


def upload_ranking_by_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded learners ranked by the course-count scorer, upload layout."""
    return report_layout(ranked_by_courses(upload_learner_table(spark, data_dir)), UPLOAD_LAYOUT)


def registration_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest registration dates of uploaded learners."""
    return bounds(upload_learner_table(spark, data_dir))


def filter_by_registration_date(spark: SparkSession, data_dir: str,
                                lo=UPLOAD_FILTER_RANGE[0], hi=UPLOAD_FILTER_RANGE[1]) -> DataFrame:
    """Ranked uploaded learners registered within [lo, hi]; ranks are not renumbered."""
    ranked = upload_ranking_by_courses(spark, data_dir)
    return filter_registered(ranked, lo, hi).select("rank", "learner_id", "registration_date",
                                                    "priority")


def upload_priority_summary(spark: SparkSession, data_dir: str,
                            run_date: dt.date = UPLOAD_RUN_DATE) -> DataFrame:
    """Generation date, total and per-band counts of the ranked uploaded learners."""
    return summarise(upload_ranking_by_courses(spark, data_dir), run_date, "upload")


def filtered_view_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the default view shows: high priority, registered within the default range."""
    ranked = upload_ranking_by_courses(spark, data_dir)
    b = bounds(ranked)
    lo, hi = b.select("min_date").scalar(), b.select("max_date").scalar()
    d = F.col("registration_date")
    high = F.col("priority") == F.lit(BAND_HIGH)
    return ranked.agg(
        F.count_if(high & d.isNotNull() & (d >= lo) & (d <= hi)).alias("visible"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(high & d.isNull()).alias("hidden_no_date"),
    )
