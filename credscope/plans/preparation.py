"""Preparation jobs: from raw transcript lines and awards to the labelled learner table.

Each public function takes a SparkSession and the folder holding the tables
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.operators.cleaning import activity_days, parse_fields
from credscope.operators.imputation import exact_median, impute, median_report
from credscope.operators.labels import credential_holders as holder_set
from credscope.operators.labels import mark_holders
from credscope.operators.rollup import (
    CATEGORY_COLUMNS, PROFILE_EXTRA_COLUMNS, clean_categories, first_non_null,
    first_row_names as first_names, learner_rollup,
)
from credscope.session import materialize
from credscope.sources.tables import (
    TRANSCRIPT_TEXT_COLUMNS, read_credential_awards, read_transcripts,
)

LEARNER_COLUMNS = (
    "learner_id", "total_courses", "time_on_platform", "learner_type", "learning_source",
    "delivery_type", "state", "age", "earned_credential",
)


def transcript_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transcript line with its input position; null tokens become nulls."""
    return read_transcripts(spark, data_dir, TRANSCRIPT_TEXT_COLUMNS)


def credential_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct learner ids that hold at least one credential."""
    return holder_set(read_credential_awards(spark, data_dir))


def parse_transcript_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed registration, completion and last-access instants and percent complete."""
    lines = parse_fields(read_transcripts(
        spark, data_dir, ("registration_date", "completion_date", "last_accessed_date",
                          "percent_complete")))
    return lines.select("source_file", "line_no", "registration_ts", "completion_ts",
                        "last_accessed_ts", F.col("percent").alias("percent_complete"))


def transcript_lines_with_days(spark: SparkSession, data_dir: str, extra=(), exported_before: dt.date | None = None) -> DataFrame:
    cols = ("learner_id", "activity_id", "registration_date", "completion_date",
            "last_accessed_date", "percent_complete", *CATEGORY_COLUMNS, *extra)
    return activity_days(read_transcripts(spark, data_dir, cols, exported_before))


def transcript_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: last activity instant and whole days from registration to it."""
    return transcript_lines_with_days(spark, data_dir).select(
        "source_file", "line_no", "learner_id", "last_activity_ts", "days_on_platform",
        "negative_days")


def learner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per learner: distinct activities, max days and raw first categories."""
    return learner_rollup(transcript_lines_with_days(spark, data_dir)).select(
        "learner_id", "total_courses", "max_days", *CATEGORY_COLUMNS)


def learner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration table: raw roll-up plus first admin fields, label and mean percent."""
    lines = transcript_lines_with_days(spark, data_dir, PROFILE_EXTRA_COLUMNS)
    rolled = learner_rollup(
        lines, CATEGORY_COLUMNS,
        extra=[*[first_non_null(c).alias(c) for c in PROFILE_EXTRA_COLUMNS],
               F.avg("percent").alias("avg_pct")])
    holders = holder_set(read_credential_awards(spark, data_dir))
    return mark_holders(rolled, holders, out="earned").select(
        "learner_id", "total_courses", "max_days", *CATEGORY_COLUMNS,
        *PROFILE_EXTRA_COLUMNS, F.col("earned").cast("int").alias("earned"), "avg_pct")


def labelled_learners(features: DataFrame, holders: DataFrame) -> DataFrame:
    """Cleans categories, labels and imputes a learner roll-up into the training table.

    The labelled roll-up is read twice (for the median and for the rows), so
    it is checkpointed once instead of rescanning the transcripts.
    """
    labelled = materialize(
        mark_holders(clean_categories(features), holders, out="earned_credential"))
    median = exact_median(labelled, "max_days")
    return impute(labelled, "max_days", "time_on_platform", median).select(
        "learner_id", "total_courses", "time_on_platform", *CATEGORY_COLUMNS,
        F.col("earned_credential").cast("int").alias("earned_credential"))


def prepare_learner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled, imputed learner table that training reads."""
    features = learner_rollup(transcript_lines_with_days(spark, data_dir))
    holders = holder_set(read_credential_awards(spark, data_dir))
    return labelled_learners(features, holders)


def impute_days_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner-level median of days used for imputation and how many it fills."""
    features = materialize(learner_rollup(transcript_lines_with_days(spark, data_dir)))
    return median_report(features, "max_days", exact_median(features, "max_days"))


def transcript_credential_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transcript line marked with whether its learner holds a credential."""
    lines = read_transcripts(spark, data_dir, ("learner_id",))
    holders = holder_set(read_credential_awards(spark, data_dir))
    return mark_holders(lines, holders, out="earned").select(
        "source_file", "line_no", "learner_id", F.col("earned").cast("int").alias("earned"))


def first_row_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's name on the learner's first line, even when it is null."""
    return first_names(read_transcripts(spark, data_dir, ("learner_id", "learner_name")))


def attach_learner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled learner table with each learner's first-line name attached."""
    learners = prepare_learner_table(spark, data_dir)
    names = first_row_names(spark, data_dir)
    return learners.join(names, "learner_id", "left").select(
        "learner_id", "learner_name", "total_courses", "time_on_platform", "earned_credential")
