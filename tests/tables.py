"""Builds small raw tables in the shape of the exports, for hand-worked tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

TRANSCRIPT_COLUMNS = (
    "learner_id", "learner_name", "learner_type", "activity_id", "activity_title",
    "activity_duration", "delivery_type", "learning_source", "state", "age", "registration_date",
    "completion_date", "last_accessed_date", "source", "transcript_status", "transcript_type",
    "activity_status", "referrer_source", "college", "percent_complete", "enrollment_date",
    "vendor", "learner_status", "geography", "delivery_category", "completed_date",
    "transcript_date", "cancellation_type", "other_college",
)


def transcript_rows(spark: SparkSession, lines: list[dict]):
    """lines: dicts with source_file, line_no and any transcript columns (others null)."""
    exported = dt.datetime(2026, 2, 1)
    rows = [(ln["source_file"], ln["line_no"], exported,
             *[ln.get(c) for c in TRANSCRIPT_COLUMNS]) for ln in lines]
    schema = "source_file string, line_no bigint, exported_at timestamp, " + ", ".join(
        f"{c} string" for c in TRANSCRIPT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def credential_awards(spark: SparkSession, ids: list[str | None]):
    rows = [(i + 1, lid, "Certificate", "01-02-2026", None) for i, lid in enumerate(ids)]
    return spark.createDataFrame(
        rows, "award_id bigint, learner_id string, credential_name string, issued_on string, "
              "issuer string")


def write_tables(folder: str, **tables) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
