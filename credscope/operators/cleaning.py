"""Row-level cleaning of transcript lines: typed fields, last activity and days on platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.functions.text import (
    day_first_timestamp, instant_from_normalised, normalised_instant_text, null_token, to_number,
    whole_days_between,
)

# Columns removed from every cleaned export: constant, redundant, sparse or personal.
DROPPED_COLUMNS = (
    "learner_name", "vendor", "learner_status", "geography", "delivery_category",
    "completed_date", "transcript_date", "cancellation_type", "other_college",
)

# The same drop list as export header display names; a header loses those it has.
DROPPED_HEADERS = (
    "Cancellation Type", "Vendor", "Learner Status", "Delivery Category", "Geography",
    "Completed date", "Transcript Date", "User Registration Date Range",
    "Percent Of Expected Duration Complete", "Expected Learning Duration",
    "Learner Cancellation Date", "Other Referrer Source", "Other Learner Type",
    "Other College", "Catalog Groupspace Name", "Learner - Name",
)


def with_instants(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds parsed instants; each text column is normalised once, in its own projection.

    The normalised text is referenced several times by the parser, so it is
    computed in a separate projection that the optimizer keeps apart instead
    of repeating it in every reference.
    """
    temps = {f"_norm_{out}": normalised_instant_text(src) for out, src in columns.items()}
    staged = df.withColumns(temps)
    parsed = staged.withColumns(
        {out: instant_from_normalised(f"_norm_{out}") for out in columns})
    return parsed.drop(*temps)


def parse_fields(df: DataFrame) -> DataFrame:
    """Adds typed registration, completion and last-access instants and percent complete."""
    staged = with_instants(df, {"completion_ts": "completion_date",
                                 "last_accessed_ts": "last_accessed_date"})
    return staged.withColumns({
        "registration_ts": day_first_timestamp("registration_date"),
        "percent": to_number("percent_complete"),
    })


def activity_days(df: DataFrame) -> DataFrame:
    """Adds the last activity instant and whole days from registration to it.

    Last activity is the last-access time when present, else the completion
    time (not the later of the two). A negative day count becomes null and
    is flagged; zero is kept.
    """
    parsed = parse_fields(df)
    last = F.coalesce(F.col("last_accessed_ts"), F.col("completion_ts"))
    diff = whole_days_between(F.col("registration_ts"), last)
    return parsed.withColumns({
        "last_activity_ts": last,
        "days_on_platform": F.when(diff >= 0, diff),
        "negative_days": F.coalesce(diff < 0, F.lit(False)),
    })


def clean_export_lines(raw: DataFrame) -> DataFrame:
    """Cleans raw export lines: derived activity columns added, unused columns dropped.

    Kept columns pass through as their original text, null tokens included.
    """
    kept = [c for c in raw.columns if c not in DROPPED_COLUMNS and c != "exported_at"]
    parsed = with_instants(raw, {"_last": "last_accessed_date", "_done": "completion_date"})
    last = F.coalesce(F.col("_last"), F.col("_done"))
    diff = whole_days_between(day_first_timestamp("registration_date"), last)
    return parsed.select(
        *kept,
        last.alias("last_activity_date"),
        F.when(diff >= 0, diff).alias("time_on_platform_days"),
    )


def cleaned_learner_lines(cleaned: DataFrame) -> DataFrame:
    """Reads cleaned export lines back into the typed form the roll-up expects."""
    cols = ["learner_id", "activity_id", "learner_type", "learning_source",
            "delivery_type", "state", "age"]
    return cleaned.select(
        "source_file", "line_no", *[null_token(c).alias(c) for c in cols],
        F.col("time_on_platform_days").cast("double").alias("days_on_platform"),
    )
