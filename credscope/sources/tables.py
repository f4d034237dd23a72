"""Readers for the raw learning-activity tables.

The tables are Parquet files named after the table (``<data_dir>/<name>.parquet``).
Business columns arrive as raw text; parsing happens in ``credscope.operators``.
Every reader selects only the columns it is asked for, so the scan prunes
columns and filters reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.functions.text import null_token, utc_midnight

ORDER_COLUMNS = ("source_file", "line_no")

# Export header display names and the engine column each one fills.
HEADER_COLUMNS = {
    "Learner - ID": "learner_id",
    "Learner - Name": "learner_name",
    "Learner - Type": "learner_type",
    "Learning activity - ID": "activity_id",
    "Learning activity - Title": "activity_title",
    "Learning activity - Duration": "activity_duration",
    "Delivery Type": "delivery_type",
    "Learning Source Name": "learning_source",
    "State": "state",
    "Age At Registration": "age",
    "User Registration Date": "registration_date",
    "Completion Date": "completion_date",
    "Learning Last Accessed Date": "last_accessed_date",
    "Source": "source",
    "Transcript status": "transcript_status",
    "Transcript Type": "transcript_type",
    "Learning Activity Status": "activity_status",
    "Referrer Source": "referrer_source",
    "College": "college",
    "Percent complete": "percent_complete",
    "Learner Enrollment Date": "enrollment_date",
    "Vendor": "vendor",
    "Learner Status": "learner_status",
    "Geography": "geography",
    "Delivery Category": "delivery_category",
    "Completed date": "completed_date",
    "Transcript Date": "transcript_date",
    "Cancellation Type": "cancellation_type",
    "Other College": "other_college",
    "last_activity_date": "last_activity_date",
    "time_on_platform_days": "time_on_platform_days",
}

# Columns an export must carry before it is loaded, as display names, in report order.
REQUIRED_HEADERS = (
    "Learner - ID", "Learning activity - ID", "Learner - Type", "Learning Source Name",
    "Delivery Type", "State", "Age At Registration", "User Registration Date",
    "Completion Date", "Learning Last Accessed Date",
)
ID_HEADER = "Learner - ID"

# Text columns of a transcript line that the learner-level jobs read.
TRANSCRIPT_TEXT_COLUMNS = (
    "learner_id", "learner_name", "learner_type", "activity_id", "delivery_type",
    "learning_source", "state", "age", "registration_date", "completion_date",
    "last_accessed_date", "source", "transcript_type", "activity_status", "percent_complete",
)



class MissingColumnsError(ValueError):
    """Raised before any job runs when input lacks required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other fault is raised, so that a storage error never passes for an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fails, naming every missing column, before any Spark job is started."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df


def with_null_tokens(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replaces null tokens by real nulls in the given text columns."""
    cols = set(columns)
    return df.select(*[null_token(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def read_transcripts(spark: SparkSession, data_dir: str,
                     columns: Iterable[str] = TRANSCRIPT_TEXT_COLUMNS,
                     exported_before: dt.date | None = None) -> DataFrame:
    """Transcript lines with their input position and the null tokens turned into nulls.

    With ``exported_before``, only those exported before 00:00 UTC on that day.
    """
    cols = list(columns)
    df = read_table(spark, data_dir, "transcript_rows")
    if exported_before:
        df = df.where(F.col("exported_at") < utc_midnight(exported_before))
    require_columns(df, [*ORDER_COLUMNS, *cols])
    return with_null_tokens(df.select(*ORDER_COLUMNS, *cols), cols)


def read_raw_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcript lines exactly as exported, every column as text."""
    return read_table(spark, data_dir, "transcript_rows")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of files uploaded for scoring, exactly as uploaded."""
    return read_table(spark, data_dir, "upload_rows")


def read_credential_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credential_awards")


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def union_reports(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a frame is null; repeats stay."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
