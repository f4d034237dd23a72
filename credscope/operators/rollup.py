"""Roll transcript lines up to one row per learner.

"First" means the first non-null value in input order (source file, then
line), chosen separately for each column, so two columns may come from
different lines. ``min_by`` is a partial aggregate: each task reduces its own
lines before the shuffle, so a learner that holds a large share of all lines
(a shared guest account) does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.functions.text import clean_category, strip_country_tag

CATEGORY_COLUMNS = ("learner_type", "learning_source", "delivery_type", "state", "age")
PROFILE_EXTRA_COLUMNS = ("source", "transcript_type", "activity_status")


def input_order() -> Column:
    return F.struct(F.col("source_file"), F.col("line_no"))


def first_non_null(c: str) -> Column:
    """The first non-null value of ``c`` in input order."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), input_order()))


def first_row_value(c: str) -> Column:
    """The value of ``c`` on the first line in input order, even when it is null."""
    return F.min_by(F.col(c), input_order())


def learner_rollup(lines: DataFrame, firsts: Iterable[str] = CATEGORY_COLUMNS,
                   extra: Iterable[Column] = ()) -> DataFrame:
    """One row per non-null learner id: distinct activities, max days and first values.

    ``lines`` needs learner_id, activity_id, days_on_platform, the ``firsts``
    columns and the input-order columns. Activities are counted from their ids alone:
    beside the other aggregates, Spark would carry all first values for every activity.
    """
    known = lines.where(F.col("learner_id").isNotNull())
    values = known.groupBy("learner_id").agg(
        F.max("days_on_platform").cast("double").alias("max_days"),
        *[first_non_null(c).alias(c) for c in firsts],
        *extra,
    )
    counts = (known.where(F.col("activity_id").isNotNull()).select("learner_id", "activity_id").distinct()
              .groupBy("learner_id").agg(F.count(F.lit(1)).alias("total_courses")))
    return values.join(counts, "learner_id", "left").select(
        "learner_id", F.coalesce("total_courses", F.lit(0).cast("long")).alias("total_courses"),
        *[c for c in values.columns if c != "learner_id"])


def clean_categories(df: DataFrame, columns: Iterable[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Strips ' - IN' from state, then maps 'Not Available' and null to 'Unknown'."""
    out = df
    for c in columns:
        value = strip_country_tag(c) if c == "state" else F.col(c)
        out = out.withColumn(c, clean_category(value))
    return out


def first_row_names(lines: DataFrame) -> DataFrame:
    """Each learner's name as it stands on the learner's first line."""
    return (
        lines.where(F.col("learner_id").isNotNull())
        .groupBy("learner_id")
        .agg(first_row_value("learner_name").alias("learner_name"))
    )


def upload_rollup(lines: DataFrame) -> DataFrame:
    """One scoring row per uploaded learner, before categories are cleaned.

    ``lines`` needs learner_id, learner_name, activity_id, the category
    columns, days_on_platform and registration_ts. The learner's name and
    registration are the first non-null values in input order.
    """
    return learner_rollup(
        lines, CATEGORY_COLUMNS,
        extra=[first_non_null("learner_name").alias("learner_name"),
               first_non_null("registration_ts").alias("registration_ts")])
