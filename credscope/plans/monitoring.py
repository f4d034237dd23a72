"""Jobs that watch the deliveries: late and repeated lines, and values that stopped being readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credscope.operators.cleaning import activity_days, parse_fields
from credscope.sources.tables import read_table, with_null_tokens

_DATE_COLUMNS = ("registration_date", "completion_date", "last_accessed_date")
_PARSED = {"registration_date": "registration_ts", "completion_date": "completion_ts",
           "last_accessed_date": "last_accessed_ts", "percent_complete": "percent"}


def learner_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active learners and received lines per export month, with the late and re-exported lines.

    An export covers the month before it, so a line is late when its last activity is older.
    A line is re-exported when an earlier month has one with the same learner, activity and time.
    """
    texts = ("learner_id", "activity_id", *_DATE_COLUMNS, "percent_complete")
    lines = activity_days(with_null_tokens(
        read_table(spark, data_dir, "transcript_rows").select("exported_at", *texts), texts))
    same = ("learner_id", "activity_id", "last_activity_ts")
    # Equal lines of a month are counted first, so the shared account shrinks before the window.
    counted = lines.groupBy(F.date_trunc("month", "exported_at").alias("month"), *same).agg(F.count("*").alias("n"))
    is_known = F.expr("learner_id is not null and activity_id is not null and last_activity_ts is not null")
    first = F.min("month").over(Window.partitionBy(*same))
    marked = counted.withColumns({
        "late": F.col("last_activity_ts") < F.add_months("month", -1).cast("timestamp"),
        "again": is_known & (first < F.col("month"))})
    return marked.groupBy(F.date_format("month", "yyyy-MM").alias("export_month")).agg(
        F.sum("n").alias("lines"), F.count_distinct("learner_id").alias("active_learners"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("late_lines"),
        F.coalesce(F.sum(F.when(F.col("again"), F.col("n"))), F.lit(0)).alias("reexported_lines"))


def unreadable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, the dates and numbers that cleaning turns into nulls, and the most common one."""
    raw = read_table(spark, data_dir, "transcript_rows").select("source_file", *_PARSED)
    parsed = parse_fields(with_null_tokens(raw, _PARSED))
    cells = parsed.select("source_file", F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), F.col(value).isNull().alias("is_lost"))
        for name, value in _PARSED.items()])))
    counted = cells.groupBy("source_file", "column_name", "value", "is_lost").agg(F.count("*").alias("n"))
    filled = F.col("value").isNotNull()
    lost = filled & F.col("is_lost")
    return counted.groupBy("source_file", "column_name").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias("unreadable"),
        F.min(F.when(lost, F.struct((-F.col("n")).alias("n"), "value")))["value"].alias("most_common"))
