"""Exploration and file-validation jobs run before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.operators.cleaning import DROPPED_HEADERS, activity_days
from credscope.operators.imputation import approx_median, median_report
from credscope.operators.profiling import (
    approx_column_profile as approx_profile, category_rates, class_balance as balance,
    column_profile as profile_columns, missing_report, numeric_separation as separation,
    top_per_group,
)
from credscope.operators.rollup import learner_rollup
from credscope.plans.preparation import (
    learner_profile, prepare_learner_table, transcript_lines_with_days,
)
from credscope.sources.tables import (
    ID_HEADER, REQUIRED_HEADERS, read_export_files, read_raw_transcripts, read_transcripts,
    read_uploads,
)

PROFILE_EXCLUDED = ("source_file", "line_no", "exported_at")
SEPARATION_FEATURES = ("total_courses", "max_days", "avg_pct")
RATE_FEATURES = ("learner_type", "delivery_type", "source", "learning_source", "age",
                 "transcript_type", "activity_status", "state")
PROFILE_COLUMNS = ("learner_id", "total_courses", "max_days", "learner_type", "learning_source",
                   "delivery_type", "state", "age", "source", "transcript_type",
                   "activity_status", "earned", "avg_pct")


def _profiled_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in PROFILE_EXCLUDED]


def transcript_overview(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Files, lines, distinct learners and distinct header names of the transcripts."""
    lines = read_transcripts(spark, data_dir, ("learner_id",))
    learners = (F.approx_count_distinct("learner_id", 0.005) if approximate
                else F.count_distinct("learner_id"))
    headers = read_export_files(spark, data_dir).where(F.col("file_kind") == "transcript")
    columns = headers.select(F.explode("header").alias("h")).select(
        F.count_distinct("h")).scalar()
    return lines.agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"),
        learners.cast("long").alias("learners"),
    ).select("files", "rows", "learners", columns.cast("long").alias("columns"))


def approx_transcript_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size overview with a HyperLogLog++ count of distinct learners."""
    return transcript_overview(spark, data_dir, approximate=True)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill share and exact distinct values of every transcript column."""
    raw = read_raw_transcripts(spark, data_dir)
    return profile_columns(raw, _profiled_columns(raw))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fill share and approximate distinct values of every transcript column."""
    raw = read_raw_transcripts(spark, data_dir)
    return approx_profile(raw, _profiled_columns(raw))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transcript export: columns before and after cleaning, activity and days fill."""
    files = read_export_files(spark, data_dir).where(F.col("file_kind") == "transcript")
    lines = activity_days(read_transcripts(
        spark, data_dir, ("registration_date", "completion_date", "last_accessed_date",
                          "percent_complete")))
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count("last_activity_ts").alias("with_activity"),
        F.count("days_on_platform").alias("with_days"))
    dropped = F.array(*[F.lit(h) for h in DROPPED_HEADERS])
    before = F.size("header")
    after = before - F.size(F.array_intersect(F.array_distinct("header"), dropped)) + F.lit(2)
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return files.join(per_file, "source_file", "left").select(
        "source_file", before.cast("int").alias("columns_before"),
        after.cast("int").alias("columns_after"), rows.cast("long").alias("rows"),
        F.try_divide(F.lit(100.0) * F.col("with_activity"), F.col("rows")).alias("pct_with_activity"),
        F.try_divide(F.lit(100.0) * F.col("with_days"), F.col("rows")).alias("pct_with_days"))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learner-profile columns with missing values, by rounded percentage."""
    return missing_report(learner_profile(spark, data_dir), PROFILE_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners who earned a credential and who did not, with shares."""
    return balance(prepare_learner_table(spark, data_dir))


def numeric_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median of three numeric features per label value."""
    return separation(learner_profile(spark, data_dir), SEPARATION_FEATURES)


def approx_numeric_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and approximate median of three numeric features per label value."""
    return separation(learner_profile(spark, data_dir), SEPARATION_FEATURES, approximate=True)


def category_credential_rates(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Credential rate and learners per raw category value held by at least ``min_count``."""
    return category_rates(learner_profile(spark, data_dir), RATE_FEATURES, min_count=min_count)


def top_category_rates(spark: SparkSession, data_dir: str, k: int = 8,
                       min_count: int = 50) -> DataFrame:
    """The ``k`` highest-rate values of each categorical attribute."""
    return top_per_group(category_credential_rates(spark, data_dir, min_count), k)


def approx_days_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate learner-level median of days (rank error within 1%), exact counts."""
    features = learner_rollup(transcript_lines_with_days(spark, data_dir))
    return median_report(features, "max_days", approx_median(features, "max_days"))


def validation_from_counts(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Per delivered file: rows received, declared count check, missing required headers.

    ``counts`` holds (source_file, file_kind, n) for the lines received.
    """
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    actual = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return files.join(counts, ["source_file", "file_kind"], "left").select(
        "source_file", "file_kind", "declared_rows", actual.alias("actual_rows"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == actual)
        .alias("count_matches"),
        F.filter(required, lambda h: ~F.array_contains(F.col("header"), h)).alias("missing_required"),
        (~F.array_contains(F.col("header"), F.lit(ID_HEADER))).alias("rejected"))


def validate_files(files: DataFrame, transcripts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Validates delivered files against the transcript and upload lines received."""
    counts = (
        transcripts.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("file_kind", F.lit("transcript"))
        .unionByName(uploads.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("file_kind", F.lit("upload"))))
    return validation_from_counts(files, counts)


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks every delivered file before loading."""
    return validate_files(
        read_export_files(spark, data_dir),
        read_raw_transcripts(spark, data_dir).select("source_file"),
        read_uploads(spark, data_dir).select("source_file"))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exploration sections as one long table of (section, item, key, value) text rows.

    Sections: overview, column fill, class balance, numeric separation, top
    category rates and missing values. Each section is its own distributed
    aggregate; only their small results are stacked.
    """
    def section(name: str, df: DataFrame, item: str, key: str | None = None) -> DataFrame:
        values = [c for c in df.columns if c not in (item, key)]
        stacked = df.select(
            F.col(item).cast("string").alias("item"),
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
            F.inline(F.array(*[F.struct(F.lit(v).alias("measure"),
                                        F.col(v).cast("string").alias("value")) for v in values])))
        return stacked.select(F.lit(name).alias("section"), "item", "key", "measure", "value")

    overview = transcript_overview(spark, data_dir).withColumn("item", F.lit("transcripts"))
    parts = [
        section("overview", overview, "item"),
        section("column_profile", column_profile(spark, data_dir), "column_name"),
        section("class_balance", class_balance(spark, data_dir), "earned_credential"),
        section("numeric_separation", numeric_separation(spark, data_dir), "feature", "earned"),
        section("top_category_rates", top_category_rates(spark, data_dir), "feature", "value"),
        section("missing_values", missing_value_report(spark, data_dir), "column_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
