"""Evaluation jobs over two fixed stand-in scorers.

The stand-ins need no fitted model, so the evaluation operators can be run
and checked exactly: 'by_courses' scores n^2 / (n^2 + 1600) for n distinct
activities and 'by_days' scores d / (d + 2000) for d imputed days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.functions.scoring import course_count_probability, days_probability
from credscope.operators.evaluation import (
    best_by, binary_metrics, classification_report, compare_models, confusion_matrix,
    roc_auc, roc_curve, with_prediction,
)
from credscope.plans.preparation import prepare_learner_table
from credscope.session import materialize

SCORERS = ("by_courses", "by_days")


def scored_learners(learners: DataFrame) -> DataFrame:
    """One row per learner and scorer: label, probability and prediction."""
    scorers = F.array(
        F.struct(F.lit("by_courses").alias("scorer"),
                 course_count_probability(F.col("total_courses")).alias("probability")),
        F.struct(F.lit("by_days").alias("scorer"),
                 days_probability(F.col("time_on_platform")).alias("probability")))
    long = learners.select("learner_id", F.col("earned_credential").cast("int").alias("label"),
                           F.inline(scorers))
    return with_prediction(long)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(scored_learners(prepare_learner_table(spark, data_dir)))


def binary_metrics_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the credential class per scorer."""
    return binary_metrics(_scored(spark, data_dir), "scorer")


def roc_auc_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per scorer."""
    return roc_auc(_scored(spark, data_dir), "scorer")


def roc_curve_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per scorer, one per distinct threshold, redundant points dropped."""
    return roc_curve(_scored(spark, data_dir), "scorer")


def confusion_matrix_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts per scorer, empty cells included."""
    return confusion_matrix(_scored(spark, data_dir), "scorer")


def classification_report_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per scorer."""
    return classification_report(_scored(spark, data_dir), "scorer")


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comparison row per scorer with the four metrics and ROC AUC."""
    return compare_models(_scored(spark, data_dir), "scorer").select(
        "scorer", "accuracy", "precision", "recall", "f1", "roc_auc")


def best_scorer_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer with the highest F1; ties go to the first listed."""
    return best_by(compare_scorers(spark, data_dir), list(SCORERS), "f1", "scorer").select(
        "scorer", "f1")
