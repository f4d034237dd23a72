"""Tests of the boosted model on learners and times that it has not seen."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.functions.text import day_first_timestamp, null_token, utc_midnight
from credscope.operators.encoding import feature_vectors, fit_category_codes
from credscope.operators.evaluation import compare_models
from credscope.operators.models import fit, predict
from credscope.operators.rollup import learner_rollup
from credscope.operators.sampling import class_counts, smote, stratified_split
from credscope.plans.modelling import TrainingRun
from credscope.plans.preparation import labelled_learners, transcript_lines_with_days
from credscope.session import materialize, side_by_side, stored
from credscope.sources.tables import read_credential_awards

TRAINED_AT, SCORED_AT = dt.date(2025, 7, 1), dt.date(2026, 1, 1)
HORIZON_MONTHS = 6
#: Tree depth and learning rate.
SETTINGS = ((3, 0.1), (3, 0.3), (6, 0.1), (6, 0.3))
_NEIGHBOURS = 5


def first_awards(awards: DataFrame) -> DataFrame:
    """Each holder's first award date, and whether some award of theirs has no readable date."""
    issued = day_first_timestamp("issued_on")
    return awards.select(null_token("learner_id").alias("learner_id"), issued.alias("issued")).where("learner_id is not null").groupBy(
        "learner_id").agg(F.min("issued").alias("first_award"), F.max(F.col("issued").isNull()).alias("undated"))


def snapshot(spark: SparkSession, data_dir: str, day: dt.date, months: int = HORIZON_MONTHS) -> DataFrame:
    """Learners as known on ``day``, labelled by whether they earn a first credential in the ``months`` after.

    Only lines exported before that day are read, so nothing later can leak into the features.
    Learners with an earlier award are left out, and so are those with an award of unknown date.
    """
    lines = transcript_lines_with_days(spark, data_dir, exported_before=day)
    awards = first_awards(read_credential_awards(spark, data_dir))
    learners = labelled_learners(learner_rollup(lines), awards.select("learner_id")).drop("earned_credential").join(awards, "learner_id", "left")
    end = utc_midnight(_months_later(day, months))
    return learners.where("not coalesce(undated, false)").where(F.col("first_award").isNull() | (F.col("first_award") >= utc_midnight(day))).withColumn(
        "earned_credential", F.coalesce(F.col("first_award") < end, F.lit(False)).cast("int")).drop("first_award", "undated")


def _months_later(day: dt.date, months: int) -> dt.date:
    years, month = divmod(day.month - 1 + months, 12)
    return day.replace(year=day.year + years, month=month + 1)


def backtest_credential_forecast(spark: SparkSession, data_dir: str, trained_at: dt.date = TRAINED_AT, scored_at: dt.date = SCORED_AT,
                                 boost_rounds: int = 100) -> DataFrame:
    """Chances of a first credential after ``scored_at``, by a model of what was known at ``trained_at``.

    The rarer class is oversampled if it has enough learners for that. First credentials are too
    few for validation to tell leaf sizes apart, so the trees keep their default.
    """
    train = stored(snapshot(spark, data_dir, trained_at))
    codes = stored(fit_category_codes(train))
    vectors = materialize(feature_vectors(train, codes))
    counts = class_counts(vectors)
    if len(counts) < 2:
        raise ValueError(f"learners of one class only are known at {trained_at}: {counts}")
    balanced = materialize(smote(vectors, _NEIGHBOURS)) if min(counts.values()) > _NEIGHBOURS else vectors
    model = fit("boosted_trees", balanced, boost_rounds=boost_rounds)
    scored = predict(model, feature_vectors(stored(snapshot(spark, data_dir, scored_at)), codes))
    return scored.select("learner_id", F.col("label").cast("int").alias("label"), "probability", "prediction")


def tune_boosted_trees(vectors: DataFrame, settings=SETTINGS, **others) -> DataFrame:
    """The exact ROC AUC of each (depth, rate) on validating learners, and that of the best on the hold-out.

    ``others`` are settings that all models share. A fifth of the training learners validates; the hold-out is scored once, by the chosen
    setting refitted on all training learners, and takes no part in the choice.
    """
    split = materialize(stratified_split(vectors))
    train, test = split.where("not is_test").drop("is_test"), split.where("is_test")
    inner = materialize(stratified_split(train))
    fitting = materialize(smote(inner.where("not is_test").drop("is_test"), _NEIGHBOURS))

    def auc(rows: DataFrame, seen: DataFrame, depth: int, rate: float) -> float:
        model = fit("boosted_trees", rows, depth=depth, rate=rate, **others)
        return compare_models(predict(model, seen).withColumn("model", F.lit("boosted_trees")), "model").first()["roc_auc"]

    scores = side_by_side([partial(auc, fitting, inner.where("is_test"), *s) for s in settings])
    best = max(range(len(settings)), key=lambda k: (scores[k], -k))
    holdout = auc(materialize(smote(train, _NEIGHBOURS)), test, *settings[best])
    rows = [(f"depth {depth}, rate {rate}", scores[k], k == best, holdout if k == best else None) for k, (depth, rate) in enumerate(settings)]
    return vectors.sparkSession.createDataFrame(rows, "setting string, validation_auc double, is_chosen boolean, holdout_auc double")


def tune_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chooses the boosted model's depth and rate on training learners alone, then tests the choice once."""
    run = TrainingRun(spark, data_dir)
    return tune_boosted_trees(run.vectors, **run.settings("boosted_trees"))
