"""Model candidates: quality floor, agreement of probability and prediction, bundle round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credscope.operators.evaluation import roc_auc
from credscope.operators.models import fit, fitting_tasks, load_bundle, predict, save_bundle
from credscope.plans import modelling


@pytest.fixture(scope="module")
def selection(spark, data_root):
    return modelling.TrainingRun(spark, f"{data_root}/sf0.01")


def test_every_candidate_clears_the_auc_floor(selection):
    rows = {r["model"]: r for r in selection.comparison.collect()}
    assert set(rows) == {"logistic_regression", "random_forest", "boosted_trees"}
    for name, r in rows.items():
        assert r["roc_auc"] >= 0.8, name
        for m in ("accuracy", "precision", "recall", "f1"):
            assert 0.0 <= r[m] <= 1.0
    best = max(rows.values(), key=lambda r: r["f1"])
    assert selection.best == best["model"]


def test_fitting_makes_no_more_tasks_than_cores_unless_memory_asks_for_them():
    assert fitting_tasks(0, 12) == fitting_tasks(20_000, 12) == 1
    assert fitting_tasks(50_000, 12) == 3
    assert fitting_tasks(2_000_000, 12) == 12
    assert fitting_tasks(50_000_000, 12) == 50


def test_predictions_agree_with_probabilities(selection):
    pred = predict(selection.model, selection.vectors).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in pred)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in pred)


def test_bundle_round_trip(spark, selection, scratch_dir):
    path = f"{scratch_dir}/bundle"
    save_bundle(path, selection.codes, selection.model, selection.best)
    codes, model, name, order = load_bundle(spark, path)
    assert name == selection.best and order[0] == "total_courses"
    live = {r[0]: r[1] for r in predict(selection.model, selection.vectors).select(
        "learner_id", "probability").collect()}
    loaded = {r[0]: r[1] for r in predict(model, selection.vectors).select(
        "learner_id", "probability").collect()}
    assert live == loaded
    assert sorted(codes.collect()) == sorted(selection.codes.collect())


def test_logistic_fit_ignores_partitioning(spark, selection):
    vectors = selection.vectors
    a = fit("logistic_regression", vectors.repartition(1))
    b = fit("logistic_regression", vectors.repartition(6))
    pa = predict(a, vectors).select("learner_id", F.col("probability").alias("a"))
    pb = predict(b, vectors).select("learner_id", F.col("probability").alias("b"))
    worst = pa.join(pb, "learner_id").select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert worst < 1e-4
    auc = roc_auc(predict(a, vectors).withColumn("model", F.lit("lr"))).first()["roc_auc"]
    assert auc >= 0.8


@pytest.mark.parametrize("resample", ["inside", "before"])
def test_cross_validation_folds(spark, data_root, resample):
    vectors = modelling.TrainingRun(spark, f"{data_root}/sf0.001").vectors
    rows = modelling.cross_validate(vectors, "logistic_regression", k=5, resample=resample).collect()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    assert all(0.0 <= r["f1"] <= 1.0 for r in rows)
    mean = sum(r["f1"] for r in rows) / 5
    assert rows[0]["f1_mean"] == pytest.approx(mean)
    if resample == "inside":
        assert sum(r["test_rows"] for r in rows) == vectors.count()
