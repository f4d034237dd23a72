"""Metrics, confusion counts, exact AUC and ROC points on hand-worked inputs."""

from __future__ import annotations

import pytest

from credscope.operators.evaluation import (
    binary_metrics, classification_report, confusion_matrix, roc_auc, roc_curve, with_prediction,
)


def _from_counts(spark, tn, fp, fn, tp):
    rows = [("m", 0, 0.2)] * tn + [("m", 0, 0.8)] * fp + [("m", 1, 0.2)] * fn + [("m", 1, 0.8)] * tp
    return with_prediction(spark.createDataFrame(rows, "model string, label int, probability double"))


def test_published_metrics_from_counts(spark):
    m = binary_metrics(_from_counts(spark, 5434, 594, 144, 3043)).first()
    assert (round(m["accuracy"], 4), round(m["precision"], 4), round(m["recall"], 4),
            round(m["f1"], 4)) == (0.9199, 0.8367, 0.9548, 0.8919)


def test_zero_denominators_give_zero(spark):
    m = binary_metrics(_from_counts(spark, 10, 0, 3, 0)).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def test_auc_counts_ties_as_half(spark):
    rows = [("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9)]
    df = spark.createDataFrame(rows, "model string, label int, probability double")
    assert roc_auc(df).first()["roc_auc"] == pytest.approx(0.875)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4)], "model string, label int, probability double")
    assert roc_auc(df).first()["roc_auc"] is None


def test_roc_curve_drops_straight_runs(spark):
    # Thresholds 0.9, 0.8, 0.7 add one positive each: 0.8 lies on a straight run.
    rows = [("m", 1, 0.9), ("m", 1, 0.8), ("m", 1, 0.7), ("m", 0, 0.6), ("m", 0, 0.3), ("m", 1, 0.3)]
    df = spark.createDataFrame(rows, "model string, label int, probability double")
    got = [(r["point"], r["threshold"], r["fpr"], r["tpr"])
           for r in roc_curve(df).orderBy("point").collect()]
    assert got == [(0, None, 0.0, 0.0), (1, 0.9, 0.0, 0.25), (2, 0.7, 0.0, 0.75),
                   (3, 0.6, 0.5, 0.75), (4, 0.3, 1.0, 1.0)]


def test_confusion_cells_include_zeros(spark):
    cells = {(r["actual"], r["predicted"]): r["learners"]
             for r in confusion_matrix(_from_counts(spark, 4, 0, 2, 1)).collect()}
    assert cells == {(0, 0): 4, (0, 1): 0, (1, 0): 2, (1, 1): 1}


def test_classification_report_rows(spark):
    rep = {r["row_label"]: r for r in classification_report(_from_counts(spark, 6, 2, 1, 3)).collect()}
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["support"] == 12
    assert rep["No Credential"]["support"] == 8 and rep["Earned Credential"]["support"] == 4
    assert rep["macro avg"]["f1"] == pytest.approx(
        (rep["No Credential"]["f1"] + rep["Earned Credential"]["f1"]) / 2)
    assert rep["weighted avg"]["recall"] == pytest.approx((6 / 8 * 8 + 3 / 4 * 4) / 12)
