"""Classifier evaluation over a long prediction table.

Every function takes rows of (model, label, probability[, prediction]) and
groups by ``model``, so several models or stand-in scorers are evaluated in
one pass. Metrics are those of the credential class (label 1); a metric whose
denominator is 0 is 0. The ROC AUC is exact: scores are not binned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.operators.ranking import running_totals
from credscope.session import materialize


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def with_prediction(pred: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``prediction`` = 1 when the probability exceeds ``threshold`` strictly."""
    return pred.withColumn("prediction",
                           F.when(F.col("probability") > threshold, 1).otherwise(0).cast("int"))


def confusion_counts(pred: DataFrame, model: str = "model") -> DataFrame:
    """One row per model with tn, fp, fn, tp."""
    y, p = F.col("label"), F.col("prediction")
    return pred.groupBy(model).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def metrics_from_counts(counts: DataFrame, model: str = "model") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1, from confusion counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        model,
        _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"))


def binary_metrics(pred: DataFrame, model: str = "model") -> DataFrame:
    return metrics_from_counts(confusion_counts(pred, model), model)


def confusion_matrix(pred: DataFrame, model: str = "model") -> DataFrame:
    """Four rows per model, one per (actual, predicted) cell, empty cells as 0."""
    counts = confusion_counts(pred, model)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(c).alias("learners"))
                      for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(model, F.inline(cells))


def classification_report(pred: DataFrame, model: str = "model") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    counts = confusion_counts(pred, model)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _ratio(2 * p0 * r0, p0 + r0), _ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    acc = _ratio(tp + tn, n)
    null = F.lit(None).cast("double")

    def w(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n)

    def row(label: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(label).alias("row_label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.alias("support"))

    rows = F.array(
        row("No Credential", p0, r0, f0, s0),
        row("Earned Credential", p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n),
    )
    return counts.select(model, F.inline(rows))


def _threshold_counts(pred: DataFrame, model: str) -> DataFrame:
    y = F.col("label")
    return pred.groupBy(model, "probability").agg(
        F.count_if(y == 1).cast("long").alias("pos"), F.count_if(y == 0).cast("long").alias("neg"))


def roc_auc(pred: DataFrame, model: str = "model") -> DataFrame:
    """Exact area under the ROC curve per model; ties count one half.

    Scores are reduced to one row per distinct value, then each positive
    counts the negatives strictly below its score plus half of those equal.
    Null when a class is absent.
    """
    per_score = _threshold_counts(pred, model)
    cum = running_totals(per_score, [F.col("probability").asc()], {"neg_upto": F.col("neg")},
                         partition_by=[model])
    below = F.col("neg_upto") - F.col("neg")
    return cum.groupBy(model).agg(
        F.sum(F.col("pos") * (below + F.col("neg") * F.lit(0.5))).alias("u"),
        F.sum("pos").alias("npos"), F.sum("neg").alias("nneg"),
    ).select(model, F.try_divide(F.col("u"), F.col("npos").cast("double") * F.col("nneg")).alias("roc_auc"))


def roc_curve(pred: DataFrame, model: str = "model", drop_intermediate: bool = True) -> DataFrame:
    """ROC points per model: the start, then one per distinct threshold, descending.

    With ``drop_intermediate`` a point is dropped (except the first and last
    threshold) when the count steps before and after it are equal, i.e. it
    lies inside a straight run. Neighbours are found by equi-joins on the
    point index, so no model's curve is sorted in a single task.
    """
    per_score = materialize(_threshold_counts(pred, model))
    cum = running_totals(
        per_score, [F.col("probability").desc()],
        {"tps": F.col("pos"), "fps": F.col("neg"), "idx": F.lit(1).cast("long")},
        partition_by=[model])
    totals = per_score.groupBy(model).agg(F.sum("pos").alias("npos"), F.sum("neg").alias("nneg"),
                                          F.count(F.lit(1)).alias("m"))
    pts = cum.join(F.broadcast(totals), model)  # one row per model
    if drop_intermediate:
        prev = pts.select(model, (F.col("idx") + 1).alias("idx"),
                          F.col("tps").alias("tps_prev"), F.col("fps").alias("fps_prev"))
        nxt = pts.select(model, (F.col("idx") - 1).alias("idx"),
                         F.col("tps").alias("tps_next"), F.col("fps").alias("fps_next"))
        linked = pts.join(prev, [model, "idx"], "left").join(nxt, [model, "idx"], "left")
        inner = (F.col("idx") > 1) & (F.col("idx") < F.col("m"))
        straight = (((F.col("tps") - F.col("tps_prev")) == (F.col("tps_next") - F.col("tps")))
                    & ((F.col("fps") - F.col("fps_prev")) == (F.col("fps_next") - F.col("fps"))))
        pts = linked.where(~(inner & straight))
    kept = pts.select(model, F.col("probability").alias("threshold"),
                      F.try_divide(F.col("fps").cast("double"), F.col("nneg")).alias("fpr"),
                      F.try_divide(F.col("tps").cast("double"), F.col("npos")).alias("tpr"))
    numbered = running_totals(kept, [F.col("threshold").desc()],
                              {"point": F.lit(1).cast("long")}, partition_by=[model])
    start = totals.select(model, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(numbered.select(
        model, F.col("point").cast("int").alias("point"), "threshold", "fpr", "tpr"))


def compare_models(pred: DataFrame, model: str = "model") -> DataFrame:
    """One row per model: accuracy, precision, recall, F1 and exact ROC AUC."""
    return binary_metrics(pred, model).join(roc_auc(pred, model), model, "left")


def best_by(comparison: DataFrame, order: list[str], metric: str = "f1",
            model: str = "model") -> DataFrame:
    """The row with the highest ``metric``; a tie goes to the model listed first."""
    rank = F.array_position(F.array(*[F.lit(m) for m in order]), F.col(model))
    return comparison.orderBy(F.col(metric).desc(), rank.asc()).limit(1)
