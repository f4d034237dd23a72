"""Settings of the boosted trees, chosen by validation inside the training learners."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.operators.evaluation import roc_auc
from credscope.operators.models import MIN_LEAF_ROWS, fit, predict
from credscope.operators.sampling import class_counts, smote, stratified_folds
from credscope.session import materialize, side_by_side

#: Least rows in a leaf; more of them keep trees from following single learners.
LEAF_ROWS = (MIN_LEAF_ROWS, 64, 256)
_NEIGHBOURS = 5


def choose_leaf_rows(train: DataFrame, options: Sequence[int] = LEAF_ROWS, folds: int = 5, validated: int = 1,
                     boost_rounds: int = 100, integer_dims: Sequence[int] = (0, 2, 3, 4, 5, 6)) -> int:
    """The option with the highest mean ROC AUC on validating learners; ties go to the earlier one.

    ``train`` is divided into stratified ``folds``. ``validated`` of them take turns to validate a
    model of the others, which are oversampled; one is enough unless a class is small. With too
    few learners to oversample, the first option is taken.
    """
    counts = class_counts(train)
    if len(counts) < 2 or min(counts.values()) * (folds - 1) // folds <= _NEIGHBOURS:
        return options[0]
    folded = materialize(stratified_folds(train, folds))
    parts = [(materialize(smote(folded.where(F.col("fold") != k).drop("fold"), _NEIGHBOURS, integer_dims=integer_dims)),
              folded.where(F.col("fold") == k)) for k in range(validated)]

    def auc(fitting: DataFrame, validating: DataFrame, leaf_rows: int) -> float:
        model = fit("boosted_trees", fitting, boost_rounds=boost_rounds, leaf_rows=leaf_rows)
        return roc_auc(predict(model, validating).withColumn("model", F.lit("boosted_trees"))).first()["roc_auc"]

    scores = side_by_side([partial(auc, *part, rows) for rows in options for part in parts])
    means = [sum(scores[k * validated:(k + 1) * validated]) / validated for k in range(len(options))]
    return options[means.index(max(means))]
