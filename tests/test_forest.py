"""The random forest: the same trees under any partitioning, whole or grown in parts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from credscope.operators.evaluation import roc_auc
from credscope.operators.forest import Forest, fit_forest
from credscope.operators.models import fit, predict


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    points = np.column_stack([rng.integers(0, 6, 3000), rng.random(3000).round(3) * 400, rng.integers(0, 3, 3000)]).astype(float)
    label = (points[:, 0] * 60 + points[:, 1] + rng.normal(0, 60, 3000) > 350).astype(int)
    return spark.createDataFrame([(str(i), p.tolist(), int(y)) for i, (p, y) in enumerate(zip(points, label, strict=True))],
                                 "learner_id string, features array<double>, label int").cache()


def probabilities(model, rows) -> dict[str, float]:
    return {r[0]: r[1] for r in predict(model, rows).select("learner_id", "probability").collect()}


def test_forest_ignores_partitioning(rows):
    train, test = rows.where("learner_id % 4 > 0"), rows.where("learner_id % 4 = 0")
    first, second = (probabilities(fit("random_forest", train.repartition(n), trees=8), test) for n in (1, 7))
    assert len(first) == 750 and first == second


@pytest.mark.parametrize("part_rows", [600, 100_000])
def test_forest_grows_as_well_in_parts(rows, scratch_dir, part_rows):
    train, test = rows.where("learner_id % 4 > 0"), rows.where("learner_id % 4 = 0")
    forest = fit_forest(train, trees=8, part_rows=part_rows)
    assert (max(len(top[0]) for top in forest.tops) > 1) == (part_rows == 600)
    assert roc_auc(predict(forest, test).withColumn("model", F.lit("forest"))).first()["roc_auc"] > 0.9
    importances = forest.featureImportances.toArray()
    assert importances.sum() == pytest.approx(1) and importances.argmin() == 2
    forest.save(f"{scratch_dir}/forest")
    assert probabilities(Forest.load(f"{scratch_dir}/forest"), test) == probabilities(forest, test)


def test_equal_rows_stay_one_leaf(spark):
    rows = spark.createDataFrame([(str(i), [1.0, 2.0], int(i % 4 == 0)) for i in range(1000)], "learner_id string, features array<double>, label int")
    found = set(probabilities(fit_forest(rows, trees=10, part_rows=500), rows).values())
    assert len(found) == 1 and found.pop() == pytest.approx(0.25, abs=0.03)
