"""Boosted trees: those of plain gradient boosting while one region holds all rows, as good in many regions, in few jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from credscope.operators.boosting import BoostedTrees, fit_boosted_trees
from credscope.operators.evaluation import roc_auc
from credscope.operators.models import fit, predict


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    points = np.column_stack([rng.integers(0, 40, 4000), rng.integers(0, 150, 4000), rng.integers(0, 3, 4000)]).astype(float)
    label = (points[:, 0] * 4 + points[:, 1] + rng.normal(0, 30, 4000) > 170).astype(int)
    return spark.createDataFrame([(str(i), p.tolist(), int(y)) for i, (p, y) in enumerate(zip(points, label, strict=True))],
                                 "learner_id string, features array<double>, label int").cache()


@pytest.fixture(scope="module")
def parts(rows):
    return rows.where("learner_id % 4 > 0"), rows.where("learner_id % 4 = 0")


def probabilities(model, rows) -> dict[str, float]:
    return {r[0]: r[1] for r in predict(model, rows).select("learner_id", "probability").collect()}


def test_one_region_gives_the_trees_of_plain_boosting(parts):
    train, test = parts
    plain = GBTClassifier(featuresCol="v", maxIter=6, maxDepth=4, stepSize=0.3, maxBins=256, minInstancesPerNode=16).fit(
        train.withColumn("v", array_to_vector("features")))
    expected = {r[0]: r[1] for r in plain.transform(test.withColumn("v", array_to_vector("features"))).select(
        "learner_id", vector_to_array("probability")[1]).collect()}
    model = fit_boosted_trees(train, rounds=6, depth=4)
    assert probabilities(model, test) == pytest.approx(expected, abs=1e-9)
    assert model.featureImportances.toArray() == pytest.approx(plain.featureImportances.toArray(), abs=1e-6)


def test_many_regions_fit_as_well_under_any_partitioning(parts, scratch_dir):
    train, test = parts
    model = fit_boosted_trees(train.repartition(1), rounds=20, leaf_rows=64, region_cells=900)
    assert model.regions.count() > 2
    assert roc_auc(predict(model, test).withColumn("model", F.lit("boosted"))).first()["roc_auc"] > 0.9
    found = probabilities(model, test)
    assert len(found) == test.count() and found == probabilities(fit_boosted_trees(train.repartition(7), rounds=20, leaf_rows=64, region_cells=900), test)
    model.save(f"{scratch_dir}/boosted")
    assert probabilities(BoostedTrees.load(f"{scratch_dir}/boosted"), test) == found


def test_more_trees_take_no_more_jobs(spark, parts):
    def jobs(rounds: int) -> int:
        spark.sparkContext.setJobGroup(f"boost {rounds}", "")
        fit("boosted_trees", parts[0], boost_rounds=rounds)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boost {rounds}"))

    assert 0 < jobs(2) == jobs(30)


def test_equal_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(str(i), [1.0, 2.0], int(i % 4 == 0)) for i in range(400)], "learner_id string, features array<double>, label int")
    model = fit_boosted_trees(rows, region_cells=10)
    found = set(probabilities(model, rows).values())
    assert len(found) == 1 and found.pop() == pytest.approx(0.25, abs=1e-6)
    assert probabilities(model, rows.where("false")) == {}
