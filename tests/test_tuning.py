"""The boosted trees' leaf size is chosen among training learners only."""

from __future__ import annotations

import random

from credscope.operators.tuning import choose_leaf_rows


def _learners(spark, n: int):
    random.seed(5)
    rows = [(str(k), [float(random.random() < 0.5), random.random()], k % 4 == 0) for k in range(n)]
    # The first feature tells the classes apart in nine of ten cases, the second says nothing.
    rows = [(i, [float(y) if random.random() < 0.9 else x[0], x[1]], int(y)) for i, x, y in rows]
    return spark.createDataFrame(rows, "learner_id string, features array<double>, label int")


def test_leaves_that_cannot_split_are_not_chosen(spark):
    assert choose_leaf_rows(_learners(spark, 200), options=(10_000, 20), boost_rounds=2, integer_dims=(0,)) == 20


def test_few_learners_get_the_first_option(spark):
    assert choose_leaf_rows(_learners(spark, 20), options=(16, 64)) == 16
