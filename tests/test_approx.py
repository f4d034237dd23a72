"""Approximate jobs stay within their stated error bounds of the exact jobs."""

from __future__ import annotations

import math

import pytest

from credscope.plans import exploration, modelling, preparation


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_counts_within_five_percent(spark, data_dir):
    exact = {r[0]: (r[1], r[2]) for r in exploration.column_profile(spark, data_dir).collect()}
    approx = {r[0]: (r[1], r[2]) for r in
              exploration.approx_column_profile(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for col, (fill, n) in exact.items():
        assert approx[col][0] == pytest.approx(fill)
        assert abs(approx[col][1] - n) <= 0.05 * n, col


def test_learner_count_within_two_percent(spark, data_dir):
    exact = exploration.transcript_overview(spark, data_dir).first()
    approx = exploration.approx_transcript_overview(spark, data_dir).first()
    assert (approx["files"], approx["rows"], approx["columns"]) == (
        exact["files"], exact["rows"], exact["columns"])
    assert abs(approx["learners"] - exact["learners"]) <= 0.02 * exact["learners"]


def test_median_rank_within_one_percent(spark, data_dir):
    days = sorted(r[0] for r in preparation.learner_features(spark, data_dir).select(
        "max_days").collect() if r[0] is not None)
    got = exploration.approx_days_median(spark, data_dir).first()
    n = len(days)
    bound = max(1, math.ceil(0.01 * n))
    below = sum(1 for d in days if d < got["median_days"])
    upto = sum(1 for d in days if d <= got["median_days"])
    assert below - bound <= n / 2 <= upto + bound


def test_lsh_neighbours_meet_the_quality_bound(spark, data_dir):
    exact = modelling.minority_neighbours(spark, data_dir).collect()
    approx = modelling.approx_minority_neighbours(spark, data_dir).collect()
    kth = {}
    for r in exact:
        if r["neighbour_rank"] == 5:
            kth[r["learner_id"]] = r["distance"]
    good = sum(1 for r in approx if r["distance"] <= kth[r["learner_id"]] + 1e-9)
    assert good >= 0.9 * len(approx)
    per_learner = {}
    for r in approx:
        assert r["neighbour_id"] != r["learner_id"]
        per_learner.setdefault(r["learner_id"], set()).add(r["neighbour_id"])
    full = sum(1 for s in per_learner.values() if len(s) == 5)
    assert full >= 0.95 * len(kth)
