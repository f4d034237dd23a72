"""Scoring from a saved model, rejected uploads, and the refresh that stops at a failing step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credscope.plans import modelling
from credscope.plans.scoring import upload_lines
from credscope.sources.tables import MissingColumnsError


def test_a_later_session_scores_without_fitting(spark, data_root, monkeypatch):
    data = f"{data_root}/sf0.001"
    modelling.trained_bundle(spark, data)

    def no_fit(*args, **kwargs):
        raise AssertionError("a model was fitted although one is saved")

    monkeypatch.setattr(modelling, "fit", no_fit)
    ranked = modelling.score_uploaded_files(spark, data)
    rows = ranked.select("rank", "credential_probability_pct", "outreach_priority_score").collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert all(r[1] + r[2] == pytest.approx(100) for r in rows)
    learners = spark.read.parquet(f"{data}/upload_rows.parquet")
    assert len(rows) <= learners.select(F.count_distinct("learner_id")).first()[0]


def test_an_upload_is_rejected_with_all_missing_columns(spark):
    uploads = spark.createDataFrame([("Ada",)], "learner_name string")
    with pytest.raises(MissingColumnsError) as caught:
        upload_lines(uploads)
    assert all(name in str(caught.value) for name in ("learner_id", "source_file", "line_no"))
