"""Current records, list changes, band outcomes and forecasts, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from credscope.plans import forecast
from tables import credential_awards, transcript_rows, write_tables


def test_forecast_knows_nothing_of_later_months(spark, scratch_dir, data_root):
    """Later lines and awards change labels at most, and never what a learner looks like."""
    folder = f"{data_root}/sf0.001"
    lines, awards = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("transcript_rows", "credential_awards"))
    later = lines.withColumns({"exported_at": F.lit(dt.datetime(2026, 3, 1)), "activity_id": F.concat("activity_id", F.lit("-later")),
                               "source_file": F.lit("later.csv"), "state": F.lit("Elsewhere")})
    added = awards.withColumns({"issued_on": F.lit("05-03-2026"), "award_id": F.col("award_id") + 1_000_000})
    write_tables(scratch_dir, transcript_rows=lines.unionByName(later), credential_awards=awards.unionByName(added))
    day = forecast.SCORED_AT
    before, after = (forecast.snapshot(spark, d, day).drop("earned_credential") for d in (folder, scratch_dir))
    assert before.count() > 0
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_forecast_labels_first_awards_within_the_horizon(spark, scratch_dir):
    ids = ["earlier", "first day", "last day", "too late", "undated", "never"]
    lines = transcript_rows(spark, [{"source_file": "a.csv", "line_no": k, "learner_id": i, "activity_id": "A"} for k, i in enumerate(ids)])
    dates = {"earlier": "28-02-2026", "first day": "01-03-2026", "last day": "31-08-2026", "too late": "01-09-2026", "undated": "soon"}
    awards = credential_awards(spark, [*dates, "first day"]).replace({"01-02-2026": "01-05-2026"}, subset="issued_on")
    issued = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in dates.items() for x in pair]), F.col("learner_id")), "issued_on")
    write_tables(scratch_dir, transcript_rows=lines, credential_awards=awards.withColumn("issued_on", issued))
    found = forecast.snapshot(spark, scratch_dir, dt.date(2026, 3, 1)).select("learner_id", "earned_credential").collect()
    assert dict(map(tuple, found)) == {"first day": 1, "last day": 1, "too late": 0, "never": 0}
