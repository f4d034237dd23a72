"""Delivery reports on hand-worked lines."""

from __future__ import annotations

import datetime as dt

from credscope.plans.monitoring import learner_activity_by_month, unreadable_value_report


def test_delivery_reports(spark, scratch_dir):
    march, april = dt.datetime(2025, 3, 2), dt.datetime(2025, 4, 2)
    lines = [
        ("m.csv", march, "1", "LA1", "5-1-2025", "2025-02-03T10:00:00Z", None, "80"),
        ("m.csv", march, "1", "LA2", "pending", "2025-01-31T23:59:59Z", "NA", "50%"),
        ("m.csv", march, None, "LA1", "pending", None, None, "50%"),
        ("m.csv", march, "2", "LA1", "later", None, None, "1,000"),
        ("a.csv", april, "1", "LA1", None, "2025-02-03T10:00:00Z", None, None),
        ("a.csv", april, "1", "LA1", None, "2025-02-03T10:00:00Z", None, None),
    ]
    spark.createDataFrame(lines, "source_file string, exported_at timestamp, learner_id string, activity_id string, registration_date string, "
                                 "completion_date string, last_accessed_date string, percent_complete string").write.parquet(
        f"{scratch_dir}/transcript_rows.parquet")
    months = learner_activity_by_month(spark, scratch_dir).orderBy("export_month").collect()
    assert [tuple(r) for r in months] == [("2025-03", 4, 2, 1, 0), ("2025-04", 2, 1, 2, 2)]
    report = {(r.source_file, r.column_name): tuple(r)[2:] for r in unreadable_value_report(spark, scratch_dir).collect()}
    assert len(report) == 8
    assert report["m.csv", "registration_date"] == (4, 3, "pending")
    assert report["m.csv", "percent_complete"] == (4, 3, "50%")
    assert report["m.csv", "last_accessed_date"] == report["a.csv", "percent_complete"] == (0, 0, None)
