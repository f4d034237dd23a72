"""The learner table on a hand-worked pair of exports with different layouts."""

from __future__ import annotations

from credscope.plans import preparation, scoring
from tables import credential_awards, transcript_rows, write_tables

# Two made-up exports; b.csv has another column order and no state column.
A = [
    dict(learner_id="1", learner_name="", activity_id="A", learner_type="", state="Kerala - IN",
         registration_date="05-01-2026", last_accessed_date="2026-01-07T23:00:00Z",
         completion_date="2026-01-20T00:00:00Z"),
    dict(learner_id="1", learner_name="One", activity_id="A", learner_type="Student",
         state="Delhi - IN", registration_date="05-01-2026", last_accessed_date="",
         completion_date="2026-01-06T00:00:00Z"),
    dict(learner_id="2", learner_name="Two", activity_id="B", learner_type="Not Available",
         state="NA", registration_date="5-1-2026", last_accessed_date="junk",
         completion_date="2026-01-10T00:00:00Z"),
    dict(learner_id="3", learner_name="Three", activity_id="", learner_type="Other",
         state="Not Available", registration_date="05-01-2026",
         last_accessed_date="2026-01-05T02:00:00+05:30", completion_date=""),
    dict(learner_id="", learner_name="Nobody", activity_id="C", learner_type="Student",
         state="Delhi - IN", registration_date="05-01-2026", last_accessed_date="",
         completion_date="2026-01-06T00:00:00Z"),
]
B = [
    dict(activity_id="C", learner_id="2", learner_name="Two", learner_type="Student",
         registration_date="05-01-2026", completion_date="2026-01-05T00:00:00Z",
         last_accessed_date=""),
    dict(activity_id="D", learner_id="4", learner_name="Four", learner_type="Job Seeker",
         registration_date="31-02-2026", completion_date="2026-03-01T00:00:00Z",
         last_accessed_date=""),
]


def _data_dir(spark, scratch_dir):
    lines = [dict(ln, source_file="a.csv", line_no=i + 1) for i, ln in enumerate(A)]
    lines += [dict(ln, source_file="b.csv", line_no=i + 1) for i, ln in enumerate(B)]
    # The second file is listed first: input order comes from the names and lines.
    lines = lines[5:] + lines[:5]
    return write_tables(scratch_dir, transcript_rows=transcript_rows(spark, lines),
                        credential_awards=credential_awards(spark, ["1", "1", "99"]))


def test_learner_table(spark, scratch_dir):
    data_dir = _data_dir(spark, scratch_dir)
    got = sorted(tuple(r) for r in preparation.prepare_learner_table(spark, data_dir).select(
        "learner_id", "total_courses", "time_on_platform", "learner_type", "state",
        "earned_credential").collect())
    assert got == [
        ("1", 1, 2.0, "Student", "Kerala", 1),
        ("2", 2, 5.0, "Unknown", "Unknown", 0),
        ("3", 0, 3.5, "Other", "Unknown", 0),
        ("4", 1, 3.5, "Job Seeker", "Unknown", 0),
    ]


def test_first_row_name_may_be_null(spark, scratch_dir):
    data_dir = _data_dir(spark, scratch_dir)
    names = dict(tuple(r) for r in preparation.first_row_names(spark, data_dir).collect())
    assert names == {"1": None, "2": "Two", "3": "Three", "4": "Four"}


def test_median_report(spark, scratch_dir):
    data_dir = _data_dir(spark, scratch_dir)
    row = preparation.impute_days_median(spark, data_dir).first()
    assert (row["median_days"], row["imputed"], row["learners"]) == (3.5, 2, 4)


def test_every_value_missing_imputes_zero(spark, scratch_dir):
    lines = [dict(source_file="a.csv", line_no=i + 1, learner_id=str(i), activity_id="A",
                  registration_date="junk") for i in range(3)]
    data_dir = write_tables(scratch_dir, transcript_rows=transcript_rows(spark, lines),
                            credential_awards=credential_awards(spark, [None]))
    got = [r[0] for r in preparation.prepare_learner_table(spark, data_dir).select(
        "time_on_platform").collect()]
    assert got == [0.0, 0.0, 0.0]


def test_ranks_are_a_permutation(spark, scratch_dir):
    data_dir = _data_dir(spark, scratch_dir)
    ranked = scoring.outreach_ranking_by_courses(spark, data_dir).collect()
    assert sorted(r["rank"] for r in ranked) == [1, 2, 3, 4]
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    keys = [(-r["outreach_priority_score"], r["learner_id"]) for r in by_rank]
    assert keys == sorted(keys)
