"""Physical plan checks: pruned scans, no row-at-a-time Python, no single-task sorts."""

from __future__ import annotations

from credscope.plans import preparation, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_reads_only_needed_columns(spark, data_root):
    plan = _plan(preparation.learner_features(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema" in plan
    assert "learner_name" not in plan and "activity_title" not in plan


def test_no_python_udfs_in_core_jobs(spark, data_root):
    for job in (preparation.prepare_learner_table, scoring.outreach_ranking_by_courses):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranking_has_no_unpartitioned_window(spark, data_root):
    ranked = scoring.outreach_ranking_by_courses(spark, f"{data_root}/sf0.001")
    lines = _plan(ranked).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-task step is the running offset over one row per range partition.
    assert singles
    assert all("_range_part" in lines[i + 1] for i in singles)
