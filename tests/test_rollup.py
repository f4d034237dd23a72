"""The learner roll-up counts activities without carrying other values along."""

from __future__ import annotations

from credscope.operators.rollup import CATEGORY_COLUMNS, learner_rollup

LINES = "source_file string, line_no long, learner_id string, activity_id string, days_on_platform double, " + ", ".join(
    f"{c} string" for c in CATEGORY_COLUMNS)


def test_rollup_shuffles_activity_ids_alone(spark, capsys):
    lines = spark.createDataFrame([("f", 1, "a", "x", 2.0, None, "s", "d", "t", "u"), ("f", 2, "a", "x", 5.0, "l", "r", "d", "t", "u"),
                                   ("f", 3, "a", "y", None, "m", "r", "d", "t", "u"), ("f", 4, "b", None, None, None, None, None, None, None),
                                   ("f", 5, None, "x", 1.0, "l", "s", "d", "t", "u")], LINES)
    rolled = learner_rollup(lines)
    assert sorted(tuple(r) for r in rolled.collect()) == [("a", 2, 5.0, "l", "s", "d", "t", "u"), ("b", 0, None, None, None, None, None, None)]
    capsys.readouterr()
    rolled.explain()
    by_activity = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(key" in line and "activity_id" in line.split("functions=")[0]]
    assert by_activity and not any("min_by" in line for line in by_activity)
