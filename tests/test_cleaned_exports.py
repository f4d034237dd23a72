"""Cleaned exports: one ordered output per source file, and reruns that clean only what is missing."""

from __future__ import annotations
from credscope.plans.modelling import training_root
from tables import credential_awards, transcript_rows, write_tables


def _lines(spark, files):
    # Made-up lines, given in reverse order; each file repeats its last line.
    lines = [dict(source_file=f, line_no=i, learner_id=str(i), completion_date="2026-01-05T00:00:00Z")
             for f in files for i in (3, 3, 2, 1)]
    return transcript_rows(spark, lines)


def test_changed_files_get_another_model_folder(spark, scratch_dir):
    tables = dict(transcript_rows=_lines(spark, ["a.csv"]), credential_awards=credential_awards(spark, ["1"]))
    folder = write_tables(scratch_dir, **tables)
    before = training_root(spark, folder)
    assert training_root(spark, folder) == before
    write_tables(folder, credential_awards=credential_awards(spark, ["1", "2"]))
    assert training_root(spark, folder) != before
