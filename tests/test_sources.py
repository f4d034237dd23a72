"""CSV exports with different header layouts align by name and keep line order."""

from __future__ import annotations

import csv
import io
import random
from credscope.sources.tables import MissingColumnsError, require_columns

# Two made-up exports with different column orders; the second lacks State.
A = """Learner - ID,Learner - Name,Learning activity - ID,State
1,,A,Kerala - IN
1,One,A,Delhi - IN
2,Two,B,NA
"""
B = """Learning activity - ID,Learner - ID,Learner - Name
C,2,Two
D,4,Four
"""


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("x",)], "learner_name string")
    try:
        require_columns(df, ["learner_id", "learner_name", "activity_id"])
    except MissingColumnsError as err:
        assert err.missing == ["learner_id", "activity_id"]
    else:
        raise AssertionError("expected a MissingColumnsError")
