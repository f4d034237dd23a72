"""Input and storage faults that must not pass for data."""

from __future__ import annotations

import os

import pytest

from credscope.functions.text import day_first_timestamp, to_number


def test_text_with_a_final_newline_is_no_date_or_number(spark):
    rows = spark.createDataFrame([("5-1-2025\n", "12\n"), ("5-1-2025", "12"), ("31-02-2025", "1e999")], "day string, number string")
    found = rows.select(day_first_timestamp("day").isNotNull(), to_number("number")).collect()
    assert [tuple(r) for r in found] == [(False, None), (True, 12.0), (False, None)]
