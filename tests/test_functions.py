"""Hand-worked cases for the scalar functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from credscope.functions import (
    day_first_timestamp, iso_instant, null_token, priority_band, priority_score,
    probability_pct, round_half_even, seeded_uniform, strip_country_tag, to_number,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_null_tokens_are_exact(spark):
    df = one_column(spark, ["NA", "na", " NA", "Not Available", "", "nan", None, "x"])
    got = [r[0] for r in df.select(null_token("x")).collect()]
    assert got == [None, "na", " NA", "Not Available", None, None, None, "x"]


def test_day_first_dates(spark):
    df = one_column(spark, ["05-01-2026", "5-1-2026", "31-02-2026", "2026-01-05", "junk", None,
                            "05-01-0000"])
    got = [r[0] for r in df.select(day_first_timestamp("x")).collect()]
    midnight = dt.datetime(2026, 1, 5)
    assert got == [midnight, midnight, None, None, None, None, None]


def test_iso_instants(spark):
    df = one_column(spark, [
        "2026-01-07T23:00:00Z", "2026-01-05T02:00:00+05:30", "2026-01-05 10:15:00",
        "20260105T101500Z", "20260105", "2026/01/05", "2026-01-05T10:00Z",
        "2026-01-05T10:00:00.123456789Z", "10:00:00", "pending", "0000-00-00T00:00:00Z",
        "2026-02-30T00:00:00Z"])
    got = [r[0] for r in df.select(iso_instant("x")).collect()]
    assert got == [
        dt.datetime(2026, 1, 7, 23), dt.datetime(2026, 1, 4, 20, 30), dt.datetime(2026, 1, 5, 10, 15),
        dt.datetime(2026, 1, 5, 10, 15), dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5),
        dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 10, 0, 0, 123456), None, None, None,
        None]


def test_numbers(spark):
    df = one_column(spark, ["1e2", "50%", "1,000", "1d", "NaN", " 80", "-5", "100.0", ".5", "1f"])
    got = [r[0] for r in df.select(to_number("x")).collect()]
    assert got == [100.0, None, None, None, None, 80.0, -5.0, 100.0, 0.5, None]


def test_half_even_rounding(spark):
    df = one_column(spark, [12.25, 33.05, 66.05], "double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [12.2, 33.0, 66.0]


def test_bands_are_closed_on_the_right(spark):
    df = one_column(spark, [0.0, 33.0, 33.1, 66.0, 66.1, 100.0, 100.1, None], "double")
    got = [r[0] for r in df.select(priority_band(F.col("x"))).collect()]
    assert got == ["Low Priority", "Low Priority", "Medium Priority", "Medium Priority",
                   "High Priority", "High Priority", None, None]


def test_score_uses_the_rounded_percentage(spark):
    df = one_column(spark, [0.1225, 0.5, 1.0], "double")
    pct = probability_pct(F.col("x"))
    got = [tuple(r) for r in df.select(pct, priority_score(pct)).collect()]
    assert got == [(12.2, 87.8), (50.0, 50.0), (100.0, 0.0)]


def test_strip_every_country_tag(spark):
    df = one_column(spark, ["Kerala - IN", "A - IN - IN", "x - in"])
    assert [r[0] for r in df.select(strip_country_tag("x")).collect()] == ["Kerala", "A", "x - in"]


def test_seeded_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("k"))
    a = {r[0]: r[1] for r in df.repartition(1).select("k", seeded_uniform(42, "k")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("k", seeded_uniform(42, "k")).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())
    assert len(set(a.values())) > 190


@pytest.mark.parametrize("value", ["1", "1000123456.0"])
def test_ids_stay_text(spark, value):
    df = one_column(spark, [value])
    assert df.select(null_token("x")).first()[0] == value
