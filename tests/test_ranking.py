"""Global positions and running totals agree with a single sorted pass."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from credscope.operators.ranking import global_rank, running_totals


def _skewed(spark):
    # A third of the rows share one score, so one value dominates the sort key.
    df = spark.range(3000).select(
        F.format_string("k%05d", (F.col("id") * 7919) % 3000).alias("key"),
        F.when(F.col("id") % 3 == 0, F.lit(100.0)).otherwise((F.col("id") % 97).cast("double"))
        .alias("score"),
        (F.col("id") % 2).cast("int").alias("grp"))
    return df


def test_global_rank_matches_row_number(spark):
    df = _skewed(spark)
    order = [F.col("score").desc(), F.col("key").asc()]
    expected = {r[0]: r[1] for r in df.select(
        "key", F.row_number().over(Window.orderBy(*order)).alias("r")).collect()}
    for parts in (1, 5, 16):
        got = {r[0]: r[1] for r in global_rank(df, order, num_partitions=parts).select(
            "key", "rank").collect()}
        assert got == expected


def test_partitioned_running_sum(spark):
    df = _skewed(spark).withColumn("w", (F.col("score") % 3).cast("long"))
    order = [F.col("score").asc(), F.col("key").asc()]
    w = Window.partitionBy("grp").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    expected = {r[0]: r[1] for r in df.select("key", F.sum("w").over(w)).collect()}
    got = {r[0]: r[1] for r in running_totals(df, order, {"s": F.col("w")}, ["grp"], 6).select(
        "key", "s").collect()}
    assert got == expected
