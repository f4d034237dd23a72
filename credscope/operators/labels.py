"""Credential labels: the holder set and the existence (mark) join against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.functions.text import null_token


def credential_holders(awards: DataFrame) -> DataFrame:
    """Distinct learner ids with at least one award, compared as exact text."""
    ids = awards.select(null_token("learner_id").alias("learner_id"))
    return ids.where(F.col("learner_id").isNotNull()).distinct()


def mark_holders(df: DataFrame, holders: DataFrame, key: str = "learner_id",
                 out: str = "earned") -> DataFrame:
    """Adds ``out`` = 1 when ``key`` is in ``holders``, else 0; the row count never changes.

    ``holders`` must be distinct on ``key``. The join is left to the planner:
    the holder set grows with the learners, so it is not forced to broadcast,
    and adaptive execution splits a hot key on the left side.
    """
    flags = holders.select(F.col(key), F.lit(1).alias(out))
    return df.join(flags, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))
