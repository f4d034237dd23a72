"""Median imputation at learner grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, col: str, fallback: float = 0.0) -> Column:
    """The exact median of the non-null values of ``col`` as a scalar subquery.

    For an even count it is the mean of the two middle values. The aggregate
    buffers one entry per distinct value, which is small for whole day counts.
    """
    return F.coalesce(df.select(F.median(col)).scalar(), F.lit(fallback))


def approx_median(df: DataFrame, col: str, accuracy: int = 10_000,
                  fallback: float = 0.0) -> Column:
    """A median whose rank is within n / ``accuracy`` of n/2, in bounded memory."""
    return F.coalesce(
        df.select(F.percentile_approx(col, 0.5, accuracy).cast("double")).scalar(),
        F.lit(fallback))


def impute(df: DataFrame, col: str, out: str, median: Column) -> DataFrame:
    """Fills nulls of ``col`` with ``median`` into ``out``."""
    return df.withColumn(out, F.coalesce(F.col(col).cast("double"), median))


def median_report(df: DataFrame, col: str, median: Column) -> DataFrame:
    """One row: the median used, how many learners it fills and how many there are."""
    return df.agg(
        F.count_if(F.col(col).isNull()).alias("imputed"),
        F.count(F.lit(1)).alias("learners"),
    ).select(median.cast("double").alias("median_days"), "imputed", "learners")
