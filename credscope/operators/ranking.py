"""Global positions and running totals without funnelling rows through one task.

A window with no ``partitionBy`` (or one per class label) sorts every row in a
single task. Here the rows are range-partitioned on the full sort key instead,
so a heavy value of the leading key is split across tasks by the tie-break
key. Each range partition computes its local running totals; the totals of
all earlier partitions arrive as a small table with one row per partition
and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credscope.session import materialize

_PART = "_range_part"


def running_totals(df: DataFrame, order_by: Sequence[Column], sums: Mapping[str, Column],
                   partition_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Adds, for each name in ``sums``, the inclusive running sum of its column.

    Rows are ordered by ``order_by`` within each ``partition_by`` group. The
    order must be total (end it with a unique key) for the result to be
    repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weights = {f"_w_{name}": col for name, col in sums.items()}
    keys = [F.col(p).asc() for p in partition_by] + list(order_by)
    ranged = (
        df.select("*", *[c.alias(w) for w, c in weights.items()])
        .repartitionByRange(n, *keys)
        .withColumn(_PART, F.spark_partition_id())
    )
    # Both reads below must see the same partitions, so compute them once.
    ranged = materialize(ranged)

    totals = ranged.groupBy(_PART, *partition_by).agg(
        *[F.sum(w).alias(f"_t{w}") for w in weights])
    before = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *partition_by,
        *[F.coalesce(F.sum(f"_t{w}").over(before), F.lit(0)).alias(f"_o{w}") for w in weights])

    upto = Window.partitionBy(_PART, *partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(w).over(upto).alias(f"_l{w}") for w in weights])
    # The windows above have already partitioned the rows by the keys of this join.
    joined = local.join(offsets, [_PART, *partition_by])
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_l{w}") + F.col(f"_o{w}")).alias(name)
          for name, w in zip(sums, weights)])
    return out


def global_rank(df: DataFrame, order_by: Sequence[Column], out: str = "rank",
                partition_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """1-based row position in the total order ``order_by`` (within ``partition_by``)."""
    return running_totals(df, order_by, {out: F.lit(1).cast("long")}, partition_by, num_partitions)
