"""Connected components of a table of links, computed by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscope.session import materialize


def _star(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest of them and the node itself.

    ``pairs`` holds (node, other). With ``larger_only`` just the neighbours above
    the node move; otherwise all its neighbours and the node do.
    """
    smallest = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    moved = pairs.join(smallest, "node")
    if larger_only:
        moved = moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = (moved.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")))
    return moved.where("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns node and component.

    ``links`` has two columns of 64-bit integers; order, repeats, nulls and links of a
    node to itself do not matter. The component is its smallest node. Large and small
    stars alternate until every node points at that smallest one, which takes a number
    of rounds that grows with the logarithm of the size. Only two sums per round reach
    the driver. A table without links gives no rows.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(links.where(a.isNotNull() & b.isNotNull() & (a != b))
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = materialize(_star(_star(both, larger_only=True), larger_only=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select("node", F.col("other").alias("component")).unionByName(
        edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
