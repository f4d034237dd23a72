"""Mixing sources to target weights by thresholds on a hash of each document.

A document is taken when its hash lies below its source's threshold. Thresholds come from
histograms of the sources' words over hash buckets: the bucket in which the running sum
meets the budget is refined, again and again, and no document is ever sorted. A larger
budget only raises a threshold, so a smaller mix is contained in a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credscope.llm.tables import stored

#: Bits of the hash that each histogram resolves, and the number of histograms.
LEVEL_BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds to ``sizes`` (source, source_size) the number of words that each source should give.

    The sources, ordered by code point with null last, get ``weights`` in turn, over and
    over, and divide ``share`` times all words among themselves. No source gives more than
    ``most`` times its size; what it can't give goes to the others by their weights.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
                            (most * F.col("source_size")).alias("limit"))
    # As the budget for a unit of weight grows, sources reach their limits in this order.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rates = weighted.withColumn("rate", (share * F.sum("source_size").over(everything) - full) / open_weight)
    bearable = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))).over(everything)
    # Where no rate is bearable, the budget exceeds all limits and every source gives its own.
    return (rates.withColumn("rate", bearable)
            .select("source", "source_size", F.coalesce(F.least(F.col("limit"), F.col("rate") * F.col("weight")),
                                                        F.col("limit")).alias("target")))


def _bucket(level: int) -> Column:
    """The first bits of the hash, as many as ``level`` histograms resolve."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level)


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """The threshold of each source under which its documents add up to its budget.

    ``sized`` has the columns source, size and hash; ``budgets`` has source and budget.
    A source whose documents don't exceed its budget gets no row.
    """
    open_buckets = budgets.select(F.col("source").alias("of"), F.col("budget").alias("left"),
                                  F.lit(0).cast("long").alias("bucket"))
    for level in range(1, LEVELS + 1):
        inside = sized.withColumn("bucket", _bucket(level))
        if level > 1:
            inside = inside.join(open_buckets.withColumnRenamed("bucket", "open"),
                                 F.col("source").eqNullSafe(F.col("of")) & (_bucket(level - 1) == F.col("open")),
                                 "left_semi")
        histogram = inside.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        crossed = (histogram.withColumn("upto", upto).join(open_buckets.select("of", "left"),
                                                           F.col("source").eqNullSafe(F.col("of")))
                   .where("upto > left").groupBy("of")
                   .agg(F.min(F.struct("bucket", "words", "upto", "left")).alias("at")))
        open_buckets = stored(crossed.select("of", "at.bucket", "at.words",
                                             F.expr("at.left - (at.upto - at.words)").alias("left")))
    # The last bucket, mostly one document, is taken if that comes nearer to the budget.
    return open_buckets.select("of", (F.col("bucket") + F.expr("int(2 * left > words)")).alias("threshold"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """How often a mix of ``docs`` takes each document, so that sources reach their targets.

    Returns the rows of ``docs`` as the column ``row``, with size (words of the text),
    source_size, target (see ``source_targets``) and copies, from 0 to ``most``. A source
    gives all its documents as often as its target allows, and some once more.

    The choice depends on the row's values and ``seed`` alone, so reruns agree and rows
    that repeat in every column share their fate. A null source is a source of its own. A
    document without words, or with a null text, has size 0. An empty table gives no rows.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).cast("string").alias("source"),
                       word_count(F.col(text)).alias("size"), F.xxhash64(F.lit(seed), *docs.columns).alias("hash"))
    sized = stored(rows.select("source", "size", "hash"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)))
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    plan = stored(targets.join(hash_thresholds(sized, budgets), F.col("source").eqNullSafe(F.col("of")), "left")
                  .select(F.col("source").alias("of"), "source_size", "target", "whole", "threshold"))
    once_more = F.coalesce(_bucket(LEVELS) < F.col("threshold"), F.lit(False)).cast("int")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target",
                    F.least(F.lit(most), F.col("whole") + once_more).cast("int").alias("copies")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    chosen = mix_sources(docs, **options).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
