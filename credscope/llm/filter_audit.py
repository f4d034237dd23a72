"""How filters interact: what each removes, repeats or alone would catch, in any order.

A filter's share of the work depends on the filters before it. The audit applies a few
filters in every order and tells, for each step, what the filter removed and what it would
have removed if earlier ones had not. Documents are first counted by the set of filters
they fail, so the orders are worked out on a small table, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from math import factorial
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.tables import stored
from credscope.llm.term_matrix import term_matrix

#: A group of equal texts is joined by broadcast if it holds over one in so many documents.
#: There are always fewer such groups than this.
_HEAVY_SHARE = 1000


def with_repeats(docs: DataFrame, key: str, content: str, out: str) -> DataFrame:
    """Adds ``out``: whether a row with a smaller ``key`` has the same ``content`` (not null)."""
    groups = stored(docs.groupBy(content).agg(F.min(key).alias("_first"), F.count("*").alias("_rows")).where("_rows > 1"))
    heavy = groups.where(F.col("_rows") > docs.select(F.count("*") / _HEAVY_SHARE).scalar())
    marked = docs.join(F.broadcast(heavy.drop("_rows").withColumnRenamed("_first", "_heavy")), content, "left")
    later = F.coalesce(F.col(key) > F.col("_first"), F.lit(False)).alias(out)
    few = (marked.where("_heavy is null").drop("_heavy").join(groups.drop("_rows"), content, "left"))
    many = marked.where("_heavy is not null").withColumnRenamed("_heavy", "_first")
    return few.select(*docs.columns, later).unionByName(many.select(*docs.columns, later))


def text_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 200, distinct_percent: int = 50,
                 capital_percent: int = 3, symbols: str = "#$%&*|") -> DataFrame:
    """``docs`` without its text, but with a flag for each filter that the text fails.

    A: under ``min_words`` words. B: distinct words are under ``distinct_percent`` of all. C: over
    ``capital_percent`` of the characters are in A-Z. D: holds any of ``symbols``. E: equals the
    text of a row with a smaller ``key``. Words are the row sums of a sparse matrix, distinct
    words its non-zero entries. A null text counts as empty: it fails A, and E if an
    earlier text is empty too. Older columns named like a flag are replaced, repeated rows stay.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c != text and c.upper() not in set("ABCDE")]
    capitals = F.length(F.regexp_replace(content, "[^A-Z]+", ""))
    prepared = docs.select(
        F.struct(*kept).alias("doc"), F.col(key).alias("key"), F.sha2(content, 256).alias("digest"),
        (100 * capitals > capital_percent * F.length(content)).alias("C"),
        reduce(or_, [F.contains(content, F.lit(s)) for s in symbols]).alias("D"), content.alias("text"))
    matrix, _ = term_matrix(prepared)
    measured = stored(matrix.select(
        "row.*", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_words"), F.size("terms").alias("n_distinct")))
    few_words = F.col("n_words") < min_words
    repetitive = 100 * F.col("n_distinct") < distinct_percent * F.col("n_words")
    return with_repeats(measured, "key", "digest", "E").select("doc.*", few_words.alias("A"), repetitive.alias("B"), "C", "D", "E")


def filter_interactions(flagged: DataFrame, filters: str = "ABCDE", part: str = "part", lost: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of every order, for each ``part``.

    ``flagged`` has a boolean column for each letter of ``filters`` (eight at most), true where a
    document fails, and one for each name in ``lost``. For every part, order and step the counts
    are: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter alone), ``<name>_lost`` (removed here and marked) and
    ``shapley``, what the filter removes summed over all orders. A null flag counts as false, a
    null part is a part of its own. A table without documents has no parts and gives no rows.
    """
    if not 0 < len(filters) <= 8:
        raise ValueError("an audit covers one to eight filters")
    failing = F.concat_ws("", *[F.when(F.col(f), F.lit(f)) for f in filters])
    marks = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in lost]
    cells = flagged.groupBy(F.col(part).alias("part"), failing.alias("failing"), *marks).agg(F.count("*").alias("n"))
    orders = F.explode(F.lit(["".join(p) for p in permutations(filters)])).alias("filter_order")
    steps = (cells.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))
    # The place in the order of the first filter that these documents fail; null if they fail none.
    removed_at = F.array_min(F.transform(F.split("failing", ""), lambda f: F.when(f != "", F.position(f, F.col("filter_order")))))
    steps = steps.withColumn("removed_at", removed_at).withColumn("fails", F.contains("failing", "filter"))
    here = F.col("removed_at") == F.col("step")

    def documents(which: Column, times: Column | int = 1) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n") * times)), F.lit(0)).cast("long")

    # A document that fails k filters is removed by each of them in one k-th of all orders.
    turns = (F.lit(factorial(len(filters))) / F.length("failing")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        documents(F.col("removed_at").isNull() | (F.col("removed_at") > F.col("step"))).alias("kept"),
        documents(here).alias("removed"),
        documents(F.col("fails") & (F.col("removed_at") < F.col("step"))).alias("redundant"),
        documents(F.col("failing") == F.col("filter")).alias("unique_fails"),
        *[documents(here & F.col(c)).alias(f"{c}_lost") for c in lost],
        documents(F.col("fails"), turns).alias("shapley"))
