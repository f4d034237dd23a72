"""Ranked lexical search: the documents that fit each of a set of queries best.

A document is a sparse vector of whole numbers, one for each term that some query holds, and
a query weighs its terms by their rarity; the score is their inner product. Each task builds
trees of balls over its documents, searches them best-first for every query, and hands on
only its best. Scores are whole numbers, so results don't depend on the order of any sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from credscope.llm.ball_tree import BallTree, SparseRows
from credscope.llm.batches import slices, split_words
from credscope.llm.tables import stored

#: Queries searched in one pass over the documents. Their terms are sent to every task.
QUERIES_PER_PASS = 1_000
#: Entries of the vectors in one tree.
TREE_ENTRIES = 1 << 19

#: Bytes of terms, capitals lower-cased; all other ASCII bytes separate terms.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_NO_KEY = (1 << 63) - 1


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in order, and the position of each text's first term.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
    """
    folded = [(t or b"").translate(_FOLDED) for t in texts.cast(pa.binary()).to_pylist()]
    return split_words(pa.array(folded, pa.binary()).cast(pa.string()))


def _counted(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, SparseRows]:
    """The number of terms of each text, and how often it holds each term of ``vocabulary``."""
    terms, starts = split_terms(texts)
    codes = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    owners = np.repeat(np.arange(len(texts)), np.diff(starts))[codes >= 0]
    width = max(len(vocabulary), 1)
    cells, counts = np.unique(owners * width + codes[codes >= 0], return_counts=True)
    owner, column = np.divmod(cells, width)
    return np.diff(starts), SparseRows(np.searchsorted(owner, np.arange(len(texts) + 1)), column, counts)


def _vectors(docs: DataFrame, vocabulary) -> DataFrame:
    """The columns key, n_terms, terms and counts of ``docs`` (key, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, rows = _counted(part.column("text"), vocabulary.value)
                starts = pa.array(rows.starts, pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "key": part.column("key"), "n_terms": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(starts, pa.array(rows.columns, pa.int32())),
                    "counts": pa.ListArray.from_arrays(starts, pa.array(rows.values, pa.int32()))})

    return docs.mapInArrow(count, "key long, n_terms long, terms array<int>, counts array<int>")


def _trees(batches: Iterator[pa.RecordBatch], width: int, documents: int, all_terms: int) -> Iterator[tuple[np.ndarray, BallTree]]:
    """Trees over the weighted vectors of a task, with the keys of their rows."""
    for batch in batches:
        starts = np.zeros(batch.num_rows + 1, np.int64)
        np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False), out=starts[1:])
        keys, sizes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "n_terms"))
        columns, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
        lengths = np.repeat(75 + 25 * sizes * documents // all_terms, np.diff(starts))
        values = 1_000_000_000 * counts // (1000 * counts + 12 * lengths)
        first = 0
        while first < len(keys):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + TREE_ENTRIES, side="right")) - 1)
            entries = slice(starts[first], starts[last])
            yield keys[first:last], BallTree(SparseRows(starts[first : last + 1] - starts[first], columns[entries], values[entries]), width)
            first = last


def _search_pass(docs: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """The best documents of some queries (item, text): columns query (its place), doc_id and score."""
    spark = docs.sparkSession
    texts = pa.array([q["text"] for q in queries], pa.string())
    vocabulary = pc.unique(split_terms(texts)[0])
    vectors = stored(_vectors(docs, spark.sparkContext.broadcast(vocabulary)))
    documents, all_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One number for each term of the queries.
    held = {r[0]: r[1] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    _, wanted = _counted(texts, vocabulary)
    wanted.values = wanted.values * weights[wanted.columns]
    width, sent = len(vocabulary), spark.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for keys, tree in _trees(batches, width, documents, all_terms):
            for start in range(0, len(wanted), 128):
                dense = np.zeros((min(128, len(wanted) - start), width), np.int64)
                for row, query in enumerate(dense):
                    entries = slice(wanted.starts[start + row], wanted.starts[start + row + 1])
                    query[wanted.columns[entries]] = wanted.values[entries]
                bounds = tree.bounds(dense)
                for row, query in enumerate(dense):
                    best[start + row] = tree.search(query, bounds[row], keys, best[start + row], k)
        places = np.repeat(np.arange(len(best), dtype=np.int32), [len(scores) for scores, _ in best])
        if len(places):
            yield pa.RecordBatch.from_pydict({"query": pa.array(places), "doc_id": pa.array(np.concatenate([keys for _, keys in best])),
                                              "score": pa.array(np.concatenate([scores for scores, _ in best]))})

    found = vectors.where(F.size("terms") > 0).mapInArrow(search, "query int, doc_id long, score long")
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: item, rank, doc_id, score.

    ``queries`` has the columns ``item`` and ``text``; equal rows are one query. Ties go to the
    smaller document key, and to null keys last. Repeated documents are ranked each. Texts that
    are null or hold no term fit nothing, and a query without a match has no rows. Queries are
    taken in passes of about ``queries_per_pass``, each a scan of all documents.
    """
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"), F.col(text).alias("text"))
    wanted = queries.select(F.col(item).alias("item"), "text").distinct()
    passes = math.ceil(wanted.count() / queries_per_pass)
    kind = wanted.schema["item"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"{item} {kind}, rank int, doc_id long, score long")
    for number in range(passes):
        chosen = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        if chosen:
            names = docs.sparkSession.createDataFrame([(place, q["item"]) for place, q in enumerate(chosen)], f"query int, {item} {kind}")
            found = _search_pass(docs, chosen, k).join(F.broadcast(names), "query")
            out = out.unionByName(found.select(item, "rank", F.nullif("doc_id", F.lit(_NO_KEY)).alias("doc_id"), "score"))
    return out
