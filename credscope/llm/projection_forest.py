"""Near-duplicate vectors, found in the leaves of a forest of random-projection trees.

Each node of a tree splits its vectors at the median of a random projection, and vectors near
the median go to both sides: at least those within the gap that the projection typically leaves
between two vectors just similar enough. A group so dense that most of it would go to both sides
is not split. Trees are fitted on a bounded sample and hold every vector. Vectors are compared
only within leaves, large leaves block by block in separate tasks; a pair that several leaves
share counts in one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.graphs import connected_components
from credscope.llm.tables import stored

_BLOCK = 1024


class Tree:
    """A tree of ``depth`` levels; node i has the children 2i + 1 and 2i + 2.

    Vectors within ``gap`` / 2 of a node's median go to both children, and so does the share
    ``spill`` on each side of it. ``sizes`` holds the share of the sample in each leaf.
    """

    def __init__(self, sample: np.ndarray, depth: int, spill: float, gap: float, rng: np.random.Generator):
        self.depth = depth
        self.normals = rng.standard_normal((2**depth - 1, sample.shape[1]))
        # Infinite bounds send all vectors to the left child.
        self.bounds = np.full((2**depth - 1, 2), np.inf)
        inside = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            rows = inside.pop(node)
            places = sample[rows] @ self.normals[node]
            if len(rows):
                low, middle, high = np.quantile(places, [0.5 - spill, 0.5, 0.5 + spill])
                low, high = min(low, middle - gap / 2), max(high, middle + gap / 2)
                # A split is worth it only if its sides need fewer comparisons than the whole.
                if np.sum(places <= high) ** 2 + np.sum(places >= low) ** 2 < len(rows) ** 2:
                    self.bounds[node] = low, high
            inside[2 * node + 1] = rows[places <= self.bounds[node, 1]]
            inside[2 * node + 2] = rows[places >= self.bounds[node, 0]]
        self.sizes = np.array([len(inside[leaf]) for leaf in range(2**depth - 1, 2 ** (depth + 1) - 1)]) / max(1, len(sample))

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows and the leaves that hold them, a row once for each of its leaves."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            places = np.einsum("ij,ij->i", vectors[rows], self.normals[nodes])
            left, right = places <= self.bounds[nodes, 1], places >= self.bounds[nodes, 0]
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
        return rows, nodes - (2**self.depth - 1)


def _members(leaves: Sequence[np.ndarray], before: int) -> dict[int, np.ndarray]:
    """The rows in each leaf that comes before the leaf ``before``."""
    flat, rows = np.concatenate(leaves), np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
    order = np.argsort(flat, kind="stable")
    order = order[flat[order] < before]
    names, starts = np.unique(flat[order], return_index=True)
    return dict(zip(names.tolist(), np.split(rows[order], starts[1:]), strict=False))


def _units(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _fit(vectors: DataFrame, trees: int, spill: float, gap: float, leaf_rows: int, sample_rows: int,
         seed: int) -> dict[int, tuple[list[Tree], np.ndarray]]:
    """A forest for each length of vector, from a sample that the vectors' hashes choose.

    With it comes the number of blocks for each leaf of each tree. Blocks and their number both
    grow with the root of a leaf's size, so that neither tasks nor copies of vectors get too many.
    """
    forests = {}
    for length, count in vectors.groupBy(F.size("vector")).count().collect():
        own = vectors.where(F.size("vector") == length)
        share = min(1.0, sample_rows / count)
        chosen = own.where(F.pmod(F.xxhash64(F.lit(seed), "vector"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
        sample = _units(np.array(chosen.select("vector").limit(sample_rows).toPandas()["vector"].to_list(), np.float64))
        depth = max(0, math.ceil(math.log2(min(count / leaf_rows, max(1, len(sample) / 16)))))
        rng = np.random.default_rng(seed)
        forest = [Tree(sample, depth, spill, gap, rng) for _ in range(trees)]
        sizes = np.array([tree.sizes for tree in forest]) * count
        forests[length] = forest, np.maximum(1, np.sqrt(sizes / leaf_rows)).astype(np.int64)
    return forests


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding",
                    trees: int = 5, spill: float = 0.1, leaf_rows: int = 500, sample_rows: int = 50_000,
                    seed: int = 0) -> DataFrame:
    """Links vectors whose cosine, in double precision, is ``threshold`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest id that
    links reach) and kept (whether that is its own). No link is below the threshold; some links
    between vectors that no leaf holds together can be missing.

    A vector that is null, empty or zero, or has a null or non-finite component, links with
    nothing, and neither do vectors of different lengths. Equal vectors are linked, and count
    as one until the end. Ids should be unique; a null id is its own component unless the
    group has another. ``sample_rows`` bounds the sample that fits the trees, and so their leaves.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"))
    keyed = stored(rows.withColumn("key", F.when(_usable(F.col("vector")), F.xxhash64("vector"))))
    distinct = stored(keyed.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))
    shared = distinct.sparkSession.sparkContext.broadcast(
        _fit(distinct.select("vector"), trees, spill, math.sqrt(max(0.0, 2 - 2 * threshold)), leaf_rows, sample_rows, seed))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                units = _units(own.column("vector").flatten().to_numpy().reshape(-1, length))
                forest, blocks = shared.value[length]
                found = [tree.leaves(units) for tree in forest]
                row = np.concatenate([r for r, _ in found])
                leaf = np.concatenate([x + (t << 32) for t, (_, x) in enumerate(found)])
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                ends = np.searchsorted(row, np.arange(own.num_rows + 1)).astype(np.int32)
                all_leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))
                # A vector meets each block of its leaf once, its own block included.
                count = blocks[leaf >> 32, leaf & 0xFFFFFFFF]
                block = own.column("key").to_numpy()[row] % count
                other = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, leaf, block = (np.repeat(x, count) for x in (row, leaf, block))
                for k in range(0, len(row), 10_000):
                    part = slice(k, k + 10_000)
                    at = pa.array(row[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), length)), pa.array(leaf[part]), pa.array(np.minimum(block, other)[part]),
                         pa.array(np.maximum(block, other)[part]), pa.array(block[part]), own.column("key").take(at),
                         own.column("copies").take(at), own.column("vector").take(at), all_leaves.take(at)],
                        ["length", "leaf", "low", "high", "block", "key", "copies", "vector", "leaves"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """The links between two blocks of a leaf, or within one: for each row how many count here, and a node of its group."""
        leaf, low, high = (int(group[c].iloc[0]) for c in ("leaf", "low", "high"))
        group = group.sort_values("block", kind="stable")
        units = _units(np.stack(group["vector"].to_numpy()))
        keys, leaves = group["key"].to_numpy(), group["leaves"].to_numpy()
        copies = group["copies"].to_numpy().astype(np.float64)
        links, lowest = np.zeros(len(units)), np.arange(len(units))
        # Rows before ``middle`` are compared with those from it on, or all with each other.
        middle = int((group["block"] == low).sum()) if low < high else 0

        def root(i: int) -> int:
            while lowest[i] != i:
                lowest[i] = lowest[lowest[i]]
                i = lowest[i]
            return i

        def roots(rows: np.ndarray) -> np.ndarray:
            return np.array([root(i) for i in rows.tolist()], np.int64)

        for top in range(0, middle or len(units), _BLOCK):
            for left in range(middle or top, len(units), _BLOCK):
                linked = units[top : min(top + _BLOCK, middle or len(units))] @ units[left : left + _BLOCK].T >= threshold
                if top == left:
                    linked = np.triu(linked, 1)
                rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(rows):
                    continue
                linked = linked[np.ix_(rows, columns)]
                rows, columns = rows + top, columns + left
                ours, theirs = _members(leaves[rows], leaf), _members(leaves[columns], leaf)
                for earlier in ours.keys() & theirs.keys():
                    linked[np.ix_(ours[earlier], theirs[earlier])] = False
                links[rows] += linked @ copies[columns]
                links[columns] += copies[rows] @ linked
                while True:
                    apart = linked & (roots(rows)[:, None] != roots(columns))
                    joining = np.flatnonzero(apart.any(axis=1))
                    if not len(joining):
                        break
                    for i, j in zip(rows[joining].tolist(), columns[apart[joining].argmax(axis=1)].tolist(), strict=True):
                        a, b = root(i), root(j)
                        lowest[max(a, b)] = min(a, b)
        out = pd.DataFrame({"key": keys, "links": links.astype(np.int64), "other": keys[roots(np.arange(len(units)))]})
        return out[(out["links"] > 0) | (out["key"] != out["other"])]

    columns = ("length long, leaf long, low long, high long, block long, key long, copies long, vector array<float>, "
               "leaves array<long>")
    found = stored(distinct.mapInArrow(place, columns).groupBy("length", "leaf", "low", "high")
                   .applyInPandas(compare, "key long, links long, other long"))
    groups = connected_components(found.select("key", "other")).withColumnRenamed("node", "key")
    named = (distinct.drop("vector").join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
             .join(groups, "key", "left").withColumn("grp", F.coalesce("component", "key")))
    named = named.join(named.groupBy("grp").agg(F.min("first_id").alias("smallest")), "grp")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    return (keyed.drop("vector").join(named.select("key", "copies", "links", "smallest"), "key", "left")
            .select("vec_id", links.alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
