"""A random forest for two classes whose deep trees grow in parts, side by side on the cluster.

Features are binned, so equal rows are counted once. While a node holds too many rows for one
task, Spark sums the histograms of its drawn features to split it. The rows below such a top
tree are then dealt out by tree and node, and each task grows its node to the end. Trees are
stored as a table of these parts and never gathered: rows to score are sent to the parts too.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.session import materialize, stored

#: Drawn rows of a node that one task finishes; larger nodes are split by histograms first.
PART_ROWS = 250_000
MAX_DEPTH = 30
BINS = 256
#: Bins take eight bits of a long each.
MAX_FEATURES = 7
#: Equal rows that are counted as one, at most.
_COPIES = 100
#: Leaf shares are summed as whole numbers, so that the order of trees doesn't matter.
_ONE = 2 ** 40
#: How often a row is drawn, by a random number below 65,536: Poisson with mean 1, as in a bootstrap of many rows.
_DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 10)])), (np.arange(65_536) + 0.5) / 65_536)
#: Feature, cut and first child of each node of a tree; a leaf's feature is -1. Bins up to the cut go to the first child.
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_cuts(rows: DataFrame, features: str, dims: int) -> list[np.ndarray]:
    """Up to 255 cuts per feature: between all of its values if they are few, else between quantiles."""
    columns = [F.col(features)[i] for i in range(dims)]
    distinct = rows.agg(*[F.approx_count_distinct(c).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    shares = [(i + 0.5) / BINS for i in range(BINS)]
    values = rows.agg(*[(F.collect_set(c) if n < BINS * 3 // 4 else F.percentile_approx(c, shares, 100_000)).alias(f"v{i}")
                        for i, (c, n) in enumerate(zip(columns, distinct, strict=True))]).first()
    found = [np.unique(np.array(v, float)) for v in values]
    return [(v[1:] + v[:-1]) / 2 for v in found]


def cell_of(features: str, cuts: Sequence[np.ndarray]) -> Column:
    """The bins of all features in one number."""
    @F.arrow_udf("long")
    def binned(column: pa.Array) -> pa.Array:
        points, cells = np.asarray(pc.list_flatten(column)).reshape(len(column), -1), np.zeros(len(column), np.int64)
        for i, values in enumerate(cuts):
            cells |= np.searchsorted(values, points[:, i]) << 8 * i
        return pa.array(cells)

    return binned(F.col(features))


def bins_of(cells: np.ndarray, feature: np.ndarray | int) -> np.ndarray:
    return cells >> 8 * feature & BINS - 1


def leaves_of(cells: np.ndarray, nodes: Nodes) -> np.ndarray:
    """The leaf in which each cell ends."""
    feature, cut, child = nodes
    at, rows = np.zeros(len(cells), np.int64), np.arange(len(cells))
    while len(rows := rows[feature[at[rows]] >= 0]):
        node = at[rows]
        at[rows] = child[node] + (bins_of(cells[rows], feature[node]) > cut[node])
    return at


def _drawn(batch: pa.RecordBatch, trees: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each tree: the drawn cells of a batch, and how often each is drawn, times two, plus its label.

    The draws hash the cell, so they don't depend on how rows are partitioned.
    """
    cells, label, copies, seed = (batch.column(c).to_numpy() for c in ("cell", "label", "copies", "seed"))
    starts = np.cumsum(copies) - copies
    numbers = np.repeat(seed.astype(np.uint64), copies) + np.arange(copies.sum(), dtype=np.uint64) - np.repeat(starts, copies).astype(np.uint64)
    for tree in range(trees if len(cells) else 0):
        mixed = numbers + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
        times = np.add.reduceat(_DRAWS[mixed >> np.uint64(48)], starts)
        some = times > 0
        yield tree, cells[some], (times * 2 + label)[some]


def _purity(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Rows minus their Gini impurity, summed over the rows of each node."""
    return (zeros * zeros + ones * ones) / np.maximum(zeros + ones, 1)


def _best_cuts(keys: np.ndarray, totals: np.ndarray, earners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, cut, purity) of the best cut of each node that has one; ``keys`` hold node, bin and votes, in order."""
    place, votes = keys >> 32, keys & 2 ** 32 - 1
    ends = np.flatnonzero((place[1:] != place[:-1]) & (place[1:] >> 8 == place[:-1] >> 8))
    if not len(ends):
        return (np.zeros(0, np.int64),) * 3
    node = place[ends] >> 8
    rows = np.cumsum(votes >> 1)[ends] - (np.cumsum(totals) - totals)[node]
    ones = np.cumsum((votes >> 1) * (votes & 1))[ends] - (np.cumsum(earners) - earners)[node]
    purity = _purity(rows - ones, ones) + _purity((totals - earners)[node] - rows + ones, earners[node] - ones)
    starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
    best = np.maximum.reduceat(purity, starts)
    hits = np.flatnonzero(purity == np.repeat(best, np.diff([*starts, len(node)])))
    return node[starts], bins_of(place[ends[hits[np.searchsorted(hits, starts)]]], 0), best


def _grow(cells: np.ndarray, votes: np.ndarray, dims: int, per_split: int, depth: int, rng: np.random.Generator) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The nodes below one node, level by level, with each one's share of label 1 and the purity that each feature gains."""
    at, count, first, gains, levels = np.zeros(len(cells), np.int64), 1, 1, np.zeros(dims), []
    while count:
        totals, earners = (np.bincount(at, w, count) for w in (votes >> 1, (votes >> 1) * (votes & 1)))
        before = _purity(totals - earners, earners)
        # Rounding must not pass for a gain.
        best, feature, cut = before * (1 + 1e-12), np.full(count, -1), np.zeros(count, np.int64)
        for tried in rng.random((count, dims)).argsort(axis=1)[:, :per_split].T if depth else ():
            keys = np.sort((at << 8 | bins_of(cells, tried[at])) << 32 | votes)
            node, place, purity = _best_cuts(keys, totals, earners)
            better = purity > best[node]
            node = node[better]
            best[node], feature[node], cut[node] = purity[better], tried[node], place[better]
        inner = feature >= 0
        rank = np.cumsum(inner) - 1
        levels.append((feature, cut, np.where(inner, first + 2 * rank, 0), earners / totals))
        np.add.at(gains, feature[inner], (best - before)[inner])
        rows = inner[at]
        at, cells, votes = at[rows], cells[rows], votes[rows]
        at = 2 * rank[at] + (bins_of(cells, feature[at]) > cut[at])
        count = 2 * int(inner.sum())
        first, depth = first + count, depth - 1
    feature, cut, child, share = (np.concatenate(c) for c in zip(*levels, strict=True))
    return (feature, cut, child), share, gains


def _split_tops(cells: DataFrame, rows: int, trees: int, dims: int, per_split: int, seed: int, part_rows: int) -> tuple[list[Nodes], np.ndarray, set]:
    """The top of each tree, down to nodes that a task can finish; the purity gained there; large leaves that no cut helps."""
    tops = [(np.array([-1]), np.array([0]), np.array([0])) for _ in range(trees)]
    gains, closed, level = np.zeros((trees, dims)), set(), 0
    large = {(tree, 0) for tree in range(trees)} if rows > part_rows else set()
    while large and level < MAX_DEPTH:
        tried = {(tree, node): np.random.default_rng([seed, tree, node]).permutation(dims)[:per_split] for tree, node in sorted(large)}
        open_nodes = {tree: np.array([n for t, n in tried if t == tree]) for tree, _ in tried}

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = {key: np.zeros((per_split, BINS, 2), np.int64) for key in tried}
            for batch in batches:
                for tree, drawn, votes in _drawn(batch, trees):
                    if tree in open_nodes:
                        leaf = leaves_of(drawn, tops[tree])
                        place = np.minimum(np.searchsorted(open_nodes[tree], leaf), len(open_nodes[tree]) - 1)
                        kept = open_nodes[tree][place] == leaf
                        place, drawn, votes = place[kept], drawn[kept], votes[kept]
                        features = np.array([tried[tree, n] for n in open_nodes[tree]])
                        for k in range(per_split):
                            slots = (place * BINS + bins_of(drawn, features[place, k])) * 2 + (votes & 1)
                            sums = np.bincount(slots, votes >> 1, len(features) * BINS * 2).astype(np.int64).reshape(-1, BINS, 2)
                            for n, summed in zip(open_nodes[tree], sums, strict=True):
                                counts[tree, n][k] += summed
            for (tree, node), c in counts.items():
                yield pa.RecordBatch.from_pylist([{"tree": tree, "node": int(node), "counts": c.ravel().tolist()}], pa.schema(
                    {"tree": pa.int32(), "node": pa.int64(), "counts": pa.list_(pa.int64())}))

        def split(parts: pa.Table) -> pa.Table:
            summed = np.sum([np.array(c) for c in parts["counts"].to_pylist()], axis=0).reshape(per_split, BINS, 2)
            left = summed.cumsum(axis=1)
            right = left[:, -1:] - left
            purity = _purity(left[..., 0], left[..., 1]) + _purity(right[..., 0], right[..., 1])
            k, cut = np.unravel_index(purity.argmax(), purity.shape)
            return pa.table({"tree": parts["tree"][:1], "node": parts["node"][:1], "k": [int(k)], "cut": [int(cut)],
                             "gain": [float(purity[k, cut] - purity[0, -1])], "left": [int(left[k, cut].sum())], "right": [int(right[k, cut].sum())]})

        # One short row for each large node.
        found = cells.mapInArrow(count, "tree int, node long, counts array<long>").groupBy("tree", "node").applyInArrow(
            split, "tree int, node long, k long, cut long, gain double, left long, right long").collect()
        large = set()
        for tree, node, k, cut, gain, *sizes in sorted(found):
            if gain <= 1e-12 * sum(sizes):
                closed.add((tree, node))
                continue
            feature, cuts, child = tops[tree]
            feature[node], cuts[node], child[node] = tried[tree, node][k], cut, len(feature)
            gains[tree, feature[node]] += gain
            large |= {(tree, len(feature) + side) for side in range(2) if sizes[side] > part_rows}
            tops[tree] = np.append(feature, [-1, -1]), np.append(cuts, [0, 0]), np.append(child, [0, 0])
        level += 1
    return tops, gains, closed | large


class Forest:
    """Fitted trees: ``tops`` say to which part a row belongs, the table ``parts`` has the nodes below."""

    def __init__(self, cuts: Sequence[np.ndarray], tops: Sequence[Nodes], parts: DataFrame, importances: Sequence[float]):
        self.cuts, self.tops, self.parts = cuts, tops, parts
        self.featureImportances = DenseVector(importances)

    def transform(self, rows: DataFrame, features: str = "features") -> DataFrame:
        """Adds ``probability``, the mean of the trees' shares of label 1."""
        tops, trees = self.tops, len(self.tops)
        placed = materialize(rows.withColumn("_cell", cell_of(features, self.cuts)))

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = batch.column(0).to_numpy()
                for tree, nodes in enumerate(tops if len(cells) else ()):
                    yield _by_leaf(tree, leaves_of(cells, nodes), cells)

        def score(sent: pa.Table, part: pa.Table) -> pa.Table:
            cells = np.frombuffer(b"".join(sent["cells"].to_pylist()), np.int64)
            if not len(cells):
                return pa.table({"_cell": cells, "votes": cells})
            nodes = tuple(np.asarray(part[c].combine_chunks().flatten()) for c in ("feature", "cut", "child", "votes"))
            return pa.table({"_cell": cells, "votes": nodes[3][leaves_of(cells, nodes[:3])]})

        sent = placed.select("_cell").distinct().mapInArrow(send, "tree int, node long, cells binary")
        tasks = self.parts.count()
        votes = sent.repartition(tasks, "tree", "node").groupBy("tree", "node").cogroup(
            self.parts.repartition(tasks, "tree", "node").groupBy("tree", "node")).applyInArrow(score, "_cell long, votes long")
        shares = votes.groupBy("_cell").agg((F.sum("votes") / F.lit(float(_ONE * trees))).alias("probability"))
        return placed.join(shares, "_cell").drop("_cell")

    def save(self, path: str) -> None:
        self.parts.write.parquet(f"{path}/parts")
        about = json.dumps({"cuts": [c.tolist() for c in self.cuts], "tops": [[a.tolist() for a in t] for t in self.tops],
                            "importances": self.featureImportances.toArray().tolist()})
        self.parts.sparkSession.createDataFrame([(about,)], "about string").write.parquet(f"{path}/about")

    @classmethod
    def load(cls, path: str) -> Forest:
        spark = SparkSession.active()
        about = json.loads(spark.read.parquet(f"{path}/about").first()["about"])
        return cls([np.array(c) for c in about["cuts"]], [tuple(np.array(a, np.int64) for a in t) for t in about["tops"]],
                   spark.read.parquet(f"{path}/parts"), about["importances"])


def _by_leaf(tree: int, leaf: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each leaf, with the values of its rows as bytes."""
    order = leaf.argsort(kind="stable")
    nodes, starts = np.unique(leaf[order], return_index=True)
    values = [[part.tobytes() for part in np.split(c[order], starts[1:])] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(nodes), tree, np.int32)), pa.array(nodes), *[pa.array(v, pa.binary()) for v in values]],
                                      names=["tree", "node", *["cells", "votes"][:len(columns)]])


def fit_forest(train: DataFrame, features: str = "features", label: str = "label", trees: int = 100, seed: int = 42,
               part_rows: int = PART_ROWS) -> Forest:
    """Bootstrapped Gini trees up to ``MAX_DEPTH`` deep, with floor(sqrt(d)) of the d features drawn for each split."""
    dims = len(train.select(features).first()[0])
    if dims > MAX_FEATURES:
        raise ValueError(f"at most {MAX_FEATURES} features, got {dims}")
    per_split = max(1, int(dims ** 0.5))
    cuts = fit_cuts(train, features, dims)
    cells = train.select(cell_of(features, cuts).alias("cell"), F.col(label).cast("long").alias("label")).groupBy("cell", "label").count()
    piece = F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(_COPIES).cast("long")))
    cells = cells.select("cell", "label", "count", piece.alias("piece")).select(
        "cell", "label", F.least(F.col("count") - F.col("piece"), F.lit(_COPIES)).alias("copies"),
        F.xxhash64(F.lit(seed), "cell", "label", "piece").alias("seed"))
    cells = materialize(cells.repartition(train.sparkSession.sparkContext.defaultParallelism, "seed"))
    rows = cells.agg(F.sum("copies")).first()[0]
    tops, top_gains, closed = _split_tops(cells, rows, trees, dims, per_split, seed, part_rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, drawn, votes in _drawn(batch, trees):
                leaf = leaves_of(drawn, tops[tree])
                for node in (n for t, n in closed if t == tree):
                    drawn = np.where(leaf == node, 0, drawn)  # stays a leaf, as equal rows can't be split
                yield _by_leaf(tree, leaf, drawn, votes)

    def grow(part: pa.Table) -> pa.Table:
        tree, node = part["tree"][0].as_py(), part["node"][0].as_py()
        drawn, votes = (np.frombuffer(b"".join(part[c].to_pylist()), np.int64) for c in ("cells", "votes"))
        order = np.lexsort((votes, drawn))  # the nodes don't depend on the order of arrival
        depth = MAX_DEPTH - _depth(tops[tree], node)
        nodes, share, gains = _grow(drawn[order], votes[order], dims, per_split, depth, np.random.default_rng([seed, tree, node]))
        lists = {"feature": nodes[0], "cut": nodes[1], "child": nodes[2], "votes": np.rint(share * _ONE).astype(np.int64), "gains": gains}
        return pa.table({"tree": pa.array([tree], pa.int32()), "node": [node], **{k: pa.array([v]) for k, v in lists.items()}})

    leaves = sum(int((t[0] < 0).sum()) for t in tops)
    parts = stored(cells.mapInArrow(send, "tree int, node long, cells binary, votes binary").repartition(leaves, "tree", "node")
                   .groupBy("tree", "node").applyInArrow(
                       grow, "tree int, node long, feature array<long>, cut array<long>, child array<long>, votes array<long>, gains array<double>"))
    # Seven sums for each tree.
    for row in parts.groupBy("tree").agg(*[F.sum(F.col("gains")[i]).alias(f"g{i}") for i in range(dims)]).collect():
        top_gains[row[0]] += row[1:]
    shares = top_gains / np.maximum(top_gains.sum(axis=1, keepdims=True), 1e-300)
    return Forest(cuts, tops, parts.drop("gains"), (shares.sum(axis=0) / max(shares.sum(), 1e-300)).tolist())


def _depth(nodes: Nodes, node: int) -> int:
    feature, _, child = nodes
    depth = 0
    while node:
        node, depth = int(np.flatnonzero((feature >= 0) & (child <= node) & (node <= child + 1))[0]), depth + 1
    return depth
