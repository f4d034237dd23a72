"""Gradient-boosted trees for two classes that Spark fits in a few jobs, however many trees there are.

Boosting is sequential: every level of every tree needs the one before. So the feature space is
first cut into regions of bounded size, by histograms that Spark sums, and each task then boosts all trees
of its own region without waiting for others. Features are binned and equal rows counted once.
With few distinct rows there is one region, and the trees are those of plain gradient boosting.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credscope.operators.forest import BINS, MAX_FEATURES, Nodes, bins_of, cell_of, fit_cuts, leaves_of
from credscope.session import materialize, stored

#: Distinct rows of a region, at most; one task boosts or scores so many in seconds.
REGION_CELLS = 50_000
#: Of two parts of a region, the smaller one has at least this share of its distinct rows, if some cut allows it.
_LEAST_SHARE = 0.25
_NODES = "feature array<long>, cut array<long>, child array<long>, value array<double>"


def _region(cell: str, top: Nodes) -> Column:
    """The leaf of ``top`` in which a cell lies."""
    @F.arrow_udf("long")
    def leaf(cells: pa.Array) -> pa.Array:
        return pa.array(leaves_of(cells.to_numpy(zero_copy_only=False), top))

    return leaf(F.col(cell))


def _cut_regions(cells: DataFrame, dims: int, most: int) -> tuple[Nodes, np.ndarray]:
    """A tree whose leaves hold at most ``most`` cells each, and what each feature gains in it.

    Every large leaf is cut where the classes are told apart best, all of a level in one job.
    """
    top, gains = (np.array([-1]), np.array([0]), np.array([0])), np.zeros(dims)
    large = [0] if cells.count() > most else []
    while large:
        bins = F.array(*[F.struct(F.lit(i).alias("feature"), F.shiftright("cell", 8 * i).bitwiseAND(BINS - 1).alias("bin")) for i in range(dims)])
        counted = cells.withColumn("node", _region("cell", top)).where(F.col("node").isin(large)).select(
            "node", (F.col("zeros") + F.col("ones")).alias("rows"), (F.col("ones") - F.col("zeros")).alias("pull"), F.inline(bins)).groupBy(
            "node", "feature", "bin").agg(F.count(F.lit(1)).alias("cells"), F.sum("rows").alias("rows"), F.sum("pull").alias("pull"))
        whole = Window.partitionBy("node", "feature")
        below = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
        sums = {f"{side}_{c}": F.sum(c).over(over) for c in ("cells", "rows", "pull") for side, over in (("left", below), ("all", whole))}

        def purity(pull: Column, rows: Column) -> Column:
            return pull.cast("double") * pull / rows

        left, right = (F.col("left_pull"), F.col("left_rows")), (F.col("all_pull") - F.col("left_pull"), F.col("all_rows") - F.col("left_rows"))
        right_cells = F.col("all_cells") - F.col("left_cells")
        cuts = counted.withColumns(sums).where(right_cells > 0).select(
            "node", "feature", "bin", F.col("left_cells"), right_cells.alias("right_cells"),
            (purity(*left) + purity(*right) - purity(F.col("all_pull"), F.col("all_rows"))).alias("gain"),
            (F.least("left_cells", right_cells) >= _LEAST_SHARE * F.col("all_cells")).alias("even"))
        smaller = F.least("left_cells", "right_cells")
        order = F.struct("even", F.when(F.col("even"), F.col("gain")).otherwise(smaller), -F.col("feature"), -F.col("bin"))
        # One short row for each large region.
        found = cuts.groupBy("node").agg(F.max_by(F.struct("feature", "bin", "gain", "left_cells", "right_cells"), order).alias("cut")).orderBy("node").collect()
        large = []
        for node, (feature, place, gain, *sizes) in found:
            first = len(top[0])
            for values, value in zip(top, (feature, place, first), strict=True):
                values[node] = value
            top = np.append(top[0], [-1, -1]), np.append(top[1], [0, 0]), np.append(top[2], [0, 0])
            gains[feature] += gain
            large += [first + side for side in range(2) if sizes[side] > most]
    return top, gains


def _grow(bins: np.ndarray, rows: np.ndarray, pull: np.ndarray, depth: int, leaf_rows: int) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """One regression tree on ``pull``, level by level; the leaf of each row; what each feature gains.

    A leaf is its own child, so that all rows can take the same number of steps.
    """
    leaf, live, at = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.zeros(len(rows), np.int64)
    first, count, levels, gains = 0, 1, [], np.zeros(len(bins))
    while count:
        leaf[live] = first + at
        total, pulled = (np.bincount(at, w, count) for w in (rows, pull))
        before, nodes = pulled * pulled / total, np.arange(count)
        # Rounding must not pass for a gain.
        best, feature, cut = before + 1e-12 * total, np.full(count, -1), np.full(count, BINS)
        for tried in range(len(bins) if depth else 0):
            slots = at * BINS + bins[tried]
            left, left_pull = (np.bincount(slots, w, count * BINS).reshape(count, BINS).cumsum(axis=1) for w in (rows, pull))
            right, right_pull = total[:, None] - left, pulled[:, None] - left_pull
            purity = left_pull ** 2 / np.maximum(left, 1) + right_pull ** 2 / np.maximum(right, 1)
            purity[(left < leaf_rows) | (right < leaf_rows)] = -1
            place = purity.argmax(axis=1)
            better = purity[nodes, place] > best
            best[better], feature[better], cut[better] = purity[nodes, place][better], tried, place[better]
        inner = feature >= 0
        rank = np.cumsum(inner) - 1
        levels.append((np.maximum(feature, 0), cut, np.where(inner, first + count + 2 * rank, first + nodes), pulled / total))
        np.add.at(gains, feature[inner], (best - before)[inner])
        if not inner.all():
            kept = inner[at]
            bins, rows, pull, live, at = bins[:, kept], rows[kept], pull[kept], live[kept], at[kept]
        at = 2 * rank[at] + (bins[feature[at], np.arange(len(at))] > cut[at])
        first, count, depth = first + count, 2 * int(inner.sum()), depth - 1
    return tuple(np.concatenate(c) for c in zip(*levels, strict=True)), leaf, gains


def _boost(cells: np.ndarray, zeros: np.ndarray, ones: np.ndarray, dims: int, rounds: int, depth: int, rate: float, leaf_rows: int) -> dict[str, np.ndarray]:
    """All trees of one region, one after another in the same arrays, each fitted to the gradient of the log loss."""
    bins, rows, margin = np.stack([bins_of(cells, i) for i in range(dims)]), (zeros + ones).astype(float), np.zeros(len(cells))
    trees, roots, gains, size = [], [], np.zeros(dims), 0
    for k in range(rounds):
        lean = np.tanh(margin)
        pull = 2 * (ones * (1 - lean) - zeros * (1 + lean))
        (feature, cut, child, value), leaf, gained = _grow(bins, rows, pull, depth, leaf_rows)
        # The first tree is the start: the mean label, as -1 or 1, of each leaf.
        value *= rate if k else 0.5
        gains += gained if k else gained / 4
        margin += value[leaf]
        trees.append((feature, cut, child + size, value))
        roots.append(size)
        size += len(feature)
    return dict(zip(("feature", "cut", "child", "value"), (np.concatenate(c) for c in zip(*trees, strict=True)), strict=True)) | {
        "roots": np.array(roots), "gains": gains}


def _margins(cells: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray, value: np.ndarray, roots: np.ndarray, depth: int) -> np.ndarray:
    total = np.zeros(len(cells))
    for root in roots:
        at = np.full(len(cells), root)
        for _ in range(depth):
            at = child[at] + (bins_of(cells, feature[at]) > cut[at])
        total += value[at]
    return total


class BoostedTrees:
    """Fitted trees: ``top`` says in which region a row lies, the table ``regions`` has the trees of each."""

    def __init__(self, cuts: Sequence[np.ndarray], top: Nodes, regions: DataFrame, depth: int, importances: Sequence[float]):
        self.cuts, self.top, self.regions, self.depth = cuts, top, regions, depth
        self.featureImportances = DenseVector(importances)

    def transform(self, rows: DataFrame, features: str = "features") -> DataFrame:
        """Adds ``probability`` of label 1."""
        depth = self.depth
        placed = materialize(rows.withColumn("_cell", cell_of(features, self.cuts)))
        asked = materialize(placed.select("_cell").distinct().withColumn("node", _region("_cell", self.top)))
        # One number for each region: in how many tasks it is scored.
        slices = {node: math.ceil(n / REGION_CELLS) for node, n in asked.groupBy("node").count().collect()}
        if not slices:
            return placed.withColumn("probability", F.lit(None).cast("double")).drop("_cell")
        of_node = F.element_at(F.lit([slices.get(node, 0) for node in range(len(self.top[0]))]), F.col("node").cast("int") + 1)

        def score(cells: pa.Table, region: pa.Table) -> pa.Table:
            ids = cells["_cell"].to_numpy()
            nodes = (np.asarray(region[c].combine_chunks().flatten()) for c in ("feature", "cut", "child", "value", "roots"))
            return pa.table({"_cell": ids, "probability": 1 / (1 + np.exp(-2 * _margins(ids, *nodes, depth)))})

        keys, tasks = ("node", "slice"), sum(slices.values())
        asked = asked.withColumn("slice", F.pmod(F.xxhash64("_cell"), of_node).cast("int"))
        regions = self.regions.where(of_node > 0).withColumn("slice", F.explode(F.sequence(F.lit(0), of_node - 1)))
        scored = asked.repartition(tasks, *keys).groupBy(*keys).cogroup(regions.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(
            score, "_cell long, probability double")
        return placed.join(scored, "_cell").drop("_cell")

    def save(self, path: str) -> None:
        self.regions.write.parquet(f"{path}/regions")
        about = json.dumps({"cuts": [c.tolist() for c in self.cuts], "top": [a.tolist() for a in self.top], "depth": self.depth,
                            "importances": self.featureImportances.toArray().tolist()})
        self.regions.sparkSession.createDataFrame([(about,)], "about string").write.parquet(f"{path}/about")

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        spark = SparkSession.active()
        about = json.loads(spark.read.parquet(f"{path}/about").first()["about"])
        return cls([np.array(c) for c in about["cuts"]], tuple(np.array(a, np.int64) for a in about["top"]),
                   spark.read.parquet(f"{path}/regions"), about["depth"], about["importances"])


def fit_boosted_trees(train: DataFrame, features: str = "features", label: str = "label", rounds: int = 100, depth: int = 6, rate: float = 0.3,
                      leaf_rows: int = 16, region_cells: int = REGION_CELLS) -> BoostedTrees:
    """``rounds`` trees for each region of at most ``region_cells`` distinct rows; leaves have at least ``leaf_rows`` rows."""
    dims = len(train.select(features).first()[0])
    if dims > MAX_FEATURES:
        raise ValueError(f"at most {MAX_FEATURES} features, got {dims}")
    cuts = fit_cuts(train, features, dims)
    ones = F.count_if(F.col(label) == 1)
    cells = materialize(train.select(cell_of(features, cuts).alias("cell"), F.col(label)).groupBy("cell").agg(
        (F.count(F.lit(1)) - ones).alias("zeros"), ones.alias("ones")))
    top, gains = _cut_regions(cells, dims, region_cells)

    def boost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if received := list(batches):
            region = pa.Table.from_batches(received).sort_by("cell")  # sums don't depend on the order of arrival
            found = _boost(*(region[c].to_numpy() for c in ("cell", "zeros", "ones")), dims, rounds, depth, rate, leaf_rows)
            yield pa.RecordBatch.from_pydict({"node": region["node"].to_numpy()[:1], **{k: pa.array([v]) for k, v in found.items()}})

    # Each region gets a task of its own.
    leaves = np.flatnonzero(top[0] < 0).tolist()
    place = (F.array_position(F.lit(leaves), F.col("node")) - 1).cast("int")
    regions = stored(cells.withColumn("node", _region("cell", top)).repartitionById(len(leaves), place).mapInArrow(
        boost, f"node long, {_NODES}, roots array<long>, gains array<double>"))
    # Seven sums.
    gains += regions.agg(*[F.sum(F.col("gains")[i]) for i in range(dims)]).first()
    return BoostedTrees(cuts, top, regions.drop("gains"), depth, (gains / max(gains.sum(), 1e-300)).tolist())
