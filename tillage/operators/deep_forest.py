"""Random forests with deep trees on many rows.

MLlib keeps a histogram of each open node for each partition, and whole trees in the driver's memory. Trees that grow
until their leaves are pure have about as many nodes as rows, so both outgrow any limit. Here Spark deals every tree's
rows into branches of bounded size. A task grows a branch from its own rows, and the branches stay a distributed table,
to which the rows to be scored are sent. Only the few splits above the branches are known to the driver.

As in MLlib, trees minimise Gini impurity over at most 32 bins per feature and draw their rows with replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.binning import BINS, bin_edges, binned, matrix

#: Nodes with more drawn rows than this are split by all tasks together, smaller ones by one task each.
BRANCH_ROWS = 1_000_000
#: With few rows left, features are compared together, up to this many values at once: each call takes time of its own.
TOGETHER_ROWS = 20_000
#: Votes are added as whole numbers, so that their sum doesn't depend on the order.
VOTE = 2**40


def tally(node: np.ndarray, bins: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int):
    """Node, bin and weight by class of every pair of node and bin that occurs, in that order.

    A table of all pairs is the fastest way while it isn't much larger than the rows; else the rows are sorted.
    """
    nodes = int(node.max()) + 1
    if nodes * BINS * classes <= 4 * len(node):
        counts = np.bincount((node * BINS + bins) * classes + label, weight, nodes * BINS * classes).reshape(-1, classes)
        cell = np.flatnonzero(np.einsum("ij->i", counts))
        return cell // BINS, cell % BINS, counts[cell]
    width, room = classes.bit_length(), int(weight.max()).bit_length()
    kind = np.uint32 if nodes * BINS << width + room <= 2**32 else np.int64
    code = node.astype(kind) * kind(BINS) + bins << kind(width + room)
    code = np.sort(code | (label << room | weight).astype(kind))
    cell = (code >> kind(width + room)).astype(np.int64)
    start = np.append(True, cell[1:] != cell[:-1])
    place = (np.cumsum(start) - 1) * classes + (code >> kind(room) & kind((1 << width) - 1))
    counts = np.bincount(place, code & kind((1 << room) - 1), np.count_nonzero(start) * classes).reshape(-1, classes)
    return cell[start] // BINS, cell[start] % BINS, counts


def best_cuts(node: np.ndarray, bins: np.ndarray, counts: np.ndarray, categorical: bool):
    """Per node the largest fall of impurity, times weight, and the bins that go left as the bits of a number.

    Categories are first put in the order of their share of the node's commonest class.
    """
    start = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    rank = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(node))))
    total = np.add.reduceat(counts, start)
    bits = np.int64(1) << bins
    if categorical:
        share = counts[np.arange(len(node)), total.argmax(1)[rank]] / counts.sum(1)
        order = np.lexsort((bins, share, rank))
        counts, bits = counts[order], bits[order]
        summed = np.cumsum(bits)
        left_bits = summed - (summed - bits)[start][rank]
    else:
        left_bits = 2 * bits - 1
    summed = np.cumsum(counts, axis=0)
    left = summed - (summed - counts)[start][rank]
    right = total[rank] - left
    n_left, n_right = np.einsum("ij->i", left), np.einsum("ij->i", right)
    purity = np.einsum("ij,ij->i", left, left) / n_left + np.einsum("ij,ij->i", right, right) / np.maximum(n_right, 1)
    gain = np.where(n_right > 0, purity - ((total**2).sum(1) / total.sum(1))[rank], 0.0)
    best = np.maximum.reduceat(gain, start)
    hits = np.flatnonzero(gain == best[rank])[::-1]
    chosen = np.zeros(len(start), np.int64)
    chosen[rank[hits]] = left_bits[hits]
    return best, chosen


def goes_right(bins: np.ndarray, feature: np.ndarray, left_bits: np.ndarray) -> np.ndarray:
    """1 for every row whose bin of its node's ``feature`` is not among the ``left_bits``, else 0."""
    return 1 - (left_bits >> bins[np.arange(len(bins)), feature] & 1)


def grow(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int, depth: int, categorical: set[int]):
    """A tree as arrays, level by level, and the fall of impurity by feature.

    Per node: its feature (-1 in a leaf), the bins that go left, and the number of its left child, which the right one
    follows, or of its leaf. Per leaf: the share of each class.
    """
    node, gains, bins = np.zeros(len(bins), np.int64), np.zeros(bins.shape[1]), np.ascontiguousarray(bins.T)
    levels, shares, nodes, leaves, count = [], [], 0, 0, 1
    kinds = np.split(np.arange(len(bins)), np.flatnonzero(np.diff([f in categorical for f in range(len(bins))])) + 1)
    while count:
        total = np.bincount(node * classes + label, weight, count * classes).reshape(count, classes)
        feature, left_bits, best = np.full(count, -1), np.zeros(count, np.int64), np.full(count, 1e-9)
        mixed = np.count_nonzero(total, axis=1) > 1
        rows = np.flatnonzero(mixed[node]) if len(levels) < depth else np.empty(0, np.int64)
        if len(rows) < len(node):
            bins, label, weight, node = bins[:, rows], label[rows], weight[rows], node[rows]
        if len(rows):
            numbers, size = np.flatnonzero(mixed), max(1, TOGETHER_ROWS // len(rows))
            for group in (kind[i:i + size] for kind in kinds for i in range(0, len(kind), size)):
                places = node if len(group) == 1 else (np.arange(len(group))[:, None] * count + node).ravel()
                own = [np.broadcast_to(part, (len(group), len(rows))).reshape(-1) for part in (label, weight)]
                counted = tally(places, bins[group[0]:group[-1] + 1].ravel(), *own, classes)
                gain, bits = (part.reshape(len(group), -1) for part in best_cuts(*counted, group[0] in categorical))
                first = gain.argmax(0), np.arange(len(numbers))
                better = gain[first] > best[numbers]
                at = numbers[better]
                best[at], feature[at], left_bits[at] = gain[first][better], group[first[0]][better], bits[first][better]
        split = feature >= 0
        gains += np.bincount(feature[split], best[split], len(gains))
        nodes += count
        count = 2 * np.count_nonzero(split)
        child = np.where(split, nodes + 2 * (np.cumsum(split) - 1), leaves + np.cumsum(~split) - 1)
        levels.append((feature, left_bits, child))
        shares.append(total[~split] / total[~split].sum(1, keepdims=True))
        leaves += len(shares[-1])
        rows = np.flatnonzero(split[node])
        if len(rows) < len(node):
            bins, label, weight, node = bins[:, rows], label[rows], weight[rows], node[rows]
        node = child[node] - nodes + goes_right(bins.T, feature[node], left_bits[node])
    return [np.concatenate(part) for part in zip(*levels)], np.concatenate(shares), gains


def reach(tree, bins: np.ndarray) -> np.ndarray:
    """The node of ``tree`` (feature, left bins, child) at which each row ends."""
    feature, left_bits, child = tree
    at, cells = np.zeros(len(bins), np.int64), bins.ravel()
    rows = np.flatnonzero(feature[at] >= 0)
    while len(rows):
        here = at.take(rows)
        place = rows * bins.shape[1] + feature.take(here)
        here = child.take(here) + 1 - (left_bits.take(here) >> cells.take(place) & 1)
        at[rows] = here
        rows = rows[feature.take(here) >= 0]
    return at


def _drawn(batches: Iterator[pa.RecordBatch], width: int, trees: int, subsample: float, seed: int):
    """Per batch and tree: the tree's number and its drawn rows as bins, label and times drawn."""
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    for batch in batches:
        bins = matrix(batch.column("bins").to_pylist(), width)
        label = batch.column("label").to_numpy().astype(np.uint8)
        times = rng.poisson(subsample, (len(bins), trees)).astype(np.uint8)
        for tree in range(trees):
            rows = np.flatnonzero(times[:, tree])
            yield tree, np.column_stack([bins[rows], label[rows], times[rows, tree]])


def _dealt(tree: int, top, rows: np.ndarray, width: int) -> Iterator[dict]:
    """``rows`` packed by the branch of ``tree`` that they belong to."""
    at = reach(top, rows[:, :width])
    for branch in np.unique(at).tolist():
        yield {"tree": tree, "branch": branch, "rows": rows[at == branch].tobytes()}


class DeepForest(Estimator):
    """Random forest classifier that considers all features at each split."""

    def __init__(self, label: str, trees: int, depth: int, seed: int, subsample: float, features: str = "features",
                 branch_rows: int = BRANCH_ROWS):
        super().__init__()
        self.label, self.trees, self.depth, self.seed, self.subsample = label, trees, depth, seed, subsample
        self.features, self.branch_rows = features, branch_rows

    def getFeaturesCol(self) -> str:
        return self.features

    def getLabelCol(self) -> str:
        return self.label

    def _fit(self, df: DataFrame) -> DeepForestModel:
        values = vector_to_array(self.features)
        count, classes = df.agg(F.count("*"), F.max(self.label).cast("int") + 1).first()
        edges = bin_edges(df, self.features, values, count)
        width, categorical = len(edges), {f for f, e in enumerate(edges) if e is None}
        trees, depth, drawing = self.trees, self.depth, (len(edges), self.trees, self.subsample, self.seed)
        rows = df.select(binned(edges)(values).alias("bins"), F.col(self.label).alias("label"))
        tops = [(np.array([-1]), np.array([0]), np.array([0])) for _ in range(trees)]
        levels = {(tree, 0): 0 for tree in range(trees)}
        gains = np.zeros((trees, width))
        large = set(levels) if count * self.subsample > self.branch_rows else set()
        while large:
            found = self._split_together(rows, drawing, tops, large, classes, categorical)
            large = set()
            for r in found:
                feature, left_bits, child = tops[r.tree]
                feature[r.branch], left_bits[r.branch], child[r.branch] = r.feature, r.left_bits, len(feature)
                gains[r.tree, r.feature] += r.gain
                for side, size in enumerate((r.n_left, r.n_right)):
                    levels[r.tree, len(feature) + side] = levels[r.tree, r.branch] + 1
                    if size > self.branch_rows and levels[r.tree, r.branch] + 1 < depth:
                        large.add((r.tree, len(feature) + side))
                tops[r.tree] = tuple(np.append(part, (fill, fill)) for part, fill in zip((feature, left_bits, child), (-1, 0, 0)))

        def deal(batches):
            for tree, drawn in _drawn(batches, *drawing):
                yield from map(pa.RecordBatch.from_pylist, ([r] for r in _dealt(tree, tops[tree], drawn, width)))

        def grown(key, table):
            tree, branch = (k.as_py() for k in key)
            drawn = matrix(table.column("rows").to_pylist(), width + 2)
            parts, shares, fall = grow(drawn[:, :width], drawn[:, width].astype(np.int64), drawn[:, width + 1].astype(np.int64),
                                       classes, depth - levels[tree, branch], categorical)
            packed = [p.astype(t).tobytes() for p, t in zip((*parts, shares), (np.int8, np.int64, np.int32, np.float32))]
            return pa.table({"tree": [tree], "branch": [branch], "gains": [fall.tolist()],
                             **{n: [p] for n, p in zip(("feature", "left_bits", "child", "shares"), packed)}})

        branches = rows.mapInArrow(deal, "tree long, branch long, rows binary").groupBy("tree", "branch").applyInArrow(
            grown, "tree long, branch long, gains array<double>, feature binary, left_bits binary, child binary, shares binary"
        ).checkpoint()
        for r in branches.select("tree", "branch", "gains").orderBy("tree", "branch").collect():
            gains[r.tree] += r.gains
        shares = gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)
        importances = shares.sum(0) / max(shares.sum(), 1e-300)
        return DeepForestModel(self.features, edges, tops, branches, classes, DenseVector(importances))

    @staticmethod
    def _split_together(rows: DataFrame, drawing: tuple, tops: list, large: set, classes: int, categorical: set[int]):
        """The best split of each of the ``large`` nodes, from histograms that every partition counts for itself."""
        width = drawing[0]

        def count(batches):
            cells = {}
            for tree, drawn in _drawn(batches, *drawing):
                at = reach(tops[tree], drawn[:, :width])
                for branch in (b for b in np.unique(at).tolist() if (tree, b) in large):
                    mine = drawn[at == branch].astype(np.int64)
                    place = (np.arange(width) * BINS + mine[:, :width]) * classes + mine[:, width, None]
                    cells[tree, branch] = cells.get((tree, branch), 0) + np.bincount(
                        place.ravel(), np.repeat(mine[:, width + 1], width), width * BINS * classes)
            for (tree, branch), counts in cells.items():
                yield pa.RecordBatch.from_pylist([{"tree": tree, "branch": branch, "counts": counts.tobytes()}])

        def choose(key, table):
            counts = sum(np.frombuffer(c, np.float64) for c in table.column("counts").to_pylist()).reshape(width, BINS, classes)
            best = (1e-9, -1, 0)
            for f in range(width):
                bins = np.flatnonzero(counts[f].sum(1))
                gain, left_bits = best_cuts(np.zeros(len(bins), np.int64), bins, counts[f][bins], f in categorical)
                best = max(best, (float(gain[0]), f, int(left_bits[0])), key=lambda b: b[0])
            gain, f, left_bits = best
            sizes = counts[f].sum(1)
            n_left = float(sizes[(left_bits >> np.arange(BINS) & 1) == 1].sum())
            return pa.table({"tree": [key[0].as_py()], "branch": [key[1].as_py()], "feature": [f], "left_bits": [left_bits],
                             "gain": [gain], "n_left": [n_left], "n_right": [float(sizes.sum()) - n_left]})

        return rows.mapInArrow(count, "tree long, branch long, counts binary").groupBy("tree", "branch").applyInArrow(
            choose, "tree long, branch long, feature long, left_bits long, gain double, n_left double, n_right double"
        ).where("feature >= 0").orderBy("tree", "branch").collect()


class DeepForestModel(Model):
    """A fitted :class:`DeepForest`; adds ``probability`` (a vector) and ``prediction``, the likeliest class."""

    def __init__(self, features: str, edges: list, tops: list, branches: DataFrame, classes: int, importances: DenseVector):
        super().__init__()
        self.features, self.edges, self.tops, self.branches, self.classes = features, edges, tops, branches, classes
        self.featureImportances = importances

    def _transform(self, df: DataFrame) -> DataFrame:
        width, classes, tops = len(self.edges), self.classes, self.tops
        votes = [f"_votes_{c}" for c in range(classes)]

        def deal(batches):
            for batch in batches:
                bins = matrix(batch.column("_bins").to_pylist(), width)
                for tree, top in enumerate(tops):
                    yield from map(pa.RecordBatch.from_pylist, ([r] for r in _dealt(tree, top, bins, width)))

        def vote(rows, branch):
            if not rows.num_rows or not branch.num_rows:
                return pa.table({"_bins": pa.array([], pa.binary()), **{v: pa.array([], pa.int64()) for v in votes}})
            parts = [np.frombuffer(branch.column(n)[0].as_py(), t) for n, t in (
                ("feature", np.int8), ("left_bits", np.int64), ("child", np.int32), ("shares", np.float32))]
            bins = matrix(rows.column("rows").to_pylist(), width)
            shares = parts[3].reshape(-1, classes)[parts[2][reach(parts[:3], bins)]]
            whole = np.rint(shares.astype(np.float64) * VOTE).astype(np.int64)
            return pa.table({"_bins": pa.array([b.tobytes() for b in bins], pa.binary()),
                             **{v: whole[:, c] for c, v in enumerate(votes)}})

        # Rows with the same bins get the same votes, so each such set is scored once.
        marked = df.withColumn("_bins", binned(self.edges)(vector_to_array(self.features)))
        keys = ("tree", "branch")
        dealt = marked.select("_bins").distinct().mapInArrow(deal, "tree long, branch long, rows binary")
        counted = dealt.groupBy(*keys).cogroup(self.branches.groupBy(*keys)).applyInArrow(
            vote, ", ".join(["_bins binary", *(f"{v} long" for v in votes)])).groupBy("_bins").agg(*(F.sum(v).alias(v) for v in votes))
        total = sum((F.col(v) for v in votes[1:]), F.col(votes[0]))
        chances = F.array(*(F.col(v) / total for v in votes))
        chosen = F.array_position(F.array(*votes), F.greatest(*votes) if classes > 1 else F.col(votes[0])) - 1
        return marked.join(counted.hint("merge"), "_bins").withColumns(
            {"probability": array_to_vector(chances), "prediction": chosen.cast("double")}).drop("_bins", *votes)
