"""Gradient-boosted trees on many rows and for many classes.

Each class needs its own boosted trees, and each level of a tree one pass over the rows. MLlib makes these passes class by
class. Here one pass serves the trees of all classes: every partition sums up its rows by node and bin, and one task per
class finds the best splits. The rows' scores stay on the executors; only the small trees are known to the driver. Where
the rows are so few that starting the passes would take longer than the work, each class has one task for all its trees.

As in MLlib, trees minimise the variance of the logistic loss's gradients over at most 32 bins per feature, the first tree
counts in full, and every iteration draws its rows anew, without replacement.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillage.operators.binning import BINS, bin_edges, binned, matrix
from tillage.runtime import scratch_root

#: Gradients are added as whole numbers of this fraction, so that their sum doesn't depend on the order.
UNIT = 2.0**-24
#: The rows' scores are checkpointed whenever this many trees were added.
CHECKPOINT_TREES = 10
#: What a row adds to a sum that holds a count above a sum of gradients. Both are exact for this many rows.
ONE, CALL_ROWS = 2.0**40, 8_000
#: A task that has all rows of a class works on slices of them that fit the processor's cache.
SLICE_ROWS = 25_000
#: With at most this many rows, the trees of each class are grown by one task.
TASK_ROWS = 1_000_000


def descend(bins: np.ndarray, feature: np.ndarray, left_bits: np.ndarray, levels: int) -> np.ndarray:
    """The place in its level of the node that each column of ``bins`` (features x rows) reaches after ``levels`` splits.

    Nodes are numbered level by level from 0, and every node above the last level has two children.
    """
    at, rows = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    cells, first = bins.ravel(), feature * len(rows)
    for _ in range(levels):
        at = 2 * at + 2 - (left_bits.take(at) >> cells.take(first.take(at) + rows) & 1)
    return at - (2**levels - 1)


def best_splits(counts: np.ndarray, sums: np.ndarray, categorical: set[int]):
    """Per node the feature and left bins (as the bits of a number) that leave least variance, and its children's means.

    ``counts`` and ``sums`` are by feature, node and bin. Categories are first put in the order of their mean. All rows of
    a node that no split improves go left.
    """
    order = np.broadcast_to(np.arange(BINS), counts.shape).copy()
    for f in categorical:
        means = np.where(counts[f] > 0, sums[f] / np.maximum(counts[f], 1), np.inf)
        order[f] = np.argsort(means, axis=1, kind="stable")
    n, s = (np.take_along_axis(part, order, 2).cumsum(2) for part in (counts, sums))
    n_right, s_right = n[..., -1:] - n, s[..., -1:] - s
    fall = s**2 / np.maximum(n, 1) + s_right**2 / np.maximum(n_right, 1) - s[..., -1:]**2 / np.maximum(n[..., -1:], 1)
    fall = np.where(n_right == 0, 1e-9 * n, np.where(n == 0, -1.0, fall))
    nodes = np.arange(counts.shape[1])
    feature, cut = np.divmod(fall.transpose(1, 0, 2).reshape(len(nodes), -1).argmax(1), BINS)
    chosen = feature, nodes, cut
    left_bits = np.where(n_right[chosen] == 0, 2**BINS - 1, np.cumsum(np.int64(1) << order, 2)[chosen])
    means = [part[chosen] / np.maximum(size[chosen], 1) for part, size in ((s, n), (s_right, n_right))]
    return feature, left_bits, np.column_stack(means).ravel()


def gradients(own: np.ndarray, score: np.ndarray) -> np.ndarray:
    """How fast the logistic loss falls with each row's ``score``; ``own`` tells the rows of the class from the rest."""
    sign = np.where(own, 1.0, -1.0)
    return 4 * sign / (1 + np.exp(2 * sign * score))


def drawn(block: tuple, number: int, draw: tuple) -> np.ndarray:
    """Whether tree ``number`` draws each row of ``block``."""
    seed, subsample = draw
    return np.random.default_rng([seed, number, *block[0]]).random(len(block[2])) < subsample


def added(bins: np.ndarray, node: np.ndarray, steps: np.ndarray, nodes: int) -> np.ndarray:
    """Number of rows and sum of their ``steps``, by feature and by node and bin."""
    found = np.zeros((2, len(bins), nodes * BINS))
    for start in range(0, len(node), CALL_ROWS):
        part = slice(start, start + CALL_ROWS)
        place, both = node[part] * BINS, steps[part] + ONE
        packed = np.stack([np.bincount(place + column, both, nodes * BINS) for column in bins[:, part]])
        counts = np.rint(packed / ONE)
        found += counts, packed - counts * ONE
    return found


def add_up(block: tuple, number: int, level: int, trees: list, classes: list[int], draw: tuple) -> np.ndarray:
    """Drawn rows of ``block`` and their gradients, counted by class, feature, node of ``level`` and bin."""
    rows = np.flatnonzero(drawn(block, number, draw))
    bins, label, scores = block[1][:, rows], block[2][rows], block[3][:, rows]
    return np.stack([added(bins, descend(bins, feature, left_bits, level),
                           np.rint(gradients(label == classes[c], scores[c]) / UNIT), 1 << level)
                     for c, (feature, left_bits, _) in enumerate(trees)])


def halved(bins: np.ndarray, place: np.ndarray, taken: np.ndarray, steps: np.ndarray, total: np.ndarray,
           feature: np.ndarray, left_bits: np.ndarray, last: bool) -> np.ndarray | None:
    """Move each row's ``place`` to a child of its node and return the children's sums, unless they are the ``last``.

    Only the ``taken`` rows of each node's smaller child are added up. The other child has the rest of the node's ``total``.
    """
    cells = total.reshape(2, len(bins), -1, BINS)
    goes_right = 1 - (left_bits[:, None] >> np.arange(BINS) & 1)
    size = cells[0, feature, np.arange(len(feature))]
    smaller = 2 * (size * goes_right).sum(1) <= size.sum(1)
    part = np.zeros_like(total)
    for start in range(0, len(place), SLICE_ROWS):
        piece = slice(start, start + SLICE_ROWS)
        own, at = np.ascontiguousarray(bins[:, piece]), place[piece]
        right = own.ravel().take((feature * own.shape[1]).take(at) + np.arange(len(at)))
        right = goes_right.ravel().take(at * BINS + right)
        if not last:
            chosen = np.flatnonzero(taken[piece] & (right == smaller.take(at)))
            part += added(own.take(chosen, 1), at[chosen], steps[piece][chosen], len(feature))
        at += at + right
    if last:
        return None
    part, side = part.reshape(cells.shape), smaller[:, None]
    return np.stack([np.where(side, cells - part, part), np.where(side, part, cells - part)], axis=3).reshape(2, len(bins), -1)


def choose(total: np.ndarray, categorical: set[int]):
    """The best splits of one class's nodes, from the sums of all blocks."""
    counts, sums = total.reshape(2, total.shape[1], -1, BINS)
    return best_splits(counts, sums * UNIT, categorical)


def grow(split: Callable, classes: int, depth: int, weight: float) -> list[tuple]:
    """The next tree of every class: features, left bins and the weighted means of its last level.

    ``split`` finds the splits of a level by class, from its number and the trees so far.
    """
    trees = [(np.empty(0, np.int64), np.empty(0, np.int64), None)] * classes
    for level in range(depth):
        found = split(level, trees)
        trees = [(np.append(feature, found[c][0]), np.append(left_bits, found[c][1]), found[c][2])
                 for c, (feature, left_bits, _) in enumerate(trees)]
    return [(feature, left_bits, weight * means) for feature, left_bits, means in trees]


def rescored(block: tuple, trees: list, depth: int) -> tuple:
    """``block`` with the outputs of new ``trees`` added to its scores."""
    place, bins, label, scores = block
    return place, bins, label, scores + [means[descend(bins, *splits, depth)] for *splits, means in trees]


class OneVsRestTrees(Estimator):
    """One binary model of boosted trees for each class against the rest."""

    def __init__(self, label: str, iters: int, depth: int, step: float, subsample: float, seed: int,
                 features: str = "features", task_rows: int = TASK_ROWS):
        super().__init__()
        self.label, self.iters, self.depth, self.step, self.subsample = label, iters, depth, step, subsample
        self.seed, self.features, self.task_rows = seed, features, task_rows

    def getFeaturesCol(self) -> str:
        return self.features

    def getLabelCol(self) -> str:
        return self.label

    def _fit(self, df: DataFrame) -> OneVsRestTreesModel:
        scratch_root(df.sparkSession)
        values = vector_to_array(self.features)
        count, last = df.agg(F.count("*"), F.max(self.label).cast("int")).first()
        edges = bin_edges(df, self.features, values, count)
        width, classes = len(edges), list(range(last + 1))

        def pack(batches):
            for number, batch in enumerate(batches):
                bins = matrix(batch.column("bins").to_pylist(), width)
                label = batch.column("label").to_numpy().astype(np.uint8)
                yield pa.RecordBatch.from_pylist([{"place": [TaskContext.get().partitionId(), number],
                                                   "bins": bins.T.tobytes(), "label": label.tobytes()}])

        def unpack(row):
            label = np.frombuffer(row.label, np.uint8)
            return tuple(row.place), np.frombuffer(row.bins, np.uint8).reshape(width, -1), label

        rows = df.select(binned(edges)(values).alias("bins"), F.col(self.label).alias("label"))
        blocks = rows.mapInArrow(pack, "place array<long>, bins binary, label binary").rdd.map(unpack)
        # The first gradients are twice the labels, and the first tree is to tell the labels themselves.
        weights = [0.5] + [self.step] * (self.iters - 1)
        plan = classes, self.depth, weights, (self.seed, self.subsample), {f for f, e in enumerate(edges) if e is None}
        trees = (self._boost_apart if count <= self.task_rows else self._boost_together)(blocks, *plan)
        return OneVsRestTreesModel(self.features, edges, trees, self.depth)

    @staticmethod
    def _boost_apart(blocks: RDD, classes: list[int], depth: int, weights: list[float], draw: tuple, categorical: set[int]) -> list:
        """The trees of few rows: one task per class."""
        def boost(c, blocks):
            blocks, trees = list(blocks), []
            bins, own = np.concatenate([b[1] for b in blocks], axis=1), np.concatenate([b[2] for b in blocks]) == c
            score = np.zeros(len(own))
            for number, weight in enumerate(weights):
                taken = np.concatenate([drawn(b, number, draw) for b in blocks])
                steps, place = np.rint(gradients(own, score) / UNIT), np.zeros(len(own), np.int64)
                total = added(bins[:, taken], place[taken], steps[taken], 1)

                def split(level, _, taken=taken, steps=steps, place=place):
                    nonlocal total
                    found = choose(total, categorical)
                    total = halved(bins, place, taken, steps, total, *found[:2], last=level == depth - 1)
                    return [found]

                trees += grow(split, 1, depth, weight)
                score += trees[-1][2][place]
            return c, trees

        copies = blocks.flatMap(lambda block: [(c, block) for c in classes]).groupByKey(len(classes))
        found = dict(copies.map(lambda group: boost(*group)).collect())
        return list(zip(*(found[c] for c in classes)))

    @staticmethod
    def _boost_together(blocks: RDD, classes: list[int], depth: int, weights: list[float], draw: tuple, categorical: set[int]) -> list:
        """The trees of many rows: all tasks add up their rows for each level of the trees of all classes."""
        held = blocks.map(lambda block: (*block, np.zeros((len(classes), len(block[2]))))).persist(StorageLevel.MEMORY_AND_DISK)
        old, trees = None, []
        for number, weight in enumerate(weights):
            def split(level, grown, number=number, held=held):
                def add(part):
                    total = 0
                    for block in part:
                        total = total + add_up(block, number, level, grown, classes, draw)
                    return enumerate(total) if np.ndim(total) else ()
                sums = held.mapPartitions(add).reduceByKey(np.add, len(classes))
                return dict(sums.mapValues(lambda total: choose(total, categorical)).collect())

            trees.append(grow(split, len(classes), depth, weight))
            if old:
                old.unpersist()
            old, held = held, held.map(lambda b, new=trees[-1]: rescored(b, new, depth)).persist(StorageLevel.MEMORY_AND_DISK)
            if len(trees) % CHECKPOINT_TREES == 0:
                held.checkpoint()
        old.unpersist()
        held.unpersist()
        return trees


class OneVsRestTreesModel(Model):
    """Fitted :class:`OneVsRestTrees`; adds ``rawPrediction`` (a vector with each class's score) and ``prediction``.

    A score is the weighted sum of the outputs of the class's trees. The highest wins.
    """

    def __init__(self, features: str, edges: list, trees: list, depth: int):
        super().__init__()
        self.features, self.edges, self.trees, self.depth = features, edges, trees, depth

    def _transform(self, df: DataFrame) -> DataFrame:
        width, trees, depth = len(self.edges), self.trees, self.depth

        @F.arrow_udf("array<double>")
        def scores(packed: pa.Array) -> pa.Array:
            bins = np.ascontiguousarray(matrix(packed.to_pylist(), width).T)
            total = sum(np.stack([means[descend(bins, *splits, depth)] for *splits, means in grown], axis=1) for grown in trees)
            ends = np.arange(len(total) + 1, dtype=np.int32) * total.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(total.ravel()))

        scored = df.withColumn("_scores", scores(binned(self.edges)(vector_to_array(self.features))))
        best = F.array_position("_scores", F.array_max("_scores")) - 1
        return scored.withColumns({"rawPrediction": array_to_vector("_scores"), "prediction": best.cast("double")}).drop("_scores")
