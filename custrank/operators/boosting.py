"""Gradient-boosted trees for many rows and many boosting rounds.

Features are binned once. Partitions keep blocks of one byte for each feature and row, and
each level of a tree takes one short job, in which every block sums its residuals by node,
feature and bin. Only these sums, whose size does not depend on the rows, reach the driver,
which picks the splits. Several models of the same rows grow side by side, so that each of these
jobs serves all of them. Rows that fit in one block need no such exchange, so one task grows all
trees of a model. Losses, split candidates and stopping rules are those of Spark ML's boosted
trees, and the results are such models.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import partial
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from custrank.session import scratch_path

# Expected rows that the split candidates are taken from; all rows, if there are fewer.
CANDIDATE_ROWS = 10_000
BLOCK_ROWS = 250_000
# Features are counted together as long as their combined bins are no more than this.
JOINT_BINS = 4096
# After so many rounds the outputs of all trees so far are stored with the rows.
STORED_ROUNDS = 10
NODE = (
    "treeID int, nodeData struct<id:int, prediction:double, impurity:double, impurityStats:array<double>, rawCount:bigint, "
    "gain:double, leftChild:int, rightChild:int, split:struct<featureIndex:int, leftCategoriesOrThreshold:array<double>, numCategories:int>>"
)

# The bins of each feature, then the targets and the outputs so far of each model.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
Level = list[tuple[int, int] | None]


@dataclass(frozen=True)
class GrownTree:
    """``levels`` has the feature and the last bin that goes left for each node, None where a node is not split: its
    rows go left. ``values`` are the weighted outputs of the places below the last level."""

    levels: list[Level]
    values: np.ndarray


def split_candidates(values: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` thresholds halfway between neighbouring values, with about equally many rows between them."""
    distinct, counts = np.unique(values, return_counts=True)
    halfway = (distinct[:-1] + distinct[1:]) / 2
    if len(halfway) <= most:
        return halfway
    stride = len(values) / (most + 1)
    chosen, target, before = [], stride, int(counts[0])
    for k, count in enumerate(counts[1:].tolist()):
        if abs(before - target) < abs(before + count - target):
            chosen.append(halfway[k])
            target += stride
        before += count
    return np.array(chosen)


def places(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """The place of each row among the nodes below ``levels``."""
    at = np.zeros(codes.shape[1], np.uint16)
    for level in levels:
        right = np.zeros(len(at), bool)
        for node, split in enumerate(level):
            if split is not None:
                right |= (codes[split[0]] > split[1]) & (at == node)
        at = at * np.uint16(2) + right
    return at


# The trees of a model so far and the levels of its next one, below which sums are wanted.
Wanted = tuple[list["GrownTree"], list[Level]]


def with_trees(block: Block, trees: dict[int, list[GrownTree]]) -> Block:
    """The block with the outputs of more ``trees`` of each model."""
    codes, targets, outputs = block
    outputs = outputs.copy()
    for model, own in trees.items():
        for tree in own:
            outputs[model] += tree.values[places(tree.levels, codes)]
    return codes, targets, outputs


def residual_sums(codes: np.ndarray, at: np.ndarray, residual: np.ndarray, nodes: int, bins: list[int]) -> np.ndarray:
    """Row counts and sums of residuals for each node, feature and bin."""
    table = np.zeros((2, nodes, len(bins), max(bins)))
    first = 0
    while first < len(bins):
        last = first + 1
        while last < len(bins) and prod(bins[first : last + 1]) <= JOINT_BINS:
            last += 1
        shape = (nodes, *bins[first:last])
        key = at.astype(np.min_scalar_type(prod(shape)))
        for feature in range(first, last):
            key *= key.dtype.type(bins[feature])
            key += codes[feature]
        for kind, weights in enumerate((None, residual)):
            joint = np.bincount(key, weights, prod(shape)).reshape(shape)
            for feature in range(first, last):
                others = tuple(axis for axis in range(1, len(shape)) if axis != feature - first + 1)
                table[kind, :, feature, : bins[feature]] = joint.sum(others)
        first = last
    return table


def best_split(counts: np.ndarray, sums: np.ndarray, least: int) -> tuple[int, int, float] | None:
    """Feature, last bin that goes left and gain of the split that lowers the variance most; of equal ones the first."""
    rows, total = counts[0].sum(), sums[0].sum()
    left, left_sum = counts.cumsum(1)[:, :-1], sums.cumsum(1)[:, :-1]
    right, right_sum = rows - left, total - left_sum
    allowed = (left >= max(least, 1)) & (right >= max(least, 1))
    if not allowed.any():
        return None
    apart = left_sum**2 / np.maximum(left, 1) + right_sum**2 / np.maximum(right, 1)
    gain = np.where(allowed, apart - total**2 / rows, 0.0) / rows
    # What rounding alone can produce is no gain.
    if gain.max() <= 1e-12 * (total / rows) ** 2:
        return None
    feature, last = np.unravel_index(np.argmax(gain >= gain.max() * (1 - 1e-9)), gain.shape)
    return int(feature), int(last), float(gain[feature, last])


@dataclass(frozen=True)
class Growth:
    """What trees are grown by: settings, the thresholds of each feature and the residuals of the loss."""

    rounds: int
    depth: int
    least_rows: int
    rate: float
    thresholds: list[np.ndarray]
    residual: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def sums(self, codes: np.ndarray, target: np.ndarray, output: np.ndarray, first: bool, levels: list[Level]) -> np.ndarray:
        residual = target if first else self.residual(target, output)
        return residual_sums(codes, places(levels, codes), residual, 1 << len(levels), [len(t) + 1 for t in self.thresholds])

    def trees(self) -> Generator[Wanted, np.ndarray, list[tuple]]:
        """The nodes of all trees; asks for the sums over all rows, level by level."""
        trees: list[GrownTree] = []
        nodes: list[tuple] = []
        for turn in range(self.rounds):
            tree, own = yield from grow_tree(trees, self, self.rate if turn else 1.0)
            trees.append(tree)
            nodes += [(turn, node) for node in own]
        return nodes


def grow_together(growths: dict[int, Growth], sums_below: Callable[[dict[int, Wanted]], dict[int, np.ndarray]]) -> list[list[tuple]]:
    """The nodes of each model's trees. ``sums_below`` is asked once for what all models want next."""
    growing = {model: growth.trees() for model, growth in growths.items()}
    nodes: dict[int, list[tuple]] = {}
    sums: dict[int, np.ndarray | None] = dict.fromkeys(growths)
    while sums:
        wanted = {}
        for model, own in sums.items():
            try:
                wanted[model] = growing[model].send(own)
            except StopIteration as end:
                nodes[model] = end.value
        sums = sums_below(wanted) if wanted else {}
    return [nodes[model] for model in growths]


def block_sums(growths: dict[int, Growth], block: Block, wanted: dict[int, tuple[bool, list[Level]]]) -> dict[int, np.ndarray]:
    codes, targets, outputs = block
    return {k: growths[k].sums(codes, targets[k], outputs[k], first, levels) for k, (first, levels) in wanted.items()}


def trees_of_block(growths: dict[int, Growth], block: Block) -> list[list[tuple]]:
    known = dict.fromkeys(growths, 0)

    def sums_below(wanted: dict[int, Wanted]) -> dict[int, np.ndarray]:
        nonlocal block
        new = {model: trees[known[model] :] for model, (trees, _) in wanted.items()}
        if any(new.values()):
            block = with_trees(block, new)
            known.update({model: len(trees) for model, (trees, _) in wanted.items()})
        return block_sums(growths, block, {model: (not trees, levels) for model, (trees, levels) in wanted.items()})

    return grow_together(growths, sums_below)


def trees_of_blocks(growths: dict[int, Growth], blocks: RDD) -> list[list[tuple]]:
    stored, known = blocks, dict.fromkeys(growths, 0)

    def sums_below(wanted: dict[int, Wanted]) -> dict[int, np.ndarray]:
        nonlocal stored
        if any(len(trees) - known[model] >= STORED_ROUNDS for model, (trees, _) in wanted.items()):
            if stored is not blocks:
                stored.unpersist()
            so_far = {model: list(trees) for model, (trees, _) in wanted.items()}
            known.update({model: len(trees) for model, trees in so_far.items()})
            stored = blocks.map(lambda block: with_trees(block, so_far)).persist(StorageLevel.MEMORY_AND_DISK)
        new = {model: trees[known[model] :] for model, (trees, _) in wanted.items()}
        asked = {model: (not trees, levels) for model, (trees, levels) in wanted.items()}
        sums = stored.map(lambda block: block_sums(growths, with_trees(block, new), asked))
        return sums.reduce(lambda one, other: {model: one[model] + other[model] for model in one})

    try:
        return grow_together(growths, sums_below)
    finally:
        stored.unpersist()


def grow_tree(trees: list[GrownTree], growth: Growth, weight: float) -> Generator[Wanted, np.ndarray, tuple[GrownTree, list[tuple]]]:
    """The tree after ``trees`` and its nodes, as Spark ML stores them."""
    levels: list[Level] = []
    # Rows, sum of residuals and split of each node; the children of node k are 2k and 2k + 1.
    nodes: dict[int, list] = {}
    ended: set[int] = set()
    means = np.zeros(1)
    for step in range(growth.depth):
        table = yield trees, list(levels)
        level, below = [], np.zeros(2 << step)
        for place in range(1 << step):
            own, (counts, sums) = (1 << step) + place, table[:, place]
            if own == 1:
                nodes[1] = [counts[0].sum(), sums[0].sum(), None]
                means[0] = nodes[1][1] / nodes[1][0]
            split = None if own in ended or own not in nodes else best_split(counts, sums, growth.least_rows)
            level.append(split and split[:2])
            if split is None:
                ended |= {2 * own, 2 * own + 1}
                below[2 * place] = means[place]
                continue
            feature, last, _ = nodes[own][2] = split
            left = [counts[feature, : last + 1].sum(), sums[feature, : last + 1].sum(), None]
            nodes[2 * own], nodes[2 * own + 1] = left, [nodes[own][0] - left[0], nodes[own][1] - left[1], None]
            below[2 * place : 2 * place + 2] = [nodes[child][1] / nodes[child][0] for child in (2 * own, 2 * own + 1)]
        if not any(level):
            break
        levels.append(level)
        means = below
    stored = sorted(nodes)
    number = {own: k for k, own in enumerate(stored)}
    rows = []
    for own in stored:
        count, total, split = nodes[own]
        # The variance within a node is not needed to pick splits, so it is not known.
        head = (number[own], float(total / count), float("nan"), [float(count), float(total), float("nan")], int(count))
        if split is None:
            rows.append((*head, -1.0, -1, -1, (-1, [], -1)))
        else:
            feature, last, gain = split
            rows.append((*head, gain, number[2 * own], number[2 * own + 1], (feature, [float(growth.thresholds[feature][last])], -1)))
    return GrownTree(levels, means * weight), rows


def binned_blocks(rows: DataFrame, thresholds: list[np.ndarray]) -> RDD:
    """Blocks of the bins of all features, the targets and the outputs so far, which are 0."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, targets, held = [], [], 0

        def block() -> pa.RecordBatch:
            whole = [np.concatenate(codes, axis=1).tobytes(), np.concatenate(targets, axis=1).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([part], pa.binary()) for part in whole], ["codes", "targets"])

        for batch in batches:
            if batch.num_rows:
                table = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                codes.append(np.array([np.searchsorted(t, x) for t, x in zip(thresholds, table.T)], np.uint8))
                targets.append(batch.column("targets").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T)
                held += batch.num_rows
            if held > BLOCK_ROWS:
                yield block()
                codes, targets, held = [], [], 0
        if held:
            yield block()

    def arrays(row) -> Block:
        codes = np.frombuffer(row["codes"], np.uint8).reshape(len(thresholds), -1)
        targets = np.frombuffer(row["targets"]).reshape(-1, codes.shape[1])
        return codes, targets, np.zeros(targets.shape)

    return rows.mapInArrow(blocks, "codes binary, targets binary").rdd.map(arrays)


def squared_residual(target: np.ndarray, output: np.ndarray) -> np.ndarray:
    return 2 * (target - output)


def logistic_residual(target: np.ndarray, output: np.ndarray) -> np.ndarray:
    """For targets of -1 and 1."""
    return 4 * target / (1 + np.exp(np.minimum(2 * target * output, 700)))


def fit_boosted_trees(
    estimators: list[GBTRegressor | GBTClassifier], rows: DataFrame, count: int, partitions: int
) -> list[GBTRegressionModel | GBTClassificationModel]:
    """The models that ``estimators`` describe, of ``count`` rows with ``features`` and ``targets``, one for each model.

    The targets of a classifier are -1 and 1. Split candidates are those of the first estimator's seed and bins.
    """
    fraction = CANDIDATE_ROWS / count
    some = rows.select("features") if fraction >= 1 else rows.select("features").sample(fraction, estimators[0].getSeed())
    sample = np.array([row[0] for row in some.collect()], float)
    most = min(estimators[0].getMaxBins(), count) - 1
    thresholds = [split_candidates(column, most) for column in sample.T]
    growths = {
        model: Growth(
            estimator.getMaxIter(),
            estimator.getMaxDepth(),
            estimator.getMinInstancesPerNode(),
            estimator.getStepSize(),
            thresholds,
            logistic_residual if isinstance(estimator, GBTClassifier) else squared_residual,
        )
        for model, estimator in enumerate(estimators)
    }
    spark = rows.sparkSession
    if count <= BLOCK_ROWS:
        block = binned_blocks(rows.repartition(1), thresholds)
        # A task for each model.
        alone = [block.flatMap(partial(trees_of_block, {model: growth})) for model, growth in growths.items()]
        nodes = spark.sparkContext.union(alone).collect()
    else:
        blocks = binned_blocks(rows.repartition(partitions), thresholds).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            nodes = trees_of_blocks(growths, blocks)
        finally:
            blocks.unpersist()
    return [spark_model(spark, estimator, own, len(thresholds)) for estimator, own in zip(estimators, nodes)]


def spark_model(
    spark: SparkSession, estimator: GBTRegressor | GBTClassifier, nodes: list[tuple], features: int
) -> GBTRegressionModel | GBTClassificationModel:
    """The trees as a model of Spark ML, by way of its file format."""
    path = scratch_path(spark, "boosted_trees")
    estimator.save(f"{path}/settings")
    settings = json.loads(spark.read.text(f"{path}/settings/metadata").first()[0])
    settings["timestamp"] = int(time.time() * 1000)
    model = GBTClassificationModel if isinstance(estimator, GBTClassifier) else GBTRegressionModel
    package = "org.apache.spark.ml"
    kind = f"{package}.{'classification' if model is GBTClassificationModel else 'regression'}.{model.__name__}"
    rounds = estimator.getMaxIter()
    whole = settings | {"class": kind, "numFeatures": features, "numTrees": rounds}
    single = {key: settings[key] for key in ("timestamp", "sparkVersion")} | {
        "class": f"{package}.regression.DecisionTreeRegressionModel", "paramMap": {}, "defaultParamMap": {"impurity": "variance"}
    }
    weights = [
        (k, json.dumps(single | {"uid": f"{settings['uid']}_{k}"}), estimator.getStepSize() if k else 1.0) for k in range(rounds)
    ]
    spark.createDataFrame([(json.dumps(whole),)], "value string").coalesce(1).write.text(f"{path}/model/metadata")
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/model/treesMetadata")
    spark.createDataFrame(nodes, NODE).coalesce(1).write.parquet(f"{path}/model/data")
    return model.load(f"{path}/model")
