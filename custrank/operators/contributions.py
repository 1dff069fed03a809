"""Exact contributions of features to the output of boosted trees.

A contribution is the feature's Shapley value: its average effect on the output over all
orders in which features become known. While a feature is unknown, a split on it passes both
branches, weighted by the train rows in them. The output is a sum over leaves, and a leaf
depends on the few features on its path alone. So its part of every contribution follows from
which of their conditions a row meets, and is looked up in a table made once for each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Leaf:
    """``low < x <= high`` for each feature on the path; ``effects`` has a row for each set of conditions met."""

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    effects: np.ndarray


def effects_of(shares: np.ndarray, value: float) -> np.ndarray:
    """Contributions of a leaf's features for every set of met conditions (its binary digits name them).

    ``shares``: the part of the train rows that stays on the path where the feature is unknown.
    """
    count = len(shares)
    met = (np.arange(1 << count)[:, None] >> np.arange(count) & 1).astype(float)
    effects = np.zeros_like(met)
    for own in range(count):
        # The coefficient of x^k is the chance of the leaf, summed over the sets of k other known features.
        chances = np.zeros((len(met), count))
        chances[:, 0] = 1.0
        for other in set(range(count)) - {own}:
            known = np.roll(chances, 1, axis=1) * met[:, [other]]
            chances = chances * shares[other] + known
        orders = np.array([factorial(k) * factorial(count - k - 1) / factorial(count) for k in range(count)])
        effects[:, own] = value * (met[:, own] - shares[own]) * (chances @ orders)
    return effects


def read_leaves(spark: SparkSession, model_path: str) -> tuple[list[Leaf], float]:
    """The leaves of the boosted-tree regression saved at ``model_path``, and its output when no feature is known."""
    weights = {row[0]: row[2] for row in spark.read.parquet(f"{model_path}/treesMetadata").collect()}
    # A model has a bounded number of nodes: rounds times leaves.
    nodes = {(row["treeID"], row["id"]): row for row in spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*").collect()}
    leaves, base = [], 0.0

    def walk(tree: int, number: int, path: dict[int, tuple[float, float, float]]) -> None:
        nonlocal base
        node = nodes[tree, number]
        if node["leftChild"] < 0:
            value = node["prediction"] * weights[tree]
            low, high, shares = np.array(list(path.values()), float).reshape(-1, 3).T
            base += value * shares.prod()
            if path:
                leaves.append(Leaf(np.array(list(path)), low, high, effects_of(shares, value)))
            return
        feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((node["leftChild"], (low, min(high, threshold))), (node["rightChild"], (max(low, threshold), high))):
            part = nodes[tree, child]["rawCount"] / node["rawCount"]
            walk(tree, child, {**path, feature: (*bounds, share * part)})

    for tree in sorted(weights):
        walk(tree, 0, {})
    return leaves, base


def contributions_of(features: np.ndarray, leaves: list[Leaf]) -> np.ndarray:
    """The contribution of each feature (column) for each row."""
    total, columns = np.zeros_like(features), np.ascontiguousarray(features.T)
    for leaf in leaves:
        own = columns[leaf.features]
        met = (own > leaf.low[:, None]) & (own <= leaf.high[:, None])
        total[:, leaf.features] += leaf.effects[(1 << np.arange(len(met))) @ met]
    return total


def value_contributions(scored: DataFrame, model_path: str) -> DataFrame:
    """Adds ``base_value`` and ``contributions`` to scored rows of the model matrix, and ``top_drivers``: the names of
    up to three features with the largest contributions of either sign.

    ``scored`` has ``customer_id``, ``features``, ``feature_names`` and ``model_output``.
    """
    leaves, base = read_leaves(scored.sparkSession, model_path)
    shared = scored.sparkSession.sparkContext.broadcast(leaves)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            table = features.flatten().to_numpy().reshape(batch.num_rows, -1)
            found = contributions_of(table, shared.value) if batch.num_rows else table
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * table.shape[1], found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "contributions"])

    columns = scored.select("customer_id", "model_output", "feature_names", "features")
    schema = columns.withColumn("contributions", F.col("features")).schema
    explained = columns.mapInArrow(explain, schema).withColumn("base_value", F.lit(base))
    named = F.transform(
        F.arrays_zip("contributions", "feature_names"),
        lambda x, i: F.struct((-F.abs(x["contributions"])).alias("size"), i.alias("place"), x["feature_names"].alias("name"))
    )
    largest = F.slice(F.array_sort(F.filter(named, lambda x: x["size"] < 0)), 1, 3)
    return explained.withColumn("top_drivers", F.array_join(F.transform(largest, lambda x: x["name"]), "; ")).drop("features")
