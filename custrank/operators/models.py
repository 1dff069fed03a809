"""Value and propensity models with Spark ML gradient-boosted trees.

Training, prediction and permutation importance all run as Spark jobs; only
fitted model state reaches the driver. Spark's GBT has no L2 leaf penalty, so
``l2_regularization`` is recorded in the model metadata but not applied;
depth and minimum rows per leaf bound tree complexity instead.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, RankingConfig
from custrank.operators.boosting import fit_boosted_trees
from custrank.operators.rank import ordered_positions
from custrank.sources.tables import path_exists

VECTOR = "_features_vector"
# Training rows of a partition: fewer are not worth a task in every round, more would not fit in memory well.
LEAST_PARTITION_ROWS = 10_000
MOST_PARTITION_ROWS = 2_000_000


def _with_vector(matrix: DataFrame) -> DataFrame:
    return matrix.withColumn(VECTOR, array_to_vector(F.col("features")))


def boosted_trees(estimator: type[Estimator], config: RankingConfig) -> Estimator:
    """A boosted-tree regressor or classifier with the settings of ``config``.

    A row's node is found anew at each level: in shallow trees that costs less than a cached table of nodes.
    """
    return estimator(
        maxIter=config.boosting_rounds,
        stepSize=config.learning_rate,
        maxDepth=config.max_depth,
        minInstancesPerNode=config.min_rows_per_leaf,
        seed=config.seed,
        cacheNodeIds=False,
        checkpointInterval=10,
    )


def training_partitions(rows: int, cores: int) -> int:
    """Equal partitions for training: one for each core, since a boosting round waits for its slowest task."""
    return max(1, min(cores, rows // LEAST_PARTITION_ROWS), math.ceil(rows / MOST_PARTITION_ROWS))


def _fit(estimator: Estimator, train: DataFrame, target: Column) -> Model:
    return _fit_together([(estimator, target)], train)[0]


def _fit_together(wanted: list[tuple[Estimator, Column]], train: DataFrame) -> list[Model]:
    """A model for each estimator and target. Boosted trees share their passes over the rows."""
    rows = train.count()
    partitions = training_partitions(rows, train.sparkSession.sparkContext.defaultParallelism)
    if rows and all(isinstance(estimator, GBTRegressor | GBTClassifier) for estimator, _ in wanted):
        signs = [target * 2 - 1 if isinstance(estimator, GBTClassifier) else target for estimator, target in wanted]
        settings = [estimator.copy({estimator.featuresCol: VECTOR, estimator.labelCol: "_y"}) for estimator, _ in wanted]
        return fit_boosted_trees(settings, train.select("features", F.array(*signs).alias("targets")), rows, partitions)
    targets = [target.alias(f"_y{k}") for k, (_, target) in enumerate(wanted)]
    data = _with_vector(train).select(VECTOR, *targets).repartition(partitions).persist()
    try:
        return [e.fit(data, {e.featuresCol: VECTOR, e.labelCol: f"_y{k}"}) for k, (e, _) in enumerate(wanted)]
    finally:
        data.unpersist()


def value_target(label: str) -> Column:
    return F.log1p(F.greatest(F.col(label).cast("double"), F.lit(0.0)))


def fit_value_model(
    train: DataFrame, label: str, config: RankingConfig = DEFAULT_CONFIG, estimator: Estimator | None = None
) -> Model:
    """A regression of log(1 + max(label, 0)), by boosted trees unless another ``estimator`` is given."""
    return _fit(estimator or boosted_trees(GBTRegressor, config), train, value_target(label))


def value_output(model: Model, matrix: DataFrame, out: str = "model_output") -> DataFrame:
    """Adds what the value model itself predicts, log(1 + value)."""
    return model.transform(_with_vector(matrix)).withColumnRenamed("prediction", out).drop(VECTOR)


def value_of(output: Column) -> Column:
    """The value that a model output stands for, 0 or more."""
    return F.greatest(F.expm1(output), F.lit(0.0))


def predict_value(model: Model, matrix: DataFrame, out: str = "predicted_cltv") -> DataFrame:
    return value_output(model, matrix, "_output").withColumn(out, value_of(F.col("_output"))).drop("_output")


@dataclass(frozen=True)
class PropensityModel:
    """A fitted classifier, or the training base rate when training rows hold one class only."""

    classifier: Model | None
    base_rate: float | None

    def predict(self, matrix: DataFrame, out: str = "predicted_propensity") -> DataFrame:
        if self.classifier is None:
            return matrix.withColumn(out, F.lit(float(self.base_rate)))
        scored = self.classifier.transform(_with_vector(matrix))
        probability = vector_to_array(F.col("probability")).getItem(1)
        return scored.withColumn(out, probability).drop(VECTOR, "prediction", "probability", "rawPrediction")


def single_class_rate(train: DataFrame, label: str) -> float | None:
    """The base rate of rows that hold one class only; None where there is something to learn."""
    stats = train.agg(
        F.avg(F.col(label).cast("double")).alias("rate"), F.countDistinct(F.col(label)).alias("classes")
    ).first()
    return float(stats["rate"] or 0.0) if stats["classes"] is None or stats["classes"] < 2 else None


def fit_propensity_model(
    train: DataFrame, label: str, config: RankingConfig = DEFAULT_CONFIG, estimator: Estimator | None = None
) -> PropensityModel:
    """A classifier by boosted trees, unless another ``estimator`` is given."""
    rate = single_class_rate(train, label)
    if rate is not None:
        return PropensityModel(None, rate)
    classifier = estimator or boosted_trees(GBTClassifier, config)
    return PropensityModel(_fit(classifier, train, F.col(label).cast("double")), None)


def fit_both_models(
    train: DataFrame, value_label: str, conversion_label: str, config: RankingConfig = DEFAULT_CONFIG
) -> tuple[Model, PropensityModel]:
    """The models of ``fit_value_model`` and ``fit_propensity_model`` by boosted trees, from the same passes over the rows."""
    rate = single_class_rate(train, conversion_label)
    if rate is not None:
        return fit_value_model(train, value_label, config), PropensityModel(None, rate)
    value = boosted_trees(GBTRegressor, config), value_target(value_label)
    conversion = boosted_trees(GBTClassifier, config), F.col(conversion_label).cast("double")
    regressor, classifier = _fit_together([value, conversion], train)
    return regressor, PropensityModel(classifier, None)


@dataclass(frozen=True)
class ModelPaths:
    root: str

    @property
    def value(self) -> str:
        return f"{self.root}/value_model"

    @property
    def propensity(self) -> str:
        return f"{self.root}/propensity_model"

    @property
    def propensity_rate(self) -> str:
        return f"{self.root}/propensity_base_rate"

    @property
    def spec(self) -> str:
        return f"{self.root}/spec"

    @property
    def correction(self) -> str:
        return f"{self.root}/propensity_correction"

    @property
    def done(self) -> str:
        return f"{self.root}/run_metadata"


def save_models(spark: SparkSession, paths: ModelPaths, value: GBTRegressionModel, propensity: PropensityModel,
                metadata: dict) -> None:
    value.write().overwrite().save(paths.value)
    if propensity.classifier is not None:
        propensity.classifier.write().overwrite().save(paths.propensity)
    else:
        spark.createDataFrame([(propensity.base_rate,)], "base_rate double").write.mode("overwrite").parquet(
            paths.propensity_rate
        )
    spark.createDataFrame([(json.dumps(metadata, sort_keys=True),)], "metadata string").coalesce(1).write.mode(
        "overwrite"
    ).text(paths.done)


def load_models(spark: SparkSession, paths: ModelPaths) -> tuple[GBTRegressionModel, PropensityModel]:
    value = GBTRegressionModel.load(paths.value)
    if path_exists(spark, paths.propensity):
        return value, PropensityModel(GBTClassificationModel.load(paths.propensity), None)
    rate = spark.read.parquet(paths.propensity_rate).first()["base_rate"]
    return value, PropensityModel(None, float(rate))


def models_saved(spark: SparkSession, paths: ModelPaths) -> bool:
    return path_exists(spark, f"{paths.done}/_SUCCESS")


@dataclass(frozen=True)
class Node:
    """A node of a regression tree with a weighted ``value``; ``split`` numbers the inner nodes and is -1 for a leaf."""

    value: float
    split: int = -1
    left: Node | None = None
    right: Node | None = None

    def output(self, goes_left: list[np.ndarray]) -> np.ndarray | float:
        """The values of the leaves that rows reach, from whether they go left at each split."""
        if self.left is None or self.right is None:
            return self.value
        return np.where(goes_left[self.split], self.left.output(goes_left), self.right.output(goes_left))


@dataclass(frozen=True)
class Tree:
    """``splits`` has the feature and the threshold of each inner node."""

    root: Node
    splits: list[tuple[int, float]]


def trees_of(model: GBTRegressionModel) -> list[Tree]:
    """The weighted trees of a fitted model, whose splits are all on numbers."""

    def read(node: JavaObject, weight: float, splits: list[tuple[int, float]]) -> Node:
        value = node.prediction() * weight
        if node.getClass().getSimpleName() != "InternalNode":
            return Node(value)
        own = len(splits)
        splits.append((node.split().featureIndex(), node.split().threshold()))
        return Node(value, own, read(node.leftChild(), weight, splits), read(node.rightChild(), weight, splits))

    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        splits: list[tuple[int, float]] = []
        trees.append(Tree(read(tree._call_java("rootNode"), weight, splits), splits))
    return trees


def permuted_errors(trees: list[Tree], used: list[int], features: np.ndarray, donors: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """Absolute errors of the value of each row: as it is, then with each ``used`` feature taken from its donor.

    ``features`` and ``donors`` have a row for each feature. A feature changes only the trees that split on it, so
    only those are asked again.
    """
    place = {feature: k for k, feature in enumerate(used, start=1)}
    plain, changes = np.zeros(len(actual)), np.zeros((len(used) + 1, len(actual)))
    for tree in trees:
        own = [features[f] <= threshold for f, threshold in tree.splits]
        output = tree.root.output(own)
        plain += output
        for feature in {f for f, _ in tree.splits}:
            swapped = [donors[f] <= threshold if f == feature else met for (f, threshold), met in zip(tree.splits, own)]
            changes[place[feature]] += tree.root.output(swapped) - output
    return np.abs(actual - np.maximum(np.expm1(plain + changes), 0.0)).T


def permutation_importance(
    model: GBTRegressionModel,
    matrix: DataFrame,
    actual: str,
    *,
    repeats: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Mean and population std over ``repeats`` of (MAE with one feature permuted) - (MAE unpermuted).

    Each repeat's permutation pairs row i (in id order) with the row at
    position i in a seeded hash order, realised as one equi-join on the
    position for all repeats together. Every pair is scored once for each
    feature that the trees split on; the others cannot matter and get zeros.
    """
    spark = matrix.sparkSession
    base = matrix.select("customer_id", "features", "feature_names", F.col(actual).cast("double").alias("_a"))
    indexed = ordered_positions(base, [F.col("customer_id").asc()], out="_i")
    names = indexed.select("feature_names").first()
    if names is None:
        return spark.createDataFrame([], "feature string, importance_mean double, importance_std double")
    feature_names = list(names["feature_names"])
    trees = trees_of(model)
    used = sorted({feature for tree in trees for feature, _ in tree.splits})
    repeats_df = spark.range(repeats).select(F.col("id").cast("int").alias("_k"))
    shuffled = indexed.select("customer_id", F.col("features").alias("_donor")).crossJoin(F.broadcast(repeats_df))
    shuffled = shuffled.withColumn("_h", F.xxhash64(F.col("customer_id"), F.lit(seed), F.col("_k")))
    shuffled = ordered_positions(
        shuffled, [F.col("_k").asc(), F.col("_h").asc(), F.col("customer_id").asc()], out="_p"
    )
    n_rows = indexed.count()
    donors = shuffled.select("_k", (F.col("_p") - F.col("_k") * F.lit(n_rows)).alias("_i"), "_donor")
    paired = indexed.select("_i", "_a", "features").join(donors, "_i").select("_k", "_a", "features", "_donor")
    shared = spark.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = lambda name: np.array(batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1).T, order="C")
                actual_value = batch.column("_a").to_numpy(zero_copy_only=False)
                errors = permuted_errors(shared.value, used, table("features"), table("_donor"), actual_value)
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * errors.shape[1]
                lists = pa.ListArray.from_arrays(ends, errors.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("_k"), lists], ["_k", "_errors"])

    scored = paired.mapInArrow(score, "_k int, _errors array<double>")
    means = [F.avg(F.col("_errors")[k]).alias(f"_{k}") for k in range(len(used) + 1)]
    deltas = [F.struct(F.lit(f).alias("_f"), (F.col(f"_{k}") - F.col("_0")).alias("_d")) for k, f in enumerate(used, start=1)]
    grid = F.array(*deltas).cast("array<struct<_f:int,_d:double>>")
    per_repeat = scored.groupBy("_k").agg(*means).select(F.inline(grid))
    names_df = spark.createDataFrame(list(enumerate(feature_names)), "_f int, feature string")
    summary = per_repeat.groupBy("_f").agg(
        F.avg("_d").alias("importance_mean"), F.stddev_pop("_d").alias("importance_std")
    )
    return (
        names_df.join(summary, "_f", "left")
        .na.fill(0.0, ["importance_mean", "importance_std"])
        .select("feature", "importance_mean", "importance_std", "_f")
        .orderBy(F.col("importance_mean").desc(), F.col("_f").asc())
        .drop("_f")
    )
