"""Model families for the value and conversion models, behind one way to fit and predict.

A family is an estimator for each model and the form in which it takes the features. All
families are fitted on the same rows and judged on the same held-out rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custrank.config import RankingConfig
from custrank.operators.metrics import directional_accuracy, precision_at, regression_metrics, roc_auc
from custrank.operators.models import (
    PropensityModel,
    boosted_trees,
    fit_propensity_model,
    fit_value_model,
    predict_value,
)

FOREST_TREES = 100
FOREST_DEPTH = 8
RIDGE = 0.01
# Weights of the business score, and what an undefined figure counts as.
BUSINESS_WEIGHTS = {
    "precision_at_10pct": (0.35, 0.0),
    "precision_at_20pct": (0.25, 0.0),
    "auc": (0.25, 0.5),
    "directional_accuracy": (0.10, 0.0),
}


def signed_log(features: Column) -> Column:
    """Amounts and counts on a scale on which linear models can add them up."""
    return F.transform(features, lambda x: F.signum(x) * F.log1p(F.abs(x)))


@dataclass(frozen=True)
class ModelFamily:
    name: str
    value: Callable[[RankingConfig], Estimator]
    conversion: Callable[[RankingConfig], Estimator]
    prepare: Callable[[Column], Column] = lambda features: features

    def fit(self, train: DataFrame, config: RankingConfig) -> FittedFamily:
        """Both models, from a matrix with the labels ``future_revenue_12m`` and ``converted_12m``."""
        train = train.withColumn("features", self.prepare(F.col("features")))
        return FittedFamily(
            self,
            fit_value_model(train, "future_revenue_12m", config, self.value(config)),
            fit_propensity_model(train, "converted_12m", config, self.conversion(config)),
        )


@dataclass(frozen=True)
class FittedFamily:
    family: ModelFamily
    value: Model
    conversion: PropensityModel

    def predict(self, matrix: DataFrame) -> DataFrame:
        """The matrix with ``predicted_cltv`` (0 or more) and ``predicted_propensity`` (0 to 1)."""
        prepared = matrix.withColumn("features", self.family.prepare(F.col("features")))
        return self.conversion.predict(predict_value(self.value, prepared))


def _forest(estimator: type[Estimator], config: RankingConfig) -> Estimator:
    return estimator(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, minInstancesPerNode=5, seed=config.seed)


BOOSTED_TREES = ModelFamily(
    "boosted_trees",
    lambda config: boosted_trees(GBTRegressor, config),
    lambda config: boosted_trees(GBTClassifier, config),
)
RANDOM_FOREST = ModelFamily(
    "random_forest",
    lambda config: _forest(RandomForestRegressor, config),
    lambda config: _forest(RandomForestClassifier, config),
)
LINEAR = ModelFamily(
    "linear", lambda _: LinearRegression(regParam=RIDGE), lambda _: LogisticRegression(regParam=RIDGE), signed_log
)
# In this order, ties of the business score are broken.
FAMILIES = (BOOSTED_TREES, RANDOM_FOREST, LINEAR)


def family_leaderboard(predictions: DataFrame, families: tuple[str, ...] = tuple(f.name for f in FAMILIES)) -> DataFrame:
    """One row per ``model_id``, best first by business score.

    ``predictions`` holds, for every family and held-out row, ``model_id`` and the columns of the held-out prediction
    table. Errors judge the value, the Brier score the conversion probability, and the ranking figures their product.
    """
    label, score = "actual_converted_12m", "expected_value"
    errors = regression_metrics(predictions, "actual_future_revenue_12m", "predicted_cltv", by="model_id")
    gap = F.col("predicted_propensity") - F.col(label)
    parts = [
        errors.select("model_id", "mae", "rmse"),
        predictions.groupBy("model_id").agg(F.avg(gap * gap).alias("brier")),
        roc_auc(predictions, label, score, by="model_id").select("model_id", "auc"),
        directional_accuracy(predictions, label, score, by="model_id"),
    ]
    tops = precision_at(predictions, label, score, (0.1, 0.2), by="model_id")
    for fraction, name in ((0.1, "precision_at_10pct"), (0.2, "precision_at_20pct")):
        parts.append(tops.where(F.col("fraction") == fraction).select("model_id", F.col("precision").alias(name)))
    board = parts[0]
    for part in parts[1:]:
        board = board.join(part, "model_id", "left")
    business = sum(F.lit(w) * F.coalesce(F.col(name), F.lit(missing)) for name, (w, missing) in BUSINESS_WEIGHTS.items())
    board = board.withColumn("business_score", business)
    order = F.array_position(F.lit(list(families)), F.col("model_id"))
    # One row per family, so a global window is small.
    rank = F.row_number().over(Window.orderBy(F.desc("business_score"), order))
    board = board.withColumn("rank", rank.cast("int")).withColumn("is_best", F.col("rank") == 1)
    figures = ("mae", "rmse", "brier", "auc", "directional_accuracy", "precision_at_10pct", "precision_at_20pct")
    return board.select("model_id", *figures, "business_score", "rank", "is_best").orderBy("rank")
