"""Correction of predicted probabilities, so that predicted and observed rates agree.

Every train row is predicted by a model that has not seen it; an isotonic regression of the
outcomes on these predictions is the correction. It depends on the prediction alone and never
falls as that rises.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.config import RankingConfig
from custrank.operators.models import fit_propensity_model
from custrank.session import materialize

FOLDS = 3
BINS = 1000


def unseen_predictions(train: DataFrame, label: str, config: RankingConfig, folds: int = FOLDS) -> DataFrame:
    """``predicted_propensity`` and ``label`` of every train row; each fold is predicted by a model of the others."""
    fold = F.pmod(F.xxhash64("customer_id", F.lit(config.seed + 1)), F.lit(folds))

    def predict(own: int) -> DataFrame:
        model = fit_propensity_model(train.where(fold != own), label, config)
        return materialize(model.predict(train.where(fold == own)).select("predicted_propensity", label), "unseen")

    with ThreadPoolExecutor(folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(train.sparkSession)(predict), range(folds)))


def fit_correction(predictions: DataFrame, label: str) -> IsotonicRegressionModel:
    """The isotonic regression, on the mean prediction and outcome of ``BINS`` equal ranges of the probability."""
    bins = predictions.groupBy(F.floor(F.col("predicted_propensity") * BINS)).agg(
        F.avg("predicted_propensity").alias("predicted"), F.avg(label).alias("observed"), F.count("*").cast("double").alias("rows")
    )
    return IsotonicRegression(featuresCol="predicted", labelCol="observed", weightCol="rows").fit(bins)


def correct(scored: DataFrame, correction: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``calibrated_propensity``; without a correction it is the prediction itself."""
    if correction is None:
        return scored.withColumn("calibrated_propensity", F.col("predicted_propensity"))
    corrected = correction.setFeaturesCol("predicted_propensity").setPredictionCol("_corrected").transform(scored)
    within = F.greatest(F.least("_corrected", F.lit(1.0)), F.lit(0.0))
    return corrected.withColumn("calibrated_propensity", within).drop("_corrected")
