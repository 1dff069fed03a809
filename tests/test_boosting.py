"""Boosted trees against Spark ML's own, which need several times as long on many rows."""

import dataclasses

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG
from custrank.operators import boosting, models
from custrank.operators.models import boosted_trees, fit_both_models, fit_propensity_model, fit_value_model, predict_value


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    amount, count, flag, noise = rng.lognormal(5, 2, 3000), rng.integers(0, 12, 3000), rng.integers(0, 2, 3000), rng.random(3000)
    value = np.where(noise < 0.8, amount * count + 50 * flag, 0.0)
    table = [([float(a), float(c), float(f), 1.0, float(n)], float(v), int(v > 900)) for a, c, f, n, v in zip(amount, count, flag, rng.random(3000), value)]
    return spark.createDataFrame(table, "features array<double>, revenue double, converted int").repartition(3).checkpoint()


@pytest.mark.parametrize(("depth", "block_rows"), [(3, 1000), (5, 3000)])
def test_trees_equal_those_of_spark_ml(rows, monkeypatch, depth, block_rows):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(models, "LEAST_PARTITION_ROWS", 1000)
    config = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=13, max_depth=depth, learning_rate=0.3)
    data = rows.withColumn("vector", array_to_vector("features")).withColumn("target", F.log1p("revenue"))
    expected = boosted_trees(GBTRegressor, config).setFeaturesCol("vector").setLabelCol("target").fit(data)
    value = F.greatest(F.expm1("prediction"), F.lit(0.0))
    model = fit_value_model(rows, "revenue", config)
    found = predict_value(model, expected.transform(data).withColumn("expected", value).drop("prediction"))
    pairs = np.array(found.select("expected", "predicted_cltv").collect())
    assert np.allclose(pairs[:, 0], pairs[:, 1], rtol=1e-6)
    assert np.allclose(model.featureImportances.toArray(), expected.featureImportances.toArray())

    expected = boosted_trees(GBTClassifier, config).setFeaturesCol("vector").setLabelCol("converted").fit(data)
    chance = vector_to_array(F.col("probability"))[1]
    scored = expected.transform(data).withColumn("expected", chance).drop("prediction", "probability", "rawPrediction")
    pairs = np.array(fit_propensity_model(rows, "converted", config).predict(scored).select("expected", "predicted_propensity").collect())
    assert np.allclose(pairs[:, 0], pairs[:, 1], rtol=1e-6)


def test_jobs_do_not_grow_with_rounds_on_few_rows(spark, rows):
    context, used = spark.sparkContext, []
    for rounds in (2, 30):
        context.setJobGroup(f"rounds-{rounds}", "boosting")
        fit_value_model(rows, "revenue", dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=rounds))
        used.append(len(context.statusTracker().getJobIdsForGroup(f"rounds-{rounds}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert used[0] == used[1]


def test_both_models_share_their_jobs_and_equal_those_fitted_alone(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(models, "LEAST_PARTITION_ROWS", 1000)
    config = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=12)
    context = spark.sparkContext

    def jobs(name, fit):
        context.setJobGroup(name, "boosting")
        fitted = fit()
        context.setLocalProperty("spark.jobGroup.id", None)
        return fitted, len(context.statusTracker().getJobIdsForGroup(name))

    value, one = jobs("value", lambda: fit_value_model(rows, "revenue", config))
    conversion, other = jobs("conversion", lambda: fit_propensity_model(rows, "converted", config))
    both, shared = jobs("both", lambda: fit_both_models(rows, "revenue", "converted", config))
    alone = conversion.predict(predict_value(value, rows, "value"), "chance")
    pairs = both[1].predict(predict_value(both[0], alone)).select("value", "predicted_cltv", "chance", "predicted_propensity")
    found = np.array(pairs.collect())
    assert np.allclose(found[:, ::2], found[:, 1::2], rtol=1e-9)
    # Every level of the trees takes one job for both models, not one for each.
    assert shared <= one + other - config.boosting_rounds * config.max_depth
