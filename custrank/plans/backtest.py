"""Replay of the ranking over past years, and comparison of model families on held-out rows."""

from __future__ import annotations

import dataclasses
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.config import RankingConfig
from custrank.operators.families import BOOSTED_TREES, FAMILIES, FittedFamily, ModelFamily, family_leaderboard
from custrank.operators.metrics import precision_at, regression_metrics, roc_auc
from custrank.operators.preprocess import apply_spec, fit_spec
from custrank.plans.inputs import RankingInputs
from custrank.plans.modeling import ModelRun, prediction_table
from custrank.session import materialize

LABELS = ("future_revenue_12m", "converted_12m")
# Few, larger boosting steps: every fold trains its own models.
FOLD_ROUNDS = 30
FOLD_LEARNING_RATE = 0.1


def labelled_features(inputs: RankingInputs, day: dt.date) -> DataFrame:
    """The training feature table as of ``day``, from transactions of its two windows only."""
    snapshot = day + dt.timedelta(days=inputs.config.lookback_days)
    return RankingInputs(inputs.spark, config=inputs.config, raw=inputs.raw, snapshot=snapshot).training_features


def fold_predictions(train: DataFrame, test: DataFrame, config: RankingConfig, family: ModelFamily = BOOSTED_TREES) -> DataFrame:
    """Predictions of the ``test`` rows by models, medians and encodings of the ``train`` rows alone, with
    ``baseline``, the mean revenue of the train rows."""
    spec = fit_spec(train, config)
    models = family.fit(apply_spec(train, spec, keep=LABELS), config)
    mean = train.agg(F.avg("future_revenue_12m")).first()[0]
    scored = prediction_table(models.predict(apply_spec(test, spec, keep=LABELS)))
    return scored.withColumn("baseline", F.lit(mean).cast("double"))


def ranking_backtest(inputs: RankingInputs, folds: int = 4) -> DataFrame:
    """One row per past snapshot, the latest first: how well models of that day's knowledge ranked the customers.

    Models for a snapshot learn from the features of a year before it, whose labels end on the snapshot day. The folds
    are a few independent trainings, run side by side.
    """
    config = dataclasses.replace(inputs.config, boosting_rounds=FOLD_ROUNDS, learning_rate=FOLD_LEARNING_RATE)
    latest = inputs.training_snapshot
    days = [] if latest is None else [latest - dt.timedelta(days=config.horizon_days * k) for k in range(folds + 1)]
    tables = [labelled_features(inputs, day) for day in days]

    def predict(k: int) -> DataFrame:
        predicted = fold_predictions(tables[k + 1], tables[k], config).withColumn("snapshot_date", F.lit(days[k]))
        return materialize(predicted, "backtest-fold")

    with ThreadPoolExecutor(max(1, folds)) as pool:
        predictions = list(pool.map(inheritable_thread_target(inputs.spark)(predict), range(len(days) - 1)))
    if not predictions:
        return inputs.spark.createDataFrame([], BACKTEST)
    return backtest_figures(reduce(DataFrame.unionByName, predictions))


BACKTEST = (
    "snapshot_date date, test_rows bigint, positive_rate double, propensity_auc double, cltv_mae double, "
    "baseline_mae double, precision_at_10pct double"
)


def backtest_figures(predictions: DataFrame) -> DataFrame:
    """The figures of every ``snapshot_date``, all folds in the same passes."""
    label, day = "actual_converted_12m", "snapshot_date"
    errors = lambda of: regression_metrics(predictions, "actual_future_revenue_12m", of, by=day)
    base = predictions.groupBy(day).agg(F.count("*").alias("test_rows"), F.avg(label).alias("positive_rate"))
    parts = (
        roc_auc(predictions, label, "predicted_propensity", by=day).select(day, F.col("auc").alias("propensity_auc")),
        errors("predicted_cltv").select(day, F.col("mae").alias("cltv_mae")),
        errors("baseline").select(day, F.col("mae").alias("baseline_mae")),
        precision_at(predictions, label, "expected_value", (0.1,), by=day).select(day, F.col("precision").alias("precision_at_10pct")),
    )
    return reduce(lambda all, part: all.join(part, day, "left"), parts, base).orderBy(F.desc(day))


def compare_families(run: ModelRun) -> DataFrame:
    """The leaderboard of all model families, fitted on the train rows of ``run``. The boosted trees are its saved models."""
    train = materialize(run.matrix(run.train_rows, keep=LABELS), "family-train")
    test = materialize(run.test_matrix, "family-test")
    predictions = []
    for family in FAMILIES:
        saved = family is BOOSTED_TREES
        fitted = FittedFamily(family, run.value_model, run.propensity_model) if saved else family.fit(train, run.config)
        predictions.append(prediction_table(fitted.predict(test)).withColumn("model_id", F.lit(family.name)))
    return family_leaderboard(materialize(reduce(DataFrame.unionByName, predictions), "family-predictions"))
