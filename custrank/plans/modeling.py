"""Model stage: split, spec fitted on train rows, two models, held-out predictions and batch scores.

Fitted models and the spec are saved under a model folder on shared storage; a
later run over the same data, in this session or another, loads them instead
of retraining.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import asdict
from functools import cached_property

from pyspark.ml.regression import GBTRegressionModel, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.operators.calibration import fit_correction, unseen_predictions
from custrank.operators.metrics import metrics_summary
from custrank.operators.models import (
    ModelPaths,
    PropensityModel,
    fit_both_models,
    load_models,
    models_saved,
    permutation_importance,
    predict_value,
    save_models,
)
from custrank.operators.preprocess import FeatureSpec, apply_spec, fit_spec, stratified_split
from custrank.operators.scoring import lead_scores
from custrank.plans.inputs import RankingInputs
from custrank.session import materialize, shared_root
from custrank.sources.tables import SCHEMAS, path_exists, table_path, table_state


def default_model_root(inputs: RankingInputs) -> str:
    return state_folder(inputs, "models")


def state_folder(inputs: RankingInputs, kind: str) -> str:
    """A folder on shared storage that outlives the session, keyed by configuration, snapshot and the state of
    the input tables, so that changed data never meets models or tables made from earlier rows."""
    config = {k: v for k, v in asdict(inputs.config).items() if k != "extra"}
    tables = [table_state(inputs.spark, table_path(inputs.folder, name)) for name in SCHEMAS] if inputs.folder else []
    key = json.dumps([inputs.folder, tables, inputs.given_snapshot, config], sort_keys=True, default=str)
    return f"{shared_root(inputs.spark)}/custrank/{kind}/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def saved_feature_count(inputs: RankingInputs) -> int | None:
    """The number of features that the saved models of these tables take; None without saved models."""
    paths = ModelPaths(default_model_root(inputs))
    if not models_saved(inputs.spark, paths):
        return None
    return json.loads(inputs.spark.read.text(paths.done).first()[0])["feature_count"]


def _spec_to_json(spec: FeatureSpec) -> dict:
    return {
        "numeric": list(spec.numeric),
        "medians": list(spec.medians),
        "missing": list(spec.missing),
        "categorical": list(spec.categorical),
        "broadcast": sorted(spec.broadcast),
    }


def prediction_table(scored: DataFrame) -> DataFrame:
    """Labels and both predictions of scored rows."""
    return scored.select(
        "customer_id",
        F.col("future_revenue_12m").alias("actual_future_revenue_12m"),
        F.col("converted_12m").cast("int").alias("actual_converted_12m"),
        "predicted_cltv",
        "predicted_propensity",
        (F.col("predicted_cltv") * F.col("predicted_propensity")).alias("expected_value"),
    )


class ModelRun:
    def __init__(self, inputs: RankingInputs, model_root: str | None = None, training: DataFrame | None = None):
        self.inputs = inputs
        self.spark = inputs.spark
        self.config = inputs.config
        self.paths = ModelPaths(model_root or default_model_root(inputs))
        self._training = training

    @cached_property
    def training(self) -> DataFrame:
        return self._training if self._training is not None else self.inputs.training_features

    @cached_property
    def split(self) -> DataFrame:
        return stratified_split(
            self.training, test_fraction=self.config.test_fraction, seed=self.config.seed
        ).checkpoint(eager=True)

    def _part(self, name: str) -> DataFrame:
        return self.training.join(self.split.where(F.col("split") == name).select("customer_id"), "customer_id")

    @cached_property
    def train_rows(self) -> DataFrame:
        return self._part("train")

    @cached_property
    def test_rows(self) -> DataFrame:
        return self._part("test")

    @cached_property
    def _fitted(self) -> tuple:
        if models_saved(self.spark, self.paths):
            value, propensity = load_models(self.spark, self.paths)
            meta = json.loads(self.spark.read.text(self.paths.done).first()[0])["spec"]
            frequencies = self.spark.read.parquet(self.paths.spec)
            spec = FeatureSpec(
                numeric=tuple(meta["numeric"]),
                medians=tuple(meta["medians"]),
                missing=tuple(meta["missing"]),
                categorical=tuple(meta["categorical"]),
                frequencies=frequencies,
                broadcast=frozenset(meta.get("broadcast", ())),
            )
            return spec, value, propensity
        spec = fit_spec(self.train_rows, self.config)
        spec.frequencies.write.mode("overwrite").parquet(self.paths.spec)
        spec = FeatureSpec(**{**spec.__dict__, "frequencies": self.spark.read.parquet(self.paths.spec)})
        train_matrix = apply_spec(self.train_rows, spec, keep=("future_revenue_12m", "converted_12m"))
        train_matrix = materialize(train_matrix, "train_matrix")
        value, propensity = fit_both_models(train_matrix, "future_revenue_12m", "converted_12m", self.config)
        metadata = {
            "spec": _spec_to_json(spec),
            "value_model": "GBTRegressor on log1p(revenue)",
            "propensity_model": "GBTClassifier" if propensity.classifier is not None else "base rate",
            "boosting_rounds": self.config.boosting_rounds,
            "learning_rate": self.config.learning_rate,
            "l2_regularization_requested": self.config.l2_regularization,
            "max_depth": self.config.max_depth,
            "trained_at_utc": dt.datetime.now(dt.UTC).isoformat(timespec="seconds"),
            "feature_count": len(spec.feature_names),
            "train_rows": train_matrix.count(),
            "evaluation": self._evaluate(spec, value, propensity),
        }
        save_models(self.spark, self.paths, value, propensity, metadata)
        return spec, value, propensity

    def _evaluate(self, spec: FeatureSpec, value: GBTRegressionModel, propensity: PropensityModel) -> dict:
        """Row count, errors and ranking quality of the models on the held-out rows."""
        test = apply_spec(self.test_rows, spec, keep=("future_revenue_12m", "converted_12m"))
        predictions = prediction_table(propensity.predict(predict_value(value, test)))
        return metrics_summary(materialize(predictions, "holdout_predictions")).first().asDict()

    def ensure_saved(self) -> ModelPaths:
        """Fit and save the spec and both models unless the model folder already holds them."""
        self._fitted
        return self.paths

    @cached_property
    def metadata(self) -> dict:
        """What was recorded when the models were fitted."""
        return json.loads(self.spark.read.text(self.ensure_saved().done).first()[0])

    @property
    def spec(self) -> FeatureSpec:
        return self._fitted[0]

    @property
    def value_model(self):
        return self._fitted[1]

    @property
    def propensity_model(self) -> PropensityModel:
        return self._fitted[2]

    @cached_property
    def propensity_correction(self) -> IsotonicRegressionModel | None:
        """The correction of predicted probabilities, fitted on train rows once and saved beside the models.

        None where the training rows hold one class only."""
        if self.propensity_model.classifier is None:
            return None
        if not path_exists(self.spark, self.paths.correction):
            train = materialize(self.matrix(self.train_rows, keep=("converted_12m",)), "correction-train")
            fitted = fit_correction(unseen_predictions(train, "converted_12m", self.config), "converted_12m")
            fitted.write().overwrite().save(self.paths.correction)
        return IsotonicRegressionModel.load(self.paths.correction)

    def matrix(self, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        return apply_spec(rows, self.spec, keep=keep)

    @cached_property
    def test_matrix(self) -> DataFrame:
        return self.matrix(self.test_rows, keep=("future_revenue_12m", "converted_12m"))

    @cached_property
    def holdout_predictions(self) -> DataFrame:
        scored = predict_value(self.value_model, self.test_matrix)
        return prediction_table(self.propensity_model.predict(scored))

    @cached_property
    def importance(self) -> DataFrame:
        """Permutation importance of each feature on the held-out rows, computed once: one row for each feature."""
        found = permutation_importance(
            self.value_model,
            self.test_matrix,
            "future_revenue_12m",
            repeats=self.config.importance_repeats,
            seed=self.config.seed,
        )
        return self.spark.createDataFrame(found.collect(), found.schema)

    def predict(self, features: DataFrame) -> DataFrame:
        """(customer_id, predicted_cltv, predicted_propensity) for any feature table."""
        scored = predict_value(self.value_model, self.matrix(features))
        scored = self.propensity_model.predict(scored)
        return scored.select("customer_id", "predicted_cltv", "predicted_propensity")

    @cached_property
    def batch_scores(self) -> DataFrame:
        # Ranking reads the predictions several times.
        return lead_scores(materialize(self.predict(self.inputs.scoring_features), "predictions"), self.config)
