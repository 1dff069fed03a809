"""Whole runs: the feature stage, the batch ranking run, the artifact refresh, the
dashboard documents and the lead-explorer session.

Artifacts are written as parquet tables (documents as JSON text) under an
output folder given by the caller.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.config import FORBIDDEN_COLUMNS
from custrank.operators import diagnostics as diag
from custrank.operators import documents as docs
from custrank.operators import explain as expl
from custrank.operators import explore as exp
from custrank.operators import metrics as met
from custrank.operators import portfolio as port
from custrank.operators import risk as rsk
from custrank.operators import seasonality as seas
from custrank.operators.leaderboard import model_leaderboard
from custrank.operators.models import models_saved
from custrank.operators.risk import top_k
from custrank.operators.scoring import fallback_reason_column, fallback_reasons
from custrank.operators.transactions import quarantine_transactions
from custrank.plans.inputs import RankingInputs
from custrank.plans.modeling import ModelRun, default_model_root
from custrank.session import materialize, scratch_path

# Artifacts that summaries and documents are derived from, and the names of their tables.
SHARED_ARTIFACTS = {
    "risk": "risk_signals",
    "leaderboard": "model_comparison",
    "residuals": "residual_records",
    "forecasts": "scenario_forecasts",
    "monthly": "seasonality_monthly",
}
# Sizes of the random samples of row-level tables carried inside documents.
PREDICTION_SAMPLE_ROWS = 40
RESIDUAL_SAMPLE_ROWS = 60
RISK_SIGNAL_ROWS = 100
TOP_LEADS = 12


@dataclass
class FeatureStage:
    training: DataFrame
    scoring: DataFrame
    metadata: DataFrame


def feature_stage(inputs: RankingInputs, out: str) -> FeatureStage:
    """Clean once, write the cleaned and the rejected transactions, both feature tables and one metadata row."""
    spark = inputs.spark
    inputs.clean.write.mode("errorifexists").parquet(f"{out}/transactions_clean")
    rejected = quarantine_transactions(inputs.raw.history, inputs.raw.recent)
    rejected.write.mode("errorifexists").parquet(f"{out}/transaction_quarantine")
    clean = spark.read.parquet(f"{out}/transactions_clean")
    staged = RankingInputs(spark, inputs.folder, inputs.config, raw=inputs.raw, materialize=False, clean=clean, snapshot=inputs.given_snapshot)
    staged.training_features.write.mode("errorifexists").parquet(f"{out}/training_features")
    staged.scoring_features.write.mode("errorifexists").parquet(f"{out}/scoring_features")
    training = spark.read.parquet(f"{out}/training_features")
    scoring = spark.read.parquet(f"{out}/scoring_features")
    scoring_day, training_day = staged.snapshots
    t = training.agg(F.count(F.lit(1)).alias("training_rows"), F.avg("converted_12m").alias("training_positive_rate"))
    s = scoring.agg(F.count(F.lit(1)).alias("scoring_rows"))
    # Both sides are single rows.
    metadata = t.crossJoin(s).select(
        F.lit(training_day.isoformat() if training_day else None).cast("string").alias("training_snapshot"),
        F.lit(scoring_day.isoformat() if scoring_day else None).cast("string").alias("scoring_snapshot"),
        "training_rows",
        "scoring_rows",
        F.col("training_positive_rate").cast("double").alias("training_positive_rate"),
        F.lit(inputs.config.lookback_days).cast("int").alias("lookback_days"),
        F.lit(inputs.config.horizon_days).cast("int").alias("horizon_days"),
    )
    metadata.write.mode("errorifexists").parquet(f"{out}/run_metadata")
    return FeatureStage(training, scoring, spark.read.parquet(f"{out}/run_metadata"))


def top_leads(scores: DataFrame, k: int = TOP_LEADS) -> DataFrame:
    order = [F.col("lead_score").desc(), F.col("expected_value").desc(), F.col("customer_id").asc()]
    return top_k(scores, order, k).select(
        "position",
        "customer_id",
        "predicted_cltv",
        "predicted_propensity",
        "expected_value",
        "lead_score",
        "lead_category",
    )


class RunArtifacts:
    """Every artifact of a ranking run, derived lazily from a model run."""

    def __init__(self, run: ModelRun, predictions: DataFrame | None = None, scores: DataFrame | None = None):
        self.run = run
        self.inputs = run.inputs
        self.spark = run.spark
        self._predictions = predictions
        self._scores = scores

    @cached_property
    def predictions(self) -> DataFrame:
        """Held-out predictions, written once because most artifacts read them."""
        return self._predictions if self._predictions is not None else materialize(self.run.holdout_predictions, "holdout_predictions")

    @cached_property
    def scores(self) -> DataFrame:
        """Lead scores, written once because most artifacts read them."""
        return self._scores if self._scores is not None else materialize(self.run.batch_scores, "lead_scores")

    @cached_property
    def features(self) -> DataFrame:
        return self.inputs.scoring_features

    @cached_property
    def reasons(self) -> DataFrame:
        return fallback_reasons(self.features, self.inputs.config)

    @cached_property
    def risk(self) -> DataFrame:
        features = self.features.withColumn("fallback_reasons", fallback_reason_column(self.inputs.config))
        return rsk.risk_signals(self.scores, features, config=self.inputs.config)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return model_leaderboard(self.predictions)

    @cached_property
    def metrics(self) -> DataFrame:
        return met.metrics_summary(self.predictions)

    @cached_property
    def residuals(self) -> DataFrame:
        return diag.residual_records(self.predictions)

    @cached_property
    def importance(self) -> DataFrame:
        return self.run.importance

    @cached_property
    def forecasts(self) -> DataFrame:
        return port.scenario_forecasts(self.scores, self.inputs.config)

    @cached_property
    def monthly(self) -> DataFrame:
        return seas.seasonality_monthly(self.inputs.clean)

    def drivers(self) -> DataFrame:
        spec = self.run.spec
        matrix = self.run.matrix(self.features)
        weights = expl.importance_weights(self.importance, spec.feature_names)
        return expl.per_lead_drivers(matrix, self.scores, weights, list(self.inputs.config.numeric_features))


def overview_document(a: RunArtifacts) -> DataFrame:
    spark = a.spark
    kpis = port.portfolio_kpis(a.scores, rsk.risk_summary(a.risk), len(a.run.spec.feature_names))
    lift = met.decile_lift(a.predictions, label="actual_converted_12m", revenue="actual_future_revenue_12m")
    best = a.leaderboard.where(F.col("rank") == 1).select("model_id", "rmse", "auc")
    return docs.document(
        spark,
        "overview",
        {
            "kpis": docs.row_section(kpis),
            "best_model": docs.row_section(best),
            "lead_categories": docs.map_section(port.lead_category_counts(a.scores), "lead_category", "customers"),
            "top_leads": docs.rows_section(top_leads(a.scores), ["position"]),
            "decile_lift": docs.rows_section(lift, ["decile"]),
        },
    )


def forecast_document(a: RunArtifacts, sample_rows: int = PREDICTION_SAMPLE_ROWS) -> DataFrame:
    latest = a.scores.agg(
        F.coalesce(F.sum("expected_value"), F.lit(0.0)).alias("total_expected_value"),
        F.avg("predicted_propensity").alias("mean_propensity"),
        F.avg("predicted_cltv").alias("mean_cltv"),
    )
    return docs.document(
        a.spark,
        "forecast",
        {
            "predictions": docs.rows_section(docs.random_rows(a.predictions, "customer_id", sample_rows), ["customer_id"]),
            "scenarios": docs.rows_section(a.forecasts, ["scenario", "month"]),
            "latest": docs.row_section(latest),
        },
    )


def models_document(a: RunArtifacts) -> DataFrame:
    a.run.ensure_saved()
    metadata = a.spark.read.text(a.run.paths.done).select(F.col("value").alias("metadata_json"))
    return docs.document(
        a.spark,
        "models",
        {
            "registry": docs.registry_section(a.spark),
            "leaderboard": docs.rows_section(a.leaderboard, ["rank"]),
            "metrics": docs.row_section(a.metrics),
            "metadata": docs.row_section(metadata),
            "feature_importance": docs.rows_section(a.importance, ["feature"]),
        },
    )


def diagnostics_document(a: RunArtifacts, sample_rows: int = RESIDUAL_SAMPLE_ROWS) -> DataFrame:
    return docs.document(
        a.spark,
        "diagnostics",
        {
            "summary": docs.row_section(diag.residual_summary(a.residuals)),
            "distribution": docs.rows_section(diag.error_distribution(a.residuals), ["bucket"]),
            "records": docs.rows_section(docs.random_rows(a.residuals, "customer_id", sample_rows), ["customer_id"]),
            "feature_importance": docs.rows_section(a.importance, ["feature"]),
        },
    )


def risks_document(a: RunArtifacts) -> DataFrame:
    first = top_k(a.risk, rsk.risk_order(), RISK_SIGNAL_ROWS)
    return docs.document(
        a.spark,
        "risks",
        {
            "summary": docs.row_section(rsk.risk_summary(a.risk)),
            "distribution": docs.rows_section(rsk.risk_distribution(a.risk), ["risk_category"]),
            "signals": docs.rows_section(first, ["position"]),
        },
    )


def seasonality_document(inputs: RankingInputs) -> DataFrame:
    monthly = seas.seasonality_monthly(inputs.clean)
    return docs.document(
        inputs.spark,
        "seasonality",
        {
            "monthly": docs.rows_section(monthly, ["period"]),
            "pattern": docs.rows_section(seas.seasonality_pattern(monthly), ["month"]),
        },
    )


def scenarios_document(a: RunArtifacts) -> DataFrame:
    return docs.document(
        a.spark,
        "scenarios",
        {
            "base": docs.row_section(port.portfolio_total(a.scores)),
            "scenarios": docs.rows_section(a.forecasts, ["scenario", "month"]),
            "sensitivity": docs.rows_section(port.scenario_sensitivity(a.scores, a.inputs.config), ["conversion_change"]),
        },
    )


def methodology_document(a: RunArtifacts) -> DataFrame:
    t = a.run.training.agg(
        F.count(F.lit(1)).alias("training_rows"), F.count_if(F.col("converted_12m") == 1).alias("training_positives")
    )
    s = a.features.agg(F.count(F.lit(1)).alias("scoring_rows"))
    # Both sides are single rows.
    counts = t.crossJoin(s).withColumn("excluded_columns", F.array(*[F.lit(c) for c in FORBIDDEN_COLUMNS]))
    return docs.document(a.spark, "methodology", {"dataset": docs.row_section(counts)})


def all_documents(a: RunArtifacts) -> DataFrame:
    parts = [
        overview_document(a),
        forecast_document(a),
        models_document(a),
        diagnostics_document(a),
        risks_document(a),
        seasonality_document(a.inputs),
        scenarios_document(a),
        methodology_document(a),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_tables(tables: dict[str, DataFrame], out: str) -> list[tuple[str, str, int]]:
    spark = next(iter(tables.values())).sparkSession
    written = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return written


def _write_artifacts(artifacts: RunArtifacts, tables: dict[str, str], out: str) -> list[tuple[str, str, int]]:
    """Write artifacts as the tables named; whatever is derived from them afterwards reads these tables."""
    written = []
    for artifact, name in tables.items():
        written += _write_tables({name: getattr(artifacts, artifact)}, out)
        artifacts.__dict__[artifact] = artifacts.spark.read.parquet(f"{out}/{name}")
    return written


def _summary(spark, written: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(written, "artifact string, path string, rows bigint")


def ranking_run(inputs: RankingInputs, out: str, model_root: str | None = None) -> DataFrame:
    """Raw exports -> features, models, held-out evaluation, scores, risk, diagnostics,
    seasonality, importance, drivers and documents, all written under ``out``.

    Models are fitted into ``model_root`` (default: the model folder keyed by the
    input folder and configuration) unless that folder already holds them."""
    spark = inputs.spark
    stage = feature_stage(inputs, f"{out}/features")
    clean = spark.read.parquet(f"{out}/features/transactions_clean")
    staged = RankingInputs(spark, inputs.folder, inputs.config, raw=inputs.raw, clean=clean, snapshot=inputs.given_snapshot)
    staged.__dict__["training_features"] = stage.training
    staged.__dict__["scoring_features"] = stage.scoring
    run = ModelRun(staged, model_root=model_root or default_model_root(inputs))
    written = [("models", run.ensure_saved().root, 1)]
    written += [("run_metadata", f"{out}/features/run_metadata", stage.metadata.count())]
    written += _write_tables(
        {"holdout_predictions": run.holdout_predictions, "lead_scores": run.batch_scores}, out
    )
    artifacts = RunArtifacts(
        run, predictions=spark.read.parquet(f"{out}/holdout_predictions"), scores=spark.read.parquet(f"{out}/lead_scores")
    )
    shared = SHARED_ARTIFACTS | {"metrics": "metrics_summary", "importance": "feature_importance"}
    written += _write_artifacts(artifacts, shared, out)
    written += _write_tables(
        {
            "fallback_explanations": artifacts.reasons,
            "decile_lift": met.decile_lift(
                artifacts.predictions, label="actual_converted_12m", revenue="actual_future_revenue_12m"
            ),
            "residual_summary": diag.residual_summary(artifacts.residuals),
            "error_distribution": diag.error_distribution(artifacts.residuals),
            "risk_summary": rsk.risk_summary(artifacts.risk),
            "scenario_sensitivity": port.scenario_sensitivity(artifacts.scores, inputs.config),
            "seasonality_pattern": seas.seasonality_pattern(artifacts.monthly),
        },
        out,
    )
    written += _write_tables({"per_lead_explanations": artifacts.drivers()}, out)
    documents = all_documents(artifacts)
    for path in docs.write_documents(documents, f"{out}/documents"):
        written.append((path.rsplit("/", 1)[-1], path, 1))
    return _summary(spark, written)


def artifact_refresh(inputs: RankingInputs, out: str, model_root: str | None = None) -> DataFrame:
    """Rebuild comparison, residuals, risk, scenarios, seasonality and documents from the
    predictions, scores and models saved under ``out`` (no retraining)."""
    spark = inputs.spark
    clean = spark.read.parquet(f"{out}/features/transactions_clean")
    staged = RankingInputs(spark, inputs.folder, inputs.config, raw=inputs.raw, clean=clean, snapshot=inputs.given_snapshot)
    staged.__dict__["training_features"] = spark.read.parquet(f"{out}/features/training_features")
    staged.__dict__["scoring_features"] = spark.read.parquet(f"{out}/features/scoring_features")
    run = ModelRun(staged, model_root=model_root or default_model_root(inputs))
    if not models_saved(spark, run.paths):
        raise FileNotFoundError(f"no saved models in {run.paths.root}: make a ranking run first")
    artifacts = RunArtifacts(
        run, predictions=spark.read.parquet(f"{out}/holdout_predictions"), scores=spark.read.parquet(f"{out}/lead_scores")
    )
    artifacts.__dict__["importance"] = spark.read.parquet(f"{out}/feature_importance")
    refreshed = f"{out}/refresh-{uuid.uuid4().hex}"
    written = _write_artifacts(artifacts, SHARED_ARTIFACTS, refreshed)
    written += _write_tables(
        {
            "residual_summary": diag.residual_summary(artifacts.residuals),
            "error_distribution": diag.error_distribution(artifacts.residuals),
            "scenario_sensitivity": port.scenario_sensitivity(artifacts.scores, inputs.config),
            "seasonality_pattern": seas.seasonality_pattern(artifacts.monthly),
        },
        refreshed,
    )
    for path in docs.write_documents(all_documents(artifacts), f"{refreshed}/documents"):
        written.append((path.rsplit("/", 1)[-1], path, 1))
    return _summary(spark, written)


def lead_explorer_session(inputs: RankingInputs, choice: exp.LeadFilter = exp.LeadFilter()) -> DataFrame:
    """Write every explorer view for one filter choice and return each one's path and number of rows."""
    spark = inputs.spark
    view = exp.lead_profile(inputs.activity_lead_scores, inputs.profiles).persist()
    try:
        rows = exp.lead_filter(view, choice)
        first = top_leads(inputs.activity_lead_scores, 1).first()
        views = {
            "filter_options": exp.filter_options(view),
            "filtered_leads": rows,
            "kpis": exp.filtered_kpis(rows),
            "category_counts": port.lead_category_counts(rows),
            "score_histogram": port.score_histogram(rows),
            "top_products": exp.top_products(rows),
            "lead_table": exp.lead_table(rows, inputs.profiles),
            "customer_picker": exp.customer_picker(rows, inputs.profiles),
            "customer_lookup": exp.customer_lookup(exp.lead_records(view, None), first["customer_id"] if first else ""),
            "masked_contacts": exp.masked_contacts(inputs.profiles),
        }
        served = _write_tables(views, scratch_path(spark, "lead_explorer"))
    finally:
        view.unpersist()
    return spark.createDataFrame(served, "view string, path string, rows bigint")
