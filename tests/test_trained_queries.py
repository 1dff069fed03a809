"""Queries over the trained models, run with a few boosting rounds to keep the test short."""

import dataclasses
import types

import pytest

from custrank.config import DEFAULT_CONFIG
from custrank.operators.leaderboard import CANDIDATES
from custrank.plans import jobs, modeling, runs
from custrank.plans.inputs import RankingInputs
from custrank.session import scratch_path

FEW_ROUNDS = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=5)


@pytest.fixture()
def few_rounds(monkeypatch):
    def inputs(spark, folder, materialize=True):
        return RankingInputs(spark, folder, FEW_ROUNDS, materialize=materialize)

    monkeypatch.setattr(jobs, "_inputs", inputs)


def test_trained_leaderboard_and_sample(spark, small_folder, few_rounds):
    predictions = jobs.holdout_predictions(spark, small_folder)
    rows = predictions.count()
    assert rows > 0

    board = jobs.trained_model_leaderboard(spark, small_folder).collect()
    assert sorted(r.model_id for r in board) == sorted(CANDIDATES)
    assert [r.rank for r in board] == [1, 2, 3, 4]
    assert sum(r.is_best for r in board) == 1
    assert all(r.auc is None or 0.0 <= r.auc <= 1.0 for r in board)

    sample = jobs.prediction_sample(spark, small_folder).collect()
    ids = [r.customer_id for r in sample]
    assert len(ids) == min(40, rows)
    assert ids == sorted(ids) and set(ids) <= {r.customer_id for r in predictions.select("customer_id").collect()}
    assert {r.customer_id for r in jobs.prediction_sample(spark, small_folder, 5).collect()} <= set(ids)


def test_training_run_reports_its_models(spark, small_folder, few_rounds):
    row = jobs.model_training_run(spark, small_folder).first()
    predictions = jobs.holdout_predictions(spark, small_folder)
    assert row.test_rows == predictions.count()
    assert row.train_rows + row.test_rows == jobs.training_features(spark, small_folder).count()
    again = jobs.met.metrics_summary(predictions).first()
    assert abs(row.cltv_rmse - again.cltv_rmse) < 1e-6 * again.cltv_rmse
    assert row.feature_count >= 29


def test_reports_are_written_in_full(spark, small_folder):
    inputs = RankingInputs(spark, small_folder, FEW_ROUNDS)
    written = {r.table_name: r for r in jobs.report_export(spark, inputs).collect()}
    assert len(written) == 18
    assert written["metrics_summary"].rows == 1
    for name in ("lead_scores", "fallback_reasons", "decile_lift"):
        expected = getattr(jobs, name)(spark, inputs)
        assert (written[name].rows, written[name].column_names) == (expected.count(), expected.columns)


def test_reports_that_share_inputs_compute_importance_once(spark, small_folder, monkeypatch):
    calls = []
    once = modeling.permutation_importance
    monkeypatch.setattr(modeling, "permutation_importance", lambda *a, **k: calls.append(1) or once(*a, **k))
    inputs = RankingInputs(spark, small_folder, FEW_ROUNDS)
    importance = jobs.permutation_importance(spark, inputs).collect()
    assert jobs.explanation_summary(spark, inputs).count() == 1
    assert len(calls) == 1
    assert [r.importance_mean for r in importance] == sorted((r.importance_mean for r in importance), reverse=True)


def test_explorer_views_and_whole_run_are_written(spark, small_folder, few_rounds):
    views = {r.view: r for r in jobs.lead_explorer_session(spark, small_folder).collect()}
    assert views["kpis"].rows == 1
    assert spark.read.parquet(views["filtered_leads"].path).count() == views["filtered_leads"].rows

    out = scratch_path(spark, "whole_run")
    inputs = RankingInputs(spark, small_folder, FEW_ROUNDS)
    run = {r.artifact: r for r in runs.ranking_run(inputs, out).collect()}
    assert run["risk_summary"].rows == 1
    rejected = spark.read.parquet(f"{out}/features/transaction_quarantine").count()
    assert rejected == jobs.transaction_quarantine(spark, small_folder).count()
    refreshed = {r.artifact: r.rows for r in runs.artifact_refresh(inputs, out).collect()}
    assert refreshed["risk_signals"] == run["risk_signals"].rows
    with pytest.raises(FileNotFoundError, match="no saved models"):
        runs.artifact_refresh(inputs, out, model_root=f"{out}/none")


def test_written_artifacts_are_read_from_their_tables(spark):
    out = scratch_path(spark, "artifacts")
    artifacts = types.SimpleNamespace(spark=spark, risk=spark.range(5))
    assert runs._write_artifacts(artifacts, {"risk": "risk_signals"}, out) == [("risk_signals", f"{out}/risk_signals", 5)]
    assert artifacts.risk.count() == 5
    table = f"{out.rsplit('/', 1)[-1]}/risk_signals/"
    assert artifacts.risk.inputFiles() and all(table in file for file in artifacts.risk.inputFiles())
