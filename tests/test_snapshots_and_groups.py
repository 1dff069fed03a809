"""Drift between snapshots, feature rows at past dates and models that outlive their session object."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, NUMERIC_FEATURES
from custrank.operators.drift import feature_drift
from custrank.operators.features import feature_backfill, month_starts
from custrank.operators.transactions import clean_transactions
from custrank.plans import jobs, modeling
from custrank.plans.inputs import RankingInputs
from custrank.plans.modeling import ModelRun

TWO_FEATURES = dataclasses.replace(DEFAULT_CONFIG, numeric_features=("age",), categorical_features=("city",))


def drift_of(spark, training, scoring):
    frames = [spark.createDataFrame(rows, "age double, city string") for rows in (training, scoring)]
    return {r.column_name: r for r in feature_drift(*frames, TWO_FEATURES).collect()}


def test_drift_by_hand(spark):
    training = [(1.0, "a"), (2.0, "a"), (3.0, "b"), (None, None)]
    scoring = [(2.0, "a"), (3.0, "missing")]
    found = drift_of(spark, training, scoring)
    assert abs(found["age"].drift - 1 / 3) < 1e-12
    assert (found["age"].training_missing, found["age"].scoring_missing) == (0.25, 0.0)
    assert found["city"].drift == 0.25
    swapped = drift_of(spark, scoring, training * 3)
    assert [swapped[c].drift for c in ("age", "city")] == [found[c].drift for c in ("age", "city")]


def test_drift_of_equal_and_empty_tables(spark):
    rows = [(1.0, "a"), (None, "b")]
    assert [r.drift for r in drift_of(spark, rows, rows).values()] == [0.0, 0.0]
    found = drift_of(spark, rows, [])
    assert [(r.drift, r.scoring_missing) for r in found.values()] == [(None, None)] * 2


def test_month_starts():
    assert month_starts(dt.date(2024, 2, 1), 3) == [dt.date(2024, 2, 1), dt.date(2024, 1, 1), dt.date(2023, 12, 1)]
    assert month_starts(None) == []


def test_backfill_equals_training_features_at_their_date(spark, odd_folder):
    inputs = RankingInputs(spark, odd_folder)
    day = inputs.training_snapshot
    columns = ["customer_id", *NUMERIC_FEATURES, "future_revenue_12m", "converted_12m"]
    rounded = [F.round(c, 6).alias(c) if c not in ("customer_id", "converted_12m") else F.col(c) for c in columns]
    expected = sorted(inputs.training_features.select(rounded).collect(), key=str)
    many = jobs.feature_backfill(spark, odd_folder, [day, day, day - dt.timedelta(40)])
    assert sorted(many.where(F.col("snapshot_date") == day).select(rounded).collect(), key=str) == expected
    assert many.count() == 2 * len(expected)
    assert jobs.feature_backfill(spark, odd_folder, []).count() == 0


def test_models_are_loaded_for_equal_data_and_fitted_anew_for_changed_data(spark, small_folder, tmp_path, monkeypatch):
    config = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=3)
    names = ("customer_profiles", "account_master", "txn_history", "txn_recent")
    for name in names:
        spark.read.parquet(f"{small_folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    first = ModelRun(RankingInputs(spark, str(tmp_path), config))
    recorded = first.metadata
    assert recorded["train_rows"] + recorded["evaluation"]["rows"] == first.training.count()
    assert recorded["evaluation"]["cltv_rmse"] > 0

    def refuse(*args):
        raise AssertionError("fitted again")

    monkeypatch.setattr(modeling, "fit_both_models", refuse)
    again = ModelRun(RankingInputs(spark, str(tmp_path), config))
    assert again.metadata == recorded
    feed = spark.read.parquet(f"{small_folder}/txn_recent.parquet")
    feed.limit(5).write.mode("append").parquet(f"{tmp_path}/txn_recent.parquet")
    assert ModelRun(RankingInputs(spark, str(tmp_path), config)).paths != first.paths


def test_backfill_shuffles_nothing_for_each_date(spark, odd_folder):
    raw = RankingInputs(spark, odd_folder).raw
    clean = clean_transactions(raw.history, raw.recent)
    rows = feature_backfill(raw.customers, raw.accounts, clean, month_starts(dt.date(2024, 6, 1)))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("snapshot_date" in line for line in shuffles)
