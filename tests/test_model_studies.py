"""Backtest, model families, calibration, contributions and intervals, on small tables made by the tests."""

import dataclasses
import datetime as dt
import itertools
import random
from math import comb

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG
from custrank.operators import calibration, families
from custrank.operators.contributions import value_contributions
from custrank.operators.metrics import metrics_summary
from custrank.operators.models import boosted_trees, fit_value_model, value_output
from custrank.plans import backtest
from custrank.plans.inputs import RankingInputs
from custrank.session import scratch_path

FEW_ROUNDS = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=6, learning_rate=0.3)
PREDICTIONS = (
    "customer_id string, actual_future_revenue_12m double, actual_converted_12m int, predicted_cltv double, "
    "predicted_propensity double, expected_value double"
)


@pytest.fixture(scope="module")
def matrix(spark):
    """Customers whose value grows with the first two features; the third is noise and the fourth constant."""
    rng = random.Random(31)
    rows = []
    for k in range(400):
        a, b, c = rng.random() * 1000, rng.randint(0, 9), rng.random()
        value = a * b if rng.random() < 0.9 else 0.0
        rows.append((f"C{k:04d}", [a, float(b), c, 1.0], ["a", "b", "c", "d"], value, int(value > 1500)))
    schema = "customer_id string, features array<double>, feature_names array<string>, future_revenue_12m double, converted_12m int"
    return spark.createDataFrame(rows, schema).repartition(2, "customer_id").checkpoint()


def test_a_fold_does_not_see_later_transactions(spark, small_folder):
    day = dt.date(2024, 6, 30)
    inputs = RankingInputs(spark, small_folder, FEW_ROUNDS)
    later = F.col("transaction_date").cast("string") > "2024-06-30 00:00:00"
    changed = dataclasses.replace(
        inputs.raw,
        history=inputs.raw.history.withColumn("amount", F.when(later, "77.5").otherwise(F.col("amount"))),
        recent=inputs.raw.recent.withColumn("customer_id", F.when(later, F.lit("CUST0000000001")).otherwise(F.col("customer_id"))),
    )
    found = []
    for own in (inputs, RankingInputs(spark, raw=changed, config=FEW_ROUNDS)):
        train, test = (backtest.labelled_features(own, day - dt.timedelta(days=365 * k)) for k in (1, 0))
        predicted = backtest.fold_predictions(train, test, FEW_ROUNDS)
        rows = predicted.select("customer_id", "predicted_cltv", "predicted_propensity", "baseline", "actual_future_revenue_12m")
        found.append(np.array([tuple(row)[1:] for row in rows.orderBy("customer_id").collect()]))
    assert np.allclose(found[0][:, :3], found[1][:, :3])
    assert not np.allclose(found[0][:, 3], found[1][:, 3])


def test_backtest_has_a_row_for_every_fold(spark, small_folder, monkeypatch):
    monkeypatch.setattr(backtest, "FOLD_ROUNDS", 2)
    rows = backtest.ranking_backtest(RankingInputs(spark, small_folder), folds=2).collect()
    customers = spark.read.parquet(f"{small_folder}/customer_profiles.parquet").select("customer_id").distinct().count()
    assert [row.test_rows for row in rows] == [customers] * 2
    assert (rows[0].snapshot_date - rows[1].snapshot_date).days == 365
    raw = RankingInputs(spark, small_folder).raw
    empty = dataclasses.replace(raw, history=raw.history.limit(0), recent=raw.recent.limit(0))
    assert backtest.ranking_backtest(RankingInputs(spark, raw=empty)).count() == 0


def test_every_family_learns_both_targets(matrix):
    train, test = (matrix.where(F.crc32("customer_id") % 4 < 3), matrix.where(F.crc32("customer_id") % 4 == 3))
    labels = test.agg(F.avg("future_revenue_12m"), F.avg("converted_12m")).first()
    for family in families.FAMILIES:
        scored = family.fit(train, FEW_ROUNDS).predict(test)
        assert scored.where("predicted_cltv < 0 OR predicted_propensity NOT BETWEEN 0 AND 1").count() == 0
        gap = lambda of, label: F.avg(F.abs(of - F.col(label)))
        found = scored.agg(
            gap(F.col("predicted_cltv"), "future_revenue_12m") / gap(F.lit(labels[0]), "future_revenue_12m"),
            gap(F.col("predicted_propensity"), "converted_12m") / gap(F.lit(labels[1]), "converted_12m"),
        ).first()
        assert max(found) < 0.9, (family.name, found)


def test_families_are_ranked_by_business_score(spark):
    rows = []
    for k in range(20):
        actual, converted = float(k * 10), int(k >= 10)
        rows += [("good", f"C{k:02d}", actual, converted, actual + 1, 0.5), ("bad", f"C{k:02d}", actual, converted, 190 - actual, 0.25)]
    table = spark.createDataFrame(rows, "model_id string, customer_id string, a double, y int, p double, s double")
    table = table.select("model_id", "customer_id", F.col("a").alias("actual_future_revenue_12m"), F.col("y").alias("actual_converted_12m"),
                         F.col("p").alias("predicted_cltv"), F.col("s").alias("predicted_propensity"), (F.col("p") * F.col("s")).alias("expected_value"))
    good, bad = families.family_leaderboard(table, ("bad", "good")).collect()
    assert (good.model_id, good.rank, good.is_best, bad.rank, bad.is_best) == ("good", 1, True, 2, False)
    assert (good.mae, good.auc, good.precision_at_10pct, good.directional_accuracy, good.brier) == (1.0, 1.0, 1.0, 1.0, 0.25)
    assert good.business_score == pytest.approx(0.95)
    assert (bad.mae, bad.auc, bad.precision_at_20pct) == (100.0, 0.0, 0.0) and bad.business_score == pytest.approx(0.0)


def known_output(nodes, weights, row, known):
    """The trees' output when only the features in ``known`` are known, by walking both branches elsewhere."""

    def walk(tree, number):
        node = nodes[tree, number]
        if node.leftChild < 0:
            return node.prediction
        children = [(nodes[tree, child], child) for child in (node.leftChild, node.rightChild)]
        if node.split.featureIndex in known:
            return walk(tree, children[row[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0]][1])
        return sum(child.rawCount / node.rawCount * walk(tree, number) for child, number in children)

    return sum(weight * walk(tree, 0) for tree, weight in weights.items())


def test_contributions_are_shapley_values(spark, matrix):
    config = dataclasses.replace(FEW_ROUNDS, max_depth=4, min_rows_per_leaf=5)
    model = fit_value_model(matrix, "future_revenue_12m", config, boosted_trees(GBTRegressor, config))
    path = scratch_path(spark, "explained_model")
    model.save(path)
    rows = value_contributions(value_output(model, matrix), path).join(matrix.select("customer_id", "features"), "customer_id").collect()
    assert len(rows) == 400 and len({row.base_value for row in rows}) == 1
    for row in rows:
        assert row.base_value + sum(row.contributions) == pytest.approx(row.model_output, abs=1e-9)
        assert row.contributions[3] == 0 and "d" not in row.top_drivers
    nodes = {(row.treeID, row.id): row for row in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()}
    weights = dict(enumerate(model.treeWeights))
    for row in rows[:15]:
        for own in range(4):
            others, total = [k for k in range(4) if k != own], 0.0
            for size in range(4):
                for known in itertools.combinations(others, size):
                    gain = known_output(nodes, weights, row.features, {*known, own}) - known_output(nodes, weights, row.features, set(known))
                    total += gain / (4 * comb(3, size))
            assert row.contributions[own] == pytest.approx(total, abs=1e-9)
        order = sorted((-abs(x), k) for k, x in enumerate(row.contributions) if x)
        assert row.top_drivers == "; ".join("abcd"[k] for _, k in order[:3])


def test_correction_mends_distorted_probabilities(spark):
    rng = random.Random(32)
    chances = [rng.random() for _ in range(6000)]
    rows = spark.createDataFrame([(p**3, int(rng.random() < p)) for p in chances], "predicted_propensity double, converted_12m int")
    correction = calibration.fit_correction(rows.limit(3000), "converted_12m")
    found = np.array(calibration.correct(rows, correction).orderBy("predicted_propensity").collect())
    assert (np.diff(found[:, 2]) >= 0).all() and 0 <= found[:, 2].min() and found[:, 2].max() <= 1
    errors = [((found[:, k] - found[:, 1]) ** 2).mean() for k in (0, 2)]
    assert errors[1] < errors[0] - 0.02
    for part in np.array_split(found, 10):
        assert abs(part[:, 2].mean() - part[:, 1].mean()) < 0.08
    same = calibration.correct(rows, None)
    assert same.where("calibrated_propensity <> predicted_propensity").count() == 0


def test_every_train_row_is_predicted_unseen_once(matrix):
    found = calibration.unseen_predictions(matrix, "converted_12m", FEW_ROUNDS)
    assert found.count() == matrix.count()
    assert found.agg(F.sum("converted_12m")).first() == matrix.agg(F.sum("converted_12m")).first()
