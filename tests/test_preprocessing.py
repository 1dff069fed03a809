"""Feature matrix, importance and random samples on small tables whose results can be counted by hand."""

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG
from custrank.operators import preprocess as prep
from custrank.operators.models import (
    fit_value_model,
    permutation_importance,
    permuted_errors,
    predict_value,
    training_partitions,
    trees_of,
)

CONFIG = dataclasses.replace(DEFAULT_CONFIG, numeric_features=("age", "risk_score"), categorical_features=("city", "gender"))


@pytest.mark.parametrize("most_bytes", [prep.BROADCAST_FREQUENCY_BYTES, 150])
def test_feature_matrix_by_hand(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(prep, "BROADCAST_FREQUENCY_BYTES", most_bytes)
    schema = "customer_id string, age double, risk_score double, city string, gender string"
    train = spark.createDataFrame(
        [("A", 20.0, 1.0, "Pune", "F"), ("B", None, 2.0, "Pune", "F"), ("C", 40.0, 3.0, None, "F"), ("D", 30.0, 9.0, "Agra", "M")], schema
    )
    spec = prep.fit_spec(train, CONFIG)
    # Three cities take over 150 bytes, two genders do not.
    assert spec.broadcast == ({"city", "gender"} if most_bytes > 150 else {"gender"})
    unseen = spark.createDataFrame([("E", None, None, "Pune", "X"), ("F", 1.0, 2.0, None, "M")], schema)
    rows = {row.customer_id: row for row in prep.apply_spec(unseen, spec).collect()}
    assert rows["E"].feature_names == ["age", "risk_score", "age_missing", "city_freq", "gender_freq"]
    assert rows["E"].features == [30.0, 2.5, 1.0, 0.5, 0.0]
    assert rows["F"].features == [1.0, 2.0, 0.0, 0.25, 0.25]


def test_importance_of_used_and_unused_features(spark):
    rows = spark.range(200).select(
        F.format_string("C%03d", "id").alias("customer_id"),
        F.array((F.col("id") % 2).cast("double"), F.lit(5.0), F.lit(7.0)).alias("features"),
        F.array(F.lit("decides"), F.lit("constant"), F.lit("other")).alias("feature_names"),
        (F.col("id") % 2 * 1000.0).alias("revenue"),
    )
    config = dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=2)
    model = fit_value_model(rows, "revenue", config)
    found = permutation_importance(model, rows, "revenue").collect()
    assert [row.feature for row in found] == ["decides", "constant", "other"]
    # A permutation gives about half of the rows the other value, which is wrong by nearly 1000.
    assert 300 < found[0].importance_mean < 700 and found[0].importance_std > 0
    assert [(row.importance_mean, row.importance_std) for row in found[1:]] == [(0.0, 0.0)] * 2
    # A model that splits nowhere.
    flat = fit_value_model(rows.withColumn("revenue", F.lit(3.0)), "revenue", config)
    assert {(row.importance_mean, row.importance_std) for row in permutation_importance(flat, rows, "revenue").collect()} == {(0.0, 0.0)}


def test_permuted_errors_equal_the_scores_of_changed_rows(spark):
    value = (F.col("id") % 7 * 100 + F.col("id") % 3 * 50).cast("double")
    parts = [(F.col("id") % k).cast("double") for k in (7, 3, 5)]
    rows = spark.range(210).select("id", F.array(*parts).alias("features"), value.alias("revenue"))
    model = fit_value_model(rows, "revenue", dataclasses.replace(DEFAULT_CONFIG, boosting_rounds=5, max_depth=4))
    table = rows.orderBy("id").toPandas()
    features = np.array(table["features"].tolist()).T
    found = permuted_errors(trees_of(model), [0, 1, 2], features, features[:, ::-1], table["revenue"].to_numpy())
    for k in range(4):
        changed = features.copy()
        if k:
            changed[k - 1] = changed[k - 1][::-1]
        again = spark.createDataFrame(list(zip(range(210), changed.T.tolist())), "id long, features array<double>")
        predicted = predict_value(model, again).orderBy("id").toPandas()["predicted_cltv"]
        assert np.allclose(found[:, k], np.abs(table["revenue"] - predicted))


def test_training_rows_are_dealt_to_every_core():
    assert [training_partitions(rows, 12) for rows in (0, 9_000, 30_000, 1_000_000, 60_000_000)] == [1, 1, 3, 12, 30]
