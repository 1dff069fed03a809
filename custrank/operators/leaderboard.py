"""Model leaderboard: the expected-value ranker against three simple baselines.

The prediction table is exploded once into (candidate, row) pairs and every
metric is computed per candidate in the same grouped passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrank.operators.metrics import directional_accuracy, precision_at, regression_metrics, roc_auc

# Candidate order breaks ties of the business score.
CANDIDATES = (
    "expected_value_ranker",
    "propensity_rank_baseline",
    "cltv_rank_baseline",
    "mean_value_baseline",
)
PRODUCTION_MODEL = "expected_value_ranker"
# Business score weights: precision at 10 % and 20 %, AUC, directional accuracy, production flag.
BUSINESS_WEIGHTS = {"p10": 0.35, "p20": 0.25, "auc": 0.25, "directional": 0.10, "production": 0.05}


def candidate_rows(
    predictions: DataFrame,
    *,
    actual: str = "actual_future_revenue_12m",
    label: str = "actual_converted_12m",
    value: str = "predicted_cltv",
    propensity: str = "predicted_propensity",
) -> DataFrame:
    """(model_id, customer_id, actual, label, value_prediction, ranking_score) for all four candidates."""
    means = predictions.agg(
        F.avg(F.col(actual).cast("double")).alias("_mean_a"), F.avg(F.col(label).cast("double")).alias("_mean_y")
    )
    p, s = F.col(value), F.col(propensity)
    mean_a, mean_y = F.col("_mean_a"), F.col("_mean_y")
    options = F.array(
        F.struct(F.lit(CANDIDATES[0]).alias("model_id"), p.alias("v"), (p * s).alias("r")),
        F.struct(F.lit(CANDIDATES[1]).alias("model_id"), mean_a.alias("v"), s.alias("r")),
        F.struct(F.lit(CANDIDATES[2]).alias("model_id"), p.alias("v"), p.alias("r")),
        F.struct(F.lit(CANDIDATES[3]).alias("model_id"), mean_a.alias("v"), (mean_y * mean_a).alias("r")),
    )
    # ``means`` is a single row.
    exploded = predictions.crossJoin(F.broadcast(means)).select(
        "customer_id",
        F.col(actual).cast("double").alias("actual"),
        F.col(label).cast("int").alias("label"),
        F.explode(options).alias("c"),
    )
    return exploded.select(
        "c.model_id", "customer_id", "actual", "label", F.col("c.v").alias("value"), F.col("c.r").alias("score")
    )


def model_leaderboard(predictions: DataFrame, fractions: tuple[float, float] = (0.1, 0.2), **columns) -> DataFrame:
    rows = candidate_rows(predictions, **columns)
    errors = regression_metrics(rows, "actual", "value", by="model_id")
    auc = roc_auc(rows, "label", "score", by="model_id").select("model_id", "auc")
    direction = directional_accuracy(rows, "label", "score", by="model_id")
    precision = precision_at(rows, "label", "score", fractions, by="model_id")
    tops = precision.groupBy("model_id").agg(
        F.max(F.when(F.col("fraction") == fractions[0], F.col("precision"))).alias("precision_at_10pct"),
        F.max(F.when(F.col("fraction") == fractions[1], F.col("precision"))).alias("precision_at_20pct"),
    )
    order = F.create_map(*[x for i, name in enumerate(CANDIDATES) for x in (F.lit(name), F.lit(i))])
    board = (
        errors.join(auc, "model_id", "left")
        .join(direction, "model_id", "left")
        .join(tops, "model_id", "left")
        .withColumn("production_model", F.col("model_id") == F.lit(PRODUCTION_MODEL))
    )
    w = BUSINESS_WEIGHTS
    business = (
        F.lit(w["p10"]) * F.coalesce(F.col("precision_at_10pct"), F.lit(0.0))
        + F.lit(w["p20"]) * F.coalesce(F.col("precision_at_20pct"), F.lit(0.0))
        + F.lit(w["auc"]) * F.coalesce(F.col("auc"), F.lit(0.5))
        + F.lit(w["directional"]) * F.coalesce(F.col("directional_accuracy"), F.lit(0.0))
        + F.lit(w["production"]) * F.col("production_model").cast("double")
    )
    board = board.withColumn("business_score", business).withColumn("_order", order[F.col("model_id")])
    # At most four candidate rows: a global window is the right tool here.
    rank = F.row_number().over(Window.orderBy(F.col("business_score").desc(), F.col("_order").asc()))
    board = board.withColumn("rank", rank.cast("int")).withColumn("is_best", F.col("rank") == 1)
    return board.select(
        "model_id",
        "mae",
        "rmse",
        "mape",
        "smape",
        "r2",
        "forecast_bias",
        "auc",
        "directional_accuracy",
        "precision_at_10pct",
        "precision_at_20pct",
        "production_model",
        "business_score",
        "rank",
        "is_best",
    ).orderBy("rank")
