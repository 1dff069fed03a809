"""Composite outreach risk, confidence, risk class and alert per scored customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, RankingConfig
from custrank.functions.parsing import clip

RISK_COLUMNS = (
    "customer_id",
    "lead_score",
    "lead_category",
    "predicted_propensity",
    "expected_value",
    "risk_score_composite",
    "risk_category",
    "confidence_score",
    "alert",
    "fallback_reasons",
)
# Risk class lower bounds, highest first.
RISK_CLASSES = (("High", 70.0), ("Medium", 40.0))
ALERTS = {
    "review": "Review before outreach",
    "prioritize": "Prioritize outreach",
    "monitor": "Monitor",
}


def risk_components(joined: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds the five risk components to scores joined with recency, accounts and credit score."""
    recency = F.coalesce(F.col("recency_days").cast("double"), F.lit(0.0))
    active = F.coalesce(F.col("active_account_count"), F.lit(0))
    credit = F.coalesce(F.col("risk_score"), F.lit(config.neutral_risk_score))
    uncertainty = F.lit(1.0) - F.lit(2.0) * F.abs(F.col("predicted_propensity") - F.lit(0.5))
    return joined.select(
        "*",
        (clip(recency, 0.0, 365.0) / F.lit(365.0) * F.lit(25.0)).alias("recency_risk"),
        F.when(active <= 0, F.lit(20.0)).otherwise(F.lit(0.0)).alias("account_risk"),
        F.when(credit < config.low_risk_score, F.lit(20.0)).otherwise(F.lit(0.0)).alias("credit_risk"),
        (clip(uncertainty, 0.0, 1.0) * F.lit(25.0)).alias("uncertainty_risk"),
        F.when(F.col("lead_score") < config.medium_from, F.lit(10.0)).otherwise(F.lit(0.0)).alias("score_risk"),
    )


def risk_category(composite: F.Column) -> F.Column:
    expr = None
    for name, bound in RISK_CLASSES:
        expr = (F.when if expr is None else expr.when)(composite >= bound, F.lit(name))
    return expr.otherwise(F.lit("Low"))


def risk_signals(
    scores: DataFrame,
    features: DataFrame,
    reasons: DataFrame | None = None,
    config: RankingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Scores left-joined to features and fallback reasons -> composite risk, confidence, class, alert.

    A feature table that already carries ``fallback_reasons`` supplies them in
    the same join; a separate ``reasons`` table is joined on its own.
    """
    carried = ["fallback_reasons"] if "fallback_reasons" in features.columns and reasons is None else []
    side = features.select("customer_id", "recency_days", "active_account_count", "risk_score", *carried)
    joined = scores.join(side, "customer_id", "left")
    if reasons is not None:
        joined = joined.join(reasons.select("customer_id", "fallback_reasons"), "customer_id", "left")
    elif not carried:
        joined = joined.withColumn("fallback_reasons", F.lit(None).cast("string"))
    parts = risk_components(joined, config)
    total = (
        F.col("recency_risk")
        + F.col("account_risk")
        + F.col("credit_risk")
        + F.col("uncertainty_risk")
        + F.col("score_risk")
    )
    composite = clip(total, 0.0, 100.0)
    signals = parts.withColumn("risk_score_composite", composite)
    signals = signals.withColumn("risk_category", risk_category(F.col("risk_score_composite")))
    signals = signals.withColumn("confidence_score", F.lit(100.0) - F.col("risk_score_composite"))
    alert = (
        F.when(F.col("risk_category") == "High", F.lit(ALERTS["review"]))
        .when(F.col("lead_category") == "Hot", F.lit(ALERTS["prioritize"]))
        .otherwise(F.lit(ALERTS["monitor"]))
    )
    return signals.withColumn("alert", alert).select(*RISK_COLUMNS)


def risk_order() -> list[F.Column]:
    """Riskiest first."""
    return [F.col("risk_score_composite").desc(), F.col("expected_value").desc(), F.col("customer_id").asc()]


def risk_summary(signals: DataFrame) -> DataFrame:
    return signals.agg(
        F.avg("risk_score_composite").alias("overall_risk_score"),
        F.avg("confidence_score").alias("average_confidence"),
        F.count_if(F.col("risk_category") == "High").alias("high_risk_customers"),
        F.count_if(F.col("risk_category") == "Medium").alias("medium_risk_customers"),
        F.count_if(F.col("risk_category") == "Low").alias("low_risk_customers"),
    )


def top_risk_alerts(signals: DataFrame, k: int = 8) -> DataFrame:
    """The k riskiest rows with their 1-based position (a bounded top-k, no global sort)."""
    return top_k(signals, risk_order(), k).select("position", *RISK_COLUMNS)


def risk_distribution(signals: DataFrame, first: int | None = None) -> DataFrame:
    """Customers per risk class; over the first ``first`` rows in risk order when given."""
    rows = signals if first is None else top_k(signals, risk_order(), first)
    return rows.groupBy("risk_category").agg(F.count(F.lit(1)).alias("customers"))


def top_k(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """First k rows in ``order`` with ``position`` 1..k.

    ``orderBy().limit(k)`` is planned as a per-partition top-k and a merge of
    at most k rows per partition; the numbering window then sees k rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
