"""Expected value, 0-100 percentile lead scores, lead classes and fallback reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, RankingConfig
from custrank.operators.rank import with_average_rank

SCORE_COLUMNS = (
    "customer_id",
    "predicted_cltv",
    "predicted_propensity",
    "expected_value",
    "lead_score",
    "lead_category",
)


def activity_prediction_columns() -> list[Column]:
    """Rule-based predictions from recent activity, used when no trained model is at hand and as
    the transparent benchmark the trained models are compared with: value = last-year spend
    (never negative), propensity = active_days / (active_days + 2)."""
    spend = F.col("total_txn_amt_365")
    days = F.col("active_days_365").cast("double")
    return [
        F.when(spend > 0, spend).otherwise(F.lit(0.0)).alias("predicted_cltv"),
        (days / (days + F.lit(2.0))).alias("predicted_propensity"),
    ]


def activity_predictions(features: DataFrame) -> DataFrame:
    """(customer_id, predicted_cltv, predicted_propensity) by ``activity_prediction_columns``."""
    return features.select("customer_id", *activity_prediction_columns())


def expected_value(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("expected_value", F.col("predicted_cltv") * F.col("predicted_propensity"))


def lead_category(score: Column, config: RankingConfig = DEFAULT_CONFIG) -> Column:
    """Cold up to 29, Medium 30..69, Hot from 70 (right-closed bins)."""
    return (
        F.when(score >= config.hot_from, F.lit("Hot"))
        .when(score >= config.medium_from, F.lit("Medium"))
        .when(score.isNotNull(), F.lit("Cold"))
    )


def percentile_score(df: DataFrame, value: str, *, out: str = "lead_score") -> DataFrame:
    """``out`` = round-half-even(100 * average rank / n) as int in 0..100; 50 for all when every value is equal."""
    ranked = with_average_rank(df, value, out="_avg_rank")
    score = F.when(F.col("distinct_values") <= 1, F.lit(50.0)).otherwise(
        F.rint(F.lit(100.0) * F.col("_avg_rank") / F.col("n"))
    )
    clipped = F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)).cast("int")
    return ranked.withColumn(out, clipped).drop("_avg_rank", "n", "distinct_values")


def lead_scores(predictions: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Predictions (customer_id, predicted_cltv, predicted_propensity) -> ranked lead scores."""
    scored = percentile_score(expected_value(predictions), "expected_value")
    return scored.withColumn("lead_category", lead_category(F.col("lead_score"), config)).select(*SCORE_COLUMNS)


FALLBACK_RULES = (
    "no_transactions_in_last_365d",
    "stale_transaction_activity",
    "no_active_account",
    "missing_income",
    "missing_risk_score",
    "low_risk_score",
)


def fallback_reason_column(config: RankingConfig = DEFAULT_CONFIG) -> Column:
    """Ordered '; '-joined reasons why a score may be unreliable, or 'no_issue_detected',
    from the columns of a feature row."""
    income = F.col("annual_income")
    risk = F.col("risk_score")
    reasons = [
        F.when(F.col("txn_count_365") == 0, F.lit("no_transactions_in_last_365d")),
        F.when(F.col("recency_days") > config.stale_after_days, F.lit("stale_transaction_activity")),
        F.when(F.col("active_account_count") == 0, F.lit("no_active_account")),
        F.when(income.isNull() | (income <= 0), F.lit("missing_income")),
        F.when(risk.isNull(), F.lit("missing_risk_score")).when(
            risk < config.low_risk_score, F.lit("low_risk_score")
        ),
    ]
    joined = F.concat_ws("; ", *reasons)
    return F.when(joined == "", F.lit("no_issue_detected")).otherwise(joined)


def fallback_reasons(features: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """(customer_id, fallback_reasons) per feature row."""
    return features.select("customer_id", fallback_reason_column(config).alias("fallback_reasons"))
