"""Residual diagnostics of the value prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.operators.rank import exact_median_of

# Right-closed absolute-error buckets: upper bound and name.
ERROR_BUCKETS = ((25_000.0, "low"), (75_000.0, "moderate"), (150_000.0, "high"))
EXTREME = "extreme"


def error_bucket(absolute_error: Column) -> Column:
    expr = None
    for bound, name in ERROR_BUCKETS:
        expr = (F.when if expr is None else expr.when)(absolute_error <= bound, F.lit(name))
    return expr.when(absolute_error.isNotNull(), F.lit(EXTREME))


def residual_records(
    predictions: DataFrame,
    actual: str = "actual_future_revenue_12m",
    predicted: str = "predicted_cltv",
) -> DataFrame:
    residual = F.col(actual) - F.col(predicted)
    return predictions.select(
        "customer_id",
        F.col(actual).alias("actual_future_revenue_12m"),
        F.col(predicted).alias("predicted_cltv"),
        residual.alias("residual"),
        F.abs(residual).alias("absolute_error"),
        error_bucket(F.abs(residual)).alias("error_bucket"),
    )


def residual_summary(records: DataFrame) -> DataFrame:
    """Mean and exact median residual, MAE, sample std, share of positive residuals, extreme count."""
    stats = records.agg(
        F.avg("residual").alias("mean_residual"),
        F.avg("absolute_error").alias("mean_absolute_error"),
        F.stddev_samp("residual").alias("residual_std"),
        F.avg((F.col("residual") > 0).cast("double")).alias("positive_bias_rate"),
        F.count_if(F.col("error_bucket") == EXTREME).alias("extreme_error_count"),
    )
    median = exact_median_of(records, "residual").select(F.col("median").alias("median_residual"))
    # Both sides are single rows.
    return stats.crossJoin(median).select(
        "mean_residual",
        "median_residual",
        "mean_absolute_error",
        "residual_std",
        "positive_bias_rate",
        "extreme_error_count",
    )


def error_distribution(records: DataFrame) -> DataFrame:
    return (
        records.where(F.col("error_bucket").isNotNull())
        .groupBy(F.col("error_bucket").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("bucket")
    )
