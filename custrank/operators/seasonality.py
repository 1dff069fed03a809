"""Monthly transaction activity and month-of-year patterns over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _monthly_base(clean: DataFrame) -> DataFrame:
    """Two-level aggregation: (month, customer) first, so a customer with very many rows sends
    one row per month to the final aggregate and the distinct count needs no expansion."""
    ts = F.col("transaction_date")
    per_customer = clean.groupBy(
        F.date_format(ts, "yyyy-MM").alias("period"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        "customer_id",
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    return per_customer


def seasonality_monthly(clean: DataFrame) -> DataFrame:
    monthly = _monthly_base(clean).groupBy("period", "year", "month").agg(
        F.sum("rows").cast("bigint").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.count("customer_id").alias("active_customers"),
    )
    monthly = monthly.withColumn("average_amount", F.col("total_amount") / F.col("transaction_count"))
    # One row per calendar month present (about 12 per year): a global window over it is small.
    rolling = Window.orderBy("period").rowsBetween(-2, 0)
    return monthly.select(
        "period",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "transaction_count",
        "total_amount",
        "average_amount",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.avg("total_amount").over(rolling).alias("rolling_3m_amount"),
    ).orderBy("period")


def seasonality_pattern(monthly: DataFrame) -> DataFrame:
    return (
        monthly.groupBy("month")
        .agg(
            F.avg("total_amount").alias("avg_total_amount"),
            F.avg(F.col("transaction_count").cast("double")).alias("avg_transaction_count"),
        )
        .orderBy("month")
    )


def recent_months(monthly: DataFrame, k: int = 48) -> DataFrame:
    """The latest k months, oldest first."""
    return monthly.orderBy(F.col("period").desc()).limit(k).orderBy("period")


def monthly_active_customers_approx(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct customers per month (mergeable sketch, no distinct shuffle)."""
    ts = F.col("transaction_date")
    return (
        clean.groupBy(F.date_format(ts, "yyyy-MM").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.approx_count_distinct("customer_id", relative_error).alias("approx_active_customers"),
        )
        .orderBy("period")
    )
