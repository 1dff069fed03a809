"""Customers followed by the month of their first transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_value(clean: DataFrame) -> DataFrame:
    """Per cohort and month with activity: active customers, their amount, and the value per customer so far.

    Transactions are summed by customer and month first. Later steps see at most one row for each month
    of a customer, however many transactions that customer has.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    monthly = clean.groupBy("customer_id", month).agg(F.sum("amount").alias("amount"))
    monthly = monthly.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = monthly.groupBy("first_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("amount")
    )
    # One row for each month of a cohort. In its first month all of its customers are active.
    so_far = Window.partitionBy("first_month").orderBy("month")
    customers = F.first("active_customers").over(so_far)
    return cohorts.select(
        F.date_format("first_month", "yyyy-MM").alias("cohort"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
        customers.alias("customers"),
        "active_customers",
        "amount",
        (F.sum("amount").over(so_far) / customers).alias("value_per_customer"),
    )
