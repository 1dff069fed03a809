"""Transactions far larger than the customer's usual ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrank.functions.parsing import lower_equals

DAYS = 365
FACTOR = 10
LEAST_EARLIER = 5


def unusual_transactions(
    transactions: DataFrame, *, factor: float = FACTOR, least_earlier: int = LEAST_EARLIER, days: int = DAYS
) -> DataFrame:
    """Completed transactions of at least ``factor`` times the customer's mean amount in the ``days`` before.

    ``transactions`` has one row for each transaction_id. The time before a transaction has three pieces: its own
    day up to its time, the whole days before, and the end of the first day. The two days that count
    in part are looked at one by one, and whole days are summed first. So no task has to hold all
    transactions of a customer, only those of one day, or one row for each of the customer's days.
    """
    rows = transactions.where(
        F.col("customer_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & lower_equals(F.col("transaction_status"), "completed")
        & (F.col("amount") > 0)
        & (F.col("amount") < float("inf"))
    )
    day = F.to_date("transaction_date")
    rows = rows.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        day.alias("day"),
        F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), F.col("transaction_date")).alias("time"),
    )

    # Each transaction also looks, without an amount of its own, at the same time of the first day of its year.
    looks = F.array(
        F.struct("day", F.col("amount").alias("counted")),
        F.struct(F.date_sub("day", days).alias("day"), F.lit(None).cast("double").alias("counted")),
    )
    entries = rows.select("transaction_id", "customer_id", "time", F.explode(looks).alias("look"))
    entries = entries.select("transaction_id", "customer_id", "time", "look.*")
    one_day = Window.partitionBy("customer_id", "day").orderBy("time")
    before, since = one_day.rangeBetween(Window.unboundedPreceding, -1), one_day.rangeBetween(0, Window.unboundedFollowing)
    in_part = lambda total: F.when(F.col("counted").isNotNull(), total.over(before)).otherwise(total.over(since))
    edges = entries.select("transaction_id", in_part(F.count("counted")).alias("n"), in_part(F.sum("counted")).alias("total"))
    edges = edges.where("n > 0").groupBy("transaction_id").agg(F.sum("n").alias("edge_n"), F.sum("total").alias("edge_total"))

    daily = rows.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    earlier_days = Window.partitionBy("customer_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, -1)
    daily = daily.select(
        "customer_id", "day", F.sum("n").over(earlier_days).alias("days_n"), F.sum("total").over(earlier_days).alias("days_total")
    )

    found = rows.join(daily, ["customer_id", "day"]).join(edges, "transaction_id", "left")
    sum_of = lambda name: F.coalesce(f"days_{name}", F.lit(0)) + F.coalesce(f"edge_{name}", F.lit(0))
    found = found.withColumns({"earlier_transactions": sum_of("n"), "earlier_total": sum_of("total")})
    found = found.where(F.col("earlier_transactions") >= max(1, least_earlier))
    found = found.withColumn("usual_amount", F.col("earlier_total") / F.col("earlier_transactions"))
    return found.where(F.col("amount") >= factor * F.col("usual_amount")).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        "earlier_transactions",
        "usual_amount",
        (F.col("amount") / F.col("usual_amount")).alias("times_usual"),
    )
