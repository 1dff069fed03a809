"""Checks of the raw transaction exports against each other and against the customer profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.functions.parsing import lower_equals, parse_export_timestamp, parse_plain_decimal
from custrank.operators.transactions import TEXT_COLUMNS, is_late

COMPARED_COLUMNS = ("customer_id", "transaction_date", "amount", *TEXT_COLUMNS)
# Characters of ISO text that state the month, the day and the second.
MONTH, DAY, SECOND = 7, 10, 19


def typed_export(export: DataFrame, *keep: str) -> DataFrame:
    """Every row with its date and amount typed, null where they cannot be read. ``day_only`` tells
    dates exported without a time; ``is_clean`` tells the rows that cleaning keeps."""
    types = dict(export.dtypes)
    date, amount = F.col("transaction_date"), F.col("amount")
    typed = export.select(
        "transaction_id",
        "customer_id",
        (parse_export_timestamp(date) if types["transaction_date"] == "string" else date).alias("transaction_date"),
        (parse_plain_decimal(amount) if types["amount"] == "string" else amount).alias("amount"),
        *TEXT_COLUMNS,
        *keep,
        (F.length(date.cast("string")) == DAY).alias("day_only"),
    )
    kept = F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    return typed.withColumn("is_clean", kept & lower_equals(F.col("transaction_status"), "completed"))


def _differs(name: str) -> Column:
    fed, held = F.col(f"fed.{name}"), F.col(f"held.{name}")
    if name == "transaction_date":
        # Text of timestamps, so that no time zone takes part.
        digits = F.when(F.col("held.day_only"), DAY).otherwise(SECOND)
        fed, held = (F.left(moment.cast("string"), digits) for moment in (fed, held))
    return ~fed.eqNullSafe(held)


def feed_reconciliation(history: DataFrame, recent: DataFrame) -> DataFrame:
    """How the feed's transactions compare with the history export.

    Covers every feed transaction that the history also holds or that happened before the
    feed's first day. The latest delivery of a feed transaction is the one compared. History
    rows of one id are copies, so any one stands for them. ``clean_rows`` counts the rows of
    both exports that cleaning keeps: above 1, the transaction is counted more than once.
    """
    row = F.struct(*COMPARED_COLUMNS, "day_only")
    fed = typed_export(recent, "ingested_at").groupBy("transaction_id").agg(
        F.max_by(row, "ingested_at").alias("fed"), F.count_if("is_clean").alias("fed_clean")
    )
    held = typed_export(history).groupBy("transaction_id").agg(
        F.first(row).alias("held"), F.count_if("is_clean").alias("held_clean")
    )
    both = fed.join(held, "transaction_id", "left")
    missing = F.col("held").isNull()
    names = F.array_compact(F.array(*[F.when(_differs(name), F.lit(name)) for name in COMPARED_COLUMNS]))
    differing = F.when(missing, F.array().cast("array<string>")).otherwise(names)
    return (
        both.where(~missing | is_late(F.col("fed.transaction_date")))
        .withColumn("differing_columns", differing)
        .select(
            "transaction_id",
            F.when(missing, "missing_in_history")
            .when(F.size("differing_columns") > 0, "different")
            .otherwise("equal")
            .alias("outcome"),
            "differing_columns",
            (F.col("fed_clean") + F.coalesce("held_clean", F.lit(0))).alias("clean_rows"),
        )
    )


def data_quality_trend(customers: DataFrame, history: DataFrame, recent: DataFrame) -> DataFrame:
    """Per export and month of the transactions ('undated' without a readable date): rows and how
    many of them have no customer, an unknown one, no usable amount, no completed status or a repeated id.

    Rows are counted per customer before the customers are looked up, so one that holds a
    large share of all rows is a few rows in the join.
    """
    rows = typed_export(history).withColumn("source", F.lit("history")).unionByName(
        typed_export(recent).withColumn("source", F.lit("recent"))
    )
    month = F.coalesce(F.left(F.col("transaction_date").cast("string"), F.lit(MONTH)), F.lit("undated"))
    rows = rows.withColumn("period", month)
    per_customer = rows.groupBy("source", "period", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount").isNull()).alias("unusable_amount"),
        F.count_if(~lower_equals(F.col("transaction_status"), "completed")).alias("not_completed"),
    )
    known = customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    no_customer = F.col("customer_id").isNull()
    counts = per_customer.join(known, "customer_id", "left").groupBy("source", "period").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(no_customer, F.col("rows")).otherwise(0)).alias("null_customer"),
        F.sum(F.when(~no_customer & F.col("known").isNull(), F.col("rows")).otherwise(0)).alias("unknown_customer"),
        F.sum("unusable_amount").alias("unusable_amount"),
        F.sum("not_completed").alias("not_completed"),
    )
    ids = rows.groupBy("source", "period").agg(F.count_distinct("transaction_id").alias("ids"))
    return counts.join(ids, ["source", "period"]).select(
        *counts.columns, (F.col("rows") - F.col("ids")).alias("repeated_rows")
    )
