"""Alerts for returning customers: any order of arrival, late rows, and a stop between files."""

import itertools

from pyspark.sql import functions as F
from custrank.session import scratch_path
from custrank.sources.tables import TXN_HISTORY, TXN_RECENT
from custrank.streaming import reactivation


def test_a_late_row_moves_and_withdraws_alerts(spark):
    # Made-up transactions of two customers.
    history = spark.createDataFrame(
        [("T1", "A", "2025-01-01 10:00:00", "5", "Credit", "Completed", "web", None), ("T2", "B", "2025-01-01", "5", "Credit", "Failed", "web", None)],
        TXN_HISTORY,
    )
    folder, root = scratch_path(spark, "feed"), scratch_path(spark, "alerts")

    def arrive(*rows):
        columns = "transaction_id string, customer_id string, time string, status string"
        table = spark.createDataFrame(rows, columns).select(
            "transaction_id", "customer_id", F.col("time").cast("timestamp_ntz").alias("transaction_date"), F.lit(1.0).alias("amount"),
            F.lit("Debit").alias("transaction_type"), F.col("status").alias("transaction_status"), F.lit("web").alias("channel"),
            F.lit(None).cast("string").alias("narration"), F.lit("2026-06-30").cast("timestamp_ntz").alias("ingested_at"),
        )
        spark.createDataFrame(table.rdd, TXN_RECENT).coalesce(1).write.mode("append").parquet(f"{folder}/txn_recent.parquet")
        reactivation.run_reactivations(spark, folder, history, root)
        return sorted((r.customer_id, str(r.reactivated_at)[:10], str(r.previous_txn)[:10], r.gap_days) for r in reactivation.reactivations(spark, root).collect())

    first = arrive(("T3", "A", "2026-03-01 09:00:00", "Completed"), ("T4", "B", "2026-03-01 09:00:00", "Completed"))
    assert first == [("A", "2026-03-01", "2025-01-01", 423)]
    # A gap of 180 days and 23 hours is not over 180 whole days.
    assert arrive(("T5", "A", "2025-07-01 09:00:00", "COMPLETED")) == [("A", "2026-03-01", "2025-07-01", 243)]
    assert arrive(("T6", "A", "2025-10-01 09:00:00", "Completed"), ("T7", "B", "2025-10-01", "Pending")) == []


def test_periods_of_one_customer_join_in_any_order():
    day = reactivation.MICROS_PER_DAY
    new = [(0, 10 * day, False), (150 * day, 150 * day, True), (400 * day, 400 * day, True), (400 * day, 401 * day, False)]
    expected = [[0, 150 * day, False], [400 * day, 401 * day, True]]
    for order in itertools.permutations(new):
        assert reactivation.with_periods(reactivation.with_periods([], order[:2], 180), order[2:], 180) == expected
    # The late row closes the gap.
    assert reactivation.with_periods(expected, [(300 * day, 300 * day, True)], 180) == [[0, 401 * day, False]]
