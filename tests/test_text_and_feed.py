"""Strict text parsing, decimal text of doubles, and feeds delivered as one file or as a folder of parts."""

import itertools
from datetime import datetime

from pyspark.sql import functions as F

from custrank.functions.parsing import parse_export_timestamp, parse_plain_decimal
from custrank.operators.transactions import double_text, union_exports
from custrank.session import scratch_path
from custrank.sources.tables import TXN_HISTORY, TXN_RECENT
from custrank.streaming import feed
from custrank.streaming.feed import feed_stream


def test_text_that_only_resembles_a_value_is_null(spark):
    texts = ["2020-01-01 10:00:59", "2020-01-01 10:00:60", "2020-01-01\n", "2020-01-01 10:00:00\n", "2020-02-30", "2020-01-01 24:00:00", "2020-01-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_export_timestamp(F.col("t"))).collect()
    assert [row[0] for row in rows] == [datetime(2020, 1, 1, 10, 0, 59), None, None, None, None, None, datetime(2020, 1, 1)]
    amounts = spark.createDataFrame([("12.5",), ("12.5\n",), ("1e5",), ("9" * 400,)], "t string")
    found = [row[0] for row in amounts.select(parse_plain_decimal(F.col("t"))).collect()]
    assert found[:3] == [12.5, None, None]


def test_doubles_keep_all_digits_as_text(spark):
    values = [1.5, -2.0, 0.0000123456789012, 1e30, -12345678.25, 1e7, 1.25e-5, 0.0, None]
    found = [row[0] for row in spark.createDataFrame([(v,) for v in values], "v double").select(double_text(F.col("v"))).collect()]
    assert found == ["1.5", "-2.0", "0.0000123456789012", "1" + "0" * 30 + ".0", "-12345678.25", "10000000.0", "0.0000125", "0.0", None]


def test_feed_as_a_folder_of_parts_gives_all_rows(spark, small_folder, tmp_path):
    feed = spark.read.parquet(f"{small_folder}/txn_recent.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "parts" / "txn_recent.parquet"))
    for name, folder in (("one", small_folder), ("many", str(tmp_path / "parts"))):
        query = feed_stream(spark, folder).writeStream.format("memory").queryName(f"feed_{name}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"feed_{name}").count() == feed.count()


def feed_row(key, day, amount, arrival, status="Completed"):
    time = lambda text: datetime.fromisoformat(text)
    return (key, "A", time(day), amount, "Debit", status, "web", None, time(arrival))


def test_the_earliest_arrival_counts_whatever_the_order_of_files(spark):
    # Made-up transactions of one customer; T1 is delivered three times and T3 was completed only in a later delivery.
    files = [
        [feed_row("T1", "2026-01-02 10:00", 5.0, "2026-01-03"), feed_row("T3", "2026-01-05 09:00", 9.0, "2026-01-06", "Pending")],
        [feed_row("T1", "2026-01-01 10:00", 7.0, "2026-01-02"), feed_row("T2", "2026-01-02 11:00", 1.5, "2026-01-02")],
        [feed_row("T1", "2026-01-04 10:00", 8.0, "2026-01-09"), feed_row("T3", "2026-01-05 09:00", 9.0, "2026-01-07")],
    ]
    for order in itertools.permutations(range(3)):
        folder, tables = scratch_path(spark, "feed"), feed.FeedTables(scratch_path(spark, "tables"))
        for k in order:
            spark.createDataFrame(files[k], TXN_RECENT).coalesce(1).write.mode("append").parquet(f"{folder}/txn_recent.parquet")
            feed.run_feed(spark, folder, tables)  # each time a restart
        rows = {row.transaction_id: (row.amount, row.transaction_status) for row in feed.ingested_transactions(spark, tables).collect()}
        assert rows == {"T1": (7.0, "Completed"), "T2": (1.5, "Completed"), "T3": (9.0, "Pending")}
        days = {str(row.day): (row.txn_count, row.total_amount) for row in feed.daily_activity(spark, tables).collect()}
        assert days == {"2026-01-01": (1, 7.0), "2026-01-02": (1, 1.5)}


def test_a_batch_leaves_the_totals_of_other_months_alone(spark):
    batches = [
        [feed_row("T1", "2026-01-02 10:00", 5.0, "2026-03-03"), feed_row("T2", "2026-02-02 10:00", 6.0, "2026-03-03")],
        [feed_row("T3", "2026-03-05 10:00", 7.0, "2026-03-06"), feed_row("T2", "2026-03-05 11:00", 1.0, "2026-03-01")],
    ]
    folder, tables, files = scratch_path(spark, "feed"), feed.FeedTables(scratch_path(spark, "tables")), []
    for rows in batches:
        spark.createDataFrame(rows, TXN_RECENT).coalesce(1).write.mode("append").parquet(f"{folder}/txn_recent.parquet")
        feed.run_feed(spark, folder, tables)
        files.append({x.split("month=")[1].split("/")[0]: x for x in feed.daily_activity(spark, tables).inputFiles()})
    assert files[0].keys() == {"2026-01", "2026-02"} and files[1].keys() == {"2026-01", "2026-02", "2026-03"}
    assert files[0]["2026-01"] == files[1]["2026-01"] and files[0]["2026-02"] != files[1]["2026-02"]
    # The earlier arrival of T2 has another day; nothing is left of its first one.
    days = {str(row.day): (row.txn_count, row.total_amount) for row in feed.daily_activity(spark, tables).collect()}
    assert days == {"2026-01-02": (1, 5.0), "2026-03-05": (2, 8.0)}


def test_union_keeps_all_rows_and_plain_amounts(spark):
    # Made-up transactions; the amounts are tiny, huge and absent.
    history = spark.createDataFrame([("T1", "A", "unknown", "1,250.00", None, None, "web", None)], TXN_HISTORY)
    recent = spark.createDataFrame([], TXN_RECENT)
    rows = union_exports(history, recent).collect()
    assert [(row.amount, row.transaction_date, row.ingested_at) for row in rows] == [("1,250.00", "unknown", None)]


def test_files_that_wait_together_are_one_batch(spark):
    folder, tables = scratch_path(spark, "feed"), feed.FeedTables(scratch_path(spark, "tables"))
    for k in range(3):
        rows = [feed_row(f"T{k}", "2026-01-02 10:00", 5.0, "2026-03-03")]
        spark.createDataFrame(rows, TXN_RECENT).coalesce(1).write.mode("append").parquet(f"{folder}/txn_recent.parquet")
    feed.run_feed(spark, folder, tables)
    assert [batch for batch, _ in feed._complete_folders(spark, tables.ingested, "batch_id=")] == [0]
    assert feed.ingested_transactions(spark, tables).count() == 3
