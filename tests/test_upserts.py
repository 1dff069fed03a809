"""Current-state tables: one row per key, the newest version wins, re-running changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custrank.operators import accounts as acc
from custrank.operators import upsert as ups
from custrank.plans import jobs
from custrank.session import scratch_path


def test_account_current_keeps_a_latest_version(spark, odd_folder):
    raw = spark.read.parquet(f"{odd_folder}/account_master.parquet")
    current = jobs.account_current(spark, odd_folder)
    latest = raw.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.max("updated_at").alias("m"))
    assert current.count() == latest.count() == current.select("account_id").distinct().count()
    joined = current.join(latest, "account_id")
    assert joined.where(F.col("updated_at") != F.col("m")).count() == 0
    # Every kept row is an actual version from the export.
    assert current.subtract(raw.select(*current.columns)).count() == 0


def test_older_version_never_replaces_newer(spark):
    schema = "account_id string, customer_id string, account_type string, account_status string, balance double, opened_on date, updated_at timestamp_ntz"
    day = dt.date(2020, 1, 1)
    newer = spark.createDataFrame([("A1", "C1", "savings", "Active", 10.0, day, dt.datetime(2024, 1, 2))], schema)
    older = spark.createDataFrame([("A1", "C1", "savings", "Closed", 5.0, day, dt.datetime(2023, 1, 2))], schema)
    table = scratch_path(spark, "test_accounts")
    ups.merge_by_key(spark, table, newer, "account_id", acc.latest_account_versions)
    merged = ups.merge_by_key(spark, table, older, "account_id", acc.latest_account_versions).collect()
    assert [(r.account_status, r.balance) for r in merged] == [("Active", 10.0)]


def test_transaction_upsert_is_idempotent(spark, small_folder):
    history = spark.read.parquet(f"{small_folder}/txn_history.parquet")
    recent = spark.read.parquet(f"{small_folder}/txn_recent.parquet")
    table = scratch_path(spark, "test_upsert")
    ups.merge_by_key(spark, table, ups.history_as_current(history), "transaction_id", ups.latest_transactions)
    first = ups.merge_by_key(spark, table, ups.recent_as_current(recent), "transaction_id", ups.latest_transactions)
    again = ups.merge_by_key(spark, table, ups.recent_as_current(recent), "transaction_id", ups.latest_transactions)
    cols = list(ups.TRANSACTION_COLUMNS)
    assert first.select(cols).exceptAll(again.select(cols)).count() == 0
    assert again.select(cols).exceptAll(first.select(cols)).count() == 0
    ids = history.select("transaction_id").union(recent.select("transaction_id")).where("transaction_id is not null")
    assert first.count() == ids.distinct().count()
    recent_ids = recent.select("transaction_id").distinct()
    assert first.join(recent_ids, "transaction_id").where(F.col("origin") != "recent").count() == 0


ACCOUNTS = "account_id string, customer_id string, account_type string, account_status string, balance double, opened_on date, updated_at timestamp_ntz"


def account_rows(spark, ids, year, status="Active"):
    return spark.createDataFrame([(k, "C1", "savings", status, 1.0, None, dt.datetime(year, 1, 1)) for k in ids], ACCOUNTS)


def merge_accounts(spark, table, rows, **options):
    return ups.merge_by_key(spark, table, rows, "account_id", acc.latest_account_versions, **options)


def test_a_merge_leaves_other_buckets_alone(spark):
    table = scratch_path(spark, "test_buckets")
    ids = [f"A{k}" for k in range(200)]
    first = merge_accounts(spark, table, account_rows(spark, [*ids, None], 2020), buckets=16)
    before = set(first.inputFiles())
    assert first.count() == 200 and len(before) == 16
    # The number of buckets stays that of the first merge.
    second = merge_accounts(spark, table, account_rows(spark, ["A7", "A7"], 2021, "Closed"), buckets=5)
    assert len(before - set(second.inputFiles())) == 1 and len(second.inputFiles()) == 16
    assert {r.account_id: r.account_status for r in second.collect()} == {k: "Closed" if k == "A7" else "Active" for k in ids}
    assert set(merge_accounts(spark, table, account_rows(spark, [None], 2022)).inputFiles()) == set(second.inputFiles())


def test_a_failed_merge_loses_nothing(spark):
    table = scratch_path(spark, "test_failed_merge")
    merge_accounts(spark, table, account_rows(spark, ["A1", "A2"], 2020))

    def failing(rows):
        broken = F.when(F.col("account_id") == "A2", F.raise_error(F.lit("lost"))).otherwise(F.col("account_status"))
        return acc.latest_account_versions(rows).withColumn("account_status", broken.cast("string"))

    with pytest.raises(Exception, match="lost"):
        ups.merge_by_key(spark, table, account_rows(spark, ["A1", "A2"], 2021, "Closed"), "account_id", failing)
    after = merge_accounts(spark, table, account_rows(spark, ["A3"], 2021))
    assert sorted((r.account_id, r.account_status) for r in after.collect()) == [("A1", "Active"), ("A2", "Active"), ("A3", "Active")]


def test_merging_nothing_into_a_new_table(spark):
    table = scratch_path(spark, "test_empty_merge")
    assert merge_accounts(spark, table, account_rows(spark, [None], 2020)).count() == 0
    assert merge_accounts(spark, table, account_rows(spark, ["A1"], 2020)).count() == 1
