"""Point-in-time customer feature tables.

The profile table is reduced to one row per customer and left-joined to three
per-customer aggregates (activity, accounts, labels). Each side is grouped by
``customer_id`` before the join, so every join is one-to-one and, since all
sides are hash-partitioned on the same key, the joins add no exchange beyond
the aggregations themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, RankingConfig
from custrank.operators.accounts import account_features
from custrank.operators.transactions import (
    customer_activity,
    day_parts,
    future_labels,
    in_window,
    in_windows,
    revenue_labels,
    transaction_features,
    whole_days,
)
from custrank.functions.parsing import non_negative, whole_days_between
from custrank.sources.tables import CUSTOMER_PROFILES

PROFILE_COLUMNS = tuple(f.name for f in CUSTOMER_PROFILES.fields)

ZERO_FILLED = {
    "total_txn_amt_365": 0.0,
    "txn_count_365": 0,
    "avg_txn_amt_365": 0.0,
    "max_txn_amt_365": 0.0,
    "credit_txn_count_365": 0,
    "debit_txn_count_365": 0,
    "active_days_365": 0,
    "account_count": 0,
    "active_account_count": 0,
    "dormant_account_count": 0,
    "closed_account_count": 0,
    "total_balance": 0.0,
    "avg_balance": 0.0,
}

FEATURE_TABLE_COLUMNS = PROFILE_COLUMNS + (
    "total_txn_amt_365",
    "txn_count_365",
    "avg_txn_amt_365",
    "max_txn_amt_365",
    "credit_txn_count_365",
    "debit_txn_count_365",
    "active_days_365",
    "first_txn",
    "last_txn",
    "account_count",
    "active_account_count",
    "dormant_account_count",
    "closed_account_count",
    "total_balance",
    "avg_balance",
    "recency_days",
    "tenure_days",
    "age",
    "lead_age_days",
)


def distinct_profiles(customers: DataFrame) -> DataFrame:
    """One row per customer. Profile rows that share a customer_id are exact copies of each other,
    so keeping one per id equals a full-row distinct while hash-partitioning on the join key."""
    return customers.dropDuplicates(["customer_id"])


def derived_features(snapshot: Column, config: RankingConfig = DEFAULT_CONFIG) -> list[Column]:
    """Days and years between a customer's dates and the ``snapshot`` day."""
    midnight = snapshot.cast("timestamp_ntz")
    recency = non_negative(whole_days_between(F.col("last_txn"), midnight))
    tenure = non_negative(whole_days_between(F.col("first_txn"), midnight))
    return [
        F.coalesce(recency, F.lit(config.lookback_days + 1)).cast("int").alias("recency_days"),
        F.coalesce(tenure, F.lit(0)).cast("int").alias("tenure_days"),
        F.floor(F.datediff(snapshot, F.col("dob")) / F.lit(365)).cast("double").alias("age"),
        non_negative(F.datediff(snapshot, F.col("date_of_lead"))).cast("int").alias("lead_age_days"),
    ]


def customer_features(
    customers: DataFrame,
    accounts: DataFrame,
    clean: DataFrame,
    snapshot: dt.date | None,
    *,
    with_target: bool,
    config: RankingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Feature table at ``snapshot``; with future labels when ``with_target``."""
    profiles = distinct_profiles(customers)
    for name, field in ((f.name, f) for f in CUSTOMER_PROFILES.fields):
        if name not in profiles.columns:
            profiles = profiles.withColumn(name, F.lit(None).cast(field.dataType))
    activity = transaction_features(clean, snapshot, config.lookback_days)
    accounts_agg = account_features(accounts)
    joined = profiles.join(activity, "customer_id", "left").join(accounts_agg, "customer_id", "left")
    if with_target:
        joined = joined.join(future_labels(clean, snapshot, config.horizon_days), "customer_id", "left")
    joined = joined.fillna(ZERO_FILLED)

    day = F.lit(snapshot).cast("date")
    derived = derived_features(day, config)
    base = [F.col(c) for c in FEATURE_TABLE_COLUMNS[: -len(derived)]]
    labels = []
    if with_target:
        labels = [
            F.coalesce(F.col("future_revenue_12m"), F.lit(0.0)).alias("future_revenue_12m"),
            F.coalesce(F.col("converted_12m"), F.lit(0)).cast("int").alias("converted_12m"),
        ]
    window_days = config.horizon_days if with_target else 0
    return joined.select(
        *base,
        *derived,
        *labels,
        day.cast("string").alias("snapshot_date"),
        F.lit(window_days).cast("int").alias("target_window_days"),
    )


def month_starts(latest: dt.date | None, months: int = 12) -> list[dt.date]:
    """The latest first days of a month up to ``latest``, newest first; none without it."""
    if latest is None:
        return []
    newest = latest.year * 12 + latest.month - 1
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(newest, newest - months, -1)]


def by_date(rows: DataFrame, out: str) -> DataFrame:
    """Rows unique in customer and ``snapshot_date`` as one map per customer, from the date to the other columns."""
    others = [name for name in rows.columns if name not in ("customer_id", "snapshot_date")]
    entries = F.collect_list(F.struct("snapshot_date", F.struct(*others)))
    return rows.groupBy("customer_id").agg(F.map_from_entries(entries).alias(out))


def feature_backfill(
    customers: DataFrame,
    accounts: DataFrame,
    clean: DataFrame,
    snapshots: Iterable[dt.date],
    config: RankingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Numeric features and labels of every customer at each of the ``snapshots`` (repeated dates count once).

    Transactions are summed by day and brought together by customer before they are repeated for the dates whose
    windows hold them, so that no shuffle grows with the number of dates.
    Account columns are the same at every date, as in ``customer_features``.
    """
    dates = sorted(set(snapshots))
    parts = day_parts(clean).repartition("customer_id")
    activity = whole_days(in_windows(parts, dates, -config.lookback_days, 0), "snapshot_date")
    activity = customer_activity(activity, "snapshot_date")
    labels = revenue_labels(in_windows(parts, dates, 0, config.horizon_days), "snapshot_date")
    days = F.array(*map(F.lit, dates)).cast("array<date>")
    # The joins come first, while there is one row per customer; then one per customer and date.
    rows = distinct_profiles(customers).join(account_features(accounts), "customer_id", "left")
    rows = rows.join(by_date(activity, "_activity"), "customer_id", "left").join(by_date(labels, "_labels"), "customer_id", "left")
    rows = rows.withColumn("snapshot_date", F.explode(days))
    rows = rows.withColumns({name: F.col(name)[F.col("snapshot_date")] for name in ("_activity", "_labels")})
    rows = rows.select("*", "_activity.*", "_labels.*").drop("_activity", "_labels")
    rows = rows.fillna({**ZERO_FILLED, "future_revenue_12m": 0.0, "converted_12m": 0})
    rows = rows.select("*", *derived_features(F.col("snapshot_date"), config))
    return rows.select("snapshot_date", "customer_id", *config.numeric_features, "future_revenue_12m", "converted_12m")


def lead_capture_features(customers: DataFrame, clean: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each lead's activity in the lookback window before the day it was captured, and its 30-day outcome.

    Leads without a date are left out. Transactions are summed by day before the join, so that
    a customer with very many of them brings at most two rows for each day into it.
    """
    leads = distinct_profiles(customers).where(F.col("date_of_lead").isNotNull())
    leads = leads.select("customer_id", "date_of_lead", "dob", F.col("converted_30d").cast("int").alias("converted_30d"))
    before_capture = in_window(F.col("first_txn"), F.col("date_of_lead"), -config.lookback_days, 0)
    parts = day_parts(clean).join(leads.select("customer_id", "date_of_lead"), "customer_id").where(before_capture)
    activity = [name for name in FEATURE_TABLE_COLUMNS if name.endswith("_365")]
    rows = leads.join(customer_activity(whole_days(parts)), "customer_id", "left")
    rows = rows.fillna({name: ZERO_FILLED[name] for name in activity})
    recency_and_tenure = derived_features(F.col("date_of_lead"), config)[:2]
    return rows.select("customer_id", "date_of_lead", *activity, *recency_and_tenure, "converted_30d")
