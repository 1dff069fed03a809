"""Customers who transact again after a long quiet time, watched on the recent feed.

The state of a customer is a short list of active periods: runs of transactions without a
quiet time between them. Ten years hold at most twenty. A reactivation is the start of a
period that has another before it. A late transaction can extend or join periods, which
moves or withdraws an alert; since periods are unions, the order of arrival does not matter.

Spark keeps the state and its progress in the stream's checkpoint. Each micro-batch writes
the alerts that it raises or withdraws to a folder of its own; a batch that is repeated after
a failure gives the same rows again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from custrank.functions.parsing import MICROS_PER_DAY
from custrank.operators.transactions import kept_history, kept_recent
from custrank.sources.tables import path_exists
from custrank.streaming.feed import feed_stream

QUIET_DAYS = 180
# Times in microseconds; ``fed``: whether the first transaction occurs in the feed.
PERIOD = "customer_id string, first long, last long, fed boolean"
CHANGE = "customer_id string, reactivated_at long, previous_txn long, stands boolean"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), time)


def from_micros(value: Column) -> Column:
    return F.timestamp_add("MICROSECOND", value, F.expr(EPOCH))


def joined_periods(periods: pd.DataFrame, quiet_days: int) -> pd.DataFrame:
    """The periods of each customer in order, those joined that no quiet time separates."""
    rows = periods.sort_values(["customer_id", "first"], ignore_index=True)
    customer = rows["customer_id"]
    until = rows.groupby("customer_id")["last"].cummax().groupby(customer).shift()
    begins = until.isna() | (rows["first"] - until >= (quiet_days + 1) * MICROS_PER_DAY)
    rows["period"] = begins.cumsum()
    rows["fed"] &= rows["first"] == rows.groupby("period")["first"].transform("min")
    return rows.groupby("period").agg({"customer_id": "first", "first": "min", "last": "max", "fed": "any"})


def with_periods(known: list[list], new: Iterable[tuple[int, int, bool]], quiet_days: int) -> list[list]:
    """One customer's periods as in ``joined_periods``, from those known and new ones, as plain lists: state is updated
    for each customer on its own, where building a table each time is slow."""
    joined: list[list] = []
    for first, last, fed in sorted([*map(tuple, known), *new]):
        if joined and first - joined[-1][1] < (quiet_days + 1) * MICROS_PER_DAY:
            own = joined[-1]
            own[1], own[2] = max(own[1], last), own[2] or (fed and first == own[0])
        else:
            joined.append([first, last, fed])
    return joined


def history_periods(history: DataFrame, quiet_days: int) -> DataFrame:
    """Active periods of the history export, not yet joined: one per customer and span too short to hold a quiet time."""
    time = micros(F.col("transaction_date"))
    span = F.floor(time / (quiet_days * MICROS_PER_DAY))
    spans = kept_history(history).groupBy("customer_id", span).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    return spans.select("customer_id", "first", "last", F.lit(False).alias("fed"))


def alerts_of(periods: list[list]) -> dict[int, int]:
    """The time of each reactivation and of the transaction before it."""
    return {own[0]: before[1] for before, own in zip(periods, periods[1:]) if own[2]}


def watch(periods: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """A stream of active periods to a stream of alerts raised, moved or (``stands`` false) withdrawn."""

    def join_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # before the shuffle, so that a customer with very many rows sends few
            yield joined_periods(batch, quiet_days)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else []
        periods = known
        for batch in batches:
            new = zip(*(batch[name].tolist() for name in ("first", "last", "fed")))
            periods = with_periods(periods, new, quiet_days)
        state.update((json.dumps(periods),))
        before, now = alerts_of(known), alerts_of(periods)
        changes = [(key[0], at, previous, True) for at, previous in now.items() if before.get(at) != previous]
        changes += [(key[0], at, previous, False) for at, previous in before.items() if at not in now]
        if changes:
            yield pd.DataFrame(changes, columns=["customer_id", "reactivated_at", "previous_txn", "stands"])

    return (
        periods.mapInPandas(join_batches, PERIOD)
        .groupBy("customer_id")
        .applyInPandasWithState(update, CHANGE, "periods string", "update", GroupStateTimeout.NoTimeout)
    )


def run_reactivations(
    spark: SparkSession, folder: str, history: DataFrame, root: str, *, file_name: str = "txn_recent.parquet", quiet_days: int = QUIET_DAYS
) -> None:
    """Process every feed file not yet processed against the ``history`` export, and stop. Resumes what it did in ``root``."""
    known = f"{root}/history_periods"
    if not path_exists(spark, f"{known}/_SUCCESS"):
        history_periods(history, quiet_days).write.mode("overwrite").parquet(known)
    time = micros(F.col("transaction_date"))
    fed = kept_recent(feed_stream(spark, folder, file_name)).select("customer_id", time.alias("first"), time.alias("last"), F.lit(True).alias("fed"))
    periods = fed.unionByName(spark.readStream.schema(PERIOD).parquet(known))

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/alerts/{batch_id}")

    query = (
        watch(periods, quiet_days)
        .writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def reactivations(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand: ``customer_id``, ``reactivated_at``, ``previous_txn`` and ``gap_days``."""
    changes = spark.read.schema(f"{CHANGE}, batch int").parquet(f"{root}/alerts/*")
    newest = Window.partitionBy("customer_id", "reactivated_at").orderBy(F.desc("batch"))
    standing = changes.withColumn("_age", F.row_number().over(newest)).where("_age = 1 AND stands")
    gap = F.floor((F.col("reactivated_at") - F.col("previous_txn")) / MICROS_PER_DAY)
    return standing.select(
        "customer_id",
        from_micros(F.col("reactivated_at")).alias("reactivated_at"),
        from_micros(F.col("previous_txn")).alias("previous_txn"),
        gap.cast("int").alias("gap_days"),
    )
