"""Current-state tables kept by key: transactions by id, accounts by id.

A table is partitioned into buckets by the hash of its key. A merge reads only the
buckets that incoming keys fall in, reduces their current and the incoming rows to one
row per key, and writes these buckets as the table's next version. Files of all other
buckets stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrank.functions.parsing import parse_export_timestamp, parse_plain_decimal
from custrank.session import shuffle_partitions
from custrank.sources.versions import newest_partitions, read_partitions, version_numbers

# Followed by the number of buckets, so that the folders themselves tell it.
BUCKET_COLUMN = "bucket_of_"
TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "transaction_status",
    "channel",
    "narration",
    "origin",
)


def history_as_current(history: DataFrame) -> DataFrame:
    """History rows typed for the current table: parsed date, amount (unparsable stays null)."""
    return history.select(
        "transaction_id",
        "customer_id",
        parse_export_timestamp(F.col("transaction_date").cast("string")).alias("transaction_date"),
        parse_plain_decimal(F.col("amount").cast("string")).alias("amount"),
        "transaction_type",
        "transaction_status",
        "channel",
        "narration",
        F.lit("history").alias("origin"),
        F.lit(0).alias("_rank"),
        F.lit(None).cast("timestamp_ntz").alias("_arrival"),
    )


def recent_as_current(recent: DataFrame) -> DataFrame:
    return recent.select(
        "transaction_id",
        "customer_id",
        F.col("transaction_date").cast("timestamp_ntz").alias("transaction_date"),
        F.col("amount").cast("double").alias("amount"),
        "transaction_type",
        "transaction_status",
        "channel",
        "narration",
        F.lit("recent").alias("origin"),
        F.lit(1).alias("_rank"),
        F.col("ingested_at").alias("_arrival"),
    )


def latest_transactions(rows: DataFrame) -> DataFrame:
    """One row per transaction_id: a recent-feed row beats history, and among feed rows the latest
    arrival wins. The rows carry ``_rank`` and ``_arrival``; so does the result, so that a later
    merge keeps the same precedence."""
    payload = F.struct(*[F.col(c) for c in TRANSACTION_COLUMNS + ("_rank", "_arrival")])
    priority = F.struct(F.col("_rank"), F.coalesce(F.col("_arrival"), F.lit("0001-01-01").cast("timestamp_ntz")))
    return rows.groupBy("transaction_id").agg(F.max_by(payload, priority).alias("r")).select("r.*")


def merge_by_key(
    spark: SparkSession,
    table: str,
    incoming: DataFrame,
    key: str,
    latest: Callable[[DataFrame], DataFrame],
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Merge ``incoming`` into the table in the folder ``table`` and return the whole table.

    ``latest`` reduces rows to one for each key and keeps their columns. Rows without a key are left out.
    Merging the same rows again changes nothing. The first merge makes the table and settles its number of
    ``buckets``, by default the session's number of shuffle partitions; a bucket should fit one task.
    """
    rows, stored = incoming.where(F.col(key).isNotNull()), newest_partitions(spark, table)
    if stored:
        column = next(iter(stored)).partition("=")[0]
        buckets = int(column.removeprefix(BUCKET_COLUMN))
    else:
        buckets = buckets or shuffle_partitions(spark)
        column = f"{BUCKET_COLUMN}{buckets}"
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    if stored:
        # At most as many numbers as the table has buckets.
        touched = [f"{column}={row[0]}" for row in rows.select(bucket).distinct().collect()]
        if not touched:
            return read_partitions(spark, stored.values(), rows.schema)
        rows = read_partitions(spark, [stored[name] for name in touched if name in stored], rows.schema).unionByName(rows)
    # Shuffled by the same hash, each bucket is one task and one file, and grouping by key needs no further shuffle.
    merged = latest(rows.repartition(buckets, key)).withColumn(column, bucket)
    version = max(version_numbers(spark, table), default=-1) + 1
    merged.write.partitionBy(column).parquet(f"{table}/v={version}")
    return read_partitions(spark, newest_partitions(spark, table).values(), rows.schema)
