"""Structured Streaming over the recent transaction feed.

The feed is read as a file stream and processed with ``foreachBatch``. The
tables on shared storage are the state: each micro-batch writes its own
folder (``batch_id=<n>``) of transactions that are new or arrived earlier than
the row known so far, and a new version of the daily totals of the months that
these change, both marked complete with ``_SUCCESS``. Of each transaction the
earliest arrival counts, whatever the order of the files. A micro-batch replayed
after a failure finds its folders complete and skips them, so a restart from the
stream checkpoint neither loses nor repeats rows, and no state store grows
with the number of transaction ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custrank.functions.parsing import lower_equals
from custrank.operators.transactions import is_late
from custrank.session import materialize
from custrank.sources.tables import TXN_RECENT, path_exists
from custrank.sources.versions import newest_partitions, read_partitions

FEED_COLUMNS = tuple(f.name for f in TXN_RECENT.fields)
INGESTED_SCHEMA = T.StructType(list(TXN_RECENT.fields) + [T.StructField("late", T.BooleanType())])


def feed_stream(spark: SparkSession, folder: str, file_name: str = "txn_recent.parquet", bytes_per_batch: int = 1 << 30):
    """The recent feed, one file or a folder of part files called ``file_name`` in ``folder``, as a stream of files.

    Files that wait together are taken together up to ``bytes_per_batch``, because each batch is compared with all
    transactions known before it.
    """
    return (
        spark.readStream.schema(TXN_RECENT)
        .option("maxBytesPerTrigger", bytes_per_batch)
        # A pattern, because a stream takes a single file only by one.
        .parquet(f"{folder}/{{{file_name}}}")
    )


@dataclass(frozen=True)
class FeedTables:
    """Locations of the feed's outputs and the stream checkpoint (all on shared storage)."""

    root: str

    @property
    def ingested(self) -> str:
        return f"{self.root}/transactions"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_activity"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _complete_folders(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            found.append((int(name[len(prefix):]), f"{root}/{name}"))
    return sorted(found)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Per non-null transaction id in the batch, its earliest-arriving row."""
    payload = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    reduced = (
        batch.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min_by(payload, F.col("ingested_at")).alias("r"))
        .select("r.*")
    )
    return reduced.withColumn("late", is_late(F.col("transaction_date")))


def _ingest_batch(spark: SparkSession, tables: FeedTables, batch: DataFrame, batch_id: int) -> str:
    target = f"{tables.ingested}/batch_id={batch_id}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return target
    fresh, known = first_arrivals(batch), _known_rows(spark, tables, batch_id)
    if known is not None:
        seen = known.groupBy("transaction_id").agg(F.min("ingested_at").alias("_seen"))
        fresh = fresh.join(seen, "transaction_id", "left")
        fresh = fresh.where(F.col("_seen").isNull() | (F.col("ingested_at") < F.col("_seen"))).drop("_seen")
    fresh.write.mode("overwrite").parquet(target)
    return target


def _known_rows(spark: SparkSession, tables: FeedTables, batch_id: int) -> DataFrame | None:
    """What the batches before ``batch_id`` wrote; a transaction that arrived earlier still in a later batch is there twice."""
    earlier = [p for b, p in _complete_folders(spark, tables.ingested, "batch_id=") if b < batch_id]
    return spark.read.schema(INGESTED_SCHEMA).parquet(*earlier) if earlier else None


DAILY_SCHEMA = "customer_id string, day date, txn_count bigint, total_amount double"


def daily_totals(rows: DataFrame) -> DataFrame:
    completed = rows.where(F.col("customer_id").isNotNull() & lower_equals(F.col("transaction_status"), "completed"))
    return completed.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("total_amount"),
    )


def _update_daily(spark: SparkSession, tables: FeedTables, new_rows_path: str, batch_id: int) -> None:
    """Add the batch to the daily totals. They are kept by month, and only months with a changed day are
    read and written; a day left without transactions stays there with a count of zero."""
    target = f"{tables.daily}/v={batch_id}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    new_rows, known = spark.read.parquet(new_rows_path), _known_rows(spark, tables, batch_id)
    increment = daily_totals(new_rows)
    if known is not None:
        # Rows that an earlier arrival replaces no longer count.
        replaced = first_arrivals(known.join(new_rows.select("transaction_id"), "transaction_id", "left_semi"))
        taken = daily_totals(replaced)
        increment = increment.unionByName(taken.withColumns({c: -F.col(c) for c in ("txn_count", "total_amount")}))
    month = F.coalesce(F.date_format("day", "yyyy-MM"), F.lit("none"))
    stored = newest_partitions(spark, tables.daily, before=batch_id)
    if stored:
        increment = materialize(increment, "daily-increment")
        changed = [f"month={row[0]}" for row in increment.select(month).distinct().collect()]
        old = read_partitions(spark, [stored[name] for name in changed if name in stored], increment.schema)
        increment = old.unionByName(increment).groupBy("customer_id", "day").agg(
            F.sum("txn_count").alias("txn_count"), F.sum("total_amount").alias("total_amount")
        )
    # Few files for a month, several for a large one.
    by_month = increment.withColumn("month", month).hint("rebalance", "month")
    by_month.write.partitionBy("month").mode("overwrite").parquet(target)


def run_feed(
    spark: SparkSession, folder: str, tables: FeedTables, *, daily: bool = True, file_name: str = "txn_recent.parquet"
) -> None:
    """Process every feed file not yet processed (resumes from ``tables.checkpoint``) and stop."""

    def process(batch: DataFrame, batch_id: int) -> None:
        new_rows = _ingest_batch(spark, tables, batch, batch_id)
        if daily:
            _update_daily(spark, tables, new_rows, batch_id)

    query = (
        feed_stream(spark, folder, file_name)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_transactions(spark: SparkSession, tables: FeedTables) -> DataFrame:
    paths = [p for _, p in _complete_folders(spark, tables.ingested, "batch_id=")]
    if not paths:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return first_arrivals(spark.read.schema(INGESTED_SCHEMA).parquet(*paths))


def daily_activity(spark: SparkSession, tables: FeedTables) -> DataFrame:
    schema = T.StructType.fromDDL(DAILY_SCHEMA)
    return read_partitions(spark, newest_partitions(spark, tables.daily).values(), schema).where("txn_count > 0")
