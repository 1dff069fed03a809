"""Transaction operators: union of the exports, cleaning, quarantine, snapshots,
windowed per-customer activity and future labels.

Everything is a DataFrame -> DataFrame transformation. The snapshot date is
resolved once (a one-row job) and then used as a literal so that window
predicates are constants that reach the parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.config import RECENT_FEED_START
from custrank.functions.parsing import (
    is_plain_decimal,
    lower_equals,
    parse_export_timestamp,
    parse_plain_decimal,
)
from custrank.sources.tables import require_columns, with_date_column

TEXT_COLUMNS = ("transaction_type", "transaction_status", "channel", "narration")
CLEAN_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "transaction_status",
    "channel",
    "narration",
    "source",
)


def _with_optional(df: DataFrame, name: str, dtype: str = "string") -> DataFrame:
    return df if name in df.columns else df.withColumn(name, F.lit(None).cast(dtype))


def _prepare(df: DataFrame) -> DataFrame:
    df = with_date_column(df)
    require_columns(df, ("customer_id", "amount", "transaction_date"), "transaction export")
    for name in ("transaction_id",) + TEXT_COLUMNS:
        df = _with_optional(df, name)
    return df


def double_text(value: Column) -> Column:
    """Shortest decimal text of a double, never in scientific notation."""
    plain = value.cast("string")
    scientific = r"^-?(\d)\.(\d+)E(-?\d+)$"
    exponent = F.regexp_extract(plain, scientific, 3).try_cast("int")
    tail = F.regexp_extract(plain, scientific, 2)
    digits = F.concat(F.regexp_extract(plain, scientific, 1), F.when(tail == "0", "").otherwise(tail))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), F.lit("0"))
    large = F.concat(F.left(padded, exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    sign = F.when(plain.startswith("-"), "-").otherwise("")
    return F.when(exponent.isNull(), plain).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))


def union_exports(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Schema-tolerant union by name of the two exports, all rows kept, dates and amounts as text."""
    recent_text = recent.withColumn(
        "transaction_date", F.col("transaction_date").cast("string")
    ).withColumn("amount", double_text(F.col("amount")))
    history_text = history.withColumn("transaction_date", F.col("transaction_date").cast("string")).withColumn(
        "amount", F.col("amount").cast("string")
    )
    union = history_text.unionByName(recent_text, allowMissingColumns=True)
    union = _with_optional(union, "ingested_at", "timestamp_ntz")
    return union.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        "transaction_type",
        "transaction_status",
        "channel",
        "narration",
        "ingested_at",
    )


def _typed_history(history: DataFrame) -> DataFrame:
    history = _prepare(history)
    return history.select(
        F.col("transaction_id"),
        F.col("customer_id"),
        # As a row generator of one row, because a filter on a plain expression would parse the text a second time.
        F.explode(F.array(parse_export_timestamp(F.col("transaction_date").cast("string")))).alias("transaction_date"),
        F.coalesce(parse_plain_decimal(F.col("amount").cast("string")), F.lit(0.0)).alias("amount"),
        *[F.col(c) for c in TEXT_COLUMNS],
        F.lit("history").alias("source"),
        (~is_plain_decimal(F.col("amount").cast("string"))).alias("amount_unparsable"),
    )


def _typed_recent(recent: DataFrame) -> DataFrame:
    recent = _prepare(recent)
    return recent.select(
        F.col("transaction_id"),
        F.col("customer_id"),
        F.col("transaction_date").cast("timestamp_ntz").alias("transaction_date"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"),
        *[F.col(c) for c in TEXT_COLUMNS],
        F.lit("recent").alias("source"),
        F.lit(False).alias("amount_unparsable"),
    )


def typed_transactions(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Both exports with parsed dates and amounts, every row kept."""
    return _typed_history(history).unionByName(_typed_recent(recent))


def rejection_reason() -> Column:
    """First cleaning rule a typed transaction row fails, or null when it is kept."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("transaction_date").isNull(), F.lit("bad_date"))
        .when(~lower_equals(F.col("transaction_status"), "completed"), F.lit("not_completed"))
    )


def _kept(typed: DataFrame) -> DataFrame:
    kept = typed.where(
        F.col("customer_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & lower_equals(F.col("transaction_status"), "completed")
    )
    return kept.select(*CLEAN_COLUMNS)


def clean_transactions(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Typed, completed transactions with a customer and a valid date; copies kept."""
    return _kept(typed_transactions(history, recent))


def kept_history(history: DataFrame) -> DataFrame:
    """The rows of ``clean_transactions`` that come from the history export."""
    return _kept(_typed_history(history))


def kept_recent(recent: DataFrame) -> DataFrame:
    """The rows of ``clean_transactions`` that come from the recent feed, which may be a stream."""
    return _kept(_typed_recent(recent))


def export_time_between(df: DataFrame, start: dt.date, end: dt.date) -> Column:
    """A predicate on an export's raw date column that every row with start < time <= end
    (both days taken as midnight) passes.

    For a typed column it is the window itself. For exported text it bounds the
    text: valid text begins with the ISO day, so text order follows time order.
    Either way it is a plain comparison on a scanned column, which Catalyst
    pushes into the parquet reader so row groups outside the window are
    skipped. It only prunes; the exact typed window is applied afterwards.
    """
    column = F.col("transaction_date")
    if dict(df.dtypes)["transaction_date"] == "string":
        return (column >= F.lit(start.isoformat())) & (column < F.lit((end + dt.timedelta(days=1)).isoformat()))
    return (column > _midnight(start)) & (column <= _midnight(end))


def clean_between(history: DataFrame, recent: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``clean_transactions`` restricted at the scans to rows that may lie in (start, end]."""
    history, recent = with_date_column(history), with_date_column(recent)
    return clean_transactions(
        history.where(export_time_between(history, start, end)),
        recent.where(export_time_between(recent, start, end)),
    )


def quarantine_transactions(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Every row the cleaning step rejects, with the first rule it fails."""
    typed = typed_transactions(history, recent).withColumn("reason", rejection_reason())
    return typed.where(F.col("reason").isNotNull()).select(
        "transaction_id", "customer_id", "source", "reason", "amount_unparsable"
    )


def snapshot_dates(clean: DataFrame, lookback_days: int = 365, horizon_days: int = 365) -> DataFrame:
    """One row: scoring snapshot (day of the latest transaction) and training snapshot a lookback earlier."""
    latest = clean.agg(F.max("transaction_date").alias("m"))
    scoring = F.to_date(F.col("m"))
    return latest.select(
        scoring.alias("scoring_snapshot"),
        F.date_sub(scoring, lookback_days).alias("training_snapshot"),
        F.lit(lookback_days).cast("int").alias("lookback_days"),
        F.lit(horizon_days).cast("int").alias("horizon_days"),
    )


def resolve_snapshots(clean: DataFrame, lookback_days: int = 365) -> tuple[dt.date | None, dt.date | None]:
    """(scoring, training) snapshot dates as driver literals; a single one-row job."""
    row = snapshot_dates(clean, lookback_days).first()
    return row["scoring_snapshot"], row["training_snapshot"]


def export_time_from(df: DataFrame, day: dt.date) -> Column:
    """A predicate on an export's raw date column that every row timed on or after ``day`` passes
    (a plain comparison that reaches the parquet scan, as in ``export_time_between``)."""
    column = F.col("transaction_date")
    if dict(df.dtypes)["transaction_date"] == "string":
        return column >= F.lit(day.isoformat())
    return column >= _midnight(day)


def snapshots_from_exports(
    history: DataFrame, recent: DataFrame, lookback_days: int = 365
) -> tuple[dt.date | None, dt.date | None]:
    """The same (scoring, training) dates as ``resolve_snapshots`` over the cleaned union, read
    with less of the history: the latest cleaned feed row comes first (a typed scan of the
    feed), and only history rows from that day on can be later, so the history scan is
    bounded from below by a pushed predicate before any text is parsed."""
    history, recent = with_date_column(history), with_date_column(recent)
    empty_history = history.where(F.lit(False))
    latest = clean_transactions(empty_history, recent).agg(F.max("transaction_date")).first()[0]
    if latest is not None:
        history = history.where(export_time_from(history, latest.date()))
    history_latest = clean_transactions(history, recent.where(F.lit(False))).agg(F.max("transaction_date")).first()[0]
    times = [t for t in (latest, history_latest) if t is not None]
    if not times:
        return None, None
    scoring = max(times).date()
    return scoring, scoring - dt.timedelta(days=lookback_days)


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def window_rows(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows with start < transaction_date <= end (both days taken as midnight)."""
    ts = F.col("transaction_date")
    return clean.where((ts > _midnight(start)) & (ts <= _midnight(end)))


def in_window(time: Column, snapshot: Column, first: int, last: int) -> Column:
    """Whether snapshot + first < time <= snapshot + last (in days, taken as midnight)."""
    midnight = lambda shift: F.date_add(snapshot, shift).cast("timestamp_ntz")
    return (time > midnight(first)) & (time <= midnight(last))


def in_windows(day_parts: DataFrame, snapshots: list[dt.date], first: int, last: int) -> DataFrame:
    """Parts of days once for each snapshot day whose window holds them (see ``in_window``), named in
    ``snapshot_date``."""
    days = F.array(*map(F.lit, snapshots)).cast("array<date>")
    holds = lambda day: in_window(F.col("first_txn"), day, first, last)
    return day_parts.withColumn("snapshot_date", F.explode(F.filter(days, holds)))


ACTIVITY_SCHEMA = (
    "customer_id string, total_txn_amt_365 double, txn_count_365 bigint, avg_txn_amt_365 double, "
    "max_txn_amt_365 double, credit_txn_count_365 bigint, debit_txn_count_365 bigint, "
    "active_days_365 bigint, first_txn timestamp_ntz, last_txn timestamp_ntz"
)


def transaction_features(clean: DataFrame, snapshot: dt.date | None, lookback_days: int = 365) -> DataFrame:
    """Per-customer activity in (snapshot - lookback, snapshot]."""
    if snapshot is None:
        return clean.sparkSession.createDataFrame([], ACTIVITY_SCHEMA)
    return customer_activity(daily_activity(window_rows(clean, snapshot - dt.timedelta(days=lookback_days), snapshot)))


def daily_activity(rows: DataFrame, *keys: Column) -> DataFrame:
    """Activity per customer, day and further ``keys``.

    Runs map-side partial aggregation, so a customer holding a large share of all rows
    only ships one row per active day into the shuffle, and the distinct-day count of
    ``customer_activity`` needs no separate distinct aggregation.
    """
    return rows.groupBy("customer_id", F.to_date("transaction_date").alias("day"), *keys).agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("rows"),
        F.max("amount").alias("max_amount"),
        F.count_if(lower_equals(F.col("transaction_type"), "credit")).alias("credits"),
        F.count_if(lower_equals(F.col("transaction_type"), "debit")).alias("debits"),
        F.min("transaction_date").alias("first_txn"),
        F.max("transaction_date").alias("last_txn"),
    )


def day_parts(clean: DataFrame) -> DataFrame:
    """Activity per customer and part of a day, of which any window between two midnights is made up.

    Rows at exactly midnight stand apart from the rest of their day: a window includes the midnight at which it
    ends and excludes the one at which it begins. All rows of a part lie on the same side of every midnight.
    """
    at_midnight = F.col("transaction_date") == F.to_date("transaction_date").cast("timestamp_ntz")
    return daily_activity(clean, at_midnight.alias("at_midnight"))


def whole_days(parts: DataFrame, *keys: str) -> DataFrame:
    """The parts of each day put together, per customer, day and further ``keys``."""
    sums = [F.sum(name).alias(name) for name in ("amount", "rows", "credits", "debits")]
    return parts.groupBy("customer_id", "day", *keys).agg(
        *sums,
        F.max("max_amount").alias("max_amount"),
        F.min("first_txn").alias("first_txn"),
        F.max("last_txn").alias("last_txn"),
    )


def customer_activity(daily: DataFrame, *keys: str) -> DataFrame:
    """Activity per customer and further ``keys`` from rows that are unique in these and the day."""
    per_customer = daily.groupBy("customer_id", *keys).agg(
        F.sum("amount").alias("total_txn_amt_365"),
        F.sum("rows").alias("txn_count_365"),
        F.max("max_amount").alias("max_txn_amt_365"),
        F.sum("credits").alias("credit_txn_count_365"),
        F.sum("debits").alias("debit_txn_count_365"),
        F.count(F.lit(1)).alias("active_days_365"),
        F.min("first_txn").alias("first_txn"),
        F.max("last_txn").alias("last_txn"),
    )
    return per_customer.select(
        *keys,
        "customer_id",
        "total_txn_amt_365",
        "txn_count_365",
        (F.col("total_txn_amt_365") / F.col("txn_count_365")).alias("avg_txn_amt_365"),
        "max_txn_amt_365",
        "credit_txn_count_365",
        "debit_txn_count_365",
        "active_days_365",
        "first_txn",
        "last_txn",
    )


LABEL_SCHEMA = "customer_id string, future_revenue_12m double, converted_12m int"


def future_labels(clean: DataFrame, snapshot: dt.date | None, horizon_days: int = 365) -> DataFrame:
    """Per-customer revenue in (snapshot, snapshot + horizon] and conversion (revenue > 0)."""
    if snapshot is None:
        return clean.sparkSession.createDataFrame([], LABEL_SCHEMA)
    return revenue_labels(window_rows(clean, snapshot, snapshot + dt.timedelta(days=horizon_days)))


def revenue_labels(rows: DataFrame, *keys: str) -> DataFrame:
    """Revenue and conversion per customer and further ``keys``."""
    revenue = rows.groupBy(*keys, "customer_id").agg(F.sum("amount").alias("future_revenue_12m"))
    return revenue.select(
        *keys,
        "customer_id",
        "future_revenue_12m",
        (F.col("future_revenue_12m") > 0).cast("int").alias("converted_12m"),
    )


def is_late(event_time: Column) -> Column:
    return event_time < F.lit(RECENT_FEED_START).cast("timestamp_ntz")


def arrival_lateness(recent: DataFrame) -> DataFrame:
    """Per event month of the recent feed: rows, late rows, worst delay in hours, distinct ids."""
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("ingested_at")) / F.lit(3.6e9)
    return recent.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("period")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late(F.col("transaction_date"))).alias("late_rows"),
        F.max(delay_hours).cast("double").alias("max_delay_hours"),
        F.countDistinct("transaction_id").alias("distinct_ids"),
    )
