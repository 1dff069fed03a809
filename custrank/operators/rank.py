"""Exact global ranks, positions and medians without a single-task window.

``Window.orderBy(x)`` without a partition key moves every row into one task.
These operators range-partition instead, so each task sorts one slice of the
key space, and then add the sizes of the preceding slices:

1. ``repartitionByRange`` over the ordering key (Spark samples the key to
   choose balanced boundaries; a composite key with a unique tie-breaker
   splits even a huge group of equal values across slices).
2. The slice id is stored with each row and the result is checkpointed into
   the session's checkpoint folder, so the slice assignment is fixed even if
   an executor is lost and work is recomputed.
3. Slice sizes (one row per slice, bounded by the partition count) are
   collected and turned into offsets that travel as a literal or as a small
   broadcast table whose size is bounded by the partition count.

Average ranks are computed on the table of distinct values with their
multiplicities, so a value shared by a third of all rows is one row there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custrank.session import ensure_checkpoint_dir, shuffle_partitions

# A value is common if it has more than a part in so many of an average partition's rows.
COMMON_SHARE = 4
LOCAL_BITS = 33
LOCAL_MASK = (1 << LOCAL_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or shuffle_partitions(df.sparkSession)


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    *,
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1..n following ``order``, which must be a total order (append a unique key)."""
    ensure_checkpoint_dir(df.sparkSession)
    n_parts = _partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slice_id = F.shiftright(F.col("_row"), LOCAL_BITS)
    local = F.col("_row").bitwiseAND(F.lit(LOCAL_MASK))
    sizes = ranged.groupBy(slice_id.alias("s")).agg((F.max(local) + 1).alias("rows")).collect()
    if not sizes:
        return ranged.drop("_row").withColumn(out, F.lit(None).cast("bigint"))
    by_slice = {row["s"]: row["rows"] for row in sizes}
    offsets, running = [], 0
    for s in range(max(by_slice) + 1):
        offsets.append(running)
        running += by_slice.get(s, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (slice_id + 1).cast("int"))
    return ranged.withColumn(out, offset + local + 1).drop("_row")


def cumulative_before(
    df: DataFrame,
    order: str,
    weight: str,
    *,
    groups: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """For rows unique in (groups, order): ``before`` = total weight of rows of the same group with a
    smaller ``order`` value, ``group_total`` = total weight of the group, ``group_rows`` = rows of the group.

    Slices hold consecutive groups, so the offsets brought to the driver are at most as many as slices and groups together.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(df, partitions)
    keys = [F.col(g) for g in groups] + [F.col(order)]
    ranged = (
        df.repartitionByRange(n_parts, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    )
    totals = ranged.groupBy("_slice", *groups).agg(
        F.sum(weight).alias("_w"), F.count(F.lit(1)).alias("_n")
    )
    rows = totals.collect()
    per_group: dict[tuple, list] = {}
    for row in rows:
        per_group.setdefault(tuple(row[g] for g in groups), []).append(row)
    offset_rows = []
    for key, parts in per_group.items():
        parts.sort(key=lambda r: r["_slice"])
        group_total = sum(r["_w"] for r in parts)
        group_rows = sum(r["_n"] for r in parts)
        running = 0
        for r in parts:
            offset_rows.append((r["_slice"], *key, running, group_total, group_rows))
            running += r["_w"]
    weight_type = dict(df.dtypes)[weight]
    schema = ", ".join(
        ["_slice int"]
        + [f"`{g}` {t}" for g, t in df.select(*groups).dtypes]
        + [f"_offset {weight_type}", f"group_total {weight_type}", "group_rows bigint"]
    )
    offsets = spark.createDataFrame(offset_rows, schema)
    within = Window.partitionBy("_slice", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local_before = F.coalesce(F.sum(weight).over(within), F.lit(0).cast(weight_type))
    # The offsets table has at most as many rows as there are slices and groups together.
    joined = ranged.withColumn("_local", local_before).join(F.broadcast(offsets), ["_slice", *groups])
    return joined.withColumn("before", F.col("_offset") + F.col("_local")).drop("_slice", "_local", "_offset")


def average_ranks(values: DataFrame, value: str, weight: str) -> DataFrame:
    """Distinct values with multiplicity -> ``avg_rank`` (ascending, ties share the mean position),
    ``n`` = total weight, ``distinct_values``."""
    cumulative = cumulative_before(values, value, weight)
    return cumulative.select(
        "*",
        (F.col("before") + (F.col(weight) + F.lit(1)) / F.lit(2.0)).alias("avg_rank"),
        F.col("group_total").alias("n"),
        F.col("group_rows").alias("distinct_values"),
    ).drop("before", "group_total", "group_rows")


def with_average_rank(df: DataFrame, value: str, *, out: str = "avg_rank") -> DataFrame:
    """Add ``out`` (average ascending rank of ``value`` over all rows), ``n`` and ``distinct_values``.

    Ranks are computed on the distinct values (map-side pre-aggregated) and joined back on
    the value. Values so common that one would fill a good part of a partition get their rank
    from a broadcast table instead, and the second join spreads their rows by a hash of the row.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    found = ("_rank", "_n", "_distinct")
    named = [F.col(x).alias(y) for x, y in zip(("avg_rank", "n", "distinct_values"), found)]
    ranks = average_ranks(counts, value, "_w").select(F.col(value).alias("_value"), "_w", *named)
    is_common = F.col("_w") * (COMMON_SHARE * shuffle_partitions(df.sparkSession)) > F.col("_n")
    # At most COMMON_SHARE values for each partition are that common.
    common = ranks.where(is_common).select("_value", *[F.col(x).alias(f"{x}_common") for x in found])
    rare = ranks.where(~is_common).select(F.col("_value").alias("_rare"), F.lit(0).cast("long").alias("_other"), *found)
    spread = F.when(F.col("_n_common").isNull(), F.lit(0)).otherwise(F.xxhash64(*df.columns).bitwiseOR(F.lit(1)))
    joined = df.join(F.broadcast(common), F.col(value) == F.col("_value"), "left").withColumn("_spread", spread)
    joined = joined.join(rare, (F.col(value) == F.col("_rare")) & (F.col("_spread") == F.col("_other")), "left")
    ranked = [F.coalesce(f"{x}_common", x).alias(y) for x, y in zip(found, (out, "n", "distinct_values"))]
    return joined.select(*df.columns, *ranked)


def exact_medians(long: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` over non-null values (mean of the two middle values
    for even counts). ``long`` holds one row per observation; groups must be few."""
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))
    cumulative = cumulative_before(counts, value, "_w", groups=[group])
    low = F.floor((F.col("group_total") + 1) / F.lit(2))
    high = F.ceil((F.col("group_total") + 1) / F.lit(2))
    middle = cumulative.where((F.col("before") < high) & (F.col("before") + F.col("_w") >= low))
    return middle.groupBy(group).agg(F.avg(F.col(value).cast("double")).alias("median"))


def exact_median_of(df: DataFrame, column: str) -> DataFrame:
    """One row: exact median of ``column`` over non-null values (null when none)."""
    long = df.select(F.lit(0).alias("_g"), F.col(column).alias("_v"))
    medians = exact_medians(long, "_g", "_v")
    return df.sparkSession.range(1).select(F.lit(0).alias("_g")).join(medians, "_g", "left").select("median")
