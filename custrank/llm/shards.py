"""Reproducible shuffle of rows into numbered shards, with places that can be computed.

Every row gets a global number from 0 to n - 1, a seeded Feistel network permutes
the numbers, and the permuted number gives the shard and the slot within it. Shards
therefore differ by at most one row, and the place of any number (or the number at
any place, with ``inverse``) follows from arithmetic alone, without the table.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
NUMBERING_BUCKETS = 1 << 13


def feistel_sides(size: int) -> tuple[int, int]:
    """Two radices whose product is ``size`` or as little above it as possible, both near its square root."""
    root = max(1, isqrt(size))
    first = np.arange(root, 2 * root + 1, dtype=np.int64)
    left = int(first[np.argmin(-size % first)])
    return left, -(-size // left)


def permute(table: DataFrame, column: str, size: int, *, seed: int = 42, inverse: bool = False) -> DataFrame:
    """Replace ``column``, whole numbers from 0 to size - 1, by their image under a seeded permutation.

    The network works on pairs of digits (left, right) with ``left * right_side + right``
    below ``left_side * right_side``, which may exceed ``size`` by a few numbers. A value
    landing there is sent through again until it is below ``size`` (cycle walking). It
    can only meet each number above ``size`` once, which bounds the walk.
    """
    if size < 1:
        return table
    left_side, right_side = feistel_sides(size)
    left, right, walked = f"{column}_left", f"{column}_right", f"{column}_walked"
    rounds = range(ROUNDS)[:: -1 if inverse else 1]
    for step in range(left_side * right_side - size + 1):
        walk = table.withColumns(
            {left: F.expr(f"`{column}` div {right_side}"), right: F.col(column) % right_side, walked: F.lit(step == 0) | (F.col(column) >= size)}
        )
        for k in rounds:
            changed, other, side = (left, right, left_side) if k % 2 else (right, left, right_side)
            key = F.pmod(F.xxhash64(F.col(other), F.lit(seed), F.lit(k)), F.lit(side))
            walk = walk.withColumn(changed, F.pmod(F.col(changed) - key if inverse else F.col(changed) + key, F.lit(side)))
        image = F.col(left) * right_side + F.col(right)
        table = walk.withColumn(column, F.when(F.col(walked), image).otherwise(F.col(column))).drop(left, right, walked)
    return table


def number_rows(table: DataFrame, out: str, *key: Column) -> tuple[DataFrame, int]:
    """Add ``out``, a number from 0 to n - 1 that depends only on the rows, and return n as well.

    Rows are ordered by a hash of ``key`` and then by ``key``. The hash deals them to
    buckets of like size, so no task sorts more than a small share; the counts of the
    buckets, a table of fixed size, give each one's first number. Rows equal in ``key``
    get consecutive numbers, in any order.
    """
    bucket, first, rows = f"{out}_bucket", f"{out}_first", f"{out}_rows"
    table = table.withColumn(bucket, F.pmod(F.xxhash64(*key), F.lit(NUMBERING_BUCKETS)))
    counted = sorted(table.groupBy(bucket).agg(F.count(F.lit(1)).alias(rows)).collect())
    starts = np.cumsum([0] + [row[rows] for row in counted]).tolist()
    offsets = table.sparkSession.createDataFrame(
        [(row[bucket], start) for row, start in zip(counted, starts)], f"`{bucket}` long, `{first}` long"
    )
    within = F.row_number().over(Window.partitionBy(bucket).orderBy(*key)) - 1
    numbered = table.withColumn(out, within).join(F.broadcast(offsets), bucket)
    return numbered.withColumn(out, F.col(first) + F.col(out)).drop(bucket, first), starts[-1]


def assign_shards(table: DataFrame, shards: int, *key: str, seed: int = 42) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    ``key`` names the columns that tell rows apart; rows equal in all of them may swap
    places. Columns called ``shard`` or ``slot`` are replaced. Null keys are values like
    any other, and an empty table stays empty.
    """
    place = "_place"
    while any(column.startswith(place) for column in table.columns):
        place = f"_{place}"
    numbered, size = number_rows(table.drop("shard", "slot"), place, *[F.col(k) for k in key])
    placed = permute(numbered, place, size, seed=seed)
    return placed.withColumns(
        {"shard": (F.col(place) % shards).cast("int"), "slot": F.expr(f"{place} div {shards}")}
    ).drop(place)


def write_shards(documents: DataFrame, folder: str, shards: int, *, seed: int = 42) -> None:
    """Write whole documents as one subfolder per shard, each file in slot order.

    Equal shards of many documents are written by several tasks, by ranges of slots.
    """
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    placed = assign_shards(keyed, shards, "doc_id", "_text_key", seed=seed).drop("_text_key")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
