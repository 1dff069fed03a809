"""Choices that depend on a table's measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def broadcast_below(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``rows`` rows, else unchanged for a shuffle join.

    ``table`` should be a written table of narrow rows: it is counted here and read again by the join.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def bounded_sample(table: DataFrame, rows: int, *key: str, seed: int = 7) -> DataFrame:
    """About ``rows`` rows picked by a hash of ``key``; the whole table if it has no more than that.

    The same rows are picked however the table is partitioned.
    """
    share = rows / max(1, table.count())
    if share >= 1:
        return table
    return table.where(F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 30)) < int(share * (1 << 30)))
