"""Account operators: per-customer account aggregate and the current-state account table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.functions.parsing import lower_equals

ACCOUNT_FEATURE_COLUMNS = (
    "account_count",
    "active_account_count",
    "dormant_account_count",
    "closed_account_count",
    "total_balance",
    "avg_balance",
)


def account_features(accounts: DataFrame) -> DataFrame:
    """Per customer: account rows by status and balance totals over the export as it is.

    Every row counts, older versions of an account included, exactly as the
    export is delivered; nothing here is as of a date.
    """
    if "account_status" not in accounts.columns:
        accounts = accounts.withColumn("account_status", F.lit(None).cast("string"))
    if "balance" not in accounts.columns:
        accounts = accounts.withColumn("balance", F.lit(None).cast("double"))
    balance = F.coalesce(F.col("balance").cast("double"), F.lit(0.0))
    status = F.col("account_status")
    return (
        accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("account_id").alias("account_count"),
            F.count_if(lower_equals(status, "active")).alias("active_account_count"),
            F.count_if(lower_equals(status, "dormant")).alias("dormant_account_count"),
            F.count_if(lower_equals(status, "closed")).alias("closed_account_count"),
            F.sum(balance).alias("total_balance"),
            F.avg(balance).alias("avg_balance"),
        )
    )


ACCOUNT_COLUMNS = ("account_id", "customer_id", "account_type", "account_status", "balance", "opened_on", "updated_at")


def latest_account_versions(accounts: DataFrame) -> DataFrame:
    """One row per non-null account_id: the version with the greatest updated_at.

    ``max_by`` over a struct runs as a partial (map-side) aggregate, so many
    versions of one account never meet in a single task.
    """
    payload = F.struct(*[F.col(c) for c in ACCOUNT_COLUMNS])
    latest = (
        accounts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max_by(payload, F.col("updated_at")).alias("row"))
    )
    return latest.select("row.*")
