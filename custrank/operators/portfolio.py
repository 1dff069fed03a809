"""Portfolio figures: totals, KPIs, scenario grids and class counts.

Grids are built from a one-row total crossed with small literal tables, so
their size is fixed (36 / 5 / 12 rows) whatever the number of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, RankingConfig


def portfolio_total(scores: DataFrame) -> DataFrame:
    """One row: total expected value (0 when there are no scores)."""
    return scores.agg(F.coalesce(F.sum("expected_value"), F.lit(0.0)).alias("total_expected_value"))


def scenario_forecasts(scores: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scenario and month 1..12: monthly = total * multiplier / 12; cumulative = month * monthly."""
    spark = scores.sparkSession
    months = config.scenario_months
    grid = spark.createDataFrame(
        [(m, name, mult, order) for order, (name, mult) in enumerate(config.scenarios) for m in range(1, months + 1)],
        "month int, scenario string, multiplier double, _order int",
    )
    # ``portfolio_total`` is one row and the grid has scenarios x months rows.
    rows = grid.crossJoin(F.broadcast(portfolio_total(scores))).withColumn(
        "monthly_expected_value", F.col("total_expected_value") * F.col("multiplier") / F.lit(float(months))
    )
    return rows.select(
        "month",
        "scenario",
        "monthly_expected_value",
        (F.col("month") * F.col("monthly_expected_value")).alias("cumulative_expected_value"),
        "_order",
    ).orderBy("_order", "month").drop("_order")


def scenario_sensitivity(scores: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    spark = scores.sparkSession
    changes = spark.createDataFrame([(c,) for c in config.sensitivity_changes], "conversion_change double")
    return (
        changes.crossJoin(F.broadcast(portfolio_total(scores)))
        .select(
            "conversion_change",
            (F.col("total_expected_value") * (F.lit(1.0) + F.col("conversion_change"))).alias(
                "portfolio_expected_value"
            ),
        )
        .orderBy("conversion_change")
    )


def scenario_lift(forecasts: DataFrame, lift: int = 0) -> DataFrame:
    """Base scenario cumulative curve scaled by (1 + lift/100); lift is an integer percent in -30..30."""
    if not isinstance(lift, int) or isinstance(lift, bool) or not -30 <= lift <= 30:
        raise ValueError(f"lift must be an integer percent from -30 to 30, got {lift!r}")
    return (
        forecasts.where(F.col("scenario") == "Base")
        .select("month", (F.col("cumulative_expected_value") * F.lit(1.0 + lift / 100.0)).alias("adjusted_value"))
        .orderBy("month")
    )


def scenario_pivot(forecasts: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    names = [name for name, _ in config.scenarios]
    months = forecasts.sparkSession.range(1, config.scenario_months + 1).select(F.col("id").cast("int").alias("month"))
    pivoted = forecasts.groupBy("month").pivot("scenario", names).agg(F.first("cumulative_expected_value"))
    return (
        months.join(pivoted, "month", "left")
        .select("month", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])
        .orderBy("month")
    )


def lead_category_counts(scores: DataFrame) -> DataFrame:
    return scores.groupBy("lead_category").agg(F.count(F.lit(1)).alias("customers"))


def portfolio_kpis(scores: DataFrame, risk_summary_row: DataFrame, feature_count: int) -> DataFrame:
    """customers, features, total EV, mean propensity and value, forecast confidence (100 - risk, risk 50 if null)."""
    totals = scores.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("expected_value"), F.lit(0.0)).alias("total_expected_value"),
        F.avg("predicted_propensity").alias("mean_propensity"),
        F.avg("predicted_cltv").alias("mean_cltv"),
    )
    risk = F.coalesce(F.col("overall_risk_score"), F.lit(50.0))
    confidence = F.least(F.greatest(F.lit(100.0) - risk, F.lit(0.0)), F.lit(100.0))
    # Both sides are single rows.
    return totals.crossJoin(risk_summary_row.select("overall_risk_score")).select(
        "customers",
        F.lit(feature_count).cast("int").alias("features"),
        "total_expected_value",
        "mean_propensity",
        "mean_cltv",
        confidence.alias("forecast_confidence"),
    )


def score_histogram(scores: DataFrame, bins: int = 20, width: int = 5) -> DataFrame:
    """Counts of lead scores in equal-width bins over 0..100, empty bins included; 100 falls in the last bin."""
    spark = scores.sparkSession
    b = F.least(F.floor(F.col("lead_score") / width), F.lit(bins - 1)).cast("int")
    counts = scores.where(F.col("lead_score").isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("bin") * width).cast("int").alias("bin_start"),
            (F.col("bin") * width + width).cast("int").alias("bin_end"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        )
        .orderBy("bin")
    )
