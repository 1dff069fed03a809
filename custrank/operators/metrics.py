"""Evaluation metrics as distributed aggregates.

Every metric is one aggregation (or one rank pass plus an aggregation) over
the prediction table, optionally per group (``by``) so that several candidate
models are scored in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.operators.rank import cumulative_before, exact_medians, ordered_positions

ONE_GROUP = "_all"


def _grouped(df: DataFrame, by: str | None) -> tuple[DataFrame, str]:
    if by is None:
        return df.withColumn(ONE_GROUP, F.lit(0)), ONE_GROUP
    return df, by


def _finish(result: DataFrame, by: str | None) -> DataFrame:
    """Without groups exactly one row, of nulls when there was no input."""
    if by is not None:
        return result
    one = result.sparkSession.range(1).select(F.lit(0).alias(ONE_GROUP))
    return one.join(result, ONE_GROUP, "left").drop(ONE_GROUP)


def regression_metrics(df: DataFrame, actual: str, predicted: str, *, by: str | None = None) -> DataFrame:
    """mae, rmse, mape, smape, r2 and forecast_bias of ``predicted`` against ``actual``."""
    data, group = _grouped(df, by)
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = a - p
    abs_sum = F.abs(a) + F.abs(p)
    metrics = data.groupBy(group).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(F.abs(a) > 1e-9, F.abs(err) / F.abs(a)))).alias("mape"),
        (F.lit(100.0) * F.avg(F.when(abs_sum != 0, F.lit(2.0) * F.abs(err) / abs_sum))).alias("smape"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(a) * F.count(a)).alias("_sst"),
        (F.min(a) < F.max(a)).alias("_varied"),
        F.avg(err).alias("forecast_bias"),
    )
    r2 = F.when(F.col("_varied"), F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    result = metrics.select(group, "mae", "rmse", "mape", "smape", r2.alias("r2"), "forecast_bias")
    return _finish(result, by)


def roc_auc(df: DataFrame, label: str, score: str, *, by: str | None = None) -> DataFrame:
    """auc (Mann-Whitney with average ranks for ties; null for one class), positives, negatives."""
    data, group = _grouped(df, by)
    y = F.col(label).cast("long")
    values = data.groupBy(group, score).agg(F.count(F.lit(1)).alias("_w"), F.sum(y).alias("_pos"))
    ranked = cumulative_before(values, score, "_w", groups=[group])
    avg_rank = F.col("before") + (F.col("_w") + 1) / F.lit(2.0)
    sums = ranked.groupBy(group).agg(
        F.sum(avg_rank * F.col("_pos")).alias("_rank_sum"),
        F.sum("_pos").alias("positives"),
        F.sum("_w").alias("_n"),
    )
    pos = F.col("positives").cast("double")
    neg = (F.col("_n") - F.col("positives")).cast("double")
    auc = F.when((pos > 0) & (neg > 0), (F.col("_rank_sum") - pos * (pos + 1) / 2) / (pos * neg))
    result = sums.select(
        group,
        auc.alias("auc"),
        F.col("positives").cast("bigint").alias("positives"),
        (F.col("_n") - F.col("positives")).cast("bigint").alias("negatives"),
    )
    return _finish(result, by).fillna(0, ["positives", "negatives"])


def brier_score(df: DataFrame, label: str, probability: str) -> DataFrame:
    diff = F.col(probability) - F.col(label)
    return df.agg(F.avg(diff * diff).alias("brier"))


def validate_fraction(fraction: float) -> float:
    if not (0 < fraction <= 1):
        raise ValueError(f"fraction must lie in (0, 1], got {fraction}")
    return float(fraction)


def precision_at(
    df: DataFrame,
    label: str,
    score: str,
    fractions: Sequence[float],
    *,
    id_col: str = "customer_id",
    by: str | None = None,
) -> DataFrame:
    """For each fraction f: k = max(1, floor(n*f)) highest scores (ties by id ascending), precision = mean label."""
    fractions = [validate_fraction(f) for f in fractions]
    data, group = _grouped(df, by)
    ranked = ordered_positions(
        data.select(group, id_col, score, label),
        [F.col(group).asc(), F.col(score).desc(), F.col(id_col).asc()],
        out="_pos",
    )
    sizes = ranked.groupBy(group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    fraction_rows = df.sparkSession.createDataFrame([(f,) for f in fractions], "fraction double")
    # The sizes table has one row per group and the fraction table one row per fraction.
    limits = F.broadcast(sizes).crossJoin(F.broadcast(fraction_rows)).withColumn(
        "k", F.greatest(F.lit(1), F.floor(F.col("_n") * F.col("fraction"))).cast("bigint")
    )
    joined = ranked.join(F.broadcast(limits), group).where(F.col("_pos") - F.col("_start") + 1 <= F.col("k"))
    result = joined.groupBy(group, "fraction", "k").agg(F.avg(F.col(label).cast("double")).alias("precision"))
    return result.drop(ONE_GROUP)


def directional_accuracy(df: DataFrame, actual: str, score: str, *, by: str | None = None) -> DataFrame:
    """Share of rows where actual >= its median agrees with score >= its median; null when either
    side has fewer than two distinct values. Medians are exact."""
    data, group = _grouped(df, by)
    long = data.select(
        F.concat_ws("|", F.lit("a"), F.col(group).cast("string")).alias("_key"),
        F.col(actual).cast("double").alias("_v"),
    ).unionByName(
        data.select(
            F.concat_ws("|", F.lit("s"), F.col(group).cast("string")).alias("_key"),
            F.col(score).cast("double").alias("_v"),
        )
    )
    medians = exact_medians(long, "_key", "_v")
    med_a = medians.where(F.col("_key").startswith("a|")).select(
        F.substring_index(F.col("_key"), "|", -1).alias("_gkey"), F.col("median").alias("_ma")
    )
    med_s = medians.where(F.col("_key").startswith("s|")).select(
        F.substring_index(F.col("_key"), "|", -1).alias("_gkey"), F.col("median").alias("_ms")
    )
    keyed = data.withColumn("_gkey", F.col(group).cast("string"))
    # One median row per group on each side.
    joined = keyed.join(F.broadcast(med_a), "_gkey").join(F.broadcast(med_s), "_gkey")
    a, s = F.col(actual).cast("double"), F.col(score).cast("double")
    agree = ((a >= F.col("_ma")) == (s >= F.col("_ms"))).cast("double")
    stats = joined.groupBy(group).agg(
        F.avg(agree).alias("_share"),
        ((F.min(a) < F.max(a)) & (F.min(s) < F.max(s))).alias("_varied"),
    )
    result = stats.select(group, F.when(F.col("_varied"), F.col("_share")).alias("directional_accuracy"))
    return _finish(result, by)


def decile_of(position: F.Column, n: F.Column, buckets: int = 10) -> F.Column:
    """Quantile cut of 1-based positions into min(buckets, n) groups: max(0, ceil((r-1)q/(n-1)) - 1)."""
    q = F.least(F.lit(buckets), n)
    cut = F.ceil((position - 1) * q / (n - 1)) - 1
    return F.when(n <= 1, F.lit(0)).otherwise(F.greatest(F.lit(0), cut)).cast("int")


def decile_lift(
    df: DataFrame,
    *,
    score: str = "expected_value",
    label: str = "converted_12m",
    revenue: str = "future_revenue_12m",
    id_col: str = "customer_id",
    buckets: int = 10,
) -> DataFrame:
    """Per score decile (highest first): rows, mean score, conversion rate and summed revenue."""
    ranked = ordered_positions(
        df.select(id_col, score, label, revenue), [F.col(score).asc(), F.col(id_col).asc()], out="_pos"
    )
    total = ranked.count()  # reads the checkpointed positions, not the input plan
    with_decile = ranked.withColumn("decile", decile_of(F.col("_pos"), F.lit(total), buckets))
    lift = with_decile.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("mean_expected_value"),
        F.avg(F.col(label).cast("double")).alias("conversion_rate"),
        F.sum(revenue).alias("actual_revenue"),
    )
    return lift.orderBy(F.col("decile").desc())


def calibration_curve(df: DataFrame, label: str, probability: str, bins: int = 10) -> DataFrame:
    """Observed rate against mean prediction in equal-width bins; non-empty bins only, none for one class."""
    b = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    y = F.col(label).cast("double")
    two_classes = df.agg((F.min(y) < F.max(y)).alias("_two"))
    curve = df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(probability).alias("mean_predicted"),
        F.avg(y).alias("observed_rate"),
    )
    # One-row flag table.
    return curve.crossJoin(F.broadcast(two_classes)).where(F.col("_two")).drop("_two")


def metrics_summary(predictions: DataFrame, fractions: tuple[float, float] = (0.1, 0.2)) -> DataFrame:
    """One row over a prediction table: rows, positive rate, AUC, Brier, RMSE, MAE, precision at 10 % / 20 %."""
    label, propensity = "actual_converted_12m", "predicted_propensity"
    base = predictions.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("positive_rate")
    )
    auc = roc_auc(predictions, label, propensity).select(F.col("auc").alias("propensity_auc"))
    brier = brier_score(predictions, label, propensity).select(F.col("brier").alias("propensity_brier"))
    errors = regression_metrics(predictions, "actual_future_revenue_12m", "predicted_cltv").select(
        F.col("rmse").alias("cltv_rmse"), F.col("mae").alias("cltv_mae")
    )
    precision = precision_at(predictions, label, "expected_value", fractions).agg(
        F.max(F.when(F.col("fraction") == fractions[0], F.col("precision"))).alias("precision_at_10pct"),
        F.max(F.when(F.col("fraction") == fractions[1], F.col("precision"))).alias("precision_at_20pct"),
    )
    # Every part is a single row.
    return base.crossJoin(auc).crossJoin(brier).crossJoin(errors).crossJoin(precision).select(
        F.col("rows").cast("bigint").alias("rows"),
        "positive_rate",
        "propensity_auc",
        "propensity_brier",
        "cltv_rmse",
        "cltv_mae",
        "precision_at_10pct",
        "precision_at_20pct",
    )
