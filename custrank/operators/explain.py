"""Per-lead drivers and the explanation summary.

Drivers are computed per row with array higher-order functions (zip, filter,
sort, slice) inside one projection: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.operators.rank import exact_medians


def matrix_medians(matrix: DataFrame) -> list[float]:
    """Exact median of every matrix column (positions bounded by the feature count)."""
    long = matrix.select(F.posexplode("features").alias("_f", "_v"))
    rows = exact_medians(long, "_f", "_v").collect()
    by_position = {r["_f"]: r["median"] for r in rows}
    width = max(by_position) + 1 if by_position else 0
    return [float(by_position.get(i) or 0.0) for i in range(width)]


def top_drivers(
    matrix: DataFrame,
    weights: Sequence[float],
    baseline: Sequence[float],
    fallback: Sequence[str],
    k: int = 3,
) -> DataFrame:
    """(customer_id, top_drivers): names of up to k features with the largest positive
    |value - baseline| * weight, ties in feature order, joined by '; '; ``fallback`` when none."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    b = F.array(*[F.lit(float(x)) for x in baseline])
    contributions = F.transform(
        F.arrays_zip(F.col("features").alias("v"), w.alias("w"), b.alias("b"), F.col("feature_names").alias("n")),
        lambda e, i: F.struct(
            (F.abs(e["v"] - e["b"]) * e["w"]).alias("c"), i.alias("i"), e["n"].alias("n")
        ),
    )
    positive = F.filter(contributions, lambda e: e["c"] > 0)
    ordered = F.array_sort(
        positive,
        lambda l, r: F.when(l["c"] > r["c"], F.lit(-1))
        .when(l["c"] < r["c"], F.lit(1))
        .when(l["i"] < r["i"], F.lit(-1))
        .when(l["i"] > r["i"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    names = F.transform(F.slice(ordered, 1, k), lambda e: e["n"])
    text = F.when(F.size(names) > 0, F.array_join(names, "; ")).otherwise(F.lit("; ".join(fallback[:k])))
    return matrix.select("customer_id", text.alias("top_drivers"))


def per_lead_drivers(
    matrix: DataFrame,
    scores: DataFrame,
    weights: Sequence[float],
    fallback: Sequence[str],
    k: int = 3,
) -> DataFrame:
    baseline = matrix_medians(matrix)
    drivers = top_drivers(matrix, weights, baseline, fallback, k)
    return drivers.join(scores.select("customer_id", "lead_score", "lead_category"), "customer_id", "left")


def importance_weights(importance: DataFrame, feature_names: Sequence[str]) -> list[float]:
    """max(importance_mean, 0) aligned to the matrix feature order (0 for features not listed)."""
    values = {r["feature"]: r["importance_mean"] for r in importance.collect()}
    return [max(float(values.get(name) or 0.0), 0.0) for name in feature_names]


def explanation_summary(
    scores: DataFrame, features: DataFrame, importance: DataFrame, feature_names: Sequence[str], top: int = 5
) -> DataFrame:
    """One row: scored count, class counts, mean recency and the ``top`` most important features."""
    order = {name: i for i, name in enumerate(feature_names)}
    ranked = sorted(
        ((r["feature"], r["importance_mean"]) for r in importance.collect()),
        key=lambda fr: (-(fr[1] if fr[1] is not None else float("-inf")), order.get(fr[0], len(order))),
    )
    top_names = [name for name, _ in ranked[:top]]
    counts = scores.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("lead_category") == "Hot").alias("hot"),
        F.count_if(F.col("lead_category") == "Medium").alias("medium"),
        F.count_if(F.col("lead_category") == "Cold").alias("cold"),
    )
    recency = features.agg(F.avg(F.col("recency_days").cast("double")).alias("mean_recency_days"))
    # Both sides are single rows.
    return counts.crossJoin(recency).select(
        "scored",
        "hot",
        "medium",
        "cold",
        "mean_recency_days",
        F.array(*[F.lit(n) for n in top_names]).cast("array<string>").alias("top_features"),
    )
