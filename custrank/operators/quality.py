"""Data-quality checks over the exports and the run's outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.config import forbidden_features


def customer_id_uniqueness(customers: DataFrame) -> DataFrame:
    """Ids on more than one profile row: number of rows and whether all of them are identical.

    Rows are first reduced to distinct full rows with their multiplicity (a
    partially aggregated shuffle), so an id repeated very often stays cheap.
    """
    variants = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = variants.groupBy("customer_id").agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_id.where(F.col("copies") > 1).select(
        "customer_id", F.col("copies").cast("bigint").alias("copies"), (F.col("_variants") == 1).alias("identical")
    )


def profile_contact_quality(customers: DataFrame) -> DataFrame:
    """Per profile column over distinct rows: nulls, and values later steps cannot use
    (email without '@', phone shorter than 4 characters, income <= 0)."""
    rows = customers.distinct()
    invalid = {
        "email": ~F.col("email").contains("@"),
        "phone": F.length(F.col("phone")) < 4,
        "annual_income": F.col("annual_income") <= 0,
    }
    aggs = []
    for c in customers.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        rule = invalid.get(c)
        aggs.append((F.count_if(F.col(c).isNotNull() & rule) if rule is not None else F.lit(0).cast("bigint")).alias(f"{c}__bad"))
    stats = rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").cast("bigint").alias("null_count"),
            F.col(f"{c}__bad").cast("bigint").alias("invalid_count"),
        )
        for c in customers.columns
    ]
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def health_report(
    customers: DataFrame,
    training: DataFrame,
    scoring: DataFrame,
    scores: DataFrame,
    feature_names: list[str],
    *,
    expected_features: int | None,
    min_positive_rate: float = 0.05,
    min_distinct_scores: int = 5,
) -> DataFrame:
    """(check, severity, passed, observed, expected) rows; one aggregation per input table."""
    spark = customers.sparkSession
    c = customers.agg(F.count_distinct("customer_id").alias("ids")).first()
    t = training.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("converted_12m").cast("double")).alias("rate")).first()
    s = scoring.agg(F.count(F.lit(1)).alias("rows")).first()
    sc = scores.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("ids"),
        F.count_distinct("lead_score").alias("distinct"),
    ).first()
    leaked = forbidden_features(feature_names)
    rate = t["rate"]
    rows = [
        ("training_rows_cover_customers", "fail", t["rows"] == c["ids"], str(t["rows"]), str(c["ids"])),
        ("scoring_rows_cover_customers", "fail", s["rows"] == c["ids"], str(s["rows"]), str(c["ids"])),
        ("scores_cover_scoring_rows", "fail", sc["rows"] == s["rows"], str(sc["rows"]), str(s["rows"])),
        ("customer_ids_unique", "fail", sc["ids"] == sc["rows"], f"{sc['ids']} ids / {sc['rows']} rows", "equal"),
        ("no_forbidden_features", "fail", not leaked, ", ".join(leaked) or "none", "none"),
        (
            "positive_rate",
            "warn",
            rate is not None and rate >= min_positive_rate,
            "null" if rate is None else f"{rate:.6f}",
            f">= {min_positive_rate}",
        ),
        (
            "distinct_scores",
            "warn",
            sc["distinct"] >= min_distinct_scores,
            str(sc["distinct"]),
            f">= {min_distinct_scores}",
        ),
        (
            "feature_count",
            "fail" if expected_features else "warn",
            len(feature_names) == expected_features,
            str(len(feature_names)),
            str(expected_features or "no saved models"),
        ),
    ]
    return spark.createDataFrame(
        [(name, sev if not ok else "pass", bool(ok), obs, exp) for name, sev, ok, obs, exp in rows],
        "check string, severity string, passed boolean, observed string, expected string",
    )
