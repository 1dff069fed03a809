"""How customers and predictions differ between two snapshots or between groups of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, RankingConfig
from custrank.operators.metrics import roc_auc
from custrank.operators.preprocess import MISSING_VALUE
from custrank.operators.rank import cumulative_before
from custrank.operators.scoring import lead_category, percentile_score

# Values closer than this many decimals count as equal.
DECIMALS = 6


def _value_counts(training: DataFrame, scoring: DataFrame, columns: tuple[str, ...], dtype: str) -> DataFrame:
    """(column_name, value, t, s): rows of each table that hold the value; null is a value of its own."""
    sides = []
    for side, table in enumerate((training, scoring)):
        values = table.select(*[F.col(c).cast(dtype) for c in columns]).unpivot([], list(columns), "column_name", "value")
        sides.append(values.withColumn("_side", F.lit(side)))
    value = F.round("value", DECIMALS) if dtype == "double" else F.col("value")
    return sides[0].unionByName(sides[1]).groupBy("column_name", value.alias("value")).agg(
        F.count_if(F.col("_side") == 0).alias("t"), F.count_if(F.col("_side") == 1).alias("s")
    )


def feature_drift(training: DataFrame, scoring: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per model feature the share of nulls in both tables and the distance, 0 to 1, of its two distributions.

    Numeric features: the largest difference between the two cumulative distributions of the
    known values (null when a side has none). Categorical ones: half the summed differences of
    the values' shares, null being the value 'missing' (null when a table is empty).
    """
    numeric = _value_counts(training, scoring, config.numeric_features, "double")
    categorical = _value_counts(training, scoring, config.categorical_features, "string")

    def totals(counts: DataFrame) -> DataFrame:
        null = F.col("value").isNull()
        return counts.groupBy("column_name").agg(
            F.sum("t").alias("nt"),
            F.sum("s").alias("ns"),
            F.sum(F.when(null, F.col("t")).otherwise(0)).alias("nt_null"),
            F.sum(F.when(null, F.col("s")).otherwise(0)).alias("ns_null"),
        )

    # Totals have one row per feature.
    numeric_totals = totals(numeric).withColumn("kt", F.col("nt") - F.col("nt_null")).withColumn("ks", F.col("ns") - F.col("ns_null"))
    # With each value weighing t * ks - s * kt, the running sum over kt * ks is the difference of the two
    # cumulative shares, in whole numbers until the last step.
    weighed = (
        numeric.where(F.col("value").isNotNull())
        .join(F.broadcast(numeric_totals.select("column_name", "kt", "ks")), "column_name")
        .select("column_name", "value", (F.col("t") * F.col("ks") - F.col("s") * F.col("kt")).alias("weight"))
    )
    running = cumulative_before(weighed, "value", "weight", groups=["column_name"])
    widest = running.groupBy("column_name").agg(F.max(F.abs(F.col("before") + F.col("weight"))).alias("widest"))
    both = F.col("kt").cast("double") * F.col("ks")
    numeric_drift = numeric_totals.join(widest, "column_name", "left").withColumn("drift", F.try_divide("widest", both))

    named = categorical.withColumn("name", F.coalesce("value", F.lit(MISSING_VALUE)))
    named = named.groupBy("column_name", "name").agg(F.sum("t").alias("t"), F.sum("s").alias("s"))
    categorical_totals = totals(categorical)
    difference = F.abs(F.try_divide("t", "nt") - F.try_divide("s", "ns"))
    shares = named.join(F.broadcast(categorical_totals.select("column_name", "nt", "ns")), "column_name")
    halves = shares.groupBy("column_name").agg((F.sum(difference) / 2).alias("drift"))
    categorical_drift = categorical_totals.join(halves, "column_name")

    found = numeric_drift.select("column_name", "nt", "ns", "nt_null", "ns_null", "drift").unionByName(categorical_drift)
    features = [(i, c, "numeric") for i, c in enumerate(config.numeric_features)]
    features += [(len(features) + i, c, "categorical") for i, c in enumerate(config.categorical_features)]
    names = training.sparkSession.createDataFrame(features, "position int, column_name string, kind string")
    return names.join(found, "column_name", "left").orderBy("position").select(
        "column_name",
        "kind",
        F.try_divide("nt_null", "nt").alias("training_missing"),
        F.try_divide("ns_null", "ns").alias("scoring_missing"),
        "drift",
    )


def group_score_quality(predictions: DataFrame, groups: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quality of the predictions within every value of the categorical features of ``groups``
    (one row per customer_id). Lead classes come from one ranking of all customers."""
    features = list(config.categorical_features)
    ranked = percentile_score(predictions, "expected_value").withColumn("_hot", lead_category(F.col("lead_score"), config) == "Hot")
    named = groups.select("customer_id", *[F.coalesce(c, F.lit(MISSING_VALUE)).alias(c) for c in features])
    measures = ["actual_future_revenue_12m", "actual_converted_12m", "predicted_cltv", "predicted_propensity", "_hot"]
    rows = ranked.select("customer_id", *measures).join(named, "customer_id")
    # Feature names hold no '=', so the joined name is unique.
    rows = rows.unpivot(measures, features, "column_name", "value").withColumn("_group", F.concat_ws("=", "column_name", "value"))
    error = F.col("actual_future_revenue_12m") - F.col("predicted_cltv")
    quality = rows.groupBy("_group", "column_name", "value").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("actual_converted_12m").alias("conversion_rate"),
        F.avg("predicted_propensity").alias("mean_propensity"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("forecast_bias"),
        F.avg(F.col("_hot").cast("int")).alias("hot_share"),
    )
    auc = roc_auc(rows, "actual_converted_12m", "predicted_propensity", by="_group").select("_group", "auc")
    return quality.join(auc, "_group").select(
        "column_name", "value", "customers", "conversion_rate", "mean_propensity", "auc", "mae", "forecast_bias", "hot_share"
    )


def lead_movements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Each current customer's score and class in two rankings, and the movement between the classes.

    Customers without expected value in both are 'inactive': their shared rank shifts with the
    others', not through a change of theirs. Customers absent from the earlier ranking have no movement.
    """
    earlier = previous.select(
        "customer_id",
        F.col("lead_score").alias("previous_score"),
        F.col("lead_category").alias("previous_category"),
        F.col("expected_value").alias("_previous_value"),
    )
    level = lambda name: F.array_position(F.array(*map(F.lit, ("Cold", "Medium", "Hot"))), F.col(name))
    before, now = level("previous_category"), level("lead_category")
    movement = (
        F.when((F.col("_previous_value") == 0) & (F.col("expected_value") == 0), "inactive")
        .when(now > before, "up")
        .when(now < before, "down")
        .when(now == before, "same")
    )
    return current.join(earlier, "customer_id", "left").select(
        "customer_id",
        "previous_score",
        F.col("lead_score").alias("current_score"),
        "previous_category",
        F.col("lead_category").alias("current_category"),
        movement.alias("movement"),
    )
