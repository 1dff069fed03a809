"""Lead exploration: the scored-lead view with profile details, its filters, KPIs,
counts, display tables, lookups and masked contact details."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custrank.functions.masking import mask_email, mask_phone
from custrank.operators.rank import ordered_positions
from custrank.operators.risk import top_k

EXPLORER_COLUMNS = (
    "customer_id",
    "lead_score",
    "lead_category",
    "expected_value",
    "predicted_cltv",
    "predicted_propensity",
    "customer_segment",
    "best_first_option",
    "chosen_product",
    "city",
)

# How Parquet files of ``sorted_for_lookup`` are written. A lookup reads one small row group at most; the bloom
# filters also rule out ids that lie within a group's range but do not occur.
LOOKUP_GROUP_ROWS = 50_000
LOOKUP_FILES = {
    "parquet.block.row.count.limit": LOOKUP_GROUP_ROWS,
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.expected.ndv#customer_id": LOOKUP_GROUP_ROWS,
}


def lead_profile(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lead scores joined to one profile row per customer."""
    side = profiles.select("customer_id", "customer_segment", "best_first_option", "chosen_product", "city")
    return scores.join(side, "customer_id", "left").select(*EXPLORER_COLUMNS)


@dataclass(frozen=True)
class LeadFilter:
    """Explorer filter; None means every non-null value present (score range: min..max)."""

    categories: Sequence[str] | None = None
    score_range: tuple[int, int] | None = None
    segments: Sequence[str] | None = None
    products: Sequence[str] | None = None


def _in(column: str, chosen: Sequence[str] | None) -> Column:
    c = F.col(column)
    return c.isNotNull() if chosen is None else c.isin(list(chosen))


def lead_filter(view: DataFrame, choice: LeadFilter = LeadFilter()) -> DataFrame:
    score = F.col("lead_score")
    in_range = score.isNotNull() if choice.score_range is None else score.between(*choice.score_range)
    return view.where(
        _in("lead_category", choice.categories)
        & _in("customer_segment", choice.segments)
        & _in("best_first_option", choice.products)
        & in_range
    )


OPTION_KINDS = ("lead_category", "customer_segment", "best_first_option")


def filter_options(view: DataFrame) -> DataFrame:
    """(kind, value, position): distinct non-null choices per kind in code-point order, plus the score range."""
    long = view.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in OPTION_KINDS])).alias(
            "kv"
        )
    ).select("kv.kind", "kv.value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    # A handful of option kinds, each with few distinct values: ranking within a kind is small.
    ranked = distinct.withColumn(
        "position", F.row_number().over(Window.partitionBy("kind").orderBy("value")).cast("int")
    )
    bounds = view.agg(F.min("lead_score").alias("lo"), F.max("lead_score").alias("hi"))
    score_rows = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit("score_min").alias("kind"), F.col("lo").cast("string").alias("value")),
                F.struct(F.lit("score_max").alias("kind"), F.col("hi").cast("string").alias("value")),
            )
        ).alias("kv")
    ).select("kv.kind", "kv.value", F.lit(1).alias("position")).where(F.col("value").isNotNull())
    return ranked.unionByName(score_rows)


def filtered_kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("lead_category") == "Hot").alias("hot"),
        F.count_if(F.col("lead_category") == "Medium").alias("medium"),
        F.avg(F.col("lead_score").cast("double")).alias("mean_lead_score"),
        F.coalesce(F.sum("expected_value"), F.lit(0.0)).alias("total_expected_value"),
    )


CUBE_FILTERS = ("lead_category", "lead_score", "customer_segment", "best_first_option")


def lead_summary_cube(rows: DataFrame) -> DataFrame:
    """The KPIs of ``rows`` for every choice of one value or none for each filter; null stands for none.

    ``rows`` have no nulls in the filtered columns (see ``lead_filter``). They are summed by all four
    filters first, so that only the few sums are repeated for the sixteen groupings.
    """
    cells = rows.groupBy(*CUBE_FILTERS).agg(
        F.count(F.lit(1)).alias("cell_leads"),
        F.coalesce(F.sum("expected_value"), F.lit(0.0)).alias("cell_value"),
    )
    cells = cells.withColumns({"score": F.col("lead_score"), "category": F.col("lead_category")})
    leads = F.sum("cell_leads")
    of_category = lambda name: F.coalesce(F.sum(F.when(F.col("category") == name, F.col("cell_leads"))), F.lit(0))
    return cells.cube(*CUBE_FILTERS).agg(
        leads.alias("leads"),
        of_category("Hot").alias("hot"),
        of_category("Medium").alias("medium"),
        (F.sum(F.col("score") * F.col("cell_leads")) / leads).alias("mean_lead_score"),
        F.sum("cell_value").alias("total_expected_value"),
    )


def kpis_from_cube(cube: DataFrame, choice: LeadFilter = LeadFilter()) -> DataFrame:
    """What ``filtered_kpis`` gives for the ``choice``, read from the summary instead of the leads."""
    cells = lead_filter(cube, choice)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return cells.agg(
        *[total(name).alias(name) for name in ("leads", "hot", "medium")],
        (F.sum(F.col("mean_lead_score") * F.col("leads")) / F.sum("leads")).alias("mean_lead_score"),
        total("total_expected_value").cast("double").alias("total_expected_value"),
    )


def top_products(rows: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        rows.where(F.col("best_first_option").isNotNull())
        .groupBy(F.col("best_first_option").alias("product"))
        .agg(F.count(F.lit(1)).alias("leads"))
    )
    return top_k(counts, [F.col("leads").desc(), F.col("product").asc()], k).select("position", "product", "leads")


def money_text(value: Column) -> Column:
    """'INR 1,234,568': rounded half to even to a whole number with thousands separators; 'N/A' for null."""
    return F.when(value.isNull(), F.lit("N/A")).otherwise(F.concat(F.lit("INR "), F.format_number(F.bround(value, 0), 0)))


def percent_text(value: Column) -> Column:
    """0.4567 -> '45.7%' (one decimal, half to even)."""
    return F.when(value.isNull(), F.lit("N/A")).otherwise(
        F.concat(F.format_string("%.1f", F.bround(value * F.lit(100.0), 1)), F.lit("%"))
    )


def _with_names(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    return rows.join(profiles.select("customer_id", "first_name", "last_name"), "customer_id", "left")


def lead_table(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Display table of filtered leads, best first, with formatted money and propensity."""
    named = _with_names(rows, profiles)
    ranked = ordered_positions(
        named,
        [F.col("lead_score").desc(), F.col("expected_value").desc(), F.col("customer_id").asc()],
    )
    return ranked.select(
        "position",
        "customer_id",
        "first_name",
        "last_name",
        F.col("customer_segment").alias("segment"),
        F.col("best_first_option").alias("primary_product"),
        F.col("lead_category").alias("category"),
        F.col("lead_score").alias("score"),
        percent_text(F.col("predicted_propensity")).alias("propensity"),
        money_text(F.col("predicted_cltv")).alias("predicted_cltv"),
        money_text(F.col("expected_value")).alias("expected_value"),
    ).orderBy("position")


def _text_or_none(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("None"))


def customer_picker(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    named = _with_names(rows, profiles)
    label = F.concat(
        _text_or_none(F.col("customer_id")),
        F.lit(" | "),
        _text_or_none(F.col("first_name")),
        F.lit(" "),
        _text_or_none(F.col("last_name")),
        F.lit(" | "),
        _text_or_none(F.col("lead_score")),
        F.lit(" ("),
        _text_or_none(F.col("lead_category")),
        F.lit(")"),
    )
    ranked = ordered_positions(named, [F.col("lead_score").desc(), F.col("customer_id").asc()])
    return ranked.select("position", "customer_id", label.alias("label")).orderBy("position")


def lead_records(view: DataFrame, drivers: DataFrame | None) -> DataFrame:
    """What a lookup tells about each lead: score, profile and, if known, the explanation."""
    if drivers is None:
        rows = view.withColumn("top_drivers", F.lit(None).cast("string"))
    else:
        rows = view.join(drivers.select("customer_id", "top_drivers"), "customer_id", "left")
    return rows.select(
        "customer_id",
        "lead_score",
        "lead_category",
        "expected_value",
        "predicted_cltv",
        "predicted_propensity",
        "customer_segment",
        "best_first_option",
        "top_drivers",
    )


def sorted_for_lookup(records: DataFrame) -> DataFrame:
    """In the order of ids, so that each file, row group and page has a narrow range of them."""
    return records.repartitionByRange("customer_id").sortWithinPartitions("customer_id")


def customer_lookup(records: DataFrame, customer_id: str) -> DataFrame:
    """The record of one customer, by its exact id; no row if there is none."""
    return records.where(F.col("customer_id") == F.lit(customer_id))


def masked_contacts(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "customer_id",
        mask_email(F.col("email")).alias("email_masked"),
        mask_phone(F.col("phone")).alias("phone_masked"),
    )


def product_match_flags(profiles: DataFrame) -> DataFrame:
    chosen = F.col("chosen_product")
    return profiles.select(
        "customer_id",
        F.coalesce(chosen == F.col("best_first_option"), F.lit(False)).alias("matches_first"),
        F.coalesce(chosen == F.col("best_second_option"), F.lit(False)).alias("matches_second"),
    )
