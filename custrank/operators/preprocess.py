"""Leakage-safe preprocessing: stratified split, fitted spec (medians, missing flags,
frequency encodings) and the ordered model matrix.

The spec is fitted on training rows only. Medians are exact and computed with
the distributed rank operator; frequency tables are joined back, broadcast
only when their measured size is below a fixed bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, FORBIDDEN_COLUMNS, RankingConfig, forbidden_features
from custrank.operators.rank import exact_medians, ordered_positions

MISSING_VALUE = "missing"
# The frequencies of a feature are broadcast up to this size; larger ones use a shuffle join.
BROADCAST_FREQUENCY_BYTES = 64 << 20
# What a row of them takes in memory besides its text.
FREQUENCY_ROW_BYTES = 64


def assert_no_leakage(feature_names: list[str] | tuple[str, ...]) -> None:
    leaked = forbidden_features(feature_names)
    if leaked:
        raise ValueError(f"forbidden columns in the feature list: {', '.join(leaked)}")


def leakage_report(table_columns: list[str], config: RankingConfig = DEFAULT_CONFIG) -> list[tuple[str, bool, bool]]:
    candidates = set(config.numeric_features) | set(config.categorical_features)
    present = set(table_columns)
    return [(name, name in present, name in candidates) for name in FORBIDDEN_COLUMNS]


def _numeric_long(features: DataFrame, config: RankingConfig) -> DataFrame:
    """Unpivot the numeric features to (column_name, value)."""
    cols = list(config.numeric_features)
    return features.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")


def _positions(spark, config: RankingConfig) -> DataFrame:
    return spark.createDataFrame(
        [(i, c) for i, c in enumerate(config.numeric_features)], "position int, column_name string"
    )


def _null_presence(features: DataFrame, config: RankingConfig) -> DataFrame:
    flags = features.agg(*[F.max(F.col(c).isNull()).alias(c) for c in config.numeric_features])
    return flags.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(False)).alias("has_nulls"))
                  for c in config.numeric_features]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.has_nulls")


def numeric_medians(features: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """(position, column_name, median, has_nulls): exact median of non-null values, 0.0 when all are null."""
    medians = exact_medians(_numeric_long(features, config), "column_name", "value")
    return _assemble_medians(medians, features, config)


def approx_numeric_medians(
    features: DataFrame, config: RankingConfig = DEFAULT_CONFIG, accuracy: int = 10_000
) -> DataFrame:
    """Medians from mergeable quantile sketches (rank error at most n/accuracy); null presence exact."""
    row = features.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in config.numeric_features]
    )
    medians = row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("median")) for c in config.numeric_features])
        ).alias("kv")
    ).select("kv.column_name", "kv.median")
    return _assemble_medians(medians, features, config)


def _assemble_medians(medians: DataFrame, features: DataFrame, config: RankingConfig) -> DataFrame:
    nulls = _null_presence(features, config)
    return (
        _positions(features.sparkSession, config)
        .join(medians, "column_name", "left")
        .join(nulls, "column_name", "left")
        .select(
            "position",
            "column_name",
            F.coalesce(F.col("median"), F.lit(0.0)).alias("median"),
            F.coalesce(F.col("has_nulls"), F.lit(False)).alias("has_nulls"),
        )
        .orderBy("position")
    )


def category_frequencies(features: DataFrame, config: RankingConfig = DEFAULT_CONFIG) -> DataFrame:
    """(column_name, value, freq): share of rows per value, null counted as 'missing'."""
    cols = list(config.categorical_features)
    long = features.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(MISSING_VALUE)).alias("value"))
                    for c in cols
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    total = features.agg(F.count(F.lit(1)).alias("_total"))
    # ``total`` is a single row.
    return counts.crossJoin(F.broadcast(total)).select(
        "column_name", "value", (F.col("_n") / F.col("_total")).alias("freq")
    )


@dataclass(frozen=True)
class FeatureSpec:
    """Fitted preprocessing: medians and missing flags (bounded by the feature count, kept as
    literals) and the frequency table (kept as a DataFrame; its size grows with the data). ``broadcast``
    names the features whose frequencies are small enough to be sent to every executor."""

    numeric: tuple[str, ...]
    medians: tuple[float, ...]
    missing: tuple[str, ...]
    categorical: tuple[str, ...]
    frequencies: DataFrame
    broadcast: frozenset[str]

    @property
    def feature_names(self) -> list[str]:
        return (
            list(self.numeric)
            + [f"{c}_missing" for c in self.missing]
            + [f"{c}_freq" for c in self.categorical]
        )


def fit_spec(train: DataFrame, config: RankingConfig = DEFAULT_CONFIG, *, exact: bool = True) -> FeatureSpec:
    medians_df = numeric_medians(train, config) if exact else approx_numeric_medians(train, config)
    rows = medians_df.collect()
    by_name = {r["column_name"]: r for r in rows}
    numeric = tuple(config.numeric_features)
    frequencies = category_frequencies(train, config).checkpoint(eager=True)
    sizes = frequencies.groupBy("column_name").agg(F.sum(F.octet_length("value") + FREQUENCY_ROW_BYTES).alias("bytes"))
    small = sizes.where(F.col("bytes") <= BROADCAST_FREQUENCY_BYTES).collect()
    spec = FeatureSpec(
        numeric=numeric,
        medians=tuple(float(by_name[c]["median"]) for c in numeric),
        missing=tuple(c for c in numeric if by_name[c]["has_nulls"]),
        categorical=tuple(config.categorical_features),
        frequencies=frequencies,
        broadcast=frozenset(row["column_name"] for row in small),
    )
    assert_no_leakage(spec.feature_names)
    return spec


def _frequency_lookup(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Adds ``<col>_freq`` for every categorical column via joins on (value)."""
    freq = spec.frequencies
    out = df
    for c in spec.categorical:
        table = freq.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("freq").alias(f"{c}_freq")
        )
        table = F.broadcast(table) if c in spec.broadcast else table
        key = F.coalesce(F.col(c), F.lit(MISSING_VALUE))
        out = out.join(table, key == F.col(f"_{c}_value"), "left").drop(f"_{c}_value")
    return out


def feature_columns(spec: FeatureSpec) -> list[Column]:
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(spec.numeric, spec.medians)]
    flags = [F.when(F.col(c).isNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for c in spec.missing]
    freqs = [F.coalesce(F.col(f"{c}_freq"), F.lit(0.0)) for c in spec.categorical]
    return numeric + flags + freqs


def apply_spec(df: DataFrame, spec: FeatureSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """(customer_id, features array<double>, feature_names array<string>, *keep) in spec order."""
    encoded = _frequency_lookup(df, spec)
    names = F.array(*[F.lit(n) for n in spec.feature_names])
    return encoded.select(
        "customer_id", F.array(*feature_columns(spec)).alias("features"), names.alias("feature_names"), *keep
    )


def stratified_split(
    df: DataFrame,
    *,
    label: str = "converted_12m",
    id_col: str = "customer_id",
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """(id, split): ceil(test_fraction * n) test rows, each label class within one row of its share
    when both classes exist and the smaller has two rows; seeded hash order decides which rows."""
    counts = {r[0]: r[1] for r in df.groupBy(F.col(label)).count().collect()}
    n = sum(counts.values())
    share = Fraction(str(test_fraction))
    test_total = math.ceil(share * n)
    stratify = len(counts) > 1 and min(counts.values()) >= 2
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    if stratify:
        quotas = _class_quotas(counts, share, test_total)
        group = F.col(label)
    else:
        quotas = {0: test_total}
        group = F.lit(0)
    keyed = df.select(id_col, group.alias("_class"), h.alias("_h"))
    ranked = ordered_positions(keyed, [F.col("_class").asc(), F.col("_h").asc(), F.col(id_col).asc()], out="_pos")
    starts, running = {}, 0
    for cls in sorted(quotas, key=lambda c: (c is not None, c)):
        starts[cls] = running
        running += counts[cls] if stratify else n
    start = F.create_map(*[x for cls, s in starts.items() for x in (F.lit(cls), F.lit(s))])
    quota = F.create_map(*[x for cls, q in quotas.items() for x in (F.lit(cls), F.lit(q))])
    rel = F.col("_pos") - start[F.col("_class")]
    return ranked.select(
        id_col, F.when(rel <= quota[F.col("_class")], F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def _class_quotas(counts: dict, fraction: Fraction, total: int) -> dict:
    """Floor of each class's share, the remaining test rows going to the largest fractional parts."""
    base = {c: math.floor(fraction * n) for c, n in counts.items()}
    remainder = total - sum(base.values())
    by_fraction = sorted(counts, key=lambda c: (-(fraction * counts[c] - base[c]), str(c)))
    for c in by_fraction[: max(0, remainder)]:
        base[c] += 1
    return base
