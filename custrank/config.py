"""Run configuration: windows, split, model and scenario settings.

All values are plain literals so that every predicate built from them is a
constant Catalyst can push into the parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# Numeric model features, in matrix order.
NUMERIC_FEATURES: tuple[str, ...] = (
    "total_txn_amt_365",
    "txn_count_365",
    "avg_txn_amt_365",
    "max_txn_amt_365",
    "credit_txn_count_365",
    "debit_txn_count_365",
    "active_days_365",
    "recency_days",
    "tenure_days",
    "account_count",
    "active_account_count",
    "dormant_account_count",
    "closed_account_count",
    "total_balance",
    "avg_balance",
    "annual_income",
    "risk_score",
    "age",
    "lead_age_days",
)

# Categorical model features, frequency-encoded, in matrix order.
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "gender",
    "city",
    "state",
    "lead_source",
    "occupation",
    "marital_status",
    "customer_segment",
    "best_first_option",
    "best_second_option",
    "chosen_product",
)

# Columns that must never reach the model: targets, then the id and personal
# data, then dates.
TARGET_COLUMNS: tuple[str, ...] = ("future_revenue_12m", "converted_12m", "converted_30d")
IDENTITY_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "dob",
    "postal_code",
)
DATE_COLUMNS: tuple[str, ...] = ("first_txn", "last_txn", "date_of_lead", "snapshot_date")
FORBIDDEN_COLUMNS: tuple[str, ...] = TARGET_COLUMNS + IDENTITY_COLUMNS + DATE_COLUMNS

# Portfolio scenarios: name and multiplier of the base expected value.
SCENARIOS: tuple[tuple[str, float], ...] = (
    ("Pessimistic", 0.78),
    ("Base", 1.0),
    ("Optimistic", 1.18),
)
# Conversion changes of the sensitivity grid.
SENSITIVITY_CHANGES: tuple[float, ...] = (-0.2, -0.1, 0.0, 0.1, 0.2)

# Start of the recent feed; earlier event times are late arrivals.
RECENT_FEED_START = "2025-07-01 00:00:00"


@dataclass(frozen=True)
class RankingConfig:
    lookback_days: int = 365
    horizon_days: int = 365
    test_fraction: float = 0.2
    seed: int = 42
    boosting_rounds: int = 250
    learning_rate: float = 0.05
    l2_regularization: float = 0.05
    max_depth: int = 3
    min_rows_per_leaf: int = 20
    importance_repeats: int = 8
    stale_after_days: int = 180
    low_risk_score: float = 500.0
    neutral_risk_score: float = 650.0
    hot_from: int = 70
    medium_from: int = 30
    scenario_months: int = 12
    scenarios: tuple[tuple[str, float], ...] = SCENARIOS
    sensitivity_changes: tuple[float, ...] = SENSITIVITY_CHANGES
    precision_fractions: tuple[float, ...] = (0.1, 0.2)
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES
    categorical_features: tuple[str, ...] = CATEGORICAL_FEATURES
    extra: dict = field(default_factory=dict, compare=False, hash=False)


DEFAULT_CONFIG = RankingConfig()


def forbidden_features(feature_names: Iterable[str]) -> list[str]:
    """Forbidden columns that a feature list uses, under their own names or encoded (``_freq``, ``_missing``)."""
    sources = {name.removesuffix("_missing").removesuffix("_freq") for name in feature_names}
    return sorted((sources | set(feature_names)) & set(FORBIDDEN_COLUMNS))
