"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Every statement reads the raw exports registered as views under their table
names (``customer_profiles``, ``account_master``, ``txn_history``,
``txn_recent``). Shared relations live in ``.sql`` files beside the operators
that compute them; a statement is the chain of relations it needs as common
table expressions followed by its final SELECT.
"""

from __future__ import annotations

from pathlib import Path

OPERATORS = Path(__file__).resolve().parent.parent / "operators"

TRAINING_LABELS = (
    "COALESCE(l.future_revenue_12m, 0.0) AS future_revenue_12m, "
    "COALESCE(l.converted_12m, 0) AS converted_12m,"
)


def _sql(name: str, **fill: str) -> str:
    text = (OPERATORS / f"{name}.sql").read_text()
    for key, value in fill.items():
        text = text.replace("{" + key + "}", value)
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def base_relations() -> list[tuple[str, str]]:
    """(name, body) of the shared relations, in dependency order."""
    return [
        ("transactions_clean", _sql("transactions_clean")),
        ("snapshot_dates", _sql("snapshot_dates")),
        ("profiles", "SELECT DISTINCT * FROM customer_profiles"),
        ("activity_scoring", _sql("transaction_features", snapshot="scoring_snapshot")),
        ("activity_training", _sql("transaction_features", snapshot="training_snapshot")),
        ("account_features", _sql("account_features")),
        ("future_labels", _sql("future_labels", snapshot="training_snapshot")),
        (
            "training_features",
            _sql(
                "customer_features",
                snapshot="training_snapshot",
                activity="activity_training",
                label_columns=TRAINING_LABELS,
                label_join="LEFT JOIN future_labels AS l ON l.customer_id = p.customer_id",
                window_days="365",
            ),
        ),
        (
            "scoring_features",
            _sql(
                "customer_features",
                snapshot="scoring_snapshot",
                activity="activity_scoring",
                label_columns="",
                label_join="",
                window_days="0",
            ),
        ),
        ("current_predictions", _sql("activity_predictions", features="scoring_features")),
        ("training_predictions", _sql("activity_predictions", features="training_features")),
        ("evaluation", _sql("evaluation")),
        ("lead_scores", _sql("lead_scores")),
        ("previous_scores", _sql("lead_scores").replace("current_predictions", "training_predictions")),
        ("fallback_reasons", _sql("fallback_reasons")),
        ("risk_signals", _sql("risk_signals")),
    ]


def compose(final: str) -> str:
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in base_relations())
    own_ctes = final.startswith("WITH ")
    return f"WITH {ctes}{',' if own_ctes else ''}\n{final.removeprefix('WITH ')}"


FINAL_SELECTS = {
    "transactions_clean": "SELECT * FROM transactions_clean",
    "transaction_quarantine": None,
    "customer_identity_groups": None,
    "snapshot_dates": "SELECT * FROM snapshot_dates",
    "transaction_features": "SELECT * FROM activity_scoring",
    "account_features": "SELECT * FROM account_features",
    "future_labels": "SELECT * FROM future_labels",
    "training_features": "SELECT * FROM training_features",
    "scoring_features": "SELECT * FROM scoring_features",
    "lead_scores": "SELECT * FROM lead_scores",
    "fallback_reasons": "SELECT * FROM fallback_reasons",
    "risk_signals": "SELECT * FROM risk_signals",
}


def reference_queries() -> dict[str, str]:
    queries = {}
    for name, final in FINAL_SELECTS.items():
        queries[name] = _sql(name) if final is None else compose(final)
    for name in FINAL_QUERY_FILES:
        queries[name] = compose(_sql(name))
    return queries


# Queries whose final SELECT is its own .sql file over the shared relations.
FINAL_QUERY_FILES = (
    "risk_summary",
    "top_risk_alerts",
    "top_leads",
    "lead_category_counts",
    "score_histogram",
    "scenario_forecasts",
    "scenario_sensitivity",
    "seasonality_monthly",
    "seasonality_pattern",
    "regression_metrics",
    "roc_auc",
    "brier_score",
    "precision_at_fraction",
    "decile_lift",
    "calibration_curve",
    "residual_records",
    "residual_summary",
    "error_distribution",
    "masked_contacts",
    "product_match_flags",
    "customer_id_uniqueness",
    "arrival_lateness",
    "methodology_counts",
    "numeric_medians",
    "category_frequencies",
    "lead_explorer_filter",
    "filtered_kpis",
    "top_products",
    "lead_movements",
    "feed_reconciliation",
    "data_quality_trend",
    "group_score_quality",
    "reactivation_stream",
    "lead_capture_features",
    "lead_summary_cube",
    "cohort_value",
)
