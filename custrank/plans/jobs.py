"""Named jobs over one delivery folder.

Every public function takes ``(spark, folder)``, where ``folder`` holds the
four raw exports as parquet (``customer_profiles``, ``account_master``,
``txn_history``, ``txn_recent``), and returns a DataFrame. Jobs that must
persist a table write it under a fresh folder in the session's shared
checkpoint folder and return the table read back from storage.

Jobs named after the evaluation, scoring, risk and exploration tables use
the rule-based activity predictions (value = last-year spend, propensity =
active days / (active days + 2)) so they run without training; the model
jobs, the documents and the whole runs use the trained models.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrank.config import DEFAULT_CONFIG, FORBIDDEN_COLUMNS
from custrank.operators import accounts as acc
from custrank.operators import diagnostics as diag
from custrank.operators import drift, reconcile
from custrank.operators import explain as expl
from custrank.operators import explore as exp
from custrank.operators import features as feat
from custrank.operators import metrics as met
from custrank.operators import portfolio as port
from custrank.operators import preprocess as prep
from custrank.operators import quality as qual
from custrank.operators import risk as rsk
from custrank.operators import seasonality as seas
from custrank.operators import transactions as tx
from custrank.operators import upsert as ups
from custrank.operators.bootstrap import metric_intervals as intervals_of
from custrank.operators.calibration import correct
from custrank.operators.cohorts import cohort_value as cohort_value_of
from custrank.operators.contributions import value_contributions
from custrank.operators.documents import random_rows
from custrank.operators.identity import identity_groups
from custrank.operators.leaderboard import model_leaderboard as leaderboard_of
from custrank.operators.models import value_of, value_output
from custrank.operators.scoring import activity_predictions, fallback_reason_column
from custrank.operators.scoring import fallback_reasons as fallback_of
from custrank.operators.scoring import lead_scores as scores_of
from custrank.operators.unusual import unusual_transactions as unusual_of
from custrank.plans import backtest, runs
from custrank.plans.evaluation import activity_evaluation_frame
from custrank.plans.inputs import RankingInputs
from custrank.plans.modeling import ModelRun, saved_feature_count, state_folder
from custrank.session import materialize, scratch_path, shared_root, written_once
from custrank.sources.csv_files import read_csv, write_csv
from custrank.streaming import feed, reactivation


TRAINING_RUN = (
    "trained_at_utc string, cltv_model string, propensity_model string, feature_count int, train_rows bigint, "
    "test_rows bigint, positive_rate double, propensity_auc double, propensity_brier double, cltv_rmse double, "
    "cltv_mae double, precision_at_10pct double, precision_at_20pct double"
)


def _inputs(spark: SparkSession, folder: str | RankingInputs, materialize: bool = True) -> RankingInputs:
    """The folder's tables; jobs that run others hand on their own, so that shared tables are built once."""
    if isinstance(folder, RankingInputs):
        return folder
    return RankingInputs(spark, folder, materialize=materialize)


def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    return materialize(df, name)


# ---- transactions and features -------------------------------------------------


def tx_union(spark: SparkSession, folder: str) -> DataFrame:
    raw = _inputs(spark, folder).raw
    return tx.union_exports(raw.history, raw.recent)


def transactions_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).clean


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    raw = _inputs(spark, folder).raw
    return _written(tx.quarantine_transactions(raw.history, raw.recent), spark, "transaction_quarantine")


def snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    return tx.snapshot_dates(_inputs(spark, folder).clean)


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return tx.transaction_features(inputs.clean, inputs.scoring_snapshot, inputs.config.lookback_days)


def account_features(spark: SparkSession, folder: str) -> DataFrame:
    return acc.account_features(_inputs(spark, folder).raw.accounts)


def future_labels(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return tx.future_labels(inputs.clean, inputs.training_snapshot, inputs.config.horizon_days)


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    # The table is the result itself, read once: no scratch copy first.
    return _inputs(spark, folder, materialize=False).training_features


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder, materialize=False).scoring_features


def customer_feature_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.feature_stage(_inputs(spark, folder), scratch_path(spark, "features")).metadata


def feature_backfill(spark: SparkSession, folder: str, snapshots: Iterable[dt.date] | None = None) -> DataFrame:
    """Labelled feature rows at past dates, by default the twelve latest month starts with a full label window."""
    inputs = _inputs(spark, folder)
    raw, config = inputs.raw, inputs.config
    dates = feat.month_starts(inputs.training_snapshot) if snapshots is None else list(snapshots)
    clean = inputs.clean
    if dates:
        start, end = min(dates) - dt.timedelta(config.lookback_days), max(dates) + dt.timedelta(config.horizon_days)
        clean = tx.clean_between(raw.history, raw.recent, start, end)
    return _written(feat.feature_backfill(raw.customers, raw.accounts, clean, dates, config), spark, "feature_backfill")


def lead_capture_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each lead's activity in the year before it was captured, with its 30-day outcome."""
    inputs = _inputs(spark, folder)
    return _written(feat.lead_capture_features(inputs.raw.customers, inputs.clean, inputs.config), spark, "lead_capture_features")


def account_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every account, merged into a table kept by account id."""
    versions = _inputs(spark, folder).raw.accounts.select(*acc.ACCOUNT_COLUMNS)
    return ups.merge_by_key(spark, scratch_path(spark, "accounts_current"), versions, "account_id", acc.latest_account_versions)


def transaction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction history with the recent feed merged into it, one current row per transaction id."""
    raw = _inputs(spark, folder).raw
    table = scratch_path(spark, "transactions_current")
    for rows in (ups.history_as_current(raw.history), ups.recent_as_current(raw.recent)):
        merged = ups.merge_by_key(spark, table, rows, "transaction_id", ups.latest_transactions)
    return merged.select(*ups.TRANSACTION_COLUMNS)


def unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions of at least ten times what the customer usually spent in the year before."""
    return unusual_of(transaction_upsert(spark, folder))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return tx.arrival_lateness(_inputs(spark, folder).raw.recent)


# ---- preprocessing --------------------------------------------------------------


def numeric_medians(spark: SparkSession, folder: str) -> DataFrame:
    return prep.numeric_medians(_inputs(spark, folder).training_features)


def approx_numeric_medians(spark: SparkSession, folder: str) -> DataFrame:
    return prep.approx_numeric_medians(_inputs(spark, folder).training_features)


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return prep.category_frequencies(_inputs(spark, folder).training_features)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    spec = prep.fit_spec(inputs.training_features)
    return prep.apply_spec(inputs.training_features, spec)


def scoring_matrix(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    spec = prep.fit_spec(inputs.training_features)
    return prep.apply_spec(inputs.scoring_features, spec)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    config = DEFAULT_CONFIG
    return prep.stratified_split(
        _inputs(spark, folder).training_features, test_fraction=config.test_fraction, seed=config.seed
    )


def leakage_guard(spark: SparkSession, folder: str) -> DataFrame:
    columns = _inputs(spark, folder, materialize=False).training_features.columns
    return spark.createDataFrame(
        prep.leakage_report(columns), "column_name string, present_in_table boolean, in_features boolean"
    )


# ---- models ---------------------------------------------------------------------


def _model_run(spark: SparkSession, folder: str | RankingInputs) -> ModelRun:
    """The models of the folder; jobs that share inputs share their split, models and importance too."""
    inputs = _inputs(spark, folder)
    return inputs.__dict__.setdefault("model_run", ModelRun(inputs))


def cltv_model(spark: SparkSession, folder: str) -> DataFrame:
    return _model_run(spark, folder).holdout_predictions.select(
        "customer_id", "actual_future_revenue_12m", "predicted_cltv"
    )


def propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    return _model_run(spark, folder).holdout_predictions.select(
        "customer_id", "actual_converted_12m", "predicted_propensity"
    )


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_model_run(spark, folder).holdout_predictions, spark, "holdout_predictions")


def batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    paths = _model_run(spark, folder).ensure_saved()
    scoring = ModelRun(_inputs(spark, folder), model_root=paths.root)
    return _written(scoring.batch_scores, spark, "lead_scores")


def model_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save both models, unless models of the same data are saved already, and return their metadata row."""
    recorded = _model_run(spark, folder).metadata
    quality = recorded["evaluation"]
    row = {**recorded, **quality, "cltv_model": recorded["value_model"], "test_rows": quality["rows"]}
    return _written(spark.createDataFrame([row], TRAINING_RUN), spark, "model_metadata")


def trained_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard of the expected-value ranker and its three baselines, computed on the
    held-out predictions of the trained models (trained once per folder, then loaded)."""
    predictions = _written(_model_run(spark, folder).holdout_predictions, spark, "holdout_predictions")
    return leaderboard_of(predictions)


def prediction_sample(spark: SparkSession, folder: str, rows: int = runs.PREDICTION_SAMPLE_ROWS) -> DataFrame:
    """The random sample of held-out predictions that the forecast document carries (all of them: ``holdout_predictions``)."""
    return random_rows(_model_run(spark, folder).holdout_predictions, "customer_id", rows).orderBy("customer_id")


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    return _model_run(spark, folder).importance


def calibrated_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out conversion probabilities as the model gives them and corrected to observed rates."""
    run = _model_run(spark, folder)
    return correct(run.holdout_predictions, run.propensity_correction).select(
        "customer_id", "actual_converted_12m", "predicted_propensity", "calibrated_propensity"
    )


def lead_value_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """What each feature adds to the predicted value of every current customer, written as a table."""
    run = _model_run(spark, folder)
    scored = value_output(run.value_model, run.matrix(run.inputs.scoring_features))
    explained = value_contributions(scored, run.paths.value)
    columns = ("model_output", "base_value", "feature_names", "contributions", "top_drivers")
    return _written(
        explained.select("customer_id", value_of(F.col("model_output")).alias("predicted_cltv"), *columns), spark, "lead_contributions"
    )


def model_family_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees, random forests and linear models, ranked on the same held-out customers."""
    return backtest.compare_families(_model_run(spark, folder))


def ranking_backtest(spark: SparkSession, folder: str, folds: int = 4) -> DataFrame:
    """How well the ranking of past years foretold the year after, from what was known then."""
    return backtest.ranking_backtest(_inputs(spark, folder), folds)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between the training and the current customers in every model feature."""
    inputs = _inputs(spark, folder)
    return drift.feature_drift(inputs.training_features, inputs.scoring_features)


# ---- evaluation of the activity predictions ------------------------------------


def _evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return activity_evaluation_frame(_inputs(spark, folder).training_features)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return met.regression_metrics(_evaluation(spark, folder), "actual_future_revenue_12m", "predicted_cltv")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return met.roc_auc(_evaluation(spark, folder), "actual_converted_12m", "predicted_propensity")


def brier_score(spark: SparkSession, folder: str) -> DataFrame:
    return met.brier_score(_evaluation(spark, folder), "actual_converted_12m", "predicted_propensity")


def precision_at_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return met.precision_at(
        _evaluation(spark, folder), "actual_converted_12m", "expected_value", DEFAULT_CONFIG.precision_fractions
    ).orderBy("fraction")


def directional_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return met.directional_accuracy(_evaluation(spark, folder), "actual_converted_12m", "expected_value")


def metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _written(met.metrics_summary(_evaluation(spark, folder)), spark, "metrics_summary")


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How far each figure of ``metrics_summary`` would vary with other customers of the same kind."""
    return intervals_of(_written(_evaluation(spark, folder), spark, "evaluation"))


def decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    lift = met.decile_lift(
        _evaluation(spark, folder), label="actual_converted_12m", revenue="actual_future_revenue_12m"
    )
    return _written(lift, spark, "decile_lift").orderBy(F.col("decile").desc())


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    return met.calibration_curve(_evaluation(spark, folder), "actual_converted_12m", "predicted_propensity")


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboard_of(_evaluation(spark, folder))


def residual_records(spark: SparkSession, folder: str) -> DataFrame:
    return diag.residual_records(_evaluation(spark, folder))


def residual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return diag.residual_summary(diag.residual_records(_evaluation(spark, folder)))


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return diag.error_distribution(diag.residual_records(_evaluation(spark, folder)))


def group_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction quality within every value of the categorical features."""
    training = _inputs(spark, folder).training_features
    return drift.group_score_quality(activity_evaluation_frame(training), training)


# ---- scores, risk and portfolio ------------------------------------------------


def lead_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).activity_lead_scores


def lead_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between the lead classes since the ranking of a year before."""
    inputs = _inputs(spark, folder)
    previous = scores_of(activity_predictions(inputs.training_features), inputs.config)
    return drift.lead_movements(previous, inputs.activity_lead_scores)


def fallback_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return _written(fallback_of(_inputs(spark, folder).scoring_features), spark, "fallback_reasons")


def _risk(inputs: RankingInputs) -> DataFrame:
    features = inputs.scoring_features.withColumn("fallback_reasons", fallback_reason_column(inputs.config))
    return rsk.risk_signals(inputs.activity_lead_scores, features, config=inputs.config)


def risk_signals(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_risk(_inputs(spark, folder)), spark, "risk_signals").orderBy(*rsk.risk_order())


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rsk.risk_summary(_risk(_inputs(spark, folder)))


def top_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return rsk.top_risk_alerts(_risk(_inputs(spark, folder)))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rsk.risk_distribution(_risk(_inputs(spark, folder)))


def top_leads(spark: SparkSession, folder: str) -> DataFrame:
    return runs.top_leads(_inputs(spark, folder).activity_lead_scores)


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    spec = prep.fit_spec(inputs.training_features)
    summary = rsk.risk_summary(_risk(inputs))
    return port.portfolio_kpis(inputs.activity_lead_scores, summary, len(spec.feature_names))


def lead_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return port.lead_category_counts(_inputs(spark, folder).activity_lead_scores)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return port.score_histogram(_inputs(spark, folder).activity_lead_scores)


def scenario_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return port.scenario_forecasts(_inputs(spark, folder).activity_lead_scores)


def scenario_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return port.scenario_sensitivity(_inputs(spark, folder).activity_lead_scores)


def scenario_lift(spark: SparkSession, folder: str) -> DataFrame:
    return port.scenario_lift(port.scenario_forecasts(_inputs(spark, folder).activity_lead_scores), 0)


def scenario_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return port.scenario_pivot(port.scenario_forecasts(_inputs(spark, folder).activity_lead_scores))


# ---- seasonality ----------------------------------------------------------------


def seasonality_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _written(seas.seasonality_monthly(_inputs(spark, folder).clean), spark, "seasonality_monthly").orderBy(
        "period"
    )


def seasonality_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return seas.seasonality_pattern(seas.seasonality_monthly(_inputs(spark, folder).clean))


def monthly_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return seas.monthly_active_customers_approx(_inputs(spark, folder).clean)


def cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    """Activity and value of customers by the month of their first transaction."""
    return cohort_value_of(_inputs(spark, folder).clean)


# ---- exploration ------------------------------------------------------------------


def _view(inputs: RankingInputs) -> DataFrame:
    return exp.lead_profile(inputs.activity_lead_scores, inputs.profiles)


def lead_explorer_filter(spark: SparkSession, folder: str) -> DataFrame:
    return exp.lead_filter(_view(_inputs(spark, folder)))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return exp.filter_options(_view(_inputs(spark, folder)))


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return exp.filtered_kpis(exp.lead_filter(_view(_inputs(spark, folder))))


def lead_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The explorer's KPIs for every choice of filters, so that dashboards need not read the leads."""
    leads = exp.lead_filter(_view(_inputs(spark, folder)))
    return _written(exp.lead_summary_cube(leads), spark, "lead_summary_cube")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return exp.top_products(exp.lead_filter(_view(_inputs(spark, folder))))


def export_folder(spark: SparkSession) -> str:
    """Where exports go unless told otherwise: ``exports`` under the session's shared folder."""
    return f"{shared_root(spark)}/custrank/exports"


def lead_table_export(spark: SparkSession, folder: str, download: str | None = None) -> DataFrame:
    """The filtered leads as a display table; the unformatted rows are written as CSV files into the folder
    ``download``, by default ``lead_table`` in the export folder."""
    inputs = _inputs(spark, folder)
    rows = _written(exp.lead_filter(_view(inputs)), spark, "filtered_leads")
    write_csv(rows, download or f"{export_folder(spark)}/lead_table")
    return exp.lead_table(rows, inputs.profiles)


def customer_picker(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return exp.customer_picker(exp.lead_filter(_view(inputs)), inputs.profiles)


def _activity_drivers(inputs: RankingInputs) -> DataFrame:
    spec = prep.fit_spec(inputs.training_features)
    matrix = prep.apply_spec(inputs.scoring_features, spec)
    weights = [1.0 if name in inputs.config.numeric_features else 0.0 for name in spec.feature_names]
    return expl.per_lead_drivers(
        matrix, inputs.activity_lead_scores, weights, list(inputs.config.numeric_features)
    )


def per_lead_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _activity_drivers(_inputs(spark, folder))


def customer_lookup(spark: SparkSession, folder: str, customer_id: str | None = None) -> DataFrame:
    """Score, profile and explanation of one lead, by default the best-ranked one.

    The first lookup writes the records of all leads sorted by id; later ones read only a small part of that.
    """
    inputs = _inputs(spark, folder)
    build = lambda: exp.sorted_for_lookup(exp.lead_records(_view(inputs), _activity_drivers(inputs)))
    records = written_once(spark, state_folder(inputs, "leads"), build, exp.LOOKUP_FILES)
    if customer_id is None:
        best = runs.top_leads(records, 1).first()
        customer_id = best["customer_id"] if best else ""
    return exp.customer_lookup(records, customer_id)


def explanation_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = _model_run(spark, folder)
    return expl.explanation_summary(
        run.inputs.activity_lead_scores, run.inputs.scoring_features, run.importance, run.spec.feature_names
    )


def masked_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return exp.masked_contacts(_inputs(spark, folder).profiles)


def product_match_flags(spark: SparkSession, folder: str) -> DataFrame:
    return exp.product_match_flags(_inputs(spark, folder).profiles)


# ---- quality ------------------------------------------------------------------------


def customer_id_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return qual.customer_id_uniqueness(_inputs(spark, folder).raw.customers)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that share an email address or phone number, directly or through others."""
    return identity_groups(_inputs(spark, folder).raw.customers)


def profile_contact_quality(spark: SparkSession, folder: str) -> DataFrame:
    return qual.profile_contact_quality(_inputs(spark, folder).raw.customers)


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of the recent feed against the history export."""
    raw = _inputs(spark, folder).raw
    return reconcile.feed_reconciliation(raw.history, raw.recent)


def data_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Faults of the raw transaction exports by month."""
    raw = _inputs(spark, folder).raw
    return reconcile.data_quality_trend(raw.customers, raw.history, raw.recent)


def health_check(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    spec = prep.fit_spec(inputs.training_features)
    return qual.health_report(
        inputs.raw.customers,
        inputs.training_features,
        inputs.scoring_features,
        inputs.activity_lead_scores,
        spec.feature_names,
        expected_features=saved_feature_count(inputs),
    )


def methodology_counts(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    t = inputs.training_features.agg(
        F.count(F.lit(1)).alias("training_rows"), F.count_if(F.col("converted_12m") == 1).alias("training_positives")
    )
    s = inputs.scoring_features.agg(F.count(F.lit(1)).alias("scoring_rows"))
    # Both sides are single rows.
    return t.crossJoin(s).select(
        "training_rows",
        "training_positives",
        "scoring_rows",
        F.array(*[F.lit(c) for c in FORBIDDEN_COLUMNS]).alias("excluded_columns"),
    )


# ---- streaming ------------------------------------------------------------------------


def recent_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    tables = feed.FeedTables(scratch_path(spark, "recent_feed"))
    feed.run_feed(spark, folder, tables, daily=False)
    return feed.ingested_transactions(spark, tables)


def daily_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    tables = feed.FeedTables(scratch_path(spark, "recent_feed"))
    feed.run_feed(spark, folder, tables, daily=True)
    return feed.daily_activity(spark, tables)


def reactivation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the recent feed who transact again after more than 180 quiet days."""
    root = scratch_path(spark, "reactivations")
    reactivation.run_reactivations(spark, folder, _inputs(spark, folder).raw.history, root)
    return reactivation.reactivations(spark, root)


# ---- documents and whole runs -----------------------------------------------------


def _artifacts(spark: SparkSession, folder: str) -> runs.RunArtifacts:
    return runs.RunArtifacts(_model_run(spark, folder))


def overview_document(spark: SparkSession, folder: str) -> DataFrame:
    return runs.overview_document(_artifacts(spark, folder))


def forecast_document(spark: SparkSession, folder: str) -> DataFrame:
    return runs.forecast_document(_artifacts(spark, folder))


def models_document(spark: SparkSession, folder: str) -> DataFrame:
    return runs.models_document(_artifacts(spark, folder))


def diagnostics_document(spark: SparkSession, folder: str) -> DataFrame:
    return runs.diagnostics_document(_artifacts(spark, folder))


def risks_document(spark: SparkSession, folder: str) -> DataFrame:
    return runs.risks_document(_artifacts(spark, folder))


def seasonality_document(spark: SparkSession, folder: str) -> DataFrame:
    return runs.seasonality_document(_inputs(spark, folder))


def scenarios_document(spark: SparkSession, folder: str) -> DataFrame:
    return runs.scenarios_document(_artifacts(spark, folder))


def ranking_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.ranking_run(_inputs(spark, folder), scratch_path(spark, "ranking_run"))


def report_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the report tables as CSV files with header lines, each into a folder of its name in ``out`` (by default
    ``reports`` in the export folder), in place of earlier exports, and list them."""
    inputs, out = _inputs(spark, folder), out or f"{export_folder(spark)}/reports"
    reports = (
        metrics_summary,
        decile_lift,
        model_leaderboard,
        holdout_predictions,
        residual_records,
        residual_summary,
        error_distribution,
        lead_scores,
        fallback_reasons,
        risk_signals,
        risk_summary,
        scenario_forecasts,
        scenario_sensitivity,
        seasonality_monthly,
        seasonality_pattern,
        permutation_importance,
        per_lead_drivers,
        explanation_summary,
    )
    written = []
    for report in reports:
        path = f"{out}/{report.__name__}"
        write_csv(report(spark, inputs), path)
        table = read_csv(spark, path)
        written.append((report.__name__, table.count(), table.columns, path))
    return spark.createDataFrame(written, "table_name string, rows bigint, column_names array<string>, path string")


def artifact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "ranking_run")
    runs.ranking_run(_inputs(spark, folder), out)
    return runs.artifact_refresh(_inputs(spark, folder), out)


def lead_explorer_session(spark: SparkSession, folder: str) -> DataFrame:
    return runs.lead_explorer_session(_inputs(spark, folder))


def recent_months(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 48 months of the monthly activity table, oldest first."""
    return seas.recent_months(seas.seasonality_monthly(_inputs(spark, folder).clean))


def methodology_document(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset counts and excluded columns as a JSON document."""
    return runs.methodology_document(runs.RunArtifacts(_model_run(spark, folder)))
