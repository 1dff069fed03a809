"""Operator behaviour on small frames built here (all values made up for the tests)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from custrank.functions.masking import mask_email, mask_phone
from custrank.functions.parsing import parse_export_timestamp, parse_plain_decimal
from custrank.operators import metrics as met
from custrank.operators import portfolio as port
from custrank.operators import preprocess as prep
from custrank.operators import rank
from custrank.operators import transactions as tx
from custrank.operators.diagnostics import error_bucket
from custrank.operators.risk import risk_signals
from custrank.operators.scoring import fallback_reasons, lead_category, percentile_score


def test_percentile_score_spreads_and_ties(spark):
    df = spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate([10, 20, 30, 40])], "customer_id string, ev double")
    got = {r.customer_id: r.lead_score for r in percentile_score(df, "ev").collect()}
    assert got == {"c0": 25, "c1": 50, "c2": 75, "c3": 100}
    tied = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 5.0)], "customer_id string, ev double")
    assert {r.lead_score for r in percentile_score(tied, "ev").collect()} == {50}


def test_percentile_score_empty(spark):
    empty = spark.createDataFrame([], "customer_id string, ev double")
    assert percentile_score(empty, "ev").count() == 0


def test_average_rank_matches_brute_force(spark):
    values = [3.0, 1.0, 3.0, 2.0, 2.0, 2.0, 7.0, 0.0, 3.0, 1.0] * 7
    df = spark.createDataFrame([(f"c{i:03d}", v) for i, v in enumerate(values)], "customer_id string, v double")
    ranked = {r.customer_id: r.avg_rank for r in rank.with_average_rank(df, "v").collect()}
    ordered = sorted(values)
    for i, v in enumerate(values):
        first = ordered.index(v) + 1
        last = len(ordered) - ordered[::-1].index(v)
        assert ranked[f"c{i:03d}"] == (first + last) / 2


def test_ordered_positions_total_order(spark):
    rows = [(f"c{i:03d}", float(i % 4)) for i in range(50)]
    df = spark.createDataFrame(rows, "customer_id string, v double")
    got = {r.customer_id: r.position for r in rank.ordered_positions(df, [F.col("v").desc(), F.col("customer_id")]).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {cid: i + 1 for i, (cid, _) in enumerate(expected)}


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, 2.0), (1, 10.0), (2, 4.0), (2, None)], "g int, v double")
    got = {r.g: r.median for r in rank.exact_medians(df, "g", "v").collect()}
    assert got == {1: 2.5, 2: 4.0}


def test_auc_and_precision(spark):
    df = spark.createDataFrame(
        [("a", 0, 0.1), ("b", 0, 0.2), ("c", 1, 0.8), ("d", 1, 0.9)], "customer_id string, y int, s double"
    )
    assert met.roc_auc(df, "y", "s").first().auc == 1.0
    rows = met.precision_at(df, "y", "s", [0.2, 0.5]).orderBy("fraction").collect()
    assert [(r.k, r.precision) for r in rows] == [(1, 1.0), (2, 1.0)]
    with pytest.raises(ValueError):
        met.precision_at(df, "y", "s", [1.5])


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("a", 1, 0.1), ("b", 1, 0.2)], "customer_id string, y int, s double")
    assert met.roc_auc(df, "y", "s").first().auc is None


def test_regression_metrics(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0)], "a double, p double")
    r = met.regression_metrics(df, "a", "p").first()
    assert math.isclose(r.mae, 50 / 3)
    assert math.isclose(r.rmse, math.sqrt((100 + 100 + 900) / 3))
    assert math.isclose(r.forecast_bias, (-10 + 10 - 30) / 3)


def test_decile_of_thirteen_rows(spark):
    df = spark.range(1, 14).select(F.col("id").alias("r"))
    got = [r.d for r in df.select(met.decile_of(F.col("r"), F.lit(13)).alias("d")).orderBy("r").collect()]
    assert got == [0, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9, 9]


def test_class_and_bucket_edges(spark):
    df = spark.createDataFrame([(29, 25000.0), (30, 25000.01), (69, 75000.0), (70, 150000.01)], "s int, e double")
    rows = df.select(lead_category(F.col("s")).alias("c"), error_bucket(F.col("e")).alias("b")).collect()
    assert [(r.c, r.b) for r in rows] == [("Cold", "low"), ("Medium", "moderate"), ("Medium", "moderate"), ("Hot", "extreme")]


def test_composite_risk_and_reasons(spark):
    scores = spark.createDataFrame(
        [("c1", 29, "Cold", 0.5719139261442883, 0.0)],
        "customer_id string, lead_score int, lead_category string, predicted_propensity double, expected_value double",
    )
    features = spark.createDataFrame(
        [("c1", 366, 0, 450.0, 0, None)],
        "customer_id string, recency_days int, active_account_count bigint, risk_score double, txn_count_365 bigint, annual_income double",
    )
    reasons = fallback_reasons(features)
    row = risk_signals(scores, features, reasons).first()
    assert math.isclose(row.risk_score_composite, 96.40430369278559)
    assert row.risk_category == "High" and row.alert == "Review before outreach"
    assert row.fallback_reasons == (
        "no_transactions_in_last_365d; stale_transaction_activity; no_active_account; missing_income; low_risk_score"
    )


def test_window_edges(spark):
    snapshot = dt.date(2024, 1, 31)
    start = dt.datetime(2023, 1, 31)
    times = [start, start + dt.timedelta(seconds=1), dt.datetime(2024, 1, 31), dt.datetime(2024, 1, 31, 0, 0, 1)]
    clean = spark.createDataFrame(
        [("t", "c", t, 1.0, "Credit", "Completed", "web", None, "history") for t in times],
        "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount double, transaction_type string, transaction_status string, channel string, narration string, source string",
    )
    row = tx.transaction_features(clean, snapshot).first()
    assert row.txn_count_365 == 2 and row.credit_txn_count_365 == 2 and row.active_days_365 == 2


def test_scan_pruning_keeps_every_window_row(spark):
    start, end = dt.date(2023, 1, 31), dt.date(2024, 1, 31)
    texts = [
        "2023-01-31", "2023-01-31 00:00:00", "2023-01-31 00:00:01", "2023-06-15 12:00:00", "2024-01-31",
        "2024-01-31 00:00:00", "2024-01-31 00:00:01", "2024-02-01", "2022-12-31 23:59:59",
        "31/12/2023", "unknown", "", None, "2023-02-30 10:00:00",
    ]
    history = spark.createDataFrame(
        [(f"h{i}", "c", t, "1.0", "Credit", "Completed", "web", None) for i, t in enumerate(texts)],
        "transaction_id string, customer_id string, transaction_date string, amount string, "
        "transaction_type string, transaction_status string, channel string, narration string",
    )
    times = [dt.datetime(2023, 1, 31), dt.datetime(2023, 1, 31, 0, 0, 0, 1), dt.datetime(2024, 1, 31),
             dt.datetime(2024, 1, 31, 0, 0, 0, 1), None]
    recent = spark.createDataFrame(
        [(f"r{i}", "c", t, 2.0, "Debit", "Completed", "web", None, t) for i, t in enumerate(times)],
        "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount double, "
        "transaction_type string, transaction_status string, channel string, narration string, ingested_at timestamp_ntz",
    )
    expected = tx.window_rows(tx.clean_transactions(history, recent), start, end)
    pruned = tx.window_rows(tx.clean_between(history, recent, start, end), start, end)
    ids = lambda df: sorted(r.transaction_id for r in df.collect())
    assert ids(pruned) == ids(expected) == ["h2", "h3", "h4", "h5", "r1", "r2"]


def test_export_text_parsing(spark):
    texts = ["2020-02-29 10:11:12", "2020-03-01", "2021-02-29", "31/12/2020", "unknown", "", None, "0000-00-00 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_export_timestamp(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2020, 2, 29, 10, 11, 12), dt.datetime(2020, 3, 1), None, None, None, None, None, None]
    amounts = ["12.50", "-3", "1,250.00", "N/A", "--", "", "12.5.0", None]
    df = spark.createDataFrame([(a,) for a in amounts], "a string")
    got = [r.v for r in df.select(parse_plain_decimal(F.col("a")).alias("v")).collect()]
    assert got == [12.5, -3.0, None, None, None, None, None, None]


def test_masks(spark):
    df = spark.createDataFrame(
        [("ab.cd@x@y.org", "9000000123"), ("none", "12"), (None, None), ("a@b", "1234")], "e string, p string"
    )
    rows = df.select(mask_email(F.col("e")).alias("e"), mask_phone(F.col("p")).alias("p")).collect()
    assert [(r.e, r.p) for r in rows] == [
        ("ab***@x@y.org", "******0123"),
        ("N/A", "N/A"),
        ("N/A", "N/A"),
        ("a***@b", "******1234"),
    ]


def test_scenarios(spark):
    scores = spark.createDataFrame([(1200.0,)], "expected_value double")
    rows = port.scenario_forecasts(scores).where("month = 12").collect()
    assert {r.scenario: round(r.cumulative_expected_value, 6) for r in rows} == {
        "Pessimistic": 936.0,
        "Base": 1200.0,
        "Optimistic": 1416.0,
    }
    lift = port.scenario_lift(port.scenario_forecasts(scores), 10).where("month = 12").first()
    assert math.isclose(lift.adjusted_value, 1320.0)
    with pytest.raises(ValueError):
        port.scenario_lift(port.scenario_forecasts(scores), 31)


@pytest.mark.parametrize("labels", [[0] * 60 + [1] * 41, [1] * 37, [0] * 99 + [1]])
def test_stratified_split_counts(spark, labels):
    df = spark.createDataFrame([(f"c{i:03d}", y) for i, y in enumerate(labels)], "customer_id string, converted_12m int")
    split = prep.stratified_split(df).join(df, "customer_id")
    n = len(labels)
    test = split.where("split = 'test'")
    assert test.count() == math.ceil(0.2 * n - 1e-12)
    counts = {r.converted_12m: r["count"] for r in test.groupBy("converted_12m").count().collect()}
    classes = {y: labels.count(y) for y in set(labels)}
    if len(classes) > 1 and min(classes.values()) >= 2:
        for y, size in classes.items():
            assert abs(counts.get(y, 0) - 0.2 * size) <= 1
    again = prep.stratified_split(df).join(df, "customer_id")
    assert split.exceptAll(again).count() == 0


def test_frequency_encoding_unseen_value(spark):
    train = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", None), ("d", "Y")], "customer_id string, city string")
    freq = {(r.column_name, r.value): r.freq for r in prep.category_frequencies(train, _city_config()).collect()}
    assert freq == {("city", "X"): 0.5, ("city", "missing"): 0.25, ("city", "Y"): 0.25}


def _city_config():
    from dataclasses import replace

    from custrank.config import DEFAULT_CONFIG

    return replace(DEFAULT_CONFIG, categorical_features=("city",))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshots_from_exports_match_cleaned_union(spark, folder):
    from custrank.sources.tables import load_raw_tables
    from tests.conftest import data_dir

    raw = load_raw_tables(spark, f"{data_dir()}/{folder}")
    expected = tx.resolve_snapshots(tx.clean_transactions(raw.history, raw.recent))
    assert tx.snapshots_from_exports(raw.history, raw.recent) == expected


def test_snapshots_from_exports_edge_cases(spark):
    history_schema = (
        "transaction_id string, customer_id string, transaction_date string, amount string, "
        "transaction_type string, transaction_status string, channel string, narration string"
    )
    recent_schema = (
        "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount double, "
        "transaction_type string, transaction_status string, channel string, narration string, ingested_at timestamp_ntz"
    )
    history = spark.createDataFrame(
        [
            ("h1", "c", "2024-03-05 23:59:59", "1", "Credit", "Completed", "web", None),
            ("h2", "c", "2024-03-09", "1", "Credit", "Failed", "web", None),
            ("h3", "c", "unknown", "1", "Credit", "Completed", "web", None),
            ("h4", None, "2024-03-10", "1", "Credit", "Completed", "web", None),
        ],
        history_schema,
    )
    late_feed = spark.createDataFrame(
        [("r1", "c", dt.datetime(2024, 3, 5, 8), 1.0, "Debit", "completed", "web", None, dt.datetime(2024, 4, 1))],
        recent_schema,
    )
    failed_feed = spark.createDataFrame(
        [("r2", "c", dt.datetime(2024, 6, 1), 1.0, "Debit", "Pending", "web", None, dt.datetime(2024, 6, 1))],
        recent_schema,
    )
    empty_feed = spark.createDataFrame([], recent_schema)
    for feed in (late_feed, failed_feed, empty_feed):
        expected = tx.resolve_snapshots(tx.clean_transactions(history, feed))
        assert tx.snapshots_from_exports(history, feed) == expected == (dt.date(2024, 3, 5), dt.date(2023, 3, 6))
    empty_history = spark.createDataFrame([], history_schema)
    assert tx.snapshots_from_exports(empty_history, empty_feed) == (None, None)


def test_shared_tables_written_under_checkpoint_folder(spark, small_folder):
    from custrank.plans.inputs import RankingInputs
    from custrank.session import ensure_checkpoint_dir

    written = RankingInputs(spark, small_folder).scoring_features
    lazy = RankingInputs(spark, small_folder, materialize=False).scoring_features
    from urllib.parse import urlparse

    files = [urlparse(f).path for f in written.inputFiles()]
    base = urlparse(ensure_checkpoint_dir(spark)).path.rstrip("/")
    assert files and all(f.startswith(base + "/") for f in files)
    assert written.columns == lazy.columns
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(written) == rows(lazy)
