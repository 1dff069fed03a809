"""Shared inputs of one run over one delivery folder.

Each property is built once per ``RankingInputs``. The snapshot dates are
resolved eagerly (two small aggregate jobs, see ``snapshots_from_exports``)
so that every window predicate downstream is a literal Catalyst can push
into the scans.

The two per-customer feature tables and the activity lead scores feed many
passes (metrics, ranks, medians, encodings). With ``materialize`` set (the
default) each is written once to the shared scratch folder on first use, so
those passes read one small per-customer table instead of re-aggregating the
transaction exports each time. A caller that writes these tables itself
passes ``materialize=False``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from custrank.config import DEFAULT_CONFIG, RankingConfig
from custrank.operators.features import customer_features, distinct_profiles
from custrank.operators.scoring import activity_predictions, lead_scores
from custrank.operators.transactions import (
    clean_between,
    clean_transactions,
    resolve_snapshots,
    snapshots_from_exports,
)
from custrank.session import materialize, shared_root, written_once
from custrank.sources.tables import RawTables, load_raw_tables, table_path, table_state


class RankingInputs:
    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        config: RankingConfig = DEFAULT_CONFIG,
        raw: RawTables | None = None,
        materialize: bool = True,
        clean: DataFrame | None = None,
        snapshot: dt.date | None = None,
    ):
        if raw is None and folder is None:
            raise ValueError("give a folder or raw tables")
        self.spark = spark
        self.folder = folder
        self.config = config
        self.raw = raw if raw is not None else load_raw_tables(spark, folder)
        self.materialize = materialize
        self._written_clean = clean
        self.given_snapshot = snapshot

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.materialize else df

    @cached_property
    def clean(self) -> DataFrame:
        """Cleaned transactions: the written table when there is one, else built from the exports."""
        if self.has_written_clean:
            return self._written_clean
        return clean_transactions(self.raw.history, self.raw.recent)

    @cached_property
    def has_written_clean(self) -> bool:
        """Whether typed transactions can be read from a table.

        The exports of a folder are parsed once: the first job to need them writes the typed rows in order of
        time, so that a window of time is a few files, and all jobs read that table as long as the exports stay as
        they are.
        """
        if self._written_clean is None and self.folder is not None:
            tables = [table_path(self.folder, name) for name in ("txn_history", "txn_recent")]
            key = repr([(path, table_state(self.spark, path)) for path in tables])
            path = f"{shared_root(self.spark)}/custrank/transactions/{hashlib.sha1(key.encode()).hexdigest()[:16]}"
            by_time = lambda: clean_transactions(self.raw.history, self.raw.recent).repartitionByRange("transaction_date")
            self._written_clean = written_once(self.spark, path, lambda: by_time().sortWithinPartitions("transaction_date"))
        return self._written_clean is not None

    @cached_property
    def snapshots(self) -> tuple[dt.date | None, dt.date | None]:
        """(scoring, training) dates: from the ``snapshot`` given, else from the latest transaction."""
        if self.given_snapshot is not None:
            return self.given_snapshot, self.given_snapshot - dt.timedelta(days=self.config.lookback_days)
        if self.has_written_clean:
            return resolve_snapshots(self.clean, self.config.lookback_days)
        return snapshots_from_exports(self.raw.history, self.raw.recent, self.config.lookback_days)

    @property
    def scoring_snapshot(self) -> dt.date | None:
        return self.snapshots[0]

    @property
    def training_snapshot(self) -> dt.date | None:
        return self.snapshots[1]

    def clean_around(self, snapshot: dt.date | None, after_days: int = 0) -> DataFrame:
        """Cleaned transactions that may lie in (snapshot - lookback, snapshot + after_days],
        pruned at the scans (see ``export_time_between``); all of them without a snapshot.

        A written cleaned table has typed times, so the exact window filters reach
        its scan directly and it is used as it is."""
        if snapshot is None or self.has_written_clean:
            return self.clean
        start = snapshot - dt.timedelta(days=self.config.lookback_days)
        return clean_between(self.raw.history, self.raw.recent, start, snapshot + dt.timedelta(days=after_days))

    @cached_property
    def profiles(self) -> DataFrame:
        return distinct_profiles(self.raw.customers)

    @cached_property
    def training_features(self) -> DataFrame:
        features = customer_features(
            self.raw.customers,
            self.raw.accounts,
            self.clean_around(self.training_snapshot, self.config.horizon_days),
            self.training_snapshot,
            with_target=True,
            config=self.config,
        )
        return self._shared(features, "training_features")

    @cached_property
    def scoring_features(self) -> DataFrame:
        features = customer_features(
            self.raw.customers,
            self.raw.accounts,
            self.clean_around(self.scoring_snapshot),
            self.scoring_snapshot,
            with_target=False,
            config=self.config,
        )
        return self._shared(features, "scoring_features")

    @cached_property
    def activity_lead_scores(self) -> DataFrame:
        """Lead scores of current customers from the rule-based activity predictions."""
        return self._shared(lead_scores(activity_predictions(self.scoring_features), self.config), "lead_scores")
