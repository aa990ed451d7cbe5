"""The retention job as stages that write their tables once and reuse them.

A :class:`Workspace` holds the sources of one run, its parameters and a
work folder on shared storage.  Each stage table (periods, cohort, daily
engagement, daily viewing, feature table, model table, scores) is built on
first use, written as Parquet and read back, so later stages scan files
rather than recompute the lineage, and a lost executor only repeats the
tasks of the current stage.  Every run writes its tables as a new version
(``<table>/run=<id>``); ``sources.sinks.read_latest`` reads the newest.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.operators import cohort as C
from churnwise.operators import engagement as E
from churnwise.operators import features as FT
from churnwise.operators import model as M
from churnwise.operators import periods as P
from churnwise.operators import viewing as V
from churnwise.session import new_work_dir
from churnwise.sources.sinks import new_run_id, persist_stage
from churnwise.sources.tables import Sources


class Workspace:
    """Stage tables of one retention run over one set of sources."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        out_dir: str | None = None,
        cfg: RetentionConfig = DEFAULT,
        sources: Sources | None = None,
    ):
        self.spark = spark
        self.cfg = cfg
        self.sources = sources or Sources(spark, root)
        self.out_dir = (out_dir or new_work_dir(spark, "run")).rstrip("/")
        self.run_id = new_run_id()
        self._tables: dict[str, DataFrame] = {}
        self._models: list[M.FoldModel] | None = None
        # Stages may be requested from several threads (see build_all); each
        # stage is built under its own lock, so it is written exactly once.
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}

    # -- stage plumbing ---------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _lock(self, name: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault(name, threading.Lock())

    def _stage(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        with self._lock(name):
            if name not in self._tables:
                self._tables[name] = persist_stage(build(), self.path(name), self.run_id, partition_by)
            return self._tables[name]

    def _memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock(name):
            if name not in self._tables:
                self._tables[name] = build()
            return self._tables[name]

    def at(self, cfg: RetentionConfig) -> Workspace:
        """A workspace for another cut-off over the same sources, which shares the period table and show popularity."""
        other = Workspace(self.spark, self.sources.root, new_work_dir(self.spark, "run"), cfg, self.sources)
        other._tables = {"subscription_periods": self.periods, "show_popularity": self.show_popularity}
        return other

    # -- stage 1: periods -------------------------------------------------

    @property
    def mobile_boundaries(self) -> DataFrame:
        """Boundary events of the mobile log with their next-boundary times, written once."""
        return self._stage("mobile_boundaries", lambda: P.mobile_boundaries(self.sources.mobile_log, self.cfg))

    @property
    def mobile_openings(self) -> DataFrame:
        """Every opening boundary of the mobile log, with or without an end."""
        return P.openings_from(self.mobile_boundaries)

    @property
    def mobile_periods(self) -> DataFrame:
        return P.closed_periods(self.mobile_openings)

    @property
    def web_candidates(self) -> DataFrame:
        """Legacy and payload periods before deduplication, written once."""
        s, cfg = self.sources, self.cfg
        return self._stage("web_period_candidates", lambda: P.web_period_candidates(s.legacy_log, s.payload_log, cfg))

    @property
    def web_periods(self) -> DataFrame:
        return self._stage("web_periods", lambda: P.web_periods_from_candidates(self.web_candidates, self.cfg))

    @property
    def periods(self) -> DataFrame:
        """The period table, assembled from the written mobile and web period tables."""
        return self._stage("subscription_periods", self.assemble_periods)

    def assemble_periods(self) -> DataFrame:
        return P.subscription_periods(self.mobile_periods, self.web_periods, self.sources.plans, self.cfg)

    @property
    def payload_rejects(self) -> DataFrame:
        """Web events left out of period building, written to the run's quarantine folder."""
        return self._stage("quarantine/payload_rejects", lambda: P.payload_rejects(self.sources.payload_log, self.cfg))

    # -- stage 2: cohort and activity ---------------------------------------

    @property
    def active_ids(self) -> DataFrame:
        return self._memo("active_ids", lambda: C.active_subscriber_ids(self.sources.subscriber_ends, self.cfg))

    @property
    def active_profiles(self) -> DataFrame:
        return self._memo(
            "active_profiles", lambda: C.active_profiles(self.sources.user_profiles, self.active_ids)
        )

    @property
    def cohort(self) -> DataFrame:
        """The labelled cohort with period rank, written for the feature jobs."""
        return self._stage("labelled_cohort", lambda: C.cohort_rows(self.periods, self.active_profiles, self.cfg))

    def engagement_since(self, day: dt.date) -> DataFrame:
        """Daily engagement from a day on, without writing it."""
        s = self.sources
        return E.daily_engagement(
            s.contributions, s.community_log, s.message_threads, s.external_comments, s.user_profiles, day
        )

    def daily_engagement(self, since: dt.date | None = None) -> DataFrame:
        day = since or self.cfg.since
        return self._stage(f"daily_engagement_{day:%Y%m%d}", lambda: self.engagement_since(day), partition_by="day")

    @property
    def device_owners(self) -> DataFrame:
        return self._memo(
            "device_owners", lambda: V.device_owners(self.sources.device_refs, self.active_ids, self.cfg.since)
        )

    @property
    def daily_viewing(self) -> DataFrame:
        return self._stage(
            "daily_viewing",
            lambda: V.daily_viewing(self.sources.video_sessions, self.device_owners, self.cfg.since),
            partition_by="date_d",
        )

    @property
    def show_popularity(self) -> DataFrame:
        return self._stage(
            "show_popularity", lambda: V.show_popularity(self.sources.video_sessions, self.cfg.blockbuster_threshold)
        )

    def session_rollup(self, window: tuple[dt.date, dt.date]) -> DataFrame:
        return V.session_rollup(self.daily_viewing, self.cohort, self.show_popularity, window, self.cfg)

    @property
    def viewing_long(self) -> DataFrame:
        return self._memo("viewing_long", lambda: V.viewing_features(self.session_rollup(self.cfg.long_window)))

    @property
    def viewing_short(self) -> DataFrame:
        return self._memo(
            "viewing_short", lambda: V.viewing_features(self.session_rollup(self.cfg.short_window), FT.SHORT)
        )

    @property
    def engagement(self) -> DataFrame:
        return self._memo(
            "engagement", lambda: E.engagement_features(self.daily_engagement(), self.cohort, self.cfg.long_window)
        )

    # -- stage 3: model ------------------------------------------------------

    @property
    def features(self) -> DataFrame:
        def build() -> DataFrame:
            self.build_inputs()
            return FT.feature_table(self.cohort, self.viewing_long, self.viewing_short, self.engagement, self.cfg)

        return self._stage("feature_table", build)

    @property
    def model_table(self) -> DataFrame:
        """Model matrix with folds and the period rank, written once for the k fits."""
        return self._stage(
            "model_table",
            lambda: M.contiguous_folds(FT.model_matrix(self.features, extra=["rank"]), self.cfg.folds),
        )

    def _fit(self) -> None:
        with self._lock("out_of_fold_scores"):
            self._fit_once()

    def _fit_once(self) -> None:
        if "out_of_fold_scores" not in self._tables:
            # Each fold scans the model table several times (bounds,
            # correlations, solver passes); keep it cached for this stage only.
            table = self.model_table.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                scores, models = M.out_of_fold_scores(table, self.cfg.folds)
                self._tables["out_of_fold_scores"] = persist_stage(scores, self.path("out_of_fold_scores"), self.run_id)
                self._models = models
            finally:
                table.unpersist()

    @property
    def scores(self) -> DataFrame:
        self._fit()
        return self._tables["out_of_fold_scores"]

    @property
    def models(self) -> list[M.FoldModel]:
        self._fit()
        return list(self._models or [])

    @property
    def prevalence(self) -> DataFrame:
        return M.label_prevalence(self.features)

    def prevalence_value(self) -> float:
        return float(self.prevalence.first()["prevalence"])

    @property
    def classified(self) -> DataFrame:
        return M.classify_at_prevalence(self.scores, self.prevalence_value())

    @property
    def report(self) -> DataFrame:
        return M.churn_report(self.classified)

    def build_inputs(self, parallelism: int = 4) -> None:
        """Write the stage tables that the features are made of, as far as they are missing.

        They read disjoint sources (mobile log, web logs, viewing log,
        community logs), so they are submitted as concurrent Spark jobs that
        share the cluster.
        """
        first = [lambda: self.daily_viewing, lambda: self.show_popularity, self.daily_engagement]
        if "subscription_periods" not in self._tables:
            first = [lambda: self.mobile_boundaries, lambda: self.web_periods, *first]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for done in [pool.submit(step) for step in first]:
                done.result()

    def build_all(self, parallelism: int = 4) -> None:
        """Write every stage table: periods, cohort, daily tables, features, scores."""
        self.build_inputs(parallelism)
        for name in ("periods", "cohort", "features", "scores"):
            getattr(self, name)


def run_retention_job(
    spark: SparkSession, root: str | None, out_dir: str, cfg: RetentionConfig = DEFAULT
) -> DataFrame:
    """Billing logs and activity to periods, cohort, features, scores and the report row.

    Writes every stage table below ``out_dir`` as a new version (readers of
    the latest version see this run's tables only; earlier runs are kept,
    never deleted) and returns the one-row churn report.
    """
    ws = Workspace(spark, root, out_dir, cfg)
    ws.build_all()
    return ws.report
