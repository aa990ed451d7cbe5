"""Named queries over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Queries of one
folder share a :class:`~churnwise.plans.workspace.Workspace`, so a stage
table such as the period table is written once and reused by every query
that needs it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.operators import cohort as C
from churnwise.operators import diagnostics as D
from churnwise.operators import engagement as E
from churnwise.operators import features as FT
from churnwise.operators import hazards as HZ
from churnwise.operators import households as H
from churnwise.operators import leavers as L
from churnwise.operators import model as M
from churnwise.operators import outcomes as O
from churnwise.operators import periods as P
from churnwise.operators import related_shows as RS
from churnwise.operators import retention as R
from churnwise.plans.refresh import refresh_periods, write_periods
from churnwise.plans.scoring import contact_list, score_next_month
from churnwise.plans.workspace import Workspace, run_retention_job
from churnwise.session import checkpoint_root, new_work_dir
from churnwise.sources.tables import source_row_counts as _source_row_counts
from churnwise.sources.tables import table_path
from churnwise.streaming.billing_status import read_billing_status, start_billing_status

_WORKSPACES: dict[tuple[str, str], Workspace] = {}


def workspace(spark: SparkSession, root: str) -> Workspace:
    """The shared workspace of a folder within this Spark application."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _WORKSPACES:
        _WORKSPACES[key] = Workspace(spark, root)
    return _WORKSPACES[key]


def _table_place(spark: SparkSession, root: str, name: str) -> str:
    """Where the published table of a source folder stands, the same in every run with the same checkpoint folder."""
    return f"{checkpoint_root(spark)}/churnwise/tables/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}/{name}"


# -- sources -----------------------------------------------------------------


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return _source_row_counts(spark, root)


# -- periods -----------------------------------------------------------------


def mobile_boundary_events(spark: SparkSession, root: str) -> DataFrame:
    return P.boundary_events_from(workspace(spark, root).mobile_boundaries)


def mobile_periods(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).mobile_periods


def mobile_open_periods(spark: SparkSession, root: str) -> DataFrame:
    return P.open_periods(workspace(spark, root).mobile_openings)


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return P.payload_fields(workspace(spark, root).sources.payload_log)


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected web events, written to the run's quarantine folder and read back."""
    return workspace(spark, root).payload_rejects


def payload_cancel_events(spark: SparkSession, root: str) -> DataFrame:
    return P.payload_cancel_events(workspace(spark, root).sources.payload_log)


def web_payload_periods(spark: SparkSession, root: str) -> DataFrame:
    return P.payload_from_candidates(workspace(spark, root).web_candidates)


def legacy_final_status_end(spark: SparkSession, root: str) -> DataFrame:
    return P.legacy_final_status_end(workspace(spark, root).sources.legacy_log)


def web_legacy_periods(spark: SparkSession, root: str) -> DataFrame:
    return P.legacy_from_candidates(workspace(spark, root).web_candidates)


def web_periods(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).web_periods


def web_period_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicates_from_candidates(workspace(spark, root).web_candidates)


def period_rank(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).periods.select("user_id", "start_date", "end_date", "sub_method", "plan_id", "rank")


def subscription_periods(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the period table from the logs as they are now, in place of the one that an earlier run wrote."""
    return write_periods(spark, root, _table_place(spark, root, "subscription_periods"))


def period_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the period table as of mid-June, replace it with that of all events, and list what changed."""
    place = _table_place(spark, root, "refreshed_periods")
    write_periods(spark, root, place, before=dt.datetime(2016, 6, 15))
    return refresh_periods(spark, root, place)


def current_billing_status(spark: SparkSession, root: str) -> DataFrame:
    """Both billing logs read as streams until all their rows are in, and the status that results."""
    work = new_work_dir(spark, "billing-status")
    # Streams read folders and patterns; this pattern has one match, be the table a file or a folder.
    logs = [table_path(root, f"{{{name}}}") for name in ("mobile_log", "payload_log")]
    start_billing_status(spark, *logs, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    return read_billing_status(spark, f"{work}/changes")


def tenure_hazards(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return HZ.tenure_hazards(HZ.tenures(ws.periods, ws.sources.user_profiles))


def joining_month_retention(spark: SparkSession, root: str) -> DataFrame:
    return R.joining_month_retention(workspace(spark, root).periods)


def monthly_subscriber_movements(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_subscriber_movements(workspace(spark, root).periods)


def churn_causes(spark: SparkSession, root: str) -> DataFrame:
    s = workspace(spark, root).sources
    return O.churn_causes(s.mobile_log, s.payload_log, s.legacy_log)


def trial_conversion(spark: SparkSession, root: str) -> DataFrame:
    s = workspace(spark, root).sources
    return O.trial_conversion(s.mobile_log, s.payload_log)


def paid_to_audit(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return O.paid_to_audit(ws.sources.subscriber_ends, ws.periods)


def period_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    return D.period_duration_summary(workspace(spark, root).periods)


def cancel_lead_days(spark: SparkSession, root: str) -> DataFrame:
    return D.cancel_lead_days(workspace(spark, root).web_periods)


def resubscription_gaps(spark: SparkSession, root: str) -> DataFrame:
    return D.resubscription_gaps(workspace(spark, root).periods)


def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    return D.plan_transitions(workspace(spark, root).periods)


def reactivation_rates(spark: SparkSession, root: str) -> DataFrame:
    return D.reactivation_rates(workspace(spark, root).periods)


def billing_event_volume(spark: SparkSession, root: str) -> DataFrame:
    s = workspace(spark, root).sources
    return D.billing_event_volume(s.mobile_log, s.payload_log, s.legacy_log)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    s = workspace(spark, root).sources
    return D.late_arrivals(s.mobile_log, s.payload_log, s.legacy_log)


# -- cohort ------------------------------------------------------------------


def active_subscriber_ids(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).active_ids


def active_profiles(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).active_profiles


def prior_period_count(spark: SparkSession, root: str) -> DataFrame:
    return C.prior_period_count(workspace(spark, root).periods)


def active_periods_at(spark: SparkSession, root: str) -> DataFrame:
    return C.active_periods_at(workspace(spark, root).periods)


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.churn_labels(workspace(spark, root).periods)


def labelled_cohort(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).cohort.select(*C.COHORT_COLUMNS)


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    return C.age_bands(workspace(spark, root).sources.user_profiles)


def sample_by_id(spark: SparkSession, root: str) -> DataFrame:
    from churnwise.config import STUDY_SAMPLE_PATTERN

    return C.sample_by_id(workspace(spark, root).active_profiles, STUDY_SAMPLE_PATTERN).select("user_id")


def gender_normalised(spark: SparkSession, root: str) -> DataFrame:
    return C.gender_normalised(workspace(spark, root).sources.user_profiles)


def country_groups(spark: SparkSession, root: str) -> DataFrame:
    return C.country_groups(workspace(spark, root).sources.user_profiles)


def cohort_churn_rates(spark: SparkSession, root: str) -> DataFrame:
    return C.cohort_churn_rates(workspace(spark, root).cohort)


def cohort_without_profile(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return C.cohort_without_profile(ws.periods, ws.active_profiles)


def overlapping_active_periods(spark: SparkSession, root: str) -> DataFrame:
    return C.overlapping_active_periods(workspace(spark, root).periods)


def churn_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    return C.churn_by_tenure(workspace(spark, root).cohort)


def churned_user_activity(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return L.churned_user_activity(ws.cohort, ws.daily_viewing, ws.daily_engagement(), ws.cfg)


def weekly_activity_by_label(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return L.weekly_activity_by_label(ws.cohort, ws.daily_viewing, ws.daily_engagement(), ws.cfg)


def show_churn_rates(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return L.show_churn_rates(ws.cohort, ws.daily_viewing, ws.cfg)


def active_subscribers_daily(spark: SparkSession, root: str) -> DataFrame:
    return C.active_subscribers_daily(workspace(spark, root).periods, dt.date(2016, 1, 1), dt.date(2016, 7, 31))


# -- engagement --------------------------------------------------------------


def daily_contribution_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.daily_contribution_counts(workspace(spark, root).sources.contributions, DEFAULT.since)


def daily_community_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.daily_community_counts(workspace(spark, root).sources.community_log, DEFAULT.since)


def daily_messages(spark: SparkSession, root: str) -> DataFrame:
    return E.daily_messages(workspace(spark, root).sources.message_threads, DEFAULT.since)


def resolve_comment_authors(spark: SparkSession, root: str) -> DataFrame:
    s = workspace(spark, root).sources
    return E.resolve_comment_authors(s.external_comments, s.user_profiles)


def daily_external_comments(spark: SparkSession, root: str) -> DataFrame:
    s = workspace(spark, root).sources
    return E.daily_external_comments_by_email(s.external_comments, s.user_profiles, DEFAULT.since)


def daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).daily_engagement()


def engagement_features(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).engagement


def engagement_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return E.engagement_activity_summary(workspace(spark, root).engagement_since(dt.date(2014, 1, 1)))


def unmatched_comment_authors(spark: SparkSession, root: str) -> DataFrame:
    s = workspace(spark, root).sources
    return E.unmatched_comment_authors(s.external_comments, s.user_profiles)


def orphan_contributions(spark: SparkSession, root: str) -> DataFrame:
    s = workspace(spark, root).sources
    return E.orphan_contributions(s.contributions, s.user_profiles)


# -- viewing -----------------------------------------------------------------


def show_popularity(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).show_popularity


def device_owners(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).device_owners


def daily_viewing(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).daily_viewing


def session_rollup(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).session_rollup(DEFAULT.long_window)


def viewing_features_long(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).viewing_long


def viewing_features_short(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).viewing_short


def shared_device_households(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return H.shared_device_households(ws.sources.device_refs, ws.active_ids)


def related_shows(spark: SparkSession, root: str) -> DataFrame:
    return RS.related_shows(workspace(spark, root).sources.video_sessions)


# -- features and model --------------------------------------------------------


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Every feature of each cohort row, with start_month, the indexes of its categories, account settings and plan credit."""
    ws = workspace(spark, root)
    return FT.with_account_columns(FT.index_categories(ws.features), ws.active_profiles, ws.sources.plans)


def feature_changes(spark: SparkSession, root: str) -> DataFrame:
    return FT.feature_changes(workspace(spark, root).features)


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    return FT.category_levels(workspace(spark, root).features)


def cohort_feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    return FT.coverage(workspace(spark, root).features)


def model_matrix(spark: SparkSession, root: str) -> DataFrame:
    return FT.model_matrix(workspace(spark, root).features)


def feature_means_by_label(spark: SparkSession, root: str) -> DataFrame:
    return FT.feature_means_by_label(FT.model_matrix(workspace(spark, root).features))


def contiguous_folds(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).model_table.select("user_id", "start_date", "rank", "fold")


def label_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).prevalence


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).scores


def fold_models(spark: SparkSession, root: str) -> DataFrame:
    return M.fold_models_frame(spark, workspace(spark, root).models)


def fold_stability(spark: SparkSession, root: str) -> DataFrame:
    return M.fold_stability(M.fold_models_frame(spark, workspace(spark, root).models))


def classify_at_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).classified


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return M.confusion_matrix(workspace(spark, root).classified)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.classification_metrics(M.confusion_matrix(workspace(spark, root).classified))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    return M.score_calibration(workspace(spark, root).scores)


def churn_report(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).report


def _month_after(june: Workspace) -> Workspace:
    """The workspace of the next month's cut-off, kept beside June's."""
    key = (june.spark.sparkContext.applicationId, f"{june.sources.root}, a month later")
    if key not in _WORKSPACES:
        _WORKSPACES[key] = june.at(RetentionConfig(as_of=dt.date(2016, 7, 15)))
    return _WORKSPACES[key]


def next_month_scores(spark: SparkSession, root: str) -> DataFrame:
    """The model of June's cohort applied to the subscribers running a month later."""
    june = workspace(spark, root)
    return score_next_month(june, _month_after(june))


def retention_contacts(spark: SparkSession, root: str) -> DataFrame:
    """July's likely leavers who accept the newsletter, with the reasons behind their scores."""
    june = workspace(spark, root)
    return contact_list(june, _month_after(june), june.sources.user_profiles)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    june = workspace(spark, root)
    return FT.feature_drift(*(FT.model_matrix(month.features) for month in (june, _month_after(june))))


def retention_model_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole job in a fresh output folder, independent of the shared workspace."""
    return run_retention_job(spark, root, new_work_dir(spark, "retention_model_job"))
