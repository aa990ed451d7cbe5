"""Properties that must hold on any input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators import engagement as E
from churnwise.operators import periods as P
from churnwise.plans import queries as Q
from churnwise.sources.tables import Sources


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_periods_do_not_depend_on_partitioning(spark, data_root):
    s = Sources(spark, os.path.join(data_root, "odd"))
    base = P.periods_from_logs(s.mobile_log, s.payload_log, s.legacy_log, s.plans)
    shuffled = P.periods_from_logs(
        s.mobile_log.repartition(7, "event_id"), s.payload_log.repartition(3), s.legacy_log.repartition(5),
        s.plans,
    )
    assert rows(base) == rows(shuffled)


def test_web_dedupe_is_idempotent(spark, data_root):
    s = Sources(spark, os.path.join(data_root, "odd"))
    once = P.web_periods(P.web_legacy_periods(s.legacy_log), P.web_payload_periods(s.payload_log))
    cols = ["user_id", "plan_id", "start_date", "end_date", "cancel_date"]
    empty = once.select(*cols).limit(0)
    twice = P.web_periods(once.select(*cols), empty)
    assert rows(once) == rows(twice)


def test_union_merge_equals_chained_full_joins(spark, data_root):
    s = Sources(spark, os.path.join(data_root, "odd"))
    since = dt.date(2016, 5, 1)
    parts = [
        E.daily_contribution_counts(s.contributions, since),
        E.daily_community_counts(s.community_log, since),
        E.daily_messages(s.message_threads, since).withColumnRenamed("sender_id", "user_id"),
        E.daily_external_comments(E.resolve_comment_authors(s.external_comments, s.user_profiles), since),
    ]
    chained = parts[0]
    for p in parts[1:]:
        cond = chained["user_id"].eqNullSafe(p["user_id"]) & (chained["day"] == p["day"])
        chained = chained.join(p, cond, "full").select(
            F.coalesce(chained["user_id"], p["user_id"]).alias("user_id"),
            F.coalesce(chained["day"], p["day"]).alias("day"),
            *[chained[c] for c in chained.columns if c not in ("user_id", "day")],
            *[p[c] for c in p.columns if c not in ("user_id", "day")],
        )
    chained = chained.select("user_id", "day", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in E.COUNTERS])
    merged = E.daily_engagement(s.contributions, s.community_log, s.message_threads, s.external_comments,
                                s.user_profiles, since)
    assert rows(merged) == rows(chained)


def test_shares_and_folds_are_well_formed(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feats = Q.viewing_features_long(spark, root)
    shares = [c for c in feats.columns if c.startswith("percent_")]
    bad = feats.filter(" OR ".join(f"({c} < 0 OR {c} >= 1)" for c in shares)).count()
    assert bad == 0
    folds = Q.contiguous_folds(spark, root)
    assert folds.count() == Q.labelled_cohort(spark, root).count()
    assert folds.groupBy("user_id", "start_date").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_comment_counts_per_email_equal_row_level_resolution(spark, data_root, scale):
    s = Sources(spark, os.path.join(data_root, scale))
    since = dt.date(2016, 5, 1)
    by_row = E.daily_external_comments(E.resolve_comment_authors(s.external_comments, s.user_profiles), since)
    by_email = E.daily_external_comments_by_email(s.external_comments, s.user_profiles, since)
    assert rows(by_email) == rows(by_row) and by_row.count() > 0
