"""Community engagement: daily counters per user and their window averages.

Seven activity logs (segments, subtitles, messages, reviews, timed
comments, follows and forum comments) become one sparse daily table keyed by
(user, day); days without activity are absent.  The feature job averages each
counter over the active days of the long look-back window that fall inside
the user's running period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT
from churnwise.functions.columns import suffix_id
from churnwise.operators.cohort import COHORT_PARTS
from churnwise.operators.common import bounded_broadcast
from churnwise.operators.periods import PERIOD_PARTS
from churnwise.operators.sqltext import with_parts

COUNTERS = [
    "num_segments", "num_subtitles", "num_threads", "num_messages", "num_reviews", "num_timed_comments",
    "num_external_comments", "num_follows",
]

# Feature name and the daily counter it averages, in feature order.
AVERAGES = [
    ("avg_threads", "num_threads"),
    ("avg_reviews", "num_reviews"),
    ("avg_segments", "num_segments"),
    ("avg_subtitles", "num_subtitles"),
    ("avg_external_comments", "num_external_comments"),
    ("avg_timed_comments", "num_timed_comments"),
    ("avg_follow", "num_follows"),
]


def _kind_counts(df: DataFrame, user: F.Column, since: dt.date, kinds: dict[str, str]) -> DataFrame:
    day = F.to_date("created_at")
    return (
        df.filter(day >= F.lit(since))
        .groupBy(user.alias("user_id"), day.alias("day"))
        .agg(*[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()])
    )


def daily_contribution_counts(contributions: DataFrame, since: dt.date = DEFAULT.since) -> DataFrame:
    """Segments and subtitles per user (text id) and calendar day."""
    return _kind_counts(
        contributions, suffix_id("user_id"), since, {"num_segments": "segment", "num_subtitles": "subtitle"}
    )


def daily_community_counts(community_log: DataFrame, since: dt.date = DEFAULT.since) -> DataFrame:
    """Reviews, timed comments and follows per user and calendar day."""
    return _kind_counts(
        community_log,
        F.col("user_id"),
        since,
        {"num_reviews": "review", "num_timed_comments": "timed_comment", "num_follows": "follow"},
    )


def daily_messages(message_threads: DataFrame, since: dt.date = DEFAULT.since) -> DataFrame:
    """Per sender and day: distinct contents (threads started) and rows (recipients reached)."""
    day = F.to_date("created_at")
    return (
        message_threads.filter(day >= F.lit(since))
        .groupBy("sender_id", day.alias("day"))
        .agg(F.count_distinct("content").alias("num_threads"), F.count(F.lit(1)).alias("num_messages"))
    )


def resolve_comment_authors(external_comments: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Forum comments credited to every profile with exactly the same e-mail."""
    emails = user_profiles.filter(F.col("email").isNotNull()).select(F.col("id").alias("user_id"), "email")
    comments = external_comments.filter(F.col("author_email").isNotNull())
    joined = comments.join(emails, comments["author_email"] == emails["email"], "inner")
    return joined.select("user_id", "created_at")


def daily_external_comments(resolved: DataFrame, since: dt.date = DEFAULT.since) -> DataFrame:
    """Credited forum comments per user and day."""
    return (
        resolved.filter(F.col("created_at") >= F.lit(since))
        .groupBy("user_id", F.col("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("num_external_comments"))
    )


def daily_external_comments_by_email(
    external_comments: DataFrame, user_profiles: DataFrame, since: dt.date = DEFAULT.since
) -> DataFrame:
    """Credited forum comments per user and day, counted per e-mail before the join.

    Equal to :func:`daily_external_comments` over :func:`resolve_comment_authors`:
    each profile with the author's e-mail gets the (e-mail, day) count.  The
    count is combined map-side, so a prolific author reaches the join by
    e-mail as one row per day, not as every comment.
    """
    per_email = (
        external_comments.filter(F.col("author_email").isNotNull() & (F.col("created_at") >= F.lit(since)))
        .groupBy("author_email", F.col("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    emails = user_profiles.filter(F.col("email").isNotNull()).select(F.col("id").alias("user_id"), "email")
    joined = per_email.join(emails, per_email["author_email"] == emails["email"], "inner")
    return joined.groupBy("user_id", "day").agg(F.sum("_n").alias("num_external_comments"))


def daily_engagement(
    contributions: DataFrame,
    community_log: DataFrame,
    message_threads: DataFrame,
    external_comments: DataFrame,
    user_profiles: DataFrame,
    since: dt.date = DEFAULT.since,
) -> DataFrame:
    """The eight daily counters merged on (user, day).

    A full outer merge of four daily tables is written as one union and one
    aggregate: every input row lands on its (user, day) key, missing counters
    are 0, and a NULL user groups with NULL users.  One shuffle replaces a
    chain of outer joins.
    """
    parts = [
        daily_contribution_counts(contributions, since),
        daily_community_counts(community_log, since),
        daily_messages(message_threads, since).withColumnRenamed("sender_id", "user_id"),
        daily_external_comments_by_email(external_comments, user_profiles, since),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy("user_id", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS]
    )


# Cohort periods (a user id and two dates per row) are broadcast up to this many rows.
COHORT_BROADCAST_ROWS = 1_000_000


def within_period(facts: DataFrame, cohort: DataFrame, day_col: str) -> DataFrame:
    """Facts of a user dated inside one of the user's cohort periods (UTC dates, both ends).

    A user with two cohort periods covering a day gets that fact twice.
    The periods are narrow rows; up to ``COHORT_BROADCAST_ROWS`` of them are
    broadcast, so the facts are not shuffled by user for the join and the
    aggregates that follow spread a heavy user over its own finer keys.
    Above the bound the join is shuffled and adaptive skew splitting
    handles a heavy user.
    """
    periods = bounded_broadcast(
        cohort.select(
            F.col("user_id").alias("_u"),
            F.to_date("start_date").alias("_lo"),
            F.to_date("end_date").alias("_hi"),
        ),
        COHORT_BROADCAST_ROWS,
    )
    joined = facts.join(
        periods,
        (facts["user_id"] == periods["_u"]) & facts[day_col].between(periods["_lo"], periods["_hi"]),
        "inner",
    )
    return joined.drop("_u", "_lo", "_hi")


def engagement_features(
    daily: DataFrame, cohort: DataFrame, window: tuple[dt.date, dt.date] = DEFAULT.long_window
) -> DataFrame:
    """Seven averages per user: total / (active days + 1) over the window inside the period."""
    lo, hi = window
    rows = within_period(daily.filter(F.col("day").between(F.lit(lo), F.lit(hi))), cohort, "day")
    return rows.groupBy("user_id").agg(
        *[
            (F.sum(src) / (F.count_if(F.col(src) > 0) + F.lit(1))).cast("double").alias(name)
            for name, src in AVERAGES
        ]
    )


def engagement_activity_summary(daily: DataFrame) -> DataFrame:
    """Monthly totals of each counter and the number of active users."""
    month = F.trunc("day", "month")
    return daily.groupBy(month.alias("month")).agg(
        F.count_distinct("user_id").alias("active_users"),
        *[F.sum(c).cast("bigint").alias(c.replace("num_", "total_")) for c in COUNTERS],
    )


def unmatched_comment_authors(external_comments: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Forum addresses matching no profile e-mail, with comment counts and first/last day."""
    emails = user_profiles.select(F.col("email").alias("_email")).filter(F.col("_email").isNotNull())
    # Whether an address matches depends on the address only, so the
    # comments are summarised per address (combined map-side) first and the
    # anti join reuses that partitioning.
    per_address = (
        external_comments.filter(F.col("author_email").isNotNull())
        .groupBy("author_email")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.min("created_at").alias("first_day"),
            F.max("created_at").alias("last_day"),
        )
    )
    return per_address.join(emails, per_address["author_email"] == emails["_email"], "left_anti")


def orphan_contributions(contributions: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Contribution rows whose user number matches no profile, counted per user number."""
    ids = user_profiles.select(F.col("id").alias("_id"))
    # Counted per user number first (combined map-side), so a busy user
    # reaches the anti join as one row.
    counts = contributions.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    keyed = counts.withColumn("_text_id", suffix_id("user_id"))
    orphans = keyed.join(ids, keyed["_text_id"] == ids["_id"], "left_anti")
    return orphans.select("user_id", "rows")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests
# --------------------------------------------------------------------------


def _daily_parts(since: str) -> tuple:
    return (
        ("contrib", f"""
SELECT CAST(user_id AS VARCHAR) || 'u' AS user_id, CAST(created_at AS DATE) AS day,
  count(*) FILTER (WHERE kind = 'segment') AS num_segments, count(*) FILTER (WHERE kind = 'subtitle') AS num_subtitles
FROM contributions WHERE CAST(created_at AS DATE) >= DATE '{since}' GROUP BY 1, 2"""),
        ("community", f"""
SELECT user_id, CAST(created_at AS DATE) AS day,
  count(*) FILTER (WHERE kind = 'review') AS num_reviews,
  count(*) FILTER (WHERE kind = 'timed_comment') AS num_timed_comments,
  count(*) FILTER (WHERE kind = 'follow') AS num_follows
FROM community_log WHERE CAST(created_at AS DATE) >= DATE '{since}' GROUP BY 1, 2"""),
        ("messages", f"""
SELECT sender_id, CAST(created_at AS DATE) AS day, count(DISTINCT content) AS num_threads, count(*) AS num_messages
FROM message_threads WHERE CAST(created_at AS DATE) >= DATE '{since}' GROUP BY 1, 2"""),
        ("resolved", """
SELECT u.id AS user_id, c.created_at FROM external_comments c JOIN user_profiles u ON c.author_email = u.email"""),
        ("external", f"""
SELECT user_id, created_at AS day, count(*) AS num_external_comments FROM resolved
WHERE created_at >= DATE '{since}' GROUP BY 1, 2"""),
        ("daily_engagement", """
SELECT user_id, day,
  CAST(coalesce(sum(num_segments), 0) AS BIGINT) AS num_segments,
  CAST(coalesce(sum(num_subtitles), 0) AS BIGINT) AS num_subtitles,
  CAST(coalesce(sum(num_threads), 0) AS BIGINT) AS num_threads,
  CAST(coalesce(sum(num_messages), 0) AS BIGINT) AS num_messages,
  CAST(coalesce(sum(num_reviews), 0) AS BIGINT) AS num_reviews,
  CAST(coalesce(sum(num_timed_comments), 0) AS BIGINT) AS num_timed_comments,
  CAST(coalesce(sum(num_external_comments), 0) AS BIGINT) AS num_external_comments,
  CAST(coalesce(sum(num_follows), 0) AS BIGINT) AS num_follows
FROM (
  SELECT user_id, day, num_segments, num_subtitles, NULL AS num_threads, NULL AS num_messages, NULL AS num_reviews,
    NULL AS num_timed_comments, NULL AS num_external_comments, NULL AS num_follows FROM contrib
  UNION ALL SELECT user_id, day, NULL, NULL, NULL, NULL, num_reviews, num_timed_comments, NULL, num_follows
    FROM community
  UNION ALL SELECT sender_id, day, NULL, NULL, num_threads, num_messages, NULL, NULL, NULL, NULL FROM messages
  UNION ALL SELECT user_id, day, NULL, NULL, NULL, NULL, NULL, NULL, num_external_comments, NULL FROM external
) t GROUP BY user_id, day"""),
    )


_DAILY = _daily_parts("2016-05-01")

DAILY_CONTRIBUTION_COUNTS_SQL = with_parts(_DAILY[0], final="SELECT * FROM contrib")
DAILY_COMMUNITY_COUNTS_SQL = with_parts(_DAILY[1], final="SELECT * FROM community")
DAILY_MESSAGES_SQL = with_parts(_DAILY[2], final="SELECT * FROM messages")
RESOLVE_COMMENT_AUTHORS_SQL = with_parts(_DAILY[3], final="SELECT * FROM resolved")
DAILY_EXTERNAL_COMMENTS_SQL = with_parts(_DAILY[3], _DAILY[4], final="SELECT * FROM external")
DAILY_ENGAGEMENT_SQL = with_parts(*_DAILY, final="SELECT * FROM daily_engagement")
ENGAGEMENT_ACTIVITY_SUMMARY_SQL = with_parts(*_daily_parts("2014-01-01"), final="""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT user_id) AS active_users,
  CAST(sum(num_segments) AS BIGINT) AS total_segments, CAST(sum(num_subtitles) AS BIGINT) AS total_subtitles,
  CAST(sum(num_threads) AS BIGINT) AS total_threads, CAST(sum(num_messages) AS BIGINT) AS total_messages,
  CAST(sum(num_reviews) AS BIGINT) AS total_reviews, CAST(sum(num_timed_comments) AS BIGINT) AS total_timed_comments,
  CAST(sum(num_external_comments) AS BIGINT) AS total_external_comments,
  CAST(sum(num_follows) AS BIGINT) AS total_follows
FROM daily_engagement GROUP BY 1""")
UNMATCHED_COMMENT_AUTHORS_SQL = """
SELECT author_email, count(*) AS comments, min(created_at) AS first_day, max(created_at) AS last_day
FROM external_comments c
WHERE author_email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.email = c.author_email)
GROUP BY author_email"""
ORPHAN_CONTRIBUTIONS_SQL = """
SELECT user_id, count(*) AS rows FROM contributions c
WHERE NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.id = CAST(c.user_id AS VARCHAR) || 'u')
GROUP BY user_id"""

_ENGAGEMENT = ("engagement_features", """
SELECT d.user_id,
  sum(num_threads) / (count(*) FILTER (WHERE num_threads > 0) + 1) AS avg_threads,
  sum(num_reviews) / (count(*) FILTER (WHERE num_reviews > 0) + 1) AS avg_reviews,
  sum(num_segments) / (count(*) FILTER (WHERE num_segments > 0) + 1) AS avg_segments,
  sum(num_subtitles) / (count(*) FILTER (WHERE num_subtitles > 0) + 1) AS avg_subtitles,
  sum(num_external_comments) / (count(*) FILTER (WHERE num_external_comments > 0) + 1) AS avg_external_comments,
  sum(num_timed_comments) / (count(*) FILTER (WHERE num_timed_comments > 0) + 1) AS avg_timed_comments,
  sum(num_follows) / (count(*) FILTER (WHERE num_follows > 0) + 1) AS avg_follow
FROM daily_engagement d JOIN labelled_cohort c
  ON d.user_id = c.user_id AND d.day BETWEEN CAST(c.start_date AS DATE) AND CAST(c.end_date AS DATE)
WHERE d.day BETWEEN DATE '2016-05-15' AND DATE '2016-06-15'
GROUP BY d.user_id""")

ENGAGEMENT_PARTS = (*_DAILY, _ENGAGEMENT)
ENGAGEMENT_FEATURES_SQL = with_parts(*PERIOD_PARTS, *COHORT_PARTS, *_DAILY, _ENGAGEMENT,
                                     final="SELECT * FROM engagement_features")
