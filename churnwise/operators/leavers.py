"""Cohort activity around churn: before the cut-off by label, and after a churned period ends.

A churned cohort row is a running period on the cut-off day whose local end
falls before the horizon.  This module measures the viewing (credited to
the device owner, as in the feature job) and the community engagement of
cohort users in the weeks before the cut-off, by label (do churners fade
before they leave?), and on the days after a churned period ends (do
leavers keep watching for free, or go quiet?).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.operators.cohort import COHORT_PARTS
from churnwise.operators.engagement import ENGAGEMENT_PARTS
from churnwise.operators.periods import PERIOD_PARTS
from churnwise.operators.sqltext import with_parts

# Days after the UTC end day that count as "after the period".
AFTER_DAYS = 30

# Engagement counters that are actions of the user; num_messages counts the
# recipients of the threads and is left out so a thread counts once.
ACTIONS = [
    "num_segments", "num_subtitles", "num_threads", "num_reviews", "num_timed_comments",
    "num_external_comments", "num_follows",
]

OUTPUT_COLUMNS = [
    "user_id", "plan_id", "start_date", "end_date", "sub_method", "viewing_days", "play_minutes",
    "videos_played", "engagement_days", "engagement_actions", "active_after_end",
]


def _day_span(cfg: RetentionConfig, days: int) -> tuple[dt.date, dt.date]:
    """Days that can follow the end of some churned period.

    Churned periods end (local date) on or after the cut-off day and before
    the horizon; the UTC end day lies within two days of the local one.  The
    span is a static bound, so the filter on the daily tables reaches their
    scans; the exact per-period range is applied in the join.
    """
    return cfg.as_of - dt.timedelta(days=1), cfg.horizon + dt.timedelta(days=days + 1)


def churned_user_activity(
    cohort: DataFrame,
    daily_viewing: DataFrame,
    daily_engagement: DataFrame,
    cfg: RetentionConfig = DEFAULT,
    days: int = AFTER_DAYS,
) -> DataFrame:
    """Viewing and engagement of each churned cohort row in the ``days`` days after its UTC end day.

    ``cohort`` carries the period ``rank`` (unique per user), so two equal
    period rows of one user stay two rows.  Every churned row is reported,
    with zeros when the user shows no activity.
    """
    lo, hi = _day_span(cfg, days)
    # Viewing is rolled up per (user, day) first: the shuffle is keyed by
    # day as well, so a heavy viewer is spread over many tasks, and the join
    # below sees at most one viewing row per user and day.
    viewing = (
        daily_viewing.filter(F.col("date_d").between(F.lit(lo), F.lit(hi)))
        .groupBy("user_id", F.col("date_d").alias("day"))
        .agg(
            F.sum("num_play_minutes").alias("_minutes"),
            F.sum("num_video_played").alias("_videos"),
        )
        .select("user_id", "day", F.lit(1).alias("_viewed"), "_minutes", "_videos",
                F.lit(None).cast("bigint").alias("_actions"))
    )
    engagement = daily_engagement.filter(F.col("day").between(F.lit(lo), F.lit(hi))).select(
        "user_id", "day", F.lit(0).alias("_viewed"), F.lit(None).cast("bigint").alias("_minutes"),
        F.lit(None).cast("bigint").alias("_videos"), sum(F.col(c) for c in ACTIONS).alias("_actions"),
    )
    activity = viewing.unionByName(engagement)

    churned = cohort.filter(F.col("churn") == 1).select(
        "user_id", "rank", "plan_id", "start_date", "end_date", "sub_method",
        F.date_add(F.to_date("end_date"), 1).alias("_lo"),
        F.date_add(F.to_date("end_date"), days).alias("_hi"),
    )
    a = activity.withColumnRenamed("user_id", "_u")
    joined = churned.join(
        a, (churned["user_id"] == a["_u"]) & a["day"].between(churned["_lo"], churned["_hi"]), "left"
    )
    zero = F.lit(0).cast("bigint")
    out = joined.groupBy("user_id", "rank", "plan_id", "start_date", "end_date", "sub_method").agg(
        F.count_if(F.col("_viewed") == 1).alias("viewing_days"),
        F.coalesce(F.sum("_minutes"), zero).cast("bigint").alias("play_minutes"),
        F.coalesce(F.sum("_videos"), zero).cast("bigint").alias("videos_played"),
        F.count_if(F.col("_actions") > 0).alias("engagement_days"),
        F.coalesce(F.sum("_actions"), zero).cast("bigint").alias("engagement_actions"),
    )
    active = ((F.col("viewing_days") + F.col("engagement_days")) > 0).cast("int")
    return out.withColumn("active_after_end", active).select(*OUTPUT_COLUMNS)


WEEKLY_COLUMNS = [
    "churn", "week_before", "cohort_rows", "viewing_rows", "play_minutes", "engaged_rows", "engagement_actions",
    "minutes_per_row",
]


def weekly_activity_by_label(
    cohort: DataFrame,
    daily_viewing: DataFrame,
    daily_engagement: DataFrame,
    cfg: RetentionConfig = DEFAULT,
    weeks: int | None = None,
) -> DataFrame:
    """Per churn label and week before the cut-off day: cohort rows with viewing or engagement, and their totals.

    ``week_before`` 1 is the seven days before the cut-off day, 2 the seven
    before those, up to ``weeks``; by default as many whole weeks as lie
    between ``cfg.since`` (where the daily tables start) and the cut-off
    day, so no reported week is cut short.  A user's activity counts for each of
    the user's cohort rows, whether or not the period had started.
    ``minutes_per_row`` divides the week's minutes by all cohort rows of the
    label.  Every (label, week) is reported, with zeros when nobody was
    active.
    """
    weeks = weeks or (cfg.as_of - cfg.since).days // 7
    lo, hi = cfg.as_of - dt.timedelta(days=7 * weeks), cfg.as_of - dt.timedelta(days=1)
    none = F.lit(None).cast("bigint")
    viewing = (
        daily_viewing.filter(F.col("date_d").between(F.lit(lo), F.lit(hi)))
        .groupBy("user_id", F.col("date_d").alias("day"))
        .agg(F.sum("num_play_minutes").alias("_minutes"))
        .select("user_id", "day", F.lit(1).alias("_v"), "_minutes", none.alias("_actions"))
    )
    engagement = daily_engagement.filter(F.col("day").between(F.lit(lo), F.lit(hi))).select(
        "user_id", "day", F.lit(0).alias("_v"), none.alias("_minutes"), sum(F.col(c) for c in ACTIONS).alias("_actions")
    )
    week = F.ceil(F.datediff(F.lit(cfg.as_of), F.col("day")) / F.lit(7)).cast("int")
    # At most `weeks` rows per user leave this aggregate, so the join by
    # user below carries a bounded number of rows for any user.
    per_week = viewing.unionByName(engagement).groupBy("user_id", week.alias("week_before")).agg(
        F.max("_v").alias("_viewed"),
        F.coalesce(F.sum("_minutes"), F.lit(0).cast("bigint")).alias("_minutes"),
        F.max(F.when(F.col("_actions") > 0, 1).otherwise(0)).alias("_engaged"),
        F.coalesce(F.sum("_actions"), F.lit(0).cast("bigint")).alias("_actions"),
    )
    rows = cohort.select("user_id", "churn")
    active = rows.join(per_week, "user_id", "inner").groupBy("churn", "week_before").agg(
        F.count_if(F.col("_viewed") == 1).alias("viewing_rows"),
        F.sum("_minutes").alias("play_minutes"),
        F.count_if(F.col("_engaged") == 1).alias("engaged_rows"),
        F.sum("_actions").alias("engagement_actions"),
    )
    # Two labels times `weeks` rows: the full grid comes from a generator
    # over the per-label counts.
    grid = rows.groupBy("churn").agg(F.count(F.lit(1)).alias("cohort_rows")).select(
        "churn", "cohort_rows", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week_before")
    )
    zero = F.lit(0).cast("bigint")
    out = grid.join(active, ["churn", "week_before"], "left").select(
        "churn", "week_before", "cohort_rows",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ["viewing_rows", "play_minutes", "engaged_rows", "engagement_actions"]],
    )
    return out.withColumn("minutes_per_row", F.col("play_minutes") / F.col("cohort_rows")).select(*WEEKLY_COLUMNS)


def show_churn_rates(cohort: DataFrame, daily_viewing: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Per show: cohort rows that watched it, those that churned, their rate, and the rate among viewers of other shows only.

    Viewing counts on the days of the long look-back window that lie in the cohort row's own period (UTC days).  The other
    rate comes from the totals of all rows that watched anything, so no row meets a show that it did not watch; it is NULL
    where every such row watched the show.  A NULL show is one of its own.
    """
    watched = daily_viewing.filter(F.col("date_d").between(*map(F.lit, cfg.long_window))).select(
        F.col("user_id").alias("_user"), "date_d", "container_id"
    ).distinct()
    rows = cohort.select("user_id", "rank", "churn", F.to_date("start_date").alias("_from"), F.to_date("end_date").alias("_to"))
    in_period = (F.col("user_id") == F.col("_user")) & F.col("date_d").between(F.col("_from"), F.col("_to"))
    pairs = rows.join(watched, in_period).select("user_id", "rank", "churn", "container_id").distinct()
    totals = pairs.select("user_id", "rank", "churn").distinct().agg(
        F.count("*").alias("_rows"), F.count_if(F.col("churn") == 1).alias("_churned")
    )
    shows = pairs.groupBy("container_id").agg(F.count("*").alias("watchers"), F.count_if(F.col("churn") == 1).alias("churned"))
    others = F.try_divide((F.col("_churned") - F.col("churned")).cast("double"), F.col("_rows") - F.col("watchers"))
    return shows.join(F.broadcast(totals)).select(
        "container_id", "watchers", "churned", (F.col("churned") / F.col("watchers")).alias("churn_rate"), others.alias("other_churn_rate")
    )


# -- reference SQL ---------------------------------------------------------
#
# ``daily_viewing`` is a table here, as the job writes it.

_ACTIVITY = ("after_end_activity", f"""
SELECT user_id, date_d AS day, 1 AS viewed, sum(num_play_minutes) AS minutes, sum(num_video_played) AS videos,
  CAST(NULL AS BIGINT) AS actions
FROM daily_viewing GROUP BY user_id, date_d
UNION ALL
SELECT user_id, day, 0, NULL, NULL, {' + '.join(ACTIONS)} FROM daily_engagement""")

CHURNED_USER_ACTIVITY_SQL = with_parts(
    *PERIOD_PARTS, *COHORT_PARTS, *ENGAGEMENT_PARTS[:-1], _ACTIVITY, final=f"""
SELECT c.user_id, c.plan_id, c.start_date, c.end_date, c.sub_method,
  count(*) FILTER (WHERE a.viewed = 1) AS viewing_days,
  CAST(coalesce(sum(a.minutes), 0) AS BIGINT) AS play_minutes,
  CAST(coalesce(sum(a.videos), 0) AS BIGINT) AS videos_played,
  count(*) FILTER (WHERE a.actions > 0) AS engagement_days,
  CAST(coalesce(sum(a.actions), 0) AS BIGINT) AS engagement_actions,
  CAST(count(*) FILTER (WHERE a.viewed = 1 OR a.actions > 0) > 0 AS INT) AS active_after_end
FROM labelled_cohort c
LEFT JOIN after_end_activity a
  ON a.user_id = c.user_id AND a.day > CAST(c.end_date AS DATE) AND a.day <= CAST(c.end_date AS DATE) + {AFTER_DAYS}
WHERE c.churn = 1
GROUP BY c.user_id, c.rank, c.plan_id, c.start_date, c.end_date, c.sub_method""")

_WEEKLY = ("weekly_activity", f"""
SELECT user_id, CAST(ceil((DATE '2016-06-15' - day) / 7.0) AS INT) AS week_before, max(v) AS viewed,
  CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes,
  max(CASE WHEN actions > 0 THEN 1 ELSE 0 END) AS engaged, CAST(coalesce(sum(actions), 0) AS BIGINT) AS actions
FROM (
  SELECT user_id, date_d AS day, 1 AS v, sum(num_play_minutes) AS minutes, CAST(NULL AS BIGINT) AS actions
  FROM daily_viewing WHERE date_d BETWEEN DATE '2016-05-04' AND DATE '2016-06-14' GROUP BY user_id, date_d
  UNION ALL
  SELECT user_id, day, 0, NULL, {' + '.join(ACTIONS)} FROM daily_engagement
  WHERE day BETWEEN DATE '2016-05-04' AND DATE '2016-06-14'
) t GROUP BY 1, 2""")

WEEKLY_ACTIVITY_BY_LABEL_SQL = with_parts(
    *PERIOD_PARTS, *COHORT_PARTS, *ENGAGEMENT_PARTS[:-1], _WEEKLY, final="""
SELECT b.churn, wk.week_before, b.cohort_rows,
  CAST(coalesce(a.viewing_rows, 0) AS BIGINT) AS viewing_rows, CAST(coalesce(a.play_minutes, 0) AS BIGINT) AS play_minutes,
  CAST(coalesce(a.engaged_rows, 0) AS BIGINT) AS engaged_rows,
  CAST(coalesce(a.engagement_actions, 0) AS BIGINT) AS engagement_actions,
  coalesce(a.play_minutes, 0) / b.cohort_rows AS minutes_per_row
FROM (SELECT churn, count(*) AS cohort_rows FROM labelled_cohort GROUP BY churn) b
JOIN (SELECT CAST(range AS INT) AS week_before FROM range(1, 7)) wk ON true
LEFT JOIN (
  SELECT c.churn, w.week_before, count(*) FILTER (WHERE w.viewed = 1) AS viewing_rows,
    sum(w.minutes) AS play_minutes, count(*) FILTER (WHERE w.engaged = 1) AS engaged_rows,
    sum(w.actions) AS engagement_actions
  FROM labelled_cohort c JOIN weekly_activity w ON c.user_id = w.user_id
  GROUP BY c.churn, w.week_before
) a ON a.churn = b.churn AND a.week_before = wk.week_before""")


SHOW_CHURN_RATES_SQL = with_parts(*PERIOD_PARTS, *COHORT_PARTS, ("pairs", """
SELECT DISTINCT c.user_id, c.rank, c.churn, v.container_id
FROM labelled_cohort c JOIN daily_viewing v ON v.user_id = c.user_id
  AND v.date_d BETWEEN DATE '2016-05-15' AND DATE '2016-06-15'
  AND v.date_d BETWEEN CAST(c.start_date AS DATE) AND CAST(c.end_date AS DATE)"""), ("viewers", """
SELECT user_id, rank, churn, list(container_id) AS shows, bool_or(container_id IS NULL) AS unnamed FROM pairs GROUP BY ALL"""), final="""
SELECT s.container_id, count(*) FILTER (WHERE w.saw) AS watchers, count(*) FILTER (WHERE w.saw AND churn = 1) AS churned,
  avg(churn) FILTER (WHERE w.saw) AS churn_rate, avg(churn) FILTER (WHERE NOT w.saw) AS other_churn_rate
FROM (SELECT DISTINCT container_id FROM pairs) s CROSS JOIN viewers v,
  LATERAL (SELECT CASE WHEN s.container_id IS NULL THEN v.unnamed ELSE list_contains(v.shows, s.container_id) END AS saw) w
GROUP BY s.container_id""")
