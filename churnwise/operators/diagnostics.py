"""Data-quality and descriptive reports over the billing logs and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.functions.columns import days_between, epoch_micros, local_date
from churnwise.operators.common import null_safe_join
from churnwise.operators.periods import PERIOD_PARTS, _WEB_PARTS
from churnwise.operators.sequence import running_max_before
from churnwise.operators.sqltext import local_day, with_parts


def billing_event_volume(mobile_log: DataFrame, payload_log: DataFrame, legacy_log: DataFrame) -> DataFrame:
    """Events and distinct users per log, status and month (payload counts subscriptions)."""
    def part(df: DataFrame, log: str, who: str) -> DataFrame:
        return df.select(
            F.lit(log).alias("log"), "status", F.trunc(F.to_date("created_at"), "month").alias("month"),
            F.col(who).alias("_who"),
        )

    stacked = (
        part(mobile_log, "mobile", "user_id")
        .unionByName(part(payload_log, "payload", "subscription_id"))
        .unionByName(part(legacy_log, "legacy", "user_id"))
    )
    return stacked.groupBy("log", "status", "month").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("_who").alias("users")
    )


def late_arrivals(mobile_log: DataFrame, payload_log: DataFrame, legacy_log: DataFrame) -> DataFrame:
    """Events written (event_id order) after an event of the same key with a later created_at.

    ``lag_seconds`` is how far the greatest earlier-written time of the key
    lies ahead of the event's own, in whole seconds rounded down.
    """
    def part(df: DataFrame, log: str, key: str) -> DataFrame:
        ev = df.select(F.col(key).alias("_key"), "event_id", "created_at")
        ahead = running_max_before(ev, "_key", "event_id", "created_at", "_ahead")
        late = ahead.filter(F.col("_ahead") > F.col("created_at"))
        lag = F.floor((epoch_micros("_ahead") - epoch_micros("created_at")) / F.lit(1_000_000)).cast("bigint")
        return late.select(F.lit(log).alias("log"), "event_id", "created_at", lag.alias("lag_seconds"))

    return (
        part(mobile_log, "mobile", "user_id")
        .unionByName(part(payload_log, "payload", "subscription_id"))
        .unionByName(part(legacy_log, "legacy", "user_id"))
    )


def period_duration_summary(periods: DataFrame) -> DataFrame:
    """Periods, users, mean and longest duration, and cancelled periods per channel and plan."""
    return periods.groupBy("sub_method", "plan_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_distinct("user_id").alias("users"),
        F.avg("sub_duration").alias("mean_days"),
        F.max("sub_duration").cast("bigint").alias("max_days"),
        F.count("cancel_date").alias("cancelled"),
    )


def cancel_lead_days(web: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Local days from a web cancellation to the end of the cancelled period."""
    rows = web.filter(F.col("cancel_date").isNotNull() & F.col("end_date").isNotNull())
    return rows.select(
        "user_id", "plan_id", "start_date", "cancel_date", "end_date",
        days_between(local_date("cancel_date", cfg.offset_hours), local_date("end_date", cfg.offset_hours)).alias(
            "lead_days"
        ),
    )


def resubscription_gaps(periods: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Local days from each period's end to the start of the user's next period (by rank).

    Ranks are 1..n per user, so the next period is an equi-join on
    (user, rank + 1) rather than an ordered window over the user.
    """
    cur = periods.select("user_id", "rank", "end_date", (F.col("rank") + 1).alias("_next_rank"))
    nxt = periods.select(
        "user_id", F.col("rank").alias("_next_rank"), F.col("sub_method").alias("next_sub_method"),
        F.col("start_date").alias("_next_start"),
    )
    pairs = null_safe_join(cur, nxt, ["user_id", "_next_rank"], "inner")
    gap = days_between(local_date("end_date", cfg.offset_hours), local_date("_next_start", cfg.offset_hours))
    return pairs.select("user_id", "rank", "next_sub_method", gap.alias("gap_days"))


def plan_transitions(periods: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """How users move between plans and channels from one period to their next (by rank).

    One row per (from channel, from plan, to channel, to plan): transitions,
    distinct users, the mean local-day gap from the end of one period to the
    start of the next, and how many next periods start before the previous
    one ends (overlaps).  A NULL plan is its own group.  The next period is
    an equi-join on (user, rank + 1); the grouping is combined map-side, so
    the most common pair (renewing the same plan) costs one partial row per
    input split.
    """
    cur = periods.select(
        "user_id", (F.col("rank") + 1).alias("_next_rank"), F.col("sub_method").alias("from_method"),
        F.col("plan_id").alias("from_plan"), "end_date",
    )
    nxt = periods.select(
        "user_id", F.col("rank").alias("_next_rank"), F.col("sub_method").alias("to_method"),
        F.col("plan_id").alias("to_plan"), F.col("start_date").alias("_next_start"),
    )
    pairs = null_safe_join(cur, nxt, ["user_id", "_next_rank"], "inner")
    gap = days_between(local_date("end_date", cfg.offset_hours), local_date("_next_start", cfg.offset_hours))
    return pairs.withColumn("_gap", gap).groupBy("from_method", "from_plan", "to_method", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("_gap").alias("avg_gap_days"),
        F.count_if(F.col("_gap") < 0).alias("overlaps"),
    )


def reactivation_rates(periods: DataFrame, horizons: tuple[int, ...] = (30, 90, 180),
                       cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Per channel: periods with an end, and how many of their users start the next period soon after.

    The next period is the user's next by rank (an equi-join on rank + 1);
    ``returned_N`` counts periods whose next period starts at most N local
    days after this one ends (overlaps count as returned).
    """
    cur = periods.filter(F.col("end_date").isNotNull()).select(
        "user_id", "sub_method", "end_date", (F.col("rank") + 1).alias("_next_rank")
    )
    nxt = periods.select("user_id", F.col("rank").alias("_next_rank"), F.col("start_date").alias("_next_start"))
    pairs = null_safe_join(cur, nxt, ["user_id", "_next_rank"], "left")
    gap = days_between(local_date("end_date", cfg.offset_hours), local_date("_next_start", cfg.offset_hours))
    agg = pairs.groupBy("sub_method").agg(
        F.count(F.lit(1)).alias("periods"),
        *[F.count_if(gap <= h).alias(f"returned_{h}") for h in horizons],
    )
    return agg.select("*", *[(F.col(f"returned_{h}") / F.col("periods")).alias(f"rate_{h}") for h in horizons])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests
# --------------------------------------------------------------------------

BILLING_EVENT_VOLUME_SQL = """
SELECT log, status, month, count(*) AS events, count(DISTINCT who) AS users FROM (
  SELECT 'mobile' AS log, status, CAST(date_trunc('month', created_at) AS DATE) AS month, user_id AS who FROM mobile_log
  UNION ALL
  SELECT 'payload', status, CAST(date_trunc('month', created_at) AS DATE), subscription_id FROM payload_log
  UNION ALL
  SELECT 'legacy', status, CAST(date_trunc('month', created_at) AS DATE), user_id FROM legacy_log
) t GROUP BY log, status, month"""

LATE_ARRIVALS_SQL = """
SELECT log, event_id, created_at,
  CAST(floor(date_diff('microsecond', created_at, ahead) / 1000000) AS BIGINT) AS lag_seconds
FROM (
  SELECT log, event_id, created_at,
    max(created_at) OVER (PARTITION BY k ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM (
    SELECT 'mobile' AS log, user_id AS k, event_id, created_at FROM mobile_log
    UNION ALL SELECT 'payload', subscription_id, event_id, created_at FROM payload_log
    UNION ALL SELECT 'legacy', user_id, event_id, created_at FROM legacy_log
  ) s
) t WHERE ahead > created_at"""

PERIOD_DURATION_SUMMARY_SQL = with_parts(*PERIOD_PARTS, final="""
SELECT sub_method, plan_id, count(*) AS periods, count(DISTINCT user_id) AS users, avg(sub_duration) AS mean_days,
  max(sub_duration) AS max_days, count(cancel_date) AS cancelled
FROM subscription_periods GROUP BY sub_method, plan_id""")

CANCEL_LEAD_DAYS_SQL = with_parts(*_WEB_PARTS, final=f"""
SELECT user_id, plan_id, start_date, cancel_date, end_date,
  CAST({local_day('end_date')} - {local_day('cancel_date')} AS BIGINT) AS lead_days
FROM web_periods WHERE cancel_date IS NOT NULL AND end_date IS NOT NULL""")

RESUBSCRIPTION_GAPS_SQL = with_parts(*PERIOD_PARTS, final=f"""
SELECT a.user_id, a.rank, b.sub_method AS next_sub_method,
  CAST({local_day('b.start_date')} - {local_day('a.end_date')} AS BIGINT) AS gap_days
FROM subscription_periods a JOIN subscription_periods b
  ON a.user_id IS NOT DISTINCT FROM b.user_id AND b.rank = a.rank + 1""")

REACTIVATION_RATES_SQL = with_parts(*PERIOD_PARTS, final=f"""
SELECT sub_method, count(*) AS periods,
  count(*) FILTER (WHERE gap <= 30) AS returned_30, count(*) FILTER (WHERE gap <= 90) AS returned_90,
  count(*) FILTER (WHERE gap <= 180) AS returned_180,
  (count(*) FILTER (WHERE gap <= 30)) / count(*) AS rate_30, (count(*) FILTER (WHERE gap <= 90)) / count(*) AS rate_90,
  (count(*) FILTER (WHERE gap <= 180)) / count(*) AS rate_180
FROM (
  SELECT a.sub_method, {local_day('b.start_date')} - {local_day('a.end_date')} AS gap
  FROM subscription_periods a LEFT JOIN subscription_periods b
    ON a.user_id IS NOT DISTINCT FROM b.user_id AND b.rank = a.rank + 1
  WHERE a.end_date IS NOT NULL
) t GROUP BY sub_method""")

PLAN_TRANSITIONS_SQL = with_parts(*PERIOD_PARTS, final=f"""
SELECT a.sub_method AS from_method, a.plan_id AS from_plan, b.sub_method AS to_method, b.plan_id AS to_plan,
  count(*) AS transitions, count(DISTINCT a.user_id) AS users,
  avg({local_day('b.start_date')} - {local_day('a.end_date')}) AS avg_gap_days,
  count(*) FILTER (WHERE {local_day('b.start_date')} - {local_day('a.end_date')} < 0) AS overlaps
FROM subscription_periods a JOIN subscription_periods b
  ON a.user_id IS NOT DISTINCT FROM b.user_id AND b.rank = a.rank + 1
GROUP BY ALL""")
