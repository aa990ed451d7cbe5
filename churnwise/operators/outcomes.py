"""How subscriptions and trials end, read from the order of billing events, and a check of the rebuilt period ends.

Events are put in order with chunks of a day, so a user who floods a log is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.functions.columns import days_between, local_date
from churnwise.operators.cohort import running_on
from churnwise.operators.periods import PERIOD_PARTS, payload_cancel_events
from churnwise.operators.sequence import day_chunk, ordered_neighbours
from churnwise.operators.sqltext import local_day, with_parts

# A legacy subscription is a user and a start; the other logs have no start here.
_KEY, _ORDER = ["log", "id", "start"], ["created_at", "event_id"]


def _events(log: str, table: DataFrame, key: str, more: dict[str, Column] | None = None) -> DataFrame:
    """The events of one log in the columns that all logs share."""
    own = {"activity": F.lit(None).cast("string"), "start": F.lit(None).cast("timestamp_ntz"), **(more or {})}
    named = [value.alias(name) for name, value in own.items()]
    return table.select(F.lit(log).alias("log"), F.col(key).alias("id"), "plan_id", "status", *_ORDER, *named)


def _local_month(cfg: RetentionConfig) -> Column:
    return F.trunc(local_date("created_at", cfg.offset_hours), "month")


def churn_causes(mobile_log: DataFrame, payload_log: DataFrame, legacy_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Losses per log, local month and cause (``cancelled``, ``payment_failed`` or ``expired``), with their share of the month.

    A subscription is lost by an ``ended`` event, ``canceled`` in the legacy log, that does not follow another one.  The
    cause is what came right before: a cancellation by the user, a failed payment (legacy log only), or neither.
    """
    provider, activity = F.col("payment_provider"), F.col("activity")
    events = (
        _events("mobile", mobile_log.filter(provider != cfg.web_provider), "user_id")
        .unionByName(_events("web", payload_log.filter(activity != "update"), "subscription_id", {"activity": activity}))
        .unionByName(_events("legacy", legacy_log.filter(provider == cfg.web_provider), "user_id", {"start": F.col("start")}))
    )
    before = {"before": "status", "activity_before": "activity"}
    ordered = ordered_neighbours(events, key=_KEY, order=_ORDER, chunk=day_chunk("created_at"), lag=before)
    log, end = F.col("log"), F.when(F.col("log") == "legacy", "canceled").otherwise("ended")
    losses = ordered.filter((F.col("status") == end) & (F.col("before").isNull() | (F.col("before") != end)))
    cancels = payload_cancel_events(payload_log, cfg).filter("is_cancel = 1").select(F.lit("web").alias("log"), "event_id", "is_cancel")
    by_user = (F.col("before") == "canceling") & (log == "mobile")
    by_user = by_user | (activity == "cancel") | (F.col("activity_before") == "cancel") | (F.col("is_cancel") == 1)
    cause = (
        F.when((log == "legacy") & (F.col("before") == "past_due"), "payment_failed")
        .when((log == "legacy") | by_user, "cancelled")
        .otherwise("expired")
    )
    counts = losses.join(cancels, ["log", "event_id"], "left").groupBy("log", _local_month(cfg).alias("month"), cause.alias("cause")).agg(
        F.count("*").alias("losses")
    )
    # A few rows a month: the totals are a join of two small tables.
    totals = counts.groupBy("log", "month").agg(F.sum("losses").alias("all"))
    return counts.join(totals, ["log", "month"]).select("log", "month", "cause", "losses", (F.col("losses") / F.col("all")).alias("share"))


def trial_conversion(mobile_log: DataFrame, payload_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Trials per log, plan and local month of their start: converted, lost, undecided, and the share of decided ones converted.

    A trial is an unbroken run of ``trialling`` events; the event after it decides.  Web cancellations and updates decide
    nothing and are left out, as is every other status.
    """
    known = F.col("status").isin("trialling", "active", "ended")
    events = _events("mobile", mobile_log.filter((F.col("payment_provider") != cfg.web_provider) & known), "user_id").unionByName(
        _events("web", payload_log.filter(~F.col("activity").isin("cancel", "update") & known), "subscription_id")
    )
    step = {"key": _KEY, "order": _ORDER, "chunk": day_chunk("created_at")}
    ordered = ordered_neighbours(events, lag={"before": "status"}, **step)
    trial, after_trial = F.col("status") == "trialling", F.coalesce(F.col("before") == "trialling", F.lit(False))
    # What is left alternates: the first event of a trial, then the event that decides it.
    turns = ordered.filter(trial != after_trial).drop("before")
    trials = ordered_neighbours(turns, lead={"after": "status"}, **step).filter(trial)
    after = F.col("after")
    counts = trials.groupBy("log", "plan_id", _local_month(cfg).alias("month")).agg(
        F.count("*").alias("trials"),
        F.count_if(after == "active").alias("converted"),
        F.count_if(after == "ended").alias("lost"),
        F.count_if(after.isNull()).alias("undecided"),
    )
    return counts.withColumn("conversion_rate", F.try_divide(F.col("converted").cast("double"), F.col("converted") + F.col("lost")))


def paid_to_audit(subscriber_ends: DataFrame, periods: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Per user of either table: the latest end in the billing stores and in the period table, and how they compare.

    ``finding`` is ``no_store``, ``no_period``, ``unknown`` (no date to compare), ``equal``, ``short`` or ``long``, by local
    days.  Both tables are stacked and grouped once, so repeated rows and very busy users cost nothing extra.
    """
    date = F.lit(None).cast("timestamp_ntz")
    active = (F.to_date("end_date") > F.lit(cfg.as_of)).cast("int")
    running = running_on(periods, cfg.as_of, cfg.offset_hours).cast("int")
    stores = subscriber_ends.select("user_id", F.col("end_date").alias("store"), date.alias("period"), active.alias("active"), F.lit(None).cast("int").alias("running"), F.lit(1).alias("side"))
    ends = periods.select("user_id", date, "end_date", F.lit(None).cast("int"), running, F.lit(2))
    found = stores.unionAll(ends).filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("store").alias("store_end"),
        F.max("period").alias("period_end"),
        F.coalesce(F.max("active"), F.lit(0)).alias("store_active"),
        F.coalesce(F.max("running"), F.lit(0)).alias("running"),
        F.bit_or("side").alias("sides"),
    )
    diff = days_between(*(local_date(name, cfg.offset_hours) for name in ("store_end", "period_end")))
    finding = (
        F.when(F.col("sides") == 2, "no_store")
        .when(F.col("sides") == 1, "no_period")
        .when(diff.isNull(), "unknown")
        .when(diff == 0, "equal")
        .otherwise(F.when(diff < 0, "short").otherwise("long"))
    )
    return found.select("user_id", "store_end", "period_end", diff.alias("diff_days"), "store_active", "running", finding.alias("finding"))


# -- reference SQL ---------------------------------------------------------

_MONTH = f"CAST(date_trunc('month', {local_day('created_at')}) AS DATE)"

CHURN_CAUSES_SQL = with_parts(*PERIOD_PARTS, ("mobile", """
SELECT 'mobile' AS log, created_at, status, lag(status) OVER w AS before,
  CASE WHEN lag(status) OVER w = 'canceling' THEN 'cancelled' ELSE 'expired' END AS cause
FROM mobile_log WHERE payment_provider IS NOT NULL AND payment_provider <> 'stripe'
WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_id)"""), ("web", """
SELECT 'web' AS log, created_at, status, lag(status) OVER w AS before,
  CASE WHEN activity = 'cancel' OR lag(activity) OVER w = 'cancel'
    OR event_id IN (SELECT event_id FROM payload_cancel_events WHERE is_cancel = 1) THEN 'cancelled' ELSE 'expired' END AS cause
FROM payload_log WHERE activity <> 'update'
WINDOW w AS (PARTITION BY subscription_id ORDER BY created_at, event_id)"""), ("legacy", """
SELECT 'legacy' AS log, created_at, replace(status, 'canceled', 'ended') AS status,
  replace(lag(status) OVER w, 'canceled', 'ended') AS before,
  CASE WHEN lag(status) OVER w = 'past_due' THEN 'payment_failed' ELSE 'cancelled' END AS cause
FROM legacy_log WHERE payment_provider = 'stripe'
WINDOW w AS (PARTITION BY user_id, start ORDER BY created_at, event_id)"""), ("counts", f"""
SELECT log, {_MONTH} AS month, cause, count(*) AS losses
FROM (SELECT * FROM mobile UNION ALL SELECT * FROM web UNION ALL SELECT * FROM legacy) t
WHERE status = 'ended' AND before IS DISTINCT FROM 'ended' GROUP BY ALL"""), final="""
SELECT *, losses / sum(losses) OVER (PARTITION BY log, month) AS share FROM counts""")

TRIAL_CONVERSION_SQL = with_parts(("events", """
SELECT 'mobile' AS log, user_id AS id, plan_id, status, created_at, event_id FROM mobile_log
WHERE payment_provider IS NOT NULL AND payment_provider <> 'stripe' AND status IN ('trialling', 'active', 'ended')
UNION ALL
SELECT 'web', subscription_id, plan_id, status, created_at, event_id FROM payload_log
WHERE activity NOT IN ('cancel', 'update') AND status IN ('trialling', 'active', 'ended')"""), ("numbered", """
SELECT *, count(*) FILTER (WHERE status <> 'trialling') OVER (PARTITION BY log, id ORDER BY created_at, event_id) AS run
FROM events"""), ("trials", """
SELECT log, id, run, arg_min(plan_id, (created_at, event_id)) AS plan_id, min(created_at) AS created_at
FROM (SELECT * REPLACE (coalesce(plan_id, 'none') AS plan_id) FROM numbered WHERE status = 'trialling') t GROUP BY ALL"""), final=f"""
SELECT t.log, nullif(t.plan_id, 'none') AS plan_id, {_MONTH.replace('created_at', 't.created_at')} AS month, count(*) AS trials,
  count(*) FILTER (WHERE d.status = 'active') AS converted, count(*) FILTER (WHERE d.status = 'ended') AS lost,
  count(*) FILTER (WHERE d.status IS NULL) AS undecided,
  count(*) FILTER (WHERE d.status = 'active') / nullif(count(d.status), 0) AS conversion_rate
FROM trials t LEFT JOIN numbered d ON d.log = t.log AND d.id = t.id AND d.run = t.run + 1 AND d.status <> 'trialling'
GROUP BY ALL""")

PAID_TO_AUDIT_SQL = with_parts(*PERIOD_PARTS, ("stores", """
SELECT user_id, max(end_date) AS store_end, coalesce(bool_or(CAST(end_date AS DATE) > DATE '2016-06-15'), false) AS active
FROM subscriber_ends WHERE user_id IS NOT NULL GROUP BY user_id"""), ("rebuilt", f"""
SELECT user_id, max(end_date) AS period_end, coalesce(bool_or(
  {local_day('start_date')} < DATE '2016-06-15' AND {local_day('end_date')} >= DATE '2016-06-15'), false) AS running
FROM subscription_periods WHERE user_id IS NOT NULL GROUP BY user_id"""), ("compared", f"""
SELECT user_id, store_end, period_end, CAST({local_day('period_end')} - {local_day('store_end')} AS BIGINT) AS diff_days,
  active, running FROM stores FULL JOIN rebuilt USING (user_id)"""), final="""
SELECT user_id, store_end, period_end, diff_days, CAST(coalesce(active, false) AS INT) AS store_active,
  CAST(coalesce(running, false) AS INT) AS running,
  CASE WHEN active IS NULL THEN 'no_store' WHEN running IS NULL THEN 'no_period' WHEN diff_days IS NULL THEN 'unknown'
    WHEN diff_days = 0 THEN 'equal' WHEN diff_days < 0 THEN 'short' ELSE 'long' END AS finding
FROM compared""")
