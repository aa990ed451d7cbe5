"""Subscription periods from the three billing event logs.

* Mobile (app-store) periods pair boundary events of each user's status log.
* Web payload periods cut the user, start and end out of the event payload
  text and keep the latest end per subscription start.
* Legacy web periods end early when the last payment of a subscription
  failed.
* Web periods merge both web sources, one per user and start day.
* The period table stacks mobile and web periods and adds the cancel date,
  the rank of each period within its user and the plan's credit.

All steps are DataFrame expressions; ordered steps use
:func:`churnwise.operators.sequence.ordered_neighbours`, which stays balanced
when one user floods a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.functions.columns import (
    days_between,
    epoch_micros,
    local_date,
    parse_time_text,
    whole_seconds,
)
from churnwise.operators.common import bounded_broadcast, null_safe_join
from churnwise.operators.sequence import day_chunk, ordered_neighbours
from churnwise.operators.sqltext import local_day, with_parts

# --------------------------------------------------------------------------
# Mobile periods
# --------------------------------------------------------------------------


def _mobile_kept(mobile_log: DataFrame, cfg: RetentionConfig) -> DataFrame:
    # Web-billed and provider-less rows are not app-store events; they are
    # removed before any neighbour is looked at.
    provider = F.col("payment_provider")
    return mobile_log.filter(provider.isNotNull() & (provider != cfg.web_provider))


def mobile_boundaries(mobile_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Boundary events with their number and the next boundary's paid-to and event times.

    The table behind :func:`mobile_boundary_events` and
    :func:`mobile_openings`; a job writes it once and derives both.
    """
    kept = _mobile_kept(mobile_log, cfg).select(
        "event_id", "user_id", "plan_id", "status", "end_date", "created_at"
    )
    ctx = ordered_neighbours(
        kept,
        key=["user_id"],
        order=["created_at", "event_id"],
        chunk=day_chunk("created_at"),
        lag={"_prev_event": "event_id", "_prev_status": "status"},
        lead={"_next_event": "event_id"},
    )
    status = F.col("status")
    flagged = ctx.select(
        "event_id", "user_id", "plan_id", "status", "end_date", "created_at",
        F.col("_prev_event").isNull().cast("int").alias("is_first"),
        F.col("_next_event").isNull().cast("int").alias("is_last"),
        F.coalesce(
            (F.col("_prev_status") == "ended") & status.isin("active", "trialling"), F.lit(False)
        ).cast("int").alias("is_resub"),
    )
    boundaries = flagged.filter(
        F.coalesce(status == "ended", F.lit(False))
        | (F.col("is_first") == 1)
        | (F.col("is_last") == 1)
        | (F.col("is_resub") == 1)
    )
    return ordered_neighbours(
        boundaries,
        key=["user_id"],
        order=["created_at", "event_id"],
        chunk=day_chunk("created_at"),
        lead={"next_end_date": "end_date", "next_created_at": "created_at"},
        position="boundary_no",
    )


def mobile_boundary_events(mobile_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Boundary events of each user's app-store status log.

    A kept event is a boundary when it is an ``ended`` event, the first or
    last event of its user, or a resubscription (``active``/``trialling``
    right after ``ended``).  Boundaries are numbered per user in
    (created_at, event_id) order.
    """
    return boundary_events_from(mobile_boundaries(mobile_log, cfg))


def boundary_events_from(boundaries: DataFrame) -> DataFrame:
    """The reported columns of :func:`mobile_boundaries`."""
    return boundaries.select(
        "event_id", "user_id", "boundary_no", "is_first", "is_last", "is_resub", "status", "created_at"
    )


def mobile_openings(mobile_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Every opening boundary with its start and end (NULL when no end was found)."""
    return openings_from(mobile_boundaries(mobile_log, cfg))


def openings_from(b: DataFrame) -> DataFrame:
    """Odd-numbered boundaries of :func:`mobile_boundaries` as periods (end may be NULL)."""
    # The end is the later of the next boundary's paid-to time (or this
    # row's own, when there is none) and the next boundary's event time.
    end_a = F.coalesce(F.col("next_end_date"), F.col("end_date"))
    end_b = F.col("next_created_at")
    return b.filter(F.col("boundary_no") % 2 == 1).select(
        "user_id",
        "plan_id",
        whole_seconds("created_at").alias("start_date"),
        whole_seconds(F.greatest(end_a, end_b)).alias("end_date"),
    )


def mobile_periods(mobile_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """App-store periods: every odd-numbered boundary opens one.

    Pairing is by position, whatever the status of the opening event, so
    two ``ended`` events in a row shift the later pairs.  Periods without
    any end are dropped (see :func:`mobile_open_periods`).
    """
    return closed_periods(mobile_openings(mobile_log, cfg))


def mobile_open_periods(mobile_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Opening boundaries for which no end could be found."""
    return open_periods(mobile_openings(mobile_log, cfg))


def closed_periods(openings: DataFrame) -> DataFrame:
    """Openings with an end: the mobile periods."""
    return openings.filter(F.col("end_date").isNotNull())


def open_periods(openings: DataFrame) -> DataFrame:
    """Openings without any end."""
    return openings.filter(F.col("end_date").isNull()).select("user_id", "plan_id", "start_date")


# --------------------------------------------------------------------------
# Web payload periods
# --------------------------------------------------------------------------


def payload_time_text(payload, key: str):
    """The time text that follows the last ``key`` of a payload.

    Deletes the longest prefix that ends in ``key`` plus four characters
    (the quote, colon, blank and quote around the value), then everything
    from the first "character, three digits, Z" (the milliseconds and zone),
    and turns the ISO ``T`` into a blank.  A payload without the key is left
    as it is, so ``'{}'`` stays ``'{}'``.
    """
    # Looking for the last key is much cheaper than a pattern that starts anywhere; only a key near the end needs the pattern.
    after = F.substring_index(payload, key, -1)
    no_prefix = (
        F.when(~F.contains(payload, F.lit(key)), payload)
        .when(F.length(after) >= 4, F.substring(after, 5, 2**31 - 1))
        .otherwise(F.regexp_replace(payload, f"(?s)^.*{key}.{{4}}", ""))
    )
    no_suffix = F.regexp_replace(no_prefix, r"(?s).[0-9]{3}Z.*", "")
    return F.translate(no_suffix, "T", " ")


def _payload_cut(payload_log: DataFrame) -> DataFrame:
    p = F.col("payload")
    return payload_log.select(
        "event_id", "subscription_id", "plan_id", "activity", "status", "created_at", "payload",
        F.regexp_extract(p, "[0-9]{1,10}u", 0).alias("user_text"),
        payload_time_text(p, "created_at").alias("start_text"),
        payload_time_text(p, "end_date").alias("end_text"),
    )


def payload_fields(payload_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """User id, start text and end text of each web event with a usable payload."""
    return (
        _payload_cut(payload_log)
        .filter(F.col("payload").isNotNull() & (F.length("end_text") <= cfg.max_end_text))
        .drop("payload")
    )


def payload_rejects(payload_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Web events left out of period building, with the reason."""
    cut = _payload_cut(payload_log)
    reason = F.when(F.col("payload").isNull(), F.lit("null_payload")).when(
        F.length("end_text") > cfg.max_end_text, F.lit("long_end_text")
    )
    return cut.select("event_id", "subscription_id", "created_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def payload_cancel_events(payload_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Kept web events with gaps filled from the previous event and a cancel flag.

    A blank user or a ``'{}'`` start takes the previous event's raw value
    (one row back only).  A ``'{}'`` end becomes the open end.  An event is a
    cancellation when it is a ``cancel`` followed by an ``ended`` status, or
    an ``end`` right after a trial whose end text is greater.
    """
    fields = payload_fields(payload_log, cfg)
    ctx = ordered_neighbours(
        fields,
        key=["subscription_id"],
        order=["created_at", "event_id"],
        chunk=day_chunk("created_at"),
        lag={"_prev_user": "user_text", "_prev_start": "start_text", "_prev_end": "end_text",
             "_prev_status": "status"},
        lead={"_next_status": "status"},
    )
    end_value = F.when(F.col("end_text") == "{}", F.lit(cfg.open_end)).otherwise(F.col("end_text"))
    cancel = ((F.col("activity") == "cancel") & (F.col("_next_status") == "ended")) | (
        (F.col("activity") == "end")
        & (F.col("_prev_status") == "trialling")
        & (F.col("_prev_end") > end_value)
    )
    return ctx.select(
        "event_id",
        "subscription_id",
        "plan_id",
        F.when(F.col("user_text") == "", F.col("_prev_user")).otherwise(F.col("user_text")).alias("user_id"),
        F.when(F.col("start_text") == "{}", F.col("_prev_start")).otherwise(F.col("start_text")).alias("start_text"),
        end_value.alias("end_value"),
        F.coalesce(cancel, F.lit(False)).cast("int").alias("is_cancel"),
        "created_at",
    )


def web_payload_periods(payload_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """One period per (user, plan, subscription, start text).

    The end is the greatest end text (compared as text, then read as a
    time) and the cancel date the latest cancellation event.
    """
    return _payload_periods_with_id(payload_log, cfg).drop("source_key")


def _payload_periods_with_id(payload_log: DataFrame, cfg: RetentionConfig) -> DataFrame:
    events = payload_cancel_events(payload_log, cfg)
    grouped = events.groupBy("user_id", "plan_id", "subscription_id", "start_text").agg(
        F.max("end_value").alias("_end_text"),
        F.max(F.when(F.col("is_cancel") == 1, F.col("created_at"))).alias("_cancel"),
    )
    return grouped.select(
        "user_id",
        "plan_id",
        "subscription_id",
        parse_time_text("start_text").alias("start_date"),
        parse_time_text("_end_text").alias("end_date"),
        whole_seconds("_cancel").alias("cancel_date"),
        F.struct(F.col("subscription_id"), F.col("start_text")).alias("source_key"),
    )


# --------------------------------------------------------------------------
# Legacy web periods
# --------------------------------------------------------------------------


def _legacy_kept(legacy_log: DataFrame, cfg: RetentionConfig) -> DataFrame:
    return legacy_log.filter(
        (F.col("payment_provider") == cfg.web_provider) & (F.col("status") != "canceled")
    )


def _legacy_groups(legacy_log: DataFrame, cfg: RetentionConfig) -> DataFrame:
    """Per (user, plan, start): end candidates, latest cancel and final status.

    The final status belongs to (user, start) across plans: the latest event
    of the few per-plan rows of that subscription, found with a window over
    the already aggregated rows.
    """
    kept = _legacy_kept(legacy_log, cfg)
    per_plan = kept.groupBy("user_id", "plan_id", "start").agg(
        F.max("current_period_start").alias("_max_cps"),
        F.max("current_period_end").alias("_max_cpe"),
        F.max("canceled_at").alias("_cancel"),
        F.max(F.struct("created_at", "event_id", "status")).alias("_last"),
    )
    w = Window.partitionBy("user_id", "start")
    return per_plan.withColumn("final_status", F.max("_last").over(w)["status"])


def legacy_final_status_end(legacy_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Each kept legacy event with the end implied by its subscription's final status.

    When the latest kept event of (user, start) is ``past_due`` the paid
    period did not renew, so every event's end is its current period start.
    """
    kept = _legacy_kept(legacy_log, cfg)
    final = kept.groupBy("user_id", "start").agg(
        F.max(F.struct("created_at", "event_id", "status"))["status"].alias("final_status")
    )
    joined = null_safe_join(kept, final, ["user_id", "start"], "inner")
    end_value = F.when(F.col("final_status") == "past_due", F.col("current_period_start")).otherwise(
        F.col("current_period_end")
    )
    return joined.select(
        "event_id", "user_id", "plan_id", "start", "final_status", end_value.alias("end_value"), "canceled_at"
    )


def web_legacy_periods(legacy_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """One period per (user, plan, start), cut short on a failed last payment."""
    return _legacy_periods_with_id(legacy_log, cfg).drop("source_key")


def _legacy_periods_with_id(legacy_log: DataFrame, cfg: RetentionConfig) -> DataFrame:
    g = _legacy_groups(legacy_log, cfg)
    end = F.when(F.col("final_status") == "past_due", F.col("_max_cps")).otherwise(F.col("_max_cpe"))
    return g.select(
        "user_id",
        "plan_id",
        whole_seconds("start").alias("start_date"),
        whole_seconds(end).alias("end_date"),
        whole_seconds("_cancel").alias("cancel_date"),
        F.struct(F.lit(None).cast("string").alias("subscription_id"), F.col("start").cast("string").alias("start_text"))
        .alias("source_key"),
    )


# --------------------------------------------------------------------------
# Web periods
# --------------------------------------------------------------------------


def stacked_web_periods(legacy_periods: DataFrame, payload_periods: DataFrame) -> DataFrame:
    """Legacy periods stacked before payload periods, with their source.

    An optional ``source_key`` column (the group key each period was built
    from: subscription and start text, or the raw legacy start) is carried
    along when present; with user, plan and source it identifies a period.
    """
    cols = ["user_id", "plan_id", "start_date", "end_date", "cancel_date"]
    key_type = "struct<subscription_id:string,start_text:string>"

    def part(df: DataFrame, source: str) -> DataFrame:
        key = F.col("source_key") if "source_key" in df.columns else F.lit(None).cast(key_type)
        return df.select(*cols, F.lit(source).alias("source"), key.alias("source_key"))

    return part(legacy_periods, "legacy").unionByName(part(payload_periods, "payload"))


def web_period_candidates(legacy_log: DataFrame, payload_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """All legacy and payload periods with their source and source key, before deduplication.

    A job writes this once; legacy periods, payload periods, web periods and
    the removed duplicates are all read off it.
    """
    return stacked_web_periods(_legacy_periods_with_id(legacy_log, cfg), _payload_periods_with_id(payload_log, cfg))


def legacy_from_candidates(candidates: DataFrame) -> DataFrame:
    """The legacy periods of :func:`web_period_candidates`."""
    return candidates.filter(F.col("source") == "legacy").select(
        "user_id", "plan_id", "start_date", "end_date", "cancel_date"
    )


def payload_from_candidates(candidates: DataFrame) -> DataFrame:
    """The payload periods of :func:`web_period_candidates`, with their subscription."""
    return candidates.filter(F.col("source") == "payload").select(
        "user_id", "plan_id", F.col("source_key.subscription_id").alias("subscription_id"),
        "start_date", "end_date", "cancel_date",
    )


def _dedupe_order() -> list:
    # Earliest start, then latest end, then latest cancel (NULL last in
    # each), then legacy before payload, then the smaller plan.
    return [
        F.col("start_date").isNull(), F.coalesce(epoch_micros("start_date"), F.lit(0)),
        F.col("end_date").isNull(), F.coalesce(-epoch_micros("end_date"), F.lit(0)),
        F.col("cancel_date").isNull(), F.coalesce(-epoch_micros("cancel_date"), F.lit(0)),
        F.when(F.col("source") == "legacy", 0).otherwise(1),
        F.col("plan_id").isNull(), F.coalesce(F.col("plan_id"), F.lit("")),
    ]


def _dedupe(stacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stacked rows with their group day and rank key, and the winner of each group.

    The winner is a min-by aggregate, so a busy group is reduced map-side
    instead of being sorted in one task.
    """
    rows = stacked.withColumn("_day", F.to_date("start_date")).withColumn(
        "_key", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(_dedupe_order())])
    )
    cols = ["user_id", "plan_id", "start_date", "end_date", "cancel_date", "source", "_key", "source_key"]
    kept = rows.groupBy("user_id", "_day").agg(F.min_by(F.struct(*cols), F.col("_key")).alias("_kept"))
    return rows, kept


def web_periods(legacy_periods: DataFrame, payload_periods: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """One web period per user and UTC start day, with its duration in local days."""
    return web_periods_from_candidates(stacked_web_periods(legacy_periods, payload_periods), cfg)


def web_periods_from_candidates(candidates: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """:func:`web_periods` over already stacked candidates."""
    _, kept = _dedupe(candidates)
    k = F.col("_kept")
    return kept.select(
        k["user_id"].alias("user_id"),
        k["plan_id"].alias("plan_id"),
        k["start_date"].alias("start_date"),
        k["end_date"].alias("end_date"),
        k["cancel_date"].alias("cancel_date"),
    ).select(
        "user_id", "plan_id", "start_date", "end_date", "cancel_date",
        days_between(local_date("start_date", cfg.offset_hours), local_date("end_date", cfg.offset_hours)).alias(
            "sub_duration"
        ),
        F.lit("web").alias("sub_method"),
    )


def web_period_duplicates(legacy_log: DataFrame, payload_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Web periods removed by the one-per-start-day rule, beside the one kept.

    Each stacked period carries the group key it was built from (source,
    plan, and the raw start or the subscription and start text), so even
    two periods with equal values are told apart.
    """
    return duplicates_from_candidates(web_period_candidates(legacy_log, payload_log, cfg))


def duplicates_from_candidates(candidates: DataFrame) -> DataFrame:
    """:func:`web_period_duplicates` over already stacked candidates."""
    rows, kept = _dedupe(candidates)
    joined = null_safe_join(rows, kept, ["user_id", "_day"], "inner")
    removed = joined.filter(
        ~(
            F.col("source_key").eqNullSafe(F.col("_kept.source_key"))
            & F.col("plan_id").eqNullSafe(F.col("_kept.plan_id"))
            & (F.col("source") == F.col("_kept.source"))
        )
    )
    return removed.select(
        "user_id", "start_date", "end_date", "cancel_date", "source",
        F.col("_kept.start_date").alias("kept_start_date"),
        F.col("_kept.end_date").alias("kept_end_date"),
    )


# --------------------------------------------------------------------------
# The period table
# --------------------------------------------------------------------------


def rank_periods(periods: DataFrame) -> DataFrame:
    """Number each user's periods 1.. by end (NULL last), start, channel, plan."""
    keyed = periods.select(
        "*",
        F.col("end_date").isNull().alias("_r0"), F.coalesce(epoch_micros("end_date"), F.lit(0)).alias("_r1"),
        F.col("start_date").isNull().alias("_r2"), F.coalesce(epoch_micros("start_date"), F.lit(0)).alias("_r3"),
        F.coalesce(F.col("sub_method"), F.lit("")).alias("_r4"),
        F.col("plan_id").isNull().alias("_r5"), F.coalesce(F.col("plan_id"), F.lit("")).alias("_r6"),
    )
    # Chunk by end month: it follows the order, and NULL ends go last.
    chunk = F.coalesce(F.year("end_date") * 12 + F.month("end_date"), F.lit(10**6))
    ranked = ordered_neighbours(
        keyed,
        key=["user_id"],
        order=["_r0", "_r1", "_r2", "_r3", "_r4", "_r5", "_r6"],
        chunk=chunk,
        position="rank",
    )
    return ranked.drop("_r0", "_r1", "_r2", "_r3", "_r4", "_r5", "_r6")


def unranked_periods(mobile: DataFrame, web: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Mobile and web periods stacked, each with the web cancel date of its start."""
    mob = mobile.select(
        "user_id", "plan_id", "start_date", "end_date",
        days_between(local_date("start_date", cfg.offset_hours), local_date("end_date", cfg.offset_hours)).alias(
            "sub_duration"
        ),
        F.lit("mobile").alias("sub_method"),
    )
    stacked = mob.unionByName(web.select("user_id", "plan_id", "start_date", "end_date", "sub_duration", "sub_method"))
    cancels = web.select("user_id", "start_date", "cancel_date")
    return null_safe_join(stacked, cancels, ["user_id", "start_date"], "left")


def subscription_periods(
    mobile: DataFrame, web: DataFrame, plans: DataFrame, cfg: RetentionConfig = DEFAULT
) -> DataFrame:
    """The period table: channel, duration, cancel date, rank and plan credit."""
    ranked = rank_periods(unranked_periods(mobile, web, cfg))
    credit = bounded_broadcast(plans.select(F.col("id").alias("_plan"), "credit"), max_rows=100_000)
    joined = ranked.join(credit, ranked["plan_id"] == credit["_plan"], "left")
    return joined.select(
        "plan_id", "user_id", "start_date", "end_date", "sub_duration", "sub_method", "cancel_date",
        "rank", "credit",
    )


def period_rank(mobile: DataFrame, web: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """The rank of every period with the columns that define it."""
    return rank_periods(unranked_periods(mobile, web, cfg)).select(
        "user_id", "start_date", "end_date", "sub_method", "plan_id", "rank"
    )


def periods_from_logs(
    mobile_log: DataFrame, payload_log: DataFrame, legacy_log: DataFrame, plans: DataFrame,
    cfg: RetentionConfig = DEFAULT,
) -> DataFrame:
    """The whole first stage: three billing logs and the catalogue to the period table."""
    web = web_periods(web_legacy_periods(legacy_log, cfg), web_payload_periods(payload_log, cfg), cfg)
    return subscription_periods(mobile_periods(mobile_log, cfg), web, plans, cfg)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests
# --------------------------------------------------------------------------


_MOBILE_BOUNDARIES = ("mobile_boundaries", """
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS boundary_no
FROM (
  SELECT event_id, user_id, plan_id, status, end_date, created_at,
    CAST(lag(event_id) OVER w IS NULL AS INT) AS is_first,
    CAST(lead(event_id) OVER w IS NULL AS INT) AS is_last,
    CAST(coalesce(lag(status) OVER w = 'ended' AND status IN ('active', 'trialling'), false) AS INT) AS is_resub
  FROM mobile_log
  WHERE payment_provider IS NOT NULL AND payment_provider <> 'stripe'
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_id)
) t
WHERE coalesce(status = 'ended', false) OR is_first = 1 OR is_last = 1 OR is_resub = 1""")

_MOBILE_OPENINGS = ("mobile_openings", """
SELECT user_id, plan_id, date_trunc('second', created_at) AS start_date,
  date_trunc('second', CASE WHEN end_b IS NULL THEN end_a WHEN end_a IS NULL THEN end_b
                            WHEN end_a > end_b THEN end_a ELSE end_b END) AS end_date
FROM (
  SELECT *, coalesce(lead(end_date) OVER w, end_date) AS end_a, lead(created_at) OVER w AS end_b
  FROM mobile_boundaries
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_id)
) t
WHERE boundary_no % 2 = 1""")

MOBILE_BOUNDARY_EVENTS_SQL = with_parts(_MOBILE_BOUNDARIES, final="""
SELECT event_id, user_id, boundary_no, is_first, is_last, is_resub, status, created_at FROM mobile_boundaries""")

MOBILE_PERIODS_SQL = with_parts(_MOBILE_BOUNDARIES, _MOBILE_OPENINGS, final="""
SELECT user_id, plan_id, start_date, end_date FROM mobile_openings WHERE end_date IS NOT NULL""")

MOBILE_OPEN_PERIODS_SQL = with_parts(_MOBILE_BOUNDARIES, _MOBILE_OPENINGS, final="""
SELECT user_id, plan_id, start_date FROM mobile_openings WHERE end_date IS NULL""")

_PAYLOAD_CUT = ("payload_cut", """
SELECT event_id, subscription_id, plan_id, activity, status, created_at, payload,
  regexp_extract(payload, '[0-9]{1,10}u', 0) AS user_text,
  replace(regexp_replace(regexp_replace(payload, '(?s)^.*created_at.{4}', ''), '(?s).[0-9]{3}Z.*', ''), 'T', ' ')
    AS start_text,
  replace(regexp_replace(regexp_replace(payload, '(?s)^.*end_date.{4}', ''), '(?s).[0-9]{3}Z.*', ''), 'T', ' ')
    AS end_text
FROM payload_log""")

_PAYLOAD_FIELDS = ("payload_fields", """
SELECT event_id, subscription_id, plan_id, activity, status, created_at, user_text, start_text, end_text
FROM payload_cut WHERE payload IS NOT NULL AND length(end_text) <= 20""")

_PAYLOAD_CANCEL = ("payload_cancel_events", """
SELECT event_id, subscription_id, plan_id,
  CASE WHEN user_text = '' THEN lag(user_text) OVER w ELSE user_text END AS user_id,
  CASE WHEN start_text = '{}' THEN lag(start_text) OVER w ELSE start_text END AS start_text,
  CASE WHEN end_text = '{}' THEN '2016-11-12 09:07:18' ELSE end_text END AS end_value,
  CASE WHEN (activity = 'cancel' AND lead(status) OVER w = 'ended')
         OR (activity = 'end' AND lag(status) OVER w = 'trialling'
             AND lag(end_text) OVER w > (CASE WHEN end_text = '{}' THEN '2016-11-12 09:07:18' ELSE end_text END))
       THEN 1 ELSE 0 END AS is_cancel,
  created_at
FROM payload_fields
WINDOW w AS (PARTITION BY subscription_id ORDER BY created_at, event_id)""")

_PAYLOAD_PERIODS = ("web_payload_periods", """
SELECT user_id, plan_id, subscription_id,
  try_strptime(substr(start_text, 1, 19), '%Y-%m-%d %H:%M:%S') AS start_date,
  try_strptime(substr(max(end_value), 1, 19), '%Y-%m-%d %H:%M:%S') AS end_date,
  date_trunc('second', max(CASE WHEN is_cancel = 1 THEN created_at END)) AS cancel_date
FROM payload_cancel_events
GROUP BY user_id, plan_id, subscription_id, start_text""")

_LEGACY_FINAL = ("legacy_final_status_end", """
SELECT event_id, user_id, plan_id, start, final_status,
  CASE WHEN final_status = 'past_due' THEN current_period_start ELSE current_period_end END AS end_value,
  canceled_at
FROM (
  SELECT *, last_value(status) OVER (PARTITION BY user_id, start ORDER BY created_at, event_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_status
  FROM legacy_log WHERE payment_provider = 'stripe' AND status <> 'canceled'
) t""")

_LEGACY_PERIODS = ("web_legacy_periods", """
SELECT user_id, plan_id, date_trunc('second', start) AS start_date,
  date_trunc('second', max(end_value)) AS end_date, date_trunc('second', max(canceled_at)) AS cancel_date
FROM legacy_final_status_end GROUP BY user_id, plan_id, start""")

_WEB_STACKED = ("web_stacked", """
SELECT *, row_number() OVER (
    PARTITION BY user_id, CAST(start_date AS DATE)
    ORDER BY start_date ASC NULLS LAST, end_date DESC NULLS LAST, cancel_date DESC NULLS LAST, src,
             plan_id ASC NULLS LAST) AS pick
FROM (
  SELECT user_id, plan_id, start_date, end_date, cancel_date, 'legacy' AS source, 0 AS src FROM web_legacy_periods
  UNION ALL
  SELECT user_id, plan_id, start_date, end_date, cancel_date, 'payload' AS source, 1 AS src FROM web_payload_periods
) t""")

_WEB_PERIODS = ("web_periods", f"""
SELECT user_id, plan_id, start_date, end_date, cancel_date,
  CAST({local_day('end_date')} - {local_day('start_date')} AS BIGINT) AS sub_duration, 'web' AS sub_method
FROM web_stacked WHERE pick = 1""")

_WEB_PARTS = (_PAYLOAD_CUT, _PAYLOAD_FIELDS, _PAYLOAD_CANCEL, _PAYLOAD_PERIODS, _LEGACY_FINAL, _LEGACY_PERIODS,
              _WEB_STACKED, _WEB_PERIODS)

_UNRANKED = ("unranked_periods", f"""
SELECT s.*, w.cancel_date FROM (
  SELECT user_id, plan_id, start_date, end_date,
    CAST({local_day('end_date')} - {local_day('start_date')} AS BIGINT) AS sub_duration, 'mobile' AS sub_method
  FROM mobile_openings WHERE end_date IS NOT NULL
  UNION ALL
  SELECT user_id, plan_id, start_date, end_date, sub_duration, sub_method FROM web_periods
) s LEFT JOIN web_periods w
  ON s.user_id IS NOT DISTINCT FROM w.user_id AND s.start_date IS NOT DISTINCT FROM w.start_date""")

_RANKED = ("ranked_periods", """
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY end_date ASC NULLS LAST, start_date ASC NULLS LAST,
                             sub_method, plan_id ASC NULLS LAST) AS rank
FROM unranked_periods""")

_SUBSCRIPTION_PERIODS = ("subscription_periods", """
SELECT r.plan_id, r.user_id, r.start_date, r.end_date, r.sub_duration, r.sub_method, r.cancel_date,
  CAST(r.rank AS BIGINT) AS rank, p.credit
FROM ranked_periods r LEFT JOIN plans p ON r.plan_id = p.id""")

PERIOD_PARTS = (_MOBILE_BOUNDARIES, _MOBILE_OPENINGS, *_WEB_PARTS, _UNRANKED, _RANKED, _SUBSCRIPTION_PERIODS)

PAYLOAD_FIELDS_SQL = with_parts(_PAYLOAD_CUT, _PAYLOAD_FIELDS, final="SELECT * FROM payload_fields")
PAYLOAD_REJECTS_SQL = with_parts(_PAYLOAD_CUT, final="""
SELECT event_id, subscription_id, created_at,
  CASE WHEN payload IS NULL THEN 'null_payload' ELSE 'long_end_text' END AS reason
FROM payload_cut WHERE payload IS NULL OR length(end_text) > 20""")
PAYLOAD_CANCEL_EVENTS_SQL = with_parts(_PAYLOAD_CUT, _PAYLOAD_FIELDS, _PAYLOAD_CANCEL,
                                       final="SELECT * FROM payload_cancel_events")
WEB_PAYLOAD_PERIODS_SQL = with_parts(_PAYLOAD_CUT, _PAYLOAD_FIELDS, _PAYLOAD_CANCEL, _PAYLOAD_PERIODS,
                                     final="SELECT * FROM web_payload_periods")
LEGACY_FINAL_STATUS_END_SQL = with_parts(_LEGACY_FINAL, final="SELECT * FROM legacy_final_status_end")
WEB_LEGACY_PERIODS_SQL = with_parts(_LEGACY_FINAL, _LEGACY_PERIODS, final="SELECT * FROM web_legacy_periods")
WEB_PERIODS_SQL = with_parts(*_WEB_PARTS, final="SELECT * FROM web_periods")
WEB_PERIOD_DUPLICATES_SQL = with_parts(*_WEB_PARTS[:-1], final="""
SELECT d.user_id, d.start_date, d.end_date, d.cancel_date, d.source,
  k.start_date AS kept_start_date, k.end_date AS kept_end_date
FROM web_stacked d JOIN web_stacked k
  ON k.pick = 1 AND d.user_id IS NOT DISTINCT FROM k.user_id
 AND CAST(d.start_date AS DATE) IS NOT DISTINCT FROM CAST(k.start_date AS DATE)
WHERE d.pick > 1""")
SUBSCRIPTION_PERIODS_SQL = with_parts(*PERIOD_PARTS, final="SELECT * FROM subscription_periods")
PERIOD_RANK_SQL = with_parts(*PERIOD_PARTS[:-1], final="""
SELECT user_id, start_date, end_date, sub_method, plan_id, CAST(rank AS BIGINT) AS rank FROM ranked_periods""")
