"""Declared schemas of the twelve source tables.

Times are wall-clock UTC timestamps without a zone (``timestamp_ntz``).  User
ids are text (digits then ``u``) everywhere except in ``contributions``,
where the bare user number is stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
BOOL = T.BooleanType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # App-store subscription status events.
    "mobile_log": _schema(
        ("event_id", LONG), ("user_id", STR), ("plan_id", STR), ("status", STR),
        ("payment_provider", STR), ("start_date", TS), ("end_date", TS), ("created_at", TS),
    ),
    # Web subscription events with a JSON-like text payload.
    "payload_log": _schema(
        ("event_id", LONG), ("subscription_id", STR), ("plan_id", STR), ("activity", STR),
        ("status", STR), ("payload", STR), ("created_at", TS),
    ),
    # Older web billing events.
    "legacy_log": _schema(
        ("event_id", LONG), ("user_id", STR), ("plan_id", STR), ("status", STR),
        ("payment_provider", STR), ("start", TS), ("current_period_start", TS),
        ("current_period_end", TS), ("canceled_at", TS), ("created_at", TS),
    ),
    # Plan catalogue.
    "plans": _schema(("id", STR), ("credit", T.IntegerType()), ("title", STR)),
    # Paid-to dates per user and store.
    "subscriber_ends": _schema(("user_id", STR), ("store", STR), ("end_date", TS)),
    # One row per registered user.
    "user_profiles": _schema(
        ("id", STR), ("email", STR), ("username", STR), ("name", STR), ("gender", STR),
        ("created_at", TS), ("qc", BOOL), ("staff", BOOL), ("editor", BOOL),
        ("email_post", BOOL), ("email_video", BOOL), ("email_message", BOOL),
        ("email_comment", BOOL), ("email_newsletter", BOOL), ("last_country", STR),
        ("birth_date_d", DATE), ("registration_method", STR), ("content_language", STR),
        ("subtitle_language", STR),
    ),
    # Daily viewing rollup per (day, session, login, device, app, quality, show, video).
    "video_sessions": _schema(
        ("date_d", DATE), ("as_id", STR), ("user_id", STR), ("uuid", STR), ("app_id", STR),
        ("stream_quality", STR), ("container_id", STR), ("video_id", STR),
        ("video_load_cnt", LONG), ("video_play_cnt", LONG), ("video_blocked_cnt", LONG),
        ("minute_view_cnt", LONG), ("ad_started_cnt", LONG), ("pre_roll_ad_cnt", LONG),
        ("mid_roll_ad_cnt", LONG), ("exit_roll_ad_cnt", LONG), ("ad_click_cnt", LONG),
    ),
    # Sightings of a device signed in as a user.
    "device_refs": _schema(("user_id", STR), ("uuid", STR), ("date_d", DATE)),
    # Subtitle-editor work; user_id is the bare user number.
    "contributions": _schema(("user_id", LONG), ("kind", STR), ("created_at", TS)),
    # Reviews, timed comments and follows.
    "community_log": _schema(("user_id", STR), ("kind", STR), ("created_at", TS)),
    # One row per (message, recipient).
    "message_threads": _schema(
        ("sender_id", STR), ("recipient_id", STR), ("content", STR), ("created_at", TS),
    ),
    # Comments imported from an outside forum.
    "external_comments": _schema(("author_email", STR), ("created_at", DATE)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)
