"""Rebuilding the subscription period table after new billing events, in place, with a list of what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.plans.workspace import Workspace
from churnwise.sources.sinks import has_version, new_run_id, persist_stage, read_latest
from churnwise.sources.tables import Sources

BILLING_LOGS = ["mobile_log", "payload_log", "legacy_log"]
# What tells one version of a period from another; rank and credit follow from the rest.
PERIOD_COLUMNS = ["user_id", "plan_id", "start_date", "end_date", "sub_method", "cancel_date"]


def write_periods(
    spark: SparkSession, root: str | None, place: str, before: dt.datetime | None = None, cfg: RetentionConfig = DEFAULT
) -> DataFrame:
    """Build the period table from the billing logs as they are now, and replace the one at ``place`` with it.

    ``before`` leaves out later events.  ``read_latest(spark, place)`` gives the new table as soon as it is complete, and
    the old one until then.
    """
    sources = Sources(spark, root)
    if before:
        logs = {name: sources[name].filter(F.col("created_at") < F.lit(before)) for name in BILLING_LOGS}
        sources = Sources(spark, root, logs)
    job = Workspace(spark, root, cfg=cfg, sources=sources)
    return persist_stage(job.assemble_periods(), place, new_run_id())


def period_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Periods whose number of rows differs between two period tables, with that number in each (NULL equals NULL).

    A period whose end moved gives two rows: its old version and its new one.
    """
    sides = [table.select(*PERIOD_COLUMNS, F.lit(k).alias("side")) for k, table in enumerate((old, new))]
    counts = [F.count_if(F.col("side") == k).alias(name) for k, name in enumerate(("old_rows", "new_rows"))]
    return sides[0].unionAll(sides[1]).groupBy(*PERIOD_COLUMNS).agg(*counts).filter("old_rows != new_rows")


def refresh_periods(
    spark: SparkSession, root: str | None, place: str, before: dt.datetime | None = None, cfg: RetentionConfig = DEFAULT
) -> DataFrame:
    """Replace the period table at ``place`` and return what changed; all periods are new where there was no table."""
    old = read_latest(spark, place) if has_version(spark, place) else None
    new = write_periods(spark, root, place, before, cfg)
    return period_changes(new.limit(0) if old is None else old, new)
