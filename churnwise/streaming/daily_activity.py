"""Daily community counters kept up to date from an append-only event stream.

New activity files land in a folder; each micro-batch is reduced to partial
counts per (user, day) and written under its own batch folder.  Reading the
counters sums the partials.  Late rows (written days after their event)
simply add to their day's partial sums, so nothing is dropped, which a
watermark-based windowed aggregation would have to do.  A batch retried
after a failure writes a new attempt folder, and the reader keeps only the
latest attempt of each batch, so nothing is counted twice and nothing is
deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.config import DEFAULT
from churnwise.operators.engagement import daily_community_counts
from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.sinks import new_run_id

COUNT_COLUMNS = ["num_reviews", "num_timed_comments", "num_follows"]


def start_daily_community_counts(
    spark: SparkSession,
    source_dir: str,
    partials_dir: str,
    checkpoint_dir: str,
    since: dt.date = DEFAULT.since,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental job over Parquet files of community activity in ``source_dir``.

    With ``available_now`` the query processes what is there and stops (a
    scheduled run); otherwise it keeps polling for new files.
    """
    events = spark.readStream.schema(SCHEMAS["community_log"]).parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = daily_community_counts(batch, since)
        partial.write.mode("errorifexists").parquet(f"{partials_dir}/batch={batch_id}/attempt={new_run_id()}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_community_counts(spark: SparkSession, partials_dir: str) -> DataFrame:
    """The current daily counters: the latest attempt of every batch, summed per (user, day)."""
    partials = spark.read.parquet(partials_dir)
    attempts = partials.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    # One row per batch: small, bounded by the number of micro-batches run.
    latest = partials.join(F.broadcast(attempts), ["batch", "attempt"], "left_semi")
    return latest.groupBy("user_id", "day").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
