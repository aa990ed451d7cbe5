"""The latest billing status of every mobile user and web subscription, kept up to date from event streams.

Both billing logs are read as streams into one aggregate per id.  Its state, the
latest event and the number of events, lives in the checkpoint, so a restarted
job goes on where it stopped.  There is no watermark: an event may be years late
and still counts.  Each micro-batch appends the ids that changed; an id's event
count only grows, so its row with the most events is the current one, also where
a batch was written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.sources.schemas import SCHEMAS

STATUS_COLUMNS = ["log", "id", "status", "plan_id", "event_id", "event_at", "events"]


def billing_status(mobile_log: DataFrame, payload_log: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """One row per app-store user and web subscription with its latest event and number of events.

    Works on streams and on tables alike.  The latest event has the greatest created_at, then the greatest event_id; its
    NULL plan stays NULL.  Mobile events of the web provider or of none are left out.
    """
    event = ["created_at", "event_id", "status", "plan_id"]
    mobile = mobile_log.filter(F.col("payment_provider") != cfg.web_provider)
    events = mobile.select(F.lit("mobile").alias("log"), F.col("user_id").alias("id"), *event).unionByName(
        payload_log.select(F.lit("web").alias("log"), F.col("subscription_id").alias("id"), *event)
    )
    latest = F.max(F.struct(*event)).alias("latest")
    return events.groupBy("log", "id").agg(latest, F.count("*").alias("events")).select(
        "log", "id", "latest.status", "latest.plan_id", "latest.event_id", F.col("latest.created_at").alias("event_at"), "events"
    )


def start_billing_status(
    spark: SparkSession,
    mobile_dir: str,
    payload_dir: str,
    changes_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    cfg: RetentionConfig = DEFAULT,
) -> StreamingQuery:
    """Start the job over Parquet files of both billing logs; changed ids are appended to ``changes_dir``.

    With ``available_now`` it processes what is there and stops (a scheduled run); otherwise it keeps polling for new
    files.  ``files_per_batch`` limits how many files of each log a micro-batch takes.
    """

    def stream(name: str, folder: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(changes_dir)

    status = billing_status(stream("mobile_log", mobile_dir), stream("payload_log", payload_dir), cfg)
    writer = status.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_billing_status(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The current status of every id: its change with the most events."""
    row = F.struct("events", *STATUS_COLUMNS[2:-1])
    changes = spark.read.parquet(changes_dir).groupBy("log", "id").agg(F.max(row).alias("row"))
    return changes.select("log", "id", *(f"row.{name}" for name in STATUS_COLUMNS[2:]))


# -- reference SQL ---------------------------------------------------------

CURRENT_BILLING_STATUS_SQL = """
SELECT log, id, status, plan_id, event_id, created_at AS event_at, count(*) OVER (PARTITION BY log, id) AS events
FROM (
  SELECT 'mobile' AS log, user_id AS id, status, plan_id, event_id, created_at FROM mobile_log
  WHERE payment_provider IS NOT NULL AND payment_provider <> 'stripe'
  UNION ALL
  SELECT 'web', subscription_id, status, plan_id, event_id, created_at FROM payload_log
) t
QUALIFY row_number() OVER (PARTITION BY log, id ORDER BY created_at DESC, event_id DESC) = 1"""
