"""The incremental daily counters equal the batch job, late rows included."""

import datetime as dt
import tempfile

from churnwise.operators.engagement import daily_community_counts
from churnwise.sources.schemas import SCHEMAS
from churnwise.streaming.daily_activity import read_daily_community_counts, start_daily_community_counts


def test_stream_matches_batch_with_late_rows(spark):
    base = tempfile.mkdtemp(prefix="churnwise-stream-")
    source, partials, ckpt = f"{base}/in", f"{base}/partials", f"{base}/ckpt"
    t = dt.datetime(2016, 5, 3, 10)
    # Made-up activity rows: a repeated row, a NULL user and a row before the start date.
    first = [("1u", "review", t), ("1u", "review", t), (None, "follow", t), ("2u", "timed_comment", t),
             ("3u", "review", dt.datetime(2016, 4, 1))]
    late = [("1u", "review", t + dt.timedelta(hours=2)), ("2u", "follow", dt.datetime(2016, 5, 9))]
    schema = SCHEMAS["community_log"]
    spark.createDataFrame(first, schema).write.parquet(f"{source}/part1")

    start_daily_community_counts(spark, f"{source}/*", partials, ckpt).awaitTermination()
    spark.createDataFrame(late, schema).write.parquet(f"{source}/part2")
    start_daily_community_counts(spark, f"{source}/*", partials, ckpt).awaitTermination()

    # A retried batch writes a second attempt; only the latest attempt counts.
    retry = spark.read.parquet(f"{partials}/batch=0")
    retry.filter("attempt IS NOT NULL").drop("attempt").write.parquet(f"{partials}/batch=0/attempt=99999999T999999-retry")
    got = sorted(map(tuple, read_daily_community_counts(spark, partials).collect()), key=str)
    want = sorted(map(tuple, daily_community_counts(spark.createDataFrame(first + late, schema)).collect()), key=str)
    assert got == want
    assert ("1u", dt.date(2016, 5, 3), 3, 0, 0) in got
