"""Plans stay in the JVM, scans are pruned and filtered, and schemas are enforced."""

import datetime as dt
import os
import re
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from churnwise.operators import model as M
from churnwise.operators.features import PREDICTORS
from churnwise.operators.periods import payload_time_text
from churnwise.plans import queries as Q
from churnwise.plans.workspace import Workspace
from churnwise.sources.tables import SchemaMismatch, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["mobile_periods", "web_payload_periods", "daily_engagement",
                                  "labelled_cohort", "active_subscribers_daily"])
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_pushes_filters_and_prunes_columns(spark, data_root):
    df = Q.daily_messages(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(created_at)" in plan
    assert "ReadSchema: struct<sender_id:string,content:string,created_at:timestamp_ntz>" in plan


def test_missing_or_retyped_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="churnwise-schema-")
    # Made-up table for the test: plans with credit stored as text and no title.
    spark.createDataFrame([("1p", "3")], "id string, credit string").write.parquet(f"{folder}/plans.parquet")
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, folder, "plans")
    assert "credit" in str(err.value) and "title" in str(err.value)


def test_source_row_counts(spark, data_root):
    counts = {r.table_name: (r.rows, r.null_first) for r in Q.source_row_counts(spark, os.path.join(data_root, "odd")).collect()}
    assert len(counts) == 12 and counts["plans"][0] == 30


@pytest.mark.parametrize("name", ["mobile_boundary_events", "payload_cancel_events", "subscription_periods",
                                  "late_arrivals", "daily_viewing", "session_rollup", "daily_engagement",
                                  "feature_changes", "web_period_duplicates"])
def test_no_single_partition_step(spark, data_root, name):
    # Ordered steps over users or events must stay partitioned by key.
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan


def test_folds_are_dealt_from_the_model_columns_only(spark, data_root, monkeypatch):
    seen, deal = [], M.contiguous_folds
    monkeypatch.setattr(M, "contiguous_folds", lambda df, k: seen.append(df.columns) or deal(df, k))
    table = Workspace(spark, os.path.join(data_root, "sf0.001")).model_table
    assert seen == [["user_id", "start_date", "churn", *PREDICTORS, "complete", "rank"]]
    assert table.columns == [*seen[0], "fold"]


def test_inputs_of_the_features_are_written_at_the_same_time(spark, data_root):
    meeting = threading.Barrier(2, timeout=60)

    class Meeting(Workspace):
        def _stage(self, name, build, partition_by=None):
            if name in ("web_period_candidates", "daily_viewing") and name not in self._tables:
                meeting.wait()  # breaks if the other table is only begun later
            return super()._stage(name, build, partition_by)

    assert Meeting(spark, os.path.join(data_root, "sf0.001")).features.count() > 0


def test_payload_times_follow_the_last_key(spark):
    # Payloads made up for the test, most of them damaged.
    end = '"end_date": "2014-08-05T11:52:23.898Z"'
    texts = ["{}", "", None, "{" + end + "}", end + ", " + end.replace("08", "09") + "}", end + " end_date", end + " end_date: 1",
             end + "\n end_date\n: é", "end_date", "end_date1234", "xend_dateéééé5.123Z", "2014-08-05T11:52:23.898Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "p string").select("p", payload_time_text(F.col("p"), "end_date").alias("t"))
    for p, t in rows.collect():
        cut = p if p is None else re.sub(r"(?s).[0-9]{3}Z.*", "", re.sub(r"(?s)^.*end_date.{4}", "", p))
        assert t == (cut and cut.replace("T", " ")), p


def test_partitioned_jdbc_read_needs_bounds(spark):
    from churnwise.sources.jdbc import scan_jdbc

    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none", "t", partition_column="id", num_partitions=4)


def test_stage_versions_are_kept_and_latest_is_read(spark):
    from churnwise.sources.sinks import persist_stage, read_latest

    folder = tempfile.mkdtemp(prefix="churnwise-stage-")
    persist_stage(spark.range(3), f"{folder}/t", "20160101T000000-a")
    persist_stage(spark.range(5), f"{folder}/t", "20160102T000000-b")
    assert read_latest(spark, f"{folder}/t").count() == 5
    assert spark.read.parquet(f"{folder}/t").count() == 8
