"""Writing stage tables as versions and reading the latest one."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_COLUMN = "run"


def new_run_id() -> str:
    """A run id that sorts by start time: UTC timestamp plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def persist_stage(df: DataFrame, path: str, run_id: str, partition_by: str | None = None) -> DataFrame:
    """Write a stage table as version ``run_id`` below ``path`` and reopen that version.

    The written table is the hand-over to the next stage: it cuts the
    lineage, so a lost executor recomputes from these files rather than from
    the raw logs.  Each run writes a new ``run=<id>`` folder and never
    deletes anything; :func:`read_latest` gives the newest version, so a
    rerun replaces the table as readers see it.

    ``partition_by`` names a column, such as a day, whose values get a folder
    each, so that readers of some values open only their files.  Rows are
    dealt out by it first: a value has as many files as its size needs.
    """
    target = _version(path, run_id)
    if partition_by:
        df.hint("rebalance", F.col(partition_by)).write.mode("errorifexists").partitionBy(partition_by).parquet(target)
    else:
        df.write.mode("errorifexists").parquet(target)
    table = _read(df.sparkSession, target, df.schema)
    row = (run_id, table.count(), df.schema.json())
    finished = table.sparkSession.createDataFrame([row], f"{VERSION_COLUMN} string, rows bigint, schema string")
    finished.coalesce(1).write.mode("append").parquet(_versions(path))
    return table


def _version(path: str, run_id: str) -> str:
    return f"{path.rstrip('/')}/{VERSION_COLUMN}={run_id}"


def _versions(path: str) -> str:
    """The list of finished versions of a stage table, one row each."""
    return f"{path.rstrip('/')}-versions"


def _read(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """One version with its columns in their order; an empty partitioned table has no file to take them from."""
    return spark.read.schema(schema).parquet(target).select(*(F.col(f"`{name}`") for name in schema.names))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of a stage table, an empty one included; a write that broke off is not seen."""
    latest = spark.read.parquet(_versions(path)).agg(F.max(F.struct(VERSION_COLUMN, "schema")).alias("latest")).first().latest
    return _read(spark, _version(path, latest[VERSION_COLUMN]), StructType.fromJson(json.loads(latest.schema)))


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether a finished version of a stage table exists."""
    try:
        spark.read.parquet(_versions(path))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
