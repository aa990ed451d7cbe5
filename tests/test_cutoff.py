"""Other cut-off days, finished versions of stage tables, and viewing credited to device owners."""

import dataclasses
import datetime as dt

from churnwise.__main__ import argument_parser, config_from
from churnwise.config import DEFAULT
from churnwise.sources.sinks import persist_stage, read_latest

D = dt.date


def test_days_follow_the_cutoff():
    assert (DEFAULT.horizon, DEFAULT.since) == (D(2016, 7, 15), D(2016, 5, 1))
    assert DEFAULT.long_window == (D(2016, 5, 15), D(2016, 6, 15)) and DEFAULT.short_window == (D(2016, 6, 8), D(2016, 6, 15))
    moved = dataclasses.replace(DEFAULT, as_of=D(2016, 3, 31))
    assert (moved.horizon, moved.since) == (D(2016, 4, 30), D(2016, 2, 1))
    assert moved.long_window == (D(2016, 2, 29), D(2016, 3, 31)) and moved.short_window == (D(2016, 3, 24), D(2016, 3, 31))


def test_command_line_sets_each_day():
    read = lambda *more: config_from(argument_parser().parse_args(["--tables", "a", "--out", "b", *more]))
    assert read() == DEFAULT
    cfg = read("--as-of", "2016-07-01", "--since", "2016-06-02", "--short-window", "2016-06-20", "2016-06-30")
    assert (cfg.horizon, cfg.since) == (D(2016, 8, 1), D(2016, 6, 2))
    assert cfg.long_window == (D(2016, 6, 1), D(2016, 7, 1)) and cfg.short_window == (D(2016, 6, 20), D(2016, 6, 30))


def test_latest_version_may_be_empty_and_is_always_finished(spark, tmp_path):
    path = str(tmp_path / "table")
    persist_stage(spark.range(3), path, "20160101T000000-a")
    persist_stage(spark.range(0), path, "20160102T000000-b")
    assert read_latest(spark, path).count() == 0
    spark.range(9).write.parquet(f"{path}/run=20160103T000000-c")  # a run that never reported its end
    assert read_latest(spark, path).count() == 0
    persist_stage(spark.range(5), path, "20160104T000000-d")
    assert read_latest(spark, path).count() == 5


def test_days_are_folders_of_few_files(spark, tmp_path):
    path = str(tmp_path / "daily")
    rows = spark.range(0, 900, 1, 9).selectExpr("date_add(date'2016-06-01', int(id % 3)) AS day", "id")
    persist_stage(rows.filter("id < 0"), path, "20160101T000000-a", "day")
    assert read_latest(spark, path).collect() == [] and read_latest(spark, path).columns == ["day", "id"]
    persist_stage(rows, path, "20160102T000000-b", "day")
    table = read_latest(spark, path)
    assert sorted(table.collect()) == sorted(rows.collect()) and len(table.inputFiles()) == 3
    one_day = table.filter("day = date'2016-06-02'")
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString() and one_day.count() == 300
