"""Results do not depend on the session time zone."""

import datetime as dt
import os

import pytest

from churnwise.operators import cohort as C
from churnwise.operators import diagnostics as D
from churnwise.operators import periods as P
from churnwise.sources.tables import Sources


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def _results(spark, root):
    s = Sources(spark, root)
    periods = P.periods_from_logs(s.mobile_log, s.payload_log, s.legacy_log, s.plans)
    return {
        "payload": _rows(P.web_payload_periods(s.payload_log)),
        "periods": _rows(periods),
        "late": _rows(D.late_arrivals(s.mobile_log, s.payload_log, s.legacy_log)),
        "daily": _rows(C.active_subscribers_daily(periods, dt.date(2016, 3, 1), dt.date(2016, 3, 31))),
    }


def test_same_results_in_a_zone_with_daylight_saving(spark, data_root):
    root = os.path.join(data_root, "odd")
    in_utc = _results(spark, root)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = _results(spark, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere


def test_parse_and_truncate_inside_a_daylight_saving_gap(spark, new_york):
    from pyspark.sql import functions as F

    from churnwise.functions.columns import epoch_micros, parse_time_text, whole_seconds

    # 02:30 does not exist on this day in New York; wall-clock values must not move.
    df = new_york.createDataFrame([("2016-03-13 02:30:00.123Z",), ("2016-02-30 10:00:00",), ("ull}",)], "t string")
    got = df.select(parse_time_text("t").alias("p")).collect()
    assert [r.p for r in got] == [dt.datetime(2016, 3, 13, 2, 30), None, None]
    ts = new_york.createDataFrame([(dt.datetime(2016, 3, 13, 2, 30, 0, 750000),)], "t timestamp_ntz")
    row = ts.select(whole_seconds("t").alias("w"), epoch_micros("t").alias("m"),
                    F.lit("2016-03-13 01:30:00").cast("timestamp_ntz").alias("b")).select(
        "w", "m", epoch_micros("b").alias("mb")).first()
    assert row.w == dt.datetime(2016, 3, 13, 2, 30) and row.m - row.mb == 3_600_750_000
