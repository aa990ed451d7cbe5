"""The hot-key-safe ordered operators equal plain windows over the whole key."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.operators.sequence import ordered_neighbours, running_max_before

BASE = dt.datetime(2016, 1, 1)

# Few keys (one of them often hot), NULL keys, and times that tie within a key.
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "a", "b", "c", None]),
        st.integers(min_value=0, max_value=72),
        st.sampled_from(["active", "ended", "trialling", None]),
    ),
    min_size=1,
    max_size=60,
)

SCHEMA = "k string, t timestamp_ntz, eid bigint, status string"


def _frame(spark, rows):
    data = [(k, BASE + dt.timedelta(hours=3 * h), i, s) for i, (k, h, s) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_ordered_neighbours_equal_plain_window(spark, rows):
    df = _frame(spark, rows)
    got = ordered_neighbours(
        df, ["k"], ["t", "eid"], F.datediff(F.to_date("t"), F.lit("1970-01-01").cast("date")),
        lag={"prev_status": "status", "prev_eid": "eid"}, lead={"next_t": "t"}, position="pos",
    )
    w = Window.partitionBy("k").orderBy("t", "eid")
    want = df.select(
        "*", F.lag("status").over(w).alias("prev_status"), F.lag("eid").over(w).alias("prev_eid"),
        F.lead("t").over(w).alias("next_t"), F.row_number().over(w).cast("bigint").alias("pos"),
    )
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == sorted(map(tuple, want.collect()), key=lambda r: r[2])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunks=st.integers(min_value=1, max_value=7))
def test_running_max_before_equals_brute_force(spark, rows, chunks):
    rows = [(k or "z", h, s) for k, h, s in rows]
    df = _frame(spark, rows)
    got = {r.eid: r.ahead for r in running_max_before(df, "k", "eid", "t", "ahead", chunks=chunks).collect()}
    data = [(k, BASE + dt.timedelta(hours=3 * h), i) for i, (k, h, _) in enumerate(rows)]
    for k, t, i in data:
        earlier = [t2 for k2, t2, i2 in data if k2 == k and i2 < i]
        assert got[i] == (max(earlier) if earlier else None)
