"""Monthly subscriber reports: who stays after joining, and the balance of joiners and leavers.

A user *runs* on a day if one of the user's periods started before it and ends on
it or later (local dates).  Both reports look at the first day of each month.  A
period gives one row for each such day it runs on, and a user's rows for a day
become one before anything is shuffled, so overlapping periods and users with
very many periods need no treatment of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.functions.columns import local_date
from churnwise.operators.periods import PERIOD_PARTS
from churnwise.operators.sqltext import local_day, with_parts

LAST_DAY = dt.date(2016, 9, 1)
FIRST_MONTH, LAST_MONTH = dt.date(2014, 6, 1), dt.date(2016, 8, 1)


def _month(day: Column | dt.date) -> Column:
    return F.trunc(F.lit(day), "month")


def _next_month(day: Column | dt.date) -> Column:
    return F.add_months(_month(day), 1)


def _spans(periods: DataFrame, cfg: RetentionConfig) -> DataFrame:
    """user_id with the local start and end of each period that has a user."""
    days = [local_date(f"{side}_date", cfg.offset_hours).alias(side) for side in ("start", "end")]
    return periods.filter(F.col("user_id").isNotNull()).select("user_id", *days)


def _first_starts(spans: DataFrame) -> DataFrame:
    return spans.filter(F.col("start").isNotNull()).groupBy("user_id").agg(F.min("start").alias("first_start"))


def _running_on_firsts(spans: DataFrame, last: dt.date) -> DataFrame:
    """user_id and every first day of a month, up to ``last``, on which the user runs."""
    first_day, last_day = _next_month(F.col("start")), F.least(_month(F.col("end")), F.lit(last))
    days = F.when(first_day <= last_day, F.sequence(first_day, last_day, F.expr("interval 1 month")))
    return spans.filter(F.col("end").isNotNull()).select("user_id", F.explode(days).alias("day")).distinct()


def joining_month_retention(periods: DataFrame, last_day: dt.date = LAST_DAY, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Per joining month and months since: users who joined, those running that many months later, and their share.

    A user joins in the month of the earliest local start.  Every month up to ``last_day`` is reported, with zeros; users
    who left and came back count again.
    """
    spans = _spans(periods, cfg)
    joined = _first_starts(spans).withColumn("join_month", _month(F.col("first_start")))
    since = F.months_between("day", "join_month").cast("int")
    running = _running_on_firsts(spans, last_day).join(joined, "user_id").groupBy("join_month", since.alias("months_since")).agg(
        F.count("*").alias("retained")
    )
    months = F.floor(F.months_between(F.lit(last_day), "join_month")).cast("int")
    grid = joined.groupBy("join_month").agg(F.count("*").alias("joined")).filter(months >= 1)
    grid = grid.select("join_month", F.explode(F.sequence(F.lit(1), months)).alias("months_since"), "joined")
    retained = F.coalesce("retained", F.lit(0))
    return grid.join(running, ["join_month", "months_since"], "left").select(
        "join_month", "months_since", "joined", retained.alias("retained"), (retained / F.col("joined")).alias("share")
    )


def monthly_subscriber_movements(
    periods: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH, cfg: RetentionConfig = DEFAULT
) -> DataFrame:
    """Per month from ``first`` to ``last``: subscribers at its start, joined, returned, lost, at its end, and brief ones.

    The end of a month is the first day of the next.  ``joined`` had no period before the month, ``returned`` had one,
    ``brief`` run on some day in between but at neither end.  Opening plus joined and returned minus lost is closing.
    """
    spans = _spans(periods, cfg)
    firsts = _running_on_firsts(spans, (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1))
    # A period that runs on some day inside a month, but on no first day of one, starts and ends within the month.
    inside = spans.filter((F.col("start") < F.col("end")) & (_month(F.col("start")) == _month(F.col("end"))))
    flags = {"opens": 1, "closes": 2, "inside": 4}
    seen = (
        firsts.select("user_id", F.col("day").alias("month"), F.lit(flags["opens"]).alias("flag"))
        .unionAll(firsts.select("user_id", F.add_months("day", -1), F.lit(flags["closes"])))
        .unionAll(inside.select("user_id", _month(F.col("start")), F.lit(flags["inside"])))
        .filter(F.col("month").between(F.lit(first), F.lit(last)))
    )
    states = seen.groupBy("user_id", "month").agg(F.bit_or("flag").alias("flags")).join(_first_starts(spans), "user_id")
    opens, closes = (F.col("flags").bitwiseAND(flags[name]) > 0 for name in ("opens", "closes"))
    new = F.col("first_start") >= F.col("month")
    counts = states.groupBy("month").agg(
        F.count_if(opens).alias("opening"),
        F.count_if(closes & ~opens & new).alias("joined"),
        F.count_if(closes & ~opens & ~new).alias("returned"),
        F.count_if(opens & ~closes).alias("lost"),
        F.count_if(closes).alias("closing"),
        F.count_if(~opens & ~closes).alias("brief"),
    )
    names = ["opening", "joined", "returned", "lost", "closing", "brief"]
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    grid = periods.sparkSession.range(1).select(months.alias("month"))
    return grid.join(counts, "month", "left").select("month", *(F.coalesce(name, F.lit(0)).alias(name) for name in names))


# -- reference SQL ---------------------------------------------------------

_DAYS = ("days", f"""
SELECT user_id, {local_day('start_date')} AS s, {local_day('end_date')} AS e
FROM subscription_periods WHERE user_id IS NOT NULL""")
_STARTS = ("starts", "SELECT user_id, min(s) AS first_start FROM days WHERE s IS NOT NULL GROUP BY user_id")

JOINING_MONTH_RETENTION_SQL = with_parts(*PERIOD_PARTS, _DAYS, _STARTS, final="""
SELECT CAST(date_trunc('month', j.first_start) AS DATE) AS join_month, m.k AS months_since, count(*) AS joined,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM days p WHERE p.user_id = j.user_id AND p.s < m.d AND p.e >= m.d)) AS retained,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM days p WHERE p.user_id = j.user_id AND p.s < m.d AND p.e >= m.d)) / count(*) AS share
FROM starts j JOIN (
  SELECT CAST(a.range AS DATE) AS joined_in, CAST(b.range AS DATE) AS d,
    CAST(date_diff('month', a.range, b.range) AS INT) AS k
  FROM range(DATE '2000-01-01', DATE '2016-09-02', INTERVAL 1 MONTH) a
  JOIN range(DATE '2000-01-01', DATE '2016-09-02', INTERVAL 1 MONTH) b ON a.range < b.range
) m ON m.joined_in = date_trunc('month', j.first_start)
GROUP BY ALL""")

MONTHLY_SUBSCRIBER_MOVEMENTS_SQL = with_parts(*PERIOD_PARTS, _DAYS, _STARTS, (
    "months", """
SELECT CAST(range AS DATE) AS a, CAST(range + INTERVAL 1 MONTH AS DATE) AS b
FROM range(DATE '2014-06-01', DATE '2016-08-02', INTERVAL 1 MONTH)"""), ("states", """
SELECT m.a, j.user_id, j.first_start,
  coalesce(bool_or(p.s < m.a AND p.e >= m.a), false) AS opens, coalesce(bool_or(p.s < m.b AND p.e >= m.b), false) AS closes,
  coalesce(bool_or(p.s < p.e AND p.e > m.a AND p.s < m.b - 1), false) AS between_them
FROM months m CROSS JOIN starts j LEFT JOIN days p ON p.user_id = j.user_id GROUP BY ALL"""), final="""
SELECT a AS month, count(*) FILTER (WHERE opens) AS opening,
  count(*) FILTER (WHERE closes AND NOT opens AND first_start >= a) AS joined,
  count(*) FILTER (WHERE closes AND NOT opens AND first_start < a) AS returned,
  count(*) FILTER (WHERE opens AND NOT closes) AS lost, count(*) FILTER (WHERE closes) AS closing,
  count(*) FILTER (WHERE between_them AND NOT opens AND NOT closes) AS brief
FROM states GROUP BY a""")
