"""Joining-month retention, monthly movements, show churn rates and households on hand-built rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from churnwise.config import RetentionConfig
from churnwise.operators import leavers as L
from churnwise.operators import retention as R
from churnwise.operators.households import shared_device_households

PERIODS = "user_id string, start_date timestamp_ntz, end_date timestamp_ntz"


def t(text):
    return dt.datetime.fromisoformat(text) if text else None


def d(text):
    return dt.date.fromisoformat(text)


def periods(spark):
    rows = [
        ("stays", "2015-01-10", "2015-05-20"), ("stays", "2015-02-01", "2015-02-20"),
        ("back", "2015-01-20", "2015-02-05"), ("back", "2015-04-10", "2015-05-02"),
        # Local days are eight hours ahead: these start on 1 February and end on 1 March.
        ("edge", "2015-01-31 16:00", "2015-02-28 16:00"),
        ("brief", "2015-03-02", "2015-03-20"), ("one day", "2015-03-05 01:00", "2015-03-05 02:00"),
        ("open", "2015-02-03", None), ("", "2015-03-10", "2015-04-10"), (None, "2015-01-02", "2015-04-02"),
        ("no start", None, "2015-04-02"),
    ]
    return spark.createDataFrame([(u, t(s), t(e)) for u, s, e in rows], PERIODS)


def test_joining_month_retention(spark):
    got = {(str(r.join_month)[:7], r.months_since): (r.joined, r.retained) for r in R.joining_month_retention(periods(spark), d("2015-05-01")).collect()}
    assert got == {
        ("2015-01", 1): (2, 2), ("2015-01", 2): (2, 1), ("2015-01", 3): (2, 1), ("2015-01", 4): (2, 2),
        ("2015-02", 1): (2, 1), ("2015-02", 2): (2, 0), ("2015-02", 3): (2, 0),
        ("2015-03", 1): (3, 1), ("2015-03", 2): (3, 0),
    }


def test_monthly_movements_balance(spark):
    rows = R.monthly_subscriber_movements(periods(spark), d("2014-12-01"), d("2015-05-01")).orderBy("month").collect()
    got = {str(r.month)[:7]: tuple(r)[1:] for r in rows}
    assert got == {  # opening, joined, returned, lost, closing, brief
        "2014-12": (0, 0, 0, 0, 0, 0),
        "2015-01": (0, 2, 0, 0, 2, 0),
        "2015-02": (2, 1, 0, 1, 2, 0),
        "2015-03": (2, 1, 0, 1, 2, 1),
        "2015-04": (2, 0, 1, 1, 2, 0),
        "2015-05": (2, 0, 0, 2, 0, 0),
    }
    for before, after in zip(rows, rows[1:]):
        assert before.opening + before.joined + before.returned - before.lost == before.closing == after.opening


def test_show_churn_rates(spark):
    start, end = t("2016-06-01 10:00"), t("2016-07-10")
    cohort = spark.createDataFrame(
        [("1u", start, end, 1, 1), ("1u", start, end, 0, 2), ("2u", start, end, 1, 1), ("3u", start, end, 0, 1), ("4u", start, end, 1, 1)],
        "user_id string, start_date timestamp_ntz, end_date timestamp_ntz, churn int, rank bigint",
    )
    views = [
        ("1u", "2016-06-02", "a"), ("1u", "2016-06-03", "a"), ("1u", "2016-06-01", None), ("2u", "2016-06-15", "b"), ("3u", "2016-06-05", "a"),
        ("2u", "2016-05-31", "a"),  # before the period
        ("2u", "2016-06-16", "a"),  # after the window
        ("9u", "2016-06-05", "a"),  # not in the cohort
    ]
    viewing = spark.createDataFrame([(u, d(day), show) for u, day, show in views], "user_id string, date_d date, container_id string")
    got = {r.container_id: tuple(r)[1:] for r in L.show_churn_rates(cohort, viewing, RetentionConfig()).collect()}
    assert got == {"a": (3, 1, 1 / 3, 1.0), None: (2, 1, 0.5, 0.5), "b": (1, 1, 1.0, 1 / 3)}
    only = viewing.filter("container_id = 'b'")
    assert [tuple(r) for r in L.show_churn_rates(cohort, only).collect()] == [("b", 1, 1, 1.0, None)]


def test_households_match_union_find(spark):
    pick = random.Random(8)
    refs = [(f"{k}u", f"chain{k // 2 * 2}") for k in range(60)] + [(f"{k + 1}u", f"chain{k}") for k in range(59)]
    refs += [(f"x{k}", "busy") for k in range(3000)] + [("x7", "other"), ("alone", "own"), ("alone", "own2"), ("", "blank"), ("z", "blank")]
    refs += [(f"r{pick.randrange(400)}", f"d{pick.randrange(500)}") for _ in range(450)]
    refs += refs[:50]
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for user, device in refs:
        parent[top(("user", user))] = top(("device", device))
    users, devices = defaultdict(set), Counter(top(("device", x)) for x in {device for _, device in refs})
    for user, _ in refs:
        users[top(("user", user))].add(user)
    active = {"x5", "x6", "alone", "3u", "nobody"}
    want = sorted((u, min(own), len(own), devices[root], len(own & active)) for root, own in users.items() for u in own)
    table = spark.createDataFrame([(*r, d("2016-01-01")) for r in refs], "user_id string, uuid string, date_d date").repartition(4)
    got = shared_device_households(table, spark.createDataFrame([(u,) for u in active], "user_id string"))
    assert sorted(map(tuple, got.collect())) == want
    assert shared_device_households(table.limit(0), table.select("user_id").limit(0)).count() == 0
