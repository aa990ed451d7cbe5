"""Plan and channel transitions between consecutive periods, on hand-built rows."""

import datetime as dt

from churnwise.operators import diagnostics as D

PERIODS = ("user_id string, rank int, sub_method string, plan_id string, start_date timestamp_ntz, "
           "end_date timestamp_ntz")


def t(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_transitions_with_overlaps_nulls_and_open_ends(spark):
    rows = [
        # 1u: web 1p, then web 2p ten local days later, then mobile 2p starting before the previous end.
        ("1u", 1, "web", "1p", t("2016-01-01 00:00:00"), t("2016-02-01 00:00:00")),
        ("1u", 2, "web", "2p", t("2016-02-11 00:00:00"), t("2016-03-11 00:00:00")),
        ("1u", 3, "mobile", "2p", t("2016-03-01 00:00:00"), None),
        # 2u: the same web 1p to 2p move, four local days apart (20:00 UTC is the next local day).
        ("2u", 1, "web", "1p", t("2016-01-01 00:00:00"), t("2016-01-31 20:00:00")),
        ("2u", 2, "web", "2p", t("2016-02-05 00:00:00"), t("2016-03-05 00:00:00")),
        # 3u: an open first period (no end, so no gap) followed by a period with no plan.
        ("3u", 1, "web", "1p", t("2016-01-01 00:00:00"), None),
        ("3u", 2, "web", None, t("2016-02-01 00:00:00"), t("2016-03-01 00:00:00")),
        # Periods without a user are one group, as in SQL.
        (None, 1, "mobile", "1p", t("2016-01-01 00:00:00"), t("2016-01-10 00:00:00")),
        (None, 2, "mobile", "1p", t("2016-01-15 00:00:00"), t("2016-02-15 00:00:00")),
        # A single period has no transition.
        ("4u", 1, "web", "1p", t("2016-01-01 00:00:00"), t("2016-02-01 00:00:00")),
    ]
    got = {tuple(r[:4]): tuple(r[4:]) for r in D.plan_transitions(spark.createDataFrame(rows, PERIODS)).collect()}
    assert got == {
        ("web", "1p", "web", "2p"): (2, 2, 7.0, 0),
        ("web", "2p", "mobile", "2p"): (1, 1, -10.0, 1),
        ("web", "1p", "web", None): (1, 1, None, 0),
        ("mobile", "1p", "mobile", "1p"): (1, 0, 5.0, 0),
    }
