"""Cohort activity around churn (after a churned period ends, and weekly before the cut-off), on hand-built rows."""

import datetime as dt

from churnwise.operators import leavers as L

COHORT = ("user_id string, plan_id string, start_date timestamp_ntz, end_date timestamp_ntz, sub_method string, "
          "churn int, rank bigint")
VIEWING = "date_d date, user_id string, num_play_minutes bigint, num_video_played bigint"
ENGAGEMENT = ", ".join(["user_id string", "day date", *[f"{c} bigint" for c in
                        ["num_segments", "num_subtitles", "num_threads", "num_messages", "num_reviews",
                         "num_timed_comments", "num_external_comments", "num_follows"]]])


def t(s):
    return dt.datetime.fromisoformat(s)


def d(s):
    return dt.date.fromisoformat(s)


def test_activity_in_the_days_after_the_end(spark):
    start, end = t("2016-06-01 10:00:00"), t("2016-06-30 23:00:00")
    cohort = spark.createDataFrame([
        # Two equal periods of one user stay two rows (their ranks differ).
        ("1u", "1p", start, end, "web", 1, 1),
        ("1u", "1p", start, end, "web", 1, 2),
        # No activity at all: reported with zeros.
        ("2u", "1p", start, end, "mobile", 1, 1),
        # Not churned: not reported.
        ("3u", "1p", start, end, "mobile", 0, 1),
    ], COHORT)
    viewing = spark.createDataFrame([
        (d("2016-06-30"), "1u", 50, 5),    # the end day itself: before the window
        (d("2016-07-01"), "1u", 10, 1),    # first day after the end
        (d("2016-07-01"), "1u", 5, None),  # same day, another session row; a NULL counter
        (d("2016-07-30"), "1u", 7, 2),     # last day of the 30
        (d("2016-07-31"), "1u", 99, 9),    # one day too late
        (d("2016-07-02"), "3u", 40, 4),
    ], VIEWING)
    engagement = spark.createDataFrame([
        ("1u", d("2016-07-03"), 1, 0, 2, 6, 0, 0, 0, 1),  # six messages to recipients count as none
        ("2u", d("2016-08-15"), 1, 1, 1, 1, 1, 1, 1, 1),  # outside the window
    ], ENGAGEMENT)
    got = sorted(map(tuple, L.churned_user_activity(cohort, viewing, engagement).collect()))
    one = ("1u", "1p", start, end, "web", 2, 22, 3, 1, 4, 1)
    assert got == [one, one, ("2u", "1p", start, end, "mobile", 0, 0, 0, 0, 0, 0)]


def test_weekly_activity_by_label(spark):
    start, end = t("2016-06-01 10:00:00"), t("2016-06-30 23:00:00")
    cohort = spark.createDataFrame([
        # One user with two equal cohort rows: the user's activity counts for both.
        ("1u", "1p", start, end, "web", 0, 1),
        ("1u", "1p", start, end, "web", 0, 2),
        ("2u", "1p", start, end, "web", 1, 1),
        ("3u", "1p", start, end, "mobile", 1, 1),  # no activity at all
    ], COHORT)
    viewing = spark.createDataFrame([
        (d("2016-06-14"), "1u", 10, 1),    # the day before the cut-off: week 1
        (d("2016-06-14"), "1u", 5, 1),     # same day, another row
        (d("2016-06-08"), "1u", 3, 1),     # seven days before: still week 1
        (d("2016-06-07"), "1u", 4, 1),     # eight days before: week 2
        (d("2016-06-15"), "1u", 50, 1),    # the cut-off day itself: not before it
        (d("2016-05-03"), "1u", 100, 1),   # before the six whole weeks the tables cover
        (d("2016-05-04"), "2u", None, 1),  # week 6, minutes unknown
    ], VIEWING)
    engagement = spark.createDataFrame([
        ("2u", d("2016-06-10"), 1, 0, 0, 5, 0, 0, 0, 1),  # two actions (messages are not actions)
        ("1u", d("2016-06-01"), 0, 0, 0, 3, 0, 0, 0, 0),  # messages only: no action
    ], ENGAGEMENT)
    got = sorted(map(tuple, L.weekly_activity_by_label(cohort, viewing, engagement).collect()))
    want = [(0, w, 2, 0, 0, 0, 0, 0.0) for w in range(1, 7)] + [(1, w, 2, 0, 0, 0, 0, 0.0) for w in range(1, 7)]
    want[0] = (0, 1, 2, 2, 36, 0, 0, 18.0)
    want[1] = (0, 2, 2, 2, 8, 0, 0, 4.0)
    want[6] = (1, 1, 2, 0, 0, 1, 2, 0.0)
    want[11] = (1, 6, 2, 1, 0, 0, 0, 0.0)
    assert got == want
