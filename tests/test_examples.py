"""Small hand-built inputs with hand-derived outputs, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.config import DEFAULT
from churnwise.operators import cohort as C
from churnwise.operators import engagement as E
from churnwise.operators import model as M
from churnwise.operators import periods as P
from churnwise.sources.schemas import SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s if len(s) > 10 else s + " 00:00:00")


def d(s):
    return dt.date.fromisoformat(s)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def mobile_row(eid, user, status, created, end, provider="apple", plan="1p"):
    return (eid, user, plan, status, provider, None, ts(end) if end else None, ts(created))


def test_mobile_periods_pairing(spark):
    rows = [
        mobile_row(1, "1u", "active", "2016-01-01", "2016-02-01"),
        mobile_row(2, "1u", "active", "2016-02-01", "2016-03-01"),
        # A web-billed row in the middle is invisible to the pairing.
        mobile_row(3, "1u", "ended", "2016-02-15", "2016-02-15", provider="stripe"),
        mobile_row(4, "1u", "ended", "2016-03-03", "2016-03-01"),
        mobile_row(5, "1u", "active", "2016-05-01", "2016-06-01"),
        mobile_row(6, "1u", "ended", "2016-05-02", "2016-05-02", provider=None),
        mobile_row(10, "2u", "active", "2016-01-01", "2016-02-01"),
        mobile_row(11, "2u", "ended", "2016-02-01", "2016-02-01"),
        mobile_row(12, "2u", "ended", "2016-02-02", "2016-02-01"),
        mobile_row(13, "2u", "active", "2016-04-01", "2016-05-01"),
        mobile_row(20, "3u", "active", "2016-01-01", None),
        mobile_row(30, "4u", "trialling", "2016-01-01", "2016-01-08"),
        mobile_row(31, "4u", "active", "2016-01-08 00:00:00.750000", "2016-02-08"),
    ]
    log = frame(spark, "mobile_log", rows)
    got = {(r.user_id, r.start_date, r.end_date) for r in P.mobile_periods(log).collect()}
    assert got == {
        ("1u", ts("2016-01-01"), ts("2016-03-03")),
        ("1u", ts("2016-05-01"), ts("2016-06-01")),
        ("2u", ts("2016-01-01"), ts("2016-02-01")),
        ("2u", ts("2016-02-02"), ts("2016-05-01")),
        ("4u", ts("2016-01-01"), ts("2016-02-08")),
    }
    open_rows = P.mobile_open_periods(log).collect()
    assert [(r.user_id, r.start_date) for r in open_rows] == [("3u", ts("2016-01-01"))]
    marks = {r.event_id: (r.boundary_no, r.is_first, r.is_last, r.is_resub) for r in P.mobile_boundary_events(log).collect()}
    assert marks[1] == (1, 1, 0, 0) and 2 not in marks and marks[5] == (3, 0, 1, 1)
    assert 3 not in marks and 6 not in marks


def payload(user, start, end):
    return f'{{"user_id": "{user}", "created_at": "{start}T00:00:00.000Z", "end_date": "{end}T00:00:00.000Z"}}'


def test_web_payload_periods(spark):
    rows = [
        (1, "a", "1p", "create", "active", payload("11u", "2016-05-01", "2016-06-01"), ts("2016-05-01")),
        (2, "a", "1p", "cancel", "active", payload("11u", "2016-05-01", "2016-06-01"), ts("2016-05-20")),
        (3, "a", "1p", "end", "ended", payload("11u", "2016-05-01", "2016-06-01"), ts("2016-06-01")),
        (4, "b", "1p", "create", "trialling", payload("11u", "2016-05-01", "2016-05-08"), ts("2016-05-01")),
        (5, "b", "1p", "end", "ended", payload("11u", "2016-05-01", "2016-05-03"), ts("2016-05-03")),
        (6, "c", "1p", "create", "active", payload("11u", "2016-05-01", "2016-06-01"), ts("2016-05-01")),
        (7, "c", "1p", "update", "active", "{}", ts("2016-05-02")),
        (8, "c", "1p", "update", "active", "{}", ts("2016-05-03")),
        # Odd rows: no payload at all, and an end text far too long to be a time.
        (9, "d", "1p", "renew", "active", None, ts("2016-05-04")),
        (10, "d", "1p", "renew", "active", '{"end_date": "' + "x" * 40 + '"}', ts("2016-05-05")),
    ]
    log = frame(spark, "payload_log", rows)
    got = {
        (r.subscription_id, r.user_id, r.start_date, r.end_date, r.cancel_date)
        for r in P.web_payload_periods(log).collect()
    }
    open_end = ts(DEFAULT.open_end)
    assert got == {
        ("a", "11u", ts("2016-05-01"), ts("2016-06-01"), ts("2016-05-20")),
        ("b", "11u", ts("2016-05-01"), ts("2016-05-08"), ts("2016-05-03")),
        ("c", "11u", ts("2016-05-01"), open_end, None),
        ("c", "", None, open_end, None),
    }
    rejects = {(r.event_id, r.reason) for r in P.payload_rejects(log).collect()}
    assert rejects == {(9, "null_payload"), (10, "long_end_text")}


def test_payload_time_text_takes_last_key(spark):
    text = ('{"created_at": "2015-01-01T10:00:00.123Z", "card": {"created_at": "2015-02-02T11:00:00.456Z", '
            '"end_date": "2015-12-31T00:00:00.000Z"}}')
    row = spark.createDataFrame([(text,)], "p string").select(
        P.payload_time_text(F.col("p"), "created_at").alias("s"), P.payload_time_text(F.col("p"), "end_date").alias("e")
    ).first()
    assert (row.s, row.e) == ("2015-02-02 11:00:00", "2015-12-31 00:00:00")


def test_legacy_final_status(spark):
    def row(eid, user, status, cps, cpe, provider="stripe"):
        return (eid, user, "1p", status, provider, ts("2016-01-01"), ts(cps), ts(cpe), None, ts(cps) + dt.timedelta(seconds=eid))

    rows = [
        row(1, "1u", "active", "2016-01-01", "2016-02-01"), row(2, "1u", "active", "2016-02-01", "2016-03-01"),
        row(3, "2u", "active", "2016-01-01", "2016-02-01"), row(4, "2u", "past_due", "2016-02-01", "2016-03-01"),
        row(5, "2u", "canceled", "2016-02-01", "2016-03-01"),
        row(6, "3u", "active", "2016-01-01", "2016-02-01"), row(7, "3u", "past_due", "2016-02-01", "2016-03-01"),
        row(8, "3u", "active", "2016-02-01", "2016-03-01"),
        # Not web billing: ignored.
        row(9, "3u", "past_due", "2016-04-01", "2016-05-01", provider="paypal"),
    ]
    got = {(r.user_id, r.end_date) for r in P.web_legacy_periods(frame(spark, "legacy_log", rows)).collect()}
    assert got == {("1u", ts("2016-03-01")), ("2u", ts("2016-02-01")), ("3u", ts("2016-03-01"))}


def test_web_dedupe_keeps_earliest_start_then_latest_end(spark):
    cols = "user_id string, plan_id string, start_date timestamp_ntz, end_date timestamp_ntz, cancel_date timestamp_ntz"
    legacy = spark.createDataFrame(
        [("9u", "1p", ts("2016-05-01 01:00:00"), ts("2016-06-01"), None),
         ("9u", "1p", ts("2016-05-01 20:00:00"), ts("2016-09-01"), None)], cols)
    payload_rows = spark.createDataFrame(
        [("9u", "1p", ts("2016-05-01 01:00:00"), ts("2016-06-01"), ts("2016-05-20")),
         ("9u", "1p", ts("2016-05-02 01:00:00"), ts("2016-06-02"), None)], cols)
    got = {(r.start_date, r.cancel_date, r.sub_duration) for r in P.web_periods(legacy, payload_rows).collect()}
    assert got == {(ts("2016-05-01 01:00:00"), ts("2016-05-20"), 31), (ts("2016-05-02 01:00:00"), None, 31)}


def periods_frame(spark, rows):
    schema = ("plan_id string, user_id string, start_date timestamp_ntz, end_date timestamp_ntz, sub_duration bigint, "
              "sub_method string, cancel_date timestamp_ntz, rank bigint, credit int")
    return spark.createDataFrame(rows, schema)


def test_cohort_edges(spark):
    rows = [
        ("1p", "1u", ts("2016-06-14 15:59:59"), ts("2016-07-14 15:59:59"), 30, "web", None, 1, 1),
        ("1p", "2u", ts("2016-06-14 16:00:00"), ts("2016-08-01"), 48, "web", None, 1, 1),
        ("1p", "3u", ts("2016-05-01"), ts("2016-07-14 16:00:00"), 75, "mobile", None, 1, 1),
        ("1p", "4u", ts("2016-05-01"), ts("2016-06-14 16:00:00"), 45, "mobile", None, 1, 1),
        ("1p", "5u", ts("2016-05-01"), ts("2016-06-14 15:59:59"), 44, "mobile", None, 1, 1),
        ("19p", "5u", ts("2016-05-01"), ts("2017-05-01"), 365, "web", None, 2, 12),
        (None, "6u", None, ts("2016-07-01"), None, "web", None, 1, None),
    ]
    labelled = {(r.user_id, r.sub_days, r.churn) for r in C._labelled(periods_frame(spark, rows), DEFAULT).collect()}
    assert ("1u", 1, 1) in labelled and ("3u", 45, 0) in labelled and ("4u", 45, 1) in labelled
    assert not any(u in ("2u", "6u") for u, _, _ in labelled)
    prior = {r.user_id: r.prev_sub for r in C.prior_period_count(periods_frame(spark, rows)).collect()}
    assert prior == {"5u": 1}


def test_engagement_average(spark):
    cols = "user_id string, day date, " + ", ".join(f"{c} bigint" for c in E.COUNTERS)

    def row(day, reviews, follows):
        return ("1u", d(day), 0, 0, 0, 0, reviews, 0, 0, follows)

    daily = spark.createDataFrame([row("2016-05-20", 3, 0), row("2016-05-21", 0, 2), row("2016-05-22", 1, 0),
                                   row("2016-04-01", 9, 9)], cols)
    cohort = spark.createDataFrame([("1u", ts("2016-05-01"), ts("2016-07-01"))],
                                   "user_id string, start_date timestamp_ntz, end_date timestamp_ntz")
    got = E.engagement_features(daily, cohort).first()
    assert got.avg_reviews == pytest.approx(4 / 3) and got.avg_follow == pytest.approx(1.0)


def test_fold_sizes_and_metrics(spark):
    rows = [(f"{i:02d}u", 1, ts("2016-05-01"), i % 2) for i in range(13)]
    df = spark.createDataFrame(rows, "user_id string, rank bigint, start_date timestamp_ntz, churn int")
    sizes = {r.fold: r["count"] for r in M.contiguous_folds(df, 10).groupBy("fold").count().collect()}
    assert [sizes[i] for i in range(10)] == [1, 1, 1, 2, 1, 1, 2, 1, 1, 2]

    pairs = [(0.9, 1), (0.4, 1), (0.1, 1), (0.45, 1), (0.5, 0), (0.6, 0), (0.3, 0), (0.2, 0), (0.1, 0), (None, 0)]
    scores = spark.createDataFrame(pairs, "prob_1 double, churn int")
    classified = M.classify_at_prevalence(scores, 0.4)
    cells = {(r.predicted, r.actual): r.n for r in M.confusion_matrix(classified).collect()}
    assert cells == {(1, 1): 3, (0, 1): 1, (1, 0): 2, (0, 0): 3}
    metrics = M.classification_metrics(M.confusion_matrix(classified)).first()
    assert metrics.accuracy == pytest.approx(2 / 3) and metrics.recall == pytest.approx(0.75)
    assert metrics.precision == pytest.approx(0.6) and metrics.f1 == pytest.approx(2 / 3)
    report = M.churn_report(classified).first()
    assert (report.rows, report.tp, report.fn, report.fp, report.tn) == (10, 3, 1, 2, 3)
    assert report.prevalence == pytest.approx(0.4)


def test_one_class_metrics_are_null_not_errors(spark):
    classified = spark.createDataFrame([(0, 0), (0, 1)], "predicted int, churn int")
    m = M.classification_metrics(M.confusion_matrix(classified)).first()
    assert m.precision is None and m.f1 is None and m.recall == 0.0


def test_sample_pattern_and_categories(spark):
    prof = spark.createDataFrame([("11u",), ("12U",), ("1|u",), ("23u",), ("5u",)], "user_id string")
    kept = {r.user_id for r in C.sample_by_id(prof, ".*[1|2|3]u").collect()}
    assert kept == {"11u", "1|u", "23u"}
    users = frame(spark, "user_profiles", [
        (f"{i}u", None, "x", None, g, ts("2015-01-01"), None, False, None, None, None, None, None, None, c, b,
         None, None, None)
        for i, (g, c, b) in enumerate([("", "US", d("2006-06-20")), (None, " us", None), ("F", "us", d("1900-01-01")),
                                       ("f", None, d("2020-01-01"))])
    ])
    assert {r.gender for r in C.gender_normalised(users).collect()} == {"unknown", "F", "f"}
    assert sorted(r.country for r in C.country_groups(users).collect()) == ["others", "others", "others", "us"]
    ages = {r.user_id: (r.num_age, r.age) for r in C.age_bands(users).collect()}
    assert ages["0u"] == (10, "0-10") and ages["1u"] == (None, "unknown")
    assert ages["2u"][1] == "50-inf" and ages["3u"][1] == "0-10" and ages["3u"][0] <= 0


def test_active_subscribers_daily_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(120):
        user = rnd.choice(["1u", "1u", "1u", "2u", "3u", None])  # one busy user with overlapping periods
        s = dt.datetime(2016, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 200))
        e = s + dt.timedelta(hours=rnd.randrange(-48, 24 * 90))
        if i % 17 == 0:
            s = None
        rows.append(("1p", user, s, e, 0, rnd.choice(["web", "mobile"]), None, i + 1, 1))
    periods = periods_frame(spark, rows)
    lo, hi = dt.date(2016, 2, 1), dt.date(2016, 6, 30)
    got = {r.day: (r.periods, r.subscribers, r.mobile_periods, r.web_periods)
           for r in C.active_subscribers_daily(periods, lo, hi).collect()}
    assert len(got) == (hi - lo).days + 1
    local = dt.timedelta(hours=8)
    for k in range(0, (hi - lo).days + 1, 7):
        day = lo + dt.timedelta(days=k)
        running = [r for r in rows if r[2] is not None and (r[2] + local).date() < day <= (r[3] + local).date()]
        want = (len(running), len({r[1] for r in running if r[1] is not None}),
                sum(r[5] == "mobile" for r in running), sum(r[5] == "web" for r in running))
        assert got[day] == want, day
