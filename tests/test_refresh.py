"""Replacing the period table in place, the list of changes, and scores of a month that the model has not seen."""

import os
import tempfile
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnwise.operators.features import PREDICTORS
from churnwise.plans import queries as Q
from churnwise.plans.refresh import PERIOD_COLUMNS, period_changes, refresh_periods, write_periods
from churnwise.plans.scoring import SCORE_COLUMNS, reachable_leavers, score_cohort, score_reasons, train_churn_model
from churnwise.sources.sinks import read_latest


def test_changes_are_a_multiset_difference(spark):
    row = ", ".join(f"{c} string" for c in PERIOD_COLUMNS)
    old = spark.createDataFrame([("1u", "p", "a", "b", "web", None)] * 2 + [("2u", None, "a", "b", "web", None)], row)
    new = spark.createDataFrame([("1u", "p", "a", "b", "web", None)] * 3 + [("2u", None, "a", "c", "web", None)], row)
    got = sorted((r.user_id, r.end_date, r.old_rows, r.new_rows) for r in period_changes(old, new).collect())
    assert got == [("1u", "b", 2, 3), ("2u", "b", 1, 0), ("2u", "c", 0, 1)]


def test_refresh_replaces_the_table_and_tells_what_changed(spark, data_root):
    folder, place = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="churnwise-periods-") + "/periods"
    assert refresh_periods(spark, folder, place, before=Q.dt.datetime(2016, 6, 15)).agg(F.sum("old_rows")).first()[0] == 0
    first = Counter(map(tuple, read_latest(spark, place).select(*PERIOD_COLUMNS).collect()))
    changes = refresh_periods(spark, folder, place).collect()
    second = Counter(map(tuple, read_latest(spark, place).select(*PERIOD_COLUMNS).collect()))
    assert second == Counter(map(tuple, Q.workspace(spark, folder).periods.select(*PERIOD_COLUMNS).collect()))
    want = {key: (first[key], second[key]) for key in first | second if first[key] != second[key]}
    assert want and {tuple(r)[:6]: (r.old_rows, r.new_rows) for r in changes} == want
    assert refresh_periods(spark, folder, place).count() == 0


def test_the_period_query_sees_new_events(spark, data_root):
    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="churnwise-logs-")
    for name in ("mobile_log", "payload_log", "legacy_log", "plans"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(100).write.parquet(f"{folder}/{name}.parquet")
    before = Q.subscription_periods(spark, folder).count()
    # A made-up user with one paid month.
    event = spark.read.parquet(f"{folder}/mobile_log.parquet").filter("payment_provider = 'apple'").limit(1)
    event = event.withColumns({"event_id": F.lit(10**12).cast("bigint"), "user_id": F.lit("new one"), "end_date": F.col("created_at")})
    event.write.mode("append").parquet(f"{folder}/mobile_log.parquet")
    after = Q.subscription_periods(spark, folder)
    assert after.count() == before + 1 and after.filter("user_id = 'new one'").count() == 1
    assert write_periods(spark, folder, tempfile.mkdtemp() + "/p").count() == before + 1


def test_next_month_is_scored_without_its_labels(spark):
    """Cohorts drawn at random, in which two predictors drive churn and one never varies."""
    draw = np.random.default_rng(2)

    def cohort(n):
        x = draw.normal(size=(n, len(PREDICTORS)))
        x[:, 5] = 1.0
        churn = draw.random(n) < 1 / (1 + np.exp(1 - x[:, 0] + 0.5 * x[:, 1]))
        rows = [(f"u{i}", "web", int(churn[i]), *map(float, x[i])) for i in range(n)]
        table = spark.createDataFrame(rows, "user_id string, sub_method string, churn int, " + ", ".join(f"`{p}` double" for p in PREDICTORS))
        return x, churn, table.selectExpr("*", "timestamp_ntz'2016-06-01' as start_date", "timestamp_ntz'2016-08-01' as end_date")

    class Month:
        def __init__(self, features, prevalence):
            self.features, self.prevalence_value = features, lambda: prevalence

    x, churn, june = cohort(1500)
    x2, _, july = cohort(300)
    path = tempfile.mkdtemp(prefix="churnwise-model-") + "/model"
    threshold = train_churn_model(Month(june, churn.mean()), path)
    scored = score_cohort(july, path, threshold)
    assert scored.columns == SCORE_COLUMNS
    got = {r.user_id: (r.prob_1, r.predicted) for r in scored.collect()}

    design = lambda m: np.column_stack([np.ones(len(m)), np.delete(m, 5, 1)])
    b = np.zeros(len(PREDICTORS))
    for _ in range(30):
        p = 1 / (1 + np.exp(-design(x) @ b))
        b += np.linalg.solve(design(x).T * (p * (1 - p)) @ design(x), design(x).T @ (churn - p))
    want = 1 / (1 + np.exp(-design(x2) @ b))
    assert np.allclose([got[f"u{i}"][0] for i in range(300)], want, atol=1e-6)
    assert all(predicted == (p >= threshold) for p, predicted in got.values())
    other = score_cohort(july.withColumn("churn", 1 - F.col("churn")), path, threshold)
    assert {r.user_id: (r.prob_1, r.predicted) for r in other.collect()} == got
    missing = july.limit(1).withColumn(PREDICTORS[3], F.lit(None).cast("double"))
    assert [(r.prob_1, r.predicted) for r in score_cohort(missing, path, threshold).collect()] == [(None, None)]

    means, predictors = x.mean(axis=0), np.delete(np.array(PREDICTORS), 5)
    scored = score_cohort(july, path, threshold, score_reasons(path, june))
    for r in scored.collect():
        raised = b[1:] * np.delete(x2[int(r.user_id[1:])] - means, 5)
        assert r.reasons == [predictors[i] for i in np.argsort(-raised)[:3] if raised[i] > 0]


def test_contacts_are_leavers_who_accept_mail(spark):
    """Addresses and scores are made up for the test."""
    scores = spark.sql("""
        SELECT user_id, prob_1, predicted, timestamp_ntz'2016-06-01' AS start_date, to_timestamp_ntz(ends) AS end_date, array(why) AS reasons
        FROM VALUES ('a', 0.5D, 1, '2016-08-01', 'x'), ('a', 0.7D, 1, '2016-07-20', 'y'), ('a', 0.7D, 1, '2016-07-21', 'z'),
            ('b', 0.1D, 0, '2016-08-01', 'x'), ('c', 0.9D, 1, '2016-08-01', 'x'), ('d', 0.9D, 1, '2016-08-01', 'x'),
            ('e', 0.9D, 1, '2016-08-01', 'x'), ('f', 0.9D, 1, '2016-08-01', 'x'), (NULL, 0.9D, 1, '2016-08-01', 'x'),
            ('g', NULL, NULL, '2016-08-01', 'x') AS t(user_id, prob_1, predicted, ends, why)""")
    profiles = spark.sql("""
        SELECT * FROM VALUES ('a', 'one@example.com', true, 'en'), ('b', 'b@example.com', true, 'en'), ('c', ' ', true, 'en'),
            ('d', 'd@example.com', false, 'en'), ('e', 'one@example.com', true, NULL), ('f', NULL, true, 'en'),
            ('g', 'g@example.com', true, 'en'), (NULL, 'n@example.com', true, 'en') AS t(id, email, email_newsletter, content_language)""")
    found = {r.user_id: (r.email, r.content_language, str(r.end_date.date()), r.prob_1, r.reasons) for r in reachable_leavers(scores, profiles).collect()}
    assert found == {
        "a": ("one@example.com", "en", "2016-07-21", 0.7, ["z"]),
        "e": ("one@example.com", None, "2016-08-01", 0.9, ["x"]),
    }
