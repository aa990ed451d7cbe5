"""Category indexes count from the baseline, and drift compares whole distributions."""

import numpy as np
from pyspark.sql import functions as F

from churnwise.operators import features as FT
from churnwise.operators.features import PREDICTORS, feature_drift


def test_category_indexes(spark):
    rows = [("a", "male", "25-34", "others"), ("b", "female", "unknown", "US"), ("c", None, "18-24", "CA")]
    table = spark.createDataFrame(rows, "user_id string, gender string, age string, last_country string")
    got = {r.user_id: (r.gender_index, r.age_index, r.country_index) for r in FT.index_categories(table).collect()}
    assert got["a"] == (2, 2, 0)
    assert got["b"] == (1, 0, 2)
    assert got["c"] == (3, 1, 1)  # no gender: after the last level


def test_account_columns_keep_every_row(spark):
    features = spark.createDataFrame([("a", "1p"), ("a", "1p"), ("b", None), (None, "2p")], "user_id string, plan_id string")
    flags = ", ".join(f"true AS {c}" for c in FT.PROFILE_FEATURES[3:])
    profiles = spark.sql(f"SELECT 'a' AS user_id, 'email' AS registration_method, 'en' AS content_language, 'fr' AS subtitle_language, {flags}")
    plans = spark.createDataFrame([("1p", 5), ("3p", 7)], "id string, credit int")
    got = FT.with_account_columns(features, profiles, plans)
    assert sorted(map(str, [(r.user_id, r.registration_method, r.email_post, r.credit) for r in got.collect()])) == [
        "('a', 'email', True, 5)", "('a', 'email', True, 5)", "('b', None, None, None)", "(None, None, None, None)"
    ]
    assert set(got.columns) == {"user_id", "plan_id", *FT.PROFILE_FEATURES, "credit"}


def test_feature_drift_matches_sorted_samples(spark):
    """Two months drawn at random: one predictor moved, one is the same everywhere, one has no value in July."""
    draw = np.random.default_rng(4)
    june, july = draw.integers(0, 9, (300, len(PREDICTORS))).astype(float), draw.integers(0, 9, (200, len(PREDICTORS))).astype(float)
    july[:, 0] += 3
    june[:, 1] = july[:, 1] = 0.0
    july[:50, 1] = -0.0
    schema = ", ".join(f"`{p}` double" for p in PREDICTORS)
    tables = [spark.createDataFrame([tuple(map(float, row)) for row in month], schema) for month in (june, july)]
    tables[1] = tables[1].withColumn(PREDICTORS[2], F.lit(None).cast("double"))
    got = {r.predictor: r for r in feature_drift(*tables).collect()}
    assert len(got) == len(PREDICTORS)
    for i, name in enumerate(PREDICTORS):
        row = got[name]
        if i == 2:
            assert (row.june_rows, row.july_rows, row.july_mean, row.distance) == (300, 0, None, None)
            continue
        share = lambda month, x: np.mean(month[:, i] <= x)
        want = max(abs(share(june, x) - share(july, x)) for x in np.unique(np.concatenate([june[:, i], july[:, i]])))
        assert np.allclose([row.june_mean, row.july_mean, row.distance], [june[:, i].mean(), july[:, i].mean(), want])
        assert (row.june_rows, row.july_rows) == (300, 200)
