"""The hazard model against its likelihood written out period by period, and which periods it counts."""

import math
import random

import numpy as np

from churnwise.operators.hazards import tenure_hazards, tenures


def log_likelihood(rows, b):
    """Efron's partial likelihood: one factor for each ended period."""
    total = 0.0
    for day in {r[0] for r in rows if r[1]}:
        risk = [math.exp(np.dot(r[2:], b)) for r in rows if r[0] >= day]
        gone = [math.exp(np.dot(r[2:], b)) for r in rows if r[0] == day and r[1]]
        total += sum(math.log(w) for w in gone)
        total -= sum(math.log(sum(risk) - k / len(gone) * sum(gone)) for k in range(len(gone)))
    return total


def test_hazards_maximise_the_likelihood(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(300):
        a, b = draw.randint(0, 1), draw.randint(0, 1)
        days = int(draw.expovariate(0.1 * math.exp(0.8 * a - 0.5 * b)))
        rows.append((min(days, 20), int(days < 20), a, b))
    table = spark.createDataFrame([(*r, 0) for r in rows], "days int, ended int, a int, b int, never int")
    found = {r.predictor: r for r in tenure_hazards(table).collect()}
    assert found["a"].periods == sum(r[2] for r in rows) and found["a"].ended == sum(r[1] * r[2] for r in rows)
    assert tuple(found["never"])[1:] == (0, 0, None, None)

    best = np.log([found["a"].hazard_ratio, found["b"].hazard_ratio])
    e = 1e-3
    at = lambda i, j: log_likelihood(rows, best + np.array([i, j]) * e)
    assert abs(at(1, 0) - at(-1, 0)) / (2 * e) < 1e-3 and abs(at(0, 1) - at(0, -1)) / (2 * e) < 1e-3
    cross = (at(1, 1) - at(1, -1) - at(-1, 1) + at(-1, -1)) / (4 * e * e)
    curve = np.array([[at(1, 0) + at(-1, 0) - 2 * at(0, 0), 0], [0, at(0, 1) + at(0, -1) - 2 * at(0, 0)]]) / e**2
    errors = np.sqrt(np.diag(np.linalg.inv(-(curve + cross * np.array([[0, 1], [1, 0]])))))
    assert np.allclose(errors, [found["a"].std_error, found["b"].std_error], rtol=1e-3)


def test_periods_counted(spark):
    periods = spark.sql("""
        SELECT user_id, plan_id, to_timestamp_ntz(s) AS start_date, to_timestamp_ntz(e) AS end_date, sub_method, rank FROM VALUES
            ('a', '19p', '2016-06-01 17:00:00', '2016-06-10 00:00:00', 'web', 2L),
            ('a', NULL, '2016-06-14 15:00:00', '2016-06-14 16:00:00', 'mobile', 1L),
            ('b', 'x', '2016-06-14 16:00:00', '2016-07-01 00:00:00', 'web', 1L),
            ('b', 'x', '2016-06-05 00:00:00', '2016-06-04 00:00:00', 'web', 1L),
            (NULL, 'x', '2016-06-05 00:00:00', NULL, 'web', 1L) AS t(user_id, plan_id, s, e, sub_method, rank)""")
    profiles = spark.createDataFrame([("a", "gb"), ("b", None), (None, "fr")], "id string, last_country string")
    rows = tenures(periods, profiles)
    found = sorted((r.days, r.ended, r.web, r.yearly_plan, r.returning, r.gb, r.fr) for r in rows.collect())
    assert found == [(1, 0, 0, 0, 0, 1, 0), (8, 1, 1, 1, 1, 1, 0)]
    nothing = tenure_hazards(rows.limit(0)).collect()
    assert len(nothing) == 11 and all(tuple(r)[1:] == (0, 0, None, None) for r in nothing)
