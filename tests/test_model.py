"""The distributed fits agree with a direct NumPy fit; folds and row numbers are exact."""

import os

import numpy as np
import pytest

from churnwise.operators import model as M
from churnwise.operators.features import PREDICTORS
from churnwise.plans.workspace import Workspace
from churnwise.session import new_work_dir


def _irls(x, y, iters=100):
    b = np.zeros(x.shape[1])
    for _ in range(iters):
        eta = x @ b
        p = 1 / (1 + np.exp(-eta))
        w = np.maximum(p * (1 - p), 1e-12)
        z = eta + (y - p) / w
        nb = np.linalg.lstsq(x * np.sqrt(w)[:, None], z * np.sqrt(w), rcond=None)[0]
        done = np.max(np.abs(nb - b)) < 1e-10
        b = nb
        if done:
            break
    return b


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    ws = Workspace(spark, os.path.join(data_root, "sf0.01"), new_work_dir(spark, "test-model"))
    return ws.model_table.toPandas(), ws.scores.toPandas(), ws


def test_scores_match_numpy_logistic_regression(fitted):
    table, scores, _ = fitted
    scores = scores.set_index(["user_id", "start_date"])
    for fold in range(10):
        train = table[(table.fold != fold) & (table.complete == 1)]
        test = table[(table.fold == fold) & (table.complete == 1)]
        x = np.column_stack([np.ones(len(train)), train[PREDICTORS].to_numpy(float)])
        b = _irls(x, train.churn.to_numpy(float))
        fitted_p = 1 / (1 + np.exp(-(x @ b)))
        if fitted_p.min() < 1e-8 or fitted_p.max() > 1 - 1e-8:
            continue  # separated fold: probabilities are not defined
        xt = np.column_stack([np.ones(len(test)), test[PREDICTORS].to_numpy(float)])
        want = 1 / (1 + np.exp(-(xt @ b)))
        got = scores.loc[list(zip(test.user_id, test.start_date)), "prob_1"].to_numpy()
        assert np.allclose(got, want, atol=1e-6)


def test_scores_of_overlapping_classes(spark):
    """Labels drawn at random from known probabilities: no fold separates, so every fold is compared."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(1500, len(PREDICTORS)))
    churn = draw.random(1500) < 1 / (1 + np.exp(-x[:, 0] + 0.5 * x[:, 1]))
    rows = [(f"u{i}", i % 10, int(churn[i]), 1, *map(float, x[i])) for i in range(1500)]
    rows.append(("no value", 3, 1, 0, None, *map(float, x[0][1:])))
    columns = ", ".join(f"`{p}` double" for p in PREDICTORS)
    table = spark.createDataFrame(rows, f"user_id string, fold int, churn int, complete int, {columns}")
    scores, models = M.out_of_fold_scores(table.selectExpr("*", "date'2016-01-01' as start_date").cache())
    got = {r.user_id: r.prob_1 for r in scores.collect()}
    assert len(got) == 1501 and got["no value"] is None
    design, fold = np.column_stack([np.ones(1500), x]), np.arange(1500) % 10
    for i in range(10):
        b = _irls(design[fold != i], churn[fold != i].astype(float))
        want = 1 / (1 + np.exp(-(design[fold == i] @ b)))
        assert np.allclose([got[f"u{j}"] for j in np.flatnonzero(fold == i)], want, atol=1e-6)
    facts = M.fold_models_frame(spark, models).collect()
    assert len(facts) == 10 and all(r.converged for r in facts)


def test_every_row_scored_once(fitted):
    table, scores, ws = fitted
    assert len(scores) == len(table)
    assert scores.groupby(["user_id", "start_date"]).size().max() == 1
    assert len(ws.models) == 10
    assert np.allclose(scores.prob_0 + scores.prob_1, 1.0)


def test_global_row_number_is_exact(spark):
    # A hot key holds a third of the rows; order ties break on the second column.
    rows = [("k", i) for i in range(300)] + [(f"u{i % 37}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, n bigint").repartition(5)
    got = sorted((r.key, r.n, r.row_no) for r in M.global_row_number(df, ["key", "n"]).collect())
    want = sorted(rows)
    assert [(k, n) for k, n, _ in got] == want
    assert sorted(r for _, _, r in got) == list(range(1, len(rows) + 1))
    by_order = sorted(got, key=lambda t: (t[0], t[1]))
    assert [r for _, _, r in by_order] == list(range(1, len(rows) + 1))
