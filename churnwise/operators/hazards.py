"""What speeds up or delays the end of a subscription, from the whole history of periods."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.functions.columns import local_date, membership_flag

STEPS = 50


def tenures(periods: DataFrame, user_profiles: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Per period that began before the cut-off: days until its end or the cut-off, whether it ended, and 0/1 predictors.

    Periods that lack a date or end before they start are left out.
    """
    start, end, day = local_date("start_date", cfg.offset_hours), local_date("end_date", cfg.offset_hours), F.lit(cfg.as_of)
    known = periods.filter((start < day) & (F.col("end_date") >= F.col("start_date")))
    countries = user_profiles.filter(F.col("last_country").isin(*cfg.kept_countries)).select(F.col("id").alias("user_id"), "last_country")
    return known.join(countries, "user_id", "left").select(
        F.datediff(F.least(end, day), start).alias("days"),
        (end < day).cast("int").alias("ended"),
        membership_flag("sub_method", ["web"]).alias("web"),
        membership_flag("plan_id", cfg.yearly_plans).alias("yearly_plan"),
        F.coalesce((F.col("rank") > 1).cast("int"), F.lit(0)).alias("returning"),
        *(membership_flag("last_country", [c]).alias(c) for c in cfg.kept_countries),
    )


def fit_hazards(x: np.ndarray, at_risk: np.ndarray, ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of a proportional-hazards model and their standard errors, with Efron's rule for equal days.

    ``x`` has a row for each distinct set of predictors.  ``at_risk`` and ``ended`` have a row for each day on which periods
    ended, and count the periods of each set that had lasted until then, and that ended then.
    """
    p = x.shape[1]
    moments = np.hstack([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])
    # Of d periods that end on one day, the k-th meets a risk set that the others have left by k/d.
    left = [np.arange(d) / d for d in ended.sum(1)]

    def evaluate(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weighted = np.exp(x @ b)[:, None] * moments
        risk, gone = at_risk @ weighted, ended @ weighted
        sums, log_sum = np.empty((len(left), 5)), 0.0
        for i, u in enumerate(left):
            r = 1 / (risk[i, 0] - u * gone[i, 0])
            log_sum -= np.log(r).sum()
            sums[i] = r.sum(), u @ r, r @ r, u @ (r * r), (u * r) @ (u * r)
        a0, a1, b0, b1, b2 = sums.T
        r1, g1 = risk[:, 1 : p + 1], gone[:, 1 : p + 1]
        gradient = (ended @ x).sum(0) - a0 @ r1 + a1 @ g1
        cross = (r1 * b1[:, None]).T @ g1
        spread = (r1 * b0[:, None]).T @ r1 - cross - cross.T + (g1 * b2[:, None]).T @ g1
        information = (a0 @ risk[:, p + 1 :] - a1 @ gone[:, p + 1 :]).reshape(p, p) - spread
        return float((ended @ (x @ b)).sum() - log_sum), gradient, information

    b = np.zeros(p)
    value, gradient, information = evaluate(b)
    for _ in range(STEPS):
        step = np.linalg.lstsq(information, gradient, rcond=None)[0]
        new = evaluate(b + step)
        while not new[0] >= value - 1e-9 * abs(value) and np.abs(step).max() > 1e-12:
            step /= 2
            new = evaluate(b + step)
        b, (value, gradient, information) = b + step, new
        if np.abs(step).max() < 1e-10:
            break
    return b, np.sqrt(np.maximum(0, np.diag(np.linalg.pinv(information))))


def tenure_hazards(rows: DataFrame) -> DataFrame:
    """Per predictor of :func:`tenures`: periods and ended periods that have it, its hazard ratio and standard error.

    A ratio above 1 means that such subscriptions end sooner.  Ratio and error are NULL for a predictor that never varies, and
    where nothing ended.  Spark counts the periods of each length and set of predictors; the fit reads these counts
    only, whose number depends on the days and the sets, not on the subscriptions.
    """
    names = [c for c in rows.columns if c not in ("days", "ended")]
    counts = rows.groupBy("days", *names).agg(F.count("*").alias("n"), F.sum("ended").alias("gone")).toArrow()
    columns = {c: counts[c].to_numpy().astype(np.int64) for c in counts.column_names}
    sets, which = np.unique(np.stack([columns[c] for c in names], 1), axis=0, return_inverse=True)
    days, day = np.unique(columns["days"], return_inverse=True)
    at_risk, ended = (np.zeros((len(days), len(sets)), np.int64) for _ in range(2))
    np.add.at(at_risk, (day, which), columns["n"])
    np.add.at(ended, (day, which), columns["gone"])
    totals = [(at_risk.sum(0) @ sets).tolist(), (ended.sum(0) @ sets).tolist()]

    fitted = {}
    varies = np.flatnonzero(sets.min(0) != sets.max(0)) if len(sets) else np.array([], int)
    if ended.any() and len(varies):
        some = ended.any(1)
        b, error = fit_hazards(sets[:, varies].astype(float), at_risk[::-1].cumsum(0)[::-1][some], ended[some])
        fitted = {int(i): (float(np.exp(b[k])), float(error[k])) for k, i in enumerate(varies)}
    found = [(name, totals[0][i], totals[1][i], *fitted.get(i, (None, None))) for i, name in enumerate(names)]
    return rows.sparkSession.createDataFrame(found, "predictor string, periods bigint, ended bigint, hazard_ratio double, std_error double")
