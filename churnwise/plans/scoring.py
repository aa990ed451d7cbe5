"""A churn model that is fitted on one month's cohort, kept, and applied to the running subscribers of another month."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators import features as FT
from churnwise.operators import model as M
from churnwise.plans.workspace import Workspace
from churnwise.sources.sinks import new_run_id, persist_stage

SCORE_COLUMNS = ["user_id", "start_date", "end_date", "sub_method", "churn", "prob_1", "predicted"]


def train_churn_model(month: Workspace, path: str) -> float:
    """Fit the churn model on all cohort rows of a month and save it at ``path``, which must be new.

    Returns the month's churn prevalence, from which on a score counts as churn.
    """
    table = FT.model_matrix(month.features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = M.fit_rows(table)
    finally:
        table.unpersist()
    if fitted is None:
        raise ValueError("the cohort has no rows or no varying predictor to learn from")
    assembler = VectorAssembler(inputCols=fitted.predictors, outputCol="features")
    PipelineModel([assembler, fitted.model]).save(path)
    return month.prevalence_value()


def score_reasons(path: str, trained_on: DataFrame) -> Column:
    """Names of the up to three predictors that raise a row's score most above that of an average row of the training month.

    A predictor raises it by its coefficient times the row's distance from the mean of ``trained_on``, the feature table
    that the model at ``path`` was fitted on.  The strongest comes first, ties in order of their names.
    """
    assembler, model = PipelineModel.load(path).stages
    weights = dict(zip(assembler.getInputCols(), model.coefficients.toArray().tolist()))
    means = FT.model_matrix(trained_on).agg(*(F.avg(p).alias(p) for p in weights)).first()
    raised = [F.struct((F.lit(-b) * (F.col(p) - F.lit(means[p]))).alias("less"), F.lit(p).alias("name")) for p, b in weights.items()]
    return F.slice(F.sort_array(F.filter(F.array(*raised), lambda r: r["less"] < 0)), 1, 3)["name"]


def score_cohort(features: DataFrame, path: str, threshold: float, reasons: Column | None = None) -> DataFrame:
    """Score every row of a feature table with the model saved at ``path``; its own labels play no part.

    ``predicted`` is 1 from ``threshold`` on.  A row that lacks a predictor has neither score nor prediction.
    ``reasons``, a column over the predictors, is added to the result if given.
    """
    if reasons is not None:
        features = features.withColumn("reasons", reasons)
    added = [] if reasons is None else ["reasons"]
    keep = [name for name in SCORE_COLUMNS if name in features.columns and name != "churn"] + added
    rows = FT.model_matrix(features, extra=[name for name in keep if name not in ("user_id", "start_date")])
    scored = PipelineModel.load(path).transform(rows.filter("complete = 1")).select(*keep, "churn", "prob_1")
    missing = rows.filter("complete = 0").select(*keep, "churn", F.lit(None).cast("double").alias("prob_1"))
    return M.classify_at_prevalence(scored.unionByName(missing), threshold).select(*SCORE_COLUMNS, *added)


def score_next_month(trained_on: Workspace, scored: Workspace) -> DataFrame:
    """Fit on one month, score another, and write the scores as a stage table of the second."""
    run_id = new_run_id()
    path = f"{scored.out_dir}/churn_model/run={run_id}"
    threshold = train_churn_model(trained_on, path)
    return persist_stage(score_cohort(scored.features, path, threshold), scored.path("next_month_scores"), run_id)


def reachable_leavers(scores: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """One row per user who is predicted to leave and may be written to, from the likeliest of their scored periods.

    Ties go to the latest end, then the latest start.  A user needs a profile that accepts the newsletter and has an address
    that isn't blank; users may share one.
    """
    rank = F.struct("prob_1", "end_date", "start_date", "reasons")
    leavers = scores.filter("predicted = 1").groupBy("user_id").agg(F.max(rank).alias("s"))
    profiles = user_profiles.filter(F.col("email_newsletter") & F.col("email").rlike(r"\S"))
    joined = leavers.join(profiles.select(F.col("id").alias("user_id"), "email", "content_language"), "user_id")
    return joined.select("user_id", "email", "content_language", "s.end_date", "s.prob_1", "s.reasons")


def contact_list(trained_on: Workspace, scored: Workspace, user_profiles: DataFrame) -> DataFrame:
    """Fit on one month, score another, and write whom to contact as a stage table of the second."""
    run_id = new_run_id()
    path = f"{scored.out_dir}/churn_model/run={run_id}"
    threshold = train_churn_model(trained_on, path)
    scores = score_cohort(scored.features, path, threshold, score_reasons(path, trained_on.features))
    return persist_stage(reachable_leavers(scores, user_profiles), scored.path("retention_contacts"), run_id)
