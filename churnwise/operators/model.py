"""Cross-validated churn model: contiguous folds, ten logistic fits, evaluation.

The rows are cut, in user id order, into k consecutive blocks.  For each
block a logistic regression (binomial GLM with logit link, no penalty) is
fitted on the other blocks' complete rows with Spark ML, so every solver
iteration is a distributed aggregation.  Each row is scored by the model
that did not see it.  A row is predicted to churn when its score reaches
the overall churn prevalence.  The threshold uses all labels, the held-out
ones included.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.features import FEATURE_PARTS, PREDICTORS
from churnwise.operators.sqltext import with_parts

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits.


def global_row_number(df: DataFrame, order: list[str], name: str = "row_no") -> DataFrame:
    """A 1-based row number over the whole table in ``order``, without one big task.

    The table is range-partitioned on the full sort key (so even one busy
    key is split across partitions), sorted within partitions and tagged
    with ``monotonically_increasing_id`` (partition index in the high bits,
    position in the low bits).  A reliable checkpoint pins these tags.  The
    per-partition row counts, one row per partition, give each partition's
    offset; that small table is broadcast back.
    """
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over it is small by construction.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return joined.withColumn(name, (F.col("_off") + local + 1).cast("bigint")).drop("_mid", "_part", "_off")


def contiguous_folds(features: DataFrame, k: int = 10) -> DataFrame:
    """Each row's fold: rows in (user_id, rank, start_date) order, row r in fold (k*r - 1) div n.

    Needs n >= k.  ``features`` must carry ``rank``.
    """
    numbered = global_row_number(features, ["user_id", "rank", "start_date"], "_r")
    n = numbered.count()
    if n < k:
        raise ValueError(f"{n} rows cannot fill {k} folds")
    fold = F.floor((F.lit(k) * F.col("_r") - 1) / F.lit(n)).cast("int")
    return numbered.withColumn("fold", fold).drop("_r")


def label_prevalence(features: DataFrame) -> DataFrame:
    """Rows, churned rows and their share."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("churn") == 1).alias("churned")
    ).withColumn("prevalence", F.try_divide(F.col("churned").cast("double"), F.col("rows").cast("double")))


@dataclass
class FoldModel:
    fold: int | None  # None for a model of all rows
    train_rows: int
    predictors: list[str]
    dropped: list[str]
    model: GeneralizedLinearRegressionModel


def _fit_fold(data: DataFrame, fold: int, max_iter: int, tol: float) -> FoldModel | None:
    return fit_rows(data.filter(F.col("fold") != fold), fold, max_iter, tol)


def fit_rows(data: DataFrame, fold: int | None = None, max_iter: int = 25, tol: float = 1e-8) -> FoldModel | None:
    """Fit the churn model on the complete rows of a model matrix; None where there is nothing to learn from."""
    train = data.filter(F.col("complete") == 1)
    # Predictors constant in the training rows, or aliased with earlier
    # ones, carry no information and would make the normal equations
    # singular; they get no coefficient.
    stats = train.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.min(p).alias(f"lo{i}") for i, p in enumerate(PREDICTORS)],
        *[F.max(p).alias(f"hi{i}") for i, p in enumerate(PREDICTORS)],
    ).first()
    rows = stats["_rows"]
    if not rows:
        return None
    varying = [p for i, p in enumerate(PREDICTORS) if stats[f"lo{i}"] != stats[f"hi{i}"]]
    used = _independent_predictors(train, varying)
    if not used:
        return None
    dropped = [p for p in PREDICTORS if p not in used]
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", regParam=0.0, fitIntercept=True, maxIter=max_iter, tol=tol,
        labelCol="label", featuresCol="features", predictionCol="prob_1",
    )
    assembled = _assemble(train, used).withColumn("label", F.col("churn").cast("double"))
    return FoldModel(fold, rows, used, dropped, glm.fit(assembled))


def _independent_predictors(train: DataFrame, candidates: list[str], tol: float = 1e-7) -> list[str]:
    """Keep predictors, in order, that are not linear combinations of those kept before.

    Aliased predictors leave the fitted probabilities unchanged but make the
    normal equations singular.  The correlation matrix of the training rows
    is one distributed pass (Spark ML); the greedy test on it is a small
    matrix on the driver (one row and column per predictor).
    """
    if len(candidates) <= 1:
        return list(candidates)
    matrix = Correlation.corr(_assemble(train, candidates), "features").first()[0].toArray()
    kept: list[int] = []
    for j in range(len(candidates)):
        if not kept:
            kept.append(j)
            continue
        c_kk = matrix[np.ix_(kept, kept)]
        c_kj = matrix[kept, j]
        residual = matrix[j, j] - c_kj @ np.linalg.solve(c_kk, c_kj)
        if residual > tol:
            kept.append(j)
    return [candidates[j] for j in kept]


def _assemble(df: DataFrame, used: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=used, outputCol="features").transform(df)


def out_of_fold_scores(
    data: DataFrame, k: int = 10, max_iter: int = 25, tol: float = 1e-8, parallelism: int = 10
) -> tuple[DataFrame, list[FoldModel]]:
    """Score every row with the model fitted on the other folds.

    ``data`` is the model matrix with a ``fold`` column; it should be
    persisted or written, as each fit scans it.  Rows with a NULL predictor
    are neither used for training nor scored (their scores stay NULL).
    The k fits are independent, so up to ``parallelism`` of them are
    submitted at once and their Spark jobs share the cluster.  The solver
    stops after ``max_iter`` iterations or when coefficients move less
    than ``tol``.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        fitted = list(pool.map(lambda i: _fit_fold(data, i, max_iter, tol), range(k)))
    models: list[FoldModel] = [fm for fm in fitted if fm is not None]
    parts = []
    keep = ["user_id", "start_date", "fold", "churn"]
    for i, fm in enumerate(fitted):
        test = data.filter(F.col("fold") == i)
        if fm is None:
            parts.append(test.select(*keep, F.lit(None).cast("double").alias("prob_1")))
            continue
        scored = fm.model.transform(_assemble(test.filter(F.col("complete") == 1), fm.predictors))
        parts.append(scored.select(*keep, "prob_1"))
        parts.append(test.filter(F.col("complete") != 1).select(*keep, F.lit(None).cast("double").alias("prob_1")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keep, (F.lit(1.0) - F.col("prob_1")).alias("prob_0"), "prob_1"), models


def fold_models_frame(spark, models: list[FoldModel]) -> DataFrame:
    """The fitted models as rows: coefficients by predictor, intercept and fit facts.

    ``converged`` is false where the solver used up its iterations, as it does when the classes separate.
    """
    schema = T.StructType([
        T.StructField("fold", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("dropped_predictors", T.ArrayType(T.StringType())),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
    ])
    rows = [
        (
            fm.fold,
            int(fm.train_rows),
            float(fm.model.intercept),
            {p: float(c) for p, c in zip(fm.predictors, fm.model.coefficients.toArray())},
            fm.dropped,
            int(fm.model.summary.numIterations),
            fm.model.summary.numIterations < fm.model.getMaxIter(),
        )
        for fm in models
    ]
    return spark.createDataFrame(rows, schema)


def fold_stability(models: DataFrame) -> DataFrame:
    """Per predictor: how many fold models use it and the spread of its coefficient across them.

    ``models`` is :func:`fold_models_frame`.  A predictor whose sign flips
    between folds has no stable effect.
    """
    coefs = models.select("fold", F.explode("coefficients").alias("predictor", "coefficient"))
    return coefs.groupBy("predictor").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("coefficient").alias("mean_coefficient"),
        F.stddev("coefficient").alias("std_coefficient"),
        F.min("coefficient").alias("min_coefficient"),
        F.max("coefficient").alias("max_coefficient"),
        F.count_if(F.col("coefficient") > 0).alias("positive_folds"),
    )


def classify_at_prevalence(scores: DataFrame, prevalence: float) -> DataFrame:
    """Predict churn when the score reaches the prevalence (not one half); NULL stays NULL."""
    p = F.col("prob_1")
    predicted = F.when(p.isNull(), F.lit(None)).when(p >= F.lit(prevalence), 1).otherwise(0)
    return scores.withColumn("predicted", predicted.cast("int"))


def confusion_matrix(classified: DataFrame) -> DataFrame:
    """Always four rows: counts by (predicted, actual), rows without a prediction left out."""
    pred, act = F.col("predicted"), F.col("churn")
    cells = classified.agg(
        F.count_if((pred == 0) & (act == 0)).alias("c00"),
        F.count_if((pred == 0) & (act == 1)).alias("c01"),
        F.count_if((pred == 1) & (act == 0)).alias("c10"),
        F.count_if((pred == 1) & (act == 1)).alias("c11"),
    )
    return cells.selectExpr(
        "stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) AS (predicted, actual, n)"
    ).select(F.col("predicted").cast("int"), F.col("actual").cast("int"), F.col("n").cast("bigint"))


def _cells(confusion: DataFrame) -> DataFrame:
    def cell(p: int, a: int):
        return F.coalesce(F.sum(F.when((F.col("predicted") == p) & (F.col("actual") == a), F.col("n"))), F.lit(0))

    return confusion.agg(
        cell(1, 1).alias("tp"), cell(0, 1).alias("fn"), cell(1, 0).alias("fp"), cell(0, 0).alias("tn")
    )


def _metrics(cells: DataFrame) -> DataFrame:
    tp, fn, fp, tn = (F.col(c).cast("double") for c in ("tp", "fn", "fp", "tn"))
    recall = F.try_divide(tp, tp + fn)
    precision = F.try_divide(tp, tp + fp)
    return cells.select(
        "*",
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        recall.alias("recall"),
        precision.alias("precision"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, recall, precision and F1 of the churn class; a zero denominator gives NULL."""
    return _metrics(_cells(confusion)).select("accuracy", "recall", "precision", "f1")


def score_calibration(scores: DataFrame, bands: int = 10) -> DataFrame:
    """Scored rows in equal-width score bands with their mean score and observed churn rate.

    Band b holds scores in [b/bands, (b+1)/bands); a score of 1 falls in the
    top band.  Rows without a score are left out.
    """
    p = F.col("prob_1")
    band = F.least(F.floor(p * bands), F.lit(bands - 1)).cast("int")
    return (
        scores.filter(p.isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(p).alias("mean_score"),
            F.count_if(F.col("churn") == 1).alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("rows"))
    )


def churn_report(classified: DataFrame) -> DataFrame:
    """One row: rows, prevalence, the four confusion counts and the four metrics.

    Computed in a single aggregate over the classified rows (every cohort
    row, scored or not).
    """
    pred, act = F.col("predicted"), F.col("churn")
    agg = classified.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(act == 1).alias("_churned"),
        F.count_if((pred == 1) & (act == 1)).alias("tp"),
        F.count_if((pred == 0) & (act == 1)).alias("fn"),
        F.count_if((pred == 1) & (act == 0)).alias("fp"),
        F.count_if((pred == 0) & (act == 0)).alias("tn"),
    )
    m = _metrics(agg)
    return m.select(
        "rows",
        F.try_divide(F.col("_churned").cast("double"), F.col("rows").cast("double")).alias("prevalence"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fn", "fp", "tn")],
        "accuracy", "recall", "precision", "f1",
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests
# --------------------------------------------------------------------------


CONTIGUOUS_FOLDS_SQL = with_parts(*FEATURE_PARTS, final="""
SELECT user_id, start_date, rank, CAST((10 * r - 1) // n AS INT) AS fold FROM (
  SELECT user_id, start_date, rank, row_number() OVER (ORDER BY user_id, rank, start_date) AS r,
    count(*) OVER () AS n
  FROM feature_table
) t""")
LABEL_PREVALENCE_SQL = with_parts(*FEATURE_PARTS, final="""
SELECT count(*) AS rows, count(*) FILTER (WHERE churn = 1) AS churned,
  (count(*) FILTER (WHERE churn = 1)) / count(*) AS prevalence
FROM feature_table""")
