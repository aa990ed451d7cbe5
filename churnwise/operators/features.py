"""The modelling table: cohort rows with viewing, engagement and trend features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.functions.columns import collapse_categories, month_key, relative_change
from churnwise.operators.engagement import AVERAGES
from churnwise.operators.sqltext import with_parts
from churnwise.operators.viewing import FEATURES

SHORT = "_7daysbefore"

# Viewing features whose long-to-short change is computed, in output order.
CHANGE_FEATURES = [
    "visit_freq", "percent_android", "percent_ios", "percent_web", "percent_tv", "percent_hd",
    "percent_blockbuster", "percent_login", "percent_binge_watching", "percent_view_exclusive", "view_time_avg",
    "num_shows_avg", "num_videos_blocked_avg", "ads_avg", "ads_click_avg",
]

# Viewing features the model uses as levels and as changes, in model order.
MODEL_VIEWING = [
    "visit_freq", "percent_login", "percent_binge_watching", "percent_view_exclusive", "percent_android",
    "percent_ios", "percent_web", "percent_hd", "view_time_avg", "num_shows_avg", "num_videos_blocked_avg",
    "ads_avg", "ads_click_avg",
]

ENGAGEMENT_FEATURES = [name for name, _ in AVERAGES]

# The 36 predictors of the churn model.
PREDICTORS = [
    "prev_sub", "sub_days", "reg_days",
    *MODEL_VIEWING,
    *[f"{f}_change" for f in MODEL_VIEWING],
    *ENGAGEMENT_FEATURES,
]

# Behaviour features that are 0 for a cohort row without that behaviour.
FILLED_FEATURES = [*FEATURES, *[f + SHORT for f in FEATURES], *ENGAGEMENT_FEATURES]

# Categorical attributes and their baseline level.
CATEGORIES = [("gender", "unknown"), ("age", "unknown"), ("country", "others")]


def feature_table(
    cohort: DataFrame,
    viewing_long: DataFrame,
    viewing_short: DataFrame,
    engagement: DataFrame,
    cfg: RetentionConfig = DEFAULT,
) -> DataFrame:
    """One row per cohort row: cohort attributes, 43 behaviour features and 15 changes.

    The three per-user blocks are left-joined on user_id (one shuffle key
    for all three joins); missing behaviour becomes 0 before the changes
    are taken, so no change is NULL.  ``num_age`` is left as it is.
    """
    t = cohort.join(viewing_long, "user_id", "left").join(viewing_short, "user_id", "left").join(
        engagement, "user_id", "left"
    )
    filled = t.select(
        *[c for c in cohort.columns if c != "last_country"],
        collapse_categories("last_country", cfg.kept_countries).alias("last_country"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FILLED_FEATURES],
    )
    return filled.select(
        "*",
        *[relative_change(f + SHORT, f).alias(f"{f}_change") for f in CHANGE_FEATURES],
        month_key("start_date").alias("start_month"),
    )


def feature_changes(features: DataFrame) -> DataFrame:
    """The fifteen long-to-short relative changes per cohort row."""
    return features.select("user_id", "start_date", *[f"{f}_change" for f in CHANGE_FEATURES])


def model_matrix(features: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Label and the 36 numeric predictors per cohort row, plus a completeness flag.

    ``extra`` names further columns of ``features`` to carry along.
    """
    preds = [F.col(p).cast("double").alias(p) for p in PREDICTORS]
    complete = F.when(F.greatest(*[F.col(p).isNull().cast("int") for p in PREDICTORS]) == 0, 1).otherwise(0)
    return features.select("user_id", "start_date", "churn", *preds, complete.alias("complete"), *(extra or []))


def feature_drift(trained: DataFrame, scored: DataFrame, names: tuple[str, str] = ("june", "july")) -> DataFrame:
    """Per predictor: how its distribution moved between the model matrices of two months.

    Non-NULL values and their mean in each month, and ``distance``: the greatest difference between the shares of values
    that are at most x in the two months, over all x.  Equal values are counted before they are put in order.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(p).alias("predictor"), F.col(p).alias("value")) for p in PREDICTORS))).alias("p")
    months = [matrix.select(pairs, F.lit(k).alias("month")).select("p.*", "month") for k, matrix in enumerate((trained, scored))]
    sides = [F.count_if((F.col("month") == k) & F.col("value").isNotNull()).alias(f"n{k}") for k in (0, 1)]
    # NULL values keep a predictor without any other in the result.  Adding zero makes -0.0 a plain zero.
    counts = months[0].unionAll(months[1]).withColumn("value", F.col("value") + 0.0).groupBy("predictor", "value").agg(*sides)
    totals = counts.groupBy("predictor").agg(
        *(F.sum(f"n{k}").alias(f"{name}_rows") for k, name in enumerate(names)),
        *(F.try_divide(F.sum(F.col(f"n{k}") * F.col("value")), F.sum(f"n{k}")).alias(f"{name}_mean") for k, name in enumerate(names)),
    )
    up_to = Window.partitionBy("predictor").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.sum(f"n{k}").over(up_to), F.col(f"{name}_rows")) for k, name in enumerate(names)]
    apart = counts.join(F.broadcast(totals), "predictor").select("predictor", F.abs(shares[0] - shares[1]).alias("apart"))
    distance = apart.groupBy("predictor").agg(F.max("apart").alias("distance"))
    columns = [f"{name}_{what}" for what in ("rows", "mean") for name in names]
    return totals.join(distance, "predictor").select("predictor", *columns, "distance")


# What a profile says about how its user joined, reads and wants to be written to.
PROFILE_FEATURES = [
    "registration_method", "content_language", "subtitle_language", "qc", "editor", "email_post", "email_video",
    "email_message", "email_comment", "email_newsletter",
]


def with_account_columns(features: DataFrame, profiles: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the PROFILE_FEATURES of each row's user and the credit of its plan, NULL where there is no such profile or plan."""
    credit = plans.select(F.col("id").alias("plan_id"), "credit")
    return features.join(profiles.select("user_id", *PROFILE_FEATURES), "user_id", "left").join(credit, "plan_id", "left")


def category_levels(features: DataFrame) -> DataFrame:
    """Level lists of gender, age band and country: baseline 0, then byte order from 1.

    The distinct values of each attribute are few (a category list), so the
    numbering window over them is small.
    """
    source = {"gender": "gender", "age": "age", "country": "last_country"}
    parts = [
        features.select(F.lit(attr).alias("attribute"), F.col(source[attr]).alias("value"),
                        F.lit(base).alias("_base"))
        for attr, base in CATEGORIES
    ]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    is_base = F.col("value") == F.col("_base")
    w = Window.partitionBy("attribute", is_base).orderBy("value")
    return values.select(
        "attribute", "value", F.when(is_base, F.lit(0)).otherwise(F.row_number().over(w)).cast("int").alias("level")
    )


def index_categories(features: DataFrame) -> DataFrame:
    """Add ``gender_index``, ``age_index`` and ``country_index`` (baseline 0, then byte order).

    A NULL value gets the index after the last level.  The level lists are read from :func:`category_levels`; they hold one row
    per distinct category value, so they are small enough to build Spark ML
    indexers from.
    """
    from pyspark.ml.feature import StringIndexerModel

    levels = category_levels(features).collect()
    out = features
    source = {"gender": "gender", "age": "age", "country": "last_country"}
    for attr, base in CATEGORIES:
        # The baseline is level 0 even where no row has it.
        others = sorted((r for r in levels if r.attribute == attr and r.level and r.value is not None), key=lambda r: r.level)
        labels = [base, *(r.value for r in others)]
        indexer = StringIndexerModel.from_labels(
            labels, inputCol=source[attr], outputCol=f"{attr}_index", handleInvalid="keep"
        )
        out = indexer.transform(out)
    return out


def coverage(features: DataFrame) -> DataFrame:
    """Per channel: cohort rows with any long-window viewing, short-window viewing and engagement.

    Watches how sparse the behaviour features are from run to run.
    """
    any_eng = F.greatest(*[F.col(f) > 0 for f in ENGAGEMENT_FEATURES])
    agg = features.groupBy("sub_method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("visit_freq") > 0).alias("with_viewing_long"),
        F.count_if(F.col("visit_freq" + SHORT) > 0).alias("with_viewing_short"),
        F.count_if(any_eng).alias("with_engagement"),
    )
    return agg.select(
        "*",
        *[(F.col(c) / F.col("rows")).alias(c.replace("with_", "share_"))
          for c in ("with_viewing_long", "with_viewing_short", "with_engagement")],
    )


def feature_means_by_label(matrix: DataFrame) -> DataFrame:
    """Mean, rows and NULL count of every predictor, for churners and stayers.

    One aggregate per label computes all 36 means at once; only its tiny
    result is turned into long form.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, p in enumerate(PREDICTORS):
        aggs += [F.avg(p).alias(f"m{i}"), F.count_if(F.col(p).isNull()).alias(f"n{i}")]
    wide = matrix.groupBy("churn").agg(*aggs)
    stack = ", ".join(f"'{p}', m{i}, n{i}" for i, p in enumerate(PREDICTORS))
    return wide.selectExpr(
        "churn", "rows", f"stack({len(PREDICTORS)}, {stack}) AS (predictor, mean, nulls)"
    ).select("churn", "predictor", "rows", F.col("mean").cast("double").alias("mean"),
             F.col("nulls").cast("bigint").alias("nulls"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests
# --------------------------------------------------------------------------

def _feature_table_part() -> tuple[str, str]:
    long_cols = ", ".join(f"coalesce(v.{f}, 0) AS {f}" for f in FEATURES)
    short_cols = ", ".join(f"coalesce(s.{f}{SHORT}, 0) AS {f}{SHORT}" for f in FEATURES)
    eng_cols = ", ".join(f"coalesce(e.{f}, 0) AS {f}" for f in ENGAGEMENT_FEATURES)
    return ("feature_table", f"""
SELECT c.user_id, c.plan_id, c.start_date, c.end_date, c.sub_method, c.churn, c.sub_days, c.prev_sub, c.reg_days,
  c.gender, c.num_age, c.age, c.rank,
  CASE WHEN c.last_country IN ('gb', 'fr', 'us', 'it', 'kr', 'mx', 'sg', 'ca') THEN c.last_country ELSE 'others' END
    AS last_country,
  {long_cols},
  {short_cols},
  {eng_cols}
FROM labelled_cohort c
LEFT JOIN viewing_long v ON c.user_id = v.user_id
LEFT JOIN viewing_short s ON c.user_id = s.user_id
LEFT JOIN engagement_features e ON c.user_id = e.user_id""")


def _feature_parts():
    from churnwise.operators.cohort import COHORT_PARTS
    from churnwise.operators.engagement import ENGAGEMENT_PARTS
    from churnwise.operators.periods import PERIOD_PARTS
    from churnwise.operators.viewing import VIEWING_PARTS

    return (*PERIOD_PARTS, *COHORT_PARTS, *VIEWING_PARTS, *ENGAGEMENT_PARTS, _feature_table_part())


FEATURE_PARTS = _feature_parts()

_CHANGES = ", ".join(f"({f}{SHORT} - {f}) / ({f} + 0.01) AS {f}_change" for f in CHANGE_FEATURES)
_MATRIX = ("model_matrix", f"""
SELECT user_id, start_date, churn, rank,
  {", ".join(f"CAST({p} AS DOUBLE) AS {p}" for p in PREDICTORS)},
  CASE WHEN {" AND ".join(f"{p} IS NOT NULL" for p in PREDICTORS)} THEN 1 ELSE 0 END AS complete
FROM (SELECT *, {_CHANGES} FROM feature_table) t""")

FEATURE_CHANGES_SQL = with_parts(*FEATURE_PARTS, final=f"""
SELECT user_id, start_date, {_CHANGES} FROM feature_table""")
MODEL_MATRIX_SQL = with_parts(*FEATURE_PARTS, _MATRIX, final=f"""
SELECT user_id, start_date, churn, {", ".join(PREDICTORS)}, complete FROM model_matrix""")
CATEGORY_LEVELS_SQL = with_parts(*FEATURE_PARTS, final="""
SELECT attribute, value,
  CAST(CASE WHEN value = base THEN 0 ELSE row_number() OVER (PARTITION BY attribute, value = base ORDER BY value) END
       AS INT) AS level
FROM (
  SELECT DISTINCT 'gender' AS attribute, gender AS value, 'unknown' AS base FROM feature_table
  UNION SELECT DISTINCT 'age', age, 'unknown' FROM feature_table
  UNION SELECT DISTINCT 'country', last_country, 'others' FROM feature_table
) t""")
FEATURE_MEANS_BY_LABEL_SQL = with_parts(*FEATURE_PARTS, _MATRIX, final="\nUNION ALL\n".join(
    f"SELECT churn, '{p}' AS predictor, count(*) AS rows, avg({p}) AS mean, count(*) FILTER (WHERE {p} IS NULL) "
    f"AS nulls FROM model_matrix GROUP BY churn"
    for p in PREDICTORS
))

COHORT_FEATURE_COVERAGE_SQL = with_parts(*FEATURE_PARTS, final=f"""
SELECT sub_method, count(*) AS rows,
  count(*) FILTER (WHERE visit_freq > 0) AS with_viewing_long,
  count(*) FILTER (WHERE visit_freq_7daysbefore > 0) AS with_viewing_short,
  count(*) FILTER (WHERE {" OR ".join(f"{f} > 0" for f in ENGAGEMENT_FEATURES)}) AS with_engagement,
  (count(*) FILTER (WHERE visit_freq > 0)) / count(*) AS share_viewing_long,
  (count(*) FILTER (WHERE visit_freq_7daysbefore > 0)) / count(*) AS share_viewing_short,
  (count(*) FILTER (WHERE {" OR ".join(f"{f} > 0" for f in ENGAGEMENT_FEATURES)})) / count(*) AS share_engagement
FROM feature_table GROUP BY sub_method""")
