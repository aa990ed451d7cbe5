"""The labelled cohort: subscribers running on the cut-off day.

A period is *running* on day ``d`` when its local start date is before
``d`` and its local end date is on or after ``d`` (local = UTC + offset).
The cohort has one row per (active profile, running monthly period), so a
user with two overlapping periods appears twice.  The churn label is 1 when
the period's local end date is before the horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT, RetentionConfig
from churnwise.functions.columns import (
    age_band,
    age_years,
    blank_to_unknown,
    collapse_categories,
    days_between,
    local_date,
    membership_flag,
)
from churnwise.operators.periods import PERIOD_PARTS
from churnwise.operators.sequence import running_max_before
from churnwise.operators.sqltext import local_day, with_parts

PROFILE_COLUMNS = [
    "user_id", "email", "username", "name", "gender", "regdate", "qc", "staff", "editor", "email_post",
    "email_video", "email_message", "email_comment", "email_newsletter", "last_country", "birth_date_d",
    "registration_method", "content_language", "subtitle_language",
]


def active_subscriber_ids(subscriber_ends: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Users with a paid-to date (calendar day, no offset) after the cut-off, in either store."""
    return (
        subscriber_ends.filter(F.to_date("end_date") > F.lit(cfg.as_of))
        .select("user_id")
        .distinct()
    )


def active_profiles(user_profiles: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Non-staff profiles of active subscribers, renamed for the cohort.

    The id list only filters (a semi join), so profiles are never repeated.
    """
    kept = user_profiles.filter(F.col("staff") == F.lit(False))
    ids = active_ids.select(F.col("user_id").alias("_id"))
    joined = kept.join(ids, kept["id"] == ids["_id"], "left_semi")
    return joined.withColumnRenamed("id", "user_id").withColumnRenamed("created_at", "regdate").select(
        *PROFILE_COLUMNS
    )


def sample_by_id(profiles: DataFrame, pattern: str) -> DataFrame:
    """Profiles whose user id matches a regular expression anywhere (a repeatable sample)."""
    return profiles.filter(F.col("user_id").rlike(pattern))


def running_on(periods: DataFrame, day: dt.date | F.Column, offset_hours: int) -> F.Column:
    d = F.lit(day) if isinstance(day, dt.date) else day
    return (local_date("start_date", offset_hours) < d) & (local_date("end_date", offset_hours) >= d)


def prior_period_count(periods: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Periods per user whose local end date is before the cut-off, any plan or channel."""
    return (
        periods.filter(local_date("end_date", cfg.offset_hours) < F.lit(cfg.as_of))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("prev_sub"))
    )


def active_periods_at(periods: DataFrame, cfg: RetentionConfig = DEFAULT, as_of: dt.date | None = None) -> DataFrame:
    """Point-in-time snapshot: the periods running on ``as_of``."""
    day = as_of or cfg.as_of
    running = periods.filter(running_on(periods, day, cfg.offset_hours))
    return running.select(
        "user_id", "plan_id", "start_date", "end_date", "sub_method", "rank",
        days_between(local_date("start_date", cfg.offset_hours), F.lit(day)).alias("sub_days"),
        membership_flag("plan_id", cfg.yearly_plans).alias("yearly_plan"),
    )


def _labelled(periods: DataFrame, cfg: RetentionConfig) -> DataFrame:
    running = active_periods_at(periods, cfg)
    churn = (local_date("end_date", cfg.offset_hours) < F.lit(cfg.horizon)).cast("int")
    return running.withColumn("churn", churn)


def churn_labels(periods: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Each running period with its churn label; the cancel date plays no part."""
    return _labelled(periods, cfg).select("user_id", "start_date", "end_date", "plan_id", "sub_method", "churn")


COHORT_COLUMNS = [
    "user_id", "plan_id", "start_date", "end_date", "sub_method", "churn", "sub_days", "prev_sub", "reg_days",
    "gender", "num_age", "age", "last_country",
]


def cohort_rows(periods: DataFrame, profiles: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """The labelled cohort with the period rank kept for ordering.

    ``profiles`` are the active profiles (see :func:`active_profiles`).
    """
    monthly = _labelled(periods, cfg).filter(F.col("yearly_plan") == 0)
    if cfg.sample_pattern:
        profiles = sample_by_id(profiles, cfg.sample_pattern)
        monthly = monthly.filter(F.col("user_id").rlike(cfg.sample_pattern))
    prior = prior_period_count(periods, cfg)
    prof = profiles.select("user_id", "regdate", "gender", "birth_date_d", "last_country")
    joined = monthly.join(prof, "user_id", "inner").join(prior, "user_id", "left")
    age = age_years("birth_date_d", cfg.age_day)
    return joined.select(
        "user_id", "plan_id", "start_date", "end_date", "sub_method", "churn", "sub_days",
        F.coalesce(F.col("prev_sub"), F.lit(0)).cast("bigint").alias("prev_sub"),
        days_between(local_date("regdate", cfg.offset_hours), F.lit(cfg.as_of)).alias("reg_days"),
        blank_to_unknown("gender").alias("gender"),
        age.alias("num_age"),
        age_band(age, cfg.age_edges).alias("age"),
        "last_country",
        "rank",
    )


def labelled_cohort(periods: DataFrame, profiles: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Active monthly subscribers on the cut-off day with label, tenure, prior periods and demographics."""
    return cohort_rows(periods, profiles, cfg).select(*COHORT_COLUMNS)


def age_bands(user_profiles: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Age in whole years (rounded up) and its right-closed band, per profile."""
    age = age_years("birth_date_d", cfg.age_day)
    return user_profiles.select(
        F.col("id").alias("user_id"), age.alias("num_age"), age_band(age, cfg.age_edges).alias("age")
    )


def gender_normalised(user_profiles: DataFrame) -> DataFrame:
    """Gender with NULL and empty mapped to 'unknown', per profile."""
    return user_profiles.select(F.col("id").alias("user_id"), blank_to_unknown("gender").alias("gender"))


def country_groups(user_profiles: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Country collapsed to the kept markets and 'others', per profile."""
    return user_profiles.select(
        F.col("id").alias("user_id"), collapse_categories("last_country", cfg.kept_countries).alias("country")
    )


def cohort_without_profile(periods: DataFrame, profiles: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Running monthly periods whose user has no active profile (and so leave the cohort)."""
    monthly = _labelled(periods, cfg).filter(F.col("yearly_plan") == 0)
    missing = monthly.join(profiles.select("user_id"), "user_id", "left_anti")
    return missing.select("user_id", "start_date", "end_date", "sub_method", "churn")


def overlapping_active_periods(periods: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Users with two or more periods running on the cut-off day."""
    running = active_periods_at(periods, cfg)
    return (
        running.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("periods"), F.count_distinct("sub_method").alias("channels"))
        .filter(F.col("periods") >= 2)
    )


def cohort_churn_rates(cohort: DataFrame, cfg: RetentionConfig = DEFAULT) -> DataFrame:
    """Churn rate by channel, plan, age band and country group of the cohort rows."""
    grouped = cohort.withColumn("country", collapse_categories("last_country", cfg.kept_countries)).groupBy(
        "sub_method", "plan_id", "age", "country"
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("churn") == 1).alias("churned")
    ).withColumn("churn_rate", F.col("churned") / F.col("rows"))


def active_subscribers_daily(
    periods: DataFrame, start: dt.date, end: dt.date, cfg: RetentionConfig = DEFAULT
) -> DataFrame:
    """Running periods and distinct subscribers on each day of [start, end].

    Work is linear in the periods, not in periods times days.  Each period
    runs on the days (local start, local end] clipped to the range and
    becomes two events, +1 on its first day and -1 after its last; a running
    sum over the calendar gives the counts.  For distinct subscribers, a
    user's periods are taken in start order and each one contributes only
    the days after the latest end of the user's earlier periods, so the
    user's contributions never overlap and sum to 1 on every day the user is
    running.  The latest earlier end comes from a running maximum that stays
    balanced on users with very many periods.
    """
    ls = local_date("start_date", cfg.offset_hours)
    le = local_date("end_date", cfg.offset_hours)
    origin = F.lit(start)
    first = F.datediff(F.greatest(F.date_add(ls, 1), origin), origin)
    last = F.datediff(F.least(le, F.lit(end)), origin)
    spans = periods.select(
        "user_id", "sub_method", "rank", first.alias("_first"), last.alias("_last")
    ).filter(ls.isNotNull() & le.isNotNull() & (F.col("_first") <= F.col("_last")))

    def events(df: DataFrame, lo: str, hi: str, weights: dict[str, F.Column]) -> DataFrame:
        ups = df.select(F.col(lo).alias("_day"), *[w.alias(k) for k, w in weights.items()])
        downs = df.select((F.col(hi) + 1).alias("_day"), *[(-w).alias(k) for k, w in weights.items()])
        return ups.unionByName(downs)

    one = F.lit(1)
    period_events = events(spans, "_first", "_last", {
        "periods": one,
        "mobile_periods": (F.col("sub_method") == "mobile").cast("int"),
        "web_periods": (F.col("sub_method") == "web").cast("int"),
        "subscribers": F.lit(0),
    })
    # Start order within a user: first day, then last day, then rank (unique),
    # packed into one bigint; day offsets need only as many bits as the range.
    day_bits = ((end - start).days + 2).bit_length()
    rank_bits = 62 - 2 * day_bits
    if rank_bits < 20:
        raise ValueError("date range too long for the packed period order")
    ordered = spans.filter(F.col("user_id").isNotNull()).withColumn(
        "_order",
        F.shiftleft(F.shiftleft(F.col("_first").cast("bigint"), day_bits) + F.col("_last"), rank_bits)
        + F.col("rank"),
    )
    covered = running_max_before(ordered, "user_id", "_order", "_last", "_before")
    fresh = covered.select(
        F.greatest(F.col("_first"), F.coalesce(F.col("_before") + 1, F.col("_first"))).alias("_lo"), "_last"
    ).filter(F.col("_lo") <= F.col("_last"))
    user_events = events(fresh, "_lo", "_last", {
        "periods": F.lit(0), "mobile_periods": F.lit(0), "web_periods": F.lit(0), "subscribers": one,
    })
    cols = ["periods", "subscribers", "mobile_periods", "web_periods"]
    deltas = period_events.unionByName(user_events).groupBy("_day").agg(*[F.sum(c).alias(c) for c in cols])
    spark = periods.sparkSession
    days = (end - start).days + 1
    calendar = spark.range(0, days).select(F.col("id").cast("int").alias("_day"))
    # The calendar and the per-day deltas hold one row per day of the range,
    # so the running sum over them is small by construction.
    joined = F.broadcast(calendar).join(deltas, "_day", "left")
    w = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        F.date_add(origin, F.col("_day")).alias("day"),
        *[F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(w), F.lit(0)).cast("bigint").alias(c) for c in cols],
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests
# --------------------------------------------------------------------------

_ACTIVE_IDS = ("active_subscriber_ids", """
SELECT DISTINCT user_id FROM subscriber_ends WHERE CAST(end_date AS DATE) > DATE '2016-06-15'""")

_ACTIVE_PROFILES = ("active_profiles", """
SELECT id AS user_id, email, username, name, gender, created_at AS regdate, qc, staff, editor, email_post,
  email_video, email_message, email_comment, email_newsletter, last_country, birth_date_d, registration_method,
  content_language, subtitle_language
FROM user_profiles WHERE staff = false AND id IN (SELECT user_id FROM active_subscriber_ids)""")

_PRIOR = ("prior_period_count", f"""
SELECT user_id, count(*) AS prev_sub FROM subscription_periods
WHERE {local_day('end_date')} < DATE '2016-06-15' GROUP BY user_id""")

_RUNNING = ("active_periods_at", f"""
SELECT user_id, plan_id, start_date, end_date, sub_method, rank,
  CAST(DATE '2016-06-15' - {local_day('start_date')} AS BIGINT) AS sub_days,
  CASE WHEN plan_id IN ('19p', '12p', '22p', '24p', '25p') THEN 1 ELSE 0 END AS yearly_plan,
  CAST({local_day('end_date')} < DATE '2016-07-15' AS INT) AS churn
FROM subscription_periods
WHERE {local_day('start_date')} < DATE '2016-06-15' AND {local_day('end_date')} >= DATE '2016-06-15'""")

_AGE = """CAST(ceil((DATE '2016-06-15' - birth_date_d) / 365.0) AS BIGINT)"""


def _band(age: str) -> str:
    return (f"CASE WHEN {age} IS NULL THEN 'unknown' WHEN {age} <= 10 THEN '0-10' WHEN {age} <= 20 THEN '10-20' "
            f"WHEN {age} <= 30 THEN '20-30' WHEN {age} <= 40 THEN '30-40' WHEN {age} <= 50 THEN '40-50' "
            "ELSE '50-inf' END")


_COHORT = ("labelled_cohort", f"""
SELECT r.user_id, r.plan_id, r.start_date, r.end_date, r.sub_method, r.churn, r.sub_days,
  CAST(coalesce(p.prev_sub, 0) AS BIGINT) AS prev_sub,
  CAST(DATE '2016-06-15' - {local_day('a.regdate')} AS BIGINT) AS reg_days,
  CASE WHEN a.gender IS NULL OR a.gender = '' THEN 'unknown' ELSE a.gender END AS gender,
  {_AGE.replace('birth_date_d', 'a.birth_date_d')} AS num_age,
  {_band(_AGE.replace('birth_date_d', 'a.birth_date_d'))} AS age,
  a.last_country, r.rank
FROM active_periods_at r JOIN active_profiles a ON r.user_id = a.user_id
LEFT JOIN prior_period_count p ON r.user_id = p.user_id
WHERE r.yearly_plan = 0""")

_COUNTRY = ("CASE WHEN last_country IN ('gb', 'fr', 'us', 'it', 'kr', 'mx', 'sg', 'ca') THEN last_country "
            "ELSE 'others' END")

COHORT_PARTS = (_ACTIVE_IDS, _ACTIVE_PROFILES, _PRIOR, _RUNNING, _COHORT)

ACTIVE_SUBSCRIBER_IDS_SQL = with_parts(_ACTIVE_IDS, final="SELECT * FROM active_subscriber_ids")
ACTIVE_PROFILES_SQL = with_parts(_ACTIVE_IDS, _ACTIVE_PROFILES, final="SELECT * FROM active_profiles")
AGE_BANDS_SQL = f"SELECT id AS user_id, {_AGE} AS num_age, {_band(_AGE)} AS age FROM user_profiles"
GENDER_NORMALISED_SQL = """
SELECT id AS user_id, CASE WHEN gender IS NULL OR gender = '' THEN 'unknown' ELSE gender END AS gender
FROM user_profiles"""
COUNTRY_GROUPS_SQL = f"SELECT id AS user_id, {_COUNTRY} AS country FROM user_profiles"
SAMPLE_BY_ID_SQL = with_parts(_ACTIVE_IDS, _ACTIVE_PROFILES, final="""
SELECT user_id FROM active_profiles WHERE regexp_matches(user_id, '.*[1|2|3]u')""")

_P = PERIOD_PARTS
_C = (_ACTIVE_IDS, _ACTIVE_PROFILES, _PRIOR, _RUNNING)

PRIOR_PERIOD_COUNT_SQL = with_parts(*_P, _PRIOR, final="SELECT * FROM prior_period_count")
ACTIVE_PERIODS_AT_SQL = with_parts(*_P, _RUNNING, final="""
SELECT user_id, plan_id, start_date, end_date, sub_method, rank, sub_days, yearly_plan FROM active_periods_at""")
CHURN_LABELS_SQL = with_parts(*_P, _RUNNING, final="""
SELECT user_id, start_date, end_date, plan_id, sub_method, churn FROM active_periods_at""")
LABELLED_COHORT_SQL = with_parts(*_P, *_C, _COHORT, final="""
SELECT user_id, plan_id, start_date, end_date, sub_method, churn, sub_days, prev_sub, reg_days, gender, num_age,
  age, last_country FROM labelled_cohort""")
COHORT_WITHOUT_PROFILE_SQL = with_parts(*_P, *_C, final="""
SELECT user_id, start_date, end_date, sub_method, churn FROM active_periods_at
WHERE yearly_plan = 0 AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM active_profiles))""")
OVERLAPPING_ACTIVE_PERIODS_SQL = with_parts(*_P, _RUNNING, final="""
SELECT user_id, count(*) AS periods, count(DISTINCT sub_method) AS channels FROM active_periods_at
GROUP BY user_id HAVING count(*) >= 2""")
COHORT_CHURN_RATES_SQL = with_parts(*_P, *_C, _COHORT, final=f"""
SELECT sub_method, plan_id, age, {_COUNTRY} AS country, count(*) AS rows,
  count(*) FILTER (WHERE churn = 1) AS churned,
  (count(*) FILTER (WHERE churn = 1)) / count(*) AS churn_rate
FROM labelled_cohort GROUP BY ALL""")
ACTIVE_SUBSCRIBERS_DAILY_SQL = with_parts(*_P, final=f"""
SELECT d.day, count(p.user_id IS NOT NULL OR p.sub_method IS NOT NULL OR NULL) AS periods,
  count(DISTINCT p.user_id) AS subscribers,
  count(*) FILTER (WHERE p.sub_method = 'mobile') AS mobile_periods,
  count(*) FILTER (WHERE p.sub_method = 'web') AS web_periods
FROM (SELECT CAST(range AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2016-08-01', INTERVAL 1 DAY)) d
LEFT JOIN subscription_periods p
  ON {local_day('p.start_date')} < d.day AND {local_day('p.end_date')} >= d.day
GROUP BY d.day""")


TENURE_EDGES = (30, 90, 180, 365)


def churn_by_tenure(cohort: DataFrame, edges: tuple[int, ...] = TENURE_EDGES) -> DataFrame:
    """Churn rate of the cohort by tenure band (days of the running period) and prior periods.

    Bands are right-closed ('0-30', '30-90', ... , '365-inf'); prior periods
    are '0', '1' or '2+'.  Reads the label against tenure without a model.
    """
    days = F.col("sub_days")
    band = F.when(days.isNull(), F.lit("unknown"))
    lower = 0
    for edge in edges:
        band = band.when(days <= edge, F.lit(f"{lower}-{edge}"))
        lower = edge
    band = band.otherwise(F.lit(f"{lower}-inf"))
    prior = F.when(F.col("prev_sub") >= 2, F.lit("2+")).otherwise(F.col("prev_sub").cast("string"))
    return (
        cohort.groupBy(band.alias("tenure_band"), prior.alias("prior_periods"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("churn") == 1).alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("rows"))
    )


CHURN_BY_TENURE_SQL = with_parts(*_P, *_C, _COHORT, final="""
SELECT CASE WHEN sub_days IS NULL THEN 'unknown' WHEN sub_days <= 30 THEN '0-30' WHEN sub_days <= 90 THEN '30-90'
            WHEN sub_days <= 180 THEN '90-180' WHEN sub_days <= 365 THEN '180-365' ELSE '365-inf' END AS tenure_band,
  CASE WHEN prev_sub >= 2 THEN '2+' ELSE CAST(prev_sub AS VARCHAR) END AS prior_periods,
  count(*) AS rows, count(*) FILTER (WHERE churn = 1) AS churned,
  (count(*) FILTER (WHERE churn = 1)) / count(*) AS churn_rate
FROM labelled_cohort GROUP BY ALL""")
