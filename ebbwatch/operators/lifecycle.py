"""User lifecycle metrics: acquisition, retention, engagement and churn.

Events are first aggregated to one row per user and day or week, so window partition sizes are
bounded by the date range rather than by a user's event volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    product,
    try_divide,
    unix_millis,
    when,
)

from ebbwatch.functions.numbers import floor_div, sum_if
from ebbwatch.functions.times import DAY_MS, EPOCH, epoch_date, utc_date, utc_monday
from ebbwatch.operators.events import (
    first_cancel_ms,
    first_cancellations,
    filter_timestamped,
)
from ebbwatch.operators.skew import lookup_join
from ebbwatch.rules import PAID, PLAY_PAGE
from ebbwatch.runtime import materialize


def _user_weeks(events: DataFrame) -> DataFrame:
    """Return each user's active weeks, with the weeks of their first event and cancellation."""
    user_window = Window.partitionBy("user_id")
    return (
        filter_timestamped(events)
        .groupBy("user_id", utc_monday(col("ts_ms")).alias("week"))
        .agg(bool_or("is_cancel").alias("cancelled"))
        .select(
            "week",
            F.min("week").over(user_window).alias("start_week"),
            F.min(when(col("cancelled"), col("week")))
            .over(user_window)
            .alias("cancel_week"),
        )
    )


def weekly_churn(events: DataFrame) -> DataFrame:
    """Count active, new and first-time cancelling users per UTC week, with the churn rate."""
    week = col("week")
    return (
        _user_weeks(events)
        .groupBy(week.alias("week_start"))
        .agg(
            count("*").alias("active_users"),
            count_if(week == col("start_week")).alias("new_users"),
            count_if(week == col("cancel_week")).alias("cancelled_users"),
        )
        .withColumn("churn_rate", col("cancelled_users") / col("active_users"))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new users that is active in each later week."""
    weeks_since = floor_div(datediff("week", "start_week"), 7).cast("int")
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("start_week"))
    return (
        _user_weeks(events)
        .groupBy("start_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .select(
            "start_week",
            "weeks_since",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def survival_by_start_plan(events: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of whole days to cancellation, by initial plan (free or paid).

    Users who have not cancelled are censored at the end of the log.
    """
    ts_ms = col("ts_ms")
    start_ms = col("start_ms")
    cancel_ms = col("cancel_ms")
    users = (
        filter_timestamped(events)
        .groupBy("user_id")
        .agg(
            F.min(ts_ms).alias("start_ms"),
            F.min(when(col("level") == PAID, ts_ms)).alias("first_paid_ms"),
            first_cancel_ms().alias("cancel_ms"),
        )
    )
    log_end_ms = events.agg(F.max(ts_ms)).scalar()
    outcomes = (
        users.select(
            start_ms.eqNullSafe(col("first_paid_ms")).alias("started_paid"),
            floor_div(coalesce(cancel_ms, log_end_ms) - start_ms, DAY_MS).alias(
                "tenure_days"
            ),
            cancel_ms,
        )
        .groupBy("started_paid", "tenure_days")
        .agg(
            count(cancel_ms).alias("cancelled"),
            count_if(cancel_ms.isNull()).alias("censored"),
        )
    )
    plan_window = Window.partitionBy("started_paid")
    cancelled = col("cancelled")
    censored = col("censored")
    at_risk = F.sum(cancelled + censored).over(plan_window.orderBy(desc("tenure_days")))
    survival = product(1 - cancelled / col("at_risk")).over(
        plan_window.orderBy("tenure_days")
    )
    return outcomes.select(
        "started_paid", "tenure_days", at_risk.alias("at_risk"), cancelled, censored
    ).withColumn("survival", survival)


def activity_before_cancellation(events: DataFrame) -> DataFrame:
    """Summarise churned users' page activity per 24-hour period before their first cancellation."""
    churner_events = lookup_join(
        filter_timestamped(events).select("user_id", "ts_ms", "page"),
        materialize(first_cancellations(events), "cancellations"),
        ["user_id"],
    )
    ms_to_cancel = col("cancel_ms") - col("ts_ms")
    daily_total = F.sum("events").over(Window.partitionBy("days_before"))
    return (
        churner_events.where(ms_to_cancel > 0)
        .groupBy(floor_div(ms_to_cancel, DAY_MS).alias("days_before"), "page")
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
        .withColumn("day_share", col("events") / daily_total)
    )


def _user_days(events: DataFrame) -> DataFrame:
    """Count plays per user and active UTC day, expressed as days since the Unix epoch."""
    return (
        filter_timestamped(events)
        .groupBy("user_id", floor_div(col("ts_ms"), DAY_MS).alias("day"))
        .agg(count_if(col("page") == PLAY_PAGE).alias("plays"))
    )


def activity_trend(events: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and prior 7-day play counts per user and active day."""
    day = col("day")
    user_window = Window.partitionBy("user_id").orderBy(day)
    plays_7d = F.sum("plays").over(user_window.rangeBetween(-6, 0))
    plays_14d = F.sum("plays").over(user_window.rangeBetween(-13, 0))
    return _user_days(events).select(
        "user_id",
        epoch_date(day).alias("activity_date"),
        "plays",
        plays_7d.alias("plays_7d"),
        (plays_14d - plays_7d).alias("plays_prior_7d"),
        (day - lag(day).over(user_window)).try_cast("int").alias("idle_days"),
    )


def build_engagement_features(
    events: DataFrame, as_of: date | None = None, window_days: int = 28
) -> DataFrame:
    """Build frequency and recency features as of the same UTC date for all users.

    Over the lookback window ending on that date, ``active_day_share`` is the share of days with
    events and ``last_week_play_share`` is the share of plays in the final week.
    ``days_since_active`` is not limited to the window. Later events are ignored, and outlier
    timestamps far in the past fall outside the window.

    Args:
        as_of: Defaults to the latest ``received_at`` date, which client clock skew cannot affect.
    """
    if as_of is None:
        (as_of,) = events.agg(utc_date(unix_millis(F.max("received_at")))).first()
    age = ((as_of or EPOCH) - EPOCH).days - col("day")
    plays = col("plays")
    active_days = count_if(age < window_days)
    window_plays = sum_if(age < window_days, plays)
    return (
        _user_days(events)
        .where(age >= 0)
        .groupBy("user_id")
        .agg(
            (active_days / window_days).alias("active_day_share"),
            try_divide(window_plays, active_days).alias("plays_per_active_day"),
            try_divide(sum_if(age < 7, plays), window_plays).alias(
                "last_week_play_share"
            ),
            F.min(age).alias("days_since_active"),
        )
    )
