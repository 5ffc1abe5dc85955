"""Cohort analysis comparing churned and retained users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from ebbwatch.functions.times import utc_date
from ebbwatch.operators.events import (
    churn_flag,
    churners,
    first_cancel_ms,
    labelled_counts,
)
from ebbwatch.operators.reports import page_report, page_series
from ebbwatch.operators.skew import lookup_join
from ebbwatch.rules import PLAN_CHANGES, PLAY_PAGE
from ebbwatch.runtime import materialize


def cancellations_by_user(events: DataFrame) -> DataFrame:
    """Return each churner's first cancellation, their plan then, and the count of later events."""
    ts = col("ts_ms")
    cancellations = (
        events.where("is_cancel")
        .groupBy("user_id")
        .agg(
            count("*").alias("cancel_rows"),
            F.min(ts).alias("cancelled_ms"),
            min_by("level", struct(ts.isNull(), ts, "level_code")).alias("level"),
        )
    )
    materialized = materialize(cancellations, "cancellations")
    return (
        lookup_join(events.select("user_id", ts), materialized, ["user_id"])
        .groupBy(*materialized.columns)
        .agg(count_if(ts > col("cancelled_ms")).alias("events_after"))
    )


def downgrade_labels(events: DataFrame) -> DataFrame:
    """Return per-user downgrade view and submit flags, and the lead time to cancellation."""
    viewed, submitted = (
        col("page").eqNullSafe(page) for page in PLAN_CHANGES["downgrade"]
    )
    first_downgrade_ms = F.min(when(viewed, col("ts_ms")))
    return events.groupBy("user_id").agg(
        churn_flag().alias("churn"),
        F.max(viewed.cast("int")).alias("downgrade"),
        F.max(submitted.cast("int")).alias("submitted"),
        first_downgrade_ms.alias("first_downgrade_ms"),
        (first_cancel_ms() - first_downgrade_ms).alias("lead_ms"),
    )


def churn_rate_cube(events: DataFrame) -> DataFrame:
    """Compute churn rates by gender code and highest plan code. A null code marks a subtotal."""
    users = events.groupBy("user_id").agg(
        churn_flag().alias("churn"),
        F.min("gender_code").alias("gender_code"),
        F.max("level_code").alias("max_level"),
    )
    return users.cube("gender_code", "max_level").agg(
        count("*").alias("users"),
        F.sum("churn").alias("churned_users"),
        avg("churn").alias("churn_rate"),
    )


def action_rates(events: DataFrame) -> DataFrame:
    """Compute each cohort's views of each page per user, per active day and per song played.

    Churners have shorter histories, so only the last two rates are comparable across cohorts.
    """
    exposure = (
        labelled_counts(events, utc_date(col("ts_ms")).alias("day"))
        .groupBy("churn", "user_id")
        .agg(count("day").alias("days"))
        .groupBy("churn")
        .agg(count("*").alias("users"), F.sum("days").alias("active_days"))
    )
    page_counts = (
        page_series(page_report(events))
        .where(col("page").isNotNull())
        .select(
            "page", posexplode(array("retained", "churned")).alias("churn", "events")
        )
    )
    plays = F.sum(when(col("page") == PLAY_PAGE, col("events")))
    return page_counts.join(exposure, "churn").select(
        "churn",
        "page",
        "events",
        try_divide("events", "users").alias("per_user"),
        try_divide("events", "active_days").alias("per_active_day"),
        try_divide("events", plays.over(Window.partitionBy("churn"))).alias("per_song"),
    )


def detect_label_leakage(events: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Flag pages whose visitor churn rate and churner coverage are both at least ``threshold``."""
    total_churners = churners(events).agg(count("*")).scalar()
    leaks_label = (col("churn_rate") >= threshold) & (col("coverage") >= threshold)
    return (
        labelled_counts(events, "page")
        .where(col("page").isNotNull())
        .groupBy("page")
        .agg(
            count("*").alias("visitors"),
            F.sum("churn").alias("churned_visitors"),
            avg("churn").alias("churn_rate"),
        )
        .withColumn("coverage", try_divide("churned_visitors", total_churners))
        .withColumn("leaks", coalesce(leaks_label, lit(False)))
    )
