"""Approximate aggregates from bounded-size sketches, for when exact counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from ebbwatch.functions.times import utc_date
from ebbwatch.operators.events import labelled_counts
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.statistics import feature_values

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _hash_column(name: str) -> Column:
    """Hash non-null values, because HLL sketches skip the empty string, a valid song title."""
    return when(col(name).isNotNull(), xxhash64(name)).alias(name)


def estimate_user_distincts(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct songs and sessions per user, in a single shuffle."""

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS))

    return (
        events.select("user_id", "session_id", _hash_column("song"))
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            estimate_distinct("song").alias("songs_estimate"),
            estimate_distinct("session_id").alias("sessions_estimate"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the exact event count and an HLL sketch of users per cohort and UTC day.

    Events whose timestamp is null or over 100 million days from the Unix epoch are excluded.
    """
    return (
        labelled_counts(events, utc_date(col("ts_ms")).alias("activity_date"))
        .where(col("activity_date").isNotNull())
        .groupBy("churn", "activity_date")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def active_users(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate active users over trailing windows ending on each day, without rescanning events."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy("churn", date_add("activity_date", age).alias("activity_date"))
        .agg(F.sum(when(age == 0, col("events"))).alias("events"), *estimates)
        .where(col("events").isNotNull())
    )


def feature_percentiles(
    table: FeatureTable, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each feature's non-null values per cohort."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        feature_values(table)
        .groupBy("churn", "feature")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("estimate"),
            lit(list(percentiles)).alias("pct"),
        )
        .select("churn", "feature", "n", inline(arrays_zip("pct", "estimate")))
        .select("churn", "feature", "pct", "n", "estimate")
    )
