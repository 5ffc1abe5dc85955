"""Approximate aggregations that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import sketches
from ebbwatch.runtime import scratch_path, store_table
from ebbwatch.sources.tables import read_events, read_history


def approx_user_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct song and session counts per user, in bounded memory at any event volume."""
    return sketches.estimate_user_distincts(read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and 28-day active users per cohort from stored daily sketches."""
    daily_sketches = sketches.daily_user_sketches(read_events(spark, data_dir))
    return sketches.active_users(
        store_table(daily_sketches, scratch_path(spark, "daily-sketches"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of every feature in each cohort."""
    return sketches.feature_percentiles(read_history(spark, data_dir))
