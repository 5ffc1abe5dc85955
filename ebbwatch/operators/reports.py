"""Level, page and song reports, and the chart series derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
)

from ebbwatch.functions.numbers import floor_div, sum_if
from ebbwatch.operators.events import churn_flag, labelled_counts


def level_report(events: DataFrame) -> DataFrame:
    """Return each user's distinct plans. An unknown plan counts as a separate value."""
    return labelled_counts(events, "level").select("churn", "user_id", "level")


def page_report(events: DataFrame) -> DataFrame:
    """Count events per page and cohort (``count_s``), with the page total and cohort share."""
    return page_shares(labelled_counts(events, "page"))


def page_shares(counts: DataFrame) -> DataFrame:
    """Build a page report from rows of ``page``, ``churn`` and ``events`` (may be negative)."""
    return (
        counts.groupBy("page", "churn")
        .agg(F.sum("events").alias("count_s"))
        .where(col("count_s") > 0)
        .withColumn("count", F.sum("count_s").over(Window.partitionBy("page")))
        .withColumn("prop", col("count_s") / col("count"))
    )


def compare_page_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add the old counts to the new page report, keeping page-cohort pairs from either report."""
    combined = new.select("page", "churn", "count_s").unionByName(
        old.select("page", "churn", col("count_s").alias("old_count_s")),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy("page", "churn")
        .agg(
            F.sum("old_count_s").alias("old_count_s"), F.sum("count_s").alias("count_s")
        )
        .fillna(0, ["old_count_s", "count_s"])
        .withColumn("count", F.sum("count_s").over(Window.partitionBy("page")))
        .withColumn("prop", try_divide("count_s", "count"))
    )


def songs_per_user(events: DataFrame) -> DataFrame:
    """Return the churn label and distinct song count of each user who listened or cancelled."""
    return (
        events.where(col("song").isNotNull() | col("is_cancel"))
        .groupBy("user_id", "song")
        .agg(churn_flag().alias("churn"))
        .groupBy("user_id")
        .agg(F.max("churn").alias("churn"), count("song").alias("songs_count"))
    )


def song_report(users: DataFrame) -> DataFrame:
    """Return one anonymous row per listener, from ``songs_per_user`` or a feature table."""
    listeners = users.where(col("songs_count") > 0)
    return listeners.select("churn", col("songs_count").alias("count"))


def page_series(report: DataFrame) -> DataFrame:
    """Pivot a page report to one row per page, with an event count column for each cohort."""
    return _pivot_by_cohort(report, "page", col("count_s"))


def level_series(report: DataFrame) -> DataFrame:
    """Pivot a level report to one row per plan. Users with several plans are counted in each."""
    return _pivot_by_cohort(report, "level", lit(1))


def _pivot_by_cohort(report: DataFrame, dimension: str, measure: Column) -> DataFrame:
    return report.groupBy(dimension).agg(
        sum_if(col("churn") == 0, measure).alias("retained"),
        sum_if(col("churn") == 1, measure).alias("churned"),
    )


def song_histogram(report: DataFrame, bins: int = 10) -> DataFrame:
    """Bucket a song report into equal-width bins over each cohort's range, including empty bins.

    The last bin includes its upper bound. A cohort whose counts are all equal gets a single bin.
    """
    # The window stays small: it runs over distinct counts, and n of them need at least n^2/2 plays.
    cohort_window = Window.partitionBy("churn")
    song_count, min_count, count_range, bin_index = map(
        col, ("count", "least", "width", "bin")
    )
    raw_bin = floor_div((song_count - min_count) * bins, greatest(count_range, lit(1)))
    assigned_bin = least(raw_bin, lit(bins - 1))
    return (
        report.groupBy("churn", "count")
        .agg(count("*").alias("users"))
        .withColumn("least", F.min(song_count).over(cohort_window))
        .withColumn("width", F.max(song_count).over(cohort_window) - min_count)
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .where((count_range > 0) | (bin_index == 0))
        .groupBy(
            "churn",
            "bin",
            (min_count + bin_index * count_range / bins).alias("lo"),
            (min_count + (bin_index + 1) * count_range / bins).alias("hi"),
        )
        .agg(sum_if(assigned_bin == bin_index, "users").alias("users"))
    )
