"""Data quality checks on raw lines, typed logs and written outputs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    size,
    struct,
    trim,
    try_divide,
    unix_millis,
    when,
)

from ebbwatch.functions import strict_json
from ebbwatch.functions.barrier import evaluate_once
from ebbwatch.functions.numbers import sum_columns, sum_if
from ebbwatch.functions.times import utc_date
from ebbwatch.operators.events import churn_flag, is_cancellation, has_required_keys
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.parsing import STATUSES, parse_lines
from ebbwatch.operators.skew import lookup_join
from ebbwatch.operators.statistics import exact_medians
from ebbwatch.rules import DEFAULT_RULES, ChurnRules
from ebbwatch.runtime import create_local_df, materialize
from ebbwatch.schemas import EVENT_COLUMNS


def cleaning_audit(log: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Return a one-row summary of dropped rows by reason and remaining rows, users and churners."""
    user_id = col("user_id")
    clean_rows = col("clean")
    per_user = log.groupBy(user_id).agg(
        count("*").alias("rows"),
        count_if(has_required_keys()).alias("clean"),
        bool_or(has_required_keys() & is_cancellation(rules)).alias("churned"),
    )
    return per_user.agg(
        coalesce(F.sum("rows"), lit(0)).alias("raw_rows"),
        sum_if(user_id.isNull(), "rows").alias("null_user"),
        sum_if(user_id == "", "rows").alias("empty_user"),
        sum_if(user_id != "", col("rows") - clean_rows).alias("null_session"),
        coalesce(F.sum(clean_rows), lit(0)).alias("clean_rows"),
        count_if(clean_rows > 0).alias("users"),
        count_if("churned").alias("churned_users"),
    )


def audit_lines(archive: DataFrame) -> DataFrame:
    """Count the lines of each raw file by parse status."""
    status_counts = [
        count_if(col("status") == status).alias(status) for status in STATUSES
    ]
    parsed = parse_lines(archive)
    return parsed.groupBy("file_name").agg(
        count("*").alias("total_lines"), *status_counts
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Count lines per top-level field and JSON value type, and infer each field's type.

    A field with a single non-null type keeps it. Mixed numeric types widen to ``decimal``, and
    anything else falls back to ``string``.
    """
    fields = col("fields")
    keys = map_keys(fields)
    # Deduplicate keys within a line, keeping the last value.
    deduplicated = F.filter(
        map_entries(fields),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    counts = (
        lines.select(
            evaluate_once(strict_json.parse_entries(col("line")).alias("parsed"))
        )
        .select(strict_json.get_single_object(col("parsed")).alias("fields"))
        .select(
            inline(when(has_duplicates, deduplicated).otherwise(map_entries(fields)))
        )
        .groupBy(
            strict_json.strip_tag(col("key")).alias("field"),
            strict_json.token_kind(col("value")).alias("kind"),
        )
        .agg(count("*").alias("line_count"))
    )
    observed_types = collect_list("kind").over(Window.partitionBy("field"))
    non_null_types = array_sort(array_remove(observed_types, "null"))
    return counts.withColumn(
        "inferred",
        when(size(non_null_types) == 1, get(non_null_types, 0))
        .when(non_null_types == lit(["decimal", "integer"]), "decimal")
        .otherwise("string"),
    )


def profile_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank, exact distinct and top-value counts in one scan."""
    entries = [
        struct(lit(name).alias("column_name"), _as_text(table, name).alias("value"))
        for name in columns
    ]
    counts = (
        table.select(inline(array(*entries))).groupBy("column_name", "value").count()
    )
    all_columns = create_local_df(
        table.sparkSession, zip(columns), "column_name string"
    )

    value = col("value")
    return (
        counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            sum_if(value.isNull(), "count").alias("null_rows"),
            sum_if(trim(value) == "", "count").alias("blank_rows"),
            count(value).alias("distinct_values"),
            F.max(when(value.isNotNull(), col("count"))).alias("top_rows"),
        )
        .fillna(0)
    )


def _as_text(table: DataFrame, name: str) -> Column:
    """Cast a column to string, preserving equality. Adding zero normalises -0.0 to 0.0."""
    is_double = dict(table.dtypes)[name] == "double"
    return (col(name) + 0.0 if is_double else col(name)).cast("string")


def audit_deliveries(events: DataFrame) -> DataFrame:
    """Count new and redelivered rows by UTC event date and arrival delay in days.

    Each duplicate is counted on its own arrival date. ``arrived_share`` is the cumulative share of
    the event date's rows received, and ``settled_after_days`` is its maximum delay. Events without
    a timestamp are grouped into one row with a null date and delay.
    """
    arrival = col("arrival")
    row_count = col("new_events") + col("resent_rows")
    is_first = arrival == F.min(arrival).over(Window.partitionBy(*EVENT_COLUMNS))
    date_window = Window.partitionBy("event_date")
    cumulative_rows = F.sum(row_count).over(date_window.orderBy("delay_days"))
    return (
        events.groupBy(
            *EVENT_COLUMNS, utc_date(unix_millis("received_at")).alias("arrival")
        )
        .count()
        .withColumns({"is_first": is_first, "event_date": utc_date(col("ts_ms"))})
        .groupBy("event_date", datediff(arrival, "event_date").alias("delay_days"))
        .agg(
            count_if("is_first").alias("new_events"),
            (F.sum("count") - count_if("is_first")).alias("resent_rows"),
        )
        .withColumn(
            "arrived_share", cumulative_rows / F.sum(row_count).over(date_window)
        )
        .withColumn("settled_after_days", F.max("delay_days").over(date_window))
    )


def find_heavy_accounts(events: DataFrame, factor: float = 10) -> DataFrame:
    """Return accounts with at least ``factor`` times their cohort's median event count.

    Shared accounts and bots inflate the features' standard deviations, which can be enough for a
    regularised model to drop every feature.
    """
    users = events.groupBy("user_id").agg(
        churn_flag().alias("churn"), count("*").alias("events")
    )
    users = materialize(users, "user-events")
    medians = exact_medians(users.withColumnRenamed("events", "value"), ["churn"])
    return (
        lookup_join(users, materialize(medians, "median-events"), ["churn"])
        .select(
            *users.columns,
            (col("events") / col("median")).alias("times_median"),
            (col("events") / users.agg(F.sum("events")).scalar()).alias("log_share"),
        )
        .where(col("times_median") >= factor)
    )


def compute_page_drift(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Compare two logs' page distributions. ``drift`` sums to the population stability index."""
    counts = (
        old_events.select("page", lit(False).alias("is_new"))
        .unionByName(new_events.select("page", lit(True).alias("is_new")))
        .where(col("page").isNotNull())
        .groupBy("page")
        .agg(
            count_if(~col("is_new")).alias("old_events"),
            count_if("is_new").alias("new_events"),
        )
    )
    old = col("old_events")
    new = col("new_events")
    old_share = col("old_share")
    new_share = col("new_share")
    totals = counts.agg(
        struct(F.sum(old).alias("old"), F.sum(new).alias("new"))
    ).scalar()
    return counts.select(
        *counts.columns,
        try_divide(old, totals["old"]).alias("old_share"),
        try_divide(new, totals["new"]).alias("new_share"),
        when(old == 0, "new").when(new == 0, "gone").otherwise("kept").alias("status"),
    ).withColumn(
        "drift",
        when(
            col("status") == "kept",
            (new_share - old_share) * F.log(new_share / old_share),
        ),
    )


def reconcile_outputs(
    level_report: DataFrame,
    page_report: DataFrame,
    song_report: DataFrame,
    features: FeatureTable,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile per-cohort user, song and event counts between the reports and feature table."""
    page_total = sum_columns(map(col, features.pages.values())).cast("bigint")
    count_dfs = [
        level_report.groupBy("churn").agg(
            count_distinct("user_id").alias("report_users")
        ),
        song_report.select("churn", col("count").alias("report_songs")),
        page_report.select(
            "churn",
            when(~col("page").isin(*rules.leaking_pages), col("count_s")).alias(
                "report_events"
            ),
        ),
        features.rows.select(
            "churn",
            lit(1).alias("feature_users"),
            col("songs_count").alias("feature_songs"),
            page_total.alias("feature_events"),
        ),
    ]
    pairs = [
        (f"report_{metric}", f"feature_{metric}")
        for metric in ("users", "songs", "events")
    ]
    report_columns, feature_columns = zip(*pairs, strict=True)
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
        .groupBy("churn")
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for pair in pairs
                for name in pair
            ]
        )
        .withColumn("agrees", array(*report_columns) == array(*feature_columns))
    )
