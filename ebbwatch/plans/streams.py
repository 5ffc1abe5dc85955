"""Streaming jobs, backfilled from the archived logs.

Each log is replayed in several batches, and the job resumes from its checkpoint for each batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.jobs.feature_store import read_features
from ebbwatch.jobs.report_store import read_report
from ebbwatch.models.linear import load_weights
from ebbwatch.plans import shared_sql as sql
from ebbwatch.runtime import scratch_path
from ebbwatch.schemas import STANDARD_PAGES
from ebbwatch.sources.archive import split_batches_by_arrival, split_batches_by_file
from ebbwatch.sources.store import Store
from ebbwatch.sources.tables import read_table
from ebbwatch.streaming import alerts, ingest, traffic, users
from ebbwatch.streaming.runner import read_event_stream, replay_batches

NUM_BATCHES = 3


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Store], StreamingQuery],
) -> Store:
    """Replay the full log through a streaming job and return its output store."""
    landing = scratch_path(spark, "landing")
    store = Store(spark, scratch_path(spark, "store"))
    batches = split_batches_by_arrival(
        read_table(spark, data_dir, "listen_log"), NUM_BATCHES
    )
    replay_batches(
        batches, landing, lambda: job(read_event_stream(spark, landing), store)
    )
    return store


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log files as a stream and return the cleaned event table."""
    landing, table_path, quarantine, checkpoint = (
        scratch_path(spark, name)
        for name in ("landing", "events", "quarantine", "checkpoint")
    )
    replay_batches(
        split_batches_by_file(read_table(spark, data_dir, "log_lines"), NUM_BATCHES),
        landing,
        lambda: ingest.ingest_log_stream(
            spark, landing, table_path, quarantine, checkpoint
        ),
        file_format="text",
    )
    return ingest.read_ingested_events(spark, table_path)


DATED_CLEAN_EVENTS_SQL = f"""{sql.with_events(sql.PARSED_LOG)}
SELECT {sql.EVENT_FIELDS}, {sql.EVENT_TIME}::DATE AS event_date FROM events"""


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's churn label and model features on every micro-batch."""
    return read_features(
        _run_backfill(spark, data_dir, users.maintain_features)
    ).packed()


STANDARD_FEATURES_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, churn, {sql.PROFILE_AGGREGATES},
    {sql.sql_list(f"count(*) FILTER (page = '{page}')" for page in STANDARD_PAGES)} AS page_counts
FROM events GROUP BY user_id, churn"""


def stream_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the page report, reclassifying a user's earlier events when they cancel."""
    return read_report(_run_backfill(spark, data_dir, traffic.maintain_page_report))


LIVE_PAGE_REPORT_SQL = sql.WITH_EVENTS + sql.SELECT_PAGE_REPORT


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by hour and page, updating past hours as late events arrive."""
    store = _run_backfill(spark, data_dir, traffic.maintain_hourly_activity)
    return traffic.read_hourly_activity(store)


HOURLY_ACTIVITY_SQL = f"""{sql.WITH_TIMED_EVENTS}
SELECT date_trunc('hour', {sql.EVENT_TIME}) AS hour_start, page, count(*) AS events,
    count(*) FILTER (epoch_us(received_at) > (ts_ms + 3600000) * 1000) AS late_events,
    coalesce(sum(length), 0) AS play_seconds
FROM events GROUP BY ALL"""


def stream_cancel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per cancellation, deduplicated across the historical and fresh logs."""
    landing, table_path, checkpoint = (
        scratch_path(spark, name) for name in ("landing", "alerts", "checkpoint")
    )
    batches = split_batches_by_arrival(
        read_table(spark, data_dir, "listen_log"), NUM_BATCHES - 1
    )
    replay_batches(
        [*batches, read_table(spark, data_dir, "fresh_log")],
        landing,
        lambda: alerts.start_cancellation_alerts(
            read_event_stream(spark, landing), table_path, checkpoint
        ),
    )
    return alerts.read_alerts(spark, table_path)


CANCEL_ALERTS_SQL = f"""{sql.with_events(sql.BOTH_LOGS)}
SELECT DISTINCT user_id, session_id, ts_ms, level FROM events WHERE is_cancel"""


def stream_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live churn scores for retained users with the published logistic models."""
    models = load_weights(read_table(spark, data_dir, "model_weights"))
    job = partial(users.maintain_scores, models=models)
    return users.read_scores(_run_backfill(spark, data_dir, job))


REMAINING_USER_SCORES_SQL = f"""{sql.WITH_EVENTS},
users AS (
    SELECT user_id, count(*) AS events, {sql.PROFILE_AGGREGATES}, {sql.STANDARD_PAGE_COUNTS}
    FROM events WHERE churn = 0 GROUP BY ALL
)
SELECT user_id, model, events, 1 / (1 + exp(-margin)) AS probability,
    (margin > 0)::INT AS prediction
FROM {sql.margins("users")} JOIN users USING (user_id)"""
