"""Real-time traffic metrics from a stream of cleaned events."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.times import is_late, utc_hour
from ebbwatch.jobs.report_store import add_counts
from ebbwatch.operators.events import filter_timestamped
from ebbwatch.runtime import shuffle_partitions
from ebbwatch.sources.store import (
    USER_BUCKET_COLUMN,
    Snapshot,
    Store,
    TableSpec,
    with_user_bucket,
)
from ebbwatch.streaming.runner import write_stream_to_store

HOURLY_TRAFFIC_TABLE = TableSpec("hours", key=("hour_start", "page"))


def maintain_page_report(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update the page report after each micro-batch. Read it with ``report_store.read_report``.

    The store keeps counts per user and page, which each batch looks up for newly churned users.
    """

    def update_report(batch_df: DataFrame, snapshot: Snapshot) -> None:
        add_counts(_sum_user_page_counts(batch_df), snapshot)

    partial_counts = events.select("user_id", "page", "is_cancel").mapInArrow(
        _count_per_batch,
        "user_id string, page string, is_cancel boolean, count_all long",
    )
    return write_stream_to_store(partial_counts, update_report, store, every)


def _count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts to reduce shuffle skew, holding one Arrow batch in memory at a time."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([([], "count_all")]).to_batches()


def _sum_user_page_counts(partial_counts: DataFrame) -> DataFrame:
    """Return one row per user and page, with its event count and a cancellation flag.

    A window's sort is reused by the store's write; a hash aggregate would also need a hash table.
    """
    user_page_window = Window.partitionBy(USER_BUCKET_COLUMN, "user_id", "page")
    repartitioned_df = partial_counts.repartition(
        shuffle_partitions(partial_counts.sparkSession), "user_id"
    )
    return (
        with_user_bucket(repartitioned_df)
        .withColumn(
            "place", row_number().over(user_page_window.orderBy(desc("is_cancel")))
        )
        .withColumn("events", F.sum("count_all").over(user_page_window))
        .where(col("place") == 1)
        .select("user_id", "page", "events", "is_cancel", USER_BUCKET_COLUMN)
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Aggregate events, late arrivals and play time by UTC hour and page (batch or streaming)."""
    return (
        filter_timestamped(events)
        .groupBy(utc_hour(col("ts_ms")).alias("hour_start"), "page")
        .agg(
            count("*").alias("events"),
            count_if(is_late(col("received_at"), col("ts_ms"))).alias("late_events"),
            coalesce(F.sum("length"), lit(0.0)).alias("play_seconds"),
        )
    )


def maintain_hourly_activity(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the hourly aggregates updated by each micro-batch, however late the events are.

    There is no watermark, so state grows by one row per page and hour, regardless of event volume.
    """

    def upsert_batch(updates_df: DataFrame, snapshot: Snapshot) -> None:
        snapshot.write(HOURLY_TRAFFIC_TABLE, updates_df)

    return write_stream_to_store(hourly_activity(events), upsert_batch, store, every)


def read_hourly_activity(store: Store) -> DataFrame:
    return store.latest().read(HOURLY_TRAFFIC_TABLE)
