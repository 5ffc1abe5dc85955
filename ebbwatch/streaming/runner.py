"""Helpers for starting streaming queries, reading file sources and replaying archived data."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbwatch.filesystem import Location
from ebbwatch.operators.events import clean_events
from ebbwatch.rules import DEFAULT_RULES, ChurnRules
from ebbwatch.runtime import PARTITIONS_SETTING, run_concurrently, state_partitions
from ebbwatch.sources.store import Snapshot, Store
from ebbwatch.sources.tables import LOG_SCHEMA

# State never expires, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Split a large backlog into several micro-batches, so that a failure reprocesses only one of them.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFilesPerTrigger": 10_000}

_settings_lock = threading.Lock()


def read_event_stream(
    spark: SparkSession, path: str, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream of cleaned events."""
    reader = spark.readStream.schema(LOG_SCHEMA).options(**FILE_SOURCE_OPTIONS)
    return clean_events(reader.parquet(path), rules)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint.

    Args:
        every: A trigger interval such as ``1 minute``. If None, the query processes all available
            data and then stops, which suits scheduled runs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    partition_settings = {PARTITIONS_SETTING: str(state_partitions(spark))}
    with _use_default_settings(spark, STATE_STORE_SETTINGS | partition_settings):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def write_stream_to_store(
    rows: DataFrame,
    apply_batch: Callable[[DataFrame, Snapshot], None],
    store: Store,
    every: str | None,
) -> StreamingQuery:
    """Apply each micro-batch of new or updated rows to a store exactly once.

    The checkpoint is kept under the store root, so its batch IDs stay in sync with the store's.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply_once(f"batch-{batch_id}", partial(apply_batch, batch_df)):
            # Already committed, but the batch must still be executed to update the streaming state.
            batch_df.write.format("noop").mode("append").save()

    writer = rows.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start(rows.sparkSession, writer, f"{store.root}/_checkpoint", every)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def replay_batches(
    batches: Sequence[DataFrame],
    landing_path: str,
    start_query: Callable[[], StreamingQuery],
    file_format: str = "parquet",
) -> None:
    """Backfill a stream by publishing each batch as files and running the query to completion.

    All batches are first staged in underscore-prefixed directories, which Spark ignores, and then
    published one at a time by renaming.
    """
    spark = batches[0].sparkSession

    def stage_batch(index: int) -> Location:
        path = f"{landing_path}/_{index:06}"
        batches[index].write.save(path, format=file_format)
        return Location(spark, path)

    staging_dirs = run_concurrently(
        spark, [partial(stage_batch, i) for i in range(len(batches))]
    )
    for index, staging_dir in enumerate(staging_dirs):
        staging_dir.move_to(Location(spark, f"{landing_path}/{index:06}"))
        start_query().awaitTermination()
