"""Helpers for scratch space, caching, concurrency and safe data transfer to and from the driver."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.filesystem import Location, replacing

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
CONCURRENCY_SETTING = "spark.ebbwatch.concurrentJobs"
DEFAULT_CONCURRENCY = 8
TASK_ROWS_SETTING = "spark.ebbwatch.taskRows"
DEFAULT_TASK_ROWS = 500_000

_scratch_dirs: dict[tuple[str, str], str] = {}
_scratch_dir_lock = threading.Lock()
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class RowLimitExceededError(ValueError):
    """Raised when a DataFrame that must fit in driver memory exceeds its row limit."""


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def state_partitions(spark: SparkSession) -> int:
    """Return the partition count for buckets and stream state, which Spark cannot coalesce later.

    Uses the session's shuffle partitions, or one partition per core if unset in local mode.
    """
    if _is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return shuffle_partitions(spark)


def num_tasks_for(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and bounds the number of rows per task."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, ceil(rows / rows_per_task))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ebbwatch-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on JVM exit."""
    with _scratch_dir_lock:
        shared_dir = get_shared_dir(spark)
        key = (shared_dir, spark.sparkContext.applicationId)
        if key not in _scratch_dirs:
            scratch_dir = f"{shared_dir.rstrip('/')}/ebbwatch-{uuid.uuid4().hex}"
            Location(spark, scratch_dir).create_until_exit()
            _scratch_dirs[key] = scratch_dir
    return f"{_scoped_scratch_dir.get() or _scratch_dirs[key]}/{label}-{uuid.uuid4().hex[:12]}"


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet, overwriting any existing table, and read them back."""
    with replacing(rows.sparkSession, path):
        return _written(rows, path, "overwrite")


def _written(rows: DataFrame, path: str, mode: str = "error") -> DataFrame:
    rows.write.parquet(path, mode, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing to a scratch table, which survives executor loss."""
    return _written(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Like ``scratch_path``, but delete the path when the context exits."""
    temp_dir = scratch_path(spark, label)
    with Location(spark, temp_dir).create_for_block():
        yield f"{temp_dir}/data"


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits."""
    with temporary_path(rows.sparkSession, label) as path:
        yield _written(rows, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that this thread created within the context."""
    with temporary_path(spark, "scope") as scope_dir:
        token = _scoped_scratch_dir.set(scope_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _written(build(), path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise rather than truncate if the count exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise RowLimitExceededError(f"more than {limit:,} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. model parameters) without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def max_concurrent_jobs(spark: SparkSession) -> int:
    return int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    pool = ThreadPoolExecutor(max_concurrent_jobs(spark))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
