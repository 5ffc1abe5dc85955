"""Backfill helpers that restore archived tables to their source files and batches.

An archive stores raw files as rows of ``file_name``, ``line_no`` and ``line``.
"""

from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_micros

from ebbwatch.functions.numbers import floor_div, seeded_uniform
from ebbwatch.runtime import scratch_path
from ebbwatch.sources.tables import read_table

LINES_PER_PART = 1_000_000


def restore_json_files(archive: DataFrame, path: str) -> None:
    """Write archived JSON lines to a new directory. Lines are independent and need no shuffle."""
    archive.select("line").write.text(path)


def restore_csv_files(
    archive: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived CSV files to a new directory, preserving line order.

    A large file is split into parts, each with the header, so no single task processes all of it.
    """
    lines = archive.withColumn("part", floor_div(col("line_no"), lines_per_part))
    headers = (
        lines.select("file_name", "part")
        .distinct()
        .join(archive.where(col("line_no") == 1), "file_name", "left")
        .fillna({"line_no": 1, "line": ""})
    )
    (
        headers.unionByName(lines.where(col("line_no") != 1))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line")
        .write.partitionBy("file_name", "part")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def restore_log_files(spark: SparkSession, data_dir: str) -> str:
    """Restore a dataset's raw log to a scratch directory and return its path."""
    path = scratch_path(spark, "log-files")
    restore_json_files(read_table(spark, data_dir, "log_lines"), path)
    return path


def restore_feature_files(spark: SparkSession, data_dir: str) -> str:
    """Restore a dataset's feature files to a scratch directory and return its path."""
    path = scratch_path(spark, "feature-files")
    restore_csv_files(read_table(spark, data_dir, "feature_lines"), path)
    return path


def split_batches_by_file(archive: DataFrame, count: int) -> list[DataFrame]:
    """Split an archive into batches by file name. Each line belongs to exactly one batch."""
    batch_id = floor(
        seeded_uniform(col("file_name"), seed=0, purpose="delivery") * count
    )
    return [archive.where(batch_id == i).select("line") for i in range(count)]


def split_batches_by_arrival(log: DataFrame, count: int) -> list[DataFrame]:
    """Split a log into batches covering equal ``received_at`` intervals, oldest first.

    Each row belongs to exactly one batch, provided that ``received_at`` is never null.
    """
    received_at = col("received_at")
    min_us, max_us = log.agg(
        unix_micros(F.min(received_at)), unix_micros(F.max(received_at))
    ).first()
    if min_us is None:
        return [log]
    start = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=min_us)
    step = timedelta(microseconds=(max_us - min_us) // count + 1)
    boundaries = [start + step * i for i in range(count + 1)]
    return [
        log.where((received_at >= lo) & (received_at < hi))
        for lo, hi in pairwise(boundaries)
    ]
