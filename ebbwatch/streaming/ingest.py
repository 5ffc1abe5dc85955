"""Streaming ingestion of raw log files into a cleaned event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.filesystem import require_disjoint_paths
from ebbwatch.functions.times import utc_date
from ebbwatch.operators import parsing
from ebbwatch.runtime import temporary_table
from ebbwatch.schemas import EVENT_COLUMNS, EVENT_TYPES, to_ddl
from ebbwatch.sources import json_log
from ebbwatch.sources.tables import build_partitioned_writer
from ebbwatch.streaming.runner import FILE_SOURCE_OPTIONS, start

TABLE_COLUMN_TYPES = EVENT_TYPES | {"event_date": "date"}


def ingest_log_stream(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append cleaned events to a table partitioned by UTC date, and quarantine malformed lines.

    Writes are idempotent: output is also partitioned by batch ID, so a retried micro-batch
    overwrites only its own files. Late events go to their event date's partition, however old.
    """
    require_disjoint_paths(
        spark, [log_path, table_path, quarantine_path, checkpoint_path]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(
            parsing.clear_parsed_raw_text(batch_df), "lines"
        ) as parsed_df:
            events = parsed_df.where(col("status") == "clean").select(
                *EVENT_COLUMNS,
                utc_date(col("ts_ms")).alias("event_date"),
                lit(batch_id).alias("batch"),
            )
            writer = build_partitioned_writer(events, "event_date", "batch")
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(table_path)
            json_log.write_quarantine(parsed_df, f"{quarantine_path}/batch={batch_id}")

    raw_df = spark.readStream.options(**FILE_SOURCE_OPTIONS).text(log_path).toDF("line")
    writer = parsing.parse_lines(raw_df).writeStream.foreachBatch(write_batch)
    return start(spark, writer, checkpoint_path, every)


def read_ingested_events(spark: SparkSession, table_path: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(TABLE_COLUMN_TYPES))
        .parquet(table_path)
        .select(*TABLE_COLUMN_TYPES)
    )
