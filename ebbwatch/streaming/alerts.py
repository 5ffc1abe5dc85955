"""Deduplicated cancellation alerts from a stream of cleaned events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.operators.skew import deduplicate_rows
from ebbwatch.schemas import EVENT_TYPES, to_ddl
from ebbwatch.streaming.runner import start

ALERT_COLUMN_TYPES = {
    name: EVENT_TYPES[name] for name in ("user_id", "session_id", "ts_ms", "level")
}


def start_cancellation_alerts(
    events: DataFrame, alerts_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Append one alert per cancellation, in the micro-batch where it first appears.

    Duplicates can arrive arbitrarily late, so the deduplication state never expires. Spark's file
    sink guarantees exactly-once output across restarts.
    """
    alerts = deduplicate_rows(events.where("is_cancel").select(*ALERT_COLUMN_TYPES))
    writer = alerts.writeStream.format("parquet").option("path", alerts_path)
    return start(events.sparkSession, writer, checkpoint_path, every)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(to_ddl(ALERT_COLUMN_TYPES)).parquet(alerts_path)
