"""Schemas and readers for a dataset's Parquet tables, and helpers for partitioned writes."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ebbwatch.filesystem import replacing
from ebbwatch.operators.events import clean_events
from ebbwatch.operators.features import FeatureTable
from ebbwatch.schemas import EVENT_TYPES, PROFILE_TYPES, STANDARD_PAGES, to_ddl

LOG_SCHEMA = to_ddl(EVENT_TYPES | {"received_at": "timestamp"})
ARCHIVE_SCHEMA = "file_name string, line_no bigint, line string"
WEIGHTS_SCHEMA = "model string, feature string, weight double"
NODES_SCHEMA = (
    "model string, tree_no bigint, node_no bigint,"
    " feature string, threshold double, churn_share double"
)

TABLE_SCHEMAS = {
    "listen_log": LOG_SCHEMA,
    "fresh_log": LOG_SCHEMA,
    "log_lines": ARCHIVE_SCHEMA,
    "feature_lines": ARCHIVE_SCHEMA,
    "user_history": to_ddl(
        {"user_id": "string", "churn": "int"}
        | PROFILE_TYPES
        | dict.fromkeys(STANDARD_PAGES.values(), "bigint")
    ),
    "score_log": "user_id string, model string, probability double, prediction int, label int",
    "model_weights": WEIGHTS_SCHEMA,
    "model_nodes": NODES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` with its declared schema to skip inference from footers."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_events(
    spark: SparkSession, data_dir: str, table_name: str = "listen_log"
) -> DataFrame:
    """Read a log table and return its cleaned events."""
    return clean_events(read_table(spark, data_dir, table_name))


def read_history(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Read the labelled historical user features."""
    return FeatureTable(read_table(spark, data_dir, "user_history"), STANDARD_PAGES)


def build_partitioned_writer(rows: DataFrame, *by: str) -> DataFrameWriter:
    """Build a partitioned writer that rebalances rows to avoid small or oversized files."""
    return rows.hint("rebalance", *by).write.partitionBy(*by)


def write_partitioned_table(rows: DataFrame, path: str, by: str) -> DataFrame:
    """Write or fully overwrite a Parquet table partitioned by one column, and read it back."""
    writer = build_partitioned_writer(rows, by).option(
        "partitionOverwriteMode", "static"
    )
    with replacing(rows.sparkSession, path):
        writer.mode("overwrite").parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
