"""Read and write the raw log, stored as JSON Lines files with one event per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.filesystem import replacing
from ebbwatch.operators.parsing import (
    JSON_FIELDS,
    should_quarantine,
    parse_lines,
    select_parsed_events,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a directory, into a ``line`` column."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as typed rows, skipping malformed lines."""
    return select_parsed_events(parse_lines(read_lines(spark, path)))


def write_log(events: DataFrame, path: str) -> None:
    """Write events in the raw log format, overwriting any existing output."""
    fields = [col(name).alias(field) for name, field in JSON_FIELDS.items()]
    with replacing(events.sparkSession, path):
        events.select(*fields).write.mode("overwrite").json(path)


def write_quarantine(parsed: DataFrame, path: str) -> None:
    """Write malformed lines unchanged, overwriting any existing output."""
    lines = parsed.where(should_quarantine()).select("line")
    with replacing(parsed.sparkSession, path):
        lines.write.mode("overwrite").text(path)
