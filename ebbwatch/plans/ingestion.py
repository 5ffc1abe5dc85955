"""Raw data ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count

from ebbwatch.jobs import ingest
from ebbwatch.operators.events import churn_flag, clean_events, label_events
from ebbwatch.plans import shared_sql as sql
from ebbwatch.runtime import scratch_path
from ebbwatch.sources.archive import restore_feature_files, restore_log_files
from ebbwatch.sources.feature_tables import CSV_HEADER
from ebbwatch.sources.json_log import read_log
from ebbwatch.sources.tables import read_events


def event_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw JSON log into a typed table, quarantining lines that fail to parse."""
    return ingest.ingest_log(
        spark,
        restore_log_files(spark, data_dir),
        table_path=scratch_path(spark, "events"),
        quarantine_path=scratch_path(spark, "quarantine"),
    )


TYPED_LOG_SQL = f"SELECT * FROM {sql.PARSED_LOG}"


def feature_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feature CSV files with differing page columns into one validated table."""
    table = ingest.ingest_feature_files(
        spark,
        restore_feature_files(spark, data_dir),
        table_path=scratch_path(spark, "features"),
        quarantine_path=scratch_path(spark, "quarantine"),
    )
    return table.rows.select("user_id", "churn", array(*table.names).alias("features"))


TYPED_FEATURE_FILES_SQL = rf"""
WITH lines AS (SELECT *, string_split(line, ',') AS cells FROM feature_lines),
headers AS (
    SELECT file_name, cells AS names FROM lines
    WHERE line_no = 1 AND cells[1:9] = {list(CSV_HEADER.values())}
        AND len(list_distinct(cells)) = len(cells)
),
pages AS (SELECT list_sort(list_distinct(flatten(list(names[10:])))) AS pages FROM headers)
SELECT cells[1] AS user_id, cells[2]::INT AS churn,
    [
        if(name IN names, nullif(cells[list_position(names, name)], '')::DOUBLE, 0)
        FOR name IN names[3:9] || pages
    ] AS features
FROM lines JOIN headers USING (file_name), pages
WHERE len(cells) = len(names)
    AND regexp_full_match(line, '[^,]+,[01](,([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?)*')"""


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events with each user's churn label and a formatted UTC timestamp."""
    return label_events(read_events(spark, data_dir))


LABELLED_EVENTS_SQL = f"""{sql.WITH_EVENTS}
SELECT {sql.EVENT_FIELDS}, churn, strftime({sql.EVENT_TIME}, '%Y-%m-%d %H:%M:%S') AS date_time
FROM events"""


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 1% user sample, stratified by cohort, as a raw log and summarise it per user."""
    path = scratch_path(spark, "log-sample")
    ingest.write_log_sample(read_events(spark, data_dir), path)
    sample = clean_events(read_log(spark, path))
    return sample.groupBy("user_id").agg(
        churn_flag().alias("churn"), count("*").alias("events")
    )
