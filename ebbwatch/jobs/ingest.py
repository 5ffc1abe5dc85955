"""Ingest raw files into typed tables, quarantining malformed records instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.filesystem import replacing, require_disjoint_paths, require_replaceable
from ebbwatch.operators import parsing
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.sampling import sample_users_stratified
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import run_concurrently, materialize, store_table, temporary_table
from ebbwatch.sources import json_log
from ebbwatch.sources.feature_files import read_feature_files
from ebbwatch.sources.feature_tables import read_feature_table, write_feature_parquet


def ingest_log(
    spark: SparkSession, log_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Ingest a JSON Lines log into a typed table and quarantine malformed lines unchanged.

    Rows with no user or session are kept. Both outputs are overwritten.
    """
    require_disjoint_paths(spark, [log_path, table_path, quarantine_path])
    require_replaceable(spark, [table_path, quarantine_path])
    parsed_df = parsing.parse_lines(json_log.read_lines(spark, log_path))
    with temporary_table(parsing.clear_parsed_raw_text(parsed_df), "lines") as lines_df:
        events_df = store_table(parsing.select_parsed_events(lines_df), table_path)
        json_log.write_quarantine(lines_df, quarantine_path)
    return events_df


def ingest_feature_files(
    spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str
) -> FeatureTable:
    """Ingest feature CSV files into one typed table and quarantine rejected lines with a reason."""
    require_disjoint_paths(spark, [csv_path, table_path, quarantine_path])
    require_replaceable(spark, [table_path, quarantine_path])
    table, rejected_df = read_feature_files(spark, csv_path)

    def write_quarantine() -> None:
        with replacing(spark, quarantine_path):
            rejected_df.write.mode("overwrite").json(quarantine_path)

    run_concurrently(
        spark, [lambda: write_feature_parquet(table, table_path), write_quarantine]
    )
    return read_feature_table(spark, table_path)


def write_log_sample(events: DataFrame, path: str, one_in: int = 100) -> None:
    """Write all events of a cohort-stratified user sample as a raw log, for exploration."""
    sampled_users = materialize(
        sample_users_stratified(events, one_in).select("user_id"), "sampled-users"
    )
    json_log.write_log(
        lookup_join(events, sampled_users, ["user_id"], "left_semi"), path
    )
