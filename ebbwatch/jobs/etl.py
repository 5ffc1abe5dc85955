"""ETL job that builds three reports and the feature table from a raw log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.filesystem import require_disjoint_paths, require_replaceable
from ebbwatch.operators import reports
from ebbwatch.operators.audits import reconcile_outputs
from ebbwatch.operators.events import clean_events
from ebbwatch.operators.features import build_features
from ebbwatch.rules import DEFAULT_RULES, ChurnRules
from ebbwatch.runtime import run_concurrently, temporary_table
from ebbwatch.sources.csv_files import LEVEL_REPORT, PAGE_REPORT, SONG_REPORT
from ebbwatch.sources.feature_tables import read_feature_table, write_feature_csv
from ebbwatch.sources.json_log import read_log


class EtlOutputs(NamedTuple):
    """The four output paths. Each is written as a directory of CSV files with headers."""

    level_report: str
    page_report: str
    song_report: str
    features: str

    @classmethod
    def under(cls, base_dir: str) -> "EtlOutputs":
        return cls(*[f"{base_dir}/{name}" for name in cls._fields])


def run_etl(
    spark: SparkSession,
    log_path: str,
    outputs: EtlOutputs,
    rules: ChurnRules = DEFAULT_RULES,
) -> None:
    """Build the four outputs from JSON-lines files, overwriting any previous outputs.

    Malformed lines and rows missing a user or session are dropped. Parsing is the most expensive
    step, so it runs once into a columnar table from which each output reads only what it needs.
    """
    require_disjoint_paths(spark, [log_path, *outputs])
    parsed = clean_events(read_log(spark, log_path), rules).drop("ts_ms", "gender")
    with temporary_table(parsed, "events") as events:
        write_outputs(events, outputs)


def write_outputs(events: DataFrame, outputs: EtlOutputs) -> None:
    """Write the three reports and the feature table from cleaned events.

    Fails before writing anything if a path is not safe to overwrite or there are too many pages.
    """
    require_replaceable(events.sparkSession, outputs)
    feature_table = build_features(events)

    def write_features_and_song_report() -> None:
        # Counting distinct songs is the largest shuffle, so the song report reuses the features.
        with temporary_table(feature_table.wide(), "features") as user_features:
            write_feature_csv(feature_table.with_rows(user_features), outputs.features)
            SONG_REPORT.write(reports.song_report(user_features), outputs.song_report)

    run_concurrently(
        events.sparkSession,
        [
            write_features_and_song_report,
            lambda: LEVEL_REPORT.write(
                reports.level_report(events), outputs.level_report
            ),
            lambda: PAGE_REPORT.write(reports.page_report(events), outputs.page_report),
        ],
    )


def reconcile(
    spark: SparkSession, outputs: EtlOutputs, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Check that the four outputs are consistent with each other, using only the written files."""
    return reconcile_outputs(
        LEVEL_REPORT.read(spark, outputs.level_report),
        PAGE_REPORT.read(spark, outputs.page_report),
        SONG_REPORT.read(spark, outputs.song_report),
        read_feature_table(spark, outputs.features),
        rules,
    )
