"""Build chart series from saved reports, so dashboards never need to read the raw log."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import reports
from ebbwatch.sources.csv_files import LEVEL_REPORT, PAGE_REPORT, SONG_REPORT


def page_chart(spark: SparkSession, report_path: str) -> DataFrame:
    """Return event counts per page for retained and churned users."""
    return reports.page_series(PAGE_REPORT.read(spark, report_path))


def level_chart(spark: SparkSession, report_path: str) -> DataFrame:
    """Return retained and churned user counts per subscription level."""
    return reports.level_series(LEVEL_REPORT.read(spark, report_path))


def song_chart(spark: SparkSession, report_path: str) -> DataFrame:
    """Return a histogram of distinct songs per listener for each cohort."""
    return reports.song_histogram(SONG_REPORT.read(spark, report_path))
