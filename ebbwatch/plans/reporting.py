"""The ETL job, its reports, and the charts built from them."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import charts, etl
from ebbwatch.operators import reports
from ebbwatch.plans import shared_sql as sql
from ebbwatch.runtime import scratch_path
from ebbwatch.sources.archive import restore_log_files
from ebbwatch.sources.csv_files import (
    LEVEL_REPORT,
    PAGE_REPORT,
    SONG_REPORT,
    ReportFormat,
)
from ebbwatch.sources.feature_tables import read_feature_table
from ebbwatch.sources.tables import read_events


def _written(report: DataFrame, report_format: ReportFormat) -> str:
    path = scratch_path(report.sparkSession, "report")
    report_format.write(report, path)
    return path


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the raw log files and return the feature table it wrote."""
    outputs = etl.EtlOutputs.under(scratch_path(spark, "etl"))
    etl.run_etl(spark, restore_log_files(spark, data_dir), outputs)
    return read_feature_table(spark, outputs.features).packed()


RAW_LOG_FEATURES_SQL = sql.with_events(sql.PARSED_LOG) + sql.SELECT_FEATURES


def level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's distinct subscription levels and churn label to CSV and read them back."""
    report = reports.level_report(read_events(spark, data_dir))
    return LEVEL_REPORT.read(spark, _written(report, LEVEL_REPORT))


LEVEL_REPORT_SQL = (
    f"{sql.WITH_EVENTS} SELECT DISTINCT churn, user_id, level FROM events"
)


def page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cohort's share of events per page to one sorted CSV file and read it back."""
    report = reports.page_report(read_events(spark, data_dir))
    return PAGE_REPORT.read(spark, _written(report, PAGE_REPORT))


PAGE_REPORT_SQL = sql.WITH_EVENTS + sql.SELECT_PAGE_REPORT


def song_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listener's cohort and distinct song count (no ID) to CSV and read them back."""
    report = reports.song_report(reports.songs_per_user(read_events(spark, data_dir)))
    return SONG_REPORT.read(spark, _written(report, SONG_REPORT))


SONG_REPORT_SQL = f"""{sql.WITH_EVENTS}
SELECT churn, count(DISTINCT song) AS "count"
FROM events WHERE song IS NOT NULL GROUP BY churn, user_id"""


def page_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page report and return its event counts per page, pivoted by cohort."""
    report = reports.page_report(read_events(spark, data_dir))
    return charts.page_chart(spark, _written(report, PAGE_REPORT))


PAGE_SERIES_SQL = f"""{sql.WITH_EVENTS}
SELECT page, count(*) FILTER (churn = 0) AS retained, count(*) FILTER (churn = 1) AS churned
FROM events GROUP BY page"""


def level_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the level report and return user counts per subscription level, pivoted by cohort."""
    report = reports.level_report(read_events(spark, data_dir))
    return charts.level_chart(spark, _written(report, LEVEL_REPORT))


LEVEL_SERIES_SQL = f"""{sql.WITH_EVENTS}
SELECT level, count(DISTINCT user_id) FILTER (churn = 0) AS retained,
    count(DISTINCT user_id) FILTER (churn = 1) AS churned
FROM events GROUP BY level"""


def song_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-bin histogram of distinct songs per listener for each cohort."""
    song_counts = reports.songs_per_user(read_events(spark, data_dir))
    return reports.song_histogram(reports.song_report(song_counts))


SONG_HISTOGRAM_SQL = f"""
WITH listeners AS (
    SELECT churn, "count" AS n, min(n) OVER cohort AS a, max(n) OVER cohort AS b
    FROM ({SONG_REPORT_SQL}) WINDOW cohort AS (PARTITION BY churn)
)
SELECT churn, bin::INT AS bin, a + bin * (b - a) / 10 AS lo, a + (bin + 1) * (b - a) / 10 AS hi,
    count(*) FILTER (
        10 * (n - a) >= bin * (b - a) AND (10 * (n - a) < (bin + 1) * (b - a) OR bin = 9 OR a = b)
    ) AS users
FROM listeners, range(10) AS bins(bin)
WHERE a < b OR bin = 0
GROUP BY ALL"""


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports and the feature table, then reconcile totals across the output files."""
    outputs = etl.EtlOutputs.under(scratch_path(spark, "etl"))
    etl.write_outputs(read_events(spark, data_dir), outputs)
    return etl.reconcile(spark, outputs)


RECONCILIATION_SQL = f"""{sql.WITH_EVENTS}
SELECT churn,
    count(DISTINCT user_id) AS report_users, report_users AS feature_users,
    count(DISTINCT (user_id, song)) FILTER (song IS NOT NULL) AS report_songs,
    report_songs AS feature_songs,
    count(*) FILTER (page NOT IN {sql.LEAKING_PAGES}) AS report_events,
    report_events AS feature_events,
    true AS agrees
FROM events GROUP BY churn"""
