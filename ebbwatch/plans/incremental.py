"""Tables initialised from the historical log and updated incrementally from the fresh log."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import event_store, feature_store, report_store
from ebbwatch.operators.reports import compare_page_reports
from ebbwatch.plans import shared_sql as sql
from ebbwatch.runtime import scratch_path
from ebbwatch.sources.archive import split_batches_by_arrival
from ebbwatch.sources.store import DATE_COLUMN, Store
from ebbwatch.sources.tables import read_events


def _read_log_batches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the historical log as one batch, then the fresh log split in two by arrival time."""
    batches = split_batches_by_arrival(
        read_events(spark, data_dir, "fresh_log"), count=2
    )
    fresh_by_id = {
        f"fresh-{number}": events for number, events in enumerate(batches, start=1)
    }
    return {"initial": read_events(spark, data_dir)} | fresh_by_id


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into the feature table, matching a full rebuild from both logs."""
    store = Store(spark, scratch_path(spark, "feature-store"))
    for batch_id, events in _read_log_batches(spark, data_dir).items():
        feature_store.merge_delivery(store, batch_id, events)
    return feature_store.read_features(store).packed()


MERGED_FEATURES_SQL = sql.with_events(sql.BOTH_LOGS) + sql.SELECT_FEATURES


def page_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the page report before and after merging the fresh log.

    Earlier events of newly churned users are reassigned to the churned cohort.
    """
    store = Store(spark, scratch_path(spark, "report-store"))
    report_store.merge_delivery(store, "initial", read_events(spark, data_dir))
    previous_report = report_store.read_report(store)
    report_store.merge_delivery(
        store, "fresh", read_events(spark, data_dir, "fresh_log")
    )
    return compare_page_reports(previous_report, report_store.read_report(store))


REFRESHED_PAGE_REPORT_SQL = f"""
WITH counts AS (
    SELECT page, churn, count_s AS before, 0 AS after
    FROM ({sql.WITH_EVENTS} {sql.SELECT_PAGE_REPORT})
    UNION ALL
    SELECT page, churn, 0, count_s FROM ({sql.with_events(sql.BOTH_LOGS)} {sql.SELECT_PAGE_REPORT})
)
SELECT page, churn, sum(before)::BIGINT AS old_count_s, sum(after)::BIGINT AS count_s,
    (sum(sum(after)) OVER (PARTITION BY page))::BIGINT AS "count",
    sum(after) / sum(sum(after)) OVER (PARTITION BY page) AS prop
FROM counts GROUP BY page, churn"""


def event_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both logs in batches, update churn labels and return the deduplicated events."""
    store = Store(spark, scratch_path(spark, "event-store"))
    for batch_id, events in _read_log_batches(spark, data_dir).items():
        event_store.merge_delivery(store, batch_id, events)
    event_store.relabel(store)
    return event_store.read_events(store).drop(DATE_COLUMN)


DISTINCT_LABELLED_EVENTS_SQL = f"""{sql.with_events(sql.BOTH_LOGS)}
SELECT {sql.EVENT_FIELDS}, make_timestamp(epoch_us(min(received_at))) AS received_at, churn
FROM events GROUP BY {sql.EVENT_FIELDS}, churn"""
