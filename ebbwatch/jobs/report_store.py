"""Maintain the page report incrementally for each delivery, without reprocessing logs.

A cancellation moves all of a user's earlier events to the churned cohort, so besides the report,
the store holds the churners and every delivery's counts per user and page.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, stack

from ebbwatch.operators.events import churners, with_churn_label
from ebbwatch.operators.reports import page_shares
from ebbwatch.operators.skew import lookup_join
from ebbwatch.sources.store import Snapshot, Store, TableSpec, user_bucket_filter


def _aggregate_user_pages(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id", "page").agg(
        F.sum("events").alias("events"), bool_or("is_cancel").alias("is_cancel")
    )


USER_PAGES = TableSpec("user_pages", by_user=True, shrink=_aggregate_user_pages)
CHURNERS = TableSpec("churners", by_user=True)
REPORT = TableSpec("report")


def merge_delivery(store: Store, delivery_id: str, events: DataFrame) -> bool:
    """Merge a delivery and publish the updated report. Return False if it was already merged."""
    return store.apply_once(delivery_id, partial(_merge, events))


def _merge(events: DataFrame, snapshot: Snapshot) -> None:
    add_counts(_aggregate_user_pages(events.withColumn("events", lit(1))), snapshot)


def add_counts(counts: DataFrame, snapshot: Snapshot) -> None:
    """Add counts using existing churn labels, then move new churners' events to the churned cohort.

    Args:
        counts: One row per ``user_id`` and ``page``, with its ``events`` and ``is_cancel``.
    """
    counts = snapshot.write(USER_PAGES, counts)
    delivery_churners = churners(counts)
    known_churners = snapshot.read_or_empty(
        CHURNERS, like=delivery_churners, slots=user_bucket_filter(counts)
    )
    new_churners = snapshot.write(
        CHURNERS, delivery_churners.join(known_churners, "user_id", "left_anti")
    )

    labelled_counts = with_churn_label(counts, known_churners)
    history = snapshot.read(USER_PAGES, user_bucket_filter(new_churners))
    cohort_deltas = stack(lit(2), lit(0), -col("events"), lit(1), col("events"))
    adjustments = lookup_join(history, new_churners, ["user_id"], "left_semi").select(
        "page", cohort_deltas.alias("churn", "events")
    )
    add_to_report(
        adjustments.unionByName(labelled_counts.select(*adjustments.columns)), snapshot
    )


def add_to_report(deltas: DataFrame, snapshot: Snapshot) -> None:
    """Apply ``events`` deltas per ``page`` and ``churn``, and publish the updated report."""
    if REPORT in snapshot:
        previous_report = snapshot.read(REPORT).withColumnRenamed("count_s", "events")
        deltas = deltas.unionByName(previous_report.select(*deltas.columns))
    snapshot.replace(REPORT, page_shares(deltas))


def read_report(store: Store) -> DataFrame:
    """Read the report from the latest snapshot. Later deliveries do not affect the result."""
    return store.latest().read(REPORT)
