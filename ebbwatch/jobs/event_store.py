"""A deduplicated table of labelled events, partitioned by UTC date.

Duplicates share an event date, so a batch is compared only with the date partitions it touches.
Only fingerprints are shuffled from those partitions; the batch itself is shuffled once, on write.
A cancellation, by contrast, changes the label across a user's entire history. That backfill is a
separate step, ``relabel``, which can cover many batches; until then, labels are corrected on read.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    greatest,
    grouping,
    pmod,
    rand,
    unix_micros,
    when,
    xxhash64,
)

from ebbwatch.functions.times import utc_date
from ebbwatch.operators.events import churners, with_churn_label
from ebbwatch.operators.skew import (
    fits_broadcast,
    lookup_join,
    hot_key_sample_fraction,
    split_by_hot_keys,
)
from ebbwatch.runtime import (
    collect_bounded,
    create_local_df,
    materialize,
    scratch_scope,
    num_tasks_for,
)
from ebbwatch.schemas import EVENT_COLUMNS
from ebbwatch.sources.store import (
    DATE_COLUMN,
    Snapshot,
    Store,
    TableSpec,
    date_partition_value,
)

EVENTS = TableSpec("events", by_day=True)
CHURNERS = TableSpec("churners")
# Churned users whose earlier events may still be labelled as retained.
PENDING_RELABEL = TableSpec("unrelabelled")

MAX_DAYS = 100_000
FINGERPRINT = "fingerprint"


@dataclass(frozen=True)
class _BatchSummary:
    """Batch statistics that a merge needs before it writes any events.

    Attributes:
        days: Row count per day, in date order.
        first_received_us: The earliest ``received_at``, in microseconds.
        churners: Users with a cancellation in the batch.
        sampled: Sampled ``count`` per fingerprint, used to detect heavily duplicated events.
    """

    days: Counter[str]
    first_received_us: int | None
    churners: DataFrame
    sampled: DataFrame


def merge_delivery(store: Store, delivery_id: str, events: DataFrame) -> bool:
    """Insert a batch's new events, including late arrivals. Return False if already merged.

    Each event keeps the earliest ``received_at`` among its duplicates, regardless of merge order.
    """
    return store.apply_once(delivery_id, partial(_merge, events))


def _merge(events: DataFrame, snapshot: Snapshot) -> None:
    events = events.withColumn(DATE_COLUMN, utc_date(col("ts_ms")))
    with scratch_scope(events.sparkSession):
        summary = _summarise_batch(events)
        batch_churners, day_counts = summary.churners, summary.days
        known_churners = snapshot.read_or_empty(CHURNERS, like=batch_churners)
        new_churners = snapshot.write(
            CHURNERS, batch_churners.join(known_churners, "user_id", "left_anti")
        )

        incoming = events.select(*EVENT_COLUMNS, DATE_COLUMN, "received_at")
        if EVENTS not in snapshot:
            _write_deduplicated(snapshot, incoming, day_counts, summary.sampled)
            return

        snapshot.write(PENDING_RELABEL, new_churners)
        candidates = _find_duplicate_candidates(
            snapshot.read_days(EVENTS, day_counts), incoming
        )
        upserts = _find_upserts(incoming, candidates)
        to_write = upserts.drop("predates_stored")
        # Only an out-of-order batch can predate a stored duplicate; rewrite that date partition.
        later_candidates = candidates.where(
            unix_micros("received_at") > summary.first_received_us
        )
        if later_candidates.count() and (
            rewrite_days := _count_rows_by_day(upserts.where("predates_stored"))
        ):
            stored = snapshot.read_days(EVENTS, rewrite_days).drop("churn")
            to_write, day_counts = to_write.unionByName(
                stored
            ), day_counts + _count_rows_by_day(stored)
            snapshot.forget_days(EVENTS, rewrite_days)
        _write_deduplicated(snapshot, to_write, day_counts, summary.sampled)


def _summarise_batch(events: DataFrame) -> _BatchSummary:
    """Summarise a batch in one scan. The sample has its own grouping set, so the rest is exact."""
    is_sampled = rand(seed=0) < hot_key_sample_fraction(events.sparkSession)
    keys = _with_fingerprint(events).select(
        DATE_COLUMN,
        "is_cancel",
        when(col("is_cancel"), col("user_id")).alias("user_id"),
        when(is_sampled, col(FINGERPRINT)).alias(FINGERPRINT),
        "received_at",
    )
    exact_columns = [DATE_COLUMN, "is_cancel", "user_id"]
    aggregates = keys.groupingSets(
        [exact_columns, [FINGERPRINT]], *exact_columns, FINGERPRINT
    ).agg(
        count("*").alias("count"),
        F.min("received_at").alias("received_at"),
        (grouping(DATE_COLUMN) == 0).alias("is_exact"),
    )
    aggregates = materialize(aggregates, "delivery-summary")

    per_day = aggregates.where("is_exact").groupBy(date_partition_value())
    per_day = per_day.agg(F.sum("count"), unix_micros(F.min("received_at")))
    day_stats = sorted(collect_bounded(per_day, MAX_DAYS, "event days"))
    return _BatchSummary(
        days=Counter({day: row_count for day, row_count, _ in day_stats}),
        first_received_us=min(
            (ts_us for *_, ts_us in day_stats if ts_us is not None), default=None
        ),
        churners=churners(aggregates),
        sampled=aggregates.where(col(FINGERPRINT).isNotNull()).select(
            FINGERPRINT, "count"
        ),
    )


def _write_deduplicated(
    snapshot: Snapshot,
    events: DataFrame,
    day_counts: Counter[str],
    sample_counts: DataFrame,
) -> None:
    """Deduplicate, label and write events. One shuffle co-locates duplicates and clusters by date.

    Days get consecutive ranges sized by ``day_counts``, and the total range is split evenly across
    tasks. An event's fingerprint determines its offset within its day, so a large day spans several
    tasks and small days share one.
    """
    spark = events.sparkSession
    num_tasks = num_tasks_for(spark, day_counts.total())
    day_ranges = zip(
        day_counts,
        day_counts.values(),
        accumulate(day_counts.values(), initial=0),
        strict=False,
    )
    day_ranges = broadcast(
        create_local_df(spark, day_ranges, "day string, size bigint, start bigint")
    )
    position = col("start") + pmod(FINGERPRINT, "size")
    task_id = (position * num_tasks / max(day_counts.total(), 1)).cast("int")

    # A heavily duplicated event would skew one task, so deduplicate hot keys before repartitioning.
    regular_events, hot_events = split_by_hot_keys(
        _with_fingerprint(events), [FINGERPRINT], sample_counts
    )
    combined = regular_events.unionByName(_deduplicate_events(hot_events))
    repartitioned = (
        with_churn_label(combined, snapshot.read(CHURNERS), skewed_like=events)
        .join(day_ranges, date_partition_value() == col("day"), "left")
        .select(*events.columns, "churn", task_id.alias("task"))
        .repartitionById(num_tasks, "task")
    )
    deduplicated = _deduplicate_events(repartitioned).select(*events.columns, "churn")
    snapshot.write(
        EVENTS,
        deduplicated.sortWithinPartitions(DATE_COLUMN, "user_id", "ts_ms"),
        days_together=True,
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    key_columns = [name for name in events.columns if name != "received_at"]
    return events.groupBy(*key_columns).agg(F.min("received_at").alias("received_at"))


def _with_fingerprint(events: DataFrame) -> DataFrame:
    """Add a hash of the event columns. Duplicates always match; distinct events may collide."""
    return events.withColumn(FINGERPRINT, xxhash64(*EVENT_COLUMNS))


def _find_duplicate_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored events whose fingerprint matches an incoming event."""
    stored = _with_fingerprint(stored)
    incoming_keys = _with_fingerprint(incoming).select(FINGERPRINT).distinct()
    matched_keys = stored.select(FINGERPRINT).join(
        incoming_keys, FINGERPRINT, "left_semi"
    )
    candidates = lookup_join(
        stored, materialize(matched_keys, "fingerprints"), [FINGERPRINT], "left_semi"
    )
    return materialize(candidates.select(*EVENT_COLUMNS, "received_at"), "event-copies")


def _find_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming events that are new or were received before their stored duplicate."""
    stored = broadcast(stored) if fits_broadcast(stored) else stored
    join_condition = [incoming[name].eqNullSafe(stored[name]) for name in EVENT_COLUMNS]
    is_stored = stored["user_id"].isNotNull()
    return (
        incoming.join(stored, join_condition, "left")
        .where(~is_stored | (incoming["received_at"] < stored["received_at"]))
        .select(incoming["*"], is_stored.alias("predates_stored"))
    )


def _count_rows_by_day(events: DataFrame) -> Counter[str]:
    """Return the row count per day, in date order."""
    return _collect_day_counts(events.groupBy(DATE_COLUMN).count())


def _collect_day_counts(counts: DataFrame) -> Counter[str]:
    rows = collect_bounded(
        counts.select(date_partition_value(), "count"), MAX_DAYS, "event days"
    )
    return Counter(dict(sorted(rows)))


def relabel(store: Store) -> None:
    """Rewrite the date partitions whose churn labels are stale because a user later cancelled."""
    latest = store.latest()
    if PENDING_RELABEL in latest:
        store.apply_once(f"relabel-after-{latest.number}", _relabel)


def _relabel(snapshot: Snapshot) -> None:
    users = snapshot.read(PENDING_RELABEL)
    if stale_days := _find_stale_days(snapshot.read(EVENTS), users):
        events = _read_in_small_tasks(users.sparkSession, snapshot, stale_days)
        snapshot.forget_days(EVENTS, stale_days)
        snapshot.write(
            EVENTS, _mark_churned(events, users), days_together=fits_broadcast(users)
        )
    snapshot.forget(PENDING_RELABEL)


def _find_stale_days(events: DataFrame, users: DataFrame) -> Counter[str]:
    """Return the total row count of each day on which any of ``users`` is labelled as retained."""
    labels = with_churn_label(
        events.select(DATE_COLUMN, "user_id", col("churn").alias("stored_churn")), users
    )
    is_outdated = bool_or(col("churn") > col("stored_churn"))
    per_day = labels.groupBy(DATE_COLUMN).agg(
        count("*").alias("count"), is_outdated.alias("is_outdated")
    )
    return _collect_day_counts(per_day.where("is_outdated"))


def _read_in_small_tasks(
    spark: SparkSession, snapshot: Snapshot, day_counts: Counter[str]
) -> DataFrame:
    """Read the given date partitions in tasks small enough for the writer to sort in memory.

    Spark spreads each scan over all cores, so days are grouped into scans of one task per core.
    """
    total_rows = day_counts.total()
    num_scans = ceil(
        num_tasks_for(spark, total_rows) / spark.sparkContext.defaultParallelism
    )
    days_by_scan = defaultdict(list)
    for day, offset in zip(
        day_counts, accumulate(day_counts.values(), initial=0), strict=False
    ):
        days_by_scan[offset * num_scans // total_rows].append(day)
    scans = [snapshot.read_days(EVENTS, days) for days in days_by_scan.values()]
    return reduce(DataFrame.union, scans)


def _mark_churned(events: DataFrame, users: DataFrame) -> DataFrame:
    labelled = with_churn_label(
        events.withColumnRenamed("churn", "stored_churn"), users
    )
    return labelled.withColumn("churn", greatest("churn", "stored_churn")).drop(
        "stored_churn"
    )


def read_events(store: Store) -> DataFrame:
    """Read all events with up-to-date labels. Filter on ``event_date`` for partition pruning."""
    snapshot = store.latest()
    events = snapshot.read(EVENTS)
    if PENDING_RELABEL in snapshot:
        events = _mark_churned(events, snapshot.read(PENDING_RELABEL))
    return events.select(*EVENT_COLUMNS, "received_at", "churn", DATE_COLUMN)
