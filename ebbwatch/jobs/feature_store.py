"""A feature table that is updated incrementally with each batch, without rereading any log.

The store holds per-user aggregates, plus the songs and sessions already counted for each user.
Those items grow with the log, so they are sorted by user and bucketed: a merge skips ranges that
contain no user from the batch, and shuffles only the batch.
"""

from functools import partial

from pyspark.sql import Column, DataFrame

from ebbwatch.operators.features import (
    FeatureTable,
    finalize_features,
    merge_partial_aggregates,
    sightings,
    compute_partial_aggregates,
)
from ebbwatch.operators.vocabulary import feature_pages
from ebbwatch.sources.store import Snapshot, Store, TableSpec, user_bucket_filter

FEATURES = TableSpec("features", key=("user_id",), by_user=True)
USER_ITEMS = TableSpec(
    "sightings", bucket_by=("user_id", "is_song", "item"), by_user=True
)

# A hash join's build side cannot spill, so use it only when the whole batch fits in one task.
MAX_HASHED_EVENTS = 1_000_000


def merge_delivery(store: Store, delivery_id: str, events: DataFrame) -> bool:
    """Upsert features for the users in a batch. Return False if it was already merged."""
    return store.apply_once(delivery_id, partial(_merge, events))


def _merge(events: DataFrame, snapshot: Snapshot) -> None:
    pages = dict(
        sorted(
            {**snapshot.properties.get("pages", {}), **feature_pages(events)}.items()
        )
    )
    bucket_filter = user_bucket_filter(events) if FEATURES in snapshot else None
    new_items = snapshot.write(
        USER_ITEMS, _find_new_user_items(events, snapshot, bucket_filter)
    )
    aggregates = compute_partial_aggregates(events, new_items, pages)
    if FEATURES in snapshot:
        users = events.select("user_id").distinct()
        stored = snapshot.read(FEATURES, bucket_filter).join(
            users, "user_id", "left_semi"
        )
        aggregates = merge_partial_aggregates(
            stored.unionByName(aggregates, allowMissingColumns=True), pages
        )
    upsert_features(snapshot, finalize_features(aggregates, pages))


def _find_new_user_items(
    events: DataFrame, snapshot: Snapshot, bucket_filter: Column | None
) -> DataFrame:
    incoming = sightings(events).distinct()
    if USER_ITEMS not in snapshot:
        return incoming
    # A shuffled hash join with the batch as the build side also avoids sorting the history.
    join_hint = "shuffle_hash" if events.count() <= MAX_HASHED_EVENTS else "merge"
    history = snapshot.read(USER_ITEMS, bucket_filter)
    existing_items = history.join(
        incoming.hint(join_hint), incoming.columns, "left_semi"
    )
    return incoming.join(existing_items, incoming.columns, "left_anti")


def upsert_features(snapshot: Snapshot, updates: FeatureTable) -> None:
    snapshot.properties["pages"] = dict(updates.pages)
    snapshot.write(FEATURES, updates.rows)


def read_features(store: Store) -> FeatureTable:
    """Read the current feature table. Counts default to 0 for pages added since a user's last write."""
    snapshot = store.latest()
    return finalize_features(snapshot.read(FEATURES), snapshot.properties["pages"])
