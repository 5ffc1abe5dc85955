"""Per-user features and scores, updated incrementally from a stream of cleaned events.

The state holds one small row per user, plus one key for each of a user's distinct songs and
sessions, so the cost of a micro-batch is proportional to its size. There is no watermark: late
events are included and user state never expires.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.jobs.feature_store import upsert_features
from ebbwatch.models.linear import Weights, linear_scores
from ebbwatch.operators.features import build_features
from ebbwatch.schemas import STANDARD_PAGES, Vocabulary
from ebbwatch.sources.store import TOMBSTONE_COLUMN, Snapshot, Store, TableSpec
from ebbwatch.streaming.runner import write_stream_to_store

SCORES_TABLE = TableSpec("scores", key=("user_id", "model"))


def maintain_features(
    events: DataFrame,
    store: Store,
    every: str | None = None,
    pages: Vocabulary = STANDARD_PAGES,
) -> StreamingQuery:
    """Upsert each micro-batch's updated features. Read with ``feature_store.read_features``."""
    features = build_features(events, pages)

    def upsert_batch(updates_df: DataFrame, snapshot: Snapshot) -> None:
        upsert_features(snapshot, features.with_rows(updates_df))

    return write_stream_to_store(features.rows, upsert_batch, store, every)


def maintain_scores(
    events: DataFrame,
    store: Store,
    models: Mapping[str, Weights],
    every: str | None = None,
    pages: Vocabulary = STANDARD_PAGES,
) -> StreamingQuery:
    """Score the users updated by each micro-batch, and write tombstones for churned users.

    The churn label is kept in the streaming state, so later events do not restore a deleted score.
    """
    features = build_features(events, pages)

    def upsert_batch(updates_df: DataFrame, snapshot: Snapshot) -> None:
        scores = linear_scores(features.with_rows(updates_df), models).select(
            "user_id",
            "model",
            "events",
            "probability",
            "prediction",
            (col("churn") == 1).alias(TOMBSTONE_COLUMN),
        )
        snapshot.write(SCORES_TABLE, scores)

    return write_stream_to_store(features.rows, upsert_batch, store, every)


def read_scores(store: Store) -> DataFrame:
    return store.latest().read(SCORES_TABLE)
