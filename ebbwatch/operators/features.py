"""Build the feature table, with one row per user.

Features are derived from *partial aggregates*: sums, minima and maxima that can be merged in any
order. Distinct song and session counts are also expressed as sums, by counting deduplicated
(user, song) and (user, session) pairs. No step collects a user's events or songs in one place, and
the same definitions serve the batch table, weekly snapshots, incremental merges and streaming.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    when,
)

from ebbwatch.operators.skew import deduplicate_rows, lookup_join
from ebbwatch.operators.vocabulary import feature_pages
from ebbwatch.runtime import materialize
from ebbwatch.schemas import PROFILE_FEATURES, Vocabulary

# Up to this many pages, one conditional aggregate per page is cheaper than a pivot.
MAX_INLINE_PAGES = 64


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame of ``user_id``, ``churn`` and features, with its feature column metadata.

    Attributes:
        rows: The underlying DataFrame. Only the columns in ``names`` are features.
        pages: Mapping from page name to its count column.
        extras: Feature columns added by ``with_block``.
    """

    rows: DataFrame
    pages: Vocabulary
    extras: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """The feature column names, in model input order."""
        return [*PROFILE_FEATURES, *self.pages.values(), *self.extras]

    def with_rows(self, rows: DataFrame) -> "FeatureTable":
        return replace(self, rows=rows)

    def where(self, condition: Column) -> "FeatureTable":
        return self.with_rows(self.rows.where(condition))

    def with_block(self, features_df: DataFrame) -> "FeatureTable":
        """Left join extra features with one row per ``user_id``. Unmatched users get nulls."""
        new_columns = [name for name in features_df.columns if name != "user_id"]
        conflicts = sorted(set(new_columns) & set(self.rows.columns))
        if conflicts:
            raise ValueError(f"the table already has the columns {conflicts}")
        joined = self.rows.join(features_df, "user_id", "left")
        return FeatureTable(joined, self.pages, (*self.extras, *new_columns))

    def values(self, names: Sequence[str] | None = None) -> list[Column]:
        """Return features cast to double, using 0 for nulls and missing features."""
        available = set(self.names)
        zero = lit(0.0)
        return [
            coalesce(col(name).cast("double"), zero) if name in available else zero
            for name in (self.names if names is None else names)
        ]

    def wide(self) -> DataFrame:
        """Return the user ID, the label and one column per feature."""
        return self.rows.select("user_id", "churn", *self.names)

    def packed(self) -> DataFrame:
        """Return the table with page counts in one array, so the schema is the same for any log."""
        page_counts = (
            array(*self.pages.values()).cast("array<bigint>").alias("page_counts")
        )
        return self.rows.select(
            "user_id", "churn", *PROFILE_FEATURES, page_counts, *self.extras
        )


def build_features(events: DataFrame, pages: Vocabulary | None = None) -> FeatureTable:
    """Build the labelled feature table from batch or streaming events.

    Args:
        pages: The pages to count. Pass a model's vocabulary when scoring or streaming. By default
            the pages are inferred by scanning the events.
    """
    pages = feature_pages(events) if pages is None else pages
    if events.isStreaming:
        # Update mode allows only one aggregation, so deduplicate the user-item pairs instead.
        return finalize_features(
            compute_partial_aggregates(
                events, deduplicate_rows(sightings(events)), pages
            ),
            pages,
        )
    return finalize_features(_aggregate_in_one_scan(events, pages), pages)


def _aggregate_in_one_scan(events: DataFrame, pages: Vocabulary) -> DataFrame:
    """Aggregate each user's events by page, session and song, then roll up to one row per user."""
    page_kind, session_kind, song_kind = range(3)
    counted_page = when(col("page").isin(*pages), col("page"))
    items = array(counted_page, col("session_id").cast("string"), "song")
    specs = [
        spec
        for spec in _aggregate_specs({})
        if spec[0] not in ("songs_count", "session_count")
    ]
    kind, item = col("kind"), col("item")
    by_item = (
        events.select("*", posexplode(items).alias("kind", "item"))
        .where((kind == page_kind) | item.isNotNull())
        .groupBy("user_id", "kind", "item")
        .agg(
            *[
                agg_fn(when(kind == page_kind, expr)).alias(name)
                for name, agg_fn, expr in specs
            ]
        )
    )
    aggs = [agg_fn(name).alias(name) for name, agg_fn, _ in specs] + [
        count_if(kind == song_kind).alias("songs_count"),
        count_if(kind == session_kind).alias("session_count"),
    ]
    if len(pages) <= MAX_INLINE_PAGES:
        page_counts = [
            F.sum(when(item == name, col("events"))).alias(column)
            for name, column in pages.items()
        ]
        return by_item.groupBy("user_id").agg(*aggs, *page_counts)
    entries = collect_list(
        when((kind == page_kind) & item.isNotNull(), struct(item, "events"))
    )
    users = by_item.groupBy("user_id").agg(
        *aggs, map_from_entries(entries).alias("by_page")
    )
    page_counts = [col("by_page")[name].alias(column) for name, column in pages.items()]
    return users.select("*", *page_counts).drop("by_page")


def sightings(events: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Explode each event into one row for its session and one for its song, if present."""

    def item_struct(is_song: bool, name: str) -> Column:
        return struct(
            lit(is_song).alias("is_song"), col(name).cast("string").alias("item")
        )

    items = inline(array(item_struct(False, "session_id"), item_struct(True, "song")))
    return events.select(*keys, items).where(col("item").isNotNull())


def compute_partial_aggregates(
    events: DataFrame,
    new_items: DataFrame,
    pages: Vocabulary,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Compute partial aggregates from events and the songs and sessions not yet counted."""
    if len(pages) > MAX_INLINE_PAGES and not events.isStreaming:
        pivoted = events.groupBy(*keys).pivot("page", list(pages)).count()
        page_counts = pivoted.toDF(*keys, *pages.values())
        return compute_partial_aggregates(events, new_items, {}, keys).join(
            page_counts, list(keys)
        )

    facts = events.select(
        *keys, "is_cancel", "gender_code", "level_code", "length", "page"
    )
    return (
        facts.unionByName(new_items, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[
                agg_fn(expr).alias(name)
                for name, agg_fn, expr in _aggregate_specs(pages)
            ]
        )
    )


def merge_partial_aggregates(
    partials: DataFrame, pages: Vocabulary, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Merge partial aggregates by key."""
    aggs = [agg_fn(name).alias(name) for name, agg_fn, _ in _aggregate_specs(pages)]
    return partials.groupBy(*keys).agg(*aggs)


def finalize_features(partials: DataFrame, pages: Vocabulary) -> FeatureTable:
    """Derive the final features, keeping the partial aggregate columns for later merges."""
    features_df = partials.withColumn(
        "avg_length", try_divide("length_sum", "length_count")
    )
    return FeatureTable(features_df.fillna(0, list(pages.values())), pages)


def _aggregate_specs(
    pages: Vocabulary,
) -> list[tuple[str, Callable[..., Column], Column]]:
    """Return (column name, aggregate function, input expression) for each partial aggregate."""

    def indicator(condition: Column) -> Column:
        return condition.cast("int")

    length, page = col("length"), col("page")
    return [
        ("churn", F.max, indicator(col("is_cancel"))),
        ("events", F.sum, indicator(col("is_cancel").isNotNull())),
        ("gender_code", F.min, col("gender_code")),
        ("max_level", F.max, col("level_code")),
        ("length_sum", F.sum, length),
        ("length_count", F.sum, indicator(length.isNotNull())),
        ("max_length", F.max, length),
        ("min_length", F.min, length),
        ("songs_count", F.sum, indicator(col("is_song").eqNullSafe(True))),
        ("session_count", F.sum, indicator(col("is_song").eqNullSafe(False))),
        *[
            (column, F.sum, indicator(page.eqNullSafe(name)))
            for name, column in pages.items()
        ],
    ]


def page_counts_long(events: DataFrame) -> DataFrame:
    """Return each user's event count and share per page. Scales to any number of pages."""
    counts = materialize(
        events.groupBy("user_id", "page").agg(count("*").alias("page_count")),
        "page-counts",
    )
    totals = materialize(
        counts.groupBy("user_id").agg(F.sum("page_count").alias("events")),
        "user-totals",
    )
    return lookup_join(counts, totals, ["user_id"]).select(
        *counts.columns, (col("page_count") / col("events")).alias("user_share")
    )
