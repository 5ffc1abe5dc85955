"""Point-in-time training snapshots, labelled by whether the user churned after the cutoff.

Full-history features leak the label and inflate model metrics, because churners' counts stop
growing when they leave. Snapshot features use only data from before the cutoff, so they measure
whether churn can be predicted in advance.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    unix_millis,
    when,
)

from ebbwatch.functions.times import DAY_MS, midnight_ms, utc_date
from ebbwatch.operators.events import first_cancellations, filter_timestamped
from ebbwatch.operators.features import (
    FeatureTable,
    finalize_features,
    merge_partial_aggregates,
    sightings,
    compute_partial_aggregates,
)
from ebbwatch.schemas import STANDARD_PAGES, Vocabulary


def available_at_ms() -> Column:
    """Return when an event became available: the later of its event time and ingestion time."""
    return greatest("ts_ms", unix_millis("received_at"))


def build_training_snapshots(
    events: DataFrame,
    cutoffs: Sequence[date],
    available_ms: Column,
    horizon_days: int = 14,
    pages: Vocabulary = STANDARD_PAGES,
) -> FeatureTable:
    """Build one row per ``cutoff`` (00:00 UTC) and user who was seen but had not cancelled by then.

    Features use the events whose ``available_ms`` is before the cutoff. ``churn`` is 1 for a
    cancellation within the horizon. Each event is aggregated once, under the first cutoff at which
    it is available; only the partial aggregates are replicated to later cutoffs.
    """
    cutoffs_ms = sorted({midnight_ms(day) for day in cutoffs})
    first_cutoff = coalesce(*[when(available_ms < ms, ms) for ms in cutoffs_ms]).cast(
        "bigint"
    )
    available_events = (
        filter_timestamped(events)
        .where(available_ms < cutoffs_ms[-1])
        .withColumn("since_ms", first_cutoff)
    )

    period_keys = ["user_id", "since_ms"]
    first_seen = (
        sightings(available_events, period_keys)
        .groupBy("user_id", "is_song", "item")
        .agg(F.min("since_ms").alias("since_ms"))
    )
    cutoff = col("cutoff_ms")
    cancel_ms = col("cancel_ms")
    partials = (
        compute_partial_aggregates(available_events, first_seen, pages, period_keys)
        .withColumn("cutoff_ms", explode(lit(cutoffs_ms).cast("array<bigint>")))
        .where(cutoff >= col("since_ms"))
    )
    table = finalize_features(
        merge_partial_aggregates(partials, pages, ["user_id", "cutoff_ms"]), pages
    )

    cancels_in_horizon = cancel_ms.isNotNull() & (
        cancel_ms < cutoff + horizon_days * DAY_MS
    )
    return table.with_rows(
        table.rows.join(first_cancellations(events), "user_id", "left")
        .where(cancel_ms.isNull() | (cancel_ms >= cutoff))
        .select(
            utc_date(cutoff).alias("cutoff"),
            "user_id",
            cancels_in_horizon.cast("int").alias("churn"),
            *table.names,
        )
    )
