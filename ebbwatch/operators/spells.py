"""Each user's free and paid periods (spells), derived from the plan recorded on their events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from ebbwatch.functions.numbers import floor_div
from ebbwatch.functions.times import HOUR_MS
from ebbwatch.operators.events import filter_timestamped
from ebbwatch.operators.skew import split_by_hot_keys
from ebbwatch.rules import FREE, PAID
from ebbwatch.runtime import materialize


def plan_spells(events: DataFrame) -> DataFrame:
    """Return one row per spell: a maximal run of a user's consecutive events on the same plan.

    Each spell ends when the next starts. Events on plans other than free or paid are ignored, and
    free sorts before paid when timestamps tie.
    """
    plan_events = (
        filter_timestamped(events)
        .where(col("level").isin(FREE, PAID))
        .select("user_id", "ts_ms", "level")
    )
    non_skewed, skewed = split_by_hot_keys(plan_events, ["user_id"])
    spells = _number_runs(non_skewed.withColumn("events", lit(1)), within=["user_id"])
    return spells.withColumnRenamed("run_no", "spell_no").unionByName(
        _skewed_user_spells(skewed)
    )


def _number_runs(plan_events: DataFrame, within: list[str]) -> DataFrame:
    """Number the same-plan runs within each group. ``events`` is each input row's event count."""
    window = Window.partitionBy(*within).orderBy("ts_ms", "level")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_events = (
        F.sum("events").over(full_window)
        - F.sum("events").over(running_window)
        + col("events")
    )
    return (
        plan_events.withColumns(
            {"previous": lag("level").over(window), "from_here": remaining_events}
        )
        .where(~col("previous").eqNullSafe(col("level")))
        .select(
            *within,
            row_number().over(window).alias("run_no"),
            "level",
            col("ts_ms").alias("start_ms"),
            lead("ts_ms").over(window).alias("end_ms"),
            (col("from_here") - lead("from_here", default=0).over(window)).alias(
                "events"
            ),
        )
    )


def _skewed_user_spells(plan_events: DataFrame) -> DataFrame:
    """Find runs per user and hour, then merge them into spells using per-hour offsets.

    A shared account can change plan on every event, so even its runs may not fit in one task. After
    aggregating duplicates, an hour has at most two rows per millisecond.
    """
    event_counts = (
        plan_events.groupBy("user_id", "ts_ms", "level")
        .agg(count("*").alias("events"))
        .withColumn("hour", floor_div(col("ts_ms"), HOUR_MS))
    )
    runs = materialize(
        _number_runs(event_counts, within=["user_id", "hour"]), "plan-runs"
    )
    spell_no = (col("offset") + col("run_no")).cast("int")
    return (
        runs.join(_hour_offsets(runs), ["user_id", "hour"])
        .groupBy("user_id", spell_no.alias("spell_no"), "level")
        .agg(
            F.min("start_ms").alias("start_ms"),
            max_by(coalesce("end_ms", "next_hour_ms"), "hour").alias("end_ms"),
            F.sum("events").alias("events"),
        )
    )


def _hour_offsets(runs: DataFrame) -> DataFrame:
    """Return each hour's run-to-spell number offset and the next active hour's first event time."""
    hours = runs.groupBy("user_id", "hour").agg(
        count("*").alias("runs"),
        F.min("start_ms").alias("first_ms"),
        min_by(col("level") == PAID, "run_no").alias("starts_paid"),
        max_by(col("level") == PAID, "run_no").alias("ends_paid"),
    )
    window = Window.partitionBy("user_id").orderBy("hour")
    continues_spell = lag("ends_paid").over(window).eqNullSafe(col("starts_paid"))
    return hours.withColumn(
        "new_spells", col("runs") - continues_spell.cast("int")
    ).select(
        "user_id",
        "hour",
        (F.sum("new_spells").over(window) - col("runs")).alias("offset"),
        lead("first_ms").over(window).alias("next_hour_ms"),
    )
