"""Session summaries, funnels and page transitions.

Sessions are keyed by ``user_id`` and ``session_id``. Neither a user nor a session is assumed to fit
in one task: a shared account or a stuck client can turn either into a hot key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    struct,
    try_divide,
)

from ebbwatch.functions.numbers import floor_div
from ebbwatch.functions.times import HOUR_MS, SECOND_MS
from ebbwatch.operators.events import label_rows, filter_timestamped
from ebbwatch.operators.ordering import SLICE_COLUMN, with_range_slices, with_previous
from ebbwatch.operators.skew import lookup_join, split_by_hot_keys
from ebbwatch.rules import PLAN_CHANGES
from ebbwatch.runtime import create_local_df, materialize

SESSION_KEY = ["user_id", "session_id"]
SESSION_ORDER = ["start_ms", "session_id"]
VISIT_ORDER = ["ts_ms", "page"]


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's totals, time range and gap since the user's previous session ended.

    The gap (``pause_ms``) is negative where sessions overlap, and null for sessions without
    timestamps.
    """
    start_ms = col("start_ms")
    regular, skewed = map(_sessions, split_by_hot_keys(events, ["user_id"]))
    user_window = Window.partitionBy("user_id").orderBy(*SESSION_ORDER)
    lagged = regular.withColumn("previous_end_ms", lag("end_ms").over(user_window))
    lagged = lagged.unionByName(with_previous_session_end(skewed))
    return label_rows(lagged, events).select(
        *SESSION_KEY,
        "churn",
        "events",
        "plays",
        "play_seconds",
        start_ms,
        "end_ms",
        (start_ms - col("previous_end_ms")).alias("pause_ms"),
    )


def _sessions(events: DataFrame) -> DataFrame:
    return events.groupBy(*SESSION_KEY).agg(
        count("*").alias("events"),
        count("song").alias("plays"),
        coalesce(F.sum("length"), lit(0.0)).alias("play_seconds"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
    )


def with_previous_session_end(sessions: DataFrame) -> DataFrame:
    """Add ``previous_end_ms`` using range slices, which stay balanced even if a clock is stuck."""
    # Wrap end_ms in a struct to distinguish a null end time from a missing session.
    wrapped = sessions.withColumn("ending", struct("end_ms"))
    sliced = with_range_slices(wrapped, ["user_id"], SESSION_ORDER)
    lagged = with_previous(
        sliced, ["user_id"], SESSION_ORDER, col(SLICE_COLUMN), "ending"
    )
    previous_end = col("previous_ending.end_ms").alias("previous_end_ms")
    return lagged.select(*sessions.columns, previous_end)


def plan_change_funnels(events: DataFrame) -> DataFrame:
    """Count the sessions that start each plan change funnel and those that go on to complete it."""
    attempt_key = [*SESSION_KEY, "funnel"]
    starts = (
        _funnel_steps(events, {page: name for name, (page, _) in PLAN_CHANGES.items()})
        .groupBy(*attempt_key)
        .agg(F.min("ts_ms").alias("opened_ms"))
    )
    starts = materialize(starts, "funnel-openings")
    confirmations = _funnel_steps(
        events, {page: name for name, (_, page) in PLAN_CHANGES.items()}
    )
    completions = (
        lookup_join(confirmations, starts, attempt_key)
        .where(col("ts_ms") >= col("opened_ms"))
        .groupBy(*attempt_key)
        .agg(F.min(col("ts_ms") - col("opened_ms")).alias("took_ms"))
    )
    return (
        create_local_df(events.sparkSession, zip(PLAN_CHANGES), "funnel string")
        .unionByName(starts, allowMissingColumns=True)
        .unionByName(completions, allowMissingColumns=True)
        .groupBy("funnel")
        .agg(
            count("opened_ms").alias("opened"),
            count("took_ms").alias("completed"),
            try_divide(count("took_ms"), count("opened_ms")).alias("completion_rate"),
            (avg("took_ms") / SECOND_MS).alias("mean_seconds"),
        )
    )


def _funnel_steps(events: DataFrame, page_to_funnel: dict[str, str]) -> DataFrame:
    steps = filter_timestamped(events).where(col("page").isin(*page_to_funnel))
    return steps.select(*SESSION_KEY, "ts_ms", col("page").alias("funnel")).replace(
        page_to_funnel, subset="funnel"
    )


def page_moves(events: DataFrame) -> DataFrame:
    """Return unaggregated transitions as ``user_id``, ``from_page``, ``to_page`` and ``moves``.

    Events are ordered by timestamp, then page. A null ``from_page`` marks the start of a session.
    """
    visits = (
        filter_timestamped(events)
        .where(col("page").isNotNull())
        .select(*SESSION_KEY, *VISIT_ORDER)
    )
    regular, skewed = split_by_hot_keys(visits, SESSION_KEY)
    return regular.select(
        "user_id",
        lag("page")
        .over(Window.partitionBy(*SESSION_KEY).orderBy(*VISIT_ORDER))
        .alias("from_page"),
        col("page").alias("to_page"),
        lit(1).alias("moves"),
    ).unionByName(_skewed_session_transitions(skewed))


def _skewed_session_transitions(visits: DataFrame) -> DataFrame:
    """Compute page transitions for skewed sessions in hourly slices.

    Duplicates are aggregated first, so a slice has at most one row per millisecond and page.
    """
    lagged = with_previous(
        visits.groupBy(*SESSION_KEY, *VISIT_ORDER).agg(count("*").alias("copies")),
        group=SESSION_KEY,
        order=VISIT_ORDER,
        slice_by=floor_div(col("ts_ms"), HOUR_MS),
        value="page",
    )
    incoming = struct(col("previous_page").alias("from_page"), lit(1).alias("moves"))
    self_loops = struct(
        col("page").alias("from_page"), (col("copies") - 1).alias("moves")
    )
    return lagged.select(
        "user_id", col("page").alias("to_page"), inline(array(incoming, self_loops))
    ).where(col("moves") > 0)


def cohort_transitions(events: DataFrame) -> DataFrame:
    """Count page transitions per cohort, with each one's share of its source page's total."""
    transitions = page_moves(events).where(col("from_page").isNotNull())
    outgoing_total = F.sum("moves").over(Window.partitionBy("churn", "from_page"))
    return (
        label_rows(transitions, events)
        .groupBy("churn", "from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("share", col("moves") / outgoing_total)
    )
