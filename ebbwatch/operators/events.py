"""Event log cleaning and churn labelling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ebbwatch.functions.numbers import category_code
from ebbwatch.functions.times import format_utc
from ebbwatch.operators.skew import lookup_join
from ebbwatch.rules import DEFAULT_RULES, ChurnRules
from ebbwatch.runtime import materialize
from ebbwatch.schemas import EVENT_COLUMNS


def has_required_keys() -> Column:
    """Check that a row has user and session ids. Ids are not trimmed, so ``' '`` is valid."""
    user_id = col("user_id")
    return user_id.isNotNull() & (user_id != "") & col("session_id").isNotNull()


def is_cancellation(rules: ChurnRules) -> Column:
    return _null_safe_isin("page", rules.churn_pages) & _null_safe_isin(
        "level", rules.churn_levels
    )


def _null_safe_isin(name: str, values: tuple[str, ...]) -> Column:
    """Build an ``isin`` test that is never null and still supports predicate pushdown."""
    return col(name).isNotNull() & col(name).isin(*values)


def clean_events(log: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows without a user or session id and apply the churn rules. Supports streaming input.

    Every function with an ``events`` argument expects this result. It adds ``is_cancel``,
    ``leaks_label``, ``gender_code`` and ``level_code``; Spark prunes those a query does not use.
    """
    return log.where(has_required_keys()).withColumns(
        {
            "is_cancel": is_cancellation(rules),
            "leaks_label": _null_safe_isin("page", rules.leaking_pages),
            "gender_code": category_code(col("gender"), rules.genders),
            "level_code": category_code(col("level"), rules.levels),
        }
    )


def filter_timestamped(events: DataFrame) -> DataFrame:
    return events.where(col("ts_ms").isNotNull())


def churn_flag() -> Column:
    """Return an aggregate expression that is 1 if any event is a cancellation, else 0."""
    return F.max(col("is_cancel").cast("int"))


def first_cancel_ms() -> Column:
    """Return an aggregate expression for the earliest cancellation timestamp."""
    return F.min(when(col("is_cancel"), col("ts_ms")))


def churners(events: DataFrame) -> DataFrame:
    """Return the distinct ids of users who cancelled."""
    return events.where("is_cancel").select("user_id").distinct()


def first_cancellations(events: DataFrame) -> DataFrame:
    """Return each churner's earliest cancellation as ``cancel_ms``, ignoring null timestamps."""
    cancellations = filter_timestamped(events).where("is_cancel")
    return cancellations.groupBy("user_id").agg(F.min("ts_ms").alias("cancel_ms"))


def with_churn_label(
    rows: DataFrame,
    materialized_churners: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``churn``: 1 for users in ``materialized_churners`` and 0 for all others."""
    flags = materialized_churners.select("user_id", lit(1).alias("churn"))
    return lookup_join(rows, flags, ["user_id"], "left", skewed_like).fillna(
        {"churn": 0}
    )


def label_rows(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``churn`` to rows of any grain that were derived from the events."""
    return with_churn_label(
        rows, materialize(churners(events), "churners"), skewed_like=events
    )


def label_events(events: DataFrame) -> DataFrame:
    """Add the user's churn label and a formatted UTC time to all events, even post-cancellation."""
    labelled = label_rows(events.select(*EVENT_COLUMNS), events)
    return labelled.withColumn("date_time", format_utc(col("ts_ms")))


def labelled_counts(events: DataFrame, by: Column | str) -> DataFrame:
    """Count ``events`` per user and category, with the user's ``churn`` label.

    Labels in a single scan without a join. Intended for low-cardinality categories such as pages,
    plans and days: the window sees one row per value, however many events a user has.
    """
    counts = events.groupBy("user_id", by).agg(
        count("*").alias("events"), churn_flag().alias("churn")
    )
    return counts.withColumn(
        "churn", F.max("churn").over(Window.partitionBy("user_id"))
    )
