"""UTC calendar arithmetic on epoch milliseconds.

Values outside the timestamp range, such as epoch nanoseconds, return null instead of failing a job.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_millis,
    unix_micros,
    when,
)

from ebbwatch.functions.numbers import floor_div

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

EPOCH = date(1970, 1, 1)
MAX_DAYS = 100_000_000


def midnight_ms(day: date) -> int:
    return (day - EPOCH).days * DAY_MS


def epoch_date(day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return date_from_unix_date(when(day.between(-MAX_DAYS, MAX_DAYS), day).cast("int"))


def utc_date(ms: Column) -> Column:
    return epoch_date(floor_div(ms, DAY_MS))


def utc_monday(ms: Column) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    day = floor_div(ms, DAY_MS)
    return epoch_date(day - pmod(day + EPOCH.weekday(), lit(7)))


def utc_hour(ms: Column) -> Column:
    """Return the timestamp truncated to the UTC hour."""
    return timestamp_millis(floor_div(_null_if_out_of_range(ms), HOUR_MS) * HOUR_MS)


def format_utc(ms: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping the milliseconds."""
    epoch = lit(EPOCH.isoformat()).cast("timestamp_ntz")
    return timestamp_add(
        "SECOND", floor_div(_null_if_out_of_range(ms), SECOND_MS), epoch
    ).cast("string")


def is_late(received_at: Column, ms: Column, max_delay_ms: int = HOUR_MS) -> Column:
    """Return whether an event was received more than ``max_delay_ms`` after its event time."""
    return unix_micros(received_at) > (_null_if_out_of_range(ms) + max_delay_ms) * 1_000


def _null_if_out_of_range(ms: Column) -> Column:
    return when(ms.between(-MAX_DAYS * DAY_MS, MAX_DAYS * DAY_MS), ms)
