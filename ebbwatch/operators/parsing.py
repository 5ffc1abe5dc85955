"""Parse raw JSON lines into typed events."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit, when

from ebbwatch.functions import strict_json
from ebbwatch.functions.barrier import evaluate_once
from ebbwatch.operators.events import has_required_keys
from ebbwatch.schemas import EVENT_COLUMNS, EVENT_TYPES

# Maps each event column to its field name in the raw log.
JSON_FIELDS = {
    "user_id": "userId",
    "session_id": "sessionId",
    "ts_ms": "ts",
    "page": "page",
    "level": "level",
    "gender": "gender",
    "song": "song",
    "length": "length",
}

# Parse statuses, ordered from worst to best.
STATUSES = ("blank", "malformed", "mistyped", "unkeyed", "clean")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed event columns and a ``status`` to raw lines, without dropping or failing on any.

    A line is ``blank``, ``malformed`` (not exactly one JSON object), ``mistyped`` (an event field
    has the wrong type), ``unkeyed`` (parsed, but missing a user or session ID) or ``clean``.
    Fields outside the event schema are ignored. Supports streaming DataFrames.
    """
    line, fields = col("line"), col("_fields")
    tokens = {
        name: strict_json.field_token(fields, field)
        for name, field in JSON_FIELDS.items()
    }
    values = [_cast_token(name, token).alias(name) for name, token in tokens.items()]
    cast_failures = [
        token.isNotNull() & col(name).isNull() for name, token in tokens.items()
    ]
    status = (
        when(fields.isNull() & (btrim(line, lit(" \t")) == ""), "blank")
        .when(fields.isNull(), "malformed")
        .when(reduce(or_, cast_failures), "mistyped")
        .when(has_required_keys(), "clean")
        .otherwise("unkeyed")
    )
    return (
        lines.withColumn(
            "_parsed",
            evaluate_once(strict_json.parse_fields(line, JSON_FIELDS.values())),
        )
        .withColumn(
            "_fields", evaluate_once(strict_json.get_single_object(col("_parsed")))
        )
        .select("*", evaluate_once(*values))
        .select(*lines.columns, *EVENT_COLUMNS, evaluate_once(status.alias("status")))
    )


def _cast_token(name: str, token: Column) -> Column:
    """Cast a token to the named column's type, or return null if its JSON type is incompatible."""
    is_string = strict_json.is_string(token)
    if EVENT_TYPES[name] != "string":
        return when(~is_string, token.try_cast(EVENT_TYPES[name]))
    text = when(is_string, strict_json.strip_tag(token))
    return (
        text.when(strict_json.is_integer(token), token) if name == "user_id" else text
    )


def select_parsed_events(parsed: DataFrame) -> DataFrame:
    """Select successfully parsed events, including those missing a user or session ID."""
    return parsed.where(col("status").isin("unkeyed", "clean")).select(*EVENT_COLUMNS)


def should_quarantine() -> Column:
    """Return the predicate for lines to quarantine. Blank lines hold no data and are excluded."""
    return col("status").isin("malformed", "mistyped")


def clear_parsed_raw_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw text of non-quarantined lines to reduce staging cost."""
    return parsed.withColumn("line", when(should_quarantine(), col("line")))
