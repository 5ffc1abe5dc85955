"""Building blocks of the DuckDB statements that stand beside the queries."""

from collections.abc import Iterable

from ebbwatch.schemas import EVENT_COLUMNS, PROFILE_FEATURES, STANDARD_PAGES

FEATURES = [*PROFILE_FEATURES, *STANDARD_PAGES.values()]

EVENT_FIELDS = ", ".join(EVENT_COLUMNS)
BOTH_LOGS = "(SELECT * FROM listen_log UNION ALL SELECT * FROM fresh_log)"
EVENT_TIME = "make_timestamp(ts_ms * 1000)"
LEAKING_PAGES = "('Cancel', 'Cancellation Confirmation')"


def sql_list(items: Iterable[str]) -> str:
    return f"[{', '.join(items)}]"


FEATURE_NAMES = sql_list(f"'{name}'" for name in FEATURES)
FEATURE_VALUES = sql_list(f"{name}::DOUBLE" for name in FEATURES)
FILLED_FEATURE_VALUES = sql_list(f"coalesce({name}, 0)::DOUBLE" for name in FEATURES)


def with_events(log: str = "listen_log") -> str:
    """Open a statement with ``events``: a log's clean rows with ``is_cancel`` and ``churn``."""
    return f"""
WITH RECURSIVE events AS (
    SELECT *,
        coalesce(page = 'Cancellation Confirmation' AND level IN ('free', 'paid'), false)
            AS is_cancel,
        max(is_cancel::INT) OVER (PARTITION BY user_id) AS churn
    FROM {log}
    WHERE user_id <> '' AND session_id IS NOT NULL
)"""


WITH_EVENTS = with_events()
WITH_TIMED_EVENTS = with_events("(SELECT * FROM listen_log WHERE ts_ms IS NOT NULL)")

# The raw log's lines, with ``doc`` null unless the line is a JSON object.
JSON_LINES = """(
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{]') THEN line END AS doc
    FROM log_lines
)"""

_ALLOWED_JSON_TYPES = {
    "userId": "'VARCHAR', 'BIGINT', 'UBIGINT'",
    "sessionId": "'BIGINT', 'UBIGINT'",
    "ts": "'BIGINT', 'UBIGINT'",
    "page": "'VARCHAR'",
    "level": "'VARCHAR'",
    "gender": "'VARCHAR'",
    "song": "'VARCHAR'",
    "length": "'DOUBLE', 'BIGINT', 'UBIGINT'",
}
IS_WELL_TYPED = " AND ".join(
    f"coalesce(json_type(doc, '$.{field}'), 'NULL') IN ('NULL', {kinds})"
    for field, kinds in _ALLOWED_JSON_TYPES.items()
)

PARSED_LOG = f"""(
    SELECT doc ->> 'userId' AS user_id,
        TRY_CAST(doc ->> 'sessionId' AS BIGINT) AS session_id,
        TRY_CAST(doc ->> 'ts' AS BIGINT) AS ts_ms,
        doc ->> 'page' AS page, doc ->> 'level' AS level, doc ->> 'gender' AS gender,
        doc ->> 'song' AS song, TRY_CAST(doc ->> 'length' AS DOUBLE) AS length
    FROM {JSON_LINES}
    WHERE doc IS NOT NULL AND {IS_WELL_TYPED}
)"""

# Aggregates over the events of a user.
PROFILE_AGGREGATES = """
    min(CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 ELSE 2 END) AS gender_code,
    max(CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END) AS max_level,
    avg(length) AS avg_length, max(length) AS max_length, min(length) AS min_length,
    count(DISTINCT song) AS songs_count, count(DISTINCT session_id) AS session_count"""
STANDARD_PAGE_COUNTS = ", ".join(
    f"count(*) FILTER (page = '{page}') AS {column}"
    for page, column in STANDARD_PAGES.items()
)

# The endings of statements that open with ``events``.
SELECT_FEATURES = f""",
pages AS (
    SELECT list(DISTINCT page ORDER BY page) AS pages FROM events WHERE page NOT IN {LEAKING_PAGES}
),
users AS (SELECT user_id, churn, {PROFILE_AGGREGATES}, histogram(page) AS seen FROM events GROUP BY ALL)
SELECT users.* EXCLUDE (seen),
    coalesce([coalesce(seen[page], 0)::BIGINT FOR page IN pages], []) AS page_counts
FROM users, pages"""

SELECT_PAGE_REPORT = """
SELECT page, churn, count(*) AS count_s,
    (sum(count(*)) OVER (PARTITION BY page))::BIGINT AS "count",
    count(*) / sum(count(*)) OVER (PARTITION BY page) AS prop
FROM events GROUP BY page, churn"""


def margins(users: str) -> str:
    """A subquery of each user's ``margin`` and ``main_reason`` under each logistic ``model``."""
    return f"""(
    SELECT user_id, model, sum(term ORDER BY feature) AS margin,
        first(feature ORDER BY term DESC, feature) FILTER (term > 0 AND feature <> 'intercept')
            AS main_reason
    FROM (
        SELECT user_id, model, feature,
            weight * coalesce(
                {FEATURE_VALUES}[list_position({FEATURE_NAMES}, feature)],
                (feature = 'intercept')::INT
            ) AS term
        FROM {users}, model_weights
    )
    GROUP BY ALL
)"""
