"""Data quality audits and drift detection against the training data."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import audits, statistics
from ebbwatch.operators.features import build_features
from ebbwatch.plans import shared_sql as sql
from ebbwatch.schemas import EVENT_COLUMNS, STANDARD_PAGES
from ebbwatch.sources.tables import read_events, read_history, read_table


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning by reason, and the remaining users and churners."""
    return audits.cleaning_audit(read_table(spark, data_dir, "listen_log"))


CLEANING_AUDIT_SQL = f"""{sql.WITH_EVENTS}
SELECT count(*) AS raw_rows,
    count(*) FILTER (user_id IS NULL) AS null_user,
    count(*) FILTER (user_id = '') AS empty_user,
    count(*) FILTER (user_id <> '' AND session_id IS NULL) AS null_session,
    (SELECT count(*) FROM events) AS clean_rows,
    (SELECT count(DISTINCT user_id) FROM events) AS users,
    (SELECT count(DISTINCT user_id) FROM events WHERE is_cancel) AS churned_users
FROM listen_log"""


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each raw log file by validation status."""
    return audits.audit_lines(read_table(spark, data_dir, "log_lines"))


LINE_AUDIT_SQL = f"""
WITH judged AS (
    SELECT file_name, CASE
        WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT ({sql.IS_WELL_TYPED}) THEN 'mistyped'
        WHEN (doc ->> 'userId') <> '' AND (doc ->> 'sessionId') IS NOT NULL THEN 'clean'
        ELSE 'unkeyed' END AS status
    FROM {sql.JSON_LINES}
)
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (status = 'blank') AS blank,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'mistyped') AS mistyped,
    count(*) FILTER (status = 'unkeyed') AS unkeyed,
    count(*) FILTER (status = 'clean') AS clean
FROM judged GROUP BY file_name"""


def log_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw log field with its observed JSON types and its inferred type."""
    return audits.infer_schema(read_table(spark, data_dir, "log_lines"))


LOG_SCHEMA_SQL = f"""
WITH entries AS (
    SELECT unnest(list_distinct(json_keys(doc))) AS field, doc FROM {sql.JSON_LINES}
),
counts AS (
    SELECT field, CASE json_type(doc -> field)
            WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal'
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            ELSE lower(json_type(doc -> field)) END AS kind,
        count(*) AS line_count
    FROM entries GROUP BY ALL
),
fields AS (
    SELECT field, list(kind ORDER BY kind) FILTER (kind <> 'null') AS kinds FROM counts GROUP BY ALL
)
SELECT counts.*, CASE
    WHEN len(kinds) = 1 THEN kinds[1]
    WHEN kinds = ['decimal', 'integer'] THEN 'decimal'
    ELSE 'string' END AS inferred
FROM counts JOIN fields USING (field)"""


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the uncleaned log: null, blank, distinct and top-value counts."""
    return audits.profile_columns(
        read_table(spark, data_dir, "listen_log"), EVENT_COLUMNS
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
    count(*) FILTER (regexp_full_match({name}::VARCHAR, ' *')) AS blank_rows,
    count(DISTINCT {name}) AS distinct_values,
    coalesce(list_max(map_values(histogram({name}))), 0)::BIGINT AS top_rows
FROM listen_log""" for name in EVENT_COLUMNS)


def page_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure page traffic drift from the historical to the fresh log, a sign of stale models."""
    baseline = read_events(spark, data_dir)
    current = read_events(spark, data_dir, "fresh_log")
    return audits.compute_page_drift(baseline, current)


PAGE_DRIFT_SQL = """
WITH counts AS (
    SELECT page, count(*) FILTER (NOT is_new) AS old_events, count(*) FILTER (is_new) AS new_events
    FROM (SELECT *, false AS is_new FROM listen_log UNION ALL SELECT *, true FROM fresh_log)
    WHERE user_id <> '' AND session_id IS NOT NULL AND page IS NOT NULL
    GROUP BY page
)
SELECT *,
    old_events / nullif(sum(old_events) OVER (), 0) AS old_share,
    new_events / nullif(sum(new_events) OVER (), 0) AS new_share,
    CASE WHEN old_events = 0 THEN 'new' WHEN new_events = 0 THEN 'gone' ELSE 'kept' END AS status,
    CASE WHEN status = 'kept' THEN (new_share - old_share) * ln(new_share / old_share) END AS drift
FROM counts"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by event date and delay in days to show how long late data keeps arriving."""
    historical = read_events(spark, data_dir)
    fresh = read_events(spark, data_dir, "fresh_log")
    return audits.audit_deliveries(historical.unionByName(fresh))


DELIVERY_AUDIT_SQL = f"""{sql.with_events(sql.BOTH_LOGS)},
arrivals AS (
    SELECT {sql.EVENT_TIME}::DATE AS event_date,
        make_timestamp(epoch_us(received_at))::DATE - event_date AS delay_days,
        row_number() OVER (PARTITION BY {sql.EVENT_FIELDS} ORDER BY received_at) AS copy_no
    FROM events
)
SELECT event_date, delay_days::INT AS delay_days,
    count(*) FILTER (copy_no = 1) AS new_events, count(*) FILTER (copy_no > 1) AS resent_rows,
    sum(count(*)) OVER (PARTITION BY event_date ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY event_date) AS arrived_share,
    (max(delay_days) OVER (PARTITION BY event_date))::INT AS settled_after_days
FROM arrivals GROUP BY event_date, delay_days"""


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots and shared accounts with at least 10x their cohort's median event count."""
    return audits.find_heavy_accounts(read_events(spark, data_dir))


HEAVY_ACCOUNTS_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, churn, count(*) AS events,
    count(*) / median(count(*)) OVER (PARTITION BY churn) AS times_median,
    count(*) / sum(count(*)) OVER () AS log_share
FROM events GROUP BY user_id, churn QUALIFY times_median >= 10"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index between training history and the log."""
    current = build_features(read_events(spark, data_dir), STANDARD_PAGES)
    history = read_history(spark, data_dir)
    # For users with no plays, songs_count is null in the history but 0 when built from the log.
    baseline = history.with_rows(history.rows.fillna(0, "songs_count"))
    return statistics.feature_stability(baseline, current)


FEATURE_DRIFT_SQL = f"""{sql.WITH_EVENTS},
users AS (
    SELECT true AS is_new, user_id, {sql.PROFILE_AGGREGATES}, {sql.STANDARD_PAGE_COUNTS}
    FROM events GROUP BY user_id
    UNION ALL BY NAME
    SELECT false AS is_new, * REPLACE (coalesce(songs_count, 0) AS songs_count) FROM user_history
),
cells AS (
    SELECT is_new, unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.FEATURE_VALUES}) AS x
    FROM users
),
sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE NOT is_new AND x IS NOT NULL
    GROUP BY feature
),
deciles AS (
    SELECT feature, [xs[(len(xs) * n + 9) // 10] FOR n IN range(1, 10)] AS edges FROM sorted
),
bins AS (
    SELECT feature, if(x IS NULL, -1, coalesce(len([e FOR e IN edges IF e < x]), 0)) AS bin,
        count(*) FILTER (NOT is_new) AS before, count(*) FILTER (is_new) AS after
    FROM cells LEFT JOIN deciles USING (feature) GROUP BY ALL
),
shares AS (
    SELECT *, (before + 0.5) / sum(before + 0.5) OVER (PARTITION BY feature) AS p,
        (after + 0.5) / sum(after + 0.5) OVER (PARTITION BY feature) AS q
    FROM bins
)
SELECT feature,
    coalesce(sum(before), 0)::BIGINT AS old_users, coalesce(sum(after), 0)::BIGINT AS new_users,
    coalesce(sum(before) FILTER (bin < 0), 0)::BIGINT AS old_nulls,
    coalesce(sum(after) FILTER (bin < 0), 0)::BIGINT AS new_nulls,
    CASE WHEN old_users > 0 AND new_users > 0 THEN sum((q - p) * ln(q / p)) END AS drift
FROM (SELECT unnest({sql.FEATURE_NAMES}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature"""
