"""Queries that compare churned and retained users."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import cohorts, listening, statistics
from ebbwatch.plans import shared_sql as sql
from ebbwatch.sources.tables import read_events, read_history


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each churned user's first cancellation time, plan and count of subsequent events."""
    return cohorts.cancellations_by_user(read_events(spark, data_dir))


CHURNED_USERS_SQL = f"""{sql.WITH_EVENTS},
cancellations AS (
    SELECT user_id, count(*) AS cancel_rows, min(ts_ms) AS cancelled_ms,
        first(level ORDER BY ts_ms NULLS LAST, level) AS level
    FROM events WHERE is_cancel GROUP BY user_id
)
SELECT cancellations.*, count(*) FILTER (ts_ms > cancelled_ms) AS events_after
FROM cancellations JOIN events USING (user_id) GROUP BY ALL"""


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by gender and highest plan, with subtotals and the overall rate."""
    return cohorts.churn_rate_cube(read_events(spark, data_dir))


SEGMENT_CHURN_SQL = f"""{sql.WITH_EVENTS},
profiles AS (SELECT user_id, churn, {sql.PROFILE_AGGREGATES} FROM events GROUP BY ALL)
SELECT gender_code, max_level, count(*) AS users, sum(churn)::BIGINT AS churned_users,
    avg(churn) AS churn_rate
FROM profiles GROUP BY CUBE (gender_code, max_level) HAVING count(*) > 0"""


def downgrade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a secondary downgrade label per user, with the lead time to cancellation."""
    return cohorts.downgrade_labels(read_events(spark, data_dir))


DOWNGRADE_LABELS_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, churn,
    (count(*) FILTER (page = 'Downgrade') > 0)::INT AS downgrade,
    (count(*) FILTER (page = 'Submit Downgrade') > 0)::INT AS submitted,
    min(ts_ms) FILTER (page = 'Downgrade') AS first_downgrade_ms,
    min(ts_ms) FILTER (is_cancel) - first_downgrade_ms AS lead_ms
FROM events GROUP BY user_id, churn"""


def cohort_action_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's action rates per user, per active day and per song played."""
    return cohorts.action_rates(read_events(spark, data_dir))


ACTION_RATES_SQL = f"""{sql.WITH_EVENTS},
exposure AS (
    SELECT churn, count(DISTINCT user_id) AS users,
        count(DISTINCT (user_id, {sql.EVENT_TIME}::DATE)) FILTER (ts_ms IS NOT NULL) AS active_days,
        count(*) FILTER (page = 'NextSong') AS plays, histogram(page) AS seen
    FROM events GROUP BY churn
),
counts AS (
    SELECT *, coalesce(seen[page], 0)::BIGINT AS n
    FROM exposure, (SELECT DISTINCT page FROM events WHERE page IS NOT NULL)
)
SELECT churn, page, n AS events, n / users AS per_user,
    n / nullif(active_days, 0) AS per_active_day, n / nullif(plays, 0) AS per_song
FROM counts"""


def page_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages where a visit alone leaks the label. These must not be used as features."""
    return cohorts.detect_label_leakage(read_events(spark, data_dir))


LABEL_LEAKAGE_SQL = f"""{sql.WITH_EVENTS},
pages AS (
    SELECT page, count(DISTINCT user_id) AS visitors,
        count(DISTINCT user_id) FILTER (churn = 1) AS churned_visitors,
        churned_visitors / visitors AS churn_rate,
        churned_visitors / (SELECT nullif(count(DISTINCT user_id), 0) FROM events WHERE is_cancel)
            AS coverage
    FROM events WHERE page IS NOT NULL GROUP BY page
)
SELECT *, coalesce(churn_rate >= 0.8 AND coverage >= 0.8, false) AS leaks FROM pages"""


def top_songs_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 songs with the most listeners in each cohort."""
    return listening.cohort_top_songs(read_events(spark, data_dir))


COHORT_TOP_SONGS_SQL = f"""{sql.WITH_EVENTS},
songs AS (
    SELECT churn, song, count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM events WHERE song IS NOT NULL GROUP BY ALL
)
SELECT churn, (row_number() OVER chart)::INT AS place, song, listeners, plays
FROM songs WINDOW chart AS (PARTITION BY churn ORDER BY listeners DESC, plays DESC, song)
QUALIFY place <= 20"""


def cohort_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and exact median per cohort, and the effect size."""
    return statistics.compare_cohorts(read_history(spark, data_dir))


FEATURE_CONTRAST_SQL = f"""
WITH cells AS (
    SELECT unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.FEATURE_VALUES}) AS x, churn
    FROM user_history
    UNION ALL SELECT unnest({sql.FEATURE_NAMES}), NULL, NULL
),
sides AS (SELECT feature, if(churn = 0, x, NULL) AS kept, if(churn = 1, x, NULL) AS lost FROM cells)
SELECT feature, count(kept) AS retained_n, count(lost) AS churned_n,
    avg(kept) AS retained_mean, avg(lost) AS churned_mean,
    median(kept) AS retained_median, median(lost) AS churned_median,
    CASE WHEN min(kept) < max(kept) OR min(lost) < max(lost)
        THEN (avg(lost) - avg(kept)) / sqrt((var_samp(kept) + var_samp(lost)) / 2) END AS effect
FROM sides GROUP BY feature"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations to find redundant and churn-correlated features."""
    return statistics.compute_correlations(read_history(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS (
    SELECT user_id, unnest(['churn'] || {sql.FEATURE_NAMES}) AS name,
        unnest([churn::DOUBLE] || {sql.FILLED_FEATURE_VALUES}) AS x
    FROM user_history
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY name ORDER BY x)
        + (count(*) OVER (PARTITION BY name, x) - 1) / 2 AS mean_rank
    FROM cells
),
names AS (SELECT unnest(['churn'] || {sql.FEATURE_NAMES}) AS name),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b,
        nullif(corr(a.x, b.x), 'NaN') AS pearson,
        nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
    FROM ranked a JOIN ranked b ON a.user_id = b.user_id AND a.name < b.name
    GROUP BY ALL
)
SELECT *
FROM names a(column_a) JOIN names b(column_b) ON column_a < column_b
    LEFT JOIN measured USING (column_a, column_b)"""
