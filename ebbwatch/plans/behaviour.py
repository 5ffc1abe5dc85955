"""User behaviour queries: sessions, plan history, weekly trends and paths to cancellation."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import lifecycle, listening, markov, sessions, spells
from ebbwatch.plans import shared_sql as sql
from ebbwatch.sources.tables import read_events


def favourite_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most played songs, for use in personalised promotions."""
    return listening.user_top_songs(read_events(spark, data_dir))


FAVOURITE_SONGS_SQL = f"""{sql.WITH_EVENTS},
songs AS (
    SELECT user_id, song, count(*) AS plays, max(ts_ms) AS last_played_ms
    FROM events WHERE song IS NOT NULL GROUP BY ALL
)
SELECT user_id, (row_number() OVER liking)::INT AS place, song, plays, last_played_ms
FROM songs
WINDOW liking AS (PARTITION BY user_id ORDER BY plays DESC, last_played_ms DESC NULLS LAST, song)
QUALIFY place <= 3"""


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's activity, time range and gap since the user's previous session."""
    return sessions.summarise_sessions(read_events(spark, data_dir))


SESSION_SUMMARIES_SQL = f"""{sql.WITH_EVENTS},
sessions AS (
    SELECT user_id, session_id, churn, count(*) AS events, count(song) AS plays,
        coalesce(sum(length), 0) AS play_seconds, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms
    FROM events GROUP BY ALL
)
SELECT *, start_ms - lag(end_ms) OVER history AS pause_ms
FROM sessions WINDOW history AS (PARTITION BY user_id ORDER BY start_ms NULLS LAST, session_id)"""


def level_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid periods."""
    return spells.plan_spells(read_events(spark, data_dir))


LEVEL_SPELLS_SQL = f"""{sql.WITH_TIMED_EVENTS},
changes AS (
    SELECT *, (level IS DISTINCT FROM lag(level) OVER history)::INT AS changed
    FROM events WHERE level IN ('free', 'paid')
    WINDOW history AS (PARTITION BY user_id ORDER BY ts_ms, level)
),
numbered AS (
    SELECT *, (sum(changed) OVER (PARTITION BY user_id ORDER BY ts_ms, level))::INT AS spell_no
    FROM changes
)
SELECT user_id, spell_no, level, min(ts_ms) AS start_ms,
    lead(min(ts_ms)) OVER (PARTITION BY user_id ORDER BY spell_no) AS end_ms, count(*) AS events
FROM numbered GROUP BY user_id, spell_no, level"""


def weekly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly churn rate, with counts of active, new and cancelled users."""
    return lifecycle.weekly_churn(read_events(spark, data_dir))


_WITH_WEEKS = f"""{sql.WITH_TIMED_EVENTS},
weeks AS (
    SELECT user_id, date_trunc('week', {sql.EVENT_TIME})::DATE AS week_start,
        min(week_start) OVER (PARTITION BY user_id) AS start_week,
        min(week_start) FILTER (is_cancel) OVER (PARTITION BY user_id) AS cancel_week
    FROM events
)"""

WEEKLY_CHURN_SQL = f"""{_WITH_WEEKS}
SELECT week_start, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (week_start = start_week) AS new_users,
    count(DISTINCT user_id) FILTER (week_start = cancel_week) AS cancelled_users,
    cancelled_users / active_users AS churn_rate
FROM weeks GROUP BY week_start"""


def retention_by_start_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each start-week cohort that is active in each subsequent week."""
    return lifecycle.weekly_retention(read_events(spark, data_dir))


RETENTION_SQL = f"""{_WITH_WEEKS},
sizes AS (SELECT start_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
SELECT start_week, ((week_start - start_week) // 7)::INT AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM weeks JOIN sizes USING (start_week) GROUP BY start_week, week_start, cohort_users"""


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival by starting plan, censoring users who have not cancelled."""
    return lifecycle.survival_by_start_plan(read_events(spark, data_dir))


SURVIVAL_SQL = f"""{sql.WITH_TIMED_EVENTS},
users AS (
    SELECT first(is_paid ORDER BY ts_ms, is_paid DESC) AS started_paid, churn,
        (coalesce(min(ts_ms) FILTER (is_cancel), (SELECT max(ts_ms) FROM events)) - min(ts_ms))
            // 86400000 AS tenure_days
    FROM (SELECT *, coalesce(level = 'paid', false) AS is_paid FROM events)
    GROUP BY user_id, churn
),
endings AS (
    SELECT started_paid, tenure_days,
        (sum(count(*)) OVER (PARTITION BY started_paid ORDER BY tenure_days DESC))::BIGINT
            AS at_risk,
        count(*) FILTER (churn = 1) AS cancelled, count(*) FILTER (churn = 0) AS censored
    FROM users GROUP BY started_paid, tenure_days
)
SELECT *, product(1 - cancelled / at_risk) OVER so_far AS survival
FROM endings WINDOW so_far AS (PARTITION BY started_paid ORDER BY tenure_days)"""


def activity_before_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churned users' activity by page and number of days before cancellation."""
    return lifecycle.activity_before_cancellation(read_events(spark, data_dir))


PRE_CANCELLATION_ACTIVITY_SQL = f"""{sql.WITH_TIMED_EVENTS},
lined_up AS (
    SELECT *, min(ts_ms) FILTER (is_cancel) OVER (PARTITION BY user_id) - ts_ms AS lead_ms,
        lead_ms // 86400000 AS days_before
    FROM events
)
SELECT days_before, page, count(*) AS events, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY days_before) AS day_share
FROM lined_up WHERE lead_ms > 0 GROUP BY days_before, page"""


def user_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rolling 7-day play counts to detect declining engagement."""
    return lifecycle.activity_trend(read_events(spark, data_dir))


ACTIVITY_TREND_SQL = f"""{sql.WITH_TIMED_EVENTS},
days AS (
    SELECT user_id, {sql.EVENT_TIME}::DATE AS day, count(*) FILTER (page = 'NextSong') AS plays
    FROM events GROUP BY ALL
)
SELECT today.user_id, today.day AS activity_date, today.plays,
    (sum(past.plays) FILTER (today.day - past.day < 7))::BIGINT AS plays_7d,
    coalesce(sum(past.plays) FILTER (today.day - past.day BETWEEN 7 AND 13), 0)::BIGINT
        AS plays_prior_7d,
    min(nullif(today.day - past.day, 0))::INT AS idle_days
FROM days today JOIN days past ON past.user_id = today.user_id AND past.day <= today.day
GROUP BY ALL"""


def plan_change_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-session completion rates for the upgrade, downgrade and cancellation funnels."""
    return sessions.plan_change_funnels(read_events(spark, data_dir))


FUNNELS_SQL = f"""{sql.WITH_TIMED_EVENTS},
funnels(funnel, opening, closing) AS (
    VALUES ('upgrade', 'Upgrade', 'Submit Upgrade'), ('downgrade', 'Downgrade', 'Submit Downgrade'),
        ('cancel', 'Cancel', 'Cancellation Confirmation')
),
openings AS (
    SELECT funnel, closing, user_id, session_id, min(ts_ms) AS opened_ms
    FROM funnels LEFT JOIN events ON page = opening GROUP BY ALL
),
attempts AS (
    SELECT *, (
        SELECT min(ts_ms) FROM events
        WHERE (user_id, session_id, page) = (openings.user_id, openings.session_id, closing)
            AND ts_ms >= opened_ms
    ) AS closed_ms
    FROM openings
)
SELECT funnel, count(opened_ms) AS opened, count(closed_ms) AS completed,
    completed / nullif(opened, 0) AS completion_rate,
    avg(closed_ms - opened_ms) / 1000 AS mean_seconds
FROM attempts GROUP BY funnel"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's page transition counts and probabilities within sessions."""
    return sessions.cohort_transitions(read_events(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""{sql.WITH_EVENTS},
steps AS (
    SELECT churn, page AS from_page,
        lead(page) OVER (PARTITION BY user_id, session_id ORDER BY ts_ms, page) AS to_page
    FROM events WHERE ts_ms IS NOT NULL AND page IS NOT NULL
)
SELECT churn, from_page, to_page, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY churn, from_page) AS share
FROM steps WHERE to_page IS NOT NULL GROUP BY churn, from_page, to_page"""


def cancel_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a confirmed cancellation from each page."""
    return markov.reach_probabilities(read_events(spark, data_dir))
