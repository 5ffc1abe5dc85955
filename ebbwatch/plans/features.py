"""Feature engineering and training data preparation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, row_number

from ebbwatch.filesystem import Location
from ebbwatch.models.scaling import feature_moments, standardise
from ebbwatch.models.vectors import labels_by_frequency
from ebbwatch.operators.features import build_features, page_counts_long
from ebbwatch.operators.lifecycle import build_engagement_features
from ebbwatch.operators.sampling import assign_splits
from ebbwatch.operators.snapshots import available_at_ms, build_training_snapshots
from ebbwatch.operators.vocabulary import describe_pages
from ebbwatch.plans import shared_sql as sql
from ebbwatch.runtime import scratch_path, store_table
from ebbwatch.sources.feature_tables import read_feature_table, write_feature_parquet
from ebbwatch.sources.tables import read_events, read_history, write_partitioned_table

SNAPSHOT_CUTOFFS = tuple(date(2024, 3, 18) + timedelta(weeks=week) for week in range(5))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled feature row per user, excluding page counts that leak the label."""
    path = scratch_path(spark, "features")
    write_feature_parquet(build_features(read_events(spark, data_dir)), path)
    return read_feature_table(spark, path).packed()


USER_FEATURES_SQL = sql.WITH_EVENTS + sql.SELECT_FEATURES


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with additional listening frequency and recency features."""
    events = read_events(spark, data_dir)
    return build_features(events).with_block(build_engagement_features(events)).packed()


ENGAGEMENT_FEATURES_SQL = f"""{sql.WITH_EVENTS},
aged AS (
    SELECT user_id, page = 'NextSong' AS is_play,
        make_timestamp(epoch_us(max(received_at) OVER ()))::DATE - {sql.EVENT_TIME}::DATE AS age
    FROM events
),
engagement AS (
    SELECT user_id, days / 28 AS active_day_share, plays / nullif(days, 0) AS plays_per_active_day,
        last_week / nullif(plays, 0) AS last_week_play_share, days_since_active
    FROM (
        SELECT user_id, count(DISTINCT age) FILTER (age < 28) AS days,
            count(*) FILTER (is_play AND age < 28) AS plays,
            count(*) FILTER (is_play AND age < 7) AS last_week, min(age) AS days_since_active
        FROM aged WHERE age >= 0 GROUP BY user_id
    )
)
SELECT * FROM ({USER_FEATURES_SQL}) LEFT JOIN engagement USING (user_id)"""


def page_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log's pages with their feature positions and sanitised column names."""
    return describe_pages(read_events(spark, data_dir))


def user_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and page in long format, for when a pivot would be too wide."""
    return page_counts_long(read_events(spark, data_dir))


USER_PAGE_COUNTS_SQL = f"""{sql.WITH_EVENTS}
SELECT user_id, page, count(*) AS page_count,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS user_share
FROM events GROUP BY user_id, page"""


def feature_table_preview(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return the first ``size`` history rows in export order (lexicographic by user ID)."""
    table = read_history(spark, data_dir)
    preview_df = table.rows.orderBy("user_id").limit(size)
    return preview_df.select(
        row_number().over(Window.orderBy("user_id")).alias("place"),
        "user_id",
        "churn",
        array(*table.names).cast("array<double>").alias("features"),
    )


PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY user_id))::INT AS place, user_id, churn,
    {sql.FEATURE_VALUES} AS features
FROM user_history QUALIFY place <= 20"""


def training_vectors(
    spark: SparkSession, data_dir: str, layout_path: str | None = None
) -> DataFrame:
    """Build dense vectors and frequency-indexed labels, saving both orderings for scoring."""
    table = read_history(spark, data_dir)
    labels = labels_by_frequency(table)
    layout = Location(
        spark, layout_path or f"{scratch_path(spark, 'vector-layout')}/layout.json"
    )
    layout.create_json({"features": table.names, "labels": labels})
    return table.rows.select(
        "user_id",
        "churn",
        (col("churn") == labels[1]).cast("int").alias("label_index"),
        array(*table.values()).alias("features"),
    )


TRAINING_VECTORS_SQL = f"""
SELECT user_id, churn,
    CASE WHEN avg(churn) OVER () > 0.5 THEN 1 - churn ELSE churn END AS label_index,
    {sql.FILLED_FEATURE_VALUES} AS features
FROM user_history"""


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features and save their means and standard deviations for scoring."""
    table = read_history(spark, data_dir)
    moments = store_table(feature_moments(table), scratch_path(spark, "moments"))
    scaled = standardise(table, moments)
    return scaled.rows.select("user_id", "churn", array(*scaled.names).alias("scaled"))


SCALED_FEATURES_SQL = f"""
WITH cells AS (
    SELECT user_id, churn, unnest({sql.FILLED_FEATURE_VALUES}) AS x,
        unnest(range({len(sql.FEATURES)})) AS slot
    FROM user_history
),
scaled AS (
    SELECT *, CASE WHEN min(x) OVER feature = max(x) OVER feature THEN 0
        ELSE (x - avg(x) OVER feature) / stddev_samp(x) OVER feature END AS z
    FROM cells WINDOW feature AS (PARTITION BY slot)
)
SELECT user_id, churn, list(z ORDER BY slot) AS scaled FROM scaled GROUP BY ALL"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the 70/30 train/test split and three cross-validation folds used for training."""
    return assign_splits(read_history(spark, data_dir).rows)


def weekly_training_snapshots(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = SNAPSHOT_CUTOFFS
) -> DataFrame:
    """Build point-in-time features for each cutoff, labelled by churn in the next two weeks."""
    table = build_training_snapshots(
        read_events(spark, data_dir), cutoffs, available_at_ms()
    )
    snapshots_df = table.rows.select(
        "cutoff",
        "user_id",
        array(*table.values()).alias("features"),
        col("churn").alias("label"),
    )
    return write_partitioned_table(
        snapshots_df, scratch_path(spark, "snapshots"), by="cutoff"
    )


WEEKLY_SNAPSHOTS_SQL = f"""{sql.WITH_TIMED_EVENTS},
cutoffs AS (
    SELECT DATE '2024-03-18' + 7 * week::INT AS cutoff, epoch_ms(cutoff::TIMESTAMP) AS cutoff_ms
    FROM range(5) AS weeks(week)
),
known AS (
    SELECT cutoff, cutoff_ms, user_id, {sql.PROFILE_AGGREGATES}, {sql.STANDARD_PAGE_COUNTS}
    FROM events JOIN cutoffs ON ts_ms < cutoff_ms AND epoch_us(received_at) < cutoff_ms * 1000
    GROUP BY ALL
),
cancellations AS (SELECT user_id, min(ts_ms) AS cancel_ms FROM events WHERE is_cancel GROUP BY ALL)
SELECT cutoff, user_id, {sql.FILLED_FEATURE_VALUES} AS features,
    coalesce(cancel_ms - cutoff_ms < 14 * 86400000, false)::INT AS label
FROM known LEFT JOIN cancellations USING (user_id)
WHERE cancel_ms IS NULL OR cancel_ms >= cutoff_ms"""
