"""Feature export, model publication and promotion, and retention campaigns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, lit

from ebbwatch.jobs import scoring
from ebbwatch.jobs.campaign import write_campaign
from ebbwatch.jobs.promotion import promote_best_model
from ebbwatch.jobs.training import TableSize
from ebbwatch.models import recipes
from ebbwatch.models.training import train, tune
from ebbwatch.models.vectors import training_set
from ebbwatch.operators.features import FeatureTable, build_features
from ebbwatch.plans import shared_sql as sql
from ebbwatch.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    scratch_path,
    temporary_table,
)
from ebbwatch.schemas import STANDARD_PAGES
from ebbwatch.sources.feature_files import read_feature_files
from ebbwatch.sources.feature_tables import copy_feature_csv, write_feature_csv
from ebbwatch.sources.tables import read_events, read_history, read_table

PUBLICATION_SCHEMA = (
    "model string, tree_no bigint, node_no bigint, feature string, weight double, threshold double,"
    " churn_share double, users bigint, mean_probability double, max_gap double"
)


def _has_both_classes(table: FeatureTable) -> bool:
    size = TableSize.of(table)
    return 0 < size.churned < size.rows


def feature_csv_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a standalone feature CSV copy, then score users from both the CSV and the log."""
    events = read_events(spark, data_dir)
    csv_path, copy_path, model_path = (
        scratch_path(spark, name) for name in ("csv", "copy", "model")
    )
    table = build_features(events)
    with temporary_table(table.wide(), "features") as features_df:
        write_feature_csv(table.with_rows(features_df), csv_path)
    copy_feature_csv(spark, csv_path, copy_path)

    table = read_feature_files(spark, copy_path).table
    table = table.with_rows(materialize(table.rows, "received"))
    null_score = lit(None).cast("double")
    users = table.rows.withColumns(
        {"csv_probability": null_score, "log_probability": null_score}
    )
    if _has_both_classes(table):
        model = train(recipes.LOGISTIC, table)
        model.save(spark, model_path)
        log_scores = scoring.score_log_with_model(
            events, model_path, scratch_path(spark, "scores")
        )
        log_scores = log_scores.select(
            "user_id", col("probability").alias("log_probability")
        )
        users = model.score(table).withColumnRenamed("probability", "csv_probability")
        users = users.join(log_scores, "user_id")

    page_entries = arrays_zip(
        lit(list(table.pages)).cast("array<string>").alias("pages"),
        array(*table.pages.values()).cast("array<bigint>").alias("page_counts"),
    )
    visited_pages = F.filter(page_entries, lambda entry: entry["page_counts"] != 0)
    array_columns = [
        visited_pages[name].alias(name) for name in ("pages", "page_counts")
    ]
    return users.select(
        "user_id", "churn", *array_columns, "csv_probability", "log_probability"
    )


def model_publication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three models on all users, publish them as tables and report scoring parity."""
    table = read_history(spark, data_dir)
    empty_df = create_local_df(spark, [], PUBLICATION_SCHEMA)
    if not _has_both_classes(table):
        return empty_df
    with training_set(table) as data:
        fits = run_concurrently(
            spark, [partial(tune, recipe, data) for recipe in recipes.UNTUNED_RECIPES]
        )
    models = {fit.model.family: fit.model for fit in fits}
    paths = scratch_path(spark, "weights"), scratch_path(spark, "nodes")
    weights, nodes = scoring.publish_models(spark, models, *paths)
    return (
        weights.unionByName(nodes, allowMissingColumns=True)
        .join(scoring.compare_published_scores(table, models, weights, nodes), "model")
        .select(empty_df.columns)
    )


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published models and a challenger on the log's users and promote the best."""
    table = build_features(read_events(spark, data_dir), STANDARD_PAGES)
    published = [
        read_table(spark, data_dir, name) for name in ("model_weights", "model_nodes")
    ]
    with temporary_table(table.wide(), "features") as features_df:
        return promote_best_model(
            table.with_rows(features_df), *published, scratch_path(spark, "promotion")
        )


def retention_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select retained users who are likely to churn and recommend unplayed songs to each."""
    events = read_events(spark, data_dir)
    weights = read_table(spark, data_dir, "model_weights")
    return write_campaign(events, weights, scratch_path(spark, "campaign"))


CAMPAIGN_SQL = f"""{sql.WITH_EVENTS},
users AS (
    SELECT user_id, {sql.PROFILE_AGGREGATES}, {sql.STANDARD_PAGE_COUNTS}
    FROM events WHERE churn = 0 GROUP BY ALL
),
leaving AS (
    SELECT user_id, avg(1 / (1 + exp(-margin))) AS probability FROM {sql.margins("users")}
    GROUP BY user_id HAVING probability > 0.5
),
plays AS (
    SELECT user_id, song, count(*) AS plays, max(ts_ms) AS last_ms FROM events
    WHERE song IS NOT NULL GROUP BY ALL
),
favourites AS (
    SELECT user_id, first(song ORDER BY plays DESC, last_ms DESC NULLS LAST, song) AS favourite
    FROM plays SEMI JOIN leaving USING (user_id) GROUP BY user_id
),
neighbours AS (
    SELECT fan.song AS favourite, other.song, count(*) AS shared
    FROM plays fan JOIN plays other USING (user_id)
    WHERE fan.song IN (SELECT favourite FROM favourites) GROUP BY ALL
),
offers AS (
    SELECT user_id, list(song ORDER BY shared DESC, song)[:3] AS songs
    FROM favourites JOIN neighbours USING (favourite) ANTI JOIN plays USING (user_id, song)
    GROUP BY user_id
)
SELECT user_id, probability, favourite, coalesce(songs, []) AS promoted
FROM leaving LEFT JOIN favourites USING (user_id) LEFT JOIN offers USING (user_id)"""
