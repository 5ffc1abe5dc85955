"""Batch scoring of user churn probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.jobs import scoring
from ebbwatch.models import recipes
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.models.linear import load_weights, most_at_risk
from ebbwatch.models.recipes import Recipe
from ebbwatch.models.training import train
from ebbwatch.operators.features import FeatureTable, build_features
from ebbwatch.operators.sampling import split_name
from ebbwatch.plans import shared_sql as sql
from ebbwatch.runtime import scratch_path, temporary_table
from ebbwatch.sources.tables import read_events, read_history, read_table


def _train_and_save(spark: SparkSession, recipe: Recipe, table: FeatureTable) -> str:
    path = scratch_path(spark, recipe.family)
    train(recipe, table).save(spark, path)
    return path


def _predict_with_reloaded_model(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> DataFrame:
    """Fit a model on the training split, save and reload it, then score all users."""
    table = read_history(spark, data_dir)
    path = _train_and_save(spark, recipe, table.where(split_name() == "train"))
    scored = ChurnModel.load(spark, path).score(table).withColumn("split", split_name())
    return scored.select("user_id", "churn", "split", "probability", "prediction")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's churn probability with a saved and reloaded random forest."""
    return _predict_with_reloaded_model(spark, data_dir, recipes.FOREST)


def boosted_trees_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's churn probability with saved and reloaded gradient-boosted trees."""
    return _predict_with_reloaded_model(spark, data_dir, recipes.BOOSTED)


def prediction_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all users with the sparse logistic model, exporting and rereading test predictions."""
    table = read_history(spark, data_dir)
    path = scratch_path(spark, "predictions")
    training_users = table.where(split_name() == "train")
    model = train(recipes.SPARSE_LOGISTIC, training_users)
    scoring.export_predictions(model, table.where(split_name() == "test"), path)

    exported = scoring.read_predictions(spark, model, path)
    return exported.unionByName(scoring.prediction_rows(model, training_users)).select(
        "user_id",
        col("label").alias("churn"),
        split_name().alias("split"),
        "features",
        col("raw_churned").alias("margin"),
        col("probability_churned").alias("probability"),
        "prediction",
    )


def saved_model_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the historical log and score the fresh log with its saved page vocabulary."""
    table = build_features(read_events(spark, data_dir))
    with temporary_table(table.wide(), "features") as features_df:
        model_path = _train_and_save(
            spark, recipes.FOREST, table.with_rows(features_df)
        )
    fresh_events = read_events(spark, data_dir, "fresh_log")
    return scoring.score_log_with_model(
        fresh_events, model_path, scratch_path(spark, "scores")
    )


def fresh_log_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fresh log with the published logistic models, tolerating new and missing pages."""
    return scoring.score_log_with_weights(
        read_events(spark, data_dir, "fresh_log"),
        read_table(spark, data_dir, "model_weights"),
        scores_path=scratch_path(spark, "scores"),
        gaps_path=scratch_path(spark, "layout-gaps"),
    )


FRESH_LOG_SCORES_SQL = f"""{sql.with_events("fresh_log")},
users AS (SELECT user_id, {sql.PROFILE_AGGREGATES}, {sql.STANDARD_PAGE_COUNTS} FROM events GROUP BY ALL)
SELECT user_id, model, margin, 1 / (1 + exp(-margin)) AS probability,
    (margin > 0)::INT AS prediction
FROM {sql.margins("users")}"""


def saved_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all users with the published trees and forests, without retraining."""
    return scoring.score_users_with_trees(
        read_history(spark, data_dir),
        read_table(spark, data_dir, "model_nodes"),
        scratch_path(spark, "scores"),
    )


TREE_SCORES_SQL = f"""
WITH RECURSIVE users AS (SELECT user_id, {sql.FEATURE_VALUES} AS x FROM user_history),
nodes AS (SELECT *, list_position({sql.FEATURE_NAMES}, feature) AS slot FROM model_nodes),
walks AS (
    SELECT user_id, nodes.* FROM users, nodes WHERE node_no = 1
    UNION ALL
    SELECT user_id, nodes.*
    FROM walks JOIN users USING (user_id) JOIN nodes
        ON nodes.model = walks.model AND nodes.tree_no = walks.tree_no
        AND nodes.node_no = 2 * walks.node_no + (coalesce(x[walks.slot], 0) > walks.threshold)::INT
    WHERE walks.feature IS NOT NULL
),
stops AS (
    SELECT user_id, model, tree_no, arg_max(churn_share, node_no) AS share FROM walks GROUP BY ALL
)
SELECT user_id, model, avg(share) AS probability, (avg(share) > 0.5)::INT AS prediction
FROM stops GROUP BY ALL"""


def at_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk retained users per published model and their top churn driver."""
    models = load_weights(read_table(spark, data_dir, "model_weights"))
    return most_at_risk(read_history(spark, data_dir), models)


AT_RISK_SQL = f"""
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY margin DESC, user_id))::INT AS place,
    user_id, margin, 1 / (1 + exp(-margin)) AS probability, main_reason
FROM {sql.margins("(SELECT * FROM user_history WHERE churn = 0)")}
QUALIFY place <= 100"""
