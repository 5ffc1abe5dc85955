"""Churn driver analysis, user segmentation and song recommendations, fitted on all users."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models import components, explain, segments
from ebbwatch.models.recommender import recommend_songs
from ebbwatch.models.scaling import standardise
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import scratch_path, store_table
from ebbwatch.sources.tables import read_events, read_history


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of an L1-regularised logistic regression on churn."""
    return explain.logistic_weights(read_history(spark, data_dir))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readable rules from a depth-2 decision tree, with each rule's user coverage."""
    table = read_history(spark, data_dir)
    return explain.rule_coverage(table, explain.learn_rules(table))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest importance."""
    return explain.forest_importances(read_history(spark, data_dir))


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the top three principal components and save each user's scores."""
    scaled = standardise(read_history(spark, data_dir))
    pca = components.principal_components(scaled)
    store_table(
        components.component_scores(scaled, pca), scratch_path(spark, "components")
    )
    return components.loading_table(spark, pca)


def user_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 6
) -> DataFrame:
    """Return each user's behavioural segment and its churn rate, and save the segment means."""
    scaled = standardise(read_history(spark, data_dir))
    users = segments.assign_segments(scaled.rows, scaled.names, num_segments)
    profiles = store_table(
        segments.segment_profiles(users, scaled.names), scratch_path(spark, "segments")
    )
    rates = profiles.select("segment", "segment_churn_rate")
    return lookup_join(users, rates, ["segment"], "left").select(
        "user_id", "churn", *rates.columns
    )


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs per listener by collaborative filtering and save the result."""
    recommendations = recommend_songs(read_events(spark, data_dir))
    return store_table(recommendations, scratch_path(spark, "recommendations"))
