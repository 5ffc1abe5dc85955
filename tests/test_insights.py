"""Test explanatory and unsupervised models against brute-force NumPy implementations."""

from itertools import count, islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from ebbwatch.models import components, explain, segments
from ebbwatch.models.recommender import first_free_positions, recommend_songs
from ebbwatch.models.scaling import feature_moments, standardise
from ebbwatch.operators.statistics import compare_cohorts
from ebbwatch.plans import insights
from ebbwatch.runtime import TASK_ROWS_SETTING, create_local_df
from tests.datasets import Event, make_events_df, make_user_history, make_feature_table
from tests.helpers import (
    assert_same_rows,
    load_clean_log,
    load_features_and_labels,
    settings,
    collect_task_metrics,
)


def standardised(features: pd.DataFrame) -> pd.DataFrame:
    return ((features - features.mean()) / features.std()).fillna(0)


def gini_gain(labels: pd.Series, left_mask: pd.Series) -> float:
    def weighted_impurity(subset):
        return 2 * subset.sum() * (1 - subset.mean()) if len(subset) else 0.0

    return (
        weighted_impurity(labels)
        - weighted_impurity(labels[left_mask])
        - weighted_impurity(labels[~left_mask])
    )


def compute_best_gini_gains(features: pd.DataFrame, labels: pd.Series) -> pd.Series:
    """Return each feature's maximum Gini gain over all split thresholds."""

    def compute_best_gain(values):
        left = labels.groupby(values).agg(["sum", "count"]).cumsum().iloc[:-1]
        right = pd.Series({"sum": labels.sum(), "count": len(labels)}) - left
        purity = left["sum"] ** 2 / left["count"] + right["sum"] ** 2 / right["count"]
        return 2 * (purity.max() - labels.sum() ** 2 / len(labels))

    return features.apply(compute_best_gain)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_logistic_weights_converge_to_l1_regularised_optimum(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    features, labels = load_features_and_labels(data_dir)
    design_matrix = np.column_stack([np.ones(len(labels)), standardised(features)])

    def objective(margins, scaled_weights):
        loss = np.logaddexp(0, margins) - labels.values * margins
        return loss.mean() + 0.05 * np.abs(scaled_weights).sum()

    optimum = np.zeros(design_matrix.shape[1])
    step_size = 4 * len(labels) / np.linalg.norm(design_matrix, 2) ** 2
    for _ in range(5_000):
        errors = 1 / (1 + np.exp(-design_matrix @ optimum)) - labels.values
        optimum -= step_size * design_matrix.T @ errors / len(labels)
        optimum[1:] = np.sign(optimum[1:]) * np.maximum(
            np.abs(optimum[1:]) - 0.05 * step_size, 0
        )

    coefficients = (
        insights.logistic_coefficients(spark, data_dir).toPandas().set_index("feature")
    )
    weights = coefficients.loc[features.columns]
    assert len(coefficients) == 25 and np.isnan(coefficients.std_dev["intercept"])
    assert weights.std_dev.values == pytest.approx(features.std())
    assert (weights.weight[weights.std_dev == 0] == 0).all()
    margins = (features @ weights.weight).values + coefficients.weight["intercept"]
    fitted_objective = objective(margins, weights.weight * weights.std_dev)
    assert fitted_objective < objective(design_matrix @ optimum, optimum[1:]) + 1e-4


def test_cohort_comparison_includes_all_null_feature(spark):
    table = make_feature_table(spark, make_user_history(Random(11), users=5))
    table_with_nulls = table.with_rows(
        table.rows.withColumn("avg_length", lit(None).cast("double"))
    )
    actual_df = compare_cohorts(table_with_nulls).where("feature = 'avg_length'")
    assert_same_rows(actual_df, [("avg_length", 0, 0, *[None] * 5)])


def test_single_class_yields_no_weights_and_zero_importances(spark):
    table = make_feature_table(
        spark, make_user_history(Random(11), users=20, churn_share=0)
    )
    assert explain.logistic_weights(table).isEmpty()
    expected = [
        (name, 0.0, rank) for rank, name in enumerate(sorted(table.names), start=1)
    ]
    assert_same_rows(explain.forest_importances(table), expected)


@pytest.mark.parametrize("dataset", ["sample_dir", "large_dir"])
def test_tree_rules_have_correct_counts_and_near_optimal_splits(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    features, labels = load_features_and_labels(data_dir)
    nodes = sorted(insights.tree_rules(spark, data_dir).collect())
    assert [node.node_no for node in nodes] == [1, 2, 3, 4, 5, 6, 7]

    users_by_node = {1: features}
    for node in nodes:
        users = users_by_node[node.node_no]
        churn = labels[users.index]
        assert (node.users, node.churned_users) == (len(users), churn.sum())
        assert node.prediction == (churn.mean() > 0.5)
        if node.feature:
            left_mask = users[node.feature] <= node.threshold
            assert (
                gini_gain(churn, left_mask)
                >= 0.8 * compute_best_gini_gains(users, churn).max()
            )
            users_by_node[2 * node.node_no], users_by_node[2 * node.node_no + 1] = (
                users[left_mask],
                users[~left_mask],
            )


def test_best_split_feature_ranks_in_top_five_importances(spark, sample_dir):
    ranked = (
        insights.forest_feature_importance(spark, sample_dir)
        .toPandas()
        .sort_values("place")
    )
    assert ranked.place.tolist() == list(range(1, 25))
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    assert (
        compute_best_gini_gains(*load_features_and_labels(sample_dir)).idxmax()
        in ranked.feature[:5].tolist()
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_principal_components_match_numpy_svd(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    features, _ = load_features_and_labels(data_dir)
    _, singular_values, axes = np.linalg.svd(
        standardised(features), full_matrices=False
    )
    expected = [
        (
            i + 1,
            name,
            float(loading),
            float(singular_values[i] ** 2 / (singular_values**2).sum()),
        )
        for i, axis in enumerate(axes[:3])
        for name, loading in zip(
            features, axis * np.sign(max(axis, key=abs)), strict=True
        )
    ]
    assert_same_rows(insights.feature_components(spark, data_dir), expected)


def test_component_scores_match_explained_variance_ratios(spark):
    scaled = standardise(
        make_feature_table(spark, make_user_history(Random(12), users=60))
    )
    top_components = components.principal_components(scaled)
    scores = (
        components.component_scores(scaled, top_components)
        .toPandas()
        .set_index("user_id")
    )
    total_variance = scaled.rows.select(*scaled.names).toPandas().var().sum()
    variance_ratios = np.diag(
        [component.variance_share for component in top_components]
    )
    assert scores.cov().values / total_variance == pytest.approx(
        variance_ratios, abs=1e-9
    )


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_zero_variance_components_are_orthonormal(spark, copies):
    scaled = standardise(
        make_feature_table(spark, make_user_history(Random(12), users=1) * copies)
    )
    top_components = components.principal_components(scaled)
    axes = np.array([list(component.loadings.values()) for component in top_components])
    assert axes @ axes.T == pytest.approx(np.eye(3))
    assert [component.variance_share for component in top_components] == [None] * 3


def test_standardise_reuses_saved_moments_and_scales_single_user_to_zero(spark):
    table = make_feature_table(spark, make_user_history(Random(13), users=30))
    is_first_user = col("user_id").cast("int") == 0
    scaled = standardise(table.where(is_first_user), feature_moments(table))
    assert_same_rows(scaled.rows, standardise(table).where(is_first_user).rows)
    assert_same_rows(
        standardise(table.where(is_first_user)).rows.select(*table.names), [[0.0] * 24]
    )


def test_segments_are_compact_and_stable(spark, sample_dir):
    users = insights.user_segments(spark, sample_dir).toPandas().set_index("user_id")
    points = standardised(load_features_and_labels(sample_dir)[0])
    users = users.loc[points.index]
    centroids = points.groupby(users.segment).mean()
    assert centroids.index.tolist() == list(range(6))

    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(users)), users.segment].sum()
        <= 0.7 * (points.values**2).sum()
    )
    churn_rates = users.groupby("segment").churn.transform("mean")
    assert users.segment_churn_rate.values == pytest.approx(churn_rates)


@pytest.mark.parametrize("copies", [1, 300])
@pytest.mark.parametrize("distinct", [1, 4, 6, 9])
def test_skewed_points_yield_no_empty_segments(spark, distinct, copies):
    values = [0.0] * copies + [1000.0**power for power in range(distinct - 1)]
    users_df = create_local_df(spark, enumerate(values), "user_id int, x double")
    actual_df = (
        segments.assign_segments(users_df, ["x"], 6).select("segment").distinct()
    )
    assert_same_rows(actual_df, zip(range(min(distinct, 6))))


def take_excluding(candidates, excluded, limit):
    return islice(
        (candidate for candidate in candidates if candidate not in excluded), limit
    )


@pytest.mark.parametrize("size", [1, 10, 32, 70])
def test_first_free_positions_match_brute_force(spark, size):
    rng = Random(14)
    occupied = {
        "few": {5},
        "far": {1000},
        "whole blocks": set(range(640)),
        "all but the end of a block": set(range(63)),
        "rare gaps": set(rng.sample(range(3000), 2985)),
    }
    rows = [(user, 0, position) for user in occupied for position in occupied[user]]
    occupied_df = create_local_df(
        spark, rows, "user_id string, segment int, position bigint"
    )
    expected = [
        (user, 0, position, rank)
        for user in occupied
        for rank, position in enumerate(
            take_excluding(count(), occupied[user], size), start=1
        )
    ]
    assert_same_rows(first_free_positions(occupied_df, size), expected)


def test_rows_per_task_stay_bounded_with_many_users(spark):
    rows_per_task = 2_000
    num_users = 4 * spark.sparkContext.defaultParallelism * rows_per_task // 20
    occupied_df = spark.range(20 * num_users).selectExpr(
        "string(id div 20) AS user_id", "0 AS segment", "id % 20 * 100 AS position"
    )
    expected = [
        (str(user), 0, rank, rank) for user in range(num_users) for rank in (1, 2)
    ]
    conf_overrides = {
        TASK_ROWS_SETTING: str(rows_per_task),
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, conf_overrides):
        actual_df = first_free_positions(occupied_df, 2)
        task_metrics = collect_task_metrics(
            spark, lambda: assert_same_rows(actual_df, expected)
        )
    assert task_metrics.rows_received.max() < 2 * rows_per_task


def heard_by_user(data_dir, log_name="listen_log"):
    return (
        load_clean_log(data_dir, log_name)
        .dropna(subset="song")
        .groupby("user_id")
        .song.agg(set)
    )


def test_recommends_ten_unplayed_songs_per_user_or_all_remaining(
    spark, at_scale, odd_dir
):
    songs_by_user = heard_by_user(odd_dir)
    catalogue = set().union(*songs_by_user)
    recs = insights.song_recommendations(spark, odd_dir).toPandas().sort_values("place")
    assert set(recs.user_id) <= set(songs_by_user.index)
    assert min(len(catalogue - songs) for songs in songs_by_user) < 10
    for user, songs in songs_by_user.items():
        user_recs = recs[recs.user_id == user]
        assert user_recs.place.tolist() == list(
            range(1, min(10, len(catalogue - songs)) + 1)
        )
        assert user_recs.song.is_unique and set(user_recs.song) <= catalogue - songs
        assert user_recs.score.is_monotonic_decreasing


def test_recommendations_outperform_popularity_baseline_on_future_plays(
    spark, sample_dir
):
    past_songs = heard_by_user(sample_dir)
    future_songs = heard_by_user(sample_dir, "fresh_log")
    songs_by_popularity = past_songs.explode().value_counts().index
    baseline_recs = [
        (user, song)
        for user, songs in past_songs.items()
        for song in take_excluding(songs_by_popularity, songs, 10)
    ]
    recs = (
        insights.song_recommendations(spark, sample_dir)
        .select("user_id", "song")
        .collect()
    )

    def count_hits(pairs):
        return sum(song in future_songs.get(user, ()) for user, song in pairs)

    assert count_hits(recs) > 1.5 * count_hits(baseline_recs)


def test_log_without_plays_yields_no_recommendations(spark):
    assert recommend_songs(make_events_df(spark, [Event()])).isEmpty()
