"""Test model scoring, prediction export and model publishing."""

from random import Random

import numpy as np
import pytest

from ebbwatch.jobs import scoring
from ebbwatch.jobs.training import ModelPaths, train_and_test
from ebbwatch.models import recipes
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.models.linear import linear_scores, load_weights
from ebbwatch.models.training import train
from ebbwatch.models.trees import score_forests, load_forests
from ebbwatch.plans import scoring as plans
from ebbwatch.runtime import create_local_df
from ebbwatch.sources.csv_files import read_csv
from ebbwatch.sources.tables import WEIGHTS_SCHEMA
from tests.datasets import Event, make_events_df, make_user_history, make_feature_table
from tests.helpers import (
    assert_same_rows,
    load_clean_log,
    load_features_and_labels,
    roc_auc,
)


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (plans.forest_predictions, 0.8),
        (plans.boosted_trees_predictions, 0.78),
        (plans.prediction_export_job, 0.78),
    ],
)
def test_scores_all_users_and_meets_minimum_holdout_auc(
    spark, sample_dir, query, least_auc
):
    scores = query(spark, sample_dir).toPandas()
    _, labels = load_features_and_labels(sample_dir)
    assert_same_rows(scores[["user_id", "churn"]].values.tolist(), labels.items())
    assert (scores.prediction == (scores.probability > 0.5)).all()
    test_scores = scores[scores.split == "test"]
    assert 0.25 < len(test_scores) / len(scores) < 0.35
    assert roc_auc(test_scores.churn, test_scores.probability) >= least_auc


def test_export_job_scores_all_users_with_same_linear_model(spark, odd_dir):
    scores = plans.prediction_export_job(spark, odd_dir).toPandas().set_index("user_id")
    features = np.stack(scores.features)
    assert (
        features == load_features_and_labels(odd_dir)[0].loc[scores.index].values
    ).all()

    design_matrix = np.column_stack([features, np.ones(len(features))])
    assert design_matrix @ np.linalg.lstsq(design_matrix, scores.margin)[
        0
    ] == pytest.approx(scores.margin)
    assert scores.probability.values == pytest.approx(1 / (1 + np.exp(-scores.margin)))


def test_prediction_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    table = make_feature_table(spark, make_user_history(Random(9), users=80))
    model = train(recipes.SPARSE_LOGISTIC, table)
    for _ in range(2):
        scoring.export_predictions(model, table, str(tmp_path))
    exported_df = scoring.read_predictions(spark, model, str(tmp_path))
    assert_same_rows(exported_df, scoring.prediction_rows(model, table))


def test_published_tables_reproduce_fitted_model_scores(spark, tmp_path):
    table = make_feature_table(spark, make_user_history(Random(10), users=300))
    paths = ModelPaths.under(str(tmp_path))._asdict()
    results = train_and_test(table, recipes.UNTUNED_RECIPES, paths)
    weights_path = str(tmp_path / "weights")
    nodes_path = str(tmp_path / "nodes")
    models = {name: ChurnModel.load(spark, path) for name, path in paths.items()}
    scoring.publish_models(spark, models, weights_path, nodes_path)

    tree_scores_df = score_forests(table, load_forests(spark.read.parquet(nodes_path)))
    linear_scores_df = linear_scores(
        table, load_weights(spark.read.parquet(weights_path))
    )
    expected = [
        (row.user_id, result.model.family, row.probability, row.prediction)
        for result in results
        for row in result.model.score(table).collect()
    ]
    assert_same_rows(
        tree_scores_df.union(linear_scores_df.select(*tree_scores_df.columns)), expected
    )


def test_scoring_reports_unknown_pages_and_missing_features(spark, tmp_path):
    pages = ["Home", "Help", "Lyrics", "Lyrics", "Cancel", None]
    features = ["intercept", "songs_count", "page_home", "page_about", "page_radio"]
    scoring.score_log_with_weights(
        make_events_df(spark, [Event(page=page) for page in pages]),
        create_local_df(
            spark, [("m", feature, 1.0) for feature in features], WEIGHTS_SCHEMA
        ),
        scores_path=str(tmp_path / "scores"),
        gaps_path=str(tmp_path / "gaps"),
    )
    assert_same_rows(
        read_csv(
            spark, str(tmp_path / "gaps"), "gap string, name string, events bigint"
        ),
        [
            ("unknown page", "Lyrics", 2),
            ("missing feature", "page_about", 0),
            ("missing feature", "page_radio", 0),
        ],
    )


def test_saved_model_meets_minimum_auc_on_fresh_log(spark, large_dir):
    scores = (
        plans.saved_model_rescoring(spark, large_dir).toPandas().set_index("user_id")
    )
    labels = load_clean_log(large_dir, "fresh_log").groupby("user_id").churn.max()
    assert scores.churn.to_dict() == labels.to_dict()
    assert roc_auc(scores.churn, scores.probability) > 0.65
