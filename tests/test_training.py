"""Test splitting, training, tuning and persistence against holdout metrics and Spark ML results."""

import json
from dataclasses import replace
from datetime import date
from random import Random

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, lit, when

from ebbwatch.functions.times import DAY_MS, midnight_ms
from ebbwatch.jobs.training import ModelPaths, backtest, train_and_test
from ebbwatch.models import recipes
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.models.training import cross_validate, evaluate, train, tune
from ebbwatch.models.vectors import fit, labels_by_frequency, training_set
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.sampling import assign_splits, fold_number, split_name
from ebbwatch.plans import training as plans
from ebbwatch.plans.features import train_test_split, training_vectors
from ebbwatch.plans.ingestion import TYPED_FEATURE_FILES_SQL
from ebbwatch.plans.reporting import RAW_LOG_FEATURES_SQL
from ebbwatch.runtime import CONCURRENCY_SETTING
from ebbwatch.schemas import PROFILE_FEATURES
from ebbwatch.sources.tables import read_events
from tests.datasets import make_user_history, make_feature_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    load_clean_log,
    run_duckdb_query,
    load_features_and_labels,
    roc_auc,
    settings,
    stop_at_commit,
    weighted_f1,
)

ALL_FAMILY_RECIPES = (
    *recipes.UNTUNED_RECIPES,
    recipes.BOOSTED.fixed_at({"maxIter": 2}),
)
parametrize_model_families = pytest.mark.parametrize(
    "recipe", ALL_FAMILY_RECIPES, ids=lambda recipe: recipe.family
)


@pytest.fixture
def planted(spark):
    return make_feature_table(spark, make_user_history(Random(6), users=400))


def beats_never_predicting_churn(row) -> bool:
    return row.weighted_f1 > weighted_f1(0, 0, row.tp + row.fn, row.fp + row.tn)


def compute_baseline_test_f1(spark, data_dir) -> float:
    test_users = train_test_split(spark, data_dir).where("split = 'test'").toPandas()
    return weighted_f1(
        0, 0, (test_users.churn == 1).sum(), (test_users.churn == 0).sum()
    )


def test_split_and_fold_sizes_are_within_sampling_error(spark, large_dir):
    users = train_test_split(spark, large_dir).toPandas()
    assert (users.fold.isna() == (users.split == "test")).all()
    for group in (users, users[users.churn == 0], users[users.churn == 1]):
        fold_sizes = [((group.fold == fold).sum(), 0.7 / 3) for fold in range(3)]
        for size, fraction in [((group.split == "train").sum(), 0.7), *fold_sizes]:
            assert (
                abs(size - fraction * len(group))
                < 4 * (len(group) * fraction * (1 - fraction)) ** 0.5
            )


def test_split_depends_only_on_user_id_and_seed(planted):
    all_assignments = set(assign_splits(planted.rows).collect())
    assert (
        set(assign_splits(planted.rows.where("churn = 1").repartition(5)).collect())
        < all_assignments
    )
    assert set(assign_splits(planted.rows, seed=7).collect()) != all_assignments


@parametrize_model_families
def test_model_learns_signal_and_scores_match_after_reload(
    spark, planted, tmp_path, recipe
):
    model = train(recipe, planted.where(split_name() == "train"))
    assert evaluate(model, planted.where(split_name() == "test")).weighted_f1 > 0.85

    model.save(spark, str(tmp_path))
    loaded_model = ChurnModel.load(spark, str(tmp_path))
    assert replace(loaded_model, fitted=None) == replace(model, fitted=None)
    assert_same_rows(loaded_model.score(planted), model.score(planted))

    predictions_df = PipelineModel.load(str(tmp_path)).transform(planted.rows)
    pipeline_scores_df = predictions_df.select(
        "user_id", vector_to_array("probability")[1]
    )
    assert_same_rows(
        pipeline_scores_df, model.score(planted).select("user_id", "probability")
    )


@parametrize_model_families
def test_model_trains_without_positive_labels(planted, recipe):
    model = train(recipe, planted.where(col("churn") == 0))
    assert (
        model.score(planted).where("prediction = 0 AND probability < 0.5").count()
        == 400
    )


def test_scoring_aligns_features_by_name_under_schema_drift(planted):
    model = train(recipes.LOGISTIC, planted)
    pages = {"Lyrics": "page_lyrics"} | dict(reversed(planted.pages.items()))
    del pages["Home"]
    drifted = FeatureTable(
        planted.rows.withColumnRenamed("page_home", "page_lyrics"), pages
    )
    zeroed = planted.with_rows(planted.rows.withColumn("page_home", lit(0)))
    assert_same_rows(
        *[model.score(t).select("user_id", "probability") for t in (drifted, zeroed)]
    )


def test_newly_trained_model_scores_in_session_with_observation(planted):
    planted.rows.observe(Observation(), count("*")).count()
    assert evaluate(train(recipes.LOGISTIC, planted), planted).rows == 400


def test_churn_stays_the_positive_class_when_churners_are_the_majority(spark):
    table = make_feature_table(
        spark, make_user_history(Random(7), users=200, churn_share=0.8)
    )
    assert labels_by_frequency(table) == [1, 0]
    metrics = evaluate(train(recipes.TREE, table), table)
    assert metrics.tp > metrics.tn > metrics.fp


@pytest.mark.parametrize(
    "recipe",
    [
        recipes.TREE_GRID,
        replace(
            recipes.FOREST, grid={"numTrees": (1, 3), "maxDepth": (3, 5, 10)}, folds=2
        ),
        replace(recipes.LOGISTIC, grid={"regParam": (0.01, 1.0)}, folds=2),
    ],
    ids=lambda recipe: recipe.family,
)
def test_cross_validation_matches_fitting_each_candidate_separately(planted, recipe):
    fold_col = fold_number(recipe.folds)
    evaluator = MulticlassClassificationEvaluator(metricName="f1")
    with training_set(planted) as data:
        for trial in cross_validate(recipe, data):
            f1_sum = 0.0
            for fold in range(recipe.folds):
                estimator = recipe.fixed_at(trial.candidate).estimator()
                model = fit(estimator, data.vectors.where(fold_col != fold))
                f1_sum += evaluator.evaluate(
                    model.transform(data.vectors.where(fold_col == fold))
                )
            assert trial.mean_f1 == pytest.approx(f1_sum / recipe.folds), trial


def test_tuning_on_single_user_selects_first_candidate(spark):
    with training_set(
        make_feature_table(spark, make_user_history(Random(8), users=1))
    ) as data:
        assert tune(recipes.TREE_GRID, data).best == (
            recipes.TREE_GRID.candidates()[0],
            None,
        )


def test_training_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no rows"):
        train(recipes.TREE, make_feature_table(spark, []))


def test_holdout_labels_do_not_leak_into_training(planted):
    flipped_label = when(split_name() == "test", 1 - col("churn")).otherwise(
        col("churn")
    )
    tables = planted, planted.with_rows(
        planted.rows.withColumn("churn", flipped_label).repartition(3)
    )
    original, flipped = (
        train_and_test(table, [recipes.TREE_GRID], {})[0] for table in tables
    )
    assert original.tuning.trials == flipped.tuning.trials
    assert (original.test.tp, original.test.tn) == (flipped.test.fp, flipped.test.fn)


def test_resume_retrains_partially_saved_model_and_reuses_complete_model(
    planted, tmp_path
):
    def run_training(model_recipes):
        paths = ModelPaths.under(str(tmp_path))._asdict()
        results = train_and_test(planted, model_recipes, paths, reuse_saved=True)
        return [result.source for result in results]

    def get_forest_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "forest").rglob("*")
        }

    run_training([recipes.FOREST])
    original_mtimes = get_forest_mtimes()
    with stop_at_commit(), pytest.raises(SimulatedCrash):
        run_training([recipes.FOREST, recipes.TREE])
    assert (tmp_path / "tree").exists()
    assert run_training([recipes.FOREST, recipes.TREE]) == ["loaded", "trained"]
    assert get_forest_mtimes() == original_mtimes


def test_resumed_runs_load_saved_models_and_reproduce_scores(spark, sample_dir):
    runs = plans.training_resume_job(spark, sample_dir).toPandas()
    assert runs.source.tolist() == [
        "trained",
        "loaded",
        "trained",
        "trained",
        *["loaded"] * 3,
    ]
    assert runs.test_users.nunique() == 1
    assert (runs.groupby("model").weighted_f1.nunique() == 1).all()
    assert runs.weighted_f1.max() > compute_baseline_test_f1(spark, sample_dir)


def test_training_from_feature_files(spark, sample_dir):
    results = plans.training_job(spark, sample_dir).collect()
    row_count = len(run_duckdb_query(sample_dir, TYPED_FEATURE_FILES_SQL).fetchall())
    assert [row.model for row in results] == ["forest", "logistic", "tree"]
    assert {row.input_rows for row in results} == {row_count}
    assert len({(row.tp + row.fn, row.fp + row.tn) for row in results}) == 1
    for row in results:
        assert row.weighted_f1 == pytest.approx(
            weighted_f1(row.tp, row.fp, row.fn, row.tn)
        )
        assert 0.25 < (row.tp + row.fp + row.fn + row.tn) / row_count < 0.35
        assert beats_never_predicting_churn(row)


def test_training_from_raw_log_handles_edge_case_ids_and_page_names(spark, odd_dir):
    users = run_duckdb_query(
        odd_dir, f"SELECT churn, page_counts FROM ({RAW_LOG_FEATURES_SQL})"
    ).fetchall()
    expected_counts = (
        len(users),
        sum(churn for churn, _ in users),
        7 + len(users[0][1]),
    )
    results_df = plans.log_to_models_job(spark, odd_dir)
    counts_df = results_df.select("model", "users", "churned_users", "feature_count")
    assert_same_rows(
        counts_df, [(family, *expected_counts) for family in ModelPaths._fields]
    )


@pytest.mark.parametrize(
    ("query", "candidates"),
    [(plans.logistic_tuning, 4), (plans.tree_tuning, 8), (plans.forest_tuning, 36)],
)
def test_tuning_reports_every_candidate_and_tests_the_best(
    spark, sample_dir, query, candidates
):
    report = query(spark, sample_dir).toPandas()
    assert len(report.iloc[:, :-3].drop_duplicates()) == len(report) == candidates
    (best,) = report[report.is_best].itertuples()
    assert best.mean_f1 == report.mean_f1.max()
    assert best.test_f1 > compute_baseline_test_f1(spark, sample_dir)
    assert report.test_f1.count() == 1
    if query is plans.logistic_tuning:
        first_f1, second_f1 = report[report.penalty == 0].mean_f1
        assert first_f1 == pytest.approx(second_f1, abs=0.005)


def test_training_from_raw_log_beats_no_churn_baseline(spark, large_dir):
    results = plans.log_to_models_job(spark, large_dir).collect()
    assert any(map(beats_never_predicting_churn, results))


def test_saved_vector_layout_records_feature_and_label_order(
    spark, small_dir, tmp_path
):
    vectors = training_vectors(
        spark, small_dir, str(tmp_path / "layout.json")
    ).collect()
    layout = json.loads((tmp_path / "layout.json").read_text())
    features, labels = load_features_and_labels(small_dir)
    for row in vectors:
        assert row.features == features.loc[row.user_id, layout["features"]].tolist()
        assert layout["labels"][row.label_index] == labels[row.user_id]


def test_forest_on_large_input_is_independent_of_parallelism(spark, monkeypatch):
    def train_and_describe_forest(cores: int) -> str:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        feature_exprs = [
            f"pmod(xxhash64(id, '{name}'), 100) AS {name}" for name in PROFILE_FEATURES
        ]
        users_df = spark.range(0, 120_000, 1, cores).selectExpr(
            "string(id) AS user_id", *feature_exprs
        )
        noisy_label = expr("int(songs_count + pmod(hash(user_id), 100) > 110)")
        table = FeatureTable(users_df.withColumn("churn", noisy_label), {})
        forest = train(recipes.FOREST.fixed_at({"numTrees": 3}), table)
        return forest.fitted.toDebugString.partition("\n")[2]

    assert train_and_describe_forest(1) == train_and_describe_forest(7)


def test_study_ranks_three_tuned_families_with_bounded_concurrency(
    spark, sample_dir, monkeypatch
):
    active_fits = []
    concurrency_samples = []
    original_fit = JavaEstimator._fit

    def fit_with_tracking(estimator, df):
        active_fits.append(estimator)
        concurrency_samples.append(len(active_fits))
        try:
            return original_fit(estimator, df)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(JavaEstimator, "_fit", fit_with_tracking)
    labels = load_clean_log(sample_dir).groupby("user_id").churn.max()
    with settings(spark, {CONCURRENCY_SETTING: "4"}):
        study = plans.churn_study_job(spark, sample_dir).toPandas().sort_values("place")
    assert max(concurrency_samples) == 4
    assert study.set_index("model").candidates.to_dict() == {
        "forest": 36,
        "logistic": 4,
        "tree": 8,
    }
    assert (study.users == len(labels)).all() and (
        study.churned_users == labels.sum()
    ).all()
    assert study.test_f1.is_monotonic_decreasing
    # An F1 score near 1 would indicate target leakage from a cancellation page in the features.
    assert (
        weighted_f1(0, 0, labels.sum(), (1 - labels).sum()) < study.test_f1.max() < 0.95
    )


def test_best_model_is_evaluated_on_separate_validation_set(spark, sample_dir):
    *test_results, validation_result = plans.validated_model_choice(
        spark, sample_dir
    ).collect()
    assert (
        validation_result.model
        == min(test_results, key=lambda row: (-row.weighted_f1, row.model)).model
    )
    assert validation_result.input_users == len(load_features_and_labels(sample_dir)[1])
    for row in (*test_results, validation_result):
        assert 0.12 < (row.tp + row.fp + row.fn + row.tn) / row.input_users < 0.18
    assert beats_never_predicting_churn(validation_result)


def test_backtest_predicts_next_period_churn(spark, large_dir):
    log = pd.concat([load_clean_log(large_dir), load_clean_log(large_dir, "fresh_log")])
    days_since_cutoff = (log.ts_ms - midnight_ms(date(2024, 4, 29))) / DAY_MS
    cancellation_day = days_since_cutoff.where(log.is_cancel).groupby(log.user_id).min()
    is_eligible = (days_since_cutoff.groupby(log.user_id).min() < 0) & ~(
        cancellation_day < 0
    )

    scores = (
        plans.next_period_backtest(spark, large_dir).toPandas().set_index("user_id")
    )
    assert (
        scores.label.to_dict()
        == (cancellation_day[is_eligible] < 14).astype(int).to_dict()
    )
    assert roc_auc(scores.label, scores.probability) >= 0.75


def test_backtest_scores_ignore_events_after_cutoff(spark, sample_dir):
    events = read_events(spark, sample_dir)
    cutoff = date(2024, 4, 15)
    past_events = events.where(col("ts_ms") < midnight_ms(cutoff))
    assert_same_rows(
        backtest(events, cutoff).drop("label"),
        backtest(past_events, cutoff).drop("label"),
    )
