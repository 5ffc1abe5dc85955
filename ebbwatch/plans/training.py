"""Training, tuning and comparing classifiers."""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import training
from ebbwatch.jobs.etl import EtlOutputs, run_etl
from ebbwatch.jobs.training import ModelPaths, TableSize
from ebbwatch.models import recipes
from ebbwatch.models.recipes import Recipe
from ebbwatch.runtime import create_local_df, scratch_path
from ebbwatch.schemas import to_ddl
from ebbwatch.sources.archive import restore_feature_files, restore_log_files
from ebbwatch.sources.tables import read_events, read_history

EVALUATION_COLUMNS = "tp bigint, fp bigint, fn bigint, tn bigint, weighted_f1 double"


def _new_model_paths(spark: SparkSession) -> ModelPaths:
    return ModelPaths.under(scratch_path(spark, "models"))


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the feature CSV files and return each model's test metrics."""
    size, results = training.run_training(
        spark, restore_feature_files(spark, data_dir), _new_model_paths(spark)
    )
    rows = [(result.model.family, size.rows, *result.test) for result in results]
    return create_local_df(
        spark, rows, f"model string, input_rows bigint, {EVALUATION_COLUMNS}"
    )


def log_to_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the raw log, then run the training job on its CSV output."""
    outputs = EtlOutputs.under(scratch_path(spark, "etl"))
    run_etl(spark, restore_log_files(spark, data_dir), outputs)
    size, results = training.run_training(
        spark, outputs.features, _new_model_paths(spark)
    )
    rows = [(result.model.family, *size, *result.test) for result in results]
    size_columns = "users bigint, churned_users bigint, feature_count int"
    return create_local_df(
        spark, rows, f"model string, {size_columns}, {EVALUATION_COLUMNS}"
    )


def training_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training across three runs that share only their model directories.

    Each model is trained once: the first run trains the random forest, the second trains the
    remaining models, and the third only loads saved models.
    """
    table = read_history(spark, data_dir)
    paths = _new_model_paths(spark)
    rows = []
    for run, run_recipes in enumerate(
        [[recipes.FOREST], recipes.UNTUNED_RECIPES, recipes.UNTUNED_RECIPES], start=1
    ):
        for result in training.train_and_test(
            table, run_recipes, paths._asdict(), reuse_saved=True
        ):
            metrics = result.test
            rows.append(
                (
                    run,
                    result.model.family,
                    result.source,
                    metrics.rows,
                    metrics.weighted_f1,
                )
            )
    schema = (
        "run int, model string, source string, test_users bigint, weighted_f1 double"
    )
    return create_local_df(spark, rows, schema)


def churn_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the log, tune three model families on their full grids, and rank them."""
    size, results = training.run_study(
        read_events(spark, data_dir), _new_model_paths(spark)
    )
    rows = [
        (
            result.model.family,
            size.rows,
            size.churned,
            len(result.tuning.trials),
            json.dumps(result.tuning.best.candidate),
            result.test.weighted_f1,
            rank,
        )
        for rank, result in enumerate(results, start=1)
    ]
    schema = (
        "model string, users bigint, churned_users bigint,"
        " candidates int, best_settings string, test_f1 double, place int"
    )
    return create_local_df(spark, rows, schema)


def _tuning_report(
    spark: SparkSession, data_dir: str, recipe: Recipe, grid_columns: Mapping[str, str]
) -> DataFrame:
    """Tune and save one model family and list its candidates. Only the best has a test score."""
    paths = {recipe.family: scratch_path(spark, recipe.family)}
    (result,) = training.train_and_test(read_history(spark, data_dir), [recipe], paths)
    rows = []
    for trial in result.tuning.trials:
        is_best = trial is result.tuning.best
        test_f1 = result.test.weighted_f1 if is_best else None
        rows.append((*trial.candidate.values(), trial.mean_f1, is_best, test_f1))
    schema = f"{to_ddl(grid_columns)}, mean_f1 double, is_best boolean, test_f1 double"
    return create_local_df(spark, rows, schema)


def logistic_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 2-fold cross-validation on four logistic regression penalties and save the best model."""
    columns = {"l1_share": "double", "penalty": "double"}
    return _tuning_report(spark, data_dir, recipes.LOGISTIC_GRID, columns)


def tree_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on eight decision trees and save the best model."""
    columns = {"impurity": "string", "max_depth": "int"}
    return _tuning_report(spark, data_dir, recipes.TREE_GRID, columns)


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on 36 random forests and save the best model."""
    columns = {"num_trees": "int", "max_depth": "int", "max_bins": "int"}
    return _tuning_report(spark, data_dir, recipes.FOREST_GRID, columns)


def validated_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a model family on the test split and evaluate it on a held-out validation split."""
    table = read_history(spark, data_dir)
    results, validation = training.select_and_validate(
        table, scratch_path(spark, "winner")
    )
    user_count = TableSize.of(table).rows
    rows = [
        ("test", result.model.family, user_count, *result.test) for result in results
    ]
    rows.append(("validation", results[0].model.family, user_count, *validation))
    schema = f"split string, model string, input_users bigint, {EVALUATION_COLUMNS}"
    return create_local_df(spark, rows, schema)


def next_period_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 29)
) -> DataFrame:
    """Train on two weeks of cancellations and predict the next two from earlier events only."""
    events = read_events(spark, data_dir).unionByName(
        read_events(spark, data_dir, "fresh_log")
    )
    return training.backtest(events, cutoff)
