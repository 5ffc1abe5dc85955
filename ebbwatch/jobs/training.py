"""Training jobs. All model families share one split, and held-out users are never trained on."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, log1p

from ebbwatch.filesystem import require_disjoint_paths, require_replaceable
from ebbwatch.models import recipes
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.models.foreign import IncompatibleModelError, find_model
from ebbwatch.models.recipes import Recipe
from ebbwatch.models.training import Evaluation, TuningResult, evaluate, train, tune
from ebbwatch.models.vectors import training_set
from ebbwatch.operators.features import FeatureTable, build_features
from ebbwatch.operators.sampling import TRAIN_TEST, TRAIN_TEST_VALIDATION, split_name
from ebbwatch.operators.snapshots import build_training_snapshots
from ebbwatch.runtime import run_concurrently, materialize, temporary_table
from ebbwatch.sources.feature_files import read_feature_files
from ebbwatch.sources.feature_tables import is_feature_table, read_feature_table


class ModelPaths(NamedTuple):
    """Output paths for the three main model families."""

    forest: str
    logistic: str
    tree: str

    @classmethod
    def under(cls, base_dir: str) -> "ModelPaths":
        return cls(*[f"{base_dir}/{family}" for family in cls._fields])


class TrainingResult(NamedTuple):
    """A model and its test set evaluation. ``tuning`` is ``None`` if the model was loaded."""

    model: ChurnModel
    tuning: TuningResult | None
    test: Evaluation

    @property
    def source(self) -> str:
        return "loaded" if self.tuning is None else "trained"


class TableSize(NamedTuple):
    rows: int
    churned: int
    features: int

    @classmethod
    def of(cls, table: FeatureTable) -> "TableSize":
        num_rows, num_churned = table.rows.agg(
            count("*"), count_if(col("churn") == 1)
        ).first()
        return cls(num_rows, num_churned, len(table.names))


def run_training(
    spark: SparkSession,
    feature_path: str,
    model_paths: ModelPaths,
    model_recipes: Sequence[Recipe] = recipes.DEFAULT_RECIPES,
    reuse_saved: bool = True,
) -> tuple[TableSize, list[TrainingResult]]:
    """Train classifiers from feature files, save them, and evaluate them on the test set.

    Args:
        feature_path: A table written by the ETL job, or externally produced feature CSV files.
    """
    require_disjoint_paths(spark, [feature_path, *model_paths])
    if is_feature_table(spark, feature_path):
        table = read_feature_table(spark, feature_path)
    else:
        table = read_feature_files(spark, feature_path).table
    return _materialise_and_train(table, model_recipes, model_paths, reuse_saved)


def run_study(
    events: DataFrame, model_paths: ModelPaths
) -> tuple[TableSize, list[TrainingResult]]:
    """Build features, tune each family on its full grid and save it. Return results best first."""
    require_disjoint_paths(events.sparkSession, model_paths)
    size, results = _materialise_and_train(
        build_features(events), recipes.FULL_GRID_RECIPES, model_paths
    )
    return size, sort_by_test_score(results)


def _materialise_and_train(
    table: FeatureTable,
    model_recipes: Sequence[Recipe],
    paths: ModelPaths,
    reuse_saved: bool = False,
) -> tuple[TableSize, list[TrainingResult]]:
    """Materialise the table and train on it, to avoid recomputing features for each evaluation."""
    with temporary_table(table.wide(), "training-rows") as df:
        materialised = table.with_rows(df)
        return TableSize.of(materialised), train_and_test(
            materialised, model_recipes, paths._asdict(), reuse_saved
        )


def train_and_test(
    table: FeatureTable,
    model_recipes: Sequence[Recipe],
    paths: Mapping[str, str],
    reuse_saved: bool = False,
    shares: Mapping[str, float] = TRAIN_TEST,
) -> list[TrainingResult]:
    """Tune and fit the recipes concurrently on the training set, and evaluate on the test set.

    Args:
        paths: Output path per model family. Each model is saved as soon as it is fitted. Families
            without a path are not saved.
        reuse_saved: Load completed models instead of refitting them, so an interrupted job can
            resume. An external pipeline is reused if it is compatible with the table. Otherwise
            the job fails before any fitting, because external pipelines are never overwritten.
    """
    spark = table.rows.sparkSession
    split = split_name(shares)
    target_paths = {
        recipe.family: paths[recipe.family]
        for recipe in model_recipes
        if recipe.family in paths
    }
    loaders = [
        partial(find_model, path, table)
        for path in target_paths.values()
        if reuse_saved
    ]
    saved_models = {
        family: model
        for family, model in zip(target_paths, run_concurrently(spark, loaders))
        if model
    }
    require_replaceable(
        spark,
        [path for family, path in target_paths.items() if family not in saved_models],
    )
    all_saved = all(recipe.family in saved_models for recipe in model_recipes)

    with (
        nullcontext() if all_saved else training_set(table.where(split == "train"))
    ) as train_data:

        def load_or_train(recipe: Recipe) -> TrainingResult:
            if recipe.family in saved_models:
                tuning, model = None, saved_models[recipe.family]
            else:
                tuning = tune(recipe, train_data)
                model = tuning.model
                if recipe.family in paths:
                    model.save(spark, paths[recipe.family])
            return TrainingResult(
                model, tuning, evaluate(model, table.where(split == "test"))
            )

        return run_concurrently(
            spark, [partial(load_or_train, recipe) for recipe in model_recipes]
        )


def evaluate_saved_models(
    table: FeatureTable, paths: Mapping[str, str]
) -> dict[str, Evaluation | str]:
    """Return each saved model's test evaluation, or the reason it is unusable, without training."""

    def load_and_evaluate(path: str) -> Evaluation | str:
        try:
            model = find_model(path, table)
        except IncompatibleModelError as error:
            return str(error)
        if model is None:
            return f"{path} holds no model yet"
        return evaluate(model, table.where(split_name() == "test"))

    results = run_concurrently(
        table.rows.sparkSession, [partial(load_and_evaluate, p) for p in paths.values()]
    )
    return dict(zip(paths, results, strict=True))


def sort_by_test_score(results: Sequence[TrainingResult]) -> list[TrainingResult]:
    """Sort results by descending weighted F1 on the test set, then by model family."""
    return sorted(
        results,
        key=lambda result: (-(result.test.weighted_f1 or 0), result.model.family),
    )


def select_and_validate(
    table: FeatureTable,
    model_path: str,
    model_recipes: Sequence[Recipe] = recipes.UNTUNED_RECIPES,
) -> tuple[list[TrainingResult], Evaluation]:
    """Save the model with the best test score, and evaluate it on the validation set.

    The best of several test scores is optimistically biased, so the validation set is excluded
    from model selection.

    Returns:
        The results sorted best first, and the best model's validation metrics.
    """
    results = sort_by_test_score(
        train_and_test(table, model_recipes, paths={}, shares=TRAIN_TEST_VALIDATION)
    )
    best_model = results[0].model
    best_model.save(table.rows.sparkSession, model_path)
    return results, evaluate(
        best_model, table.where(split_name(TRAIN_TEST_VALIDATION) == "validation")
    )


def backtest(
    events: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    recipe: Recipe = recipes.LOGISTIC,
) -> DataFrame:
    """Predict the cancellations after a cutoff with a model trained one horizon earlier.

    No data from the cutoff onwards leaks into the model. Features are log-transformed, so the
    model weighs ratios of counts, which do not drift as histories grow longer.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = build_training_snapshots(
        events, [train_cutoff, cutoff], col("ts_ms"), horizon_days
    )
    log_features = {name: log1p(greatest(name, lit(0))) for name in snapshots.names}
    table = snapshots.with_rows(
        materialize(snapshots.rows.withColumns(log_features), "snapshots")
    )

    model = train(recipe, table.where(col("cutoff") == train_cutoff))
    scored_df = model.score(table.where(col("cutoff") == cutoff))
    return scored_df.select("user_id", col("churn").alias("label"), "probability")
