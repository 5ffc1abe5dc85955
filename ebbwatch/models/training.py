"""Train and evaluate classifiers, with cross-validation for recipes that have a parameter grid."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from ebbwatch.functions.confusion import outcome_counts, weighted_f1
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.models.recipes import Recipe, Settings
from ebbwatch.models.trees import (
    Forest,
    churn_probabilities,
    prune_to_depth,
    extract_forest,
)
from ebbwatch.models.vectors import TrainingSet, fit, training_set
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.sampling import fold_number
from ebbwatch.runtime import run_concurrently


class Trial(NamedTuple):
    """A grid search candidate and its mean weighted F1 across validation folds."""

    candidate: Settings
    mean_f1: float | None


class TuningResult(NamedTuple):
    """The best candidate refitted on the full training set, and the results of all trials."""

    model: ChurnModel
    best: Trial
    trials: list[Trial]


class Evaluation(NamedTuple):
    """Test set confusion matrix and weighted F1. The F1 is ``None`` if the test set is empty."""

    tp: int
    fp: int
    fn: int
    tn: int
    weighted_f1: float | None

    @property
    def rows(self) -> int:
        return self.tp + self.fp + self.fn + self.tn


def train(recipe: Recipe, table: FeatureTable) -> ChurnModel:
    """Fit one recipe on all rows of a table."""
    with training_set(table) as data:
        return tune(recipe, data).model


def evaluate(model: ChurnModel, table: FeatureTable) -> Evaluation:
    return _evaluate(model.score(table).withColumn("label", col("churn")))


def _evaluate(predictions: DataFrame) -> Evaluation:
    counts = predictions.agg(*outcome_counts(col("label"), col("prediction")))
    return Evaluation(*counts.select("*", weighted_f1()).first())


def tune(recipe: Recipe, data: TrainingSet) -> TuningResult:
    """Run a grid search and refit the best candidate, choosing the first on ties.

    Cross-validation is skipped if there is only one candidate.
    """
    candidates = recipe.candidates()
    trials = (
        cross_validate(recipe, data)
        if len(candidates) > 1
        else [Trial(candidates[0], None)]
    )
    best_trial = max(trials, key=lambda trial: trial.mean_f1 or 0.0)
    best_recipe = recipe.fixed_at(best_trial.candidate)
    fitted = fit(best_recipe.estimator(), data.vectors)
    model = ChurnModel(
        fitted, best_recipe.family, best_recipe.settings, data.features, data.pages
    )
    return TuningResult(model, best_trial, trials)


def cross_validate(recipe: Recipe, data: TrainingSet) -> list[Trial]:
    """Cross-validate every candidate on the same folds, grouped by user.

    Folds and candidates run concurrently on one cached training set. Empty folds are skipped; if
    fewer than two remain, validation is not possible and the scores are ``None``.
    """
    fold = fold_number(recipe.folds)
    fold_ids = sorted(
        fold_id for (fold_id,) in data.vectors.select(fold).distinct().collect()
    )
    candidates = recipe.candidates()
    if len(fold_ids) < 2:
        return [Trial(candidate, None) for candidate in candidates]

    recipes = [recipe.fixed_at(candidate) for candidate in candidates]

    def score_fold(fold_id: int) -> list[float]:
        train_df = data.vectors.where(fold != fold_id)
        val_df = data.vectors.where(fold == fold_id)
        if recipe.family in ("tree", "forest") and "maxDepth" in recipe.grid:
            return _score_with_shared_fits(recipes, train_df, val_df, data.features)
        return _score_independently(recipes, train_df, val_df)

    fold_scores = run_concurrently(
        data.vectors.sparkSession, [partial(score_fold, i) for i in fold_ids]
    )
    candidate_scores = zip(*fold_scores, strict=True)
    return list(map(Trial, candidates, map(fmean, candidate_scores)))


def _score_independently(
    recipes: Sequence[Recipe], train_df: DataFrame, val_df: DataFrame
) -> list[float]:
    def score(recipe: Recipe) -> float:
        return _evaluate(
            fit(recipe.estimator(), train_df).transform(val_df)
        ).weighted_f1

    return run_concurrently(
        train_df.sparkSession, [partial(score, recipe) for recipe in recipes]
    )


def _score_with_shared_fits(
    recipes: Sequence[Recipe],
    train_df: DataFrame,
    val_df: DataFrame,
    features: Sequence[str],
) -> list[float]:
    """Score candidates, sharing one fit among those that differ only in depth.

    Only the deepest models are fitted; the others are derived by pruning, and all are scored in a
    single pass. The scores match those of ``_score_independently``.
    """
    spark = train_df.sparkSession
    depth_override = {
        "maxDepth": max(recipe.settings["maxDepth"] for recipe in recipes)
    }
    deepest_recipes = [
        recipe for recipe in recipes if recipe == recipe.fixed_at(depth_override)
    ]

    def fit_forest(recipe: Recipe) -> Forest:
        return extract_forest(spark, fit(recipe.estimator(), train_df), features)

    fitted_forests = run_concurrently(
        spark, [partial(fit_forest, r) for r in deepest_recipes]
    )

    def get_pruned_forest(recipe: Recipe) -> Forest:
        trees = fitted_forests[deepest_recipes.index(recipe.fixed_at(depth_override))]
        return [prune_to_depth(tree, recipe.settings["maxDepth"]) for tree in trees]

    forests = list(map(get_pruned_forest, recipes))
    probabilities = churn_probabilities(forests, features, vector_to_array("features"))
    scores = (
        val_df.select(
            "label", posexplode(probabilities).alias("candidate", "probability")
        )
        .groupBy("candidate")
        .agg(*outcome_counts(col("label"), (col("probability") > 0.5).cast("int")))
        .select("candidate", weighted_f1())
    )
    return [score for _, score in sorted(scores.collect())]
