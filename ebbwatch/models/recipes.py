"""Supported classifiers, hyperparameters and tuning grids, using Spark ML parameter names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml import classification as ml

from ebbwatch.operators.sampling import SEED

Settings = Mapping[str, Any]

FAMILIES = {
    "forest": ml.RandomForestClassifier,
    "logistic": ml.LogisticRegression,
    "tree": ml.DecisionTreeClassifier,
    "boosted": ml.GBTClassifier,
}


@dataclass(frozen=True)
class Recipe:
    """A model family with fixed hyperparameters and an optional grid for cross-validation."""

    family: str
    settings: Settings
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    folds: int = 3

    def candidates(self) -> list[Settings]:
        """Return all parameter combinations in the grid. An empty grid yields one empty mapping."""
        combinations = product(*self.grid.values())
        return [dict(zip(self.grid, values, strict=True)) for values in combinations]

    def fixed_at(self, params: Settings) -> "Recipe":
        return replace(self, settings={**self.settings, **params}, grid={})

    def estimator(self) -> Estimator:
        return FAMILIES[self.family](**self.settings)


FOREST = Recipe(
    "forest",
    {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "impurity": "gini", "seed": SEED},
)
LOGISTIC = Recipe("logistic", {"regParam": 0.0, "maxIter": 100, "family": "binomial"})
TREE = Recipe("tree", {"impurity": "gini", "maxDepth": 2, "maxBins": 32, "seed": SEED})
BOOSTED = Recipe(
    "boosted", {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "seed": SEED}
)
SPARSE_LOGISTIC = LOGISTIC.fixed_at({"elasticNetParam": 1.0, "regParam": 0.05})

FOREST_GRID = replace(
    FOREST,
    grid={"numTrees": (1, 3, 5), "maxDepth": (3, 5, 7, 10), "maxBins": (20, 30, 40)},
)
LOGISTIC_GRID = replace(
    LOGISTIC, grid={"elasticNetParam": (0.1, 1.0), "regParam": (0.0, 0.05)}, folds=2
)
TREE_GRID = replace(
    TREE, grid={"impurity": ("entropy", "gini"), "maxDepth": (2, 4, 6, 8)}
)

# Presets for the three main model families, in increasing order of tuning cost.
UNTUNED_RECIPES = (FOREST, LOGISTIC, TREE)
DEFAULT_RECIPES = (FOREST, LOGISTIC, TREE_GRID)
FULL_GRID_RECIPES = (FOREST_GRID, LOGISTIC_GRID, TREE_GRID)
