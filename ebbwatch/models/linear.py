"""Logistic models as plain weights, scored with column expressions in batch or streaming jobs."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    element_at,
    inline,
    lit,
    struct,
    when,
)

from ebbwatch.functions.numbers import sum_columns, sigmoid
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.skew import lookup_join, top_n_per_group
from ebbwatch.runtime import collect_bounded, materialize

INTERCEPT = "intercept"

# Weights become literals in the query plan.
MAX_WEIGHTS = 50_000

# A model's coefficients for the unscaled features, plus its intercept.
Weights = Mapping[str, float]


def load_weights(table: DataFrame) -> dict[str, Weights]:
    """Load each model's weights from a table of ``model``, ``feature`` and ``weight``."""
    models: dict[str, dict[str, float]] = defaultdict(dict)
    for row in collect_bounded(table, MAX_WEIGHTS, "model weights"):
        models[row.model][row.feature] = row.weight
    return dict(sorted(models.items()))


def fitted_weights(model: ChurnModel) -> Weights:
    """Return the intercept and coefficients of a fitted logistic model."""
    weights = [model.fitted.intercept, *model.fitted.coefficients.toArray().tolist()]
    return dict(zip([INTERCEPT, *model.features], weights, strict=True))


def linear_scores(table: FeatureTable, models: Mapping[str, Weights]) -> DataFrame:
    """Score each row once per ``model``, adding ``margin``, ``probability`` and ``prediction``."""
    margins = [
        struct(
            lit(model),
            sum_columns(_feature_contributions(table, weights).values())
            + weights.get(INTERCEPT, 0),
        )
        for model, weights in models.items()
    ]
    model_margins = array(*margins).cast("array<struct<model: string, margin: double>>")
    margin = col("margin")
    return table.rows.select("*", inline(model_margins)).withColumns(
        {"probability": sigmoid(margin), "prediction": (margin > 0).cast("int")}
    )


def _feature_contributions(table: FeatureTable, weights: Weights) -> dict[str, Column]:
    """Map feature names to their margin contributions, ignoring weights for missing features."""
    names = sorted(set(weights) & set(table.names))
    values = zip(names, table.values(names), strict=True)
    return {name: value * weights[name] for name, value in values}


def most_at_risk(
    table: FeatureTable, models: Mapping[str, Weights], top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` non-churned users with the highest margins for each model.

    ``main_reason`` is the feature with the largest positive contribution, or null if there is none.
    """
    retained = table.where(col("churn") == 0)
    margins = linear_scores(retained, models).select("model", "user_id", "margin")
    # Rank without the feature columns, then join them back for the top rows only.
    top_users = top_n_per_group(margins, ["model"], [desc("margin"), "user_id"], top_n)
    reasons = [
        when(
            col("model") == model,
            _largest_positive(_feature_contributions(table, weights)),
        )
        for model, weights in models.items()
    ]
    return lookup_join(
        retained.rows, materialize(top_users, "at-risk"), ["user_id"]
    ).select(
        "model",
        "place",
        "user_id",
        "margin",
        sigmoid(col("margin")).alias("probability"),
        coalesce(*reasons, lit(None).cast("string")).alias("main_reason"),
    )


def _largest_positive(terms: Mapping[str, Column]) -> Column:
    """Return the name of the largest positive term (the first on ties), or null if none exists."""
    values = array(lit(0.0), *terms.values())
    max_position = array_position(values, array_max(values)).cast("int")
    return element_at(lit([None, *terms]), max_position)
