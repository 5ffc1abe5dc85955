"""Principal component analysis (PCA) of standardised features."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from ebbwatch.functions.numbers import sum_columns
from ebbwatch.models.vectors import as_vector
from ebbwatch.operators.features import FeatureTable
from ebbwatch.runtime import cached, create_local_df


class Component(NamedTuple):
    """A principal component's unit loading vector and explained variance ratio."""

    loadings: dict[str, float]
    variance_share: float | None


def principal_components(scaled: FeatureTable, k: int = 3) -> list[Component]:
    """Return the top ``k`` components, signed so that their largest-magnitude loading is positive.

    If the data has no variance, the directions are arbitrary and ``variance_share`` is ``None``.
    """
    if scaled.rows.where(greatest(*scaled.names) > 0).isEmpty():
        axes = np.eye(k, len(scaled.names))
        variance_ratios = [None] * k
    else:
        with cached(scaled.rows.select(as_vector(scaled.values()))) as vectors:
            model = PCA(k=k, inputCol="features").fit(vectors)
        axes = model.pc.toArray().T
        variance_ratios = model.explainedVariance.toArray().tolist()

    def to_loadings(axis: np.ndarray) -> dict[str, float]:
        largest = axis[np.abs(axis).round(12).argmax()]
        return dict(zip(scaled.names, (axis * np.sign(largest)).tolist(), strict=True))

    return list(map(Component, map(to_loadings, axes), variance_ratios))


def component_scores(scaled: FeatureTable, components: list[Component]) -> DataFrame:
    """Project each user's features onto the principal components."""
    scores = [
        sum_columns(
            col(name) * loading for name, loading in component.loadings.items()
        ).alias(f"component_{component_no}")
        for component_no, component in enumerate(components, start=1)
    ]
    return scaled.rows.select("user_id", *scores)


def loading_table(spark: SparkSession, components: list[Component]) -> DataFrame:
    rows = [
        (component_no, feature, loading, component.variance_share)
        for component_no, component in enumerate(components, start=1)
        for feature, loading in component.loadings.items()
    ]
    schema = "component int, feature string, loading double, variance_share double"
    return create_local_df(spark, rows, schema)
