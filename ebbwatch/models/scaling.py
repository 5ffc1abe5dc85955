"""Standardise features for regularisation and distance metrics. Nulls are treated as 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_samp, when

from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.statistics import feature_values
from ebbwatch.runtime import collect_bounded


def feature_moments(table: FeatureTable) -> DataFrame:
    """Compute each feature's mean and sample standard deviation (exactly 0 if constant)."""
    value = col("value")
    std_dev = when(F.min(value) < F.max(value), stddev_samp(value)).otherwise(0.0)
    return (
        feature_values(table.with_rows(table.rows.fillna(0, table.names)))
        .groupBy("feature")
        .agg(avg(value).alias("mean"), std_dev.alias("std_dev"))
    )


def standardise(table: FeatureTable, moments: DataFrame | None = None) -> FeatureTable:
    """Convert each feature to a z-score. Constant features become 0.

    Args:
        moments: Saved ``feature_moments`` for scaling new users. Computed from the table if omitted.
    """
    moments = feature_moments(table) if moments is None else moments
    non_constant = moments.where(
        col("feature").isin(table.names) & (col("std_dev") > 0)
    )
    values = dict(zip(table.names, table.values(), strict=True))
    scaled = dict.fromkeys(table.names, lit(0.0))
    for row in collect_bounded(non_constant, len(table.names), "feature moments"):
        scaled[row.feature] = (values[row.feature] - row.mean) / row.std_dev
    return table.with_rows(table.rows.withColumns(scaled))
