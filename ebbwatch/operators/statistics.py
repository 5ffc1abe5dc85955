"""Exact statistics of the feature table.

Medians and ranks are computed from distinct value counts using partitioned running totals, so
neither a whole feature nor a run of tied values is ever shuffled to a single task.
"""

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    log,
    posexplode,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from ebbwatch.functions.numbers import sum_columns, ceil_div, floor_div, sum_if
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.operators.skew import broadcast_rows, lookup_join
from ebbwatch.runtime import cached, create_local_df, materialize

COHORTS = {"retained": 0, "churned": 1}
FEW_VALUES = 50_000


def _unpivot_features(table: FeatureTable) -> DataFrame:
    feature_cols = [col(name).cast("double").alias(name) for name in table.names]
    return table.rows.unpivot("churn", feature_cols, "feature", "value")


def feature_values(table: FeatureTable) -> DataFrame:
    """Unpivot the features into ``churn``, ``feature`` and ``value`` rows, dropping null values."""
    return _unpivot_features(table).where(col("value").isNotNull())


def compare_cohorts(table: FeatureTable) -> DataFrame:
    """Compute each feature's count, mean and exact median per cohort, and the effect size.

    The effect size is the difference in means divided by the square root of the mean of the two
    variances.
    """
    values = feature_values(table)
    value = col("value")
    variance = when(F.min(value) < F.max(value), var_samp(value)).when(
        count("*") > 1, 0.0
    )
    summaries = (
        values.groupBy("feature", "churn")
        .agg(
            count("*").alias("n"), avg(value).alias("mean"), variance.alias("variance")
        )
        .join(exact_medians(values, ["feature", "churn"]), ["feature", "churn"])
    )

    def get_stat(cohort: str, stat: str) -> Column:
        return F.max(when(col("churn") == COHORTS[cohort], col(stat)))

    mean_diff = get_stat("churned", "mean") - get_stat("retained", "mean")
    pooled_stddev = sqrt(
        (get_stat("churned", "variance") + get_stat("retained", "variance")) / 2
    )
    stat_cols = [
        get_stat(cohort, stat).alias(f"{cohort}_{stat}")
        for stat in ("n", "mean", "median")
        for cohort in COHORTS
    ]
    all_features = create_local_df(
        values.sparkSession, zip(table.names), "feature string"
    )
    return (
        summaries.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*stat_cols, try_divide(mean_diff, pooled_stddev).alias("effect"))
        .fillna(0, ["retained_n", "churned_n"])
    )


def _cumulative_counts(values: DataFrame, group: list[str]) -> DataFrame:
    """Return each distinct value's ``count``, the count of smaller values and the group total."""
    return with_running_totals(
        values.groupBy(*group, "value").count(), group, ["value"], ["count"]
    )


def _value_at(index: Column) -> Column:
    """Aggregate ``_cumulative_counts`` rows to the value at a 0-based index of the sorted group."""
    return F.max(when(col("count_before") <= index, col("value")))


def exact_medians(values: DataFrame, group: list[str]) -> DataFrame:
    """Compute the exact ``median`` of the ``value`` column for each group."""
    total = col("count_total")
    median = (_value_at(floor_div(total - 1, 2)) + _value_at(floor_div(total, 2))) / 2
    return _cumulative_counts(values, group).groupBy(*group).agg(median.alias("median"))


def feature_stability(baseline: FeatureTable, current: FeatureTable) -> DataFrame:
    """Measure each feature's drift since training as a population stability index (PSI).

    Values are binned at the exact deciles of the training baseline. Nulls get their own bin, so a
    feature that disappears or appears shows the most drift. Every non-empty bin is smoothed by
    adding 0.5 to both counts, which keeps the logarithm finite. By convention, a PSI above 0.25
    calls for retraining. Every feature has a row; its PSI is null if either table is empty.
    """
    deciles = [
        _value_at(ceil_div(col("count_total") * n, 10) - 1) for n in range(1, 10)
    ]
    edges = _cumulative_counts(feature_values(baseline), ["feature"]).groupBy("feature")
    edges = materialize(edges.agg(array(*deciles).alias("edges")), "deciles")
    values = _unpivot_features(baseline).withColumn("is_new", lit(False))
    values = values.unionByName(
        _unpivot_features(current).withColumn("is_new", lit(True))
    )
    value = col("value")
    bin_index = sum_columns(
        when(col("edges")[n] < value, 1).otherwise(0) for n in range(len(deciles))
    )

    def smoothed_fraction(count_col: str) -> Column:
        return (col(count_col) + 0.5) / F.sum(col(count_col) + 0.5).over(
            Window.partitionBy("feature")
        )

    expected = smoothed_fraction("old")
    actual = smoothed_fraction("new")
    all_features = create_local_df(
        values.sparkSession, zip(baseline.names), "feature string"
    )
    return (
        lookup_join(values, edges, ["feature"], "left")
        .groupBy("feature", when(value.isNotNull(), bin_index).alias("bin"))
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .withColumn("drift", (actual - expected) * log(actual / expected))
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *[
                sum_if(lit(True), side).alias(f"{side}_users")
                for side in ("old", "new")
            ],
            *[
                sum_if(isnull("bin"), side).alias(f"{side}_nulls")
                for side in ("old", "new")
            ],
            when((F.sum("old") > 0) & (F.sum("new") > 0), F.sum("drift")).alias(
                "drift"
            ),
        )
    )


def compute_correlations(table: FeatureTable) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the label and the features.

    Nulls are treated as 0, and tied values get their average rank. Correlations with a constant
    column are null. The table must have one row per user.
    """
    names = ["churn", *table.names]
    columns = [col("churn").cast("double"), *table.values()]
    ranked = _with_ranks(table.rows, columns)

    value_and_rank_cols = [
        F.max(when(col("slot") == slot, col(measure)))
        for measure in ("value", "rank")
        for slot in range(len(names))
    ]
    points = ranked.groupBy("user_id").agg(array(*value_and_rank_cols).alias("point"))
    matrix = _correlation_matrix(points, 2 * len(names))
    pearson = matrix[: len(names), : len(names)]
    spearman = matrix[len(names) :, len(names) :]

    sorted_indices = sorted(range(len(names)), key=names.__getitem__)
    return create_local_df(
        table.rows.sparkSession,
        [
            (names[a], names[b], pearson[a, b], spearman[a, b])
            for a, b in combinations(sorted_indices, 2)
        ],
        "column_a string, column_b string, pearson double, spearman double",
    ).replace(float("nan"), None)


def _with_ranks(rows: DataFrame, columns: list[Column]) -> DataFrame:
    """Return the ``value`` and normalized average ``rank`` per user and column index (``slot``).

    Uses a single join if all ranks can be broadcast. Otherwise high-cardinality columns are joined
    separately, so count features, which stay low-cardinality at any user count, are not shuffled.
    """
    slot = col("slot")
    slots = list(range(len(columns)))

    def unpivot_slots(subset: list[int]) -> DataFrame:
        values = posexplode(array(*[columns[n] for n in subset])).alias("slot", "value")
        return rows.select("user_id", values).withColumn("slot", lit(subset)[slot])

    rank = (col("count_before") + col("count") / 2) / col("count_total")
    ranks = _cumulative_counts(unpivot_slots(slots), ["slot"]).select(
        "slot", "value", rank.alias("rank")
    )
    observation = Observation()
    ranks = ranks.observe(
        observation, array(*[count_if(slot == n) for n in slots]).alias("sizes")
    )
    ranks = materialize(ranks, "ranks")
    cardinalities = observation.get["sizes"]

    can_broadcast = sum(cardinalities) <= broadcast_rows(ranks)
    high_cardinality = (
        [] if can_broadcast else [n for n in slots if cardinalities[n] > FEW_VALUES]
    )
    low_cardinality = [n for n in slots if n not in high_cardinality]
    # Both filters use the short high-cardinality list, so each scan can skip the other subset's
    # data pages.
    joined_dfs = [
        lookup_join(unpivot_slots(subset), ranks.where(predicate), ["slot", "value"])
        for subset, predicate in (
            (low_cardinality, ~slot.isin(high_cardinality)),
            (high_cardinality, slot.isin(high_cardinality)),
        )
        if subset
    ]
    return reduce(DataFrame.unionByName, joined_dfs)


def _correlation_matrix(points: DataFrame, size: int) -> np.ndarray:
    """Compute the Pearson matrix of the array column ``point``, with NaN for constant elements."""
    with cached(points.select(array_to_vector("point").alias("point"))) as vectors:
        if vectors.count() < 2:
            return np.full((size, size), np.nan)
        return Correlation.corr(vectors, "point").first()[0].toArray().clip(-1, 1)
