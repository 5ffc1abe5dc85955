"""Isotonic calibration: a non-decreasing step function that maps model scores to churn rates.

The pool adjacent violators algorithm (PAVA) merges adjacent scores whose churn rates do not
increase. Merge order does not affect the result, so range slices are pooled in parallel and then
merged. The remaining pools have strictly increasing rates, so n rows yield at most about n^(2/3)
pools, and usually far fewer.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from ebbwatch.functions.numbers import floor_div
from ebbwatch.operators.ordering import SLICE_COLUMN, with_range_slices
from ebbwatch.operators.skew import lookup_join

SLICES_PER_MERGE = 64
LOOKUP_BUCKETS = 4_096


def fit_calibration(points: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression per model on the output of ``count_by_probability``.

    Returns:
        One row per step, mapping probabilities in [``low``, ``high``) to ``calibrated``. Each
        model's first step starts at 0, and its last has a null ``high``.
    """
    pools = with_range_slices(points, ["model"], ["probability"])
    for keys in ([SLICE_COLUMN], [floor_div(col(SLICE_COLUMN), SLICES_PER_MERGE)], []):
        pools = pools.groupBy("model", *keys).applyInPandas(
            _pool_adjacent_violators, pools.schema
        )

    window = Window.partitionBy("model").orderBy("probability")
    is_first = row_number().over(window) == 1
    return pools.select(
        "model",
        when(is_first, 0.0).otherwise(col("probability")).alias("low"),
        lead("probability").over(window).alias("high"),
        (col("churned") / col("scored")).alias("calibrated"),
    )


def _pool_adjacent_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent violators. Each pool is returned as its first point, with the pool's counts."""
    points = points.sort_values("probability")
    pools: list[tuple[int, int, int]] = []
    counts = zip(points["scored"].tolist(), points["churned"].tolist(), strict=True)
    for start, (scored, churned) in enumerate(counts):
        while pools and pools[-1][2] * scored >= churned * pools[-1][1]:
            start, prev_scored, prev_churned = pools.pop()
            scored += prev_scored
            churned += prev_churned
        pools.append((start, scored, churned))
    starts, scored, churned = map(list, zip(*pools, strict=True))
    return points.iloc[starts].assign(scored=scored, churned=churned)


def apply_calibration(scores: DataFrame, materialized_steps: DataFrame) -> DataFrame:
    """Add ``calibrated`` by looking up ``model`` and ``probability``; null if no step matches."""
    probability = col("probability")
    low = col("low")
    bucket_range = sequence(_bucket(low), _bucket(coalesce("high", lit(1.0))))
    steps_by_bucket = (
        materialized_steps.withColumn("_bucket", explode(bucket_range))
        .groupBy("model", "_bucket")
        .agg(collect_list(struct(low, "calibrated")).alias("_steps"))
    )
    bucketed = scores.withColumn("_bucket", _bucket(probability))
    matched_step = array_max(
        F.filter("_steps", lambda step: step["low"] <= probability)
    )
    return lookup_join(bucketed, steps_by_bucket, ["model", "_bucket"], "left").select(
        *scores.columns, matched_step["calibrated"].alias("calibrated")
    )


def _bucket(probability: Column) -> Column:
    return floor(probability * LOOKUP_BUCKETS)
