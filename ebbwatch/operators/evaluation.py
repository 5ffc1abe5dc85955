"""Exact evaluation metrics over rows of ``model``, ``label`` and model output.

There are few models, so each holds a large share of the rows. Every metric therefore pre-aggregates
to counts per outcome, threshold or distinct score, and per-score counts are sorted in range slices.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile,
    rint,
    row_number,
    sequence,
    stack,
    try_divide,
    when,
)

from ebbwatch.functions.confusion import (
    OUTCOMES,
    baseline_f1,
    score_desc,
    f1,
    outcome_counts,
    total_outcome_count,
    weighted_f1,
)
from ebbwatch.functions.numbers import ceil_div, floor_div, ratio_or_zero, sum_if
from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.operators.sampling import SEED


def confusion_counts(scores: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Compute the confusion matrix per group, over rows with a valid label and prediction."""
    label = col("label")
    prediction = col("prediction")
    valid_scores = scores.where(label.isin(0, 1) & prediction.isin(0, 1))
    return valid_scores.groupBy(*by).agg(*outcome_counts(label, prediction))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a non-null probability."""
    return scores.where(col("label").isin(0, 1) & col("probability").isNotNull())


def count_by_probability(scores: DataFrame) -> DataFrame:
    """Count rows and churners per model and distinct probability."""
    return (
        filter_valid_scores(scores)
        .groupBy("model", "probability")
        .agg(count("*").alias("scored"), F.sum("label").alias("churned"))
    )


def rank_by(metric: str) -> Column:
    """Rank models from 1 by descending metric, then by name. Expects one row per model."""
    return row_number().over(Window.orderBy(score_desc(metric), "model"))


def build_leaderboard(confusion: DataFrame) -> DataFrame:
    """Rank models by weighted F1, with accuracy and the baseline F1 of never predicting churn."""
    return confusion.select(
        "model",
        total_outcome_count().alias("scored"),
        ((col("tp") + col("tn")) / total_outcome_count()).alias("accuracy"),
        weighted_f1().alias("weighted_f1"),
        baseline_f1().alias("baseline_f1"),
    ).withColumn("place", rank_by("weighted_f1"))


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 with each class in turn as the positive class."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    classes = stack(lit(2), lit(0), tn, fn, fp, lit(1), tp, fp, fn)
    return confusion.select(
        "model", classes.alias("label", "tp", "fp", "fn")
    ).withColumns(
        {
            "class_precision": ratio_or_zero(tp, tp + fp),
            "class_recall": ratio_or_zero(tp, tp + fn),
            "class_f1": f1(tp, fp + fn),
        }
    )


def f1_intervals(
    confusion: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's weighted F1.

    F1 depends only on the confusion matrix, so resampling n rows with replacement is equivalent to
    one multinomial draw of n outcomes, at a cost that does not depend on n.
    """

    @pandas_udf("array<array<bigint>>")
    def resample(outcomes: pd.Series) -> pd.Series:
        def draw_samples(counts: np.ndarray) -> list[list[int]]:
            rng = np.random.default_rng(seed)
            return rng.multinomial(
                counts.sum(), counts / counts.sum(), num_resamples
            ).tolist()

        return outcomes.map(draw_samples)

    tail_probability = (1 - confidence) / 2
    return (
        confusion.select(
            "model",
            total_outcome_count().alias("scored"),
            weighted_f1().alias("weighted_f1"),
            explode(resample(array(*OUTCOMES))).alias("draw"),
        )
        .withColumns({name: col("draw")[i] for i, name in enumerate(OUTCOMES)})
        .groupBy("model", "scored", "weighted_f1")
        .agg(
            percentile(weighted_f1(), tail_probability).alias("f1_low"),
            percentile(weighted_f1(), 1 - tail_probability).alias("f1_high"),
        )
    )


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Compute exact (unbinned) ROC AUC, with ties counting as half, and average precision."""
    points = with_running_totals(
        count_by_probability(scores),
        ["model"],
        [desc("probability")],
        ["scored", "churned"],
    )
    scored = col("scored")
    churned = col("churned")
    scored_above = col("scored_before")
    churned_above = col("churned_before")
    retained = scored - churned
    u_statistic = F.sum(retained * (churned_above + churned / 2))
    precision_sum = F.sum(
        churned * ((churned_above + churned) / (scored_above + scored))
    )
    return points.groupBy("model").agg(
        F.sum(churned).alias("positives"),
        F.sum(retained).alias("negatives"),
        try_divide(u_statistic, F.sum(churned).cast("double") * F.sum(retained)).alias(
            "roc_auc"
        ),
        try_divide(precision_sum, F.sum(churned)).alias("average_precision"),
    )


def sweep_thresholds(scores: DataFrame) -> DataFrame:
    """Compute the confusion matrix and F1 at each whole-percent threshold.

    Churn is predicted strictly above the threshold. ``is_best`` marks the lowest threshold that
    maximises weighted F1.
    """
    probability = col("probability")
    threshold = col("cut_percent")
    nearest = rint(probability * 100).cast("int")
    max_exceeded = when(probability > nearest / 100, nearest).otherwise(nearest - 1)
    prediction = (threshold <= col("highest_passed")).cast("int")
    outcomes = [
        sum_if((col("label") == actual) & (prediction == predicted), "count").alias(
            name
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    rank_window = Window.partitionBy("model").orderBy(
        score_desc("weighted_f1"), threshold
    )
    return (
        filter_valid_scores(scores)
        .groupBy("model", "label", max_exceeded.alias("highest_passed"))
        .count()
        .withColumn("cut_percent", explode(sequence(lit(0), lit(100))))
        .groupBy("model", threshold)
        .agg(*outcomes)
        .withColumn("churn_f1", f1(col("tp"), col("fp") + col("fn")))
        .withColumn("weighted_f1", weighted_f1())
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def decile_lift(scores: DataFrame) -> DataFrame:
    """Compute lift and cumulative gain per model and decile, highest probabilities first.

    Ties are broken by user id, then churners first. Duplicate rows are aggregated and their count
    is allocated across the deciles they span.
    """
    counts = with_running_totals(
        filter_valid_scores(scores)
        .groupBy("model", "probability", "user_id", "label")
        .count(),
        group=["model"],
        order=[desc("probability"), "user_id", desc("label")],
        amounts=["count"],
    )
    start = col("count_before")
    total = col("count_total")
    decile = col("decile")
    end = start + col("count")
    deciles = sequence(
        floor_div(10 * start, total) + 1, floor_div(10 * (end - 1), total) + 1
    )
    decile_start = ceil_div((decile - 1) * total, 10)
    decile_end = ceil_div(decile * total, 10)
    row_count = col("rows")
    scored = col("scored")
    churned = col("churned")

    window = Window.partitionBy("model")
    positives = F.sum(churned).over(window)
    cumulative_positives = F.sum(churned).over(window.orderBy(decile))
    return (
        counts.withColumn("decile", explode(deciles.cast("array<int>")))
        .withColumn("rows", least(end, decile_end) - greatest(start, decile_start))
        .where(row_count > 0)
        .groupBy("model", decile)
        .agg(
            F.sum(row_count).alias("scored"),
            F.sum(row_count * col("label")).alias("churned"),
            (F.sum(row_count * col("probability")) / F.sum(row_count)).alias(
                "mean_probability"
            ),
        )
        .withColumn(
            "lift", try_divide(churned / scored, positives / F.sum(scored).over(window))
        )
        .withColumn("captured", try_divide(cumulative_positives, positives))
    )
