"""Classification metrics from the columns ``tp``, ``fp``, ``fn`` and ``tn``; churn is positive."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from ebbwatch.functions.numbers import ratio_or_zero

# Maps each confusion matrix outcome to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def outcome_counts(label: Column, prediction: Column) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    return [
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]


def total_outcome_count() -> Column:
    tp, fp, fn, tn = map(col, OUTCOMES)
    return tp + fp + fn + tn


def f1(true_positives: Column, errors: Column) -> Column:
    """Compute one class's F1 from its true positives and errors (FP + FN); 0 if both are zero."""
    return ratio_or_zero(2 * true_positives, 2 * true_positives + errors)


def weighted_f1() -> Column:
    """Compute the support-weighted F1 over both classes; null if there are no rows."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    return try_divide(
        (tp + fn) * f1(tp, fp + fn) + (tn + fp) * f1(tn, fp + fn), total_outcome_count()
    )


def baseline_f1() -> Column:
    """Compute the weighted F1 of always predicting no churn, which any useful model must beat."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    return try_divide((tn + fp) * f1(tn + fp, tp + fn), total_outcome_count())


def score_desc(score: Column | str) -> Column:
    """Sort scores descending, nulls last, rounding so floating-point noise cannot break ties."""
    return F.round(score, 13).desc_nulls_last()
