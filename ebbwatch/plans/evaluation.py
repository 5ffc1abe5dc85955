"""Model evaluation queries that compare served scores with observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import calibration, evaluation
from ebbwatch.runtime import scratch_path, store_table
from ebbwatch.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


_VALID_SCORES = (
    "(SELECT * FROM score_log WHERE label IN (0, 1) AND probability IS NOT NULL)"
)
_OUTCOMES = """
    count(*) FILTER (label = 1 AND predicted) AS tp,
    count(*) FILTER (label = 0 AND predicted) AS fp,
    count(*) FILTER (label = 1 AND NOT predicted) AS fn,
    count(*) FILTER (label = 0 AND NOT predicted) AS tn"""
_CONFUSION = f"""(
    SELECT model, count(*) AS scored, {_OUTCOMES}
    FROM (SELECT *, prediction = 1 AS predicted FROM score_log)
    WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY model
)"""
_WEIGHTED_F1 = """(
    (tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
    + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)
) / (tp + fp + fn + tn)"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by weighted F1, with accuracy and the baseline F1 of never predicting churn."""
    return evaluation.build_leaderboard(
        evaluation.confusion_counts(_read_scores(spark, data_dir))
    )


LEADERBOARD_SQL = f"""
SELECT model, scored, (tp + tn) / scored AS accuracy, {_WEIGHTED_F1} AS weighted_f1,
    (tn + fp) / scored * 2 * (tn + fp) / (scored + tn + fp) AS baseline_f1,
    (row_number() OVER (ORDER BY round(weighted_f1, 13) DESC, model))::INT AS place
FROM {_CONFUSION}"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, since weighted F1 can mask errors on churners."""
    return evaluation.per_class_metrics(
        evaluation.confusion_counts(_read_scores(spark, data_dir))
    )


CLASS_METRICS_SQL = f"""
SELECT *, tp / greatest(tp + fp, 1) AS class_precision, tp / greatest(tp + fn, 1) AS class_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS class_f1
FROM (
    SELECT model, 1 AS label, tp, fp, fn FROM {_CONFUSION}
    UNION ALL SELECT model, 0, tn, fn, fp FROM {_CONFUSION}
)"""


def f1_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's weighted F1 to assess significance."""
    return evaluation.f1_intervals(
        evaluation.confusion_counts(_read_scores(spark, data_dir))
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's threshold-independent metrics: ROC AUC and average precision."""
    return evaluation.ranking_quality(_read_scores(spark, data_dir))


RANKING_METRICS_SQL = f"""
WITH ranked AS (
    SELECT *,
        sum(1 - label) OVER (PARTITION BY model ORDER BY probability)
            - sum(1 - label) OVER (PARTITION BY model, probability) / 2 AS beaten,
        avg(label) OVER (PARTITION BY model ORDER BY probability DESC) AS precision_here
    FROM {_VALID_SCORES}
)
SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    avg(beaten) FILTER (label = 1) / nullif(negatives, 0) AS roc_auc,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY model"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and F1 at 1% threshold steps, and flag the best."""
    return evaluation.sweep_thresholds(_read_scores(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH decisions AS (
    SELECT model, label, cut::INT AS cut_percent, probability > cut / 100 AS predicted
    FROM {_VALID_SCORES}, range(101) AS cuts(cut)
)
SELECT *, 2 * tp / greatest(2 * tp + fp + fn, 1) AS churn_f1, {_WEIGHTED_F1} AS weighted_f1,
    row_number() OVER (PARTITION BY model ORDER BY round(weighted_f1, 13) DESC, cut_percent) = 1
        AS is_best
FROM (SELECT model, cut_percent, {_OUTCOMES} FROM decisions GROUP BY ALL)"""


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gain by descending score decile, for campaign targeting."""
    return evaluation.decile_lift(_read_scores(spark, data_dir))


DECILE_LIFT_SQL = f"""
WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY model ORDER BY probability DESC, user_id, label DESC) AS i,
        count(*) OVER (PARTITION BY model) AS n,
        nullif(sum(label) OVER (PARTITION BY model), 0) AS positives,
        (10 * (i - 1) // n + 1)::INT AS decile
    FROM {_VALID_SCORES}
)
SELECT model, decile, count(*) AS scored, sum(label)::BIGINT AS churned,
    avg(probability) AS mean_probability, avg(label) / (positives / n) AS lift,
    sum(sum(label)) OVER (PARTITION BY model ORDER BY decile) / positives AS captured
FROM placed GROUP BY model, decile, n, positives"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and apply a monotonic mapping from each model's scores to observed churn rates."""
    score_counts = evaluation.count_by_probability(_read_scores(spark, data_dir))
    mapping = store_table(
        calibration.fit_calibration(score_counts), scratch_path(spark, "calibration")
    )
    return calibration.apply_calibration(score_counts, mapping)
