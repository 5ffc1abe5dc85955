"""Champion/challenger promotion: replace the production model only if a new one scores higher."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from ebbwatch.filesystem import require_replaceable
from ebbwatch.functions.confusion import (
    OUTCOMES,
    outcome_counts,
    total_outcome_count,
    weighted_f1,
)
from ebbwatch.jobs.scoring import published_scores
from ebbwatch.models import recipes
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.models.training import train
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.sampling import split_name
from ebbwatch.runtime import create_local_df, store_table

CHALLENGER = {"source": "new", "model": "challenger"}


def promote_best_model(
    table: FeatureTable, weights: DataFrame, nodes: DataFrame, promotion_dir: str
) -> DataFrame:
    """Evaluate the published models and a new logistic model on one test set, and record the best.

    Writes the ``challenger`` model and the returned ``standings`` table to ``promotion_dir``.
    Published models win ties. They were not trained on any of these users, so they are also
    evaluated on the full table.
    """
    spark = table.rows.sparkSession
    require_replaceable(
        spark, [f"{promotion_dir}/challenger", f"{promotion_dir}/standings"]
    )
    challenger = train(recipes.LOGISTIC, table.where(split_name() == "train"))
    challenger.save(spark, f"{promotion_dir}/challenger")

    scores = published_scores(table, weights, nodes, ["user_id", "churn"])
    challenger_columns = {name: lit(value) for name, value in CHALLENGER.items()}
    scores = scores.union(
        challenger.score(table).withColumns(challenger_columns).select(scores.columns)
    )
    churn = col("churn")
    prediction = col("prediction")
    test_churn = when(split_name() == "test", churn)
    is_published = col("source") != CHALLENGER["source"]
    metrics_df = (
        scores.groupBy("source", "model")
        .agg(
            *outcome_counts(churn, prediction),
            struct(*outcome_counts(test_churn, prediction)).alias("test"),
        )
        .withColumns(
            {
                "users": total_outcome_count(),
                "all_users_f1": when(is_published, weighted_f1()),
            }
        )
        .select("source", "model", "users", "test.*", "all_users_f1")
        .withColumn("test_f1", weighted_f1())
        .select("source", "model", "users", *OUTCOMES, "test_f1", "all_users_f1")
    )
    ranked = sorted(
        metrics_df.collect(),
        key=lambda row: (
            -round(row.test_f1 or 0, 13),
            row.all_users_f1 is None,
            *row[:2],
        ),
    )
    rows = [(*row, rank == 0) for rank, row in enumerate(ranked)]
    standings_df = create_local_df(
        spark, rows, f"{metrics_df.schema.toDDL()}, chosen boolean"
    )
    return store_table(standings_df, f"{promotion_dir}/standings")


def score_with_champion(
    table: FeatureTable, weights: DataFrame, nodes: DataFrame, promotion_dir: str
) -> DataFrame:
    """Score users with the model most recently selected by ``promote_best_model``."""
    spark = table.rows.sparkSession
    champion = spark.read.parquet(f"{promotion_dir}/standings").where("chosen").first()
    if champion.source == CHALLENGER["source"]:
        scores = ChurnModel.load(spark, f"{promotion_dir}/challenger").score(table)
    else:
        model_dfs = [
            df.where(col("model") == champion.model) for df in (weights, nodes)
        ]
        scores = published_scores(table, *model_dfs, ["user_id"]).where(
            col("source") == champion.source
        )
    return scores.select("user_id", "probability", "prediction")
