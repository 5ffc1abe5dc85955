"""Score users with saved models, and export models and predictions to downstream systems."""

import warnings
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    from_json,
    lit,
    to_json,
    when,
)

from ebbwatch.filesystem import require_disjoint_paths, require_replaceable
from ebbwatch.functions.names import page_column_name
from ebbwatch.models.classifier import ChurnModel
from ebbwatch.models.linear import (
    INTERCEPT,
    fitted_weights,
    linear_scores,
    load_weights,
)
from ebbwatch.models.trees import (
    extract_forest,
    score_forests,
    load_forests,
    node_table,
)
from ebbwatch.operators.features import FeatureTable, build_features
from ebbwatch.runtime import run_concurrently, create_local_df, store_table
from ebbwatch.schemas import PROFILE_FEATURES, STANDARD_PAGES, Vocabulary, to_ddl
from ebbwatch.sources.csv_files import read_csv, write_csv
from ebbwatch.sources.tables import WEIGHTS_SCHEMA


def score_log_with_weights(
    events: DataFrame,
    weights: DataFrame,
    scores_path: str,
    gaps_path: str,
    pages: Vocabulary = STANDARD_PAGES,
) -> DataFrame:
    """Score a log's users with published logistic models, and report page/feature mismatches.

    Features are built from the models' page vocabulary, not the log's, to keep the schema stable.
    """
    spark = events.sparkSession
    require_disjoint_paths(spark, [scores_path, gaps_path])
    models = load_weights(weights)
    scores = linear_scores(build_features(events, pages), models).select(
        "user_id", "model", "margin", "probability", "prediction"
    )
    model_features = {feature for model in models.values() for feature in model} - {
        INTERCEPT
    }
    gaps = layout_gaps(events, model_features, pages)
    stored_scores, _ = run_concurrently(
        spark,
        [lambda: store_table(scores, scores_path), lambda: write_csv(gaps, gaps_path)],
    )
    return stored_scores


def layout_gaps(
    events: DataFrame, features: Collection[str], pages: Vocabulary
) -> DataFrame:
    """Each ``unknown page``, which no feature counts, and each ``missing feature``, which is 0."""
    page_counts = (
        events.where(col("page").isNotNull() & ~col("leaks_label"))
        .groupBy("page")
        .agg(count("*").alias("events"))
        .withColumn(
            "feature", when(col("page").isin(*pages), page_column_name(col("page")))
        )
    )
    page_features = sorted(set(features) - set(PROFILE_FEATURES))
    expected_df = create_local_df(
        events.sparkSession, zip(page_features), "feature string"
    )
    gap_type = when(col("feature").isNull(), "unknown page").when(
        col("page").isNull(), "missing feature"
    )
    return (
        page_counts.join(expected_df, "feature", "full")
        .select(
            gap_type.alias("gap"), coalesce("page", "feature").alias("name"), "events"
        )
        .where(col("gap").isNotNull())
        .fillna({"events": 0})
    )


def score_log_with_model(
    events: DataFrame, model_path: str, scores_path: str
) -> DataFrame:
    """Score a log's users with a model from the training job, using the model's page vocabulary.

    Model pages missing from the log count as 0 and trigger a warning. A non-empty log with none of
    those pages is incompatible with the model: ``ValueError`` is raised and nothing is written.
    """
    model = ChurnModel.load(events.sparkSession, model_path)
    known_page = when(col("page").isin(*model.pages), col("page"))
    observed_pages = events.select(known_page).distinct().collect()
    if observed_pages and (
        missing := sorted(set(model.pages) - {page for (page,) in observed_pages})
    ):
        if len(missing) == len(model.pages):
            raise ValueError(
                f"the log has none of the model's pages, such as {missing[:3]}"
            )
        warnings.warn(
            f"pages of the model that the log lacks count as 0: {missing}", stacklevel=2
        )
    scores = model.score(build_features(events, model.pages))
    return store_table(
        scores.select("user_id", "churn", "probability", "prediction"), scores_path
    )


def score_users_with_trees(
    table: FeatureTable, nodes: DataFrame, scores_path: str
) -> DataFrame:
    """Score a feature table with published trees and forests."""
    return store_table(score_forests(table, load_forests(nodes)), scores_path)


def publish_models(
    spark: SparkSession,
    models: Mapping[str, ChurnModel],
    weights_path: str,
    nodes_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Export named models as weight and tree node tables, overwriting any existing ones."""
    require_disjoint_paths(spark, [weights_path, nodes_path])
    require_replaceable(spark, [weights_path, nodes_path])
    weights, forests = [], {}
    for name, model in models.items():
        if model.family not in ("logistic", "tree", "forest") or model.churn_class != 1:
            raise ValueError(f"{name}: this {model.family} model has no table form")
        if model.family == "logistic":
            weights += [(name, *entry) for entry in fitted_weights(model).items()]
        else:
            forests[name] = extract_forest(spark, model.fitted, model.features)
    return (
        store_table(create_local_df(spark, weights, WEIGHTS_SCHEMA), weights_path),
        store_table(node_table(spark, forests), nodes_path),
    )


def published_scores(
    table: FeatureTable, weights: DataFrame, nodes: DataFrame, carried: Sequence[str]
) -> DataFrame:
    """Score users with every published model, keeping ``carried`` columns and adding ``source``."""
    tree_df = score_forests(table, load_forests(nodes), carried)
    linear_df = linear_scores(table, load_weights(weights)).select(tree_df.columns)
    return linear_df.withColumn("source", lit("weights")).union(
        tree_df.select("*", lit("nodes"))
    )


def compare_published_scores(
    table: FeatureTable,
    models: Mapping[str, ChurnModel],
    weights: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Report the maximum absolute difference between published and fitted scores per model."""

    def score_fitted_and_published(name: str) -> DataFrame:
        scored_df = models[name].score(table)
        fitted_table = table.with_rows(
            scored_df.withColumnRenamed("probability", "fitted")
        )
        model_dfs = [df.where(col("model") == name) for df in (weights, nodes)]
        return published_scores(fitted_table, *model_dfs, carried=["fitted"])

    return (
        reduce(DataFrame.union, map(score_fitted_and_published, models))
        .groupBy("model")
        .agg(
            count("*").alias("users"),
            avg("fitted").alias("mean_probability"),
            F.max(F.abs(col("fitted") - col("probability"))).alias("max_gap"),
        )
    )


def prediction_rows(model: ChurnModel, table: FeatureTable) -> DataFrame:
    """Return each user's features, as columns and as a vector, with the label and model outputs."""
    values = table.values(model.features)
    probability = col("probability")
    return model.score(table).select(
        "user_id",
        *[
            value.alias(name)
            for name, value in zip(model.features, values, strict=True)
        ],
        array(*values).alias("features"),
        col("churn").alias("label"),
        col("raw_scores")[0].alias("raw_retained"),
        col("raw_scores")[1].alias("raw_churned"),
        (1 - probability).alias("probability_retained"),
        probability.alias("probability_churned"),
        "prediction",
    )


def export_predictions(model: ChurnModel, table: FeatureTable, path: str) -> None:
    """Write ``prediction_rows`` as CSV with the vector as JSON, overwriting any previous export."""
    write_csv(
        prediction_rows(model, table).withColumn("features", to_json("features")), path
    )


def read_predictions(spark: SparkSession, model: ChurnModel, path: str) -> DataFrame:
    """Read exported predictions with their schema, parsing the feature vector back to an array."""
    export_df = read_csv(spark, path, to_ddl(_export_types(model)))
    return export_df.withColumn("features", from_json("features", "array<double>"))


def _export_types(model: ChurnModel) -> dict[str, str]:
    return {
        "user_id": "string",
        **dict.fromkeys(model.features, "double"),
        "features": "string",
        "label": "int",
        "raw_retained": "double",
        "raw_churned": "double",
        "probability_retained": "double",
        "probability_churned": "double",
        "prediction": "int",
    }
