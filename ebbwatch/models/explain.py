"""Churn driver analysis. Models are fitted on all users for interpretation, not prediction."""

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from ebbwatch.models.linear import fitted_weights
from ebbwatch.models.recipes import FOREST, SPARSE_LOGISTIC, Recipe
from ebbwatch.models.scaling import feature_moments
from ebbwatch.models.training import train
from ebbwatch.models.trees import Tree, extract_forest
from ebbwatch.models.vectors import fit, training_set
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.sampling import SEED
from ebbwatch.runtime import create_local_df


def logistic_weights(
    table: FeatureTable, recipe: Recipe = SPARSE_LOGISTIC
) -> DataFrame:
    """Return each feature's coefficient (churn log odds per unit) and standard deviation.

    Multiply the two to compare features. If there is only one class, the log odds are not finite
    and the result is empty.
    """
    has_both_classes = table.rows.select("churn").distinct().count() == 2
    weights = fitted_weights(train(recipe, table)) if has_both_classes else {}
    return (
        create_local_df(
            table.rows.sparkSession, weights.items(), "feature string, weight double"
        )
        .join(feature_moments(table), "feature", "left")
        .select("feature", "std_dev", "weight")
    )


def forest_importances(table: FeatureTable, recipe: Recipe = FOREST) -> DataFrame:
    """Rank features by random forest importance (normalised impurity decrease)."""
    importances = train(recipe, table).fitted.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(table.names, importances, strict=True), key=lambda row: (-row[1], row[0])
    )
    return create_local_df(
        table.rows.sparkSession,
        [(*row, rank) for rank, row in enumerate(ranked, start=1)],
        "feature string, importance double, place int",
    )


def learn_rules(table: FeatureTable, depth: int = 2, bins: int = 32) -> Tree:
    """Fit a shallow, unpruned decision tree using Gini impurity.

    Spark's classifier prunes a split whose children predict the same class, even if their churn
    rates differ widely. The variance of a 0/1 label is half its Gini impurity, so a regression
    tree finds the same splits without pruning them.
    """
    with training_set(table) as data:
        model = fit(
            DecisionTreeRegressor(maxDepth=depth, maxBins=bins, seed=SEED), data.vectors
        )
    (tree,) = extract_forest(table.rows.sparkSession, model, table.names)
    return tree


def rule_coverage(table: FeatureTable, tree: Tree) -> DataFrame:
    """Count the total and churned users at each node of a shallow tree in a single pass."""
    predicates = {1: lit(True)}
    node_stats = []
    for node_no, node in sorted(tree.items()):
        if not node.is_leaf:
            (value,) = table.values([node.feature])
            predicates[2 * node_no] = predicates[node_no] & (value <= node.threshold)
            predicates[2 * node_no + 1] = predicates[node_no] & (value > node.threshold)
        node_stats.append(
            struct(
                lit(node_no).alias("node_no"),
                lit(node.feature).cast("string").alias("feature"),
                lit(node.threshold).cast("double").alias("threshold"),
                count_if(predicates[node_no]).alias("users"),
                count_if(predicates[node_no] & (col("churn") == 1)).alias(
                    "churned_users"
                ),
            )
        )
    return (
        table.rows.agg(array(*node_stats).alias("nodes"))
        .select(inline("nodes"))
        .withColumn("prediction", (2 * col("churned_users") > col("users")).cast("int"))
    )
