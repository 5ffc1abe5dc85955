"""Load, prune and score decision trees represented as plain data structures.

Nodes use binary heap numbering. The root is 1, and node n routes a row to 2n if its feature value
is at most the threshold, and to 2n + 1 otherwise.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit, posexplode

from ebbwatch.operators.features import FeatureTable
from ebbwatch.runtime import collect_bounded, create_local_df, temporary_path
from ebbwatch.sources.tables import NODES_SCHEMA

# Trees are sent to every task, at 40 bytes per node.
MAX_NODES = 2_000_000

# The fields read from the nodes of a saved Spark ML tree.
SAVED_NODE_SCHEMA = (
    "id int, prediction double, impurityStats array<double>, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
)


class Node(NamedTuple):
    """A tree node with its training churn rate and, for internal nodes, its split condition."""

    churn_share: float
    feature: str | None = None
    threshold: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None or self.threshold is None


Tree = dict[int, Node]
Forest = Sequence[Tree]


def load_forests(nodes: DataFrame) -> dict[str, Forest]:
    """Load each model's forest from a node table, skipping trees without a root."""
    trees: dict[tuple[str, int], Tree] = defaultdict(dict)
    for row in collect_bounded(nodes, MAX_NODES, "tree nodes"):
        node = Node(row.churn_share, row.feature, row.threshold)
        trees[row.model, row.tree_no][row.node_no] = node
    forests = defaultdict(list)
    for (model, _), tree in sorted(trees.items()):
        if 1 in tree:
            forests[model].append(tree)
    return dict(forests)


def node_table(spark: SparkSession, forests: Mapping[str, Forest]) -> DataFrame:
    """Convert forests to a node table. This is the inverse of ``load_forests``."""
    rows = [
        (model, tree_no, node_no, node.feature, node.threshold, node.churn_share)
        for model, forest in forests.items()
        for tree_no, tree in enumerate(forest)
        for node_no, node in tree.items()
    ]
    return create_local_df(spark, rows, NODES_SCHEMA)


def extract_forest(
    spark: SparkSession, model: Model, features: Sequence[str]
) -> Forest:
    """Extract a Spark ML model's trees from a saved copy, as PySpark does not expose the nodes."""
    with temporary_path(spark, "trees") as path:
        model.save(path)
        rows = collect_bounded(
            _read_saved_nodes(spark, model, path), MAX_NODES, "tree nodes"
        )
    nodes_by_id = {(tree_id, node_id): node for tree_id, node_id, *node in rows}

    def build_tree(tree_id: int, node_id: int, node_no: int) -> Tree:
        churn_share, left, right, feature_index, threshold = nodes_by_id[
            tree_id, node_id
        ]
        if left < 0:
            return {node_no: Node(churn_share)}
        return (
            {node_no: Node(churn_share, features[feature_index], threshold)}
            | build_tree(tree_id, left, 2 * node_no)
            | build_tree(tree_id, right, 2 * node_no + 1)
        )

    return [
        build_tree(tree_id, 0, 1)
        for tree_id, node_id in sorted(nodes_by_id)
        if node_id == 0
    ]


def _read_saved_nodes(spark: SparkSession, model: Model, path: str) -> DataFrame:
    if isinstance(model, RandomForestClassificationModel):
        reader = spark.read.schema(f"treeID int, nodeData struct<{SAVED_NODE_SCHEMA}>")
        nodes = reader.parquet(f"{path}/data").select("treeID", "nodeData.*")
    else:
        reader = spark.read.schema(SAVED_NODE_SCHEMA)
        nodes = reader.parquet(f"{path}/data").withColumn("treeID", lit(0))
    if isinstance(model, DecisionTreeRegressionModel):
        churn_share = "prediction"
    else:
        churn_share = (
            "impurityStats[1] / greatest(impurityStats[0] + impurityStats[1], 1)"
        )
    split_exprs = "split.featureIndex", "get(split.leftCategoriesOrThreshold, 0)"
    return nodes.selectExpr(
        "treeID", "id", churn_share, "leftChild", "rightChild", *split_exprs
    )


def prune_to_depth(tree: Tree, depth: int, root: int = 1) -> Tree:
    """Prune a fitted tree to match what Spark ML would fit with a lower ``maxDepth``.

    Trees grow level by level, so the upper levels are identical. As in training, sibling leaves
    that predict the same class are merged.
    """
    node = tree[root]
    if depth == 0 or node.is_leaf:
        return {root: Node(node.churn_share)}
    descendants = prune_to_depth(tree, depth - 1, 2 * root) | prune_to_depth(
        tree, depth - 1, 2 * root + 1
    )
    if (
        len(descendants) == 2
        and len({leaf.churn_share > 0.5 for leaf in descendants.values()}) == 1
    ):
        return {root: Node(node.churn_share)}
    return {root: node} | descendants


class _TreeArrays(NamedTuple):
    """A tree stored as arrays for vectorised traversal. Absent children point back to the node."""

    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    churn_shares: np.ndarray
    depth: int


def _as_arrays(tree: Tree, feature_indices: Mapping[str, int]) -> _TreeArrays:
    node_numbers = sorted(node_no for node_no in tree if node_no >= 1)
    node_indices = {node_no: index for index, node_no in enumerate(node_numbers)}
    children = [
        [
            node_indices[
                node_no if tree[node_no].is_leaf or child not in tree else child
            ]
            for child in (2 * node_no, 2 * node_no + 1)
        ]
        for node_no in node_numbers
    ]
    return _TreeArrays(
        slots=np.array(
            [feature_indices.get(tree[node_no].feature, -1) for node_no in node_numbers]
        ),
        thresholds=np.array(
            [tree[node_no].threshold or 0.0 for node_no in node_numbers]
        ),
        children=np.array(children),
        churn_shares=np.array([tree[node_no].churn_share for node_no in node_numbers]),
        depth=node_numbers[-1].bit_length() - 1,
    )


def _predict_tree(tree: _TreeArrays, features: np.ndarray) -> np.ndarray:
    row_indices = np.arange(len(features))
    node_indices = np.zeros(len(features), dtype=int)
    for _ in range(tree.depth):
        goes_right = (
            features[row_indices, tree.slots[node_indices]]
            > tree.thresholds[node_indices]
        )
        node_indices = tree.children[node_indices, goes_right.astype(int)]
    return tree.churn_shares[node_indices]


def churn_probabilities(
    forests: Sequence[Forest], features: Sequence[str], feature_values: Column
) -> Column:
    """Return an array with each forest's churn probability, averaged over its trees.

    Non-trivial trees exceed Spark's code generation limits as nested ``when`` expressions, so they
    are traversed with NumPy, one level at a time for a whole batch of rows.

    Args:
        feature_values: Array of non-null values for ``features``. Other features default to 0.
    """
    feature_indices = {name: index for index, name in enumerate(features)}
    compiled = [
        [_as_arrays(tree, feature_indices) for tree in forest] for forest in forests
    ]

    @arrow_udf("array<double>")
    def predict_batch(batch: pa.Array) -> pa.Array:
        feature_matrix = (
            batch.flatten().to_numpy().reshape(len(batch), len(feature_indices))
        )
        padded = np.column_stack([feature_matrix, np.zeros(len(batch))])
        result = np.empty((len(batch), len(compiled)))
        for column, forest in enumerate(compiled):
            result[:, column] = sum(
                _predict_tree(tree, padded) for tree in forest
            ) / len(forest)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(compiled), result.ravel()
        )

    return predict_batch(feature_values)


def score_forests(
    table: FeatureTable,
    forests: Mapping[str, Forest],
    keep_cols: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Compute each user's churn probability and prediction for each model, without a shuffle."""
    probabilities = churn_probabilities(
        list(forests.values()), table.names, array(*table.values())
    )
    scored = table.rows.select(
        *keep_cols, posexplode(probabilities).alias("slot", "probability")
    )
    return scored.select(
        *keep_cols,
        lit(list(forests)).cast("array<string>")[col("slot")].alias("model"),
        "probability",
        (col("probability") > 0.5).cast("int").alias("prediction"),
    )
