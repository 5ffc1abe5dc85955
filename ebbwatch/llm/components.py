"""Connected components by union-find within tasks and randomised contraction between them."""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from ebbwatch.llm.arrays import splitmix64
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the representative node of its ``component``.

    Each task runs union-find on a bounded partition of the edges, and each node is assigned the
    first of its local roots in a random order. Edges between roots feed the next iteration. Each
    iteration removes a constant fraction of the nodes, regardless of graph topology.
    """
    edges = materialize(edges.toDF("left", "right"), "links")
    labels = None
    for seed in count():
        num_tasks = ceil(edges.count() / links_per_task)
        local_df = edges.repartition(max(num_tasks, 1)).mapInArrow(
            partial(_find_local_components, seed=seed),
            "node long, component long, priority long",
        )
        if num_tasks > 1:
            local_df = local_df.groupBy("node").agg(
                min_by("component", "priority").alias("component")
            )
        roots_df = materialize(local_df.select("node", "component"), "leaders")
        labels = (
            materialize(relabel(labels, "component", roots_df), "labels")
            if seed
            else roots_df
        )
        if num_tasks <= 1:
            return labels
        contracted_edges = relabel(relabel(edges, "left", roots_df), "right", roots_df)
        edges = materialize(
            contracted_edges.where(col("left") != col("right")).distinct(), "links"
        )


def relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node IDs in a column with their component IDs. Unmatched nodes keep their own ID."""
    lookup_df = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined_df = lookup_join(rows, lookup_df, [column], "left")
    return joined_df.withColumn(column, coalesce("_label", column)).select(rows.columns)


def _find_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["left"], batch["right"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes = np.concatenate(edge_arrays).ravel()
    hashes = splitmix64(splitmix64(nodes.view(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    priorities, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = union_find(inverse[::2], inverse[1::2], len(first_indices))
    nodes = nodes[first_indices]
    yield pa.record_batch(
        {"node": nodes, "component": nodes[roots], "priority": priorities[roots]}
    )


def union_find(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest member of each node's set. Unions are vectorised in each iteration."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := parents[parents], parents):
            parents = compressed
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents
