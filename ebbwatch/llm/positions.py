"""Consecutive row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from ebbwatch.runtime import materialize


def with_row_numbers(
    rows: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each group in the given order. Ties get distinct numbers.

    A window would sort each group in a single task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the group's row count in earlier partitions. There are no
    more offsets than shuffle partitions plus groups, so they are broadcast: ``group_col`` must be
    low-cardinality and non-null. Spark scans the input twice, first to sample the range boundaries,
    so materialize it if it is expensive to compute.
    """
    # The input partition id splits even exact duplicates and is stable across task retries.
    partitioned = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(group_col, *order_by, "_origin")
        .sortWithinPartitions(group_col, *order_by)
    )
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    materialized = materialize(
        partitioned.drop("_origin").withColumns(id_cols), "positions"
    )

    partition_stats = materialized.groupBy(group_col, "_range").agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - col("rows")
    offsets = partition_stats.select(
        group_col, "_range", (preceding_rows - col("first")).alias("_shift")
    )
    return materialized.join(broadcast(offsets), [group_col, "_range"]).select(
        *rows.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
