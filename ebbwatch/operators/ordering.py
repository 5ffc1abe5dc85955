"""Running totals and lag values for groups that are too large for one task.

A standard window sorts each group in a single task. Here each group is split into *slices*
(contiguous ranges of the sort order). Windows run within each slice, and only per-slice summaries
are combined across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, spark_partition_id

from ebbwatch.runtime import materialize

SLICE_COLUMN = "slice_no"

SortOrder = Sequence[Column | str]


def with_range_slices(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into evenly sized, numbered slices, regardless of value distribution.

    Spark samples the data to choose range boundaries, so the result is materialized to keep them
    stable.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return materialize(partitioned, "slices")


def with_running_totals(
    rows: DataFrame, group: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_before``, the sum over the group's preceding rows, and ``<amount>_total``.

    Group columns must not be null, and ``order`` must be unique within a group, so aggregate ties
    first.
    """
    sliced = with_range_slices(rows, group, order)
    group_window = Window.partitionBy(*group)
    preceding_slices = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*group, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    subtotals = sliced.groupBy(*group, SLICE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offsets = subtotals.select(
        *group,
        SLICE_COLUMN,
        *[
            _sum_over(name, preceding_slices).alias(f"{name}_before")
            for name in amounts
        ],
        *[_sum_over(name, group_window).alias(f"{name}_total") for name in amounts],
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before") + _sum_over(name, preceding_rows)
        for name in amounts
    }
    return (
        sliced.join(offsets, [*group, SLICE_COLUMN])
        .withColumns(running_totals)
        .drop(SLICE_COLUMN)
    )


def _sum_over(name: str, window: Window) -> Column:
    return coalesce(F.sum(name).over(window), lit(0))


def with_previous(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    slice_by: Column,
    value: str,
) -> DataFrame:
    """Add ``previous_<value>``, the lag of ``value`` within each group (null for the first row).

    Args:
        order: Sort key. Must be unique within a group.
        slice_by: Must be non-decreasing in sort order, such as the hour of the ordering timestamp.
        value: The column to lag. Must not contain nulls.
    """
    lag_column = f"previous_{value}"
    slice_window = Window.partitionBy(*group, SLICE_COLUMN).orderBy(*order)
    group_window = Window.partitionBy(*group).orderBy(*order)

    lagged = rows.withColumn(SLICE_COLUMN, slice_by).withColumns(
        {
            lag_column: lag(value).over(slice_window),
            "_next": lead(value).over(slice_window),
        }
    )
    is_slice_start = col(lag_column).isNull()
    first_rows = (
        lagged.where(is_slice_start | col("_next").isNull())
        .withColumn("_carried", lag(value).over(group_window))
        .where(is_slice_start)
        .select(*rows.columns, col("_carried").alias(lag_column))
    )
    return (
        lagged.where(~is_slice_start)
        .select(*rows.columns, lag_column)
        .unionByName(first_rows)
    )
