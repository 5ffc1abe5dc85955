"""Skew-resistant joins, ranking and deduplication for data dominated by a few hot keys."""

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType

from ebbwatch.functions.numbers import sum_columns
from ebbwatch.runtime import create_local_df, shuffle_partitions
from ebbwatch.schemas import to_ddl

BROADCAST_SETTING = "spark.ebbwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if its row count exceeds both this minimum and a quarter of an average task's rows.
HOT_KEY_SETTING = "spark.ebbwatch.minHotKeyRows"
DEFAULT_MIN_HOT_KEY_ROWS = 20_000
SALT_BUCKETS_PER_TASK = 4

# Expected number of sampled rows for the smallest hot key. Determines the sample fraction.
SAMPLE_PER_HOT_KEY = 100


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a table's uncompressed size and compare it with the broadcast limit."""
    size_exprs = [lit(16 + 8 * len(table.columns))]
    for field in table.schema:
        if not isinstance(field.dataType, NumericType):
            size_exprs.append(
                coalesce(octet_length(col(field.name).cast("string")), lit(0))
            )
    (size_bytes,) = table.agg(F.sum(sum_columns(size_exprs))).first()
    limit = table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    return (size_bytes or 0) <= int(limit)


def broadcast_rows(table: DataFrame) -> int:
    """Return the maximum row count at which an all-numeric table passes ``fits_broadcast``."""
    limit = table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    return int(limit) // (16 + 8 * len(table.columns))


def _min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_MIN_HOT_KEY_ROWS)))


def hot_key_sample_fraction(spark: SparkSession) -> float:
    """Return the fraction of rows that ``find_hot_keys`` samples."""
    return min(1.0, SAMPLE_PER_HOT_KEY / _min_hot_rows(spark))


def find_hot_keys(
    rows: DataFrame, on: list[str], sampled: DataFrame | None = None
) -> DataFrame:
    """Return the keys too large for one task, each with its salt bucket count in ``_pieces``.

    Keys are detected from a sample, which affects load balancing but never results. There are at
    most four per shuffle partition regardless of the data, so the result is safe to broadcast.

    Args:
        sampled: Precomputed ``count`` per key from a sample drawn at ``hot_key_sample_fraction``.
            If provided, ``rows`` is not scanned.
    """
    spark = rows.sparkSession
    max_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(spark)
    min_rows = _min_hot_rows(spark)
    fraction = hot_key_sample_fraction(spark)

    keys = rows.select(*on)
    if sampled is None:
        sampled = keys.sample(fraction, seed=0)
        row_count = count("*")
    else:
        row_count = F.sum("count")
    total_and_top_keys = (
        sampled.groupingSets([on, []], *on)
        .agg(row_count.alias("rows"), grouping_id().alias("is_total"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(max_buckets + 1)
    )
    bucket_size = max(
        [
            fraction * min_rows,
            *[total.rows / max_buckets for total in total_and_top_keys[:1]],
        ]
    )
    hot_keys = [
        (*key, ceil(size / bucket_size))
        for *key, size, _ in total_and_top_keys[1:]
        if size > bucket_size
    ]
    return broadcast(
        create_local_df(spark, hot_keys, to_ddl(dict(keys.dtypes) | {"_pieces": "int"}))
    )


def split_by_hot_keys(
    rows: DataFrame, on: list[str], sampled: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into non-skewed rows, which are safe for a regular window, and hot-key rows."""
    hot_keys = find_hot_keys(rows, on, sampled)
    return rows.join(hot_keys, on, "left_anti"), rows.join(hot_keys, on, "left_semi")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table that has one row, or very few, per join key.

    Uses a broadcast join if the lookup is small enough, and otherwise a shuffle join with the hot
    keys salted. The size check scans the lookup, so pass a materialized table.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skewed_like: An upstream DataFrame to sample instead if ``rows`` is expensive to recompute.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)

    hot_keys = find_hot_keys(rows if skewed_like is None else skewed_like, on)
    salt = col("_salt")
    num_buckets = coalesce("_pieces", lit(1))
    keys_not_null = reduce(and_, [col(name).isNotNull() for name in on])
    # Salting by input partition ID spreads even exact duplicates and is stable across task retries.
    salted = (
        rows.withColumn("_salt", spark_partition_id())
        .join(hot_keys, on, "left")
        .withColumn("_salt", when(keys_not_null, salt % num_buckets).otherwise(salt))
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [*on, "_salt"], how)
        .drop("_salt")
    )


def top_n_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark
    applies the limit map-side, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).where(col("place") <= n)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows from a batch DataFrame or across the entire lifetime of a stream.

    Spark already deduplicates batch queries map-side. A streaming query would shuffle all
    duplicates of a row to one task, so each Arrow batch is deduplicated first.
    """
    if rows.isStreaming:
        rows = rows.mapInArrow(_deduplicate_per_batch, rows.schema)
    return rows.distinct()


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
