"""Bucketed Parquet directories, which can be joined on their bucket columns without a shuffle.

Spark keeps bucketing metadata only in the catalog, so each read and write registers an external
table just long enough to be planned or run. Dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    rows: DataFrame,
    path: str,
    bucket_by: Sequence[str],
    num_buckets: int,
    sort_by: Sequence[str] = (),
) -> None:
    """Write to a new directory with one file per bucket."""
    write_bucketed_without_shuffle(
        rows.repartition(num_buckets, *bucket_by), path, bucket_by, num_buckets, sort_by
    )


def write_bucketed_without_shuffle(
    rows: DataFrame,
    path: str,
    bucket_by: Sequence[str],
    num_buckets: int,
    sort_by: Sequence[str] = (),
) -> None:
    """Write to a new directory without a shuffle. Each task writes one file per bucket it holds."""
    writer = rows.write.option("compression", "zstd").bucketBy(num_buckets, *bucket_by)
    with _temporary_table(rows.sparkSession) as name:
        (writer.sortBy(*sort_by) if sort_by else writer).saveAsTable(
            name, format="parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: str,
    bucket_by: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a bucketed directory. The bucket columns and count must match those used to write it."""
    bucket_spec = f"CLUSTERED BY ({', '.join(bucket_by)}) INTO {num_buckets} BUCKETS"
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION ?",
            [path],
        )
        return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"ebbwatch_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
