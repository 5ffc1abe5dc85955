"""Convert feature tables to vectors for Spark ML training."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from threading import Semaphore

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if

from ebbwatch.operators.features import FeatureTable
from ebbwatch.runtime import cached, max_concurrent_jobs
from ebbwatch.schemas import Vocabulary

# Training runs many short iterations, so partitions must be large enough to amortise task overhead
# and small enough to fit in memory. Random forests sample per partition, so the partition count
# must depend on the data and not on the cluster.
MIN_CELLS_PER_TASK = 600_000
MAX_CELLS_PER_TASK = 12_000_000
PREFERRED_TASKS = 32

# Keyed by concurrency limit. Each fit holds its own copy of the training data, so the limit must
# apply across nested thread pools.
_fit_semaphores: dict[int, Semaphore] = {}


def as_vector(values: Sequence[Column]) -> Column:
    """Build ``features`` with size metadata, so Spark ML need not read a row to infer the size."""
    metadata = {"ml_attr": {"num_attrs": len(values)}}
    return array_to_vector(array(*values)).alias("features", metadata=metadata)


def as_label(churn: Column) -> Column:
    """Build ``label`` with two-class metadata, even if only one class occurs. 1 is always churn."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return churn.cast("double").alias("label", metadata=metadata)


@contextmanager
def fitting_rows(users: DataFrame, *columns: Column) -> Iterator[DataFrame]:
    """Cache ``user_id`` and the given columns, which must include ``features``, for training.

    Rows are partitioned by user and sorted within partitions, so a seeded estimator sees the same
    rows in the same order on any cluster, even after a lost partition is recomputed.
    """
    num_rows = users.count()
    if not num_rows:
        raise ValueError("there are no rows to fit a model on")
    rows = users.select("user_id", *columns)
    num_cells = num_rows * rows.schema["features"].metadata["ml_attr"]["num_attrs"]
    target_partitions = min(PREFERRED_TASKS, ceil(num_cells / MIN_CELLS_PER_TASK))
    num_partitions = max(target_partitions, ceil(num_cells / MAX_CELLS_PER_TASK), 1)
    sorted_rows = rows.repartition(num_partitions, "user_id").sortWithinPartitions(
        *rows.columns
    )
    with cached(sorted_rows):
        sorted_rows.count()
        yield sorted_rows


@dataclass(frozen=True)
class TrainingSet:
    """Cached rows of ``user_id``, ``label`` and ``features``, with the feature vector layout."""

    vectors: DataFrame
    features: list[str]
    pages: Vocabulary


@contextmanager
def training_set(table: FeatureTable) -> Iterator[TrainingSet]:
    """Vectorise and cache a feature table for reuse by every fit in the ``with`` block."""
    with fitting_rows(
        table.rows, as_label(col("churn")), as_vector(table.values())
    ) as vectors:
        yield TrainingSet(vectors, table.names, table.pages)


def fit(estimator: Estimator, vectors: DataFrame) -> Model:
    """Fit the estimator within the concurrency limit and drop the training summary.

    The summary references the training data and its Spark session. It would be serialised with
    every scoring task, which fails once the session has used an ``Observation``.
    """
    if isinstance(estimator, LogisticRegression):
        # With two-class metadata and only class 0 in the data, it would always predict class 1.
        vectors = vectors.withMetadata("label", {})
    limit = max_concurrent_jobs(vectors.sparkSession)
    with _fit_semaphores.setdefault(limit, Semaphore(limit)):
        model = estimator.fit(vectors)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(vectors.sparkSession._jvm.scala.Option.empty())
    return model


def labels_by_frequency(table: FeatureTable) -> list[int]:
    """Return both labels, majority class first; 0 comes first on a tie."""
    churned, total = table.rows.agg(count_if(col("churn") == 1), count("*")).first()
    return [1, 0] if 2 * churned > total else [0, 1]
