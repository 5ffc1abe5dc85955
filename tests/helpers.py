"""Order-independent DataFrame assertions and helpers for reference implementations."""

import json
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.filesystem import Location
from ebbwatch.sources.tables import TABLE_SCHEMAS

# DuckDB names for the Spark types that the queries return.
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
    "array<double>": "DOUBLE[]",
}


def run_duckdb_query(data_dir: str, query: str):
    """Run a DuckDB query against the Parquet tables in a dataset directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(query)


def collect_rows(table: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of session or system time zone."""
    columns = [column.to_pylist() for column in table.toArrow().columns]
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns, strict=True)]


def _to_naive_utc(value: Any) -> Any:
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime)
        else value
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right, strict=False):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    expected = run_duckdb_query(data_dir, query)
    assert actual.columns == expected.columns
    assert [DUCKDB_TYPES[dtype] for _, dtype in actual.dtypes] == list(
        map(str, expected.types)
    )
    assert_same_rows(actual, expected.fetchall())


def _sort_key(value: Any) -> Any:
    if isinstance(value, list | tuple):
        floats_last = sorted(value, key=lambda item: isinstance(item, float))
        return str([_sort_key(item) for item in floats_last])
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def get_physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def count_scanned_rows(table: DataFrame) -> int:
    """Run a query that has no exchanges and return the row count output by its file scans."""
    table.collect()
    scans = table._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [scans.apply(i).metrics() for i in range(scans.size())]
    return sum(scan.apply("numOutputRows").value() for scan in metrics)


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], Any]
) -> pd.DataFrame:
    """Run an action and return per-task I/O and shuffle metrics from the Spark event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    column_mapping = {
        "Input Metrics.Records Read": "rows_read",
        "Shuffle Read Metrics.Total Records Read": "rows_received",
        "Shuffle Write Metrics.Shuffle Records Written": "rows_shuffled",
        "Shuffle Write Metrics.Shuffle Bytes Written": "bytes_shuffled",
        "Output Metrics.Records Written": "rows_written",
    }
    return pd.json_normalize(task_metrics)[list(column_mapping)].rename(
        columns=column_mapping
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(after: bool = False) -> Iterator[None]:
    """Simulate a crash immediately before or after a job writes its commit marker."""
    create_json = Location.create_json

    def crash_on_commit(location: Location, value: Any) -> None:
        if after:
            create_json(location, value)
        raise SimulatedCrash

    with patch.object(Location, "create_json", crash_on_commit):
        yield


def load_clean_log(data_dir: str, name: str = "listen_log") -> pd.DataFrame:
    """Load, clean and label a log with pandas, as input for reference implementations."""
    log = pd.read_parquet(f"{data_dir}/{name}.parquet").dropna(
        subset=["user_id", "session_id"]
    )
    log = log[log.user_id != ""]
    is_cancel = (log.page == "Cancellation Confirmation") & log.level.isin(
        ["free", "paid"]
    )
    return log.assign(
        is_cancel=is_cancel, churn=log.user_id.isin(log.user_id[is_cancel]).astype(int)
    )


def load_features_and_labels(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Load per-user features (nulls filled with 0) and churn labels from the history table."""
    users = pd.read_parquet(f"{data_dir}/user_history.parquet").set_index("user_id")
    return users.drop(columns="churn").fillna(0).astype(float), users.churn


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def weighted_f1(tp: float, fp: float, fn: float, tn: float) -> float:
    churned = (tp + fn) * 2 * tp / max(2 * tp + fp + fn, 1)
    retained = (tn + fp) * 2 * tn / max(2 * tn + fp + fn, 1)
    return (churned + retained) / (tp + fp + fn + tn)
