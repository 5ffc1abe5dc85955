"""Versioned Parquet tables with atomic, exactly-once batch commits.

Plain Parquet has no multi-table transactions and no record of which batches were applied. Here
each batch (a *delivery*) writes new data directories (*layers*), followed by a small commit file
that lists the active layers::

    <root>/_commits/0000000002.json
    <root>/_deliveries/id=<id of an earlier delivery>
    <root>/<table>/layer=0000000002-<random>/*.parquet

Data files are immutable, so a job that fails before committing leaves only unreferenced
directories and is safe to retry. A store supports a single writer and concurrent readers.
"""

import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from operator import or_
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ebbwatch.filesystem import Location
from ebbwatch.runtime import create_local_df, state_partitions
from ebbwatch.schemas import to_ddl
from ebbwatch.sources.buckets import read_bucketed, write_bucketed
from ebbwatch.sources.tables import build_partitioned_writer

DATE_COLUMN = "event_date"
# The partition value that Spark uses for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TOMBSTONE_COLUMN = "is_deleted"
ZERO_PAD_WIDTH = 10

# Layer count that triggers compaction of recent small layers. Date-partitioned tables are exempt.
MAX_LAYERS = 8

USER_BUCKET_COLUMN = "user_slot"
NUM_USER_BUCKETS = 4096

# How long a superseded layer is retained for readers of older snapshots.
RETENTION_SETTING = "spark.ebbwatch.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 3600


@dataclass(frozen=True)
class TableSpec:
    """The name and storage layout of a table in a store.

    Attributes:
        key: Primary key columns. If set, writes are upserts: reads return the latest row per key,
            and omit the key if that row's ``is_deleted`` is true. Write at most once per commit.
        by_day: Partition by ``event_date``, so that dates can be read and replaced independently.
        bucket_by: Bucketing columns. Joins on these columns do not shuffle the table.
        by_user: Sort files by a hash of ``user_id`` to enable data skipping for user lookups.
        shrink: Transformation applied to the rows during compaction.
    """

    name: str
    key: tuple[str, ...] = ()
    by_day: bool = False
    bucket_by: tuple[str, ...] = ()
    by_user: bool = False
    shrink: Callable[[DataFrame], DataFrame] | None = None


@dataclass
class _TableManifest:
    """A table's entry in a commit file. ``layers`` maps each layer to its active partitions."""

    buckets: int
    columns: dict[str, str] = field(default_factory=dict)
    layers: dict[str, list[str]] = field(default_factory=dict)


def date_partition_value() -> Column:
    """Return a row's date partition value in the string form that ``Snapshot`` expects."""
    return coalesce(col(DATE_COLUMN).cast("string"), lit(NULL_PARTITION))


def _user_bucket() -> Column:
    return pmod(xxhash64("user_id"), NUM_USER_BUCKETS).cast("int")


def with_user_bucket(rows: DataFrame) -> DataFrame:
    """Add the user bucket column if missing. Rows already sorted by it skip the sort on write."""
    return (
        rows
        if USER_BUCKET_COLUMN in rows.columns
        else rows.withColumn(USER_BUCKET_COLUMN, _user_bucket())
    )


def user_bucket_filter(users: DataFrame) -> Column:
    """Build a data-skipping predicate that matches these users' buckets in ``by_user`` tables."""
    bucket_ids = [
        str(bucket) for (bucket,) in users.select(_user_bucket()).distinct().collect()
    ]
    if 2 * len(bucket_ids) > NUM_USER_BUCKETS:
        return lit(True)
    return expr(f"{USER_BUCKET_COLUMN} IN ({', '.join(bucket_ids) or -1})")


class Snapshot:
    """A store's tables and free-form ``properties`` as of one commit."""

    def __init__(self, spark: SparkSession, root: str, commit: dict[str, Any]):
        self._spark = spark
        self._root = root
        self._tables = {
            name: _TableManifest(**entry) for name, entry in commit["tables"].items()
        }
        self._written: set[TableSpec] = set()
        self.made: dict[str, Callable[[], None]] = {}
        self.number: int = commit["number"]
        self.delivery_id: str | None = commit.get("delivery_id")
        self.properties: dict[str, Any] = commit["properties"]

    def __contains__(self, table: TableSpec) -> bool:
        return table.name in self._tables

    def read(self, table: TableSpec, slots: Column | None = None) -> DataFrame:
        """Read a table's current rows. Columns that were added later are null in older rows."""
        manifest = self._contents(table)
        if table.by_day:
            return self.read_days(
                table, {day for days in manifest.layers.values() for day in days}
            )
        df = self._newest(table, manifest.layers, slots)
        if TOMBSTONE_COLUMN in manifest.columns:
            df = df.where(~col(TOMBSTONE_COLUMN).eqNullSafe(True))
        return df.drop(TOMBSTONE_COLUMN)

    def _newest(
        self, table: TableSpec, layers: Collection[str], slots: Column | None
    ) -> DataFrame:
        df = self._scan(table, layers).where(lit(True) if slots is None else slots)
        if table.key and len(layers) > 1:
            row_num = row_number().over(
                Window.partitionBy(*table.key).orderBy(desc("layer"))
            )
            df = df.withColumn("_age", row_num).where(col("_age") == 1)
        return df.select(*self._contents(table).columns)

    def read_or_empty(
        self, table: TableSpec, like: DataFrame, slots: Column | None = None
    ) -> DataFrame:
        return self.read(table, slots) if table in self else like.limit(0)

    def read_days(self, table: TableSpec, days: Collection[str]) -> DataFrame:
        """Read the given date partitions, pruning all others."""
        manifest = self._contents(table)
        layer_filters = {
            layer: (col("layer") == layer)
            & date_partition_value().isin(sorted(matching_days))
            for layer, layer_days in manifest.layers.items()
            if (matching_days := set(layer_days) & set(days))
        }
        if not layer_filters:
            return create_local_df(self._spark, [], to_ddl(manifest.columns))
        df = self._scan(table, layer_filters).where(reduce(or_, layer_filters.values()))
        return df.select(*manifest.columns)

    def write(
        self, table: TableSpec, rows: DataFrame, days_together: bool = False
    ) -> DataFrame:
        """Write rows as a new layer and return a DataFrame that reads them back.

        Args:
            days_together: Skip the rebalance shuffle because rows are already clustered by date.
        """
        manifest = self._tables.setdefault(
            table.name, _TableManifest(state_partitions(self._spark))
        )
        layer = f"{self.number:0{ZERO_PAD_WIDTH}}-{uuid.uuid4().hex[:8]}"
        path, days = self._folder(table.name, layer), []
        cleanup = Location(self._spark, path).reserve()
        sort_columns = [USER_BUCKET_COLUMN] if table.by_user else []
        output_df = with_user_bucket(rows) if table.by_user else rows
        if table.by_day:
            writer = (
                rows.write.partitionBy(DATE_COLUMN)
                if days_together
                else build_partitioned_writer(rows, DATE_COLUMN)
            )
            writer.parquet(path)
            partition_dirs = Location(self._spark, f"{path}/{DATE_COLUMN}=*").matches()
            days = [directory.rpartition("=")[2] for directory in partition_dirs]
        elif table.bucket_by:
            write_bucketed(
                output_df, path, table.bucket_by, manifest.buckets, sort_columns
            )
        else:
            (
                output_df.sortWithinPartitions(*sort_columns) if sort_columns else rows
            ).write.parquet(path)
        self.made |= {
            path + suffix: partial(cleanup, suffix) for suffix in _parts(days)
        }
        manifest.columns, manifest.layers[layer] = dict(rows.dtypes), days
        self._written.add(table)
        return self._scan(table, [layer]).select(*rows.columns)

    def replace(self, table: TableSpec, rows: DataFrame) -> None:
        self.forget(table)
        self.write(table, rows)

    def forget(self, table: TableSpec) -> None:
        """Drop a table as of this commit. Its files are retained for readers of older snapshots."""
        self._tables.pop(table.name, None)

    def forget_days(self, table: TableSpec, days: Collection[str]) -> None:
        """Drop the given date partitions from a table's manifest."""
        manifest = self._contents(table)
        manifest.layers = {
            layer: sorted(remaining_days)
            for layer, layer_days in manifest.layers.items()
            if (remaining_days := set(layer_days) - set(days))
        }

    def folders(self) -> list[str]:
        """List active directories. Others can be deleted once older snapshots have no readers."""
        return [
            self._folder(name, layer) + suffix
            for name, manifest in self._tables.items()
            for layer, days in manifest.layers.items()
            for suffix in _parts(days)
        ]

    def finish(self) -> dict[str, Any]:
        """Compact modified tables that have too many layers and return the commit metadata."""
        for table in list(self._written):
            if not table.by_day and len(self._contents(table).layers) >= MAX_LAYERS:
                self._merge_newest(table)
        return {
            "number": self.number,
            "delivery_id": self.delivery_id,
            "properties": self.properties,
            "tables": {
                name: asdict(manifest) for name, manifest in self._tables.items()
            },
        }

    def _merge_newest(self, table: TableSpec) -> None:
        """Compact layers, starting at the oldest that is no larger than all newer ones combined.

        This limits write amplification: a large layer is rewritten only after at least as much
        newer data has accumulated. If no layer qualifies, the two newest are compacted.
        """
        manifest = self._contents(table)
        layers = list(manifest.layers)
        sizes = [
            Location(self._spark, self._folder(table.name, layer)).size()
            for layer in layers
        ]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start_index = next(candidates, len(layers) - 2)
        # Tombstones must be retained while an older layer may still contain their keys.
        df = (
            self._newest(table, layers[start_index:], None)
            if start_index
            else self.read(table)
        )
        manifest.layers = dict.fromkeys(layers[:start_index], [])
        self.write(table, table.shrink(df) if table.shrink else df)

    def _contents(self, table: TableSpec) -> _TableManifest:
        if table not in self:
            raise LookupError(
                f"no table {table.name!r} has been committed to {self._root}"
            )
        return self._tables[table.name]

    def _folder(self, table_name: str, layer: str) -> str:
        return f"{self._root}/{table_name}/layer={layer}"

    def _scan(self, table: TableSpec, layers: Collection[str]) -> DataFrame:
        manifest = self._contents(table)
        schema = to_ddl(
            manifest.columns | ({USER_BUCKET_COLUMN: "int"} if table.by_user else {})
        )
        paths = [self._folder(table.name, layer) for layer in layers]
        if table.bucket_by:
            layout = schema, table.bucket_by, manifest.buckets
            return reduce(
                DataFrame.union, [read_bucketed(self._spark, p, *layout) for p in paths]
            )
        reader = self._spark.read.schema(f"{schema}, layer string")
        return reader.option("basePath", f"{self._root}/{table.name}").parquet(*paths)


def _parts(days: Collection[str]) -> list[str]:
    """Return the path suffix of each partition in a layer, or an empty suffix if it has none."""
    return [f"/{DATE_COLUMN}={day}" for day in days] or [""]


class Store:
    """A set of versioned tables under one root directory.

    A writer deletes only the layers it created, once they have been superseded for the retention
    period. Directories orphaned by earlier runs are listed by ``unused_folders`` but not deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = Location(spark, root).uri
        last_commit_path = Location(spark, f"{self.root}/_commits/*.json").last_match()
        self._number = (
            int(last_commit_path.rpartition("/")[2][:ZERO_PAD_WIDTH])
            if last_commit_path
            else 0
        )
        self._made: dict[str, Callable[[], None]] = {}
        self._unused_since: dict[str, float] = {}

    def latest(self) -> Snapshot:
        number = self._number
        while self._commit_file(number + 1).exists():
            self._number = number = number + 1
        if not number:
            return Snapshot(
                self._spark, self.root, {"number": 0, "properties": {}, "tables": {}}
            )
        return Snapshot(self._spark, self.root, self._commit_file(number).read_json())

    def apply_once(
        self, delivery_id: str, update_fn: Callable[[Snapshot], None]
    ) -> bool:
        """Update the latest snapshot and commit it, unless this delivery is already committed.

        Returns whether the update was applied. Avoids listing directories that grow per commit.
        """
        snapshot = self.latest()
        # Each delivery writes the previous one's marker, so a crash after a commit cannot lose it.
        if snapshot.delivery_id is not None:
            self._receipt(snapshot.delivery_id).touch()
        if self._receipt(delivery_id).exists():
            return False
        snapshot.number, snapshot.delivery_id = snapshot.number + 1, delivery_id
        update_fn(snapshot)
        try:
            self._commit_file(snapshot.number).create_json(snapshot.finish())
        except FileExistsError as error:
            message = (
                f"another writer committed to {self.root}; run {delivery_id} again"
            )
            raise RuntimeError(message) from error
        self._reclaim(snapshot)
        return True

    def unused_folders(self) -> list[str]:
        """List directories the latest snapshot does not reference. Assumes no writer is running."""
        partition_dirs = Location(
            self._spark, f"{self.root}/*/layer=*/{DATE_COLUMN}=*"
        ).matches()
        layer_dirs = Location(self._spark, f"{self.root}/*/layer=*").matches()
        parent_dirs = {directory.rpartition("/")[0] for directory in partition_dirs}
        return sorted(
            {*partition_dirs, *layer_dirs} - parent_dirs - set(self.latest().folders())
        )

    def _reclaim(self, snapshot: Snapshot) -> None:
        self._made |= snapshot.made
        retention = float(
            self._spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        now = time.monotonic()
        for directory in self._made.keys() - snapshot.folders():
            if now - self._unused_since.setdefault(directory, now) >= retention:
                self._made.pop(directory)()
                del self._unused_since[directory]

    def _commit_file(self, number: int) -> Location:
        return Location(
            self._spark, f"{self.root}/_commits/{number:0{ZERO_PAD_WIDTH}}.json"
        )

    def _receipt(self, delivery_id: str) -> Location:
        return Location(
            self._spark, f"{self.root}/_deliveries/id={quote(delivery_id, safe='')}"
        )
