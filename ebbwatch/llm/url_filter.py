"""Filter URLs by allow and block rules using a sort-merge range join.

With its labels reversed, a host's key is a prefix of the keys of all its subdomains, so each rule
covers a key interval, and these intervals nest. URLs and rules are sorted together and scanned
once while maintaining a stack of open intervals. The rules table can be of any size.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from ebbwatch.functions.names import ascii_lower
from ebbwatch.llm.columns import AliasedTable, sanitise_text
from ebbwatch.runtime import shuffle_partitions

URL_PARTS = r"://([^/?#]*)([^?#]*)"
ACTIONS = ("allow", "block")
SAMPLE_PER_RANGE = 40


def host_key(host: Column | str) -> Column:
    """Build a reversed-domain sort key: ``www.example.net`` becomes ``net.example.www.``"""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, then the one with the longer host, then ``block``. Hosts are
    ASCII case-insensitive; paths are case-sensitive. If no rule matches, ``rule`` is null and the
    verdict is ``default``. This includes URLs that are null or have no ``://``, whose host and
    path are empty.

    All rows are preserved, including duplicates. All input columns are shuffled, so drop unneeded
    ones first. Existing columns with the same names as the outputs are overwritten.

    Args:
        rules: Table of ``host``, ``path`` and ``action``. A null path matches every path, a rule
            without a host is ignored, and an action other than ``allow`` or ``block`` is an error.
    """
    if default not in ACTIONS:
        raise ValueError(f"the default must be one of {ACTIONS}")
    aliased_pages = AliasedTable(pages)
    url = sanitise_text(aliased_pages["url"])
    host = ascii_lower(regexp_extract(url, URL_PARTS, 1))
    # Salt keys to spread skewed hosts within their interval. With no dot, the salt adds no label.
    salt = F.hex(xxhash64(url, spark_partition_id()))
    keyed_urls = aliased_pages.rows.withColumns(
        {
            "host": host,
            "path": regexp_extract(url, URL_PARTS, 2),
            "key": concat(host_key(host), salt),
        }
    )

    range_bounds = _sample_range_bounds(keyed_urls)

    @arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(range_bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    # The upper bound is the key with its trailing dot replaced by the next ASCII character, "/".
    interval_end = regexp_replace("key", r"\.\z", "/")
    range_ids = explode(sequence(get_range_id("key"), get_range_id(interval_end)))
    merged = (
        keyed_urls.withColumn("range", get_range_id("key"))
        .unionByName(
            _rule_intervals(rules).withColumn("range", range_ids),
            allowMissingColumns=True,
        )
        .repartitionById(len(range_bounds) + 1, "range")
        .sortWithinPartitions("key", "action")
        .drop("range")
    )
    schema = (
        f"{merged.drop('key', 'action').schema.toDDL()}, rule string, verdict string"
    )
    classified_urls = merged.mapInArrow(
        partial(_match_sorted_urls, default=default), schema
    )
    return aliased_pages.restore(classified_urls, "host", "path", "rule", "verdict")


def _rule_intervals(rules: DataFrame) -> DataFrame:
    action = col("action")
    invalid_action_error = raise_error(f"a rule's action must be one of {ACTIONS}")
    return (
        rules.where(col("host") != "")
        .select(
            ascii_lower(sanitise_text("host")).alias("host"),
            sanitise_text("path").alias("path"),
            when(action.isin(*ACTIONS), action)
            .otherwise(invalid_action_error)
            .alias("action"),
        )
        .withColumn("key", host_key("host"))
    )


def _sample_range_bounds(keyed_urls: DataFrame) -> list[str]:
    """Sample bounds for evenly sized range partitions. Sampling affects balance, never results."""
    sample_size = SAMPLE_PER_RANGE * shuffle_partitions(keyed_urls.sparkSession)
    sample = keyed_urls.select("key").sample(
        sample_size / max(keyed_urls.count(), sample_size), seed=0
    )
    return sorted(key for (key,) in sample.collect())[
        SAMPLE_PER_RANGE::SAMPLE_PER_RANGE
    ]


class _HostRules:
    """Rules for a single host, indexed by path prefix."""

    def __init__(self, key: str, host: str):
        self.key, self._host = key, host
        self._actions: dict[str, str] = {}
        self._lengths: set[int] = set()

    def add(self, path: str, action: str) -> None:
        self._actions[path] = action
        self._lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self._lengths:
            if action := self._actions.get(path[:length]):
                yield self._host + path[:length], action


def _match_sorted_urls(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in a single scan in key order. Rows with an action are rules."""
    stack: list[_HostRules] = []
    for batch in batches:
        matched_rules, verdicts = [], []
        columns = [
            batch[name].to_pylist() for name in ("key", "host", "path", "action")
        ]
        for key, host, path, action in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if action:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, action)
            else:
                matches = (
                    rule for rules in reversed(stack) for rule in rules.fitting(path)
                )
                best_rule, verdict = max(
                    matches, key=lambda m: len(m[0]), default=(None, default)
                )
                matched_rules.append(best_rule)
                verdicts.append(verdict)
        urls = batch.filter(batch["action"].is_null()).drop_columns(["key", "action"])
        urls = urls.append_column("rule", pa.array(matched_rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))
