import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from ebbwatch.llm import queries
from ebbwatch.llm.positions import with_row_numbers
from ebbwatch.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from ebbwatch.runtime import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1, -(2**63) + 2**32 - 1]
    keys += [rng.randrange(-(2**63), 2**63) for _ in range(500)]
    shard_counts = [1, 2, 8, 1000, 2**31 - 1]
    keys_df = create_local_df(spark, [(key,) for key in keys], "key long")
    assert_same_rows(
        keys_df.select(
            "key", *[jump_hash(col("key"), n).alias(str(n)) for n in shard_counts]
        ),
        [(key, *[reference_jump_hash(key, n) for n in shard_counts]) for key in keys],
    )


def test_resharding_moves_rows_proportionally_to_new_shards_only(spark):
    moved_rows = collect_rows(
        rows_to_move(spark.range(20_000).toDF("doc_id"), 8, 10).select("new_shard")
    )
    assert set(moved_rows) == {(8,), (9,)}
    assert len(moved_rows) == pytest.approx(4000, rel=0.05)


def test_assigns_slot_to_every_edge_case_row(spark, at_scale):
    sharded_df = assign_shards(
        add_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)), 3
    )
    assert_conflicting_columns_preserved(sharded_df, "shard", "slot")
    assert_same_rows(sharded_df.select("doc_id", "text", "source"), EDGE_CASE_DOCUMENTS)
    assert_contiguous_slots(collect_rows(sharded_df.select("shard", "slot")))
    keys = {doc_id for doc_id, *_ in EDGE_CASE_DOCUMENTS}
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(keys)


def test_row_numbering_splits_skewed_key_across_tasks(spark, at_scale):
    skewed_df = spark.range(0, 4000, 1, 20).select(
        lit(0).alias("group"), lit(7).alias("key")
    )
    numbered_df = with_row_numbers(skewed_df, "group", ["key"], "place")
    assert_contiguous_slots(collect_rows(numbered_df.select("group", "place")))
    assert len(numbered_df.inputFiles()) >= 4


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert collect_rows(assign_shards(documents(spark, []), 8)) == []
    with pytest.raises(ValueError, match="0 shards"):
        assign_shards(documents(spark, []), 0)


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    write_shards(docs_df, str(tmp_path / "out"), 4)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        assign_shards(docs_df, 4).drop("slot"),
    )


def test_query_matches_reference_without_python_udfs(spark, small_dir):
    result_df = queries.document_shards(spark, small_dir)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    docs_df = queries.read_corpus_table(spark, small_dir)
    expected = [
        (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            *[reference_jump_hash(key, n) for n in (8, 9)],
        )
        for doc_id, text, key in collect_rows(
            docs_df.select("doc_id", col("text").cast("binary"), xxhash64("doc_id"))
        )
    ]
    assert_same_rows(result_df.drop("slot"), expected)
    assert_contiguous_slots(collect_rows(result_df.select("shard", "slot")))
