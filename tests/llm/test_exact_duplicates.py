from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ebbwatch.llm import exact_duplicates, golomb, queries
from ebbwatch.llm.exact_duplicates import (
    OUTPUT_COLUMNS,
    drop_duplicates,
    mark_duplicates,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

WHITESPACE_VARIANTS = [
    (1, "ab c"),
    (2, "a  b\tc"),
    (3, " a\nbc\r"),
    (4, "ab c"),
    (5, "AB C"),
]
ROWS = (
    EDGE_CASE_DOCUMENTS
    + WHITESPACE_VARIANTS
    + [(i, generate_text(min(i, 200) // 2, 9)) for i in range(10, 400)]
)


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        sort_key = -len(text or ""), doc_id is None, doc_id or 0
        groups["".join(split_words(text))].append((*sort_key, doc_id))
    return [
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 2**20)), st.integers(4, 40))
def test_golomb_encoding_round_trips(values, low_bits):
    values = np.array(sorted(values), np.int64)
    encoded = golomb.encode(values, low_bits)
    assert golomb.decode(encoded, len(values), low_bits).tolist() == values.tolist()


def test_golomb_overhead_is_under_two_bits_per_fingerprint():
    values = np.unique(np.random.default_rng(0).integers(0, 5000 << 20, 5000))
    encoded = golomb.encode(values, golomb.best_low_bits(5000 << 20, len(values)))
    assert 8 * len(encoded) < 22 * len(values)


@pytest.mark.parametrize("filter_bits", [0, 12])
def test_groups_match_reference_despite_fingerprint_collisions(
    spark, at_scale, filter_bits
):
    marked_df = mark_duplicates(
        add_conflicting_columns(documents(spark, ROWS, 7)), filter_bits
    )
    assert_same_rows(
        marked_df.select("doc_id", *OUTPUT_COLUMNS), reference_exact_dedup(ROWS)
    )


def test_digest_collisions_are_resolved_by_comparing_content(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("same"))
    marked_df = mark_duplicates(documents(spark, WHITESPACE_VARIANTS)).select(
        "doc_id", *OUTPUT_COLUMNS[:-1]
    )
    assert_same_rows(
        marked_df, [row[:-1] for row in reference_exact_dedup(WHITESPACE_VARIANTS)]
    )


def test_only_duplicate_fingerprints_become_candidates(spark):
    digests_df = spark.range(0, 3000, 1, 5).selectExpr(
        "string(id % 2900) AS text_sha256"
    )
    bitmaps_df = exact_duplicates._build_candidate_bitmaps(
        exact_duplicates._materialise_partitions(digests_df), 12
    )
    candidate_count = sum(
        (word % 2**64).bit_count()
        for _, words in collect_rows(bitmaps_df)
        for word in words
    )
    assert 200 <= candidate_count <= 210


def test_unique_texts_are_not_shuffled(spark, at_scale):
    deduplicated_df = drop_duplicates(add_conflicting_columns(documents(spark, ROWS)))
    first_branch = get_physical_plan(deduplicated_df).partition("FileScan")[0]
    assert "ShuffledHashJoin" in first_branch and "Exchange" not in first_branch
    assert_conflicting_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in reference_exact_dedup(ROWS) if row[3]],
    )


def test_query_matches_reference(spark, sample_dir):
    docs = collect_rows(queries.read_corpus_table(spark, sample_dir))
    assert_same_rows(
        queries.exact_duplicate_groups(spark, sample_dir), reference_exact_dedup(docs)
    )
