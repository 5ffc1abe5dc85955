import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from ebbwatch.llm import near_duplicates, queries
from ebbwatch.llm.arrays import lengths_to_offsets, splitmix64
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from ebbwatch.llm.superminhash import EMPTY_SLOT, signatures
from ebbwatch.runtime import create_local_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    edit_words,
    generate_text,
    add_conflicting_columns,
)


def reference_near_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    labels = np.arange(len(rows))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        sizes = sorted([len(left), len(right)])
        if (
            sizes[0]
            and 5 * sizes[0] >= 4 * sizes[1]
            and 9 * len(left & right) >= 4 * sum(sizes)
        ):
            labels[labels == labels[i]] = labels[j]
    ids_by_label = defaultdict(list)
    for row, label in zip(rows, labels, strict=True):
        ids_by_label[label] += [row[0]] * (row[0] is not None)
    group_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def test_early_stopping_matches_full_permutation_signatures():
    sizes, num_slots = [1, 2, 0, 9, 200], 16
    elements = np.random.default_rng(0).integers(0, 2**63, sum(sizes)).astype(np.uint64)
    expected = np.full((len(sizes), num_slots), EMPTY_SLOT)
    for set_idx, state in zip(
        np.repeat(range(len(sizes)), sizes), splitmix64(elements), strict=True
    ):
        order = list(range(num_slots))
        for rank, bits in enumerate(
            splitmix64(state + np.arange(num_slots, dtype=np.uint64)).tolist()
        ):
            swap_idx = rank + ((bits >> 32) * (num_slots - rank) >> 32)
            order[rank], order[swap_idx] = order[swap_idx], order[rank]
            hash_value = rank << 32 | bits % 2**32
            expected[set_idx, order[rank]] = min(
                expected[set_idx, order[rank]], hash_value
            )
    assert (
        signatures(elements, lengths_to_offsets(sizes), num_slots).tolist()
        == expected.tolist()
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.arange(3000 * 40, dtype=np.uint64).reshape(3000, 40)
    left, right = (
        signatures(subsets.ravel(), lengths_to_offsets([30] * 3000), 64)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 64


def test_finds_path_and_star_components_across_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    )
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task=25
    )
    groups = defaultdict(list)
    for node, component in sorted(collect_rows(components_df)):
        groups[component].append(node)
    assert sorted(groups.values()) == [list(range(61)), list(range(100, 160))]
    assert all(component in nodes for component, nodes in groups.items())


def test_large_sparse_group_and_edge_cases_match_reference(spark, at_scale):
    rng = random.Random(3)
    base_text = generate_text(1, 154)
    # Variants near the similarity threshold: most matches do not involve any bucket's anchor.
    sparse_group = [
        (i, edit_words(base_text, rng.sample(range(5, 150, 8), 4)))
        for i in range(100, 250)
    ]
    chain = [
        (300 - i, edit_words(generate_text(2, 200), range(5, 5 + 18 * i, 6)))
        for i in range(9)
    ]
    # Sharing 80 of 100 shingles meets the threshold; sharing 79 does not.
    words = [[f"w{group}x{i}" for i in range(104)] for group in range(2)]
    boundary_cases = [
        (1, words[0]),
        (2, words[0][:84]),
        (3, words[1]),
        (4, words[1][:83]),
    ]
    duplicates = [
        (i, generate_text(5, 30).upper() if i % 2 else generate_text(5, 30))
        for i in range(400, 460)
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + sparse_group
        + chain
        + duplicates
        + [(i, " ".join(doc_words)) for i, doc_words in boundary_cases]
    )

    expected = reference_near_dedup(rows, 5)
    assert {(2, 80, 1, False), (4, 79, 4, True), (300, 196, 292, False)} <= set(
        expected
    )
    assert (
        5
        < len(
            {
                group_id
                for doc_id, _, group_id, _ in expected
                if doc_id in range(100, 250)
            }
        )
        < 100
    )
    result_df = group_near_duplicates(
        add_conflicting_columns(documents(spark, rows)), SimilarityConfig(tile_size=12)
    )
    assert_same_rows(result_df, expected)


def test_similar_texts_below_threshold_are_not_shuffled_pairwise(spark, monkeypatch):
    # Any two share 100 of 140 shingles; only the two copies with an extra word are near-duplicates.
    suffixes = [" ".join(f"t{i}x{j}" for j in range(20)) for i in range(400)]
    rows = [
        (i, f"{generate_text(7, 104)} {suffix}") for i, suffix in enumerate(suffixes)
    ]
    rows += [(1000 + i, f"{rows[i][1]} more") for i in (3, 250)]
    original_confirmed = near_duplicates._confirmed
    shuffled_row_counts = []

    def confirmed_spy(roles_df, *args):
        shuffled_row_counts.append(roles_df.count())
        return original_confirmed(roles_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    expected = reference_near_dedup(rows, 5)
    assert sum(is_canonical for *_, is_canonical in expected) == 400
    assert_same_rows(group_near_duplicates(documents(spark, rows)), expected)
    assert sum(shuffled_row_counts) < 15 * len(rows)


def test_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (950, edit_words(generate_text(906, 60_000), range(0, 60_000, 100)), "b"),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows))
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    expected_ids = [901, 902, 903, 904, 906, 907, 908, 908, 911, None, 912]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_query_matches_reference(spark, sample_dir):
    docs = collect_rows(queries.read_corpus_table(spark, sample_dir))
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir), reference_near_dedup(docs, 4)
    )
