import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from ebbwatch.llm import queries
from ebbwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_patterns,
)
from ebbwatch.runtime import create_local_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, start long, length long"


def get_sequence_token_counts(chunks: list[dict]) -> list[int]:
    """Return token counts per sequence, asserting that sequence IDs and offsets are contiguous."""
    token_counts = defaultdict(int)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        assert chunk["offset"] == token_counts[chunk["sequence_id"]]
        token_counts[chunk["sequence_id"]] += chunk["length"]
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


def test_assigns_chunk_to_shortest_pack_with_capacity():
    patterns = plan_patterns({7: 2, 5: 1, 3: 2, 2: 1}, 10)
    packs = Counter({pattern.runs: pattern.count for pattern in patterns})
    assert packs == {((7, 1), (3, 1)): 1, ((7, 1), (2, 1)): 1, ((5, 1), (3, 1)): 1}


def test_equal_length_chunks_share_packs():
    packs = [(pattern.count, pattern.runs) for pattern in plan_patterns({3: 10}, 10)]
    assert packs == [(3, ((3, 3),)), (1, ((3, 1),))]


def test_pattern_count_is_bounded_for_trillions_of_chunks():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**13 // (length + 300)) for length in range(1, 2049)
    }
    patterns = plan_patterns(histogram, 2048)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.filled
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 2048
        )
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram
    assert len(patterns) <= 2 * 2048


def test_sequences_preserve_all_tokens_of_edge_case_documents(
    spark, library_ids, at_scale
):
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    packed_df = pack_chunks(
        add_conflicting_columns(
            tokenize_and_chunk(docs_df, queries.tokenizer_path(), 100, 1)
        ),
        100,
    )
    assert_conflicting_columns_preserved(packed_df, "offset")
    chunks = packed_df.toArrow().to_pylist()
    assert max(get_sequence_token_counts(chunks)) == 100

    assembled_rows = collect_rows(assemble_sequences(packed_df, 100, pad_id=70_000))
    sequences = {
        sequence_id: list(struct.unpack("<100I", ids))
        for sequence_id, ids, *_ in assembled_rows
    }
    padding_count = sum(ids.count(70_000) for ids in sequences.values())
    assert padding_count == 100 * len(sequences) - sum(
        get_sequence_token_counts(chunks)
    )
    expected = []
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        ids = [*library_ids(text), 1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 100])
            for start in range(0, len(ids), 100)
        ]
    actual = [
        (
            chunk["doc_id"],
            chunk["start"],
            chunk["doc_tokens"],
            sequence[chunk["offset"] :][: chunk["length"]],
        )
        for chunk in chunks
        for sequence in [sequences[chunk["sequence_id"]]]
    ]
    assert_same_rows(actual, expected)


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = create_local_df(
        spark, [(i, 0, i % 7 + 1) for i in range(200)], PIECE_SCHEMA
    )
    assert_same_rows(
        pack_chunks(chunks_df.repartition(1), 16),
        pack_chunks(chunks_df.repartition(5), 16),
    )


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_chunks(create_local_df(spark, [(1, 0, length)], PIECE_SCHEMA), 16)


def test_query_packs_whole_documents_with_little_padding(spark, small_dir, library_ids):
    docs = collect_rows(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text")
    )
    tokens_by_doc = {doc_id: [*library_ids(text), 1] for doc_id, text in docs}
    chunks = queries.packed_pieces(spark, small_dir).toArrow().to_pylist()
    for chunk in chunks:
        chunk_tokens = tokens_by_doc[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{chunk['length']}I", *chunk_tokens)
        )
    token_counts = get_sequence_token_counts(chunks)
    assert sum(token_counts) == sum(map(len, tokens_by_doc.values()))
    assert max(token_counts) <= 2048 and sum(token_counts) > 0.97 * 2048 * len(
        token_counts
    )
