import json
import sys
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import queries, transducers
from ebbwatch.llm.arrays import prefix_scan
from ebbwatch.llm.token_counts import count_tokens
from ebbwatch.llm.transducers import CompiledTokenizer
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, add_conflicting_columns

EDGE_CASE_TEXTS = [
    "It's we'RE !'s ''ll 'l 'r've o'clock",
    "a<|endoftext|>'s<|startoftext|><|ENDOFTEXT|> <|endoftext| <|endoftext|≯",
    "é İ ΑΣ Å 한 3½ ²٣ 漢字😀\x1c\x85​",
    "a" * 3001,
    "unbroken" * 400 + " " * 300 + "!" * 777,
]


@pytest.fixture(scope="module")
def definition() -> dict:
    return json.loads(Path(queries.tokenizer_path()).read_text())


@pytest.fixture(scope="module")
def assert_exact(definition, library_ids):
    tokenizer = CompiledTokenizer(definition)

    def assert_matches_reference(texts: list[str]) -> None:
        expected = list(map(library_ids, texts))
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        for text, (start, end), expected_ids in zip(
            texts, pairwise(offsets), expected, strict=True
        ):
            assert ids[start:end].tolist() == expected_ids, ascii(text)
        assert tokenizer.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    return assert_matches_reference


@pytest.mark.parametrize("size", [0, 1, 2, 3, 8, 21])
def test_prefix_scan_preserves_operand_order(size):
    letters = np.array([chr(97 + i) for i in range(size)], object)
    assert prefix_scan(letters, np.add).tolist() == np.cumsum(letters).tolist()


def test_character_class_combinations_match_reference(assert_exact):
    assert_exact(
        EDGE_CASE_TEXTS + ["".join(chars) for chars in product("'srelx1! ", repeat=4)]
    )


def test_unicode_characters_match_reference(assert_exact):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 37),
        *range(0xE000, 0x20000, 5),
        sys.maxunicode,
    ]
    assert_exact(
        [f"A{chr(code_point)}{chr(code_point)}!" for code_point in code_points]
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aetinh'sŞ́ .\n", max_size=60), max_size=30))
def test_random_texts_match_reference(assert_exact, texts):
    assert_exact(texts)


def test_transition_table_resets_when_full(assert_exact, monkeypatch):
    monkeypatch.setattr(transducers, "MAX_TRANSITIONS", 5)
    assert_exact(EDGE_CASE_TEXTS * 10)


def test_rejects_unsupported_tokenizer(definition):
    with pytest.raises(ValueError, match="normalizer"):
        CompiledTokenizer(definition | {"normalizer": None})


@pytest.mark.parametrize("chunk_chars", [3, 64, 8192])
def test_counts_are_independent_of_chunk_size(spark, library_ids, chunk_chars):
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(EDGE_CASE_TEXTS))
    docs_df = add_conflicting_columns(documents(spark, rows))
    counts_df = count_tokens(docs_df, queries.tokenizer_path(), chunk_chars)
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(library_ids(text)))
            for doc_id, text, *_ in rows
        ],
    )


def test_returns_no_rows_for_empty_input(spark):
    assert (
        collect_rows(count_tokens(documents(spark, []), queries.tokenizer_path())) == []
    )


def test_query_matches_reference(spark, small_dir, library_ids):
    docs = collect_rows(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text")
    )
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in docs
    ]
    expected = [(*row, row[2] > 2048) for row in sizes]
    assert_same_rows(queries.token_counts(spark, small_dir), expected)
