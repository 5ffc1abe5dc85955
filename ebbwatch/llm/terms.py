"""Term hashing and sparse feature extraction for linear text classifiers."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
    expand_ranges,
)
from ebbwatch.llm.logistic import Matrix, HStackMatrix, SparseMatrix

# Terms are words, runs of symbols, and prefixes of both, which generalise to unseen word forms.
STEM_LENGTHS = (3, 5, 7)
SEPARATOR, LETTER, SIGN = range(3)

# Each term has two features: presence, which is not diluted by text length, and rate per this many
# distinct words, which separates abuse from the benign uses found in any long text.
RATE_WORDS = 200

TERMS_PER_BATCH = 1 << 19

TERMS_SCHEMA = "terms array<int>, scale double"


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)[0]
    if category in "LM":
        return LETTER
    return SIGN if category in "PS" and char not in ".," else SEPARATOR


def hashed_terms(texts: pa.Array) -> pa.RecordBatch:
    """Return the hashed ``terms`` of each text's distinct words and a count-to-rate ``scale``."""
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        " ".join([*lowered, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    char_classes = np.zeros(distinct_codes[-1] + 1, np.uint8)
    char_classes[distinct_codes] = [
        _classify_char(chr(code)) for code in distinct_codes.tolist()
    ]
    char_classes = char_classes.take(code_points)
    run_bounds = run_offsets(char_classes)
    lengths = np.diff(run_bounds)

    # With a multilinear hash, the hash of any word prefix is the difference of two prefix sums.
    coefficients = splitmix64(np.arange(lengths.max(), dtype=np.uint64)).view(np.int64)
    prefix_sums = lengths_to_offsets(
        coefficients.take(expand_ranges(0, lengths)) * code_points
    )
    is_word = char_classes[run_bounds[:-1]] != SEPARATOR
    starts, lengths = run_bounds[:-1][is_word], lengths[is_word]
    text_indices = parent_indices(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in lowered]))
    )

    def build_keys(
        indices: np.ndarray, length: np.ndarray | int, salt: int
    ) -> np.ndarray:
        """Pack the text index into the high bits and the prefix hash into the low 32 bits."""
        hashes = (
            prefix_sums[starts[indices] + length] - prefix_sums[starts[indices]] + salt
        ).view(np.uint64)
        return text_indices[indices] << 32 | (splitmix64(hashes) >> np.uint64(32)).view(
            np.int64
        )

    word_keys = build_keys(np.arange(len(starts)), lengths, 0)
    distinct = np.flatnonzero(~pd.Index(word_keys).duplicated())
    stem_keys = [
        build_keys(distinct[lengths[distinct] > length], length, 1)
        for length in STEM_LENGTHS
    ]
    term_keys = np.sort(np.concatenate([word_keys[distinct], *stem_keys]))
    offsets = np.searchsorted(term_keys, np.arange(len(texts) + 1) << 32)
    n_words = np.bincount(text_indices[distinct], minlength=len(texts))
    terms = pa.ListArray.from_arrays(offsets, term_keys.astype(np.int32))
    return pa.record_batch(
        {"terms": terms, "scale": RATE_WORDS / (n_words + RATE_WORDS / 10)}
    )


def to_vocabulary_indices(
    terms: pa.ListArray, vocabulary: Sequence[int]
) -> pa.ListArray:
    """Map each text's terms to vocabulary indices, dropping out-of-vocabulary terms."""
    indices = pc.index_in(terms.flatten(), pa.array(vocabulary, pa.int32()))
    offsets = np.searchsorted(
        np.flatnonzero(indices.is_valid()), lengths_to_offsets(terms.value_lengths())
    )
    return pa.ListArray.from_arrays(offsets, indices.drop_null())


def rebatch_by_term_count(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``TERMS_PER_BATCH`` terms to bound downstream memory."""
    for batch in batches:
        slice_ids = (
            lengths_to_offsets(batch["terms"].value_lengths())[1:] // TERMS_PER_BATCH
        )
        for start, end in pairwise(run_offsets(slice_ids).tolist()):
            yield batch.slice(start, end - start)


def term_counts(term_indices: pa.ListArray, vocabulary_size: int) -> SparseMatrix:
    """Build a sparse document-term count matrix with a row per text and a column per term."""
    row_indices = np.repeat(np.arange(len(term_indices)), term_indices.value_lengths())
    cell_keys = term_indices.flatten().to_numpy().astype(np.int64) << 32 | row_indices
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    offsets = lengths_to_offsets(
        np.bincount(cell_keys >> 32, minlength=vocabulary_size)
    )
    return SparseMatrix(len(term_indices), offsets, cell_keys.astype(np.int32), counts)


def stack_term_counts(
    blocks: Iterable[SparseMatrix], height: int, sizes: np.ndarray
) -> SparseMatrix:
    """Stack term count matrices vertically, using the smallest integer dtypes that fit.

    ``sizes`` is each term's document frequency across all ``height`` texts. It lets the output be
    preallocated, so each block is copied straight into position and then released.
    """
    offsets = lengths_to_offsets(sizes)
    rows = np.empty(offsets[-1], np.min_scalar_type(height))
    counts = np.empty(offsets[-1], np.uint8)
    write_offsets, row_offset = offsets[:-1].copy(), 0
    for block in blocks:
        if (max_count := block.values.max(initial=0)) > np.iinfo(counts.dtype).max:
            counts = counts.astype(np.min_scalar_type(max_count))
        column_sizes = np.diff(block.offsets)
        positions = expand_ranges(write_offsets, column_sizes)
        rows[positions], counts[positions] = row_offset + block.rows, block.values
        write_offsets = write_offsets + column_sizes
        row_offset = row_offset + block.height
    if row_offset != height or not np.array_equal(write_offsets, offsets[1:]):
        raise ValueError("the parts do not add up to the given height and sizes")
    return SparseMatrix(height, offsets, rows, counts)


def features(
    counts: SparseMatrix, scale: pa.Array, previous_scores: Sequence[np.ndarray]
) -> Matrix:
    """Build the feature matrix: term presence, then term rates, then previous models' scores.

    Presence and rate are both views over ``counts``, so they need no extra memory.
    """
    height = counts.height
    offsets = np.array([0, height])
    rows = np.arange(height)
    return HStackMatrix(
        replace(counts, values=np.broadcast_to(1.0, len(counts.rows))),
        replace(counts, scale=scale.to_numpy()),
        *[
            SparseMatrix(height, offsets, rows, scores.astype(np.float32))
            for scores in previous_scores
        ],
    )
