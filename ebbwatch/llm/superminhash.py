"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import (
    hash_windows,
    hash_words,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
    expand_ranges,
    split_words,
)

EMPTY_SLOT = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    Only ASCII letters are lower-cased. A text with fewer than ``width`` words produces a single
    shingle, or none if it has no words.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], word_counts)] = hash_words(words)

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = hash_windows(padded, width)[expand_ranges(padded_offsets[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_offsets = run_offsets(parent_indices(offsets), shingles)
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int, seed: int = 0
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values for each set.

    Each value packs a rank into the high bits and a random fraction into the low 32 bits. Every
    element permutes the slots with Fisher-Yates and generates a candidate of rank j for its j-th
    slot, and each slot keeps its minimum. Because an element uses each rank only once, the minima
    come from more distinct elements than in MinHash, which lowers the variance.

    All elements are processed one rank at a time. A set stops early once all its slots are filled,
    since later candidates are always larger. Large sets need only one draw per element.
    """
    minima = np.full((len(offsets) - 1, n_slots), EMPTY_SLOT)
    set_indices, rng_states = parent_indices(offsets), splitmix64(
        elements ^ np.uint64(seed)
    )

    def draw_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's Fisher-Yates swap index and candidate value for this rank."""
        random_bits = splitmix64(rng_states + np.uint64(rank))
        swap_indices = rank + (
            (random_bits >> np.uint64(32)).view(np.int64) * (n_slots - rank) >> 32
        )
        return swap_indices, random_bits.view(np.int64) & 0xFFFFFFFF | rank << 32

    def update_slots(slots: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Update the slot minima and return indices of elements whose sets have an empty slot."""
        np.minimum.at(minima.ravel(), set_indices * n_slots + slots, candidates)
        return np.flatnonzero((minima.max(axis=1) == EMPTY_SLOT)[set_indices])

    swap_indices, candidates = draw_candidates(0)
    active = update_slots(swap_indices, candidates)
    # To save memory on long texts, allocate permutations only for elements still active.
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(active)
    )
    row_offsets = np.arange(len(active)) * n_slots
    permutations[row_offsets + swap_indices[active]] = 0
    for rank in range(1, n_slots):
        if not len(active):
            break
        set_indices, rng_states = set_indices[active], rng_states[active]
        swap_indices, candidates = draw_candidates(rank)
        active = update_slots(permutations[row_offsets + swap_indices], candidates)
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        row_offsets = row_offsets[active]
    return minima


def band_keys(signature_matrix: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH key, salted so that different bands do not share keys."""
    salts = splitmix64(np.arange(signature_matrix.shape[1], dtype=np.uint64))
    salted = splitmix64(signature_matrix.view(np.uint64) ^ salts)
    return salted.reshape(len(signature_matrix), n_bands, -1).sum(axis=2).view(np.int64)
