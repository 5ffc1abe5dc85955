"""NumPy and Arrow helpers for the steps that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], text: str, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Recut batches to about ``size`` bytes of a text column, to bound the arrays made from it."""
    for batch in batches:
        filled = (
            np.cumsum(pc.binary_length(batch[text]).to_numpy() + 64, dtype=np.int64)
            // size
        )
        for start, end in pairwise(run_offsets(filled).tolist()):
            yield batch.slice(start, end - start)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal keys starts, followed by the number of rows."""
    opens = np.ones(len(keys[0]) + 1, bool)
    opens[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(opens)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some consecutive lists starts, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def prefix_scan(items: np.ndarray, combine: Callable) -> np.ndarray:
    """Every prefix folded by an associative operation, in linear work and logarithmic depth.

    Neighbours are combined in pairs, the pairs are scanned, and the gaps are filled in.
    """
    if len(items) < 2:
        return items
    scanned = items.copy()
    scanned[1::2] = prefix_scan(combine(items[:-1:2], items[1::2]), combine)
    scanned[2::2] = combine(scanned[1:-1:2], items[2::2])
    return scanned


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 output function: a bijection of 64-bit words that looks random."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, split at ASCII white space, and the offsets of each text's words."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), lengths_to_offsets(filled)[lists.offsets.to_numpy()]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit multilinear hash of each word. None may be empty."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset :][: len(words) + 1]
    lengths = np.diff(offsets)
    factors = splitmix64(np.arange(lengths.max(), dtype=np.uint64))[
        expand_ranges(0, lengths)
    ]
    factors *= np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] + np.uint16(1)
    return splitmix64(np.add.reduceat(factors, offsets[:-1] - offsets[0]))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    factors = splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    return sum(hashes[at : at + count] * factor for at, factor in enumerate(factors))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut sorted batches so that no group of numeric keys is divided; add the group offsets."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        offsets = run_offsets(*[rows[key].to_numpy() for key in keys])
        if len(offsets) > 2:
            yield rows.slice(0, offsets[-2]), offsets[:-1]
        held = rows.slice(offsets[-2]) if len(rows) else None
    if held is not None:
        yield held, np.array([0, len(held)])
