"""Shortest-pack-first packing of tokenized documents into training sequences (Krell et al., 2021).

Planning uses only the histogram of chunk lengths, so its cost depends on the sequence length rather
than the corpus size. Chunks are then assigned to slots by their rank among chunks of equal length.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from ebbwatch.llm.arrays import (
    rebatch_by_text_size,
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
)
from ebbwatch.llm.columns import AliasedTable, sanitise_text
from ebbwatch.llm.positions import with_row_numbers
from ebbwatch.llm.token_counts import broadcast_tokenizer, compiled
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import collect_bounded, create_local_df, materialize

SLOTS_SCHEMA = (
    "size long, first_rank long, end_rank long, repeats long,"
    " first_sequence long, first_offset long"
)


class Pattern(NamedTuple):
    """``count`` consecutive sequences that all hold the same ``runs`` of (length, repeats)."""

    filled: int
    first_sequence: int
    count: int
    runs: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, repeats: int = 1) -> "Pattern":
        """Return a pattern for the first ``count`` sequences with ``repeats`` more chunks each."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        filled = self.filled + length * repeats
        return Pattern(filled, self.first_sequence, count, tuple(runs.items()))


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns each chunk's ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids`` (encoded
    as little-endian uint32). A null or empty text yields one chunk containing only the end id.
    Duplicate rows and null ids are chunked like any other row. Other columns are not read.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    chunk_schema = "start long, length long, doc_tokens long, token_ids binary"
    return docs.select("doc_id", sanitise_text("text").alias("text")).mapInArrow(
        partial(_chunk_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
        f"{docs.select('doc_id').schema.toDDL()}, {chunk_schema}",
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, "text"):
        ids, offsets = compiled(tokenizer).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        doc_indices = parent_indices(lengths_to_offsets(chunk_counts))
        starts = expand_ranges(0, chunk_counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        buffers = map(
            pa.py_buffer,
            [lengths_to_offsets(4 * lengths).astype(np.int32), ids.astype("<u4")],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "token_ids": pa.Array.from_buffers(
                    pa.binary(), len(doc_indices), [None, *buffers]
                ),
            }
        )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunks in descending length order to the shortest packs with enough capacity.

    If no pack has room, open new packs and fill each with as many chunks of that length as fit.
    """
    packs: list[Pattern] = []
    num_sequences = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].filled + length <= capacity:
            shortest = heapq.heappop(packs)
            used = min(remaining, shortest.count)
            heapq.heappush(packs, shortest.extended(used, length))
            if unused := shortest.count - used:
                first_unused = shortest.first_sequence + used
                heapq.heappush(
                    packs, shortest._replace(first_sequence=first_unused, count=unused)
                )
            remaining -= used
        while remaining:
            repeats = min(capacity // length, remaining)
            count, remaining = divmod(remaining, repeats)
            heapq.heappush(
                packs, Pattern(0, num_sequences, count).extended(count, length, repeats)
            )
            num_sequences += count
    return sorted(packs, key=lambda pattern: pattern.first_sequence)


def _pattern_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOTS_SCHEMA`` row per pattern run, with the range of chunk ranks assigned to it."""
    next_rank: dict[int, int] = {}
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + pattern.count * repeats
            yield length, first_rank, next_rank[
                length
            ], repeats, pattern.first_sequence, offset
            offset += length * repeats


def pack_chunks(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Chunks must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``, or an error is
    raised. Chunks of equal length are ranked by a seeded hash, and duplicates get distinct slots.
    Other columns pass through and are shuffled once; those named like the outputs are overwritten.
    Empty input returns no rows.
    """
    aliased = AliasedTable(chunks)
    with_ids = aliased.rows.withColumn("piece", monotonically_increasing_id())
    materialized = materialize(with_ids, "pieces")
    sizes = materialized.select(
        "piece",
        aliased["length"].cast("long").alias("size"),
        xxhash64(lit(seed), aliased["doc_id"], aliased["start"]).alias("draw"),
    )
    histogram = dict(
        collect_bounded(sizes.groupBy("size").count(), capacity, "piece lengths")
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    patterns = plan_patterns(histogram, capacity)
    slots = create_local_df(chunks.sparkSession, _pattern_slots(patterns), SLOTS_SCHEMA)

    # Assign consecutive ranks to sequences round-robin to keep copies of a document apart.
    rank_in_run = col("rank") - col("first_rank")
    num_sequences = expr("(end_rank - first_rank) div repeats")
    assignments = (
        lookup_join(with_row_numbers(sizes, "size", ["draw"], "rank"), slots, ["size"])
        .where((rank_in_run >= 0) & (col("rank") < col("end_rank")))
        .select(
            "piece",
            (col("first_sequence") + rank_in_run % num_sequences).alias("sequence_id"),
            (
                col("first_offset")
                + call_function("div", rank_in_run, num_sequences) * col("size")
            ).alias("offset"),
        )
    )
    return aliased.restore(
        materialized.join(assignments, "piece"), "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return each sequence's padded ``token_ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "token_ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
