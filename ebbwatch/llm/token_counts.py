"""Token counting with a compiled tokenizer, over texts chunked at arbitrary positions.

Each chunk is reduced to a *state map* from the transducers' entry state to their token count and
exit state. Whitespace resets the transducers, so a map is compact. It consists of the *head* before
the first whitespace, whose tokens depend on the entry state, the token count of the body, which
does not, and the *tail* after the last whitespace, which is the exit state. Maps compose
associatively, so only the maps are shuffled, and a prefix scan over them gives the totals.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    count,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from ebbwatch.llm.arrays import (
    rebatch_by_text_size,
    lengths_to_offsets,
    prefix_scan,
    rebatch_by_group,
)
from ebbwatch.llm.columns import SPACE, sanitise_text
from ebbwatch.llm.transducers import CompiledTokenizer, require_supported

CHUNK_CHARS = 8192

# head_end and tail_start are offsets into the concatenated heads and tails of consecutive chunks.
STATE_MAP = np.dtype(
    [("resets", "?"), ("head_end", "i8"), ("tokens", "i8"), ("tail_start", "i8")]
)
WHITE_SPACE = " \t\n\v\f\r"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast a local tokenizer file. Its size is independent of the corpus."""
    with open(path, encoding="utf-8") as file:
        source = file.read()
    require_supported(json.loads(source))
    return spark.sparkContext.broadcast({"source": source})


def compiled(tokenizer: Broadcast) -> CompiledTokenizer:
    """Return the compiled tokenizer, cached per worker process to reuse its tables across tasks."""
    cache = tokenizer.value
    if "compiled" not in cache:
        cache["compiled"] = CompiledTokenizer(json.loads(cache["source"]))
    return cache["compiled"]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Count the tokens in each document's full text, excluding BOS and EOS tokens.

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates.
    Null text is treated as empty, null ids are preserved, and other columns are not read. The
    result does not depend on ``chunk_chars``, which only limits how much text is processed at once.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    text = sanitise_text("text")
    # The trailing space flushes the last word and ensures an empty text still has one chunk.
    chunk_array = regexp_extract_all(
        concat(text, lit(" ")), lit(f"(?s).{{1,{chunk_chars}}}"), 0
    )
    chunked_docs = docs.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        xxhash64("doc_id", text).alias("row_hash"),
        xxhash64("doc_id").alias("id_hash"),
        chunk_array.alias("chunks"),
    )
    chunks = chunked_docs.select(
        "*", posexplode("chunks").alias("chunk_no", "chunk")
    ).drop("chunks")
    schema = chunks.drop("chunk").schema.toDDL()
    state_maps = chunks.mapInArrow(
        partial(_map_chunks, tokenizer=tokenizer),
        f"{schema}, resets boolean, head string, tokens long, tail string",
    )
    # Duplicate rows have identical state maps, so shuffle each map once along with a count.
    sorted_maps = (
        state_maps.groupBy(state_maps.columns)
        .agg(count("*").alias("copies"))
        .repartition("row_hash")
        .sortWithinPartitions("row_hash", "id_hash", "chunk_no")
    )
    return sorted_maps.mapInArrow(
        partial(_scan_state_maps, tokenizer=tokenizer),
        f"{docs.select('doc_id').schema.toDDL()}, n_bytes long, n_tokens long",
    )


def _map_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, "chunk"):
        heads, bodies, tails = map(
            pa.array, zip(*map(_split_at_outer_whitespace, batch["chunk"].to_pylist()))
        )
        state_columns = {
            "resets": pc.match_substring_regex(bodies, SPACE),
            "head": heads,
            "tokens": compiled(tokenizer).count(bodies),
            "tail": tails,
        }
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "chunk"
        }
        yield pa.record_batch(passthrough_columns | state_columns)


def _split_at_outer_whitespace(chunk: str) -> tuple[str, str, str]:
    """Split a chunk into head, body and tail at its first and last whitespace.

    A chunk with no whitespace is returned entirely as the tail.
    """
    start = min((pos for pos in map(chunk.find, WHITE_SPACE) if pos >= 0), default=0)
    end = max(map(chunk.rfind, WHITE_SPACE)) + 1
    return chunk[:start], chunk[start:end], chunk[end:]


def _scan_state_maps(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, ["row_hash", "id_hash"]):
        head_tail_pairs = zip(
            batch["head"].to_pylist(), batch["tail"].to_pylist(), strict=True
        )
        edges = [edge for pair in head_tail_pairs for edge in pair]
        # The first map sets the start state. Every text ends in that state, so a single scan
        # covers all texts in the batch.
        state_maps = np.zeros(len(batch) + 1, STATE_MAP)
        state_maps["resets"], state_maps["tokens"][1:] = (
            np.append(True, batch["resets"]),
            batch["tokens"],
        )
        state_maps["head_end"][1:] = state_maps["tail_start"][1:] = lengths_to_offsets(
            list(map(len, edges))
        )[1::2]
        compose = partial(_compose, edges="".join(edges), tokenizer=compiled(tokenizer))
        totals = np.diff(prefix_scan(state_maps, compose)["tokens"][offsets])

        docs = batch.take(offsets[:-1])
        token_counts = docs.select(["doc_id", "n_bytes"]).append_column(
            "n_tokens", pa.array(totals)
        )
        copy_ends = np.cumsum(docs["copies"])
        for start in range(0, copy_ends[-1], 1 << 16):
            output_indices = np.arange(start, min(start + (1 << 16), copy_ends[-1]))
            yield token_counts.take(np.searchsorted(copy_ends, output_indices, "right"))


def _compose(
    first: np.ndarray, second: np.ndarray, edges: str, tokenizer: CompiledTokenizer
) -> np.ndarray:
    """Compose state maps, ``first`` then ``second``, counting tokens across their boundary."""
    composed = np.zeros(len(first), STATE_MAP)
    composed["resets"] = first["resets"] | second["resets"]
    composed["head_end"] = np.where(
        first["resets"], first["head_end"], second["head_end"]
    )
    composed["tail_start"] = np.where(
        second["resets"], second["tail_start"], first["tail_start"]
    )
    composed["tokens"] = first["tokens"] + second["tokens"]
    both_reset = first["resets"] & second["resets"]
    bounds = zip(
        first["tail_start"][both_reset], second["head_end"][both_reset], strict=True
    )
    boundary_words = pa.array([edges[start:end] for start, end in bounds], pa.string())
    composed["tokens"][both_reset] += tokenizer.count(boundary_words)
    return composed
