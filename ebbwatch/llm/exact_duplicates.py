"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders et al., 2013).

Each corpus partition (``sender``) sends its sorted, compressed fingerprints to the reducer for
their hash range (``owner``), at a few bytes per document. Reducers reply with bitmaps marking
repeated fingerprints. Only the texts of these duplicate candidates are shuffled, for byte-for-byte
comparison.

Spark cannot route a reply to a partition of an arbitrary DataFrame, so the corpus is written once,
bucketed by sender, without a shuffle. The bitmaps are shuffled to those buckets, and retried tasks
read the same rows.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from ebbwatch.llm import golomb
from ebbwatch.llm.arrays import lengths_to_offsets, run_offsets
from ebbwatch.llm.columns import SPACE, AliasedTable, sanitise_text
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import materialize, scratch_path, shuffle_partitions
from ebbwatch.sources.buckets import read_bucketed, write_bucketed_without_shuffle

# One unique document in 2^FILTER_BITS is a false positive duplicate candidate.
FILTER_BITS = 12
FINGERPRINTS_PER_REDUCER = 4_000_000

# ``monotonically_increasing_id`` stores the partition ID above this many row number bits.
ROW_BITS = 33

MESSAGE_SCHEMA = "sender long, owner long, size long, low_bits long, code binary"
REPLY_SCHEMA = "sender long, owner long, seen binary"
OUTPUT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def remove_whitespace(text: Column) -> Column:
    return regexp_replace(sanitise_text(text), f"{SPACE}+", "")


def mark_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Mark groups of rows whose texts are identical after removing all ASCII whitespace.

    Adds ``keep_id`` (the ID of the group's retained row), ``group_size``, ``kept`` and
    ``text_sha256`` (the hash of the text without whitespace). The longest original text is kept,
    with ties broken by smallest ID, nulls last. Exactly one row is kept even if rows are identical.
    Null text is treated as empty. Input columns named like the outputs are overwritten, and empty
    input returns no rows.

    ``filter_bits`` trades message size against false positive comparisons. It never affects results.
    """
    aliased = AliasedTable(docs)
    return aliased.restore(
        _with_duplicate_groups(aliased, filter_bits), *OUTPUT_COLUMNS
    )


def drop_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with only the input columns."""
    aliased = AliasedTable(docs)
    return aliased.restore(_with_duplicate_groups(aliased, filter_bits).where("kept"))


def _with_duplicate_groups(aliased: AliasedTable, filter_bits: int) -> DataFrame:
    content = remove_whitespace(aliased["text"])
    rows = _materialise_partitions(
        aliased.rows.withColumn("text_sha256", sha2(content, 256))
    )

    # Each bucket builds its join hash table from one bitmap per sender, to avoid sorting the texts.
    row_index = col("serial") % (1 << ROW_BITS)
    is_candidate = bit_get(get("bitmap", shiftright(row_index, 6)), row_index % 64) == 1
    bitmaps = materialize(_build_candidate_bitmaps(rows, filter_bits), "bitmaps")
    flagged_df = rows.join(bitmaps.hint("shuffle_hash"), "sender")

    doc_id = aliased["doc_id"]
    unique_df = flagged_df.where(~is_candidate).withColumns(
        {"keep_id": doc_id, "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    sort_key = struct(
        (-length(sanitise_text(aliased["text"]))).alias("shortness"),
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
        "serial",
    )
    verified_df = _verify_candidates(
        flagged_df.where(is_candidate).drop("bitmap"), content, sort_key
    )
    columns = [*aliased.columns, *OUTPUT_COLUMNS]
    return unique_df.select(columns).union(verified_df.select(columns))


def _materialise_partitions(rows: DataFrame) -> DataFrame:
    """Write each partition to one bucket, adding partition (``sender``) and row (``serial``) IDs."""
    spark = rows.sparkSession
    num_buckets = shuffle_partitions(rows.sparkSession)
    indexed_df = rows.coalesce(num_buckets).withColumns(
        {
            "sender": spark_partition_id().cast("long"),
            "serial": monotonically_increasing_id(),
        }
    )
    path = scratch_path(spark, "senders")
    write_bucketed_without_shuffle(indexed_df, path, ["sender"], num_buckets)
    return read_bucketed(
        spark, path, indexed_df.schema.toNullable().toDDL(), ["sender"], num_buckets
    )


def _build_candidate_bitmaps(rows: DataFrame, filter_bits: int) -> DataFrame:
    """Build a ``bitmap`` per sender marking the rows whose fingerprint occurs more than once."""
    num_rows = max(rows.count(), 1)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_reducers = max(parallelism, ceil(num_rows / FINGERPRINTS_PER_REDUCER))
    range_kwargs = {
        "owners": num_reducers,
        "span": ceil(num_rows / num_reducers) << filter_bits,
    }

    hashes_df = rows.select("sender", "serial", xxhash64("text_sha256").alias("hash"))
    messages = hashes_df.groupBy("sender").applyInArrow(
        lambda group: _build_fingerprint_messages(group, **range_kwargs), MESSAGE_SCHEMA
    )
    replies = messages.groupBy("owner").applyInArrow(
        _build_duplicate_replies, REPLY_SCHEMA
    )
    return (
        hashes_df.groupBy("sender")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(
            lambda group, group_replies: _merge_replies(
                group, group_replies, **range_kwargs
            ),
            "sender long, bitmap array<long>",
        )
    )


def _build_fingerprint_messages(rows: pa.Table, owners: int, span: int) -> pa.Table:
    """Range-partition a sender's distinct fingerprints and encode one message per reducer."""
    reducer_ids, values = np.divmod(
        np.unique(rows["hash"].to_numpy() % (owners * span)), span
    )
    low_bits = golomb.best_low_bits(owners * span, len(values))
    offsets = run_offsets(reducer_ids)
    sizes = np.diff(offsets)
    return pa.table(
        {
            "sender": np.full_like(sizes, rows["sender"][0].as_py()),
            "owner": reducer_ids[offsets[:-1]],
            "size": sizes,
            "low_bits": np.full_like(sizes, low_bits),
            "code": [
                golomb.encode(chunk, low_bits)
                for chunk in np.split(values, offsets[1:-1])
            ],
        }
    )


def _build_duplicate_replies(messages: pa.Table) -> pa.Table:
    """Build a bitmap per message marking the fingerprints that another sender also has."""
    codes, sizes, low_bits = (
        messages[name].to_pylist() for name in ("code", "size", "low_bits")
    )
    values = np.concatenate(list(map(golomb.decode, codes, sizes, low_bits)))
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    duplicate_masks = np.split(counts[inverse] > 1, lengths_to_offsets(sizes)[1:-1])
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    return messages.select(["sender", "owner"]).append_column("seen", bitmaps)


def _merge_replies(
    rows: pa.Table, replies: pa.Table, owners: int, span: int
) -> pa.Table:
    """Merge reducer replies and partition-local duplicates into one bitmap in row order."""
    fingerprints = rows["hash"].to_numpy() % (owners * span)
    unique_fingerprints, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    sizes = np.diff(run_offsets(unique_fingerprints // span))
    packed_replies = zip(
        replies.sort_by("owner")["seen"].to_pylist(), sizes, strict=True
    )
    duplicate_masks = [
        np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
        for bits, size in packed_replies
    ]
    is_candidate = np.concatenate(duplicate_masks) | (counts > 1)
    bitmap = np.zeros(ceil(len(rows) / 64) * 64, bool)
    bitmap[rows["serial"].to_numpy() % (1 << ROW_BITS)] = is_candidate[inverse]
    packed_bitmap = np.packbits(bitmap, bitorder="little").view("<i8")
    return pa.table({"sender": rows["sender"][:1], "bitmap": [packed_bitmap]})


def _verify_candidates(
    candidates_df: DataFrame, content: Column, sort_key: Column
) -> DataFrame:
    """Group candidates by exact content, pre-aggregating so each sender shuffles a text only once."""
    local_window = Window.partitionBy("sender", "text_sha256", "content")
    local_df = candidates_df.withColumn("content", content).withColumns(
        {
            "leader": F.min("serial").over(local_window),
            "copies": count("*").over(local_window),
            "best": F.min(sort_key).over(local_window),
        }
    )
    global_window = Window.partitionBy("text_sha256", "content")
    groups_df = local_df.where(col("serial") == col("leader")).select(
        "leader",
        F.sum("copies").over(global_window).alias("group_size"),
        F.min("best").over(global_window).alias("winner"),
    )
    # Rows per ``leader`` are bounded by the sender's partition size, so they need no skew detection.
    groups_df = materialize(groups_df, "verdicts")
    return lookup_join(
        local_df, groups_df, ["leader"], skewed_like=groups_df
    ).withColumns(
        {"keep_id": col("winner.doc_id"), "kept": col("serial") == col("winner.serial")}
    )
