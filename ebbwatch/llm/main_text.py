"""Extract the main text of web pages, using a suffix array to detect each host's boilerplate.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
that occur on several pages. The tokens they cover are removed, and the unique runs are kept.

Large hosts are split into shards, which does not affect the output. Each shard counts its pages per
substring, the counts are partitioned by substring hash and summed, and the totals for repeated
substrings are sent back to the shards that contain them. Pages are shuffled once, and every step
reuses that shuffle.

If all of a host's pages have article markup, only sitewide substrings can be removed. Each of these
must reach its share of the page threshold in at least one shard, which emits it as a candidate, so
only the candidates are counted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ebbwatch.functions.names import ascii_lower
from ebbwatch.llm.arrays import (
    rebatch_by_text_size,
    hash_windows,
    hash_words,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    split_words,
)
from ebbwatch.llm.columns import sanitise_text, num_splits
from ebbwatch.llm.markup import ARTICLE, BLOCK_SEPARATOR, FURNITURE, token_stream
from ebbwatch.llm.url_filter import URL_PARTS
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import materialize

SHARD_KEYS = ("host", "shard")
COUNTS_SCHEMA = (
    "host string, shard long, bucket long, substring array<long>, pages array<long>"
)


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying repeated substrings as boilerplate.

    Attributes:
        min_tokens: Minimum substring length, counting words and block markers.
        min_pages: Minimum number of a host's pages that must contain it, regardless of host size.
        sitewide_share, sitewide_pages: Stricter thresholds used inside a marked article, or when a
            page would keep less than ``min_unique_share`` of its words. Repeated text in those
            cases is usually quoted or copied content.
        shard_bytes: Target bytes of HTML per shard, and therefore per suffix array.
    """

    min_tokens: int = 8
    min_pages: int = 2
    sitewide_share: float = 0.5
    sitewide_pages: int = 5
    min_unique_share: float = 0.2
    shard_bytes: int = 4 << 20

    def min_sitewide_pages(self, host_pages: int) -> int:
        return max(
            ceil(self.sitewide_share * host_pages), self.sitewide_pages, self.min_pages
        )


def extract_main_text(
    pages_df: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    Character references are decoded and whitespace is collapsed to single spaces. Blocks marked up
    as menus, adverts or comments are removed even if they appear on no other page. Null or empty
    HTML produces empty text, and pages without a host are grouped as one host. Duplicate rows count
    as separate pages, but a fully duplicated page keeps its text. Only ``page_id``, ``url`` and
    ``html`` are read.
    """
    html = sanitise_text("html")
    host = ascii_lower(regexp_extract(sanitise_text("url"), URL_PARTS, 1))
    with_host_df = pages_df.select(
        "page_id", "url", host.alias("host"), html.alias("html")
    )
    host_stats_df = with_host_df.groupBy("host").agg(
        count("*").alias("host_pages"),
        num_splits(F.sum(octet_length("html") + 64), rules.shard_bytes).alias("shards"),
    )
    shard_hash = xxhash64("page_id", "url", "html", spark_partition_id())
    joined_df = lookup_join(
        with_host_df.withColumn("shard", shard_hash),
        materialize(host_stats_df, "hosts"),
        ["host"],
    )
    sharded_df = joined_df.withColumn("shard", pmod("shard", "shards"))
    streams_df = sharded_df.withColumnRenamed("html", "stream")
    shards = (
        sharded_df.mapInArrow(_tokenize_pages, streams_df.schema)
        .repartition(*SHARD_KEYS)
        .groupBy(*SHARD_KEYS)
    )

    candidates_df = shards.applyInArrow(
        lambda shard: _find_candidate_substrings(shard, rules),
        "host string, shards int, substring long",
    )
    counts_df = shards.cogroup(
        _replicate_to_shards(candidates_df.distinct()).groupBy(*SHARD_KEYS)
    ).applyInArrow(
        lambda shard, candidates: _count_substring_pages(shard, candidates, rules),
        COUNTS_SCHEMA,
    )
    totals_df = counts_df.groupBy("host", "bucket").applyInArrow(
        lambda bucket: _total(bucket, rules), COUNTS_SCHEMA
    )
    texts_df = shards.cogroup(totals_df.groupBy(*SHARD_KEYS)).applyInArrow(
        lambda shard, totals: _remove_boilerplate(shard, totals, rules),
        f"{pages_df.select('page_id', 'url').schema.toNullable().toDDL()}, text string",
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def _tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, "html"):
        streams = pa.array(map(token_stream, batch["html"].to_pylist()), pa.string())
        yield batch.set_column(batch.schema.get_field_index("html"), "stream", streams)


def _replicate_to_shards(candidates_df: DataFrame) -> DataFrame:
    """Collect each host's candidate substrings into one row and replicate it to every shard."""
    per_host_df = candidates_df.groupBy("host", "shards").agg(
        collect_list("substring").alias("substring"),
        bool_or(col("substring").isNull()).alias("count_all"),
    )
    shard = explode(sequence(lit(0).cast("long"), col("shards") - 1))
    return per_host_df.withColumn("shard", shard)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens, using prefix doubling.

    Returns the sorted start positions and the offsets of the intervals that share such a prefix. A
    longer repeat is a chain of overlapping repeats of this length, so sorting on more tokens would
    not increase coverage.
    """
    order = np.argsort(tokens)
    intervals = run_offsets(tokens[order])
    prefix_len = 1
    while prefix_len < depth:
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = parent_indices(intervals) + 1
        step = min(prefix_len, depth - prefix_len)
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = np.argsort(keys)
        intervals = run_offsets(keys[order])
        prefix_len = prefix_len + step
    return order, intervals


class _TokenStream:
    """The concatenated tokens of a shard's pages."""

    def __init__(self, shard: pa.Table, width: int):
        self.tokens, self.offsets = split_words(shard["stream"].combine_chunks())
        self.page, self.hashes = parent_indices(self.offsets), hash_words(self.tokens)
        self.width = width
        # Per position: the hash of the next ``width`` tokens, and whether they lie within one page.
        self.substrings = hash_windows(self.hashes, width).view(np.int64)
        self.fits_page = (
            np.arange(len(self.page)) + width <= self.offsets[self.page + 1]
        )

    def on_pages(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of substrings on at least ``min_pages`` pages."""
        order, intervals = suffix_array(self.hashes, self.width)
        interval_ids = parent_indices(intervals)
        candidates = np.flatnonzero(
            (np.diff(intervals) >= min_pages)[interval_ids] & self.fits_page[order]
        )
        unique_ids, page_counts = _count_distinct_pages(
            interval_ids[candidates], self.page[order[candidates]]
        )
        return (
            self.substrings[order[intervals[unique_ids[page_counts >= min_pages]]]],
            page_counts[page_counts >= min_pages],
        )

    def find(self, substrings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of every match and its index in ``substrings``."""
        substring_idx = pd.Index(substrings).get_indexer(self.substrings)
        starts = np.flatnonzero(
            (substring_idx >= 0) & self.fits_page[: len(substring_idx)]
        )
        return starts, substring_idx[starts]

    def covered_from(self, starts: np.ndarray) -> np.ndarray:
        covered = np.zeros(len(self.page), bool)
        for offset in range(self.width):
            covered[starts + offset] = True
        return covered

    def per_page(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(mask)[self.offsets])


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _as_lists(
    host: pa.ChunkedArray, shard: np.ndarray, bucket: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group by shard and bucket, collecting each column's values into a list."""
    order = np.lexsort((shard, bucket))
    offsets = run_offsets(shard[order], bucket[order])
    first_idx = order[offsets[:-1]]
    keys = {
        "host": host.take(np.zeros_like(first_idx)),
        "shard": shard[first_idx],
        "bucket": bucket[first_idx],
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table(keys | list_columns)


def _lacks_article_markup(shard: pa.Table) -> np.ndarray:
    """Return a mask of the pages that have non-boilerplate text but no article markup."""
    has_text = pc.match_substring_regex(
        shard["stream"], f"{BLOCK_SEPARATOR}[^{FURNITURE}]"
    )
    has_article = pc.match_substring(shard["stream"], f"{BLOCK_SEPARATOR}{ARTICLE}")
    return pc.and_not(has_text, has_article).to_numpy()


def _find_candidate_substrings(shard: pa.Table, rules: BoilerplateRules) -> pa.Table:
    """Find the substrings that every shard of the host must count. A null means count them all."""
    host, num_shards, host_pages = (
        shard[name][0] for name in ("host", "shards", "host_pages")
    )
    min_shard_pages = ceil(
        rules.min_sitewide_pages(host_pages.as_py()) / num_shards.as_py()
    )
    if min_shard_pages == 1 or _lacks_article_markup(shard).any():
        candidates = pa.nulls(1, pa.int64())
    else:
        candidates, _ = _TokenStream(shard, rules.min_tokens).on_pages(min_shard_pages)
    keys = {
        "host": pa.repeat(host, len(candidates)),
        "shards": pa.repeat(num_shards, len(candidates)),
    }
    return pa.table(keys | {"substring": candidates})


def _count_distinct_pages(
    keys: np.ndarray, page_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(pd.unique(keys << 32 | page_idx) >> 32, return_counts=True)


def _count_substring_pages(
    shard: pa.Table, candidates: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Count this shard's pages per substring, bucketed by hash modulo the host's shard count."""
    stream = _TokenStream(shard, rules.min_tokens)
    num_shards = pc.max(shard["shards"]).as_py() or 1
    if pc.any(candidates["count_all"]).as_py():
        substrings, page_counts = stream.on_pages(
            rules.min_pages if num_shards == 1 else 1
        )
    else:
        candidate_hashes = _flatten_column(candidates, "substring")
        starts, substring_idx = stream.find(candidate_hashes)
        matched_idx, page_counts = _count_distinct_pages(
            substring_idx, stream.page[starts]
        )
        substrings = candidate_hashes[matched_idx]
    shard_ids = shard["shard"].to_numpy()[:1].repeat(len(page_counts))
    buckets = substrings % num_shards
    return _as_lists(
        shard["host"], shard_ids, buckets, substring=substrings, pages=page_counts
    )


def _total(counts: pa.Table, rules: BoilerplateRules) -> pa.Table:
    """Sum a bucket's page counts and emit each repeated substring's total to its source shards."""
    substrings = _flatten_column(counts, "substring")
    substring_idx, _ = pd.factorize(substrings)
    page_counts = np.bincount(substring_idx, _flatten_column(counts, "pages")).astype(
        np.int64
    )[substring_idx]
    is_repeated = page_counts >= rules.min_pages
    rows = parent_indices(
        lengths_to_offsets(pc.list_value_length(counts["substring"]).to_numpy())
    )[is_repeated]
    keys = (counts[name].to_numpy()[rows] for name in ("shard", "bucket"))
    return _as_lists(
        counts["host"],
        *keys,
        substring=substrings[is_repeated],
        pages=page_counts[is_repeated],
    )


def _remove_boilerplate(
    shard: pa.Table, totals: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    stream = _TokenStream(shard, rules.min_tokens)
    is_marker = pc.starts_with(stream.tokens, BLOCK_SEPARATOR).to_numpy(
        zero_copy_only=False
    )
    block_ids = np.cumsum(is_marker) - 1
    zones = (
        pc.utf8_slice_codeunits(stream.tokens.filter(is_marker), 1, 2)
        .cast("int8")
        .to_numpy()
    )
    is_content = ~is_marker & (zones[block_ids] != FURNITURE)

    def build_keep_mask(starts: np.ndarray) -> np.ndarray:
        """Keep mostly unique blocks in full, and only long unique runs from the other blocks."""
        is_unique = is_content & ~stream.covered_from(starts)
        is_mostly_unique = 2 * np.bincount(block_ids, is_unique) > np.bincount(
            block_ids, is_content
        )
        run_lengths = np.diff(run_offsets(is_unique))
        return is_content & is_mostly_unique[block_ids] | is_unique & np.repeat(
            run_lengths >= rules.min_tokens, run_lengths
        )

    substrings, first_idx = np.unique(
        _flatten_column(totals, "substring"), return_index=True
    )
    starts, substring_idx = stream.find(substrings)
    page_counts = _flatten_column(totals, "pages")[first_idx[substring_idx]]
    is_sitewide = page_counts >= rules.min_sitewide_pages(
        pc.max(shard["host_pages"]).as_py() or 0
    )
    strict_mask = build_keep_mask(starts)
    lenient_mask = build_keep_mask(starts[is_sitewide])

    min_words = np.maximum(rules.min_unique_share * stream.per_page(lenient_mask), 1)
    is_unmarked = _lacks_article_markup(shard)
    conditions = [
        is_unmarked & (stream.per_page(strict_mask) >= min_words),
        stream.per_page(lenient_mask) > 0,
    ]
    keep_mask = np.select(
        [condition[stream.page] for condition in conditions],
        [strict_mask, lenient_mask],
        is_content,
    )
    page_tokens = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[stream.offsets], stream.tokens.filter(keep_mask)
    )
    texts = pc.binary_join(page_tokens, " ")
    return pa.table({"page_id": shard["page_id"], "url": shard["url"], "text": texts})
