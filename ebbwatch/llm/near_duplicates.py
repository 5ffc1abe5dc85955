"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Documents that match on a band share an LSH *bucket*. Buckets are never capped or expanded into
pairs. The first pass compares each member with one anchor, which connects a group of duplicates in
linear time. The second pass handles buckets that still span several components: members outside the
largest are compared with all others, in tiles of bounded size. Every edge is verified on the full
shingle sets. For verification, a *probe* text (``visiting``) is routed to a *host*, a group of
*target* texts from one large component or many small ones, so it is shuffled once per tile rather
than once per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import count, pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from ebbwatch.llm.arrays import rebatch_by_text_size, parent_indices, rebatch_by_group
from ebbwatch.llm.columns import AliasedTable, sanitise_text, num_splits
from ebbwatch.llm.components import connected_components, relabel, union_find
from ebbwatch.llm.superminhash import band_keys, shingle_sets, signatures
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import materialize, materialize_result

# When sizing verification tiles, this many shingles count as one additional document.
SHINGLES_PER_DOCUMENT = 1024

SIGNATURE_COLUMNS = "n_shingles long, digest binary, buckets array<long>, sketch binary"
ROLE_SCHEMA = "node long, component long, host long, visiting boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        min_percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        bands, band_rows: A pair with similarity s shares no bucket with probability at most
            ``(1 - s ** band_rows) ** bands``, which is three in a million for the defaults.
        tile_size: Documents per side of a tile. Bounds task size without affecting results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    tile_size: int = 128

    def is_plausible(
        self, sketches: np.ndarray, other_sketches: np.ndarray
    ) -> np.ndarray:
        """Return a mask of signature pairs with enough equal low bytes to be possible matches."""
        num_hashes = self.bands * self.band_rows
        threshold = self.min_percent / 100
        min_matches = (
            num_hashes * threshold
            - 6 * sqrt(num_hashes * threshold * (1 - threshold))
            - 1
        )
        return (sketches == other_sketches).sum(axis=1) >= min_matches


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id in the connected component, and ``kept`` marks the rows with
    that id. Null texts and texts without words never match. Rows with duplicate ids are each
    compared by their own text, and null ids sort last. No other column is read.
    """
    rows = _get_row_components(_with_row_key(AliasedTable(docs)), similarity)
    doc_id, leader = col("doc_id"), col("leader")
    component_id = when(leader.isNull(), doc_id).otherwise(leader["doc_id"])
    is_kept = doc_id.eqNullSafe(component_id).alias("kept")
    return rows.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, preserving the input columns.

    The row with the smallest id is kept, once even if it is repeated. Texts without words are
    never dropped.
    """
    aliased = AliasedTable(docs)
    rows = _with_row_key(aliased)
    duplicates = _get_row_components(rows, similarity).where(
        col("serial") != col("leader.serial")
    )
    has_leader_key = (col("row_key") == col("leader.row_key")).alias("stays_once")
    duplicates = materialize(
        duplicates.select("row_key", has_leader_key).distinct(), "surplus"
    )

    deduplicated = aliased.restore(
        lookup_join(rows, duplicates, ["row_key"], "left_anti")
    )
    if duplicates.where("stays_once").isEmpty():
        return deduplicated
    leader_copies = lookup_join(
        rows, duplicates.where("stays_once"), ["row_key"], "left_semi"
    )
    return deduplicated.union(
        aliased.restore(leader_copies.dropDuplicates(["row_key"]))
    )


def _with_row_key(carried: AliasedTable) -> DataFrame:
    """Add a deterministic ``row_key`` to match rows across scans, even if ids are not unique."""
    doc_id = carried["doc_id"]
    text = sanitise_text(carried["text"])
    row_key = concat_ws(":", doc_id.cast("string"), F.hex(xxhash64(text)))
    return carried.rows.withColumns(
        {"doc_id": doc_id, "text": text, "row_key": row_key}
    )


def _get_row_components(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``serial`` and its component's ``leader``, which is null for singletons."""
    return materialize_result(
        rows.sparkSession, partial(_compute_row_components, rows, similarity), "groups"
    )


def _compute_row_components(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keys_df = rows.select("doc_id", "row_key")
    signatures_df = rows.select(*keys_df.columns, "text").mapInArrow(
        partial(_compute_signatures, similarity=similarity),
        f"{keys_df.schema.toDDL()}, {SIGNATURE_COLUMNS}",
    )
    signatures_df = materialize(
        signatures_df.withColumn("serial", monotonically_increasing_id()), "signatures"
    )

    # Collapse rows with identical shingle sets into a single graph node.
    has_words = col("n_shingles") > 0
    duplicate_digests = _aggregate_duplicate_keys(
        signatures_df.where(has_words), "digest", F.min("serial").alias("node")
    )
    nodes = lookup_join(signatures_df, duplicate_digests, ["digest"], "left")
    nodes = nodes.withColumn("node", coalesce("node", "serial"))
    unique_nodes = nodes.where(has_words & (col("node") == col("serial")))

    grouped = relabel(
        nodes,
        "node",
        _find_components(unique_nodes, rows.select("row_key", "text"), similarity),
    )
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "row_key", "serial"
    )
    leaders = _aggregate_duplicate_keys(
        grouped, "node", F.min(sort_key).alias("leader")
    )
    with_leaders = lookup_join(grouped, leaders, ["node"], "left")
    return with_leaders.select("doc_id", "row_key", "serial", "n_shingles", "leader")


def _aggregate_duplicate_keys(rows: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Aggregate by key and materialize the result for keys that occur more than once."""
    groups = rows.groupBy(key).agg(agg_expr, F.count("*").alias("rows"))
    return materialize(groups.where(col("rows") > 1).drop("rows"), f"shared-{key}")


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, "text"):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        num_hashes = similarity.bands * similarity.band_rows
        minhashes = signatures(shingles, offsets, num_hashes, similarity.seed)
        doc_shingles = np.split(shingles, offsets[1:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    blake2b(hashes, digest_size=16).digest() for hashes in doc_shingles
                ],
                "buckets": list(band_keys(minhashes, similarity.bands)),
                "sketch": [row.tobytes() for row in minhashes.astype(np.uint8)],
            }
        )


def _assign_anchors(nodes: DataFrame) -> DataFrame:
    """Return each ``bucket``'s non-anchor nodes with its ``anchor`` and that anchor's ``centrality``.

    The anchor is the member with the largest total size of shared buckets. In a group of edited
    copies it is the closest to the original, so it matches more of them than they match each other.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = _aggregate_duplicate_keys(
        node_buckets, "bucket", F.count("*").alias("size")
    )
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("company")
    members = lookup_join(node_buckets, bucket_sizes, ["bucket"]).select(
        "bucket", "node", centrality
    )
    members = materialize(members, "members")
    anchors = members.groupBy("bucket").agg(
        max_by("node", struct("company", "node")).alias("anchor"),
        F.max("company").alias("centrality"),
    )
    with_anchors = lookup_join(
        members.drop("company"), materialize(anchors, "anchors"), ["bucket"]
    )
    return materialize(with_anchors.where(col("node") != col("anchor")), "followers")


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of nodes that have at least one verified edge."""
    anchor_pairs = _assign_anchors(nodes)
    members = anchor_pairs.union(anchor_pairs.withColumn("node", col("anchor")))

    # Scan the corpus again to fetch the texts of nodes that share a bucket.
    top_anchor = F.max(struct("centrality", "anchor")).alias("centre")
    top_anchors = materialize(members.groupBy("node").agg(top_anchor), "candidates")
    candidates = lookup_join(nodes, top_anchors, ["node"])
    candidates = candidates.select("node", "row_key", "n_shingles", "sketch", "centre")
    candidates = materialize(candidates, "sketches")
    texts = lookup_join(texts, candidates.drop("sketch", "centre"), ["row_key"]).drop(
        "row_key"
    )
    texts = materialize(texts.distinct(), "texts")
    sketches = candidates.select("node", "sketch")

    roles = _route_anchor_candidates(anchor_pairs, sketches, similarity)
    components = connected_components(_confirmed(roles, texts, similarity))

    node_hosts = _assign_hosts(_with_components(candidates, components), similarity)
    bucket_members = _with_components(anchor_pairs.select("bucket", "node"), components)
    roles = _route_cross_component_candidates(bucket_members, node_hosts, similarity)
    return connected_components(_confirmed(roles, texts, similarity).union(components))


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return relabel(rows.withColumn("component", col("node")), "component", components)


def _assign_hosts(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` with its ``component``, ``sketch`` and ``host`` routing key.

    A component with at least ``tile_size`` nodes is its own host. Smaller components with the same
    most central anchor share a host, which has a negative id.
    """
    shared_host = bitwise_not(F.max("centre")["anchor"])
    host = when(F.count("*") < similarity.tile_size, shared_host).otherwise(
        col("component")
    )
    hosts = materialize(nodes.groupBy("component").agg(host.alias("host")), "hosts")
    node_hosts = lookup_join(nodes, hosts, ["component"])
    return materialize(
        node_hosts.select("node", "component", "host", "sketch"), "homes"
    )


def _as_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(sketches), -1
    )


def _route_anchor_candidates(
    anchor_pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return probe and target roles for the node-anchor pairs that pass the sketch filter."""

    @arrow_udf("boolean")
    def is_plausible(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(similarity.is_plausible(_as_matrix(left), _as_matrix(right)))

    pairs = anchor_pairs.select("node", "anchor").distinct().join(sketches, "node")
    pairs = lookup_join(
        pairs, sketches.toDF("anchor", "other"), ["anchor"], skewed_like=anchor_pairs
    )
    pairs = pairs.where(is_plausible("sketch", "other")).select("node", "anchor")
    candidates = materialize(pairs, "visits")
    node, anchor = col("node"), col("anchor")
    return candidates.union(
        candidates.select(anchor.alias("node"), anchor).distinct()
    ).select(
        node,
        node.alias("component"),
        anchor.alias("host"),
        (node != anchor).alias("visiting"),
    )


def _route_cross_component_candidates(
    members: DataFrame, node_hosts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return roles that route each node to the hosts of same-bucket candidates in other components.

    The largest component in a bucket is its core. Non-core members are hashed into the first slices
    and core members into the last. Every pair of slices forms a tile, unless both are core slices.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    non_core_count = F.sum("count") - F.max("count")
    mixed_buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", struct("count", "component")).alias("core"),
        ceil(non_core_count / similarity.tile_size).alias("outer"),
        ceil(F.max("count") / similarity.tile_size).alias("inner"),
    )
    mixed_buckets = materialize(mixed_buckets.where(col("outer") > 0), "mixed-buckets")

    in_core = col("component") == col("core")
    node_hash = xxhash64("node")
    slice_id = when(in_core, col("outer") + pmod(node_hash, "inner")).otherwise(
        pmod(node_hash, "outer")
    )
    num_paired_slices = col("outer") + when(in_core, 0).otherwise(col("inner"))
    tile_id = shiftleft(least("slice", "partner"), 32) + greatest("slice", "partner")
    tiles = (
        lookup_join(members, mixed_buckets, ["bucket"])
        .join(node_hosts.drop("component"), "node")
        .withColumns({"in_core": in_core, "slice": slice_id})
        .withColumn("partner", explode(sequence(lit(0), num_paired_slices - 1)))
        .withColumn("tile", tile_id)
        .select(
            "bucket", "tile", "slice", "in_core", "node", "component", "host", "sketch"
        )
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "in_core", "host")
    )
    roles = tiles.mapInArrow(
        partial(_filter_candidate_pairs, similarity=similarity), ROLE_SCHEMA
    )
    roles = materialize(roles.distinct(), "visits")
    dedicated_hosts = roles.where(col("host") >= 0).select("host").distinct()
    targets = lookup_join(
        node_hosts.drop("sketch"), dedicated_hosts, ["host"], "left_semi"
    )
    return roles.unionByName(targets.withColumn("visiting", lit(False)))


def _filter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compare each row's sketch with later rows in its tile, vectorized across tiles per distance.

    The first row of a candidate pair probes the host of the second. For shared hosts, only nodes
    that are themselves the second row of a candidate pair become targets.
    """
    for batch, offsets in rebatch_by_group(batches, ["bucket", "tile"]):
        nodes, components, hosts, tiles, slices = (
            batch[name].to_numpy()
            for name in ("node", "component", "host", "tile", "slice")
        )
        sketches = _as_matrix(batch["sketch"])
        tile_ends = offsets[parent_indices(offsets) + 1]
        is_diagonal = tiles >> 32 == tiles & 0xFFFFFFFF
        _, first_rows, inverse = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        first_rows = first_rows[inverse]
        probes = set()
        is_target = np.zeros(len(batch), bool)
        left_rows = np.arange(len(batch))
        for distance in count(1):
            left_rows = left_rows[left_rows + distance < tile_ends[left_rows]]
            if not len(left_rows):
                break
            should_compare = is_diagonal[left_rows] | (
                slices[left_rows] != slices[left_rows + distance]
            )
            pairs = left_rows[
                should_compare
                & (components[left_rows] != components[left_rows + distance])
            ]
            pairs = pairs[
                similarity.is_plausible(sketches[pairs], sketches[pairs + distance])
            ]
            probe_rows = first_rows[pairs].tolist()
            target_hosts = hosts[pairs + distance].tolist()
            probes.update(zip(probe_rows, target_hosts, strict=True))
            is_target[first_rows[pairs + distance]] = True
        if probes:
            probe_rows, target_hosts = np.array(list(probes)).T
            target_rows = np.flatnonzero(is_target & (hosts < 0))
            output_rows = np.concatenate([probe_rows, target_rows])
            yield pa.record_batch(
                {
                    "node": nodes[output_rows],
                    "component": components[output_rows],
                    "host": np.concatenate([target_hosts, hosts[target_rows]]),
                    "visiting": np.arange(len(output_rows)) < len(probe_rows),
                }
            )


def _confirmed(
    roles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges connecting each probe's component to those of its matching targets.

    Each host's probes and targets are split into slices, with one tile per probe-target slice pair.
    """
    roles = materialize(roles, "roles")
    routed_texts = lookup_join(texts, roles, ["node"])

    is_probe = col("visiting")
    weight = 1 + col("n_shingles") / SHINGLES_PER_DOCUMENT
    grids = routed_texts.groupBy("host").agg(
        *[
            least(
                num_splits(F.sum(when(side, weight)), similarity.tile_size),
                count_if(side),
            ).alias(name)
            for name, side in (("across", is_probe), ("down", ~is_probe))
        ]
    )
    grid_cols = col("across")
    grid_rows = col("down")
    node_hash = xxhash64("node")
    row_start = pmod(node_hash, grid_rows) * grid_cols
    probe_tiles = sequence(
        pmod(node_hash, grid_cols), grid_cols * grid_rows - 1, grid_cols
    )
    target_tiles = sequence(row_start, row_start + grid_cols - 1)
    tiles = (
        lookup_join(
            routed_texts, materialize(grids, "grids"), ["host"], skewed_like=roles
        )
        .withColumn(
            "tile", explode(when(is_probe, probe_tiles).otherwise(target_tiles))
        )
        .select("host", "tile", "visiting", "component", "text")
        .repartition("host", "tile")
        .sortWithinPartitions("host", "tile", "visiting")
    )
    return tiles.mapInArrow(
        partial(_verify_candidate_pairs, similarity=similarity), "left long, right long"
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Check exact Jaccard similarity within tiles and emit only a spanning forest of the edges."""
    for batch, tile_offsets in rebatch_by_group(
        rebatch_by_text_size(batches, "text"), ["host", "tile"]
    ):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        is_probe = batch["visiting"].to_numpy(zero_copy_only=False)
        components, labels = np.unique(
            batch["component"].to_numpy(), return_inverse=True
        )
        edges = []
        for start, end in pairwise(tile_offsets.tolist()):
            probe_start = end - is_probe[start:end].sum()
            if probe_start == start:
                continue
            target_shingles = shingles[offsets[start] : offsets[probe_start]]
            vocab, inverse = np.unique(target_shingles, return_inverse=True)
            target_offsets = offsets[start:probe_start] - offsets[start]
            for row in range(probe_start, end):
                probe_shingles = shingles[offsets[row] : offsets[row + 1]]
                is_shared = (
                    probe_shingles.take(
                        np.searchsorted(probe_shingles, vocab), mode="clip"
                    )
                    == vocab
                )
                intersection = np.add.reduceat(is_shared[inverse], target_offsets)
                union = sizes[start:probe_start] + sizes[row] - intersection
                matches = labels[start:probe_start][
                    100 * intersection >= similarity.min_percent * union
                ]
                edges += [(labels[row], other) for other in set(matches.tolist())]
        roots = components[
            union_find(*np.array(edges, np.int64).reshape(-1, 2).T, len(components))
        ]
        yield pa.record_batch({"left": components, "right": roots}).filter(
            components != roots
        )
