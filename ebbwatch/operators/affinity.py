"""Song recommendations from exact co-occurrence counts with each user's favourite song.

Shared listeners are counted by pairing the favourites that a listener has played with all their
songs. Those pairs far outnumber the plays, so they are never shuffled. The catalogue is partitioned
into *blocks*, and a *tile* pairs the favourites of one block with the songs of another. Each listen
is replicated to one row and one column of tiles, and a tile emits only each favourite's top songs.

A shared account that has played the whole catalogue would still produce a full cross product. To
handle this skew, a tile ranks its heaviest accounts' songs once for all their favourites.
"""

from collections.abc import Iterator
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.operators.skew import lookup_join, top_n_per_group
from ebbwatch.runtime import materialize, num_tasks_for

MAX_HEAVY_ACCOUNTS = 4
MIN_HEAVY_SONGS = 1_000

# More blocks increase shuffle volume, so they are added only to keep a tile within memory.
MIN_BLOCKS = 8
LISTENS_PER_BLOCK = 16_000_000

COOCCURRENCE_SCHEMA = pa.schema(
    dict.fromkeys(["favourite_no", "song_no", "shared"], pa.int64())
)


def recommend_by_cooccurrence(
    listens: DataFrame,
    favourites: DataFrame,
    top_n: int = 3,
    min_heavy_songs: int = MIN_HEAVY_SONGS,
) -> DataFrame:
    """Return each user's unplayed ``songs`` that share the most listeners with their favourite.

    Ties are broken by title. Songs with no shared listeners are excluded, as are users with no
    recommendations.

    Args:
        listens: A materialised table of distinct ``user_id`` and ``song`` pairs.
        favourites: One ``favourite`` per ``user_id``.
    """
    favourites = materialize(favourites.select("user_id", "favourite"), "favourites")
    played = lookup_join(listens.select("user_id", "song"), favourites, ["user_id"])
    played = materialize(played, "known-songs")

    # Played songs are filtered out later, so rank to a depth of the user's song count plus top_n.
    users = played.groupBy("user_id", "favourite").agg(
        (count("*") + top_n).alias("depth")
    )
    depths = users.groupBy(col("favourite").alias("song")).agg(
        F.max("depth").alias("depth")
    )
    catalogue = materialize(
        _index_songs(listens).join(depths, "song", "left"), "catalogue"
    )

    rank_window = Window.partitionBy("favourite_no").orderBy(desc("shared"), "song_no")
    favourite_depths = catalogue.dropna(subset="depth").toDF(
        "favourite", "favourite_no", "depth"
    )
    ranking = (
        _count_shared_listeners(listens, catalogue, min_heavy_songs)
        .withColumn("rank", row_number().over(rank_window))
        .join(favourite_depths, "favourite_no")
        .where(col("rank") <= col("depth"))
    )
    ranking = materialize(ranking.select("favourite", "rank", "song_no"), "neighbours")
    ranking = lookup_join(ranking, catalogue.drop("depth"), ["song_no"])

    user_ranks = users.withColumn("rank", explode(sequence(lit(1), "depth")))
    candidates = user_ranks.join(ranking, ["favourite", "rank"])
    unplayed = candidates.join(played, ["user_id", "song"], "left_anti")
    return (
        top_n_per_group(unplayed, ["user_id"], ["rank"], top_n)
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("rank", "song")))["song"].alias("songs"))
    )


def _index_songs(listens: DataFrame) -> DataFrame:
    """Assign each distinct ``song`` a zero-based ``song_no``, ordered by title."""
    titles = listens.select("song").distinct().withColumn("songs", lit(1))
    indexed = with_running_totals(titles, [], ["song"], ["songs"])
    return indexed.select("song", col("songs_before").cast("int").alias("song_no"))


def _count_shared_listeners(
    listens: DataFrame, catalogue: DataFrame, min_heavy_songs: int
) -> DataFrame:
    """Count the listeners each favourite shares with songs that could rank in its top ``depth``."""
    spark = listens.sparkSession
    num_listens = listens.count()
    num_blocks = max(MIN_BLOCKS, ceil(num_listens / LISTENS_PER_BLOCK))
    block = col("song_no") % num_blocks
    is_favourite = col("depth").isNotNull()

    user_songs = (
        lookup_join(listens, catalogue, ["song"])
        .select("user_id", "song_no", is_favourite.alias("is_favourite"))
        .repartition(num_tasks_for(spark, num_listens), "user_id")
        .groupBy("user_id", block.alias("stripe"))
        .agg(
            collect_list(when(col("is_favourite"), col("song_no"))).alias("favourites"),
            collect_list("song_no").alias("songs"),
        )
        .groupBy("user_id")
        .agg(collect_list(struct("stripe", "favourites", "songs")).alias("parts"))
        .select(explode("parts").alias("row"), "parts")
        .where(size("row.favourites") > 0)
        .select("row", explode("parts").alias("column"))
        .select(
            (col("row.stripe") * num_blocks + col("column.stripe")).alias("tile"),
            "row.favourites",
            "column.songs",
        )
    )
    tile_id = explode(sequence(block * num_blocks, (block + 1) * num_blocks - 1))
    depths = catalogue.where(is_favourite).select(
        tile_id.alias("tile"), "song_no", "depth"
    )

    def count_tile(user_songs: pa.Table, depths: pa.Table) -> pa.Table:
        batches = _top_cooccurring_songs(
            user_songs, depths, min_heavy_songs / num_blocks
        )
        return pa.Table.from_batches(batches, COOCCURRENCE_SCHEMA).combine_chunks()

    num_partitions = min(num_blocks**2, num_tasks_for(spark, num_listens))
    left, right = (
        df.repartitionById(num_partitions, "tile").groupBy("tile")
        for df in (user_songs, depths)
    )
    return left.cogroup(right).applyInArrow(
        count_tile, from_arrow_schema(COOCCURRENCE_SCHEMA)
    )


def _top_cooccurring_songs(
    user_songs: pa.Table, depths: pa.Table, min_heavy_songs: float
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``depth`` songs for each favourite in a tile, which has one row per listener.

    Favourites are processed one at a time, so memory use stays within a few times the tile's size.
    """
    if not user_songs.num_rows:
        return
    songs, favourites = (
        user_songs[name].combine_chunks() for name in ("songs", "favourites")
    )
    depth_by_id = dict(
        zip(depths["song_no"].to_pylist(), depths["depth"].to_pylist(), strict=True)
    )

    song_counts = songs.value_lengths().to_numpy()
    is_heavy = song_counts >= min_heavy_songs
    is_heavy[np.argsort(song_counts)[:-MAX_HEAVY_ACCOUNTS]] = False

    def count_listeners(listeners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(songs.take(listeners).flatten().to_numpy(), return_counts=True)

    catalogue_size = songs.flatten().to_numpy().max() + 1

    @cache
    def count_heavy_listeners(*listeners: int) -> tuple[np.ndarray, np.ndarray]:
        song_ids, counts = count_listeners(np.array(listeners, np.int64))
        counts_by_song = np.zeros(catalogue_size, np.int8)
        counts_by_song[song_ids] = counts
        return song_ids[np.argsort(-counts, kind="stable")], counts_by_song

    fav_ids = favourites.flatten().to_numpy()
    order = np.argsort(fav_ids, kind="stable")
    fav_ids = fav_ids[order]
    user_rows = favourites.value_parent_indices().to_numpy()[order]
    starts = np.flatnonzero(np.diff(fav_ids, prepend=-1))
    for fav_id, listeners in zip(
        fav_ids[starts], np.split(user_rows, starts[1:]), strict=True
    ):
        depth = depth_by_id[fav_id]
        song_ids, regular_counts = count_listeners(listeners[~is_heavy[listeners]])
        heavy_ranking, heavy_counts = count_heavy_listeners(
            *listeners[is_heavy[listeners]]
        )
        # A song shared only by heavy accounts can qualify only if it is in their top `depth`.
        heavy_only = np.setdiff1d(heavy_ranking[:depth], song_ids, assume_unique=True)
        candidates = np.concatenate([song_ids, heavy_only])
        counts = np.concatenate(
            [regular_counts + heavy_counts[song_ids], heavy_counts[heavy_only]]
        )
        top_indices = np.lexsort((candidates, -counts))[:depth]
        columns = [
            np.full(len(top_indices), fav_id),
            candidates[top_indices],
            counts[top_indices],
        ]
        yield pa.record_batch(
            [column.astype(np.int64) for column in columns], schema=COOCCURRENCE_SCHEMA
        )
