"""Recommend unplayed songs using cluster-based collaborative filtering.

1. Initialise each song with a random embedding, then alternately average song embeddings per user
   and user embeddings per song, so that similar users converge. This is power iteration
   clustering (Lin and Cohen, 2010) on the user-song graph.
2. Segment users by running k-means on their embeddings, and rank all songs within each segment.
3. Recommend the top-ranked songs in each user's segment, excluding those already played.

Every step is linear in the number of distinct user-song pairs. No step computes song-song pairs
or scores the whole catalogue per user.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from ebbwatch.models.segments import assign_segments
from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.operators.skew import lookup_join
from ebbwatch.runtime import materialize, num_tasks_for

EMBEDDING_COLUMNS = [f"taste_{dim}" for dim in range(16)]
SMOOTHING_PASSES = 2

# Pseudo-count for smoothing scores towards global popularity, which stabilises small segments.
PRIOR_LISTENERS = 5

# Ranking positions are grouped into blocks, each stored as a single integer bitmask.
BLOCK_BITS = 5
BLOCK_SIZE = 2**BLOCK_BITS


def recommend_songs(
    events: DataFrame, top_n: int = 10, num_segments: int = 16
) -> DataFrame:
    """Return the ``top_n`` unplayed songs for each listener, or all of them if fewer remain.

    ``score`` estimates the fraction of the listener's segment that plays the song.
    """
    plays = materialize(events.select("user_id", "song").dropna().distinct(), "heard")
    num_pairs = plays.count()
    if not num_pairs:
        return plays.select(
            "user_id", lit(1).alias("place"), "song", lit(0.0).alias("score")
        )

    # Partition by user so that each task holds aggregation state for only its own users.
    num_partitions = num_tasks_for(events.sparkSession, num_pairs)
    plays = materialize(plays.repartition(num_partitions, "user_id"), "heard-by-user")

    user_segments = assign_segments(
        _build_user_embeddings(plays), EMBEDDING_COLUMNS, num_segments
    )
    user_segments = materialize(
        user_segments.select("user_id", "segment"), "taste-segments"
    )
    plays = lookup_join(plays, user_segments, ["user_id"])
    rankings = materialize(_rank_songs_by_segment(plays, user_segments), "charts")

    played = lookup_join(plays, rankings.drop("score"), ["segment", "song"])
    unplayed = materialize(
        first_free_positions(played, top_n, num_partitions), "chart-gaps"
    )
    recommendations = lookup_join(unplayed, rankings, ["segment", "position"])
    return recommendations.select("user_id", "place", "song", "score")


def _build_user_embeddings(plays: DataFrame) -> DataFrame:
    def average_by(key: str, df: DataFrame) -> DataFrame:
        means = df.groupBy(key).agg(*[avg(dim).alias(dim) for dim in EMBEDDING_COLUMNS])
        return materialize(means, "tastes")

    hash_bits = {
        dim: getbit(xxhash64("song"), lit(i)) for i, dim in enumerate(EMBEDDING_COLUMNS)
    }
    user_embeddings = average_by("user_id", plays.withColumns(hash_bits))
    for _ in range(SMOOTHING_PASSES):
        song_embeddings = average_by(
            "song", lookup_join(plays, user_embeddings, ["user_id"])
        )
        user_embeddings = average_by(
            "user_id", lookup_join(plays, song_embeddings, ["song"])
        )
    return user_embeddings


def _rank_songs_by_segment(plays: DataFrame, user_segments: DataFrame) -> DataFrame:
    """Return the score and zero-based rank of every song in every segment."""
    sizes = dict(user_segments.groupBy("segment").count().collect())
    prior = PRIOR_LISTENERS * count("*") / sum(sizes.values())
    scores = [
        (count_if(col("segment") == segment) + prior)
        / (sizes[segment] + PRIOR_LISTENERS)
        for segment in range(len(sizes))
    ]
    song_scores = (
        plays.groupBy("song")
        .agg(array(*scores).alias("scores"))
        .select(
            "song",
            posexplode("scores").alias("segment", "score"),
            lit(1).alias("songs"),
        )
    )
    ranked = with_running_totals(
        song_scores, ["segment"], [desc("score"), "song"], ["songs"]
    )
    return ranked.select(
        "segment", "song", "score", col("songs_before").alias("position")
    )


def first_free_positions(
    occupied: DataFrame, n: int, num_partitions: int | None = None
) -> DataFrame:
    """Return the first ``n`` unoccupied zero-based positions per ``user_id`` and ``segment``.

    A gap starts at 0 or right after an occupied position, so only the leading blocks, blocks with
    an occupied position and the blocks just after them are scanned. Rows are repartitioned before
    grouping because the keys are nearly unique, which makes partial aggregation ineffective.
    """
    num_partitions = num_partitions or num_tasks_for(
        occupied.sparkSession, occupied.count()
    )
    keys = ["user_id", "segment"]
    block, bitmask = col("block"), col("bits")
    span = n // BLOCK_SIZE + 1
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), col("position") % BLOCK_SIZE
    )
    candidates = array_union(
        sequence(lit(0), lit(span - 1)), sequence(block, block + span)
    )
    non_full_blocks = (
        occupied.withColumn("block", shiftright("position", BLOCK_BITS))
        .repartition(num_partitions, "user_id", "block")
        .groupBy(*keys, "block")
        .agg(bit_or(bit).alias("bits"))
        .repartition(num_partitions, "user_id")
        .withColumn("nearby", explode(candidates))
        .groupBy(*keys, col("nearby").alias("open_block"))
        .agg(F.max(when(block == col("nearby"), bitmask).otherwise(0)).alias("bits"))
        .where(bit_count(bitmask) < BLOCK_SIZE)
    )
    num_free = BLOCK_SIZE - bit_count(bitmask)
    free_before = (
        F.sum(num_free).over(Window.partitionBy(*keys).orderBy("open_block")) - num_free
    )
    offsets = sequence(lit(0), lit(BLOCK_SIZE - 1))
    free_offsets = F.filter(offsets, lambda offset: getbit(bitmask, offset) == 0)
    return (
        non_full_blocks.withColumn("free_before", free_before)
        .where(col("free_before") < n)
        .select("*", posexplode(free_offsets).alias("free_no", "offset"))
        .select(
            *keys,
            (col("open_block") * BLOCK_SIZE + col("offset")).alias("position"),
            (col("free_before") + col("free_no") + 1).cast("int").alias("place"),
        )
        .where(col("place") <= n)
    )
