"""Play counts and top songs per cohort and user. A song is identified by its exact title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last

from ebbwatch.operators.events import label_rows
from ebbwatch.operators.skew import top_n_per_group


def plays_per_song(events: DataFrame) -> DataFrame:
    """Return the play count and latest play timestamp per user and song."""
    return (
        events.where(col("song").isNotNull())
        .groupBy("user_id", "song")
        .agg(count("*").alias("plays"), F.max("ts_ms").alias("last_played_ms"))
    )


def cohort_top_songs(events: DataFrame, size: int = 20) -> DataFrame:
    """Return each cohort's top songs by listener count, breaking ties by plays, then title."""
    song_counts = (
        label_rows(plays_per_song(events), events)
        .groupBy("churn", "song")
        .agg(count("*").alias("listeners"), F.sum("plays").alias("plays"))
    )
    top = top_n_per_group(
        song_counts, ["churn"], [desc("listeners"), desc("plays"), "song"], size
    )
    return top.select("churn", "place", "song", "listeners", "plays")


def user_top_songs(events: DataFrame, size: int = 3) -> DataFrame:
    return top_songs(plays_per_song(events), size)


def top_songs(play_counts: DataFrame, size: int) -> DataFrame:
    """Return each user's most played songs, breaking ties by most recent play, then title."""
    order = [desc("plays"), desc_nulls_last("last_played_ms"), "song"]
    top = top_n_per_group(play_counts, ["user_id"], order, size)
    return top.select("user_id", "place", "song", "plays", "last_played_ms")
