"""Build the target user list for a retention campaign from the event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col

from ebbwatch.models.linear import linear_scores, load_weights
from ebbwatch.operators.affinity import recommend_by_cooccurrence
from ebbwatch.operators.features import build_features
from ebbwatch.operators.listening import plays_per_song, top_songs
from ebbwatch.runtime import store_table, temporary_table
from ebbwatch.schemas import STANDARD_PAGES


def write_campaign(events: DataFrame, weights: DataFrame, path: str) -> DataFrame:
    """Write the retained users whose mean churn probability across models exceeds 0.5.

    Each row includes the user's ``favourite`` song, if they played any, and up to three
    ``promoted`` songs they have not played, ranked by co-occurrence with that favourite.
    """
    retained_users = build_features(events, STANDARD_PAGES).where(col("churn") == 0)
    at_risk_users = (
        linear_scores(retained_users, load_weights(weights))
        .groupBy("user_id")
        .agg(avg("probability").alias("probability"))
        .where(col("probability") > 0.5)
    )
    with (
        temporary_table(at_risk_users, "leaving") as users,
        temporary_table(plays_per_song(events), "plays") as plays,
    ):
        favourites = top_songs(
            plays.join(users, "user_id", "left_semi"), size=1
        ).select("user_id", col("song").alias("favourite"))
        recommendations = favourites.join(
            recommend_by_cooccurrence(plays, favourites), "user_id", "left"
        )
        promoted = coalesce("songs", array()).alias("promoted")
        campaign = users.join(recommendations, "user_id", "left")
        return store_table(
            campaign.select("user_id", "probability", "favourite", promoted), path
        )
