"""Deterministic user sampling, splits and cross-validation folds.

Every random value is a hash of the user ID and a seed. Unlike ``randomSplit`` and ``sample``, this
does not depend on partitioning, row order or task retries, and all of a user's rows get the same
assignment.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, when

from ebbwatch.functions.numbers import ceil_div, seeded_uniform
from ebbwatch.operators.events import churn_flag
from ebbwatch.operators.ordering import with_running_totals

SEED = 6

TRAIN_TEST = {"train": 0.7, "test": 0.3}
TRAIN_TEST_VALIDATION = {"train": 0.7, "test": 0.15, "validation": 0.15}


def split_name(weights: Mapping[str, float] = TRAIN_TEST, seed: int = SEED) -> Column:
    """Return the name of the split assigned to each row's user."""
    draw = seeded_uniform(col("user_id"), seed, "split") * sum(weights.values())
    *bounds, (last_split, _) = zip(weights, accumulate(weights.values()), strict=True)
    return coalesce(
        *[when(draw < upper, name) for name, upper in bounds], lit(last_split)
    )


def fold_number(num_folds: int, seed: int = SEED) -> Column:
    """Return the user's zero-based cross-validation fold, assigned independently of the split."""
    return floor(seeded_uniform(col("user_id"), seed, "fold") * num_folds).cast("int")


def assign_splits(users: DataFrame, num_folds: int = 3, seed: int = SEED) -> DataFrame:
    """Assign each user to a split, and each training user to a fold."""
    split = split_name(seed=seed)
    fold = when(split == "train", fold_number(num_folds, seed))
    return users.select("user_id", "churn", split.alias("split"), fold.alias("fold"))


def sample_users_stratified(
    events: DataFrame, one_in: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``ceil(cohort_size / one_in)`` users from each churn cohort."""
    users = events.groupBy("user_id").agg(
        churn_flag().alias("churn"), lit(1).alias("users")
    )
    random_order = [seeded_uniform(col("user_id"), seed, "sample"), "user_id"]
    return (
        with_running_totals(users, ["churn"], random_order, ["users"])
        .where(col("users_before") < ceil_div(col("users_total"), one_in))
        .select("user_id", "churn")
    )
