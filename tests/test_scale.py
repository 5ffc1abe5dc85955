"""Test skew-handling and partitioning utilities and the query plans that rely on them."""

import re
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from ebbwatch import runtime
from ebbwatch.filesystem import Location
from ebbwatch.operators import listening, reports, statistics
from ebbwatch.operators.events import churners
from ebbwatch.operators.features import FeatureTable, build_features
from ebbwatch.operators.ordering import (
    SLICE_COLUMN,
    with_range_slices,
    with_previous,
    with_running_totals,
)
from ebbwatch.operators.sessions import with_previous_session_end
from ebbwatch.operators.skew import (
    BROADCAST_SETTING,
    broadcast_rows,
    fits_broadcast,
    lookup_join,
)
from ebbwatch.plans.behaviour import page_transitions
from ebbwatch.plans.cohorts import FEATURE_CORRELATIONS_SQL, feature_correlations
from ebbwatch.plans.evaluation import lift_by_decile
from ebbwatch.runtime import create_local_df
from ebbwatch.schemas import PROFILE_FEATURES, STANDARD_PAGES
from ebbwatch.sources.tables import read_events
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_task_metrics,
)


def skewed_rows(spark):
    """Return rows where a third are duplicates of one hot key and 10% of the rest have null keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 10 != 0, row_id % 500)
    return spark.range(0, 6000, numPartitions=40).select(key.alias("key"))


def get_largest_partition_fraction(table):
    partition_sizes = [
        row["count"] for row in table.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    skewed_df = skewed_rows(spark)
    lookup_df = spark.range(0, 600, 2).select(col("id").alias("key"), -col("id"))
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_duplicates_across_partitions(spark, at_scale):
    skewed_df = skewed_rows(spark)
    lookup_df = spark.range(500).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert get_largest_partition_fraction(skewed_df.join(lookup_df, "key")) > 1 / 3
        assert (
            get_largest_partition_fraction(lookup_join(skewed_df, lookup_df, ["key"]))
            < 0.1
        )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        assert fits_broadcast(create_local_df(spark, [("short",)] * 10, "title string"))
        assert not fits_broadcast(
            create_local_df(spark, [("long" * 300,)], "title string")
        )


def test_running_totals_match_brute_force(spark, at_scale):
    rng = Random(2)
    amounts = {"big": [rng.randrange(9) for _ in range(400)], "small": [5]}
    rows = [(group, n, x) for group in amounts for n, x in enumerate(amounts[group])]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "team string, n int, x bigint"
    )

    prefix_sums = {group: [0, *accumulate(amounts[group])] for group in amounts}
    expected = [
        (group, n, x, prefix_sums[group][n], prefix_sums[group][-1])
        for group, n, x in rows
    ]
    assert_same_rows(with_running_totals(df, ["team"], ["n"], ["x"]), expected)

    slice_counts = (
        with_range_slices(df, ["team"], ["n"]).groupBy(SLICE_COLUMN).count().collect()
    )
    assert max(row["count"] for row in slice_counts) < 120


def test_with_previous_lags_across_uneven_slices(spark, at_scale):
    times = {"a": sorted(Random(3).sample(range(300), 60)), "b": [7]}
    rows = [(user, time) for user in times for time in times[user]]
    df = create_local_df(spark, rows, "user string, time int")
    lagged_df = with_previous(df, ["user"], ["time"], floor(col("time") / 10), "time")
    expected = [
        (user, time, previous)
        for user in times
        for time, previous in zip(times[user], [None, *times[user]], strict=False)
    ]
    assert_same_rows(lagged_df, expected)


def test_user_sessions_with_same_start_time_are_distributed_across_tasks(
    spark, at_scale
):
    rows = [("shared", n, 5, 10 + n) for n in range(400)] + [
        ("shared", 400, None, None)
    ]
    sessions_df = create_local_df(
        spark, rows, "user_id string, session_id long, start_ms long, end_ms long"
    )
    lagged_df = with_previous_session_end(sessions_df)
    assert_same_rows(
        lagged_df, [(*row, row[3] - 1 if 0 < row[1] < 400 else None) for row in rows]
    )
    assert (
        max(spark.read.parquet(file).count() for file in lagged_df.inputFiles()) < 120
    )


def test_correlations_rank_high_cardinality_features_separately(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("ebbwatch.operators.statistics.FEW_VALUES", 10)
    monkeypatch.setattr("ebbwatch.operators.statistics.broadcast_rows", lambda _: 0)
    assert_matches_sql(
        feature_correlations(spark, odd_dir), odd_dir, FEATURE_CORRELATIONS_SQL
    )


@pytest.mark.parametrize("few_values", [0, 10])
def test_correlations_with_shuffled_ranks(
    spark, at_scale, odd_dir, monkeypatch, few_values
):
    monkeypatch.setattr(statistics, "FEW_VALUES", few_values)
    assert_matches_sql(
        feature_correlations(spark, odd_dir), odd_dir, FEATURE_CORRELATIONS_SQL
    )


def fill_missing_features(users_df):
    return users_df.withColumns(
        {name: lit(0) for name in {*PROFILE_FEATURES} - {*users_df.columns}}
    )


@pytest.mark.parametrize(("limit", "passes"), [("8000000", 6.1), ("1000000", 8.9)])
def test_correlations_limit_scans_of_users_and_ranks(spark, limit, passes):
    columns = "string(id) AS user_id", "int(id % 2) AS churn", "id / 7 AS avg_length"
    users_df = fill_missing_features(spark.range(150_000).selectExpr(*columns))
    table = FeatureTable(runtime.materialize(users_df, "users"), {})
    with settings(
        spark, {BROADCAST_SETTING: limit, "spark.sql.shuffle.partitions": "1"}
    ):
        task_metrics = collect_task_metrics(
            spark, lambda: statistics.compute_correlations(table)
        )
    assert task_metrics.rows_read.sum() < passes * 150_000


def test_correlations_use_max_values_for_duplicate_or_null_user_ids(spark):
    rows = [
        ("a", 0, 1.0),
        ("a", 1, None),
        (None, 0, 2.0),
        (None, 0, 3.0),
        ("b", 0, 8.0),
    ]
    users_df = create_local_df(
        spark, rows, "user_id string, churn int, avg_length double"
    )
    correlations_df = statistics.compute_correlations(
        FeatureTable(fill_missing_features(users_df), {})
    )
    # The three user IDs have max avg_length 1, 3 and 8, which rank 2, 4 and 5 among the five rows.
    pearson = -((27 / 52) ** 0.5)
    spearman = -((25 / 28) ** 0.5)
    assert_same_rows(
        correlations_df.dropna(), [("avg_length", "churn", pearson, spearman)]
    )


def test_broadcast_row_limit_is_consistent_with_size_check(spark):
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        max_rows = broadcast_rows(spark.range(0))
        assert fits_broadcast(spark.range(max_rows)) and not fits_broadcast(
            spark.range(max_rows + 1)
        )


@pytest.mark.parametrize("query", [page_transitions, lift_by_decile])
def test_result_is_recomputed_after_shuffle_output_loss(
    spark, at_scale, odd_dir, query
):
    result_df = query(spark, odd_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)


def test_feature_plan_has_one_scan_two_shuffles_and_no_joins_or_python_udfs(
    spark, small_dir
):
    plan = get_physical_plan(
        build_features(read_events(spark, small_dir), STANDARD_PAGES).wide()
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert not re.search("Join|Window|Python|Sort|ObjectHashAggregate", plan)


def test_page_report_prunes_to_four_columns_in_single_scan(spark, small_dir):
    plan = get_physical_plan(reports.page_report(read_events(spark, small_dir)))
    expected_schema = (
        "struct<user_id:string,session_id:bigint,page:string,level:string>"
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [expected_schema]


def test_cancellation_filter_is_pushed_down(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(churners(read_events(spark, small_dir)))
    assert "EqualTo(page,Cancellation Confirmation)" in plan


def test_top_songs_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(listening.user_top_songs(read_events(spark, small_dir)))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*3, Partial", plan)


def test_scratch_path_is_under_shared_dir_and_temporary_tables_are_deleted(spark):
    assert runtime.scratch_path(spark, "any").startswith(runtime.get_shared_dir(spark))
    with runtime.temporary_table(spark.range(3), "numbers") as temp_df:
        file = Location(spark, temp_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_materialize_result_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        intermediate_df = runtime.materialize(spark.range(3), "step")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert runtime.materialize_result(spark, build, "result").count() == 3
    assert intermediate_files and not any(
        Location(spark, file).exists() for file in intermediate_files
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_existing_dir_is_rejected_as_temporary_dir(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).create_for_block():
        pass
    assert tmp_path.exists()
