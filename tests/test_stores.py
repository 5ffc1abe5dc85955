"""Incremental jobs match batch results when deliveries are replayed, reordered or interrupted."""

import re
from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from ebbwatch.functions.times import DAY_MS
from ebbwatch.jobs import event_store, feature_store, report_store
from ebbwatch.operators.events import label_rows
from ebbwatch.operators.features import build_features
from ebbwatch.operators.reports import page_report
from ebbwatch.runtime import TASK_ROWS_SETTING, create_local_df, materialize
from ebbwatch.schemas import EVENT_COLUMNS
from ebbwatch.sources import store as store_module
from ebbwatch.sources.archive import split_batches_by_arrival
from ebbwatch.sources.store import (
    DATE_COLUMN,
    Snapshot,
    Store,
    TableSpec,
    user_bucket_filter,
)
from tests.datasets import (
    CANCELLATION_PAGE,
    START,
    START_MS,
    Event,
    make_events_df,
    make_log_df,
    make_edge_case_log,
    make_edge_case_tables,
)
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    get_physical_plan,
    count_scanned_rows,
    settings,
    stop_at_commit,
    collect_task_metrics,
)


def labelled_once_each(events):
    deduplicated_df = events.groupBy(*EVENT_COLUMNS).agg(F.min("received_at"))
    return label_rows(deduplicated_df, events)


JOBS = {
    "features": (
        feature_store.merge_delivery,
        lambda store: feature_store.read_features(store).packed(),
        lambda events: build_features(events).packed(),
    ),
    "report": (report_store.merge_delivery, report_store.read_report, page_report),
    "events": (
        event_store.merge_delivery,
        lambda store: event_store.read_events(store).drop(DATE_COLUMN),
        labelled_once_each,
    ),
}


@pytest.mark.parametrize(("merge", "read", "at_once"), JOBS.values(), ids=JOBS)
def test_interrupted_replayed_and_reordered_deliveries_match_batch(
    spark, tmp_path, merge, read, at_once
):
    tables = make_edge_case_tables()
    old_df = make_events_df(spark, tables["listen_log"])
    new_df = make_events_df(spark, tables["fresh_log"])
    store = Store(spark, str(tmp_path))
    assert merge(store, "week 9/10", new_df)

    with stop_at_commit(), pytest.raises(SimulatedCrash):
        merge(store, "weeks *", old_df)
    assert_same_rows(read(store), at_once(new_df))

    restarted_store = Store(spark, str(tmp_path))
    assert merge(restarted_store, "weeks *", old_df)
    assert not merge(restarted_store, "weeks *", old_df)
    assert not merge(restarted_store, "week 9/10", new_df)
    assert_same_rows(read(restarted_store), at_once(old_df.unionByName(new_df)))


@pytest.mark.parametrize(("merge", "read", "at_once"), JOBS.values(), ids=JOBS)
def test_compaction_preserves_results(
    spark, tmp_path, monkeypatch, merge, read, at_once
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    log = make_edge_case_tables()["fresh_log"]
    store = Store(spark, str(tmp_path))
    for batch_id in range(3):
        merge(store, str(batch_id), make_events_df(spark, log[batch_id::3]))
    assert_same_rows(read(store), at_once(make_events_df(spark, log)))


def test_bucketed_table_joins_without_shuffle(spark, at_scale, tmp_path):
    store = Store(spark, str(tmp_path / "a b"))
    bucketed_table = TableSpec("numbers", bucket_by=("id",))
    for start in (0, 50):
        with settings(spark, {"spark.sql.shuffle.partitions": str(5 + start)}):
            df = spark.range(start, start + 50)
            store.apply_once(
                str(start), partial(Snapshot.write, table=bucketed_table, rows=df)
            )

    joined_df = (
        store.latest()
        .read(bucketed_table)
        .join(spark.range(0, 200, 30), "id", "left_semi")
    )
    assert not re.search(
        r"Exchange.*\n(.*Filter.*\n)?.*FileScan", get_physical_plan(joined_df)
    )
    assert_same_rows(joined_df, zip([0, 30, 60, 90]))
    assert spark.catalog.listTables() == []


def test_merge_writes_only_users_in_delivery(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    feature_store.merge_delivery(
        store, "a", make_events_df(spark, [Event("1"), Event("2")])
    )
    feature_store.merge_delivery(
        store, "b", make_events_df(spark, [Event("2", page="Lyrics")])
    )

    latest_layer = max((tmp_path / feature_store.FEATURES.name).iterdir())
    assert_same_rows(spark.read.parquet(str(latest_layer)).select("user_id"), [("2",)])
    counts_df = (
        feature_store.read_features(store).packed().select("user_id", "page_counts")
    )
    assert_same_rows(counts_df, [("1", [1, 0]), ("2", [1, 1])])


def test_relabel_rewrites_only_date_partitions_with_new_churners(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    history = [
        Event("stays"),
        Event("goes", ts_ms=START_MS + DAY_MS),
        Event("goes", ts_ms=None),
    ]
    event_store.merge_delivery(store, "a", make_events_df(spark, history))
    cancellation = Event("goes", ts_ms=START_MS + 2 * DAY_MS, page=CANCELLATION_PAGE)
    event_store.merge_delivery(
        store, "b", make_events_df(spark, [cancellation, history[0]])
    )
    event_store.relabel(store)
    event_store.relabel(store)

    stored_df = store.latest().read(event_store.EVENTS).select("user_id", "churn")
    assert_same_rows(stored_df, [("stays", 0), *[("goes", 1)] * 3])
    layers = sorted((tmp_path / event_store.EVENTS.name).iterdir())
    assert [
        sorted(partition.name for partition in layer.glob(f"{DATE_COLUMN}=*"))
        for layer in layers[1:]
    ] == [
        [f"{DATE_COLUMN}=2024-03-06"],
        [f"{DATE_COLUMN}=2024-03-05", f"{DATE_COLUMN}=__HIVE_DEFAULT_PARTITION__"],
    ]


def make_long_history(days, per_day):
    rng = Random(6)
    return [
        Event(
            str(i % 50), ts_ms=START_MS + day * DAY_MS + i, song=rng.randbytes(40).hex()
        )
        for day in range(days)
        for i in range(per_day)
    ]


def test_events_are_shuffled_only_once_across_deliveries(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    history = make_long_history(days=2, per_day=5_000)
    old_df = make_events_df(spark, history)
    late_df = make_events_df(spark, [history[-1], Event("late")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        first_metrics = collect_task_metrics(
            spark, partial(event_store.merge_delivery, store, "a", old_df)
        )
        second_metrics = collect_task_metrics(
            spark, partial(event_store.merge_delivery, store, "b", late_df)
        )
    assert first_metrics.rows_shuffled.sum() < 1.1 * len(history)
    assert (
        second_metrics.bytes_shuffled.sum() < 0.2 * first_metrics.bytes_shuffled.sum()
    )
    assert_same_rows(
        event_store.read_events(store).drop(DATE_COLUMN),
        labelled_once_each(old_df.union(late_df)),
    )


def test_merge_and_relabel_plan_writes_in_one_pass(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    history = make_long_history(days=2, per_day=2_000)
    new_events = [event._replace(ts_ms=event.ts_ms + 2 * DAY_MS) for event in history]
    new_events[7] = new_events[7]._replace(page=CANCELLATION_PAGE)
    old_df, new_df = (
        materialize(make_events_df(spark, rows), "events")
        for rows in (history, new_events)
    )

    def count_rows_read(operation, *args):
        return collect_task_metrics(
            spark, partial(operation, store, *args)
        ).rows_read.sum()

    assert count_rows_read(event_store.merge_delivery, "a", old_df) < 2.1 * len(history)
    assert count_rows_read(event_store.merge_delivery, "b", new_df) < 3.1 * len(
        new_events
    )
    assert count_rows_read(event_store.relabel) < 2.1 * len(history + new_events)
    assert_same_rows(
        event_store.read_events(store).drop(DATE_COLUMN),
        labelled_once_each(old_df.union(new_df)),
    )


def test_merges_empty_and_overlapping_deliveries_with_null_dates(
    spark, at_scale, tmp_path
):
    store = Store(spark, str(tmp_path))
    null_event = Event(ts_ms=None, page=None, level=None, gender=None)
    duplicate = null_event._replace(received_at=START + timedelta(microseconds=1))
    cancellation = Event(
        ts_ms=2**62, page=CANCELLATION_PAGE, received_at=START + timedelta(days=1)
    )
    deliveries = [
        [],
        [duplicate, duplicate, Event(), Event("2")],
        [null_event, duplicate, *[cancellation] * 2],
    ]
    for batch_id, rows in enumerate(deliveries):
        event_store.merge_delivery(
            store, str(batch_id), make_events_df(spark, [*rows, Event(None)])
        )
    event_store.relabel(store)

    events = make_events_df(spark, [null_event, cancellation, Event(), Event("2")])
    assert_same_rows(
        event_store.read_events(store).drop(DATE_COLUMN), labelled_once_each(events)
    )


def test_merge_and_relabel_limit_rows_written_per_task(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    cores = spark.sparkContext.defaultParallelism
    old_df = make_events_df(spark, make_long_history(days=4, per_day=100 * cores))
    cancellation_df = make_events_df(spark, [Event("7", page=CANCELLATION_PAGE)])

    def merge_and_relabel():
        event_store.merge_delivery(store, "a", old_df)
        event_store.merge_delivery(store, "b", cancellation_df)
        event_store.relabel(store)

    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        assert collect_task_metrics(spark, merge_and_relabel).rows_written.max() < 300
    stored_df = (
        store.latest()
        .read(event_store.EVENTS)
        .select(*EVENT_COLUMNS, "received_at", "churn")
    )
    assert_same_rows(stored_df, labelled_once_each(old_df.union(cancellation_df)))


def test_heavily_duplicated_event_does_not_cause_skew(spark, at_scale, tmp_path):
    store = Store(spark, str(tmp_path))
    events = make_events_df(spark, [Event()] * 5_000 + [Event("2")])
    metrics = collect_task_metrics(
        spark, partial(event_store.merge_delivery, store, "a", events)
    )
    assert metrics.rows_received.max() < 500
    assert_same_rows(event_store.read_events(store).select("user_id"), [("1",), ("2",)])


def test_deduplication_keeps_distinct_events_on_hash_collision(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    colliding_events = [Event(level="F", gender=None), Event(level=None, gender="F")]
    assert (
        make_events_df(spark, colliding_events)
        .select(xxhash64(*EVENT_COLUMNS))
        .distinct()
        .count()
        == 1
    )
    for batch_id, event in enumerate(colliding_events):
        event_store.merge_delivery(store, str(batch_id), make_events_df(spark, [event]))
    assert event_store.read_events(store).count() == 2


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 3)
    store, expected, rng = Store(spark, str(tmp_path)), {}, Random(4)
    keyed_table = TableSpec("keyed", key=("key",))
    for step in range(7):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample([None, *"abcd"], 3)
        ]
        changes_df = create_local_df(
            spark, changes, "key string, step int, is_deleted boolean"
        )
        store.apply_once(
            str(step), partial(Snapshot.write, table=keyed_table, rows=changes_df)
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }

        stored_df = store.latest().read(keyed_table)
        assert_same_rows(
            stored_df, [item for item in expected.items() if item[1] is not None]
        )
        assert len(store.latest().folders()) < 3


@pytest.mark.parametrize("table", [feature_store.FEATURES, feature_store.USER_ITEMS])
def test_single_user_lookup_skips_most_rows(spark, tmp_path, table):
    store = Store(spark, str(tmp_path))
    columns = "string(id) AS user_id", "true AS is_song", "'a' AS item"
    df = spark.range(0, 600_000, 1, 1).selectExpr(*columns)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        store.apply_once("all", partial(Snapshot.write, table=table, rows=df))
    filtered_df = store.latest().read(
        table, user_bucket_filter(make_events_df(spark, [Event("77")]))
    )
    assert count_scanned_rows(filtered_df) <= 60_000
    assert filtered_df.where("user_id = '77'").count() == 1


def test_small_commits_preserve_base_layer_and_clean_up_unused_layers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    keyed_table = TableSpec("keyed", key=("id",))
    with settings(spark, {store_module.RETENTION_SETTING: "0"}):
        for step in range(50):
            keys_df = spark.range(step, step + 1 if step else 50_000, 1, 1)
            changes_df = keys_df.withColumn("step", lit(step))
            store.apply_once(
                str(step), partial(Snapshot.write, table=keyed_table, rows=changes_df)
            )
    layers = sorted((tmp_path / "keyed").iterdir())
    assert (
        layers[0].name.startswith("layer=0000000001") and store.unused_folders() == []
    )
    assert spark.read.parquet(str(tmp_path / "keyed")).count() == 50_049
    assert_same_rows(
        store.latest().read(keyed_table).where("step > 0"),
        zip(range(1, 50), range(1, 50)),
    )


def test_cleanup_keeps_superseded_layers_within_retention_or_from_other_runs(
    spark, tmp_path
):
    replace_table = partial(
        Snapshot.replace, table=TableSpec("numbers"), rows=spark.range(3)
    )
    first_store = Store(spark, str(tmp_path))
    second_store = Store(spark, str(tmp_path))
    first_store.apply_once("a", replace_table)
    first_store.apply_once("b", replace_table)
    with settings(spark, {store_module.RETENTION_SETTING: "0"}):
        second_store.apply_once("c", replace_table)
        second_store.apply_once("d", replace_table)
    assert len(second_store.unused_folders()) == 2
    assert len(list((tmp_path / "numbers").iterdir())) == 3


def test_detects_concurrent_writer(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"):
        store.apply_once("slow", lambda _: store.apply_once("fast", lambda _: None))
    assert store.apply_once("slow", lambda _: None)


@pytest.mark.parametrize("count", [1, 2, 7])
def test_split_by_arrival_includes_each_row_exactly_once(spark, count):
    log_df = make_log_df(
        spark, make_edge_case_log(Random(5), rows=50, first_day=0, days=9, pages=[])
    )
    deliveries = split_batches_by_arrival(log_df, count)
    assert len(deliveries) == count
    assert_same_rows(
        [row for delivery_df in deliveries for row in delivery_df.collect()],
        log_df.collect(),
    )
