"""Streaming jobs recover from mid-batch failures without data loss or duplicates."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ebbwatch.jobs.feature_store import read_features
from ebbwatch.jobs.report_store import read_report
from ebbwatch.models.linear import linear_scores
from ebbwatch.operators.features import build_features
from ebbwatch.operators.reports import page_report
from ebbwatch.schemas import STANDARD_PAGES
from ebbwatch.sources import store as store_module
from ebbwatch.sources.store import Store
from ebbwatch.streaming import alerts, ingest, traffic, users
from ebbwatch.streaming.runner import (
    STATE_STORE_SETTINGS,
    read_event_stream,
    replay_batches,
    start,
)
from tests.datasets import (
    CANCELLATION_PAGE,
    Event,
    make_events_df,
    make_log_df,
    make_edge_case_tables,
)
from tests.helpers import (
    assert_same_rows,
    settings,
    stop_at_commit,
    collect_task_metrics,
)

MODELS = {"simple": {"intercept": -1.0, "songs_count": 0.1}}


def scores_at_once(events):
    retained_users = build_features(events, STANDARD_PAGES).where(col("churn") == 0)
    scores_df = linear_scores(retained_users, MODELS)
    return scores_df.select("user_id", "model", "events", "probability", "prediction")


JOBS = {
    "features": (
        users.maintain_features,
        lambda store: read_features(store).packed(),
        lambda events: build_features(events, STANDARD_PAGES).packed(),
    ),
    "scores": (
        partial(users.maintain_scores, models=MODELS),
        users.read_scores,
        scores_at_once,
    ),
    "report": (traffic.maintain_page_report, read_report, page_report),
    "hours": (
        traffic.maintain_hourly_activity,
        traffic.read_hourly_activity,
        traffic.hourly_activity,
    ),
}


def append_log_files(spark, rows, landing_dir):
    make_log_df(spark, rows).write.mode("append").parquet(str(landing_dir))


def simulate_uncommitted_batch(checkpoint_dir, batch):
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    for filename in (f"{batch}", f".{batch}.crc"):
        (checkpoint_dir / "commits" / filename).unlink()


@pytest.mark.parametrize(("job", "read", "at_once"), JOBS.values(), ids=JOBS)
def test_recovers_from_failures_before_and_after_commit(
    spark, tmp_path, job, read, at_once
):
    log = make_edge_case_tables()["listen_log"]
    landing = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))

    def process_available_data():
        job(read_event_stream(spark, str(landing)), store).awaitTermination()

    for batch_id, after_commit in enumerate([True, False]):
        append_log_files(spark, log[batch_id::3], landing)
        with stop_at_commit(after=after_commit), pytest.raises(StreamingQueryException):
            process_available_data()
        process_available_data()
    append_log_files(spark, log[2::3], landing)
    process_available_data()

    assert_same_rows(read(store), at_once(make_events_df(spark, log)))
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def report_caught_up(spark, landing, store):
    query = traffic.maintain_page_report(read_event_stream(spark, str(landing)), store)
    query.awaitTermination()
    return query


def test_streaming_report_relabels_edge_case_rows_once(
    spark, at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    landing = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    cancellation = Event("1", page=CANCELLATION_PAGE)
    null_level_event = Event("1", page=CANCELLATION_PAGE, level=None)
    batches = [
        [
            *[Event("1", page=None)] * 3,
            Event(" ", page=None),
            null_level_event._replace(user_id=" "),
        ],
        [Event(None), Event(""), Event(" ", session_id=None, page=CANCELLATION_PAGE)],
        [null_level_event, cancellation, null_level_event],
        [cancellation, Event("1", page="")],
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        for batch in batches:
            append_log_files(spark, batch, landing)
            report_caught_up(spark, landing, store)

    null_page_rows = [(None, 0, 1, 4, 0.25), (None, 1, 3, 4, 0.75)]
    cancellation_rows = [
        (CANCELLATION_PAGE, 0, 1, 5, 0.2),
        (CANCELLATION_PAGE, 1, 4, 5, 0.8),
    ]
    assert_same_rows(
        read_report(store), [*null_page_rows, *cancellation_rows, ("", 1, 1, 1, 1.0)]
    )


def test_streaming_report_looks_up_churner_history_without_per_user_state(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    columns = "string(id) AS user_id", "id AS session_id", "'Home' AS page"
    spark.range(200_000).selectExpr(*columns).write.parquet(str(landing))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert report_caught_up(spark, landing, store).lastProgress.stateOperators == []
        append_log_files(spark, [Event("77", page=CANCELLATION_PAGE)], landing)
        metrics = collect_task_metrics(
            spark, partial(report_caught_up, spark, landing, store)
        )

    assert metrics.rows_read.sum() < 50_000
    assert metrics.rows_shuffled.sum() < 50
    home_counts_df = (
        read_report(store).where("page = 'Home'").select("churn", "count_s")
    )
    assert_same_rows(home_counts_df, [(0, 199_999), (1, 1)])


def test_backfill_runs_one_batch_per_delivery(spark, tmp_path):
    landing = str(tmp_path / "landing")
    batch_sizes = []

    def start_row_count_query():
        events = read_event_stream(spark, landing)
        writer = events.writeStream.foreachBatch(
            lambda batch, _: batch_sizes.append(batch.count())
        )
        return start(spark, writer, str(tmp_path / "checkpoint"), every=None)

    replay_batches(
        [make_log_df(spark, [Event()] * size) for size in (3, 1, 2)],
        landing,
        start_row_count_query,
    )
    assert batch_sizes == [3, 1, 2]


def test_running_query_permanently_removes_churned_user_scores(spark, tmp_path):
    landing = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    landing.mkdir()
    batches = [
        [Event("1"), Event("2")],
        [Event("1", page=CANCELLATION_PAGE)],
        [Event("1"), Event("2")],
    ]
    query = users.maintain_scores(
        read_event_stream(spark, str(landing)), store, MODELS, "1 second"
    )
    event_counts = []
    try:
        for batch in batches:
            append_log_files(spark, batch, landing)
            query.processAllAvailable()
            event_counts.append(
                {row.user_id: row.events for row in users.read_scores(store).collect()}
            )
    finally:
        query.stop()
    assert event_counts == [{"1": 1, "2": 1}, {"2": 1}, {"2": 2}]


def test_alerts_are_deduplicated_across_restarts(spark, tmp_path):
    landing, alerts_dir, checkpoint_dir = (
        tmp_path / name for name in ("landing", "alerts", "checkpoint")
    )
    first_event = Event(page=CANCELLATION_PAGE, ts_ms=None)
    second_event = Event(page=CANCELLATION_PAGE, ts_ms=5)

    def run_and_read_alert_timestamps():
        events = read_event_stream(spark, str(landing))
        alerts.start_cancellation_alerts(
            events, str(alerts_dir), str(checkpoint_dir)
        ).awaitTermination()
        return alerts.read_alerts(spark, str(alerts_dir)).select("ts_ms")

    append_log_files(spark, [first_event, first_event, Event()], landing)
    assert_same_rows(run_and_read_alert_timestamps(), [(None,)])
    simulate_uncommitted_batch(checkpoint_dir, batch=0)
    append_log_files(spark, [first_event._replace(gender="M"), second_event], landing)
    assert_same_rows(run_and_read_alert_timestamps(), [(None,), (5,)])


def test_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    paths = [
        str(tmp_path / name)
        for name in ("landing", "table", "quarantine", "checkpoint")
    ]
    (tmp_path / "landing").mkdir()
    for batch_id in range(2):
        # Synthetic input: a duplicated event, a malformed line and a blank line.
        lines = [Event(str(batch_id)).as_json()] * 2 + [f"damaged {batch_id}", ""]
        (tmp_path / "landing" / f"{batch_id}.json").write_text("\n".join(lines))
        ingest.ingest_log_stream(spark, *paths).awaitTermination()
        simulate_uncommitted_batch(tmp_path / "checkpoint", batch_id)

    assert_same_rows(
        ingest.read_ingested_events(spark, paths[1]).select("user_id"), zip("0011")
    )
    assert_same_rows(
        spark.read.text(paths[2]).select("value"), [("damaged 0",), ("damaged 1",)]
    )
