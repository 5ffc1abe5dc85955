"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from ebbwatch.functions.times import DAY_MS
from ebbwatch.plans import behaviour, evaluation, features, quality
from tests.datasets import (
    CANCELLATION_PAGE,
    FEATURES,
    START,
    START_MS,
    Event,
    write_dataset,
)
from tests.helpers import assert_same_rows


def make_event_on_day(
    day: int, user_id: str = "1", arrives: int | None = None, **fields
) -> Event:
    """Create an event `day` days after Monday, 4 March 2024."""
    received_at = START + timedelta(days=day if arrives is None else arrives)
    return Event(
        user_id, ts_ms=START_MS + day * DAY_MS, received_at=received_at, **fields
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, log=(), **tables):
        return query(spark, write_dataset(tmp_path, listen_log=log, **tables))

    return run_query


def test_level_spells(run):
    levels = [
        (30, "free"),
        (10, "paid"),
        (10, "free"),
        (15, "trial"),
        (20, "paid"),
        (20, "paid"),
    ]
    log = [
        Event(ts_ms=ts_ms, level=level) for ts_ms, level in [*levels, (None, "paid")]
    ]
    assert_same_rows(
        run(behaviour.level_spells, log),
        [
            ("1", 1, "free", 10, 10, 1),
            ("1", 2, "paid", 10, 30, 3),
            ("1", 3, "free", 30, None, 1),
        ],
    )


def test_survival_curve(run):
    log = [
        make_event_on_day(0, "a"),
        make_event_on_day(1, "a", page=CANCELLATION_PAGE),
        make_event_on_day(3, "b"),
        make_event_on_day(0, "d"),
    ]
    log += [
        make_event_on_day(1, "c"),
        make_event_on_day(4, "c", page=CANCELLATION_PAGE),
    ]
    log += [make_event_on_day(2, "p"), make_event_on_day(2, "p", level="paid")]
    assert_same_rows(
        run(behaviour.survival_curve, log),
        [
            (False, 1, 4, 1, 1, 0.75),
            (False, 3, 2, 1, 0, 0.375),
            (False, 4, 1, 0, 1, 0.375),
            (True, 2, 1, 0, 1, 1.0),
        ],
    )


def test_session_summaries(run):
    log = [
        Event("1", 7, 10, song="a", length=2.5),
        Event("1", 7, 50),
        Event("1", 3, 40),
    ]
    log += [Event("1", 5, 100, CANCELLATION_PAGE), Event("1", 1, None)]
    assert_same_rows(
        run(behaviour.session_summaries, log),
        [
            ("1", 7, 1, 2, 1, 2.5, 10, 50, None),
            ("1", 3, 1, 1, 0, 0.0, 40, 40, -10),
            ("1", 5, 1, 1, 0, 0.0, 100, 100, 60),
            ("1", 1, 1, 1, 0, 0.0, None, None, None),
        ],
    )


def test_plan_change_funnel(run):
    steps = [(1, 0, "Submit Upgrade"), (1, 1000, "Upgrade"), (1, 2000, "Upgrade")]
    steps += [(1, 4000, "Submit Upgrade"), (2, 5, "Upgrade"), (2, 5, "Submit Upgrade")]
    steps += [
        (3, 0, "Upgrade"),
        (4, 9, "Submit Upgrade"),
        (4, 9, "Cancel"),
        (4, 8, CANCELLATION_PAGE),
    ]
    assert_same_rows(
        run(behaviour.plan_change_funnel, [Event("1", *step) for step in steps]),
        [
            ("upgrade", 3, 2, 2 / 3, 1.5),
            ("downgrade", 0, 0, None, None),
            ("cancel", 1, 0, 0.0, None),
        ],
    )


SCORES = [
    ("a", "m", 0.9, 0, 1),
    ("b", "m", 0.5, 0, 0),
    ("c", "m", 0.5, 0, 1),
    ("d", "m", 0.2, 0, 0),
    ("e", "m", 0.1, 0, 0),
    ("unlabelled", "m", 1.0, 1, None),
]


def test_ranking_metrics(run):
    expected = [("m", 2, 3, 5.5 / 6, (1 + 2 / 3) / 2)]
    assert_same_rows(run(evaluation.ranking_metrics, score_log=SCORES), expected)


def test_threshold_sweep(run):
    sweep_df = run(evaluation.threshold_sweep, score_log=SCORES)
    assert sweep_df.count() == 101
    assert_same_rows(
        sweep_df.where("cut_percent IN (19, 50, 90) OR is_best"),
        [
            ("m", 19, 2, 2, 0, 1, 2 / 3, (2 * 2 / 3 + 3 * 0.5) / 5, False),
            ("m", 20, 2, 1, 0, 2, 0.8, 0.8, True),
            ("m", 50, 1, 0, 1, 3, 2 / 3, (2 * 2 / 3 + 3 * 6 / 7) / 5, False),
            ("m", 90, 0, 0, 2, 3, 0.0, 3 * 0.75 / 5, False),
        ],
    )


def test_lift_by_decile(run):
    assert_same_rows(
        run(evaluation.lift_by_decile, score_log=SCORES),
        [
            ("m", 1, 1, 1, 0.9, 2.5, 0.5),
            ("m", 3, 1, 0, 0.5, 0.0, 0.5),
            ("m", 5, 1, 1, 0.5, 2.5, 1.0),
            ("m", 7, 1, 0, 0.2, 0.0, 1.0),
            ("m", 9, 1, 0, 0.1, 0.0, 1.0),
        ],
    )


def test_weekly_training_snapshots(run):
    log = [
        make_event_on_day(0),
        make_event_on_day(13, arrives=14),
        make_event_on_day(28, page=CANCELLATION_PAGE),
    ]
    log.append(make_event_on_day(41, "late starter"))
    snapshots_df = run(features.weekly_training_snapshots, log)
    assert_same_rows(
        snapshots_df.withColumn(
            "features", col("features")[FEATURES.index("page_home")]
        ),
        [
            (date(2024, 3, 18), "1", 1.0, 0),
            (date(2024, 3, 25), "1", 2.0, 1),
            (date(2024, 4, 1), "1", 2.0, 1),
            (date(2024, 4, 15), "late starter", 1.0, 0),
        ],
    )


def test_detects_drift_when_feature_values_go_missing(run):
    """Baseline lengths are known except the shortest; current ones are all missing. Neither has song plays."""
    baseline_rows = [
        (str(n), 0, 0, 0, n + 0.0, n + 0.0, None, None, 1, *[0] * 17) for n in range(50)
    ]
    log = [Event(str(n), page="Login") for n in range(50)]
    report_df = run(quality.feature_drift, log, user_history=baseline_rows)
    drift = dict(report_df.select("feature", "drift").collect())
    assert sorted(drift) == sorted(FEATURES)
    assert drift.pop("avg_length") > 0.25 and drift.pop("max_length") > 0.25
    assert set(drift.values()) == {0.0}


def test_engagement_reports_inactivity_and_ignores_timestamp_in_seconds(run):
    def make_play_events(user_id: str, days: list[int]) -> list[Event]:
        return [make_event_on_day(day, user_id, page="NextSong") for day in days]

    log = make_play_events("active", [40, 50, 50, 55]) + make_play_events(
        "silent", [3, 13]
    )
    log += make_play_events("stray", [40, 50, 50, 55])
    log.append(Event("stray", ts_ms=START_MS // 1000, page="NextSong"))
    engagement_df = run(features.engagement_features, log)
    assert_same_rows(
        engagement_df.select("user_id", *engagement_df.columns[-4:]),
        [
            ("active", 3 / 28, 4 / 3, 0.75, 0),
            ("stray", 3 / 28, 4 / 3, 0.75, 0),
            ("silent", 0.0, None, None, 42),
        ],
    )


def test_late_duplicate_is_counted_under_its_own_arrival_delay(run):
    log = [
        make_event_on_day(0),
        make_event_on_day(0),
        make_event_on_day(0, "2", arrives=1),
        Event(ts_ms=None),
    ]
    assert_same_rows(
        run(quality.delivery_audit, log, fresh_log=[make_event_on_day(0, arrives=60)]),
        [
            (START.date(), 0, 1, 1, 0.5, 60),
            (START.date(), 1, 1, 0, 0.75, 60),
            (START.date(), 60, 0, 1, 1.0, 60),
            (None, None, 1, 0, 1.0, None),
        ],
    )
