"""Tests for the ETL job and feature table, using a synthetic log with hand-computed results."""

import csv
import re

import pytest
from pyspark.sql.functions import col, lit

from ebbwatch.functions import times
from ebbwatch.jobs import charts
from ebbwatch.jobs.etl import EtlOutputs, reconcile, run_etl, write_outputs
from ebbwatch.operators import vocabulary
from ebbwatch.operators.events import clean_events, label_events
from ebbwatch.operators.features import build_features
from ebbwatch.plans.features import (
    USER_FEATURES_SQL,
    WEEKLY_SNAPSHOTS_SQL,
    page_vocabulary,
    user_features,
    weekly_training_snapshots,
)
from ebbwatch.rules import ChurnRules
from ebbwatch.runtime import RowLimitExceededError, create_local_df
from ebbwatch.schemas import STANDARD_PAGES
from ebbwatch.sources.csv_files import LEVEL_REPORT, SONG_REPORT
from ebbwatch.sources.feature_tables import read_feature_table
from tests.datasets import (
    CANCELLATION_PAGE,
    HEADER,
    EDGE_CASE_PAGES,
    Event,
    make_events_df,
    make_log_df,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    load_clean_log,
    snapshot_files,
    settings,
)

LOG = [
    Event("10", 1, 1538352117999, "NextSong", "free", "M", "a", 100.0),
    Event("10", 1, 1538352118000, "NextSong", "free", "M", "a", 100.0),
    Event("10", 2, 1538352119000, "NextSong", "paid", "M", "b", 400.0),
    Event("10", 2, 1538352120000, "Thumbs Up", "paid", "M"),
    Event("2", 1, 1538352121000, "NextSong", "paid", "F", "a", 100.0),
    Event("2", 1, 1538352122000, "Cancel", "paid", "F"),
    Event("2", 1, 1538352123000, CANCELLATION_PAGE, "paid", "F"),
    Event("3", 7, 1538352124000, "Home", "free", None),
    Event("4", 8, 1538352125000, CANCELLATION_PAGE, None, "F"),
    Event("4", 8, 1538352126000, "Home", "paid", "M"),
    Event("", 9, 1538352127000, "Home", "free", None),
    Event(None, 9, 1538352128000, "Home", "free", None),
    Event("10", None, 1538352129000, CANCELLATION_PAGE, "paid", "M"),
]


def read_csv_parts(directory):
    parts = sorted(directory.glob("*.csv"))
    return [list(csv.reader(part.read_text().splitlines())) for part in parts]


def test_etl_writes_all_four_outputs_and_overwrites_on_rerun(spark, at_scale, tmp_path):
    log_path = tmp_path / "log.json"
    outputs = EtlOutputs.under(str(tmp_path))
    for events in ([Event("gone", page="Gone", song="gone")], LOG):
        log_path.write_text("\n".join(event.as_json() for event in events))
        run_etl(spark, str(log_path), outputs)

    feature_parts = read_csv_parts(tmp_path / "features")
    header = f"{HEADER},Home,NextSong,Thumbs Up"
    assert {",".join(part[0]) for part in feature_parts} == {header}
    assert [",".join(row) for part in feature_parts for row in part[1:]] == [
        "10,0,1,1,200.0,400.0,100.0,2,2,0,3,1",
        "2,1,0,1,100.0,100.0,100.0,1,1,0,1,0",
        "3,0,2,0,,,,0,1,1,0,0",
        "4,0,0,2,,,,0,1,1,0,0",
    ]
    (page_report,) = read_csv_parts(tmp_path / "page_report")
    assert list(map(",".join, page_report)) == [
        "page,churn,count_s,count,prop",
        "Cancel,1,1,1,1.0",
        "Cancellation Confirmation,0,1,2,0.5",
        "Cancellation Confirmation,1,1,2,0.5",
        "Home,0,2,2,1.0",
        "NextSong,0,3,4,0.75",
        "NextSong,1,1,4,0.25",
        "Thumbs Up,0,1,1,1.0",
    ]
    retained_levels = [
        ("10", "free"),
        ("10", "paid"),
        ("3", "free"),
        ("4", None),
        ("4", "paid"),
    ]
    expected_levels = [(1, "2", "paid"), *[(0, *row) for row in retained_levels]]
    assert_same_rows(LEVEL_REPORT.read(spark, outputs.level_report), expected_levels)
    assert_same_rows(SONG_REPORT.read(spark, outputs.song_report), [(0, 2), (1, 1)])
    expected_bins = [(0, 0, 2.0, 2.0, 1), (1, 0, 1.0, 1.0, 1)]
    assert_same_rows(charts.song_chart(spark, outputs.song_report), expected_bins)
    assert list(read_feature_table(spark, outputs.features).pages) == [
        "Home",
        "NextSong",
        "Thumbs Up",
    ]


def test_reconciliation_detects_stale_report(spark, tmp_path):
    outputs = EtlOutputs.under(str(tmp_path))
    write_outputs(make_events_df(spark, LOG), outputs)
    SONG_REPORT.write(
        create_local_df(spark, [(0, 2), (1, 9)], SONG_REPORT.schema),
        outputs.song_report,
    )
    assert_same_rows(
        reconcile(spark, outputs).select("churn", "agrees"), [(0, True), (1, False)]
    )


def test_timestamps_are_formatted_in_utc_without_milliseconds(spark):
    expected = {
        1538352117999: "2018-10-01 00:01:57",
        -1: "1969-12-31 23:59:59",
        1710037800000: "2024-03-10 02:30:00",
        None: None,
    }
    labelled_df = label_events(
        make_events_df(spark, [Event(ts_ms=ms) for ms in expected])
    )
    assert_same_rows(labelled_df.select("ts_ms", "date_time"), expected.items())


def test_out_of_range_timestamps_return_null(spark):
    log_df = make_log_df(
        spark, [Event(ts_ms=ms) for ms in (-(2**63), 10**18, 2**63 - 1)]
    )
    ts = col("ts_ms")
    derived_cols = [
        func(ts) for func in (times.utc_date, times.utc_monday, times.utc_hour)
    ]
    actual = log_df.select(
        *derived_cols, times.format_utc(ts), times.is_late(col("received_at"), ts)
    )
    assert_same_rows(actual, [[None] * 5] * 3)


def test_custom_rules_change_labels_category_codes_and_pages(spark):
    rules = ChurnRules(churn_pages=("Home",), leaking_pages=("Home",), genders=("M",))
    table = build_features(clean_events(make_log_df(spark, LOG), rules))
    assert list(table.pages) == ["Cancel", CANCELLATION_PAGE, "NextSong", "Thumbs Up"]
    expected = [("10", 0, 0), ("2", 0, 1), ("3", 1, 1), ("4", 1, 0)]
    assert_same_rows(table.rows.select("user_id", "churn", "gender_code"), expected)


def test_with_block_adds_features_and_rejects_name_collisions(spark):
    table = build_features(make_events_df(spark, LOG))
    block_df = create_local_df(
        spark, [("2", 31), ("stranger", 50)], "user_id string, age int"
    )
    extended = table.with_block(block_df)
    assert extended.names == [*table.names, "age"]
    expected = [("10", 0.0), ("2", 31.0), ("3", 0.0), ("4", 0.0)]
    assert_same_rows(extended.rows.select("user_id", extended.values()[-1]), expected)
    with pytest.raises(ValueError, match="songs_count"):
        table.with_block(block_df.withColumn("songs_count", lit(1)))


def test_vocabulary_matches_brute_force(spark, at_scale, odd_dir):
    page_counts = load_clean_log(odd_dir).page.value_counts().to_dict()
    feature_pages = sorted(set(page_counts) - {"Cancel", CANCELLATION_PAGE})
    compact_names = {
        page: re.sub(r"\s", "", page, flags=re.ASCII) for page in page_counts
    }
    lowercase_names = [name.encode().lower() for name in compact_names.values()]
    expected = [
        (
            page,
            page_counts[page],
            feature_pages.index(page) if page in feature_pages else None,
            compact_names[page],
            lowercase_names.count(compact_names[page].encode().lower()) > 1,
        )
        for page in page_counts
    ]
    vocabulary_df = page_vocabulary(spark, odd_dir)
    assert_same_rows(vocabulary_df.drop("column_name"), expected)

    column_names = {row.column_name for row in vocabulary_df.collect()}
    assert len(column_names) == len(page_counts)
    assert all(re.fullmatch("page_[a-z0-9_]*", name) for name in column_names)


def test_column_name_does_not_depend_on_other_pages(spark):
    def get_column_names(pages):
        return vocabulary.collect_vocabulary(
            create_local_df(spark, zip(pages), "page string")
        )

    column_names = get_column_names(
        [
            *STANDARD_PAGES,
            *EDGE_CASE_PAGES,
            "Share Song",
            "Share Song\n",
            "Add To Playlist",
        ]
    )
    assert len(set(column_names.values())) == len(column_names)
    assert STANDARD_PAGES.items() <= column_names.items()
    assert get_column_names(["thumbs up", "Next Song"]).items() <= column_names.items()
    assert column_names["Share Song"] == "page_share_song"


def test_features_match_sql_when_vocabulary_exceeds_inline_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("ebbwatch.operators.features.MAX_INLINE_PAGES", 2)
    assert_matches_sql(user_features(spark, odd_dir), odd_dir, USER_FEATURES_SQL)
    assert_matches_sql(
        weekly_training_snapshots(spark, odd_dir), odd_dir, WEEKLY_SNAPSHOTS_SQL
    )


def test_exceeding_page_limit_fails_before_modifying_outputs(spark, tmp_path):
    outputs = EtlOutputs.under(str(tmp_path))
    write_outputs(make_events_df(spark, LOG[:1]), outputs)
    files_before = snapshot_files(tmp_path)
    with settings(spark, {vocabulary.MAX_PAGES_SETTING: "2"}), pytest.raises(
        RowLimitExceededError
    ):
        write_outputs(make_events_df(spark, LOG), outputs)
    assert snapshot_files(tmp_path) == files_before
