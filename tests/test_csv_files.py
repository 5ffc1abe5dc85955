"""Tests for reading and writing CSV, using synthetic files and malformed lines."""

import pytest
from py4j.protocol import Py4JJavaError

from ebbwatch.filesystem import replacing
from ebbwatch.jobs.ingest import ingest_feature_files
from ebbwatch.operators.features import build_features
from ebbwatch.runtime import create_local_df, store_table
from ebbwatch.sources import feature_tables
from ebbwatch.sources.archive import restore_csv_files
from ebbwatch.sources.csv_files import read_csv, write_csv
from ebbwatch.sources.feature_files import read_feature_files
from ebbwatch.sources.tables import ARCHIVE_SCHEMA
from tests.datasets import (
    HEADER,
    EDGE_CASE_PAGES,
    EDGE_CASE_STRINGS,
    Event,
    make_events_df,
)
from tests.helpers import SimulatedCrash, assert_same_rows, settings

PROFILE_CSV_VALUES = "0,1,2.5,3,1,4,5"


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\N",
        "null",
        "#note",
        "\r",
        "a\r\nb",
        "\t",
        "007",
    ]
    texts += ["\uffff", "\uffff\uffff", "\uffff\n", "a\uffff"]
    rows = [(text, 1 / 3, text) for text in texts] + [(None, None, None)]
    schema = "first string, number double, last string"
    write_csv(create_local_df(spark, rows, schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), rows)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_unrelated_table_is_preserved_and_failed_write_can_be_retried(spark, tmp_path):
    unrelated_path = str(tmp_path / "foreign")
    output_path = str(tmp_path / "own")
    spark.range(3).write.parquet(unrelated_path)
    with pytest.raises(FileExistsError):
        store_table(spark.range(1), unrelated_path)
    assert spark.read.parquet(unrelated_path).count() == 3

    with pytest.raises(SimulatedCrash), replacing(spark, output_path):
        spark.range(3).write.parquet(output_path)
        raise SimulatedCrash
    assert store_table(spark.range(1), output_path).count() == 1
    assert sorted(path.name for path in tmp_path.iterdir()) == ["foreign", "own"]


def test_feature_csv_is_self_describing_with_edge_case_ids_and_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_tables, "CELLS_PER_FILE", 100)
    names = [
        *EDGE_CASE_PAGES,
        "Thumbs Up",
        "churn",
        '"quoted"',
        "\uffff",
        "\uffffn",
        "a\r",
        HEADER,
    ]
    events = [Event(f"{name}0", page=name) for name in names]
    events += [Event(name or "007") for name in names]
    table = build_features(make_events_df(spark, events))
    path = f"{tmp_path}/csv"
    copy_path = f"{tmp_path}/copy"
    feature_tables.write_feature_csv(table, path)
    feature_tables.copy_feature_csv(spark, path, copy_path)
    assert len(list(tmp_path.glob("copy/part-*"))) > 5

    assert_same_rows(
        feature_tables.read_feature_table(spark, path).wide(), table.wide()
    )
    parsed_table, rejected_df = read_feature_files(spark, copy_path)
    assert parsed_table.pages == table.pages and rejected_df.isEmpty()
    assert_same_rows(
        parsed_table.wide(), table.wide().to(parsed_table.wide().schema.toNullable())
    )


def test_read_csv_fails_on_header_schema_mismatch(spark, tmp_path):
    write_csv(create_local_df(spark, [(0, 5)], "churn int, count int"), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="does not conform"):
        read_csv(spark, str(tmp_path), "churn int, level string").collect()


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path):
    header = f"{HEADER},Home"
    expected_reasons = {
        header: "repeated header",
        "": "blank line",
        f"1,0,{PROFILE_CSV_VALUES}": "wrong number of cells",
        f",0,{PROFILE_CSV_VALUES},1": "no user id",
        f"1,1.0,{PROFILE_CSV_VALUES},1": "label is not 0 or 1",
        f"1,0,{PROFILE_CSV_VALUES},Infinity": "cell is not a number",
        f"1,0,{PROFILE_CSV_VALUES},1d": "cell is not a number",
        f"1,0,{PROFILE_CSV_VALUES}, 1": "cell is not a number",
    }
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        "\n".join([header, f"007,1,{PROFILE_CSV_VALUES},", *expected_reasons])
    )
    (input_dir / "bad.csv").write_text("id,label\n1,0")

    quarantine_path = str(tmp_path / "quarantine")
    table = ingest_feature_files(
        spark, str(input_dir), str(tmp_path / "table"), quarantine_path
    )

    assert_same_rows(table.rows, [("007", 1, 0.0, 1.0, 2.5, 3.0, 1.0, 4.0, 5.0, None)])
    expected_reasons |= dict.fromkeys(
        ["id,label", "1,0"], "file without a valid header"
    )
    assert_same_rows(
        spark.read.json(quarantine_path).select("line", "reason"),
        expected_reasons.items(),
    )


def test_file_split_across_partitions_is_parsed_with_its_own_header(
    spark, at_scale, tmp_path
):
    for name, pages in {"a": "Home,Help", "b": "Help,Home"}.items():
        lines = [f"{name},0,{PROFILE_CSV_VALUES},{n},-1" for n in range(200)]
        (tmp_path / f"{name}.csv").write_text("\n".join([f"{HEADER},{pages}", *lines]))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        table = read_feature_files(spark, str(tmp_path)).table
        expected = [
            row
            for n in range(200)
            for row in [("a", -1.0, n + 0.0), ("b", n + 0.0, -1.0)]
        ]
        assert_same_rows(
            table.rows.select("user_id", "page_help", "page_home"), expected
        )


def test_large_archived_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines = ["header", *[f"row {n}" for n in range(2, 9)]]
    archive_rows = [("a.csv", n, line) for n, line in enumerate(lines, start=1)][::-1]
    restore_csv_files(
        create_local_df(spark, archive_rows, ARCHIVE_SCHEMA), str(tmp_path / "out"), 4
    )

    parts = [
        path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*.txt"))
    ]
    assert [part[0] for part in parts] == ["header"] * 3
    assert [line for part in parts for line in part[1:]] == lines[1:]
