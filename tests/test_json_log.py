"""Test raw log parsing against Python's JSON parser. All input lines are synthetic."""

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ebbwatch.jobs.ingest import ingest_log
from ebbwatch.operators.audits import infer_schema
from ebbwatch.operators.parsing import JSON_FIELDS, parse_lines, select_parsed_events
from ebbwatch.runtime import create_local_df
from ebbwatch.sources.json_log import read_log, write_log
from tests.datasets import EDGE_CASE_STRINGS, Event, make_log_df
from tests.helpers import assert_same_rows, get_physical_plan

JSON_KEY_FIELDS = '"userId": "1", "sessionId": 2'
UNICODE_ESCAPED_QUOTE = "\\u0022"

LINES_BY_STATUS = {
    "blank": ["", " \t "],
    "malformed": [
        "\N{NO-BREAK SPACE}",
        "7",
        "null",
        '"text"',
        "[]",
        f"[{{{JSON_KEY_FIELDS}}}]",
        f"{{{JSON_KEY_FIELDS}",
        f"{{{JSON_KEY_FIELDS},}}",
        f"{{{JSON_KEY_FIELDS}}},",
        f"{{{JSON_KEY_FIELDS}}} trailing",
        f"{{{JSON_KEY_FIELDS}}}{{{JSON_KEY_FIELDS}}}",
        f"{{{JSON_KEY_FIELDS}}}, {{{JSON_KEY_FIELDS}}}",
        f'{{{JSON_KEY_FIELDS}}}, {{"end": "end"}}]}}',
        f'{{{JSON_KEY_FIELDS}}}], "items": [{{{JSON_KEY_FIELDS}}}',
        "{'userId': '1', 'sessionId': 2}",
        f'{{{JSON_KEY_FIELDS}, "length": NaN}}',
        f'{{{JSON_KEY_FIELDS}, "ts": 012}}',
        f'{{{JSON_KEY_FIELDS}, "song": "raw\ttab"}}',
        f'{{{JSON_KEY_FIELDS}, "song": "bad \\x escape"}}',
        f'{{{JSON_KEY_FIELDS}, "other": "bad \\x escape"}}',
        f'{{{JSON_KEY_FIELDS}, "other": [1,, 2]}}',
        f'{{{JSON_KEY_FIELDS}, "song": "cut off',
    ],
    "mistyped": [
        '{"userId": 1.0}',
        '{"userId": true}',
        '{"sessionId": "2"}',
        '{"sessionId": 2.0}',
        '{"sessionId": 1e2}',
        f'{{"ts": {2**63}}}',
        '{"page": 7}',
        '{"level": ["paid"]}',
        '{"song": {"title": "a"}}',
        '{"length": "3.5"}',
        '{"length": false}',
    ],
    "unkeyed": [
        "{}",
        '{"userId": "", "sessionId": 2}',
        '{"userId": "1", "sessionId": null}',
        '{"userid": "1", "sessionId": 2}',
        f'{{"nested": {{{JSON_KEY_FIELDS}}}}}',
    ],
    "clean": [
        f"\t{{ {JSON_KEY_FIELDS} }} ",
        f'{{"userId": {10**45}, "sessionId": {-(2**63)}, "length": 3}}',
        f'{{{JSON_KEY_FIELDS}, "page": 7, "page": "Home", "other": {{"a": 1, "a": 2}}}}',
        f'{{{JSON_KEY_FIELDS}, "song": "{UNICODE_ESCAPED_QUOTE} \\" \\\\", "damage": 1, "end": 1}}',
    ],
}
ALL_LINES = [line for lines in LINES_BY_STATUS.values() for line in lines]

JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def make_lines_df(spark, lines):
    return create_local_df(spark, zip(lines), "line string")


def event_by_hand(record: dict) -> tuple | None:
    user_id, session_id, ts, *text_fields, length = (
        record.get(field) for field in JSON_FIELDS.values()
    )
    has_valid_types = (
        JSON_TYPE_NAMES[type(user_id)] in ("null", "string", "integer")
        and all(
            n is None or type(n) is int and -(2**63) <= n < 2**63
            for n in (session_id, ts)
        )
        and all(text is None or type(text) is str for text in text_fields)
        and JSON_TYPE_NAMES[type(length)] in ("null", "integer", "decimal")
    )
    if not has_valid_types:
        return None
    user_id = None if user_id is None else str(user_id)
    length = None if length is None else float(length)
    return user_id, session_id, ts, *text_fields, length


def assert_matches_python_json(spark, lines, object_lines):
    records = list(map(json.loads, object_lines))
    parsed_df = select_parsed_events(parse_lines(make_lines_df(spark, lines)))
    assert_same_rows(parsed_df, filter(None, map(event_by_hand, records)))

    type_counts = Counter(
        (name, JSON_TYPE_NAMES[type(record[name])])
        for record in records
        for name in record
    )
    schema_df = infer_schema(make_lines_df(spark, lines)).drop("inferred")
    assert_same_rows(schema_df, [(*key, count) for key, count in type_counts.items()])


def test_parse_lines_assigns_expected_status(spark):
    expected = [
        (line, status) for status, lines in LINES_BY_STATUS.items() for line in lines
    ]
    assert_same_rows(
        parse_lines(make_lines_df(spark, ALL_LINES)).select("line", "status"), expected
    )


def test_edge_case_parsing_matches_python_json(spark):
    object_lines = (
        LINES_BY_STATUS["mistyped"]
        + LINES_BY_STATUS["unkeyed"]
        + LINES_BY_STATUS["clean"]
    )
    assert_matches_python_json(spark, ALL_LINES, object_lines)


texts = st.text(
    st.sampled_from('\\" u02c,{}[]\n') | st.characters(codec="utf-8"), max_size=8
)
json_scalars = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | texts
)
values = (
    json_scalars
    | st.lists(json_scalars, max_size=2)
    | st.dictionaries(texts, json_scalars, max_size=2)
)
json_records = st.dictionaries(
    st.sampled_from(list(JSON_FIELDS.values())) | texts, values, max_size=3
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(json_records, st.booleans()), min_size=60, max_size=60))
def test_random_object_parsing_matches_python_json(spark, samples):
    lines = [
        json.dumps(record, ensure_ascii=ensure_ascii)
        for record, ensure_ascii in samples
    ]
    assert_matches_python_json(spark, lines, lines)


def test_log_round_trips_exactly(spark, tmp_path):
    rows = [
        Event(text, None, -1, text, None, text, text, 1e-7)
        for text in EDGE_CASE_STRINGS
    ]
    write_log(make_log_df(spark, rows), str(tmp_path / "log"))
    log_df = read_log(spark, str(tmp_path / "log"))
    assert_same_rows(log_df, [row[:-1] for row in rows])
    assert get_physical_plan(log_df.where("page = 'Home'")).count("from_json") == 1


def test_ingest_quarantines_raw_lines_and_is_idempotent(spark, tmp_path):
    log_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("log.json", "table", "quarantine")
    )
    (tmp_path / "log.json").write_text("\n".join(ALL_LINES), encoding="utf-8")
    ingest_log(spark, log_path, table_path, quarantine_path)
    events_df = ingest_log(spark, log_path, table_path, quarantine_path)

    assert events_df.count() == len(
        LINES_BY_STATUS["unkeyed"] + LINES_BY_STATUS["clean"]
    )
    invalid_lines = LINES_BY_STATUS["malformed"] + LINES_BY_STATUS["mistyped"]
    assert_same_rows(spark.read.text(quarantine_path), zip(invalid_lines))


def test_ingest_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    (tmp_path / "log.json").write_text("{}")
    with pytest.raises(ValueError, match="overlap"):
        ingest_log(
            spark, str(tmp_path / "log.json"), str(tmp_path), f"{tmp_path}-quarantine"
        )
    assert (tmp_path / "log.json").exists()
