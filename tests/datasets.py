"""Small test datasets. All users, song titles and malformed lines are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.times import DAY_MS, HOUR_MS
from ebbwatch.operators.events import clean_events
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.parsing import JSON_FIELDS
from ebbwatch.runtime import create_local_df
from ebbwatch.schemas import PROFILE_FEATURES, STANDARD_PAGES
from ebbwatch.sources.feature_tables import CSV_HEADER
from ebbwatch.sources.tables import LOG_SCHEMA, TABLE_SCHEMAS

START = datetime(2024, 3, 4, tzinfo=UTC)
START_MS = int(START.timestamp() * 1000)
CANCELLATION_PAGE = "Cancellation Confirmation"
FEATURES = [*PROFILE_FEATURES, *STANDARD_PAGES.values()]
HEADER = ",".join(CSV_HEADER.values())

ACCENTED_CHARACTERS = [
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a ",
    'say "hi", ok',
    "two\nlines",
    "back\\slash",
    *ACCENTED_CHARACTERS,
]
# These two characters sort in opposite orders by UTF-16 code unit and by code point.
WIDE_CHARACTERS = ["\N{MUSICAL NOTE}", "\N{FULLWIDTH TILDE}"]
EDGE_CASE_PAGES = [
    *EDGE_CASE_STRINGS,
    "thumbs up",
    "ThumbsUp",
    "Next Song",
    "a.b",
    "`",
    *WIDE_CHARACTERS,
]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Event(NamedTuple):
    user_id: str | None = "1"
    session_id: int | None = 1
    ts_ms: int | None = START_MS
    page: str | None = "Home"
    level: str | None = "free"
    gender: str | None = "F"
    song: str | None = None
    length: float | None = None
    received_at: datetime = START

    def as_json(self) -> str:
        return json.dumps(
            {field: getattr(self, name) for name, field in JSON_FIELDS.items()}
        )


def make_log_df(spark: SparkSession, rows: Iterable[Event]) -> DataFrame:
    return create_local_df(spark, rows, LOG_SCHEMA)


def make_events_df(spark: SparkSession, rows: Iterable[Event]) -> DataFrame:
    return clean_events(make_log_df(spark, rows))


def make_feature_table(spark: SparkSession, users: Iterable[tuple]) -> FeatureTable:
    return FeatureTable(
        create_local_df(spark, users, TABLE_SCHEMAS["user_history"]), STANDARD_PAGES
    )


def write_dataset(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each table as three Parquet files. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = [column.split() for column in ddl.replace("`", "").split(",")]
        schema = pa.schema(
            [(field, ARROW_TYPES[sql_type]) for field, sql_type in fields]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(records[part::3], schema), path / f"{part}.parquet"
            )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates, special characters and skewed keys."""
    rng = Random(1)
    listen_log = make_edge_case_log(
        rng, rows=900, first_day=0, days=56, pages=["About"]
    )
    fresh_log = make_edge_case_log(
        rng, rows=300, first_day=54, days=16, pages=["Lyrics", "Share Song"]
    )
    # Duplicate old events. Most have a later received_at than the original, some an earlier one.
    fresh_log += [
        event._replace(
            received_at=event.received_at + timedelta(days=rng.choice([-1, 9, 60]))
        )
        for event in rng.sample(listen_log, 40)
    ]
    return {
        "listen_log": listen_log,
        "fresh_log": fresh_log,
        "log_lines": _make_edge_case_log_lines(rng),
        "user_history": make_user_history(rng, users=120),
        "feature_lines": _make_edge_case_feature_lines(rng),
        "score_log": _make_edge_case_scores(rng),
        "model_weights": _make_edge_case_weights(rng),
        "model_nodes": _make_edge_case_tree_nodes(rng),
    }


def make_edge_case_log(
    rng: Random, rows: int, first_day: int, days: int, pages: list[str]
) -> list[Event]:
    numeric_ids = [str(i + first_day // 9) for i in range(30)]
    user_ids = [None, *EDGE_CASE_STRINGS[:5], "007", "7", *numeric_ids]
    funnel_pages = [
        "Upgrade",
        "Submit Upgrade",
        "Downgrade",
        "Submit Downgrade",
        "Cancel",
    ]
    pages = [
        None,
        *pages,
        *EDGE_CASE_PAGES,
        *funnel_pages * 2,
        "Thumbs Up",
        "Home",
        CANCELLATION_PAGE,
    ]
    hours = [
        (first_day + rng.randrange(days)) * 24 + rng.choice([0, 23]) for _ in range(9)
    ]

    def make_event() -> Event:
        is_hot_user = rng.random() < 1 / 3
        offset_ms = rng.choice(hours) * HOUR_MS + rng.choice(
            [-1, 0, 0, 999, 1000, HOUR_MS]
        )
        ts_ms = rng.choices(
            [START_MS + offset_ms, None, -1, START_MS // 1000], [60, 3, 1, 1]
        )[0]
        is_play = rng.random() < 0.4
        delay_ms = rng.choice([0, HOUR_MS, HOUR_MS + 1, 8 * DAY_MS])
        return Event(
            user_id="shared" if is_hot_user else rng.choice(user_ids),
            session_id=rng.choices([1, 2, 3, None], [12, 4, 4, 1])[0],
            ts_ms=ts_ms,
            page="NextSong" if is_play else rng.choice(pages),
            level=rng.choices(["free", "paid", "Paid", "", None], [12, 12, 1, 1, 1])[0],
            gender=rng.choices(["F", "M", "x", None], [1, 6, 20, 20])[0],
            song=(
                rng.choice([None, *EDGE_CASE_STRINGS, *ascii_lowercase])
                if is_play
                else None
            ),
            length=(
                rng.choice([None, 0.0, 200.25, rng.uniform(1, 900)])
                if is_play
                else None
            ),
            received_at=START + timedelta(milliseconds=offset_ms + delay_ms),
        )

    events = [make_event() for _ in range(rows)]
    null_field_events = [
        Event(f"timeless{first_day}", ts_ms=None, page=CANCELLATION_PAGE),
        Event(f"pageless{first_day}", page=None, gender=None),
        Event(f"sessionless{first_day}", session_id=None, page=CANCELLATION_PAGE),
    ]
    repeated_event = Event("shared", page="NextSong", song="a", length=1.5)
    return (
        events
        + rng.sample(events, rows // 10)
        + null_field_events
        + [repeated_event] * (rows // 3)
    )


def _make_edge_case_log_lines(rng: Random) -> list[tuple]:
    edge_case_lines = [
        "",
        " \t",
        "queue full",
        "null",
        '[{"userId": "1", "sessionId": 1}]',
        '{"userId": "1", "sessionId": 1',
        '{"userId": "1", "sessionId": 1} and more',
        '{"userId": "1", "sessionId": "1"}',
        '{"userId": 1.0, "sessionId": 1}',
        '{"userId": "1", "sessionId": 1, "page": 7, "extra": [1]}',
        '{"userId": 12, "sessionId": 1, "length": 3, "extra": {"page": 1}}',
        ' {"flag": true, "nothing": null, "Page": 1e3} ',
        "{}",
    ]
    lines = [
        event.as_json() for event in make_edge_case_log(rng, 300, 0, 56, [])
    ] + edge_case_lines * 2
    rng.shuffle(lines)
    return [(f"log-{min(n % 5, 2)}.json", n + 1, line) for n, line in enumerate(lines)]


def make_user_history(
    rng: Random, users: int, churn_share: float = 0.25
) -> list[tuple]:
    """Generate labelled users. Churners have more thumbs-down events; ``page_about`` is constant."""

    def make_user(index: int) -> tuple:
        churn = int(rng.random() < churn_share)
        listening_stats = [
            rng.uniform(200, 300),
            400.5,
            rng.uniform(9, 99),
            rng.randrange(50),
        ]
        page_counts = {column: rng.randrange(4) for column in STANDARD_PAGES.values()}
        page_counts |= {
            "page_about": 3,
            "page_thumbs_down": rng.randrange(8) + 6 * churn,
        }
        return (
            str(index).zfill(rng.randrange(5)),
            churn,
            rng.randrange(3),
            rng.randrange(3),
            *([None] * 4 if rng.random() < 0.1 else listening_stats),
            rng.randrange(1, 9),
            *page_counts.values(),
        )

    return [make_user(i) for i in range(users)]


def _make_edge_case_feature_lines(rng: Random) -> list[tuple]:
    def make_line(pages: int) -> str:
        values = rng.choices(
            ["", "0", "3", "-1.5", "+2e1"], k=len(PROFILE_FEATURES) + pages
        )
        return ",".join([f"0{rng.randrange(40)}", rng.choice("01"), *values])

    profile = ",1" * len(PROFILE_FEATURES)
    valid_lines = [f"{HEADER},Home,About", *[make_line(2) for _ in range(40)]]
    invalid_lines = [
        "",
        valid_lines[0],
        make_line(1),
        make_line(3),
        f",1{profile},1,1",
        f"1,2{profile},1,1",
    ]
    files = {
        "a.csv": [
            *valid_lines,
            valid_lines[1],
            *invalid_lines,
            f"1,1{profile},n/a,1",
            f"1,1{profile},NaN,1",
        ],
        "b c.csv": [f"{HEADER},home,Radio,Home", *[make_line(3) for _ in range(20)]],
        "only-header.csv": [f"{HEADER},Lyrics"],
        "no-header.csv": [make_line(2), f"{HEADER},Home,Hidden", make_line(2)],
        "twice.csv": [f"{HEADER},Twin,Twin", make_line(2)],
    }
    return [
        (name, n, line) for name in files for n, line in enumerate(files[name], start=1)
    ]


def _make_edge_case_scores(rng: Random) -> list[tuple]:
    def make_score(model: str, probability: float | None, label: int | None) -> tuple:
        prediction = None if probability is None else int(probability > 0.5)
        return str(rng.randrange(30)), model, probability, prediction, label

    rows = []
    for _ in range(150):
        churn_probability = rng.random()
        label = rng.choices([int(rng.random() < churn_probability), None], [15, 1])[0]
        rows += [
            make_score("smooth", churn_probability, label),
            make_score(
                "steps", rng.choice([None, 0.0, 0.07, 0.29, 0.5, 0.57, 1.0]), label
            ),
            make_score("constant", 0.2, label),
        ]
    single_class_rows = [
        make_score("no churners", 0.9, 0),
        make_score("only churners", 0.1, 1),
    ] * 3
    return [
        *rows,
        *single_class_rows,
        make_score("unlabelled", 0.5, None),
        *[make_score("smooth", 0.6, 1)] * 90,
    ]


def _make_edge_case_weights(rng: Random) -> list[tuple]:
    return [
        *[
            ("full", name, rng.uniform(-0.01, 0.01))
            for name in ["intercept", *FEATURES]
        ],
        ("tied", "page_home", 0.5),
        ("tied", "page_help", 0.5),
        ("tied", "page_lyrics", 9.0),
        ("flat", "intercept", 0.0),
        ("steep", "session_count", -900.0),
    ]


def _make_edge_case_tree_nodes(rng: Random) -> list[tuple]:
    """Generate trees with missing children or roots, unknown features and incomplete splits."""
    features = [*FEATURES, "page_radio", None]
    thresholds = [-1.0, 0.0, 1.0, 1.0, 2.0, 2.5, None]
    forest_nodes = [
        (
            "forest",
            tree,
            node,
            rng.choice(features),
            rng.choice(thresholds),
            rng.random(),
        )
        for tree in range(8)
        for node in range(1, 32)
        if rng.random() < 0.9
    ]
    return [
        *forest_nodes,
        ("stump", 0, 1, None, None, 0.5),
        ("rootless", 0, 2, None, None, 0.9),
    ]
