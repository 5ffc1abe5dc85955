"""Small test corpora and helpers for reference implementations. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Output and intermediate column names used by the operators, plus two that require escaping.
CONFLICTING_COLUMNS = (
    "size",
    "key",
    "draw",
    "serial",
    "sender",
    "kept",
    "shard",
    "slot",
    "host",
    "rule",
    "terms",
    "features",
    "lines",
    "words",
    "piece",
    "offset",
    "repeats",
    "target",
    "node",
    "row_key",
    "chunk",
    "_salt",
    "_serial",
    "carried_0",
    "n_words",
    "a.b",
    "`",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "lo", "mi", "nu", "ra", "sé", "ti", "vo", "zu", "an", "er"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def edit_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{tag}x{position}"
    return " ".join(words)


# Covers nulls in every column, empty, blank and very long texts, ties, and duplicate rows and IDs.
EDGE_CASE_DOCUMENTS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\r\n\x0b\x0c", "a"),
    (904, "one", "b"),
    (905, "ONE", "b"),
    (906, generate_text(906, 60_000), "b"),
    (907, generate_text(907, 70), None),
    (907, generate_text(907, 70), None),
    (908, generate_text(908, 70), "é"),
    (908, generate_text(909, 70), "Z"),
    (None, generate_text(910, 70), "a"),
    (911, generate_text(910, 70), "a"),
    (None, None, None),
    (912, "naïve café 😀\x00 x y\n\nÉ", ""),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    padded_rows = [(*row, "a")[:3] for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def add_conflicting_columns(table: DataFrame) -> DataFrame:
    return table.select("*", *[lit("own").alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(
    df: DataFrame, *overwritten_columns: str
) -> None:
    arrow_table = df.toArrow()
    assert len(set(df.columns)) == len(df.columns)
    for name in set(CONFLICTING_COLUMNS) - set(overwritten_columns):
        assert set(arrow_table[name].to_pylist()) == {"own"}, name
