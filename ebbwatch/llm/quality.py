"""Line-level quality filtering: remove failing lines, then reject documents that lose too much."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from ebbwatch.functions.barrier import evaluate_once
from ebbwatch.llm.arrays import (
    rebatch_by_text_size,
    lengths_to_offsets,
    parent_indices,
    split_words,
)
from ebbwatch.llm.columns import WORD, AliasedTable, sanitise_text

RULE_NAMES = ("navigation", "boilerplate", "punctuation")

SYMBOLS = "[#*$%&|<>]"
SENTENCE_END = "[.!?…。！？؟।]"
TERMINAL_PUNCTUATION = rf"(?:{SENTENCE_END}|[:;])[\"'”’»)\]]*+\s*+\z"
REPEATED_SYMBOLS = r"[!?#*$%&@~^=+<>]{2,}+"
MENU_SEPARATOR = r"[|•·›]| [>»/] "

# Menu and UI labels that count as navigation when they make up a whole line.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "log in",
    "login",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "share",
    "print",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "click here",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Rules and thresholds for removing lines and rejecting documents.

    Attributes:
        max_separator_share: Navigation: maximum menu separators per word, given at least two.
        max_notice_chars: Boilerplate: longer lines are treated as prose that mentions a phrase.
        min_open_words: Punctuation: minimum word count for a line without terminal punctuation.
            Such a line must also contain a sentence terminator.
        max_noise_share: Punctuation: maximum symbol runs, such as ``!!`` or ``$$$``, per word.
        max_lost_share: Maximum fraction of a document's characters removed, excluding newlines.
    """

    navigation_phrases: Sequence[str] = NAVIGATION_PHRASES
    max_separator_share: float = 0.2
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    min_open_words: int = 8
    max_noise_share: float = 0.25
    max_lost_share: float = 0.4

    def failure(self, line: Column) -> Column:
        """Return the name of the first rule that a line fails, or null. Blank lines pass."""
        word_count = regexp_count(line, lit(WORD))
        separator_count = regexp_count(line, lit(MENU_SEPARATOR))
        symbol_run_count = regexp_count(line, lit(REPEATED_SYMBOLS))
        is_short = length(line) <= self.max_notice_chars

        is_menu = (separator_count >= 2) & (
            separator_count > word_count * self.max_separator_share
        )
        is_link = is_short & line.rlike(
            rf"(?iU)\A\W*+{_phrase_pattern(self.navigation_phrases)}\W*+\z"
        )
        is_notice = is_short & lower(line).rlike(
            _phrase_pattern(self.boilerplate_phrases)
        )
        is_fragment = ~line.rlike(TERMINAL_PUNCTUATION) & (
            ~line.rlike(SENTENCE_END) | (word_count < self.min_open_words)
        )
        is_noisy = (symbol_run_count > 0) & (
            symbol_run_count > word_count * self.max_noise_share
        )
        return (
            when(~line.rlike(WORD), None)
            .when(is_menu | is_link, "navigation")
            .when(is_notice, "boilerplate")
            .when(is_fragment | is_noisy, "punctuation")
        )


def _phrase_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(re.escape(phrase.lower()) for phrase in phrases) or '(?!)'})"


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove the failing lines of each text, in one pass without a shuffle.

    Adds ``clean_text``, ``removed_lines`` (a count per rule), ``lost_share`` (the fraction of
    characters removed) and ``accepted``. A document is rejected if it exceeds ``max_lost_share`` or
    has no words left, which includes null and empty texts. Rows are evaluated independently,
    regardless of id or length, so duplicates get the same result. Columns named like the outputs
    are overwritten.
    """
    aliased = AliasedTable(docs)
    checked_lines = transform(
        split(sanitise_text(aliased["text"]), "\n"),
        lambda line: struct(line.alias("text"), rules.failure(line).alias("failure")),
    )
    valid_lines = F.filter("lines", lambda line: line["failure"].isNull())["text"]
    valid_chars, total_chars = (
        length(array_join(lines, "")) for lines in (valid_lines, "lines.text")
    )

    def count_failures(rule: str) -> Column:
        return size(F.filter("lines.failure", lambda failure: failure == rule)).alias(
            rule
        )

    outputs = {
        "clean_text": array_join(valid_lines, "\n"),
        "removed_lines": struct(*map(count_failures, RULE_NAMES)),
        "lost_share": coalesce(
            try_divide(total_chars - valid_chars, total_chars), lit(0.0)
        ),
    }
    is_accepted = (col("lost_share") <= rules.max_lost_share) & col("clean_text").rlike(
        WORD
    )
    cleaned = aliased.rows.select(
        "*", evaluate_once(checked_lines.alias("lines"))
    ).withColumns(outputs)
    return aliased.restore(
        cleaned.withColumn("accepted", is_accepted), *outputs, "accepted"
    )


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add document-level text statistics, all 0 for a null text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by
    trigrams that occur more than once).
    """
    aliased = AliasedTable(docs)
    text = sanitise_text(aliased["text"])
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    count_words = arrow_udf(
        _count_words, "n_words long, word_chars long, n_repeat_words long"
    )
    with_stats = aliased.rows.withColumns(
        {
            "words": count_words(text),
            "n_symbols": regexp_count(text, lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
        }
    )
    return aliased.restore(with_stats.select("*", "words.*"), *STATISTICS)


def _count_words(texts: pa.Array) -> pa.Array:
    batches = rebatch_by_text_size([pa.record_batch({"text": texts})], "text")
    return pa.concat_arrays([_word_statistics(batch["text"]) for batch in batches])


def _word_statistics(texts: pa.Array) -> pa.StructArray:
    words, offsets = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    doc_indices = parent_indices(offsets)
    # Build collision-free trigram ids: start from the document index and factorize word by word.
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_ids = doc_indices[starts]
    for step in range(3):
        trigram_ids, _ = pd.factorize(
            trigram_ids * len(word_ids) + word_ids[starts + step]
        )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True

    prefix_sums = {
        "n_words": offsets,
        "word_chars": lengths_to_offsets(pc.utf8_length(words).to_numpy())[offsets],
        "n_repeat_words": lengths_to_offsets(in_repeated_trigram)[offsets],
    }
    return pa.StructArray.from_arrays(
        [np.diff(sums) for sums in prefix_sums.values()], list(prefix_sums)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Apply ``with_text_statistics`` and ``clean_lines``, and flag the documents to keep.

    ``base_failed`` marks texts that were too short or too repetitive before cleaning. The others
    are marked ``kept`` if ``clean_lines`` accepts them.
    """
    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    return clean_lines(with_text_statistics(docs), rules).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & col("accepted")}
    )
