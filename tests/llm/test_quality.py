from collections import Counter

from pyspark.sql.functions import col

from ebbwatch.llm import queries
from ebbwatch.llm.quality import STATISTICS, LineRules, clean_lines, evaluate_quality
from ebbwatch.runtime import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    num_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        num_repeated_words,
        base_failed,
    )


def test_line_rules_report_expected_failure(spark):
    lines = [
        ("A plain sentence.", None),
        ("Of.", None),
        ('She said: "Stop!"\r', None),
        (" \t", None),
        ("One sentence ends here. Then a long line trails off in an address", None),
        (f"{generate_text(1, 60)} Their privacy policy is poor.", None),
        ("Home | News | Sport | Weather.", "navigation"),
        ("« Read more »", "navigation"),
        ("All rights reserved.", "boilerplate"),
        ("This site uses Cookies.", "boilerplate"),
        ("a heading without an end", "punctuation"),
        ("BUY!! NOW!! CHEAP$$$ today.", "punctuation"),
    ]
    lines_df = create_local_df(spark, lines, "line string, rule string")
    assert_same_rows(lines_df.select("line", LineRules().failure(col("line"))), lines)


def test_removes_failing_lines_and_rejects_documents_above_loss_threshold(spark):
    texts = ["Home\nFirst.\n\nSecond one.\nmenu", "Short.\nHome", "Tiny.\nHome", None]
    rows = enumerate(texts, start=1)
    assert_same_rows(
        clean_lines(documents(spark, rows)).select(
            "doc_id", "clean_text", "removed_lines.navigation", "lost_share", "accepted"
        ),
        [
            (1, "First.\n\nSecond one.", 2, 8 / 25, True),
            (2, "Short.", 1, 0.4, True),
            (3, "Tiny.", 1, 4 / 9, False),
            (4, "", 0, 0.0, False),
        ],
    )


def test_edge_case_metrics_match_reference(spark):
    texts = ["a a a a", "a b c\n \na b c\n \n#a <b>", "a b", "c a b c"]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    quality_df = evaluate_quality(add_conflicting_columns(documents(spark, rows, 1)))
    assert_conflicting_columns_preserved(quality_df, "kept", "n_words")
    assert_same_rows(
        quality_df.select("doc_id", *STATISTICS, "base_failed"),
        [reference_quality_metrics(*row[:2]) for row in rows],
    )
    assert collect_rows(evaluate_quality(documents(spark, []))) == []


def test_query_matches_labels_without_shuffle(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(quality_df)
    docs = collect_rows(queries.read_corpus_table(spark, sample_dir))
    assert_same_rows(
        quality_df.drop("kept", "lost_share"),
        [reference_quality_metrics(*row[:2]) for row in docs],
    )

    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    labelled_pdf = quality_df.join(labels_df, "doc_id").toPandas()
    assert not labelled_pdf.kept[labelled_pdf.base_failed].any()
    pass_rates = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
