from collections import Counter

import pytest

from ebbwatch.llm import mixing, queries
from ebbwatch.llm.mixing import cyclic_weights, allocate_targets, mix_sources, plan_mix
from ebbwatch.runtime import create_local_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
    split_words,
)

WEIGHT_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("epochs", "targets"),
    [
        # 1,650 words: the first source is capped immediately, the second only after redistribution.
        (1.5, [100, 500, 1050, 0]),
        (0.08, [55, 22, 11, 0]),
        (3.0, [100, 500, 1400, 0]),
    ],
)
def test_redistributes_excess_weight_until_no_source_exceeds_cap(
    spark, epochs, targets
):
    sources = [(50, 5.0), (250, 2.0), (700, 1.0), (100, 0.0)]
    allocated_df = allocate_targets(
        create_local_df(spark, sources, "source_size long, weight double"), epochs, 2
    )
    assert_same_rows(
        allocated_df, [(*row, float(target)) for row, target in zip(sources, targets)]
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    assert_same_rows(
        cyclic_weights(documents(spark, EDGE_CASE_DOCUMENTS), (5, 2, 1)),
        [("", 5.0), ("Z", 2.0), ("a", 1.0), ("b", 5.0), ("é", 2.0), (None, 1.0)],
    )


def test_large_sources_meet_targets_regardless_of_partitioning(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(mixing, "LOT_SIZE", 30)
    rows = [
        (i, "w " * (i % 17 + 1), ["hot", "hot", None, "cold"][i % 4])
        for i in range(1200)
    ]
    weights_df = create_local_df(
        spark, [("hot", 1.0), (None, 1.2), ("cold", 0.3)], WEIGHT_SCHEMA
    )
    plan_df = plan_mix(documents(spark, rows, 7), weights_df, 0.9, 2)
    plan_pdf = plan_df.toPandas().fillna({"source": "none"})
    for _, group in plan_pdf.groupby("source"):
        assert abs((group["size"] * group.repeats).sum() - group.target.iloc[0]) <= 17
        assert group.repeats.max() - group.repeats.min() == 1
    assert_same_rows(
        plan_df, plan_mix(documents(spark, rows[::-1], 1), weights_df, 0.9, 2)
    )


def test_mix_upsamples_edge_case_rows_and_preserves_columns(spark):
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    weights_df = create_local_df(
        spark, [("a", 1.0), ("b", 1.0), (None, 1.0), ("é", None)], WEIGHT_SCHEMA
    )
    mixed_df = mix_sources(docs_df, weights_df, 3, 2)
    assert mixed_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(mixed_df)
    eligible_rows = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if split_words(row[1]) and row[2] in ("a", "b", None)
    ]
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), eligible_rows * 2)


def test_query_allocates_one_and_a_half_epochs(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    docs = collect_rows(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    assert Counter(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        (i, len(split_words(t))): 1 for i, t in docs
    }
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    sources_pdf = mix_pdf.groupby(
        ["source", "source_size", "target"], as_index=False
    ).sum()
    assert (sources_pdf["size"] == sources_pdf.source_size).all()
    assert sources_pdf.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert sources_pdf.taken.tolist() == pytest.approx(
        sources_pdf.target.tolist(), rel=0.02
    )
