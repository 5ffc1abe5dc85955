from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ebbwatch.llm import queries
from ebbwatch.runtime import create_local_df
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    edit_words,
    generate_text,
    add_conflicting_columns,
    split_words,
)

CLEAN_DOCUMENTS = [(i, generate_text(i, 80), "abc"[i % 3]) for i in range(90)]
# "Grumbleweed" is a made-up toxic term used only for testing.
TOXIC_DOCUMENTS = [
    (i, f"{generate_text(i, 80)} grumbleweed", "a") for i in range(100, 140)
]
EXACT_DUPLICATES = [
    (200, f"{CLEAN_DOCUMENTS[0][1]}  ", "a"),
    (201, CLEAN_DOCUMENTS[1][1], "b"),
]
NEAR_DUPLICATES = [(300, edit_words(CLEAN_DOCUMENTS[2][1], [40]), "c")]
ROWS = (
    CLEAN_DOCUMENTS
    + TOXIC_DOCUMENTS
    + EXACT_DUPLICATES
    + NEAR_DUPLICATES
    + EDGE_CASE_DOCUMENTS
)


@pytest.fixture(scope="module")
def folder(_session, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    add_conflicting_columns(documents(_session, ROWS)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (row[0], 1, int(row in TOXIC_DOCUMENTS))
        for row in CLEAN_DOCUMENTS[10:] + TOXIC_DOCUMENTS[10:]
    ]
    labels = create_local_df(_session, labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_each_stage_consumes_previous_stage_output(
    spark, folder, library_ids, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == queries.read_corpus_table(spark, folder).columns
            stage_inputs[name] = collect_rows(docs.select("doc_id", "text"))
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    chunks = corpus_pipeline.run(spark, folder).toArrow().to_pylist()

    doc_id_counts = [
        Counter(doc_id for doc_id, _ in rows) for rows in stage_inputs.values()
    ]
    raw, non_toxic, exact_deduped, near_deduped, mixed = doc_id_counts
    assert sorted(raw - non_toxic) == [row[0] for row in TOXIC_DOCUMENTS]
    assert non_toxic - exact_deduped == Counter([0, 201, 901, 902, 907, None, None])
    assert exact_deduped - near_deduped == Counter([300, 905])
    assert (
        set(mixed) <= set(near_deduped) - {903}
        and max(Counter(stage_inputs["packing"]).values()) == 2
    )
    assert all(split_words(text) for _, text in stage_inputs["packing"])
    token_counts = Counter(
        np.frombuffer(b"".join(chunk["token_ids"] for chunk in chunks), "<u4").tolist()
    )
    assert token_counts == Counter(
        t for _, text in stage_inputs["packing"] for t in [*library_ids(text), 1]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert (
        collect_rows(
            dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), folder)
        )
        == []
    )
