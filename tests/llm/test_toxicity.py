import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, concat_ws, lit, when

from ebbwatch.llm import queries, toxicity
from ebbwatch.llm.logistic import SparseMatrix, fit_logistic
from ebbwatch.llm.terms import features, hashed_terms, stack_term_counts, term_counts
from ebbwatch.llm.toxicity import ClassifierChain, TrainingConfig, fit_chain
from ebbwatch.runtime import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, roc_auc, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, insult int, toxic int"
FAST_TRAINING_CONFIG = TrainingConfig(folds=2, iterations=15)


@pytest.fixture(scope="module")
def chain(_session) -> ClassifierChain:
    # "Grumbleweed" is a synthetic insult.
    rows = [
        (i, generate_text(i, 20) + " Grumbleweed," * (i % 4 == 0)) for i in range(200)
    ]
    labels = [
        (i, int(i % 4 == 0), int(i % 4 == 0) if i < 150 else None) for i in range(200)
    ]
    labels += [(0, 0, 0), (None, 1, 1), (5000, 1, 1), (901, None, None)]
    docs = add_conflicting_columns(documents(_session, rows + EDGE_CASE_DOCUMENTS))
    return fit_chain(
        docs,
        create_local_df(_session, labels, LABEL_SCHEMA),
        ["insult", "toxic"],
        FAST_TRAINING_CONFIG,
    )


def test_downstream_model_uses_upstream_probability(spark):
    """The last of 20 synthetic insults never appears in a document with a toxicity label."""
    insults = [letter + "qx" for letter in "abcdefghijklmnopqrst"]
    rows = [
        (i, f"{generate_text(0, 300)} {i} {insults[i % 20] * (i < 200)}")
        for i in range(400)
    ]
    labels = [
        (i, int(i < 200), None if 19 <= i < 200 else int(i < 19)) for i in range(400)
    ]
    docs = documents(spark, rows)
    labels = create_local_df(spark, labels, LABEL_SCHEMA)
    chain = fit_chain(docs, labels, ["insult", "toxic"], FAST_TRAINING_CONFIG)
    assert_same_rows(
        chain.drop_flagged(docs, "toxic").select("doc_id"), zip(range(200, 400))
    )
    insult_model, toxic_model = chain.links.values()
    assert len(insult_model.weights) == 1 + 2 * len(insult_model.vocabulary)
    assert len(toxic_model.weights) == 1 + 2 * len(toxic_model.vocabulary) + 1
    assert toxic_model.weights[-1] > 0.5


def test_learns_every_insult_in_large_vocabulary(spark):
    # Each of the 2,197 synthetic three-letter insults appears in four labelled documents.
    insults = ["".join(letters) for letters in product("bcdfghjkqvwxz", repeat=3)]
    words = insults * 4 + [""] * 20_000
    docs = documents(spark, [(i, f"note {i} {word}") for i, word in enumerate(words)])
    labels = [(i, None, int(bool(word))) for i, word in enumerate(words)]
    model = fit_chain(
        docs,
        create_local_df(spark, labels, LABEL_SCHEMA),
        ["toxic"],
        FAST_TRAINING_CONFIG,
    )
    unseen_docs = documents(spark, enumerate(f"note {word}" for word in ["", *insults]))
    assert_same_rows(model.drop_flagged(unseen_docs, "toxic").select("doc_id"), [(0,)])


def test_training_on_long_texts_uses_bounded_memory(spark, monkeypatch, tmp_path):
    """Peak traced memory per task stays below 100 MB when training on 4.4 million terms."""
    # Every other document contains all of the synthetic three-letter insults.
    insults = " ".join(
        "".join(letters) for letters in product("bcdfghjkqvwxz", repeat=3)
    )
    labels = spark.range(4000).select(
        col("id").alias("doc_id"), (col("id") % 2).alias("toxic")
    )
    text = concat_ws(" ", lit("note"), "doc_id", when(col("toxic") == 1, insults))
    docs = labels.withColumn("text", text)
    map_in_arrow = type(labels).mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def record_peak_memory(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, record_peak_memory, schema)

    monkeypatch.setattr(type(labels), "mapInArrow", traced_map_in_arrow)
    model = fit_chain(docs, labels, ["toxic"], TrainingConfig(iterations=2))
    assert max(int(peak_file.name) for peak_file in tmp_path.iterdir()) < 100e6
    filtered_df = model.drop_flagged(docs.where(col("doc_id") < 10), "toxic")
    assert_same_rows(filtered_df.select("doc_id"), zip(range(0, 10, 2)))


@pytest.mark.parametrize(("height", "repeats"), [(9, 2), (300, 256), (70_000, 70_000)])
def test_batched_sparse_features_match_dense_features(height, repeats):
    texts = [[i % 3, 4, 0][: i % 4] for i in range(height - 1)] + [[1] * repeats]
    term_indices = pa.array(texts, pa.list_(pa.int32()))
    rng = np.random.default_rng(0)
    scale, upstream_probs = rng.random((2, height))
    counts = np.array([[text.count(term) for term in range(5)] for text in texts])
    dense = np.column_stack(
        [counts > 0, counts * scale[:, None], upstream_probs]
    ).astype(np.float32)

    batch_size = height // 4
    doc_freqs = (counts > 0).sum(axis=0)
    batches = [
        term_counts(term_indices.slice(start, batch_size), 5)
        for start in range(0, height, batch_size)
    ]
    matrix = features(
        stack_term_counts(batches, height, doc_freqs), pa.array(scale), [upstream_probs]
    )
    for start, end in [(0, 11), (1, 2), (3, 4), (4, 7), (6, 7), (10, 11)]:
        columns, rows = np.nonzero(dense[:, start:end].T)
        assert np.array_equal(
            matrix.columns(start, end), (rows, dense[rows, start + columns])
        )
    weights = rng.normal(size=12)
    assert np.allclose(
        matrix.margins(weights), weights[0] + dense @ weights[1:], rtol=1e-12
    )
    with pytest.raises(ValueError, match="do not add up"):
        stack_term_counts(batches[:-1], height, doc_freqs)


def test_logistic_solver_matches_spark_ml(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(200, 4))
    labels = (values @ [2, -1, 0, 0] + rng.logistic(size=200) > 1).astype(float)
    matrix = SparseMatrix(
        200, np.arange(5) * 200, np.tile(np.arange(200), 4), values.T.ravel()
    )
    train_df = create_local_df(
        spark, zip(labels, values.tolist()), "label double, x array<double>"
    )
    regression = LogisticRegression(
        regParam=10 / 200, elasticNetParam=0.8, standardization=False
    )
    model = regression.fit(
        train_df.coalesce(1).withColumn("features", array_to_vector("x"))
    )
    expected = [model.intercept, *model.coefficients.toArray()]
    assert fit_logistic(matrix, labels, l1=8, l2=2, steps=10) == pytest.approx(
        expected, abs=1e-3
    )


def test_terms_are_distinct_words_symbols_and_prefixes():
    texts = ["Abcdef, abcdef! 12", "ABCDEX", "abc", "", "“é́”"]
    long, same_prefix, short, empty, quoted = hashed_terms(pa.array(texts))[
        "terms"
    ].to_pylist()
    assert list(map(len, [long, same_prefix, short, empty, quoted])) == [4, 3, 1, 0, 3]
    assert len(set(long) & set(same_prefix)) == 2 and not set(long) & set(short)


def test_edge_case_documents_are_scored_without_truncation(spark, chain):
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 " * 100_000 + "GRUMBLEWEED")])
    )
    scored_df = chain.score(docs)
    assert_conflicting_columns_preserved(scored_df)
    assert (
        scored_df.where(col("toxic_probability").between(0, 1)).count()
        == len(EDGE_CASE_DOCUMENTS) + 1
    )
    filtered_df = chain.drop_flagged(docs, "toxic")
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "source"), EDGE_CASE_DOCUMENTS
    )


def test_save_and_load_preserves_scores(spark, chain, tmp_path):
    chain.save(spark, str(tmp_path / "chain"))
    docs = documents(spark, [(1, "grumbleweed"), (2, generate_text(2, 9))])
    loaded_chain = ClassifierChain.load(spark, str(tmp_path / "chain"))
    assert_same_rows(loaded_chain.score(docs), chain.score(docs))


def test_downstream_models_are_trained_on_out_of_fold_probabilities(spark, monkeypatch):
    """Random labels can be overfitted in sample, but out-of-fold AUC stays near chance."""
    training_inputs, fit_link = {}, toxicity._fit_link

    def fit_link_spy(examples, counts, link_index, *args):
        training_inputs[link_index] = examples.drop("terms").toPandas()
        return fit_link(examples, counts, link_index, *args)

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    rng = random.Random(0)
    docs = documents(spark, [(i, generate_text(i, 60)) for i in range(300)])
    labels = create_local_df(
        spark, [(i, rng.randrange(2), 0) for i in range(300)], LABEL_SCHEMA
    )
    model = fit_chain(docs, labels, ["insult", "toxic"], FAST_TRAINING_CONFIG)
    in_sample = model.score(docs).join(labels, "doc_id").toPandas()
    out_of_fold = training_inputs[1]
    assert roc_auc(in_sample.insult, in_sample.insult_probability) > 0.95
    assert roc_auc(out_of_fold.y_0, out_of_fold.p_0) < 0.62


@pytest.mark.parametrize(
    ("labels", "constants"), [([], [0.0, 0.0]), ([(904, 1, 0)], [1.0, 0.0])]
)
def test_empty_or_single_class_labels_give_constant_probability(
    spark, labels, constants
):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    model = fit_chain(
        docs,
        create_local_df(spark, labels, LABEL_SCHEMA),
        ["insult", "toxic"],
        FAST_TRAINING_CONFIG,
    )
    assert_same_rows(model.score(docs).drop(*docs.columns).distinct(), [constants])
    assert collect_rows(model.score(documents(spark, []))) == []


def test_holdout_recall_is_high_and_false_positive_rate_is_low(spark, large_dir):
    docs = queries.read_corpus_table(spark, large_dir)
    labels = queries.abuse_labels(spark, large_dir)
    is_holdout = col("doc_id") % 4 == 0
    scored_df = fit_chain(
        docs, labels.where(~is_holdout), queries.ABUSE_CATEGORIES
    ).score(docs)
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("score(") == 1
    )
    holdout = scored_df.drop("text").join(labels.where(is_holdout), "doc_id").toPandas()
    for category in queries.ABUSE_CATEGORIES:
        flag_rates = (
            (holdout[f"{category}_probability"] >= 0.5)
            .groupby(holdout[category])
            .mean()
        )
        assert (
            flag_rates[1] > (0.9 if category == "toxic" else 0.6)
            and flag_rates[0] < 0.01
        )
