"""Toxicity scoring with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in order, each from a text's terms and the probabilities of the preceding
categories. Training uses out-of-fold probabilities, so later models weight them according to how
well they generalise to unseen documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from ebbwatch.filesystem import Location
from ebbwatch.llm.arrays import rebatch_by_text_size
from ebbwatch.llm.columns import sanitise_text
from ebbwatch.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from ebbwatch.llm.terms import (
    TERMS_SCHEMA,
    rebatch_by_term_count,
    features,
    hashed_terms,
    to_vocabulary_indices,
    stack_term_counts,
    term_counts,
)
from ebbwatch.runtime import run_concurrently, materialize, scratch_scope

# Intercept magnitude for a model whose training data contains only one class.
SATURATED_LOGIT = 40.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier chain.

    Attributes:
        max_examples: Maximum number of labelled documents, sampled by a seeded hash of their ids.
        folds: Number of folds used to compute out-of-fold probabilities.
        l1, l2: Regularisation strengths. L1 selects among the terms positively associated with a
            category, and zeroes spurious weights that would accumulate over a very long text.
    """

    max_examples: int = 40_000
    folds: int = 3
    l1: float = 0.24
    l2: float = 0.06
    iterations: int = 20
    seed: int = 0


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression with an intercept and one weight per column of ``terms.features``."""

    vocabulary: list[int]
    weights: list[float]

    def probabilities(
        self, batch: pa.RecordBatch, previous_scores: Sequence[np.ndarray]
    ) -> np.ndarray:
        counts = term_counts(
            to_vocabulary_indices(batch["terms"], self.vocabulary), len(self.vocabulary)
        )
        matrix = features(counts, batch["scale"], previous_scores)
        return sigmoid(matrix.margins(np.array(self.weights)))


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    links: Mapping[str, LinearModel]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct column with each category's probability for the full text.

        Rows are scored independently, without a shuffle, so duplicates get identical scores. Null
        or empty text has no terms and gets the models' baseline probabilities.
        """

        def run_chain(batch: pa.RecordBatch) -> pa.StructArray:
            terms, scores = hashed_terms(batch["text"]), []
            for model in self.links.values():
                scores.append(model.probabilities(terms, scores))
            return pa.StructArray.from_arrays(scores, list(self.links))

        @arrow_udf(", ".join(f"`{category}` double" for category in self.links))
        def score(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_size([pa.record_batch({"text": texts})], "text")
            return pa.concat_arrays(list(map(run_chain, batches)))

        return score(sanitise_text(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a ``<category>_probability`` column for each category."""
        scores = self.probabilities("text")
        return docs.withColumns(
            {f"{name}_probability": scores[name] for name in self.links}
        )

    def drop_flagged(
        self, docs: DataFrame, category: str, threshold: float = 0.5
    ) -> DataFrame:
        """Keep rows that score below ``threshold`` for ``category``. The schema is unchanged."""
        return docs.where(self.probabilities("text")[category] < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain to a new JSON file."""
        Location(spark, path).create_json(
            {name: asdict(model) for name, model in self.links.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierChain":
        saved = Location(spark, path).read_json()
        return cls({name: LinearModel(**fields) for name, fields in saved.items()})


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one model per category, in the given order, on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category. A null label excludes a document from
    that category's fit only, and duplicate labels for a document resolve to their maximum.
    Identical texts are deduplicated, so they cannot leak across folds. A category with no positive
    examples is never predicted, and one with only positive examples is always predicted. No other
    columns are read.
    """
    with scratch_scope(docs.sparkSession):
        examples = _build_examples(docs, labels, categories, training)
        return ClassifierChain(_fit_category_models(examples, categories, training))


def _fit_category_models(
    examples: DataFrame, categories: Sequence[str], training: TrainingConfig
) -> dict[str, LinearModel]:
    example_counts = _count_examples_by_term(examples, len(categories), training.folds)
    models = {}
    for index, category in enumerate(categories):
        folds = range(training.folds if index + 1 < len(categories) else 0)
        fit = partial(_fit_link, examples, example_counts, index, training)
        models[category], *fold_models = run_concurrently(
            examples.sparkSession,
            [partial(fit, held_out) for held_out in (None, *folds)],
        )
        scored_folds = [
            examples.where(col("fold") == fold).mapInArrow(
                partial(_add_probability, model=model, place=index),
                f"{examples.schema.toDDL()}, p_{index} double",
            )
            for fold, model in enumerate(fold_models)
        ]
        if scored_folds:
            examples = materialize(reduce(DataFrame.union, scored_folds), "out-of-fold")
    return models


def _build_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    """Build training examples with a ``fold``, labels ``y_0``, ``y_1``, ... and hashed terms."""
    targets = {
        f"y_{index}": col(name).cast("int") > 0 for index, name in enumerate(categories)
    }
    seed = lit(training.seed)
    sampled_labels = (
        labels.select(
            "doc_id", *[target.alias(name) for name, target in targets.items()]
        )
        .dropna(how="all", subset=list(targets))
        .groupBy("doc_id")
        .agg(*[F.max(name).alias(name) for name in targets])
        .orderBy(xxhash64(seed, "doc_id"))
        .limit(training.max_examples)
    )
    labelled_texts = (
        docs.select("doc_id", sanitise_text("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*[F.max(name).alias(name) for name in targets])
        .withColumn("draw", xxhash64(seed, "text"))
        .withColumn("fold", pmod("draw", training.folds))
    )
    schema = f"{labelled_texts.drop('text').schema.toDDL()}, {TERMS_SCHEMA}"
    return materialize(labelled_texts.mapInArrow(_texts_to_terms, schema), "examples")


def _texts_to_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, "text"):
        passthrough = batch.drop_columns("text")
        terms = hashed_terms(batch["text"])
        yield pa.record_batch(
            passthrough.columns + terms.columns,
            passthrough.schema.names + terms.schema.names,
        )


def _count_examples_by_term(
    examples: DataFrame, n_categories: int, folds: int
) -> DataFrame:
    """Count examples per term, category, label and fold. The null term's row holds the totals."""
    count_exprs = [
        count_if((col(f"y_{index}") == bool(label)) & (col("fold") == fold)).alias(
            f"n_{index}_{label}_{fold}"
        )
        for index in range(n_categories)
        for label in (0, 1)
        for fold in range(folds)
    ]
    terms = examples.withColumn("term", explode(array_union("terms", array(lit(None)))))
    return materialize(terms.groupBy("term").agg(*count_exprs), "terms")


def _fit_link(
    examples: DataFrame,
    tallies: DataFrame,
    place: int,
    training: TrainingConfig,
    held_out: int | None,
) -> LinearModel:
    """Select terms and fit weights for category index ``place``, excluding the held-out fold."""
    folds = [fold for fold in range(training.folds) if fold != held_out]
    negative_count, positive_count = (
        sum(col(f"n_{place}_{label}_{fold}") for fold in folds).cast("double")
        for label in (0, 1)
    )
    totals = (
        tallies.where(col("term").isNull())
        .select(negative_count, positive_count)
        .collect()
    )
    total_negatives, total_positives = totals[0] if totals else (0, 0)
    if not (total_positives and total_negatives):
        return LinearModel(
            [],
            [SATURATED_LOGIT if total_positives else -SATURATED_LOGIT, *[0.0] * place],
        )

    # Score terms by the signed square root of the chi-squared statistic, up to a constant factor.
    doc_freq = positive_count + negative_count
    n_examples = total_positives + total_negatives
    positive_excess = (
        positive_count * total_negatives - negative_count * total_positives
    )
    signed_chi = try_divide(positive_excess, sqrt(doc_freq * (n_examples - doc_freq)))
    # The solver visits terms in vocabulary order, so put the most predictive ones first.
    candidate_terms = tallies.where(signed_chi > 0).select(
        "term", signed_chi.alias("evidence"), doc_freq.cast("int").alias("seen")
    )
    ranked_terms = candidate_terms.toArrow().sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    vocabulary = ranked_terms["term"].to_numpy()
    doc_counts = ranked_terms["seen"].to_numpy()

    def index_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_term_count(batches):
            term_indices = to_vocabulary_indices(batch["terms"], vocabulary)
            yield batch.set_column(
                batch.schema.get_field_index("terms"), "terms", term_indices
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_term_batches = []

        def count_batch_terms(batch: pa.RecordBatch) -> SparseMatrix:
            # Copy the other columns, because they share a buffer with the terms.
            non_term_batches.append(
                batch.drop_columns("terms").take(np.arange(len(batch)))
            )
            return term_counts(batch["terms"], len(vocabulary))

        counts = stack_term_counts(
            map(count_batch_terms, rebatch_by_term_count(batches)),
            int(n_examples),
            doc_counts,
        )
        rows = pa.concat_batches(non_term_batches)
        matrix = features(counts, rows["scale"], _previous_probabilities(rows, place))
        labels = rows[f"y_{place}"].cast("double").to_numpy()
        weights = fit_logistic(
            matrix, labels, training.l1, training.l2, training.iterations
        )
        # Prune terms whose presence and rate weights are both zero, as they cannot affect a score.
        term_mask = weights[1 : 1 + 2 * len(vocabulary)].reshape(2, -1).any(axis=0)
        weight_mask = np.concatenate(
            [[True], term_mask, term_mask, np.ones(place, bool)]
        )
        yield pa.record_batch(
            {"vocabulary": [vocabulary[term_mask]], "weights": [weights[weight_mask]]}
        )

    # Drop out-of-vocabulary terms, then stream the sample through one task that keeps only counts.
    labelled = examples.where(col(f"y_{place}").isNotNull() & col("fold").isin(folds))
    sample = labelled.mapInArrow(index_terms, labelled.schema).repartition(1)
    sample = sample.sortWithinPartitions("draw")
    (fitted,) = sample.mapInArrow(
        fit, "vocabulary array<int>, weights array<double>"
    ).collect()
    return LinearModel(fitted.vocabulary, fitted.weights)


def _previous_probabilities(examples: pa.RecordBatch, place: int) -> list[np.ndarray]:
    return [examples[f"p_{index}"].to_numpy() for index in range(place)]


def _add_probability(
    batches: Iterator[pa.RecordBatch], model: LinearModel, place: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.probabilities(batch, _previous_probabilities(batch, place))
        yield batch.append_column(f"p_{place}", pa.array(scores))
