"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. All but the last preserve their input columns, regardless of
name, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm import queries
from ebbwatch.llm.exact_duplicates import drop_duplicates
from ebbwatch.llm.mixing import cyclic_weights, mix_sources
from ebbwatch.llm.near_duplicates import drop_near_duplicates
from ebbwatch.llm.packing import pack_chunks
from ebbwatch.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the dataset's labelled data.

    Each row is classified independently on its full text. Null or empty text contributes no
    evidence of toxicity.
    """
    chain = queries.fit_toxicity_chain(spark, sf_dir)
    return chain.drop_flagged(docs, "toxic", queries.TOXIC_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id.

    Null, empty and blank texts are treated as equal. Identical rows are reduced to one.
    """
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Texts without words never match other texts. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows so that each source, including null, meets its target.

    Texts without words are dropped, and identical rows are sampled the same number of times.
    """
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.EPOCHS, queries.MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each chunk a position in a sequence.

    Long texts are split into multiple chunks. Null or empty text yields only the end token id.
    """
    return pack_chunks(queries.chunks_with_checksums(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing to Parquet between stages."""
    docs = queries.read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
