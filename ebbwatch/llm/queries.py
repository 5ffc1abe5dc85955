"""Queries that run the corpus operators on a dataset directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from ebbwatch.llm.columns import sanitise_text
from ebbwatch.llm.exact_duplicates import mark_duplicates
from ebbwatch.llm.main_text import extract_main_text
from ebbwatch.llm.mixing import cyclic_weights, plan_mix
from ebbwatch.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ebbwatch.llm.packing import tokenize_and_chunk, pack_chunks
from ebbwatch.llm.quality import STATISTICS, evaluate_quality
from ebbwatch.llm.sharding import assign_shards, shard_of
from ebbwatch.llm.token_counts import count_tokens
from ebbwatch.llm.toxicity import ClassifierChain, fit_chain
from ebbwatch.llm.url_filter import apply_url_rules
from ebbwatch.runtime import create_local_df

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 1
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
EPOCHS = 1.5
MAX_EPOCHS = 2
ABUSE_CATEGORIES = ("spam", "toxic")
TOXIC_THRESHOLD = 0.5
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def abuse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the toxicity and spam labels, treating low quality as spam."""
    return read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - col("quality")
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    docs = read_corpus_table(spark, data_dir)
    return fit_chain(docs, abuse_labels(spark, data_dir), ABUSE_CATEGORIES)


def chunks_with_checksums(docs: DataFrame) -> DataFrame:
    """Chunk documents with production settings and add the CRC-32 of each chunk's token ids."""
    chunks = tokenize_and_chunk(docs, tokenizer_path(), SEQUENCE_LENGTH, END_ID)
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer_path())
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its duplicates, ignoring whitespace differences."""
    return mark_duplicates(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality flags and fraction removed by cleaning."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.select("doc_id", *STATISTICS, "base_failed", "kept", "lost_share")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), EPOCHS, MAX_EPOCHS)
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count grew by one."""
    text = sanitise_text("text")
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(doc_metadata, SHARDS)
    return sharded.withColumn("grown_shard", shard_of("doc_id", SHARDS + 1))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matched rule and filter result. Unmatched pages are allowed."""
    rules = create_local_df(spark, URL_RULES, "action string, host string, path string")
    urls = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls, rules).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    chunks = chunks_with_checksums(read_corpus_table(spark, data_dir))
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    return pack_chunks(chunk_metadata, SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and whether it is kept."""
    scored = fit_toxicity_chain(spark, data_dir).score(
        read_corpus_table(spark, data_dir)
    )
    is_toxic = col("toxic_probability") >= TOXIC_THRESHOLD
    return scored.select(
        "doc_id",
        is_toxic.alias("toxic"),
        (~is_toxic).alias("kept"),
        "toxic_probability",
        "spam_probability",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
