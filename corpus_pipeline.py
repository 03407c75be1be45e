"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, secret masking, tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. See each stage's operator for how it handles nulls, duplicate rows and empty
tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm import (
    byte_bpe,
    decontamination,
    jobs,
    quality_classifier,
    secret_scan,
    simhash,
)
from groovelake.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier trained on the labelled corpus. Null text is treated as empty."""
    return quality_classifier.drop_low_quality_documents(
        docs, jobs.build_quality_model(spark, sf_dir)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, and all rows with the same id. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` for texts containing a mask. All rows are kept; null texts stay null."""
    masked = secret_scan.mask_secrets(docs)
    length = F.when(
        F.col("text").contains(secret_scan.MASK), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids and flag whether they round-trip. Null text produces no ids."""
    encoded = byte_bpe.encode_texts(
        docs,
        byte_bpe.Vocabulary.from_rank_file(jobs.resolve_tokenizer_path(jobs.BPE_RANKS)),
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
