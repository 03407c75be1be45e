"""Jobs that run each corpus operator over its full input table.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html). Each is a Parquet file or directory, and may have extra columns.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.folders import Folder
from groovelake.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    language_id,
    lm_scoring,
    quality_classifier,
    secret_scan,
    simhash,
    url_filter,
    warc,
    warc_writer,
)
from groovelake.llm.lattice import Pieces
from groovelake.llm.subword_model import SubwordModel
from groovelake.runtime import get_checkpoint_dir
from groovelake.sources.tables import table_path

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SUBWORD_PIECES = "piece_bpe_32k.model"
ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. A single small file is repartitioned across all cores to avoid running in one task."""
    df = spark.read.parquet(table_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, table_path(data_dir, name)).is_file()
        and 1 < df.rdd.getNumPartitions() <= num_cores
    ):
        return df.repartition(num_cores)
    return df


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id`, cast to a string, equals `fold` modulo `num_folds`.

    Null ids match every fold, so they are always excluded from training.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )


def archived_captures(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory `path`, then read them back and return the captures.

    `payload_bytes` and `payload_digest` describe the full payload. For a revisit record, that is the payload of the
    page it `refers_to`. If `path` is omitted, the archives are temporary and last until the application ends.
    """
    path = (
        path or (Folder(spark, get_checkpoint_dir(spark)).scratch() / "archives").path
    )
    warc_writer.write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    transactions_df = warc.assemble_transactions(
        warc.read_records(spark, path, payloads=False)
    )
    captures_df = transactions_df.select(
        "capture_id",
        warc.metadata_value(warc_writer.PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        *(
            f"response.{name}"
            for name in ("record_type", "refers_to", "payload_bytes", "payload_digest")
        ),
        F.get("requests.line", 0).alias("request_line"),
    )
    return warc.resolve_revisits(captures_df, "page_id", "payload_bytes").select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "request_line",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 4-word shingles and its near-duplicate group at Hamming distance 4."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, near-duplicate group and `kept` flag at a cosine similarity of 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions_df = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, with the longest matching allowlist or blocklist rule and its verdict."""
    verdicts_df = url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations, with a tenth held out from training."""
    pieces = Pieces.from_sentencepiece(
        resolve_tokenizer_path(SUBWORD_PIECES, tokenizer_dir)
    )
    return lm_scoring.score_documents(
        read_corpus_table(spark, data_dir, "documents"), pieces, ~in_fold(0, 10)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_rank_file(
        resolve_tokenizer_path(BPE_RANKS, tokenizer_dir)
    )
    return byte_bpe.encode_packed(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        (F.length("packed_ids") / byte_bpe.ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the plaintext findings."""

    def format_spans(secrets_col: str) -> Column:
        return F.array_join(
            F.transform(
                secrets_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_plaintext_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    findings_df = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return findings_df.withColumn(
        "plain", F.filter("secrets", lambda secret: F.size(secret["encodings"]) == 0)
    ).select(
        "doc_id",
        *(count_plaintext_secrets(detector.kind) for detector in secret_scan.DETECTORS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the quality classifier on the labelled documents, holding out a third of them."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_classifier.train_quality_model(docs, labels.filter(~in_fold(1, 3)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label, using `build_quality_model`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = quality_classifier.score_quality(
        docs, build_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )
