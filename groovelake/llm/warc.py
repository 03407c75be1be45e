"""Read WARC files and assemble their records into one nested row per capture."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.batches import SLICE_BYTES, Columns, map_batches, slices
from groovelake.llm.warc_format import MARK, record_to_row, split_records
from groovelake.llm.warc_writer import SUFFIX
from groovelake.operators.joins import join_dimension
from groovelake.runtime import materialize

RECORD_SCHEMA = """
    archive string, record_id string, record_type string, concurrent_to array<string>, refers_to string,
    target_uri string, captured_at string, head string, payload binary, payload_bytes bigint, payload_digest string,
    intact boolean
"""
CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
RECORD_OVERHEAD_BYTES = 512


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc.gz` files under `path` as one row per record. Files are streamed, so they can be any size.

    `head` is the HTTP header or the text of a metadata record, and `payload` is the raw content after it. If
    `payloads` is false, the payload is measured and hashed but not returned. `payload_digest` is its base32 SHA-1, or
    the declared digest for a revisit; `intact` indicates whether a declared SHA-1 matches. A record with invalid
    framing gets the type "damaged" and does not affect other records.
    """
    reader = spark.read.options(
        lineSep=MARK.decode(), pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    fragments = reader.text(path).select(
        F.col("_metadata.file_path"), F.col("value").cast("binary")
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["value"])
        )
        pairs = (
            pair
            for chunk in chunks
            for pair in zip(*(column.to_pylist() for column in chunk.columns))
        )
        rows, buffered_bytes = [], 0
        for archive, archive_pairs in groupby(pairs, itemgetter(0)):
            for fields, block in split_records(map(itemgetter(1), archive_pairs)):
                rows.append((archive, *record_to_row(fields, block, payloads)))
                buffered_bytes += len(block) + RECORD_OVERHEAD_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    return map_batches(fragments, RECORD_SCHEMA, parse_batches).withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp")
    )


def assemble_transactions(records: DataFrame) -> DataFrame:
    """Return one row per capture (response, revisit or resource) with its companion `requests` and `metadata`.

    A companion record belongs to a capture if either references the other in WARC-Concurrent-To, or if it references
    another companion, usually the request, that is linked this way. Records may be in any file and in any order.
    Captures without companions get empty arrays, orphaned companions are dropped, and companions are deduplicated.
    Duplicate captures produce duplicate rows.

    Only companions are aggregated, so payloads are shuffled at most once, partitioned by record ID.
    """
    records = materialize(
        records.filter(F.col("record_type").isin(*CAPTURE_TYPES, *COMPANION_TYPES))
    )
    is_capture = F.col("record_type").isin(*CAPTURE_TYPES)
    headers = _parse_header_fields(F.col("head"))
    first_line = F.substring_index("head", "\r\n", 1)

    request = F.when(
        F.col("record_type") == "request",
        F.struct("record_id", first_line.alias("line"), "head"),
    )
    metadata = F.when(F.col("record_type") == "metadata", F.struct("record_id", "head"))
    companions_by_capture = (
        records.filter(~is_capture)
        .join(link_records_to_captures(records), "record_id")
        .groupBy("capture_id")
        .agg(
            F.collect_set(request).alias("requests"),
            F.collect_set(metadata).alias("metadata"),
        )
    )

    def parse_companions(col_name: str, field_name: str) -> Column:
        companions = F.sort_array(F.coalesce(col_name, F.array()))
        return F.transform(
            companions,
            lambda x: x.withField(
                field_name, _parse_header_fields(x["head"])
            ).dropFields("head"),
        )

    response = F.struct(
        "record_type",
        "refers_to",
        F.regexp_extract(first_line, r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        headers.alias("headers"),
        *("payload", "payload_bytes", "payload_digest", "intact"),
    )
    return (
        records.filter(is_capture)
        .withColumnRenamed("record_id", "capture_id")
        .join(companions_by_capture, "capture_id", "left")
        .select(
            *("capture_id", "archive", "target_uri", "captured_at"),
            parse_companions("requests", "headers").alias("requests"),
            response.alias("response"),
            parse_companions("metadata", "fields").alias("metadata"),
        )
    )


def link_records_to_captures(records: DataFrame) -> DataFrame:
    """Map each companion's `record_id` to every `capture_id` it belongs to. The result may contain duplicates.

    Only IDs are joined, and only links to existing captures are returned. Records that all reference the same
    non-capture ID, such as the crawl's warcinfo record, are never grouped by it, which avoids skew.
    """
    is_capture = F.col("record_type").isin(*CAPTURE_TYPES)
    capture_refs, companion_refs = (
        records.filter(condition).select(
            "record_id", F.explode("concurrent_to").alias("named")
        )
        for condition in (is_capture, ~is_capture)
    )

    def resolve_refs(targets: DataFrame) -> DataFrame:
        return join_dimension(
            companion_refs, targets, ["named"], "record_id", "inner"
        ).select("record_id", "capture_id")

    captures = (
        records.filter(is_capture)
        .select("record_id", "record_id")
        .toDF("named", "capture_id")
    )
    capture_links = capture_refs.select("named", "record_id").toDF(
        "record_id", "capture_id"
    )
    # Map each capture to itself and each companion to a single capture, so a malformed archive can't fan out the join.
    preferred_id = F.min_by(
        "capture_id", F.struct(F.col("capture_id") != F.col("named"), "capture_id")
    )
    lookup = (
        captures.union(capture_links)
        .union(resolve_refs(captures.distinct()))
        .groupBy("named")
        .agg(preferred_id.alias("capture_id"))
    )
    return capture_links.union(resolve_refs(lookup))


def metadata_value(name: str) -> Column:
    """Return the first value for a lowercase field name in a transaction's metadata records, or null."""
    return F.get(
        F.filter(F.flatten("metadata.fields"), lambda field: field["name"] == name), 0
    )["value"]


def resolve_revisits(captures: DataFrame, *original_cols: str) -> DataFrame:
    """Add an `original` struct of `original_cols` from the row whose `capture_id` matches `refers_to`, or null.

    The join avoids skew even when many revisits reference the same original.
    """
    captures = materialize(captures.drop("original"))
    revisits = captures.filter(F.col("refers_to").isNotNull())
    originals = (
        captures.select(
            F.col("capture_id").alias("refers_to"),
            F.struct(*original_cols).alias("original"),
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .groupBy("refers_to")
        .agg(F.min("original").alias("original"))
    )
    resolved = join_dimension(
        revisits, materialize(originals), ["refers_to"], "capture_id"
    )
    return captures.filter(F.col("refers_to").isNull()).unionByName(
        resolved, allowMissingColumns=True
    )


def _parse_header_fields(head: Column) -> Column:
    """Parse header field lines into an array of (`name`, `value`) structs with lowercase names."""
    return F.transform(
        F.regexp_extract_all(head, F.lit(r"(?m)^[^\s:]+:.*$"), 0),
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.trim(F.substr(line, F.instr(line, ":") + 1)).alias("value"),
        ),
    )
