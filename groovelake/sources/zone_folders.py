"""Import a directory tree laid out as `<account id>/<zone>/<service>/[<folder>/]<file>` into the file table.

Spark's file sources skip empty files and names that start with a dot or an underscore. To include them, tasks list
and read the tree through PyArrow, which supports local and mounted disks, HDFS, S3, GCS and Azure.
"""

from collections.abc import Callable, Iterator
from functools import partial
from io import FileIO
from itertools import islice
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from groovelake.runtime import materialize
from groovelake.sinks.groups import ROW_COUNT, STAMP
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import imported_table

PATH_COLUMNS = ["account_id", "lake_zone", "service", "folder", "file_name"]
PATH_PATTERN = r"(?s)\A(0|-?[1-9]\d*)/[^/]+/[^/]+/.*[^/]\z"
# Folders are repartitioned at each level down to this depth, so a large account is listed by many tasks.
LISTING_DEPTH = 4
ENTRIES_AT_ONCE = 10_000
BYTES_AT_ONCE = 2**24
BYTES_PER_TASK = 2**28

_ENTRY_SCHEMA = pa.schema(
    {
        "path": "string",
        "is_folder": "bool",
        "size": "int64",
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_CONTENT_SCHEMA = pa.schema({"content": "binary", "problem": "string"})


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or URI to a filesystem and the path within it."""
    return fs.FileSystem.from_uri(path if ":/" in path else Path(path).absolute())


def expand_folders(
    filesystem: fs.FileSystem, base_path: str, entries: pa.RecordBatch, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Yield `entries` with each folder replaced by its contents. Batches span folders to reduce transfer overhead."""
    yield entries.filter(pc.invert(entries["is_folder"]))
    folders = entries["path"].filter(entries["is_folder"]).to_pylist()
    children = (
        entry
        for folder in folders
        for entry in _list_entries(filesystem, base_path, folder, recursive)
    )
    while chunk := list(islice(children, ENTRIES_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(chunk, entries.schema)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List all files under `path` recursively, with their relative `path`, `size` and `modified_at`."""

    def expand_level(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = resolve_filesystem(path)
            for batch in batches:
                yield from expand_folders(filesystem, base_path, batch, recursive)

        return _repartition_entries(entries).mapInArrow(
            expand_partition, entries.schema
        )

    entries = spark.createDataFrame(
        pa.Table.from_pylist(
            _list_entries(*resolve_filesystem(path), "", False), _ENTRY_SCHEMA
        )
    )
    for level in range(1, LISTING_DEPTH + 1):
        entries = expand_level(entries, recursive=level == LISTING_DEPTH)
    return entries.where(~F.col("is_folder")).drop("is_folder")


def with_content(listing: DataFrame, path: str) -> DataFrame:
    """Add each listed file's `content`, or an error message in `problem` if it cannot be read."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(path)
        open_file = _get_file_opener(filesystem)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, relative_path in enumerate(batch["path"].to_pylist(), 1):
                try:
                    with open_file(f"{base_path}/{relative_path}") as stream:
                        buffer.append({"content": stream.read()})
                except OSError as error:
                    buffer.append({"problem": str(error)})
                buffered_bytes += len(buffer[-1].get("content", b""))
                if buffered_bytes >= BYTES_AT_ONCE or end == len(batch):
                    content_batch = pa.RecordBatch.from_pylist(buffer, _CONTENT_SCHEMA)
                    columns = [
                        *batch[end - len(buffer) : end].columns,
                        *content_batch.columns,
                    ]
                    yield pa.record_batch(
                        columns, [*batch.schema.names, *_CONTENT_SCHEMA.names]
                    )
                    buffer, buffered_bytes = [], 0

    num_partitions = (listing.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_TASK
    output_schema = (
        f"{listing.schema.toDDL()}, {from_arrow_schema(_CONTENT_SCHEMA).toDDL()}"
    )
    return _repartition_entries(listing, num_partitions).mapInArrow(
        read_partition, output_schema
    )


def import_zone_folders(
    spark: SparkSession, data_dir: str, folders: str, root: str | None = None
) -> DataFrame:
    """Incrementally load a tree of zone `folders` into the file table in `data_dir`, which downstream jobs read.

    Only files that are new, or whose size or modification time has changed, are read. The table keeps one row per
    path, with the file's `content_sha256` and the `load_run` that stored it; rows for deleted files are retained.
    Files that do not match the layout are reported. Unreadable files are reported and retried on the next run.
    Each run is a single commit and never modifies the source tree. Returns the table without file contents.
    """
    table = imported_table(spark, data_dir, "lake_files")
    lake = Lake(spark, root)
    listing = materialize(list_files(spark, folders).withColumns(_places()))
    lake.report(
        "files_off_layout", listing.where(F.isnull("account_id")).select("path", "size")
    )

    fingerprint_columns = [
        F.concat_ws("@", "size", F.unix_micros("modified_at")).alias(STAMP),
        F.lit(1).alias(ROW_COUNT),
    ]
    valid_files = listing.dropna(subset="account_id")
    changed_files = table.changed(
        valid_files.select(*PATH_COLUMNS, *fingerprint_columns)
    )
    if not table.is_current(changed_files):
        files_to_read = (
            materialize(valid_files.join(changed_files, PATH_COLUMNS, "left_semi"))
            if table.index.exists()
            else valid_files
        )
        read_results = materialize(with_content(files_to_read, folders))
        lake.report(
            "unreadable_files",
            read_results.dropna(subset="problem").select("path", "problem"),
        )
        readable_files = read_results.where(F.isnull("problem"))
        files = readable_files.select(
            F.xxhash64("path", "size", "modified_at").alias("file_id"),
            *PATH_COLUMNS,
            "modified_at",
            F.length("content").cast("bigint").alias("size_bytes"),
            "content",
            F.sha2("content", 256).alias("content_sha256"),
            F.lit(table.index.next_number()).alias("load_run"),
        )
        table.replace(readable_files.select(*PATH_COLUMNS, *fingerprint_columns), files)
    return table.read().drop("file_id", "content")


def _places() -> dict[str, Column]:
    """Parse a file path into `PATH_COLUMNS`. `account_id` is null if the path does not match `PATH_PATTERN`."""
    parts = F.split("path", "/")
    return {
        "account_id": F.regexp_extract("path", PATH_PATTERN, 1).try_cast("bigint"),
        "lake_zone": F.get(parts, 1),
        "service": F.get(parts, 2),
        "folder": F.array_join(
            F.slice(parts, 4, F.greatest(F.size(parts) - 4, F.lit(0))), "/"
        ),
        "file_name": F.substring_index("path", "/", -1),
    }


def _get_file_opener(filesystem: fs.FileSystem) -> Callable[[str], BinaryIO]:
    """Return a raw binary file opener. Local files bypass PyArrow, whose stream overhead dominates small reads."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return FileIO
    return partial(filesystem.open_input_stream, compression=None)


def _list_entries(
    filesystem: fs.FileSystem, base_path: str, folder: str, recursive: bool
) -> list[dict]:
    base_path = base_path.rstrip("/")
    return [
        {
            "path": file_info.path[len(base_path) :].lstrip("/"),
            "is_folder": file_info.type == fs.FileType.Directory,
            "size": file_info.size,
            "modified_at": (file_info.mtime_ns or 0) // 1000,
        }
        for file_info in filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{folder}", recursive=recursive)
        )
    ]


def _repartition_entries(entries: DataFrame, num_partitions: int = 0) -> DataFrame:
    """Repartition entries across all cores.

    The rows are tiny relative to the I/O they trigger, so Spark would otherwise coalesce the partitions.
    Each partition is sorted by path for disk locality.
    """
    num_partitions = max(
        num_partitions, entries.sparkSession.sparkContext.defaultParallelism
    )
    return entries.repartition(num_partitions, "path").sortWithinPartitions("path")
