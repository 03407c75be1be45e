"""Read bulk CSV, TSV and JSON Lines exports that already match an input table's schema, such as bank exports.

These use Spark's native readers, which split a large file across tasks. Provider files, whose schemas vary
from file to file, are read through the file table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.runtime import materialize
from groovelake.sinks.groups import ROW_COUNT, compute_group_fingerprints
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import SCHEMAS, imported_table

CORRUPT_RECORD_COLUMN = "unreadable_text"
# The header must list the table's columns in order; without this check Spark would match them by position.
_DELIMITED_OPTIONS = {"header": "true", "enforceSchema": "false", "escape": '"'}
# Maps each export kind to its Spark format name and reader options.
FORMATS = {
    "csv": ("csv", _DELIMITED_OPTIONS),
    "tsv": ("csv", {**_DELIMITED_OPTIONS, "sep": "\t"}),
    "ndjson": ("json", {}),
}


def read_export(
    spark: SparkSession, path: str, table: str, kind: str, **options: str
) -> DataFrame:
    """Read the files at `path` with an input table's declared schema, adding the source path as `export_file`.

    Rows that do not match the schema keep their raw text in `CORRUPT_RECORD_COLUMN`. Timestamps without an offset
    are read as UTC. `options` are passed to Spark's reader: use `multiLine="true"` if CSV fields contain line breaks.
    """
    file_format, defaults = FORMATS[kind]
    return (
        spark.read.format(file_format)
        .options(**(defaults | options))
        .options(
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            timeZone="UTC",
        )
        .schema(f"{SCHEMAS[table]}, {CORRUPT_RECORD_COLUMN} string")
        .load(path)
        .withColumn("export_file", F.col("_metadata.file_path"))
    )


def import_export(
    spark: SparkSession,
    data_dir: str,
    export: str,
    table: str,
    kind: str,
    root: str | None = None,
    **options: str,
) -> DataFrame:
    """Import valid rows from the CSV, TSV or NDJSON files at `export` into an input table in a single commit.

    Reimporting an unchanged file adds nothing, and a changed file replaces its previously imported rows. Corrupt
    records are reported as `<table>_unreadable_rows`. Returns the imported files with their row counts.
    """
    rows = materialize(read_export(spark, export, table, kind, **options))
    is_valid = F.isnull(CORRUPT_RECORD_COLUMN)
    target = imported_table(spark, data_dir, table)
    changed_files = target.changed(
        compute_group_fingerprints(rows, ["export_file"], is_valid)
    )
    changed_rows = target.rows_of(rows, changed_files)
    Lake(spark, root).report(
        f"{table}_unreadable_rows",
        changed_rows.filter(~is_valid).select("export_file", CORRUPT_RECORD_COLUMN),
    )
    target.replace(
        changed_files, changed_rows.filter(is_valid).drop(CORRUPT_RECORD_COLUMN)
    )
    return changed_files.select("export_file", ROW_COUNT)
