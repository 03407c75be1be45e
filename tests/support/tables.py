"""Helpers for writing and reading input tables without Spark."""

from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groovelake.sources.tables import SCHEMAS

_file_ids = count(1)


def write_tables(folder, **tables):
    """Write every input table as Parquet, filling missing columns with null."""
    assert tables.keys() <= SCHEMAS.keys()
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_lake_files(root):
    """Return the lake's relative file paths, excluding reports, run logs and checkpoints, which grow on every run."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    return {
        path
        for path in paths
        if path.parts[0] not in ("reports", "runs", "checkpoints")
    }


def read_lake_lines(root, pattern):
    """Return the lines of the text files matching the glob pattern, in write order."""
    return [
        line
        for path in sorted(Path(root).glob(pattern))
        for line in path.read_text().split("\n")[:-1]
    ]


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_file_row(path, content, modified_at="2025-06-30", account_id=1):
    """A row of the file table from a path such as "landing/ads/dump_1/ads.json"."""
    zone, service, *folders, file_name = path.split("/")
    content = content.encode() if isinstance(content, str) else content
    return {
        "file_id": next(_file_ids),
        "account_id": account_id,
        "lake_zone": zone,
        "service": service,
        "folder": "/".join(folders),
        "file_name": file_name,
        "modified_at": parse_utc(modified_at),
        "size_bytes": len(content),
        "content": content,
    }
