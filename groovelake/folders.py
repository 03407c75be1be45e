"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk. Use `/` to append path segments."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as reported by Spark's file sources."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.getFileStatus(self._location).isFile()

    def stamp(self) -> str:
        """Return a signature of the file's size and modification time, for change detection."""
        status = self._file_system.getFileStatus(self._location)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of direct children starting with `prefix`, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._location)

    def scratch(self) -> "Folder":
        """Create a uniquely named temporary subfolder that is deleted when the application exits."""
        temp_dir = self / f"scratch-{uuid.uuid4().hex}"
        temp_dir.create()
        temp_dir._file_system.deleteOnExit(temp_dir._location)
        return temp_dir

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not already exist."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a small JSON file atomically, using a temporary file and a rename."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(json.dumps(record, default=str).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a JSON file written by `write_record`."""
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
