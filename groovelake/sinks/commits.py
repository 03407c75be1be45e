"""The commit log: small metadata files that list the data directories making up a table."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from groovelake.folders import Folder

COMMITS_DIR = "_commits"
VERSION_PREFIX = "version="


@dataclass(frozen=True)
class Commit:
    """A new commit `record` for the `table` directory, and the superseded relative paths to move to `archive`."""

    table: Folder
    archive: Folder
    record: dict[str, Any]
    superseded: list[str]


class CommitLog:
    """Reads and writes the commit records of the tables under `root`."""

    def __init__(self, root: Folder):
        self._markers = root / "_joint_commits"

    def records(self, table_dir: Folder) -> Iterator[dict[str, Any]]:
        """Yield the records of completed commits in `table_dir`, newest first."""
        for version in reversed((table_dir / COMMITS_DIR).names(VERSION_PREFIX)):
            record = (table_dir / COMMITS_DIR).read_record(version)
            if not record["marker"] or (self._markers / record["marker"]).exists():
                yield record

    def add(self, *commits: Commit) -> None:
        """Write the commit records, and only then archive the superseded paths.

        Multiple records cannot be written atomically. Instead they reference a shared marker file, which is written
        last, and none of them is visible until it exists.
        """
        marker = uuid.uuid4().hex if len(commits) > 1 else None
        for commit in commits:
            (commit.table / COMMITS_DIR).write_record(
                commit.record["version"], {**commit.record, "marker": marker}
            )
        if marker:
            self._markers.write_record(
                marker, {"tables": [commit.table.path for commit in commits]}
            )
        for commit in commits:
            for path in commit.superseded:
                (commit.table / path).move_to(commit.archive / path)


class DeferredCommitLog(CommitLog):
    """Buffers commits. Until `release` is called, they are visible only to tables that use this log."""

    def __init__(self, log: CommitLog):
        self._log = log
        self._held: list[Commit] = []

    def records(self, table_dir: Folder) -> Iterator[dict[str, Any]]:
        """Yield the table's buffered records and then its persisted ones, newest first."""
        yield from [
            commit.record
            for commit in reversed(self._held)
            if commit.table.path == table_dir.path
        ]
        yield from self._log.records(table_dir)

    def add(self, *commits: Commit) -> None:
        """Buffer the commits until `release` is called."""
        self._held += commits

    def release(self) -> None:
        """Flush all buffered commits to the underlying log."""
        self._log.add(*self._held)
        self._held = []
